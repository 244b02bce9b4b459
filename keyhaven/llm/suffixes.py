"""Remove byte strings that a corpus repeats, by prefix doubling.

Suffixes are told apart by names of their prefixes.  The name of a prefix of twice the length
is made from the names at a place and at an offset of the old length, so lengths double
until the threshold is reached.  Names are hashes, not ranks, so each block doubles them by itself.
Twice they go to partitions of their range, each of which sorts its own to find those that occur once:

1.  at prefixes of 64 % of the threshold, for a sparse set of places.  Each string takes the place with the least name
    near its start; equal strings take equal places, so a repeated string holds a repeated
    prefix.  Neighbouring strings with one place are also named together: if that name is
    repeated, all of them are past the threshold.
2.  at the full threshold, for every string with a repeated prefix that is not settled yet, and for one
    of each group of equal settled stretches.

Unique suffixes drop out after the first sort; what is left after the second is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.keys import given_back
from keyhaven.llm.repeats import (BLOCK_BYTES, MIX, block_text, covered, double, elsewhere, ranges_of, read_answers, runs,
                                  text_blocks)

THRESHOLD = 400
_SEED = 16
_PART = 1 << 20


def _prefix(threshold: int) -> int:
    """The length of the first names: two of them cover a string, and leave places to choose from."""
    return threshold * 16 // 25


def _valid_starts(sizes: np.ndarray, threshold: int) -> np.ndarray:
    """Places from which ``threshold`` bytes lie in one document."""
    ends = np.cumsum(sizes)
    valid = np.ones(int(sizes.sum()), bool)
    for start, end in zip(ends - sizes, ends, strict=True):
        valid[max(start, end - threshold + 1):end] = False
    return valid


def _parts(data: bytes, sizes: np.ndarray, threshold: int) -> Iterator[tuple]:
    """In parts of a block: the places that may start a string, their strings' chosen places, and names."""
    valid = _valid_starts(sizes, threshold)
    prefix = _prefix(threshold)
    reach = threshold - prefix + 1  # a chosen place leaves room for its prefix inside the string
    for low in range(0, len(data), _PART):
        here = valid[low:low + _PART]
        if not here.any():
            continue
        text = np.frombuffer(data, np.uint8, min(len(data) - low, len(here) + threshold - 1), low)
        seeds = double((text.astype(np.uint64) + np.uint64(1)) * MIX, 1, _SEED)
        names = double(seeds, _SEED, prefix)
        rank = seeds[:len(names)] * MIX >> np.uint64(32) << np.uint64(32) | np.arange(len(names), dtype=np.uint64)
        length = 1
        while length < reach:
            offset = min(length, reach - length)
            rank = np.minimum(rank[:-offset], rank[offset:])
            length += offset
        starts = np.flatnonzero(here[:len(rank)])
        yield low, starts, (rank[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64), names


def _stretches(data: bytes, sizes: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of starts that share a chosen place: first and last start, and two names for each.

    One is of the prefix at the chosen place, which all their strings hold; then come the names of all
    that their strings cover together.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    second = threshold - _prefix(threshold)
    for low, starts, chosen, names in _parts(data, sizes, threshold):
        if not len(starts):
            continue
        begins = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        first, last = starts[begins], starts[np.append(begins[1:], len(starts)) - 1]
        whole = (last - first).astype(np.uint64) + np.uint64(1)
        for part in (names[first], names[first + second], names[last + second]):
            whole = (whole ^ whole >> np.uint64(29)) * MIX + part
        found.append((low + first, low + last, names[chosen[begins]], whole))
    first, last, prefix, whole = (np.concatenate(x) for x in zip(*found, strict=True))
    return first, last, np.concatenate([prefix, whole])


def _mark(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """A mask of the places in stretches that don't overlap."""
    change = np.zeros(size + 1, np.int8)
    change[first] += 1
    change[last + 1] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def _full_names(batch: pa.RecordBatch, at: int, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts that are known to repeat, as a mask; the starts to sort again, and the names of their strings.

    Of settled stretches that are equal, one is sorted again too: strings in other stretches may equal its own.
    """
    data, sizes = block_text(batch, at)
    first, last, names = _stretches(data, sizes, threshold)
    prefix, whole = np.split(read_answers(batch["prefixes"][at], names), 2)
    repeats = _mark(first[whole > 0], last[whole > 0], len(data))
    earliest = np.zeros(len(whole), bool)
    earliest[np.unique(names[len(whole):], return_index=True)[1]] = True
    again = (prefix > 0) & ((whole == 0) | earliest & (whole >= batch["block"][at].as_py()))
    again = _mark(first[again], last[again], len(data))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    if again.any():
        for low, starts, _, names in _parts(data, sizes, threshold):
            own = starts[again[low + starts]]
            full = (names[own] ^ names[own] >> np.uint64(29)) * MIX + names[own + threshold - _prefix(threshold)]
            found.append((low + own, full))
    return repeats, *(np.concatenate(x) for x in zip(*found, strict=True))


def remove_repeats(docs: DataFrame, threshold: int = THRESHOLD, block_bytes: int = BLOCK_BYTES,
                   whole_characters: bool = False) -> DataFrame:
    """Cut every byte that lies in a string of ``threshold`` bytes which also starts anywhere else.

    Returns ``row`` (the other columns of ``docs``), ``n_bytes``, ``starts`` and ``ends`` (the removed
    runs, in bytes) and ``kept`` (the bytes that are left; with ``whole_characters``, without
    those of a character of which a part was cut).  Strings lie within one document, may
    overlap, and are judged on the input.  Null texts are empty; texts below ``threshold`` are kept,
    and of repeated long texts nothing is.  ``threshold`` is at least 25.  Strings are equal
    if their 64-bit names are: n different strings yield about n * n / 2**65 false matches.
    """
    if _prefix(threshold) < _SEED:
        raise ValueError("threshold must be at least 25")
    blocks = text_blocks(docs, block_bytes)
    ranges = ranges_of(blocks)
    blocks = elsewhere(blocks, lambda b, i: _stretches(*block_text(b, i), threshold)[2], "prefixes", ranges)
    blocks = elsewhere(blocks, lambda b, i: _full_names(b, i, threshold)[2], "strings", ranges)
    schema = T.StructType([T.StructField("row", blocks.schema["rows"].dataType.elementType), *T.StructType.fromDDL(
        "n_bytes long, starts array<long>, ends array<long>, kept binary")])

    def cut(batches):
        for batch in given_back(batches):
            for i in range(batch.num_rows):
                marked, places, names = _full_names(batch, i, threshold)
                data, sizes = block_text(batch, i)
                marked[places[read_answers(batch["strings"][i], names) > 0]] = True
                gone = covered(marked, threshold)
                starts, ends, kept, low = [], [], [], 0
                for size in sizes.tolist():
                    a, b = runs(gone[low:low + size])
                    starts.append(a), ends.append(b)
                    edges = [0, *np.stack([a, b], 1).ravel().tolist(), size]
                    left = [data[low + x:low + y] for x, y in zip(edges[::2], edges[1::2], strict=True)]
                    if whole_characters and len(left) > 1:
                        left = [part.decode("utf-8", "ignore").encode() for part in left]
                    kept.append(b"".join(left))
                    low += size
                yield pa.RecordBatch.from_arrays(
                    [batch["rows"][i].values, pa.array(sizes), pa.array(starts, pa.list_(pa.int64())),
                     pa.array(ends, pa.list_(pa.int64())), pa.array(kept, pa.binary())], names=schema.fieldNames())

    return blocks.mapInArrow(cut, schema)


def drop_repeats(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with the repeated strings cut from ``text``, and ``n_chars``, if there, counted anew.

    A character of which a part was cut goes wholly.  Every row stays, with an empty text if
    nothing is left.
    """
    cut = remove_repeats(docs, threshold, whole_characters=True)
    made = cut.select("row.*", F.col("kept").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        made = made.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return made.select(docs.columns)
