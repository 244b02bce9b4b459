"""Remove word sequences that a corpus repeats, by looking up their windows in reference blocks.

All documents, cut into blocks, are the reference.  Every window of consecutive words is looked up
in the indexes of all blocks at once, which name one other place's block if there is any.  All words of a
window that is found are duplicates.  Factors group the windows found in a row by the block that was
named: one ends where the name changes, even if the old block holds the next window too, so factors can be
shorter than those of a greedy parse.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keyhaven.llm.keys import given_back
from keyhaven.llm.repeats import BLOCK_BYTES, block_text, covered, double, elsewhere, ranges_of, read_answers, text_blocks

WINDOW = 35


def _words(batch: pa.RecordBatch, at: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a block in a row, their hashes, and how many each document has."""
    data, sizes = block_text(batch, at)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    ends = np.cumsum(pc.list_value_length(split).to_numpy())
    counts = np.diff(np.concatenate([[0], np.cumsum(real)])[np.concatenate([[0], ends])])
    words = words.filter(pa.array(real))
    distinct = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct.dictionary.to_pylist()), np.uint64, len(distinct.dictionary))
    return words, hashes[distinct.indices.to_numpy()], counts


def _windows(hashes: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin that lie in one document, and their names."""
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    starts = np.flatnonzero(left >= window)
    return starts, double(hashes, 1, window)[starts]


def _factors(source: np.ndarray, counts: np.ndarray, window: int) -> pa.Array:
    """Runs of windows that one reference block holds, for each document."""
    ends = np.cumsum(counts)
    turns = np.diff(source, prepend=0) != 0
    turns[(ends - counts)[counts > 0]] = True
    first = np.flatnonzero(turns)
    last = np.append(first[1:], len(source))
    used = source[first] > 0
    first, last = first[used], last[used]
    of = np.searchsorted(ends, first, "right")
    made = pa.StructArray.from_arrays(
        [pa.array(first - (ends - counts)[of]), pa.array(last - first + window - 1), pa.array(source[first])],
        names=["start", "length", "source"])
    offsets = np.searchsorted(of, np.arange(len(counts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), made)


def remove_repeats(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut every word in a sequence of ``window`` words that also starts anywhere else.

    Words are runs without ASCII white space, compared as they are.  Returns ``row`` (the other columns
    of ``docs``), ``n_words``, ``n_removed``, ``factors`` (``start`` and ``length`` in words, and the
    ``source``, a block of documents) and ``kept`` (the words that are left, joined by a
    space).  Sequences lie within one document and are judged on the input.  Null texts have no
    words.  Sequences are equal if their 64-bit names are: n different ones
    yield about n * n / 2**65 false matches.
    """
    blocks = text_blocks(docs, block_bytes)
    blocks = elsewhere(blocks, lambda b, i: _windows(*_words(b, i)[1:], window)[1], "windows", ranges_of(blocks))
    schema = T.StructType([T.StructField("row", blocks.schema["rows"].dataType.elementType), *T.StructType.fromDDL(
        "n_words long, n_removed long, factors array<struct<start:long,length:long,source:long>>, kept string")])

    def cut(batches):
        for batch in given_back(batches):
            for i in range(batch.num_rows):
                words, hashes, counts = _words(batch, i)
                starts, names = _windows(hashes, counts, window)
                source = np.zeros(len(words), np.int64)
                source[starts] = read_answers(batch["windows"][i], names)
                gone = covered(source > 0, window)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                stays = np.concatenate([[0], np.cumsum(~gone)])[bounds]
                kept = pa.ListArray.from_arrays(pa.array(stays, pa.int32()), words.filter(pa.array(~gone)).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [batch["rows"][i].values, pa.array(counts), pa.array(counts - np.diff(stays)),
                     _factors(source, counts, window), pc.binary_join(kept, " ")],
                    names=schema.fieldNames())

    return blocks.mapInArrow(cut, schema)
