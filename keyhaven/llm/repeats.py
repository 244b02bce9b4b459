"""Find which keys of text positions occur more than once in a corpus, block by block.

Documents are held in blocks that fit a task.  Every block sends its distinct keys to partitions
of the key range; a partition tells each block in which other block a key also occurs.
A passage that thousands of documents share is one key for each block, never a pair of documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keyhaven.llm.common import saved
from keyhaven.llm.keys import ask, cut_batch, given_back, key_ranges, one_list, pack, unpack, unpack_keys

BLOCK_BYTES = 8 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of documents: ``rows`` (all columns but the text), text ``sizes`` in bytes, and ``data``, compressed."""
    others = [F.col(c) for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)),
                           *T.StructType.fromDDL("sizes array<long>, data binary")])

    def run(batches):
        from pyspark import TaskContext

        block = (TaskContext.get().partitionId() + 1) << 32
        for batch in given_back(batches):
            for part in cut_batch(batch, "text", block_bytes):
                data = [x.as_buffer() for x in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), one_list(part["row"]), pa.array([[x.size for x in data]]),
                     pa.array([pa.compress(b"".join(data), "zstd", asbytes=True)], pa.binary())],
                    names=schema.fieldNames())
                block += 1

    return saved(rows.mapInArrow(run, schema))


def block_text(batch: pa.RecordBatch, at: int) -> tuple[bytes, np.ndarray]:
    """The texts of a block in a row, and their sizes."""
    sizes = batch["sizes"][at].values.to_numpy()
    return pa.decompress(batch["data"][at].as_py(), int(sizes.sum()), "zstd", asbytes=True), sizes


def double(names: np.ndarray, length: int, target: int) -> np.ndarray:
    """From names of all strings of ``length`` to names of those of ``target`` that start at the same places.

    A string of twice the length is named by its halves; the last step takes two halves that overlap.
    """
    while length < target:
        offset = min(length, target - length)
        names = (names[:-offset] ^ names[:-offset] >> np.uint64(29)) * MIX + names[offset:]
        length += offset
    return names


def ranges_of(blocks: DataFrame) -> int:
    """Into how many ranges the keys of stored blocks are cut."""
    return key_ranges(blocks.agg(F.sum(F.length("data"))).first()[0])


def elsewhere(blocks: DataFrame, find: Callable[[pa.RecordBatch, int], np.ndarray], name: str, slices: int) -> DataFrame:
    """Add a column with the answers for the keys that ``find`` gives for each block, compared in ``slices`` ranges.

    ``read_answers`` turns it into one number for each of these keys: the block in which
    the key also occurs (its own, if it has the key twice and no other has it), or 0.
    """
    asked_type = T.StructType.fromDDL("slice int, kind int, block long, keys binary, values array<binary>")
    asked_schema = to_arrow_schema(asked_type)
    schema = T.StructType.fromDDL("slice int, block long, answers binary")
    arrow = to_arrow_schema(schema)

    def send(batches):
        for batch in given_back(batches):
            for i in range(batch.num_rows):
                keys, times = np.unique(find(batch, i), return_counts=True)
                if len(keys):
                    yield pa.RecordBatch.from_pylist(
                        ask(keys, [(times > 1).astype(np.uint8)], slices, 0, batch["block"][i].as_py()), asked_schema)

    def answer(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["block"])
        keys = [unpack_keys(r["keys"]) for r in rows]
        twice = np.concatenate([unpack(r["values"][0], np.uint8) for r in rows]) > 0
        block = np.repeat([r["block"] for r in rows], [len(k) for k in keys])
        order = np.argsort(np.concatenate(keys), kind="stable")  # a key's blocks stay in ascending order
        in_order = np.concatenate(keys)[order]
        first = np.flatnonzero(np.diff(in_order, prepend=~in_order[:1]))
        times = np.diff(first, append=len(order))
        found = np.repeat(block[order[first]], times)  # the first block that has the key ...
        several = times > 1
        found[first] = np.where(several, block[order[np.minimum(first + 1, len(order) - 1)]],
                                np.where(twice[order[first]], block[order[first]], 0))  # ... or, for itself, the next
        answers = np.empty(len(order), np.int64)
        answers[order] = found
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.Table.from_pylist([{"slice": r["slice"], "block": r["block"], "answers": pack(a)}
                                     for r, a in zip(rows, np.split(answers, cuts), strict=True)], arrow)

    answers = (blocks.mapInArrow(send, asked_type).groupBy("slice").applyInArrow(answer, schema)
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slice", "answers"))).alias(name)))
    return blocks.join(saved(answers), "block", "left")


def read_answers(answers: pa.Scalar, keys: np.ndarray) -> np.ndarray:
    """For each of a block's keys, the block in which it also occurs, or 0."""
    if not answers.is_valid:
        return np.zeros(len(keys), np.int64)
    _, of = np.unique(keys, return_inverse=True)
    return np.concatenate([unpack(a["answers"].as_py(), np.int64) for a in answers])[of]


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Which places lie in a string of ``length`` that begins at a marked place."""
    change = np.zeros(len(starts) + length, np.int8)
    place = np.flatnonzero(starts)
    change[place] += 1
    change[place + length] -= 1
    return np.cumsum(change[:len(starts)], dtype=np.int16) > 0  # at most ``length`` strings lie over a place


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return edges[::2], edges[1::2]
