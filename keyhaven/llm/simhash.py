"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each says whether most of the hashes of the
document's word shingles have that bit set, so texts that share most shingles differ
in few bits.  Documents whose fingerprints differ in at most three bits are linked, and
linked documents form a component.

Links are found with an inverted index over byte positions.  Three differing bits touch
at most three of a fingerprint's eight bytes, so a linked pair shares at least five bytes
at their positions.  Entries are posted under four positions at a time: of the fourteen
posted sets, at least one lies within any five positions.  The members of a posting list
then tally the positional bytes they share, keep the pairs that reach five, and verify
those by their differing bits.  A list that is too long for one task is posted again,
under half of the bits that its members may still differ in.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.common import connected_components, map_batches, saved, text_bytes, word_blocks

#: Sets of four of eight slots: any three slots leave at least one of these sets whole.
SLOT_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
MAX_DISTANCE = 3
MIN_SHARED_BYTES = 8 - MAX_DISTANCE


def fingerprint(data: bytes, width: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of one UTF-8 text; 0 if it has no words."""
    digest = partial(xxhash.xxh64_intdigest, seed=seed)
    ones, total, words = np.zeros(64, np.int64), 0, []
    for block in word_blocks(data.lower()):
        words += block
        shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(width)), strict=False)]
        if shingles:
            hashes = np.fromiter(map(digest, shingles), "<u8", len(shingles))
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(shingles)
            words = words[len(shingles):]
    if not total and words:
        return digest(b" ".join(words))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0]) if total else 0


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``(doc_id, text_key, bits)`` for every row of ``docs``; null texts count as empty."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("text_key", T.LongType()), T.StructField("bits", T.LongType())])

    def step(batch: pa.RecordBatch) -> dict:
        bits = np.fromiter((fingerprint(x.as_buffer().to_pybytes(), width) for x in batch["data"]),
                           np.uint64, batch.num_rows)
        return {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "bits": pa.array(bits.view(np.int64))}

    data = text_bytes()
    return map_batches(docs.select("doc_id", F.xxhash64(data).alias("text_key"), data.alias("data")), step, schema)


def _masks(fixed: int, slot_bits: int) -> list[int]:
    """The bit masks that extend ``fixed`` by four of the eight slots of its free bits."""
    free = [b for b in range(64) if not fixed >> b & 1]
    slots = [sum(1 << b for b in free[i * slot_bits:(i + 1) * slot_bits]) for i in range(8)]
    return [fixed | sum(slots[i] for i in chosen) for chosen in SLOT_SETS]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _bucket_links(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint of one posting list to the first one of its component."""
    byte = prints.view(np.uint8).reshape(-1, 8)
    shared = np.zeros((len(prints), len(prints)), np.uint8)
    for position in range(8):
        shared += byte[:, position, None] == byte[None, :, position]
    near = shared >= MIN_SHARED_BYTES
    left, right = np.nonzero(near)
    near[left, right] = np.bitwise_count(prints[left] ^ prints[right]) <= MAX_DISTANCE
    first = np.arange(len(prints))
    while True:
        lower = np.where(near, first[None, :], len(prints)).min(axis=1)
        if (lower == first).all():
            break
        first = lower
    moved = np.flatnonzero(first != np.arange(len(prints)))
    return prints[moved], prints[first[moved]]


def links(prints: DataFrame, bucket_rows: int = 512) -> DataFrame:
    """Pairs ``(a, b)`` that connect the distinct fingerprints ``bits`` within three bits of each other.

    Not every close pair is returned, but every two close fingerprints are connected
    through returned pairs.  Posting lists of more than ``bucket_rows`` entries are posted
    again under more bits until they fit; at the last level a list has 16 entries at most.
    """
    spark = prints.sparkSession

    def step(batch: pa.RecordBatch) -> dict:
        found = [_bucket_links(np.sort(np.array(x, np.int64)).view(np.uint64)) for x in batch["members"].to_pylist()]
        return {name: pa.array(np.concatenate([f[i] for f in found]).view(np.int64)) for i, name in enumerate("ab")}

    masks = [0]
    posted = prints.select("bits", F.lit(0).cast("long").alias("mask"))
    found = None
    for slot_bits in (8, 4, 2, 1):
        wider = [(_signed(m), _signed(n)) for m in masks for n in _masks(m, slot_bits)]
        masks = sorted({n & (1 << 64) - 1 for _, n in wider})
        if slot_bits == 8:
            every = F.array(*(F.lit(n) for _, n in wider))
            posted = posted.select("bits", F.explode(every).alias("mask"))
        else:
            steps = spark.createDataFrame(wider, "mask long, wider long")  # at most 14 ** 4 rows
            posted = posted.join(F.broadcast(steps), "mask").select("bits", F.col("wider").alias("mask"))
        posted = posted.withColumn("key", F.col("bits").bitwiseAND(F.col("mask"))).distinct()
        long_lists = saved(posted.groupBy("mask", "key").count().where(F.col("count") > bucket_rows).drop("count"))
        members = (posted.join(long_lists, ["mask", "key"], "left_anti").groupBy("mask", "key")
                   .agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1).select("members"))
        pairs = map_batches(members, step, "a long, b long")
        found = pairs if found is None else found.union(pairs)
        if long_lists.isEmpty():
            break
        posted = saved(posted.join(long_lists, ["mask", "key"], "left_semi").select("bits", "mask"))
    return found


def components(prints: DataFrame, bucket_rows: int = 512) -> DataFrame:
    """``(bits, root, component_id)``: the component of each distinct fingerprint and its smallest doc_id."""
    nodes = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    labels = saved(connected_components(links(nodes, bucket_rows)))
    member = labels.union(labels.select("root", "root").distinct())
    lowest = saved(member.join(nodes, member.node == nodes.bits).groupBy("root").agg(F.min("first").alias("lowest")))
    member = member.join(lowest, "root").select(F.col("node").alias("bits"), "root", "lowest")
    alone = F.col("root").isNull()
    return saved(nodes.join(member, "bits", "left")
                 .select("bits", F.coalesce("root", "bits").alias("root"),
                         F.when(alone, F.col("first")).otherwise(F.col("lowest")).alias("component_id")))


def near_duplicates(docs: DataFrame, width: int = 3, bucket_rows: int = 512) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints at most
    three bits apart.  Null and empty texts share the fingerprint zero.  Repeated rows each
    get their row.  A component whose documents all lack an id has a null ``component_id``.
    """
    prints = saved(fingerprints(docs, width))
    return (prints.join(components(prints, bucket_rows), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, bucket_rows: int = 512) -> DataFrame:
    """Keep one whole row of each component of near-duplicates: the one with the smallest doc_id.

    Of rows that tie in doc_id and text, one stays.  All columns of ``docs`` are kept.
    """
    prints = saved(fingerprints(docs, width))
    first = (prints.join(components(prints, bucket_rows), "bits").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("root").agg(F.min(F.struct("text_key", "doc_id")).alias("first")))
    kept = saved(first.select(F.concat_ws(":", "first.text_key", "first.doc_id").alias("_key")))
    rows = docs.select(F.struct("*").alias("_row"),
                       F.concat_ws(":", F.xxhash64(text_bytes()), F.col("doc_id")).alias("_key"))
    nth = F.row_number().over(Window.partitionBy("_key").orderBy(F.to_json("_row")))
    return rows.join(kept, "_key").withColumn("_nth", nth).where("_nth = 1").select("_row.*")
