"""Document fingerprints from spot signatures.

A signature is a chain: a common word (an anchor) and the content words that follow it.  Common
words are spread evenly over running text and are rare in menus and boilerplate, so a text's
set of chains stands for its prose and changes only where the text changes.  Two texts are
as alike as their sets (Jaccard).  The ratio of the set sizes bounds that likeness, so sets of
very different length are told apart without being compared.
"""

from __future__ import annotations

import base64
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.common import map_batches, saved, text_bytes
from keyhaven.llm.decontaminate import words_of

#: Very common words of English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was with
das dem den der des die ein eine er es ist mit nicht sie und von zu
au ce dans du en est et il la le les pas pour que qui un une
con de del el las lo los no para por se su una y""".split()
_ANCHOR_HASHES = np.unique(np.array([crc32(w.encode()) for w in ANCHORS], np.uint64))
CHAIN = 2
#: A stretch without common words is anchored at every word this far from the last anchor.
STRIDE = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)


def signatures(data: bytes) -> np.ndarray:
    """The sorted set of a UTF-8 text's signatures, as 32-bit hashes; empty only without words."""
    words = words_of(data)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    at = np.searchsorted(_ANCHOR_HASHES, hashes)
    common = _ANCHOR_HASHES[np.minimum(at, len(_ANCHOR_HASHES) - 1)] == hashes
    place = np.arange(len(words))
    last = np.maximum.accumulate(np.where(common, place, 0)) if len(words) else place
    anchors = np.flatnonzero((place - last) % STRIDE == 0)
    content = np.flatnonzero(~common)
    following = np.concatenate([hashes[content], np.zeros(CHAIN, np.uint64)])
    first = np.searchsorted(content, anchors, "right")
    chain = hashes[anchors]
    for step in range(CHAIN):
        chain = (chain ^ chain >> np.uint64(29)) * _MIX + following[first + step]
    return np.unique((chain * _MIX >> np.uint64(32)).astype("<u4"))


def likeness(left: np.ndarray, right: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 without a comparison if it can't reach ``at_least``."""
    small, large = sorted((len(left), len(right)))
    if not large:
        return 1.0
    if small < at_least * large or not small:
        return 0.0
    both = small + large - len(np.union1d(left, right))
    return both / (small + large - both)


def as_text(prints: np.ndarray) -> str:
    return base64.b64encode(prints.tobytes()).decode()


def similar_documents(docs: DataFrame, at_least: float = 0.5) -> DataFrame:
    """All pairs of documents whose signature sets have a likeness of ``at_least`` (above 0, below 1).

    Returns ``left``, ``right`` and ``likeness``.  Documents with equal sets are each paired with the
    one of the smallest ``doc_id``, which alone stands for them in the pairs with others.  ``doc_id``
    is unique; rows without one are left out.

    Sets are partitioned by length so that similar ones lie in the same partition or in neighbours.
    There they meet by their rarest signatures, of which similar sets share one at least.
    """
    def find(batch: pa.RecordBatch) -> dict:
        made = [signatures(x.as_buffer().to_pybytes()).astype(np.int64) for x in batch["data"]]
        return {"doc_id": batch["doc_id"], "prints": pa.array(made, pa.list_(pa.int64()))}

    rows = docs.where("doc_id is not null").select("doc_id", text_bytes().alias("data"))
    id_field = T.StructField("doc_id", rows.schema["doc_id"].dataType)
    sets = saved(map_batches(rows, find, T.StructType([id_field, T.StructField("prints", T.ArrayType(T.LongType()))])))
    groups = saved(sets.groupBy("prints").agg(F.min("doc_id").alias("first")))
    equal = (sets.join(groups, "prints").where("doc_id != first")
             .select(F.col("first").alias("left"), F.col("doc_id").alias("right"), F.lit(1.0).alias("likeness")))

    size = F.size("prints")
    each = groups.select("first", size.alias("size"), F.explode("prints").alias("signature"))
    rarity = each.groupBy("signature").agg(F.count(F.lit(1)).alias("held"))
    # Similar sets share at_least * size signatures, so one of those is among the rarest of this number.
    enough = F.col("size") - F.ceil(F.col("size") * at_least - 1e-9) + 1
    rarest = saved(each.join(rarity, "signature")
                   .groupBy("first", "size").agg(F.sort_array(F.collect_list(F.struct("held", "signature"))).alias("all"))
                   .select("first", "size", F.explode(F.slice("all", F.lit(1), enough.cast("int"))).alias("one"))
                   .where("one.held > 1")
                   .select("first", "size", "one.signature",
                           F.floor(F.log("size") / float(-np.log(at_least)) + 1e-9).alias("part")))
    small = rarest.select(F.col("first").alias("left"), F.col("size").alias("small"), "signature",
                          F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    large = rarest.select(F.col("first").alias("right"), F.col("size").alias("large"), "signature", "part")
    met = (small.join(large, ["part", "signature"])
           .where((F.col("small") >= F.col("large") * at_least - 1e-9)
                  & ((F.col("small") < F.col("large")) | (F.col("small") == F.col("large")) & (F.col("left") < F.col("right"))))
           .select("left", "right").distinct())

    def compare(batch: pa.RecordBatch) -> dict:
        pairs = zip(batch["a"], batch["b"], strict=True)
        alike = [likeness(a.values.to_numpy(), b.values.to_numpy(), at_least) for a, b in pairs]
        return {"left": batch["left"], "right": batch["right"], "likeness": pa.array(alike, pa.float64())}

    texts = (met.join(groups.select(F.col("first").alias("left"), F.col("prints").alias("a")), "left")
             .join(groups.select(F.col("first").alias("right"), F.col("prints").alias("b")), "right")
             .select("left", "right", "a", "b"))
    return map_batches(texts, compare, equal.schema).where(F.col("likeness") >= at_least).unionByName(equal)


def compare_with_edits(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """Fingerprint every document and an edited copy of it that ends in the next document's words.

    The edited text has the last quarter of the document's code points (rounded down) replaced by as
    many from the start of the next document by ascending ``doc_id``, or all it has; the first
    document follows the last.  Returns ``doc_id``, ``n_chars``, ``edited`` (the text),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    ``doc_id`` is a whole number; a null one sorts first, and rows that share one are in the order
    of their texts.  The documents are dealt into slices of consecutive ids.  Each
    slice ends with a copy of the next one's first document, so every document meets
    its successor in one pass over sorted rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = slices or 4 * parts
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("long").alias("key"),
                       text_bytes().alias("data"))
    found = rows.agg(F.min("key").alias("low"), F.percentile_approx(
        "key", [i / slices for i in range(1, slices)] or [0.5], 10 * slices).alias("cuts")).first()
    if found["low"] is None:
        cuts = np.zeros(1, np.int64)
    else:
        cuts = np.unique(np.array([found["low"], *found["cuts"]], np.int64))
    dealt_schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(
        "key long, data binary, slice int, follows boolean")])

    def deal(batches):
        for batch in batches:
            key = batch["key"].to_numpy()
            own = np.searchsorted(cuts, key, "right") - 1
            starts = np.flatnonzero(cuts[own] == key)
            for take, part, follows in ((None, own, False), (starts, (own[starts] - 1) % len(cuts), True)):
                sent = batch if take is None else batch.take(pa.array(take))
                if sent.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [*sent.columns, pa.array(part, pa.int32()), pa.array(np.full(len(part), follows))],
                        names=dealt_schema.fieldNames())

    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(
        "n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")])

    def compare(batches):
        before = None  # slice, doc_id, text and signatures of the last document, which waits for its successor
        for batch in batches:
            made = []
            for doc_id, data, part, follows in zip(*(batch[c] for c in ("doc_id", "data", "slice", "follows")), strict=True):
                if follows.as_py() and (before is None or before[0] != part.as_py()):
                    continue  # a further row with the id that a slice begins with
                data = data.as_buffer().to_pybytes()
                text, prints = data.decode(), signatures(data)
                if before and before[0] == part.as_py():
                    made.append(_compared(*before[1:], text, prints))
                before = None if follows.as_py() else (part.as_py(), doc_id.as_py(), text, prints)
                if len(made) == 512:
                    yield pa.RecordBatch.from_pylist(made, arrow_schema)
                    made = []
            if made:
                yield pa.RecordBatch.from_pylist(made, arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    return (rows.mapInArrow(deal, dealt_schema).repartition(parts, "slice")
            .sortWithinPartitions("slice", "follows", "key", "data").mapInArrow(compare, schema))


def _compared(doc_id, text: str, prints: np.ndarray, next_text: str, next_prints: np.ndarray) -> dict:
    cut = len(text) // 4
    edited = text[:len(text) - cut] + next_text[:cut]
    edited_prints = signatures(edited.encode())
    return {"doc_id": doc_id, "n_chars": len(text), "edited": edited, "fingerprint": as_text(prints),
            "edited_fingerprint": as_text(edited_prints), "near_edited": likeness(prints, edited_prints),
            "near_next": likeness(prints, next_prints)}
