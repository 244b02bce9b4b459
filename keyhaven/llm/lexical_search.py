"""Rank documents for text queries by the rare words they share.

A word's weight in a document depends on how often it occurs there and on the document's length, the
latter only through a whole number m.  So documents are grouped by m into strata, and a word's impact is
computed once for each stratum and number of occurrences.  The highest impact of a word in a stratum
bounds what the stratum's documents can score.  For each query a task visits the strata with the
highest bounds first, and stops at the first that cannot beat the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.common import map_batches, saved, text_bytes, word_blocks
from keyhaven.llm.decontaminate import words_of
from keyhaven.llm.keys import given_back

TOP = 10
#: Bytes of query text whose words and weights are broadcast together.
BLOCK_BYTES = 1 << 20
#: Entries (words x documents) of the impacts that a task holds at a time.
_CELLS = 4 << 20
_NO_ID = (1 << 63) - 1


def _term_counts(data: bytes) -> Counter:
    """How often each term occurs; long texts are counted in parts."""
    if len(data) <= 1 << 20:
        return Counter(words_of(data))
    made = Counter()
    for words in word_blocks(data):
        made.update(words_of(b" ".join(words)))
    return made


class Queries:
    """The distinct terms of a block of queries, numbered."""

    def __init__(self, texts: Iterator[tuple[object, bytes]]):
        self.numbers: dict[bytes, int] = {}
        terms: dict[object, set[int]] = {}
        for item, data in texts:
            terms.setdefault(item, set()).update(self.numbers.setdefault(t, len(self.numbers)) for t in _term_counts(data))
        self.items = [item for item, own in terms.items() if own]
        self.terms = [np.array(sorted(terms[item])) for item in self.items]


def _count(docs: DataFrame, queries) -> DataFrame:
    """Each document's length in terms, the queries' terms in it and their occurrences, written once.

    ``place`` deals documents of one length to several tasks.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), text_bytes().alias("data"))

    def step(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        numbers, sizes, terms, times = queries.value.numbers, [], [], []
        for data in batch["data"]:
            counts = _term_counts(data.as_buffer().to_pybytes())
            known = [t for t in counts if t in numbers]
            sizes.append(counts.total())
            terms.append([numbers[t] for t in known])
            times.append([counts[t] for t in known])
        return {"doc_id": batch["doc_id"], "place": pa.array(range(len(sizes)), pa.int32()), "size": pa.array(sizes, pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int64()))}

    return saved(map_batches(rows, step, "doc_id long, place int, size long, terms array<int>, times array<long>"))


class Best:
    """The best documents for each query so far: highest score first, then lowest id."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.ids, self.scores = ([np.zeros(0, np.int64)] * queries for _ in range(2))
        self.needed = np.ones(queries, np.int64)  # a lower score is out

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.needed[query]
        if good.any():
            ids = np.concatenate([self.ids[query], ids[good]])
            scores = np.concatenate([self.scores[query], scores[good]])
            first = np.lexsort((ids, -scores))[:self.top]
            self.ids[query], self.scores[query] = ids[first], scores[first]
            if len(first) == self.top:
                self.needed[query] = scores[first[-1]]


def _visit(docs: pa.RecordBatch, terms: list[np.ndarray], weights: np.ndarray, best: Best) -> None:
    """Score documents that are sorted by ``m``, stratum by stratum in the order of each query's bounds."""
    ids, m = docs["doc_id"].to_numpy(), docs["m"].to_numpy()
    starts = np.flatnonzero(np.diff(m, prepend=-1))
    sizes = np.diff(docs["terms"].offsets.to_numpy())
    stratum = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(m)))
    term, doc = docs["terms"].flatten().to_numpy(), np.repeat(np.arange(len(m)), sizes)
    times, kind = np.unique(docs["times"].flatten().to_numpy(), return_inverse=True)
    impact = 10 ** 9 * times // (1000 * times + 8 * m[starts, None])
    scores = np.zeros((len(weights), len(m)), np.int64)
    scores[term, doc] = weights[term] * impact[stratum[doc], kind]
    highest = np.maximum.reduceat(scores, starts, axis=1)
    ends = np.append(starts[1:], len(m))
    for query, own in enumerate(terms):
        bounds = highest[own].sum(0)
        for s in np.argsort(-bounds, kind="stable"):
            if bounds[s] < best.needed[query]:
                break
            best.add(query, ids[starts[s]:ends[s]], scores[own, starts[s]:ends[s]].sum(0))


def _search_block(docs: DataFrame, texts: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    queries = Queries((r.item_id, bytes(r.data)) for r in texts.toLocalIterator())
    schema = T.StructType([texts.schema["item_id"], *T.StructType.fromDDL("rank int, doc_id long, score long")])
    if not queries.items:
        return spark.createDataFrame([], schema)
    counted = _count(docs, spark.sparkContext.broadcast(queries))
    n, total = counted.where("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
    if not n:
        return spark.createDataFrame([], schema)
    weights = np.full(len(queries.numbers), math.floor(1000 * math.log(2 * n + 2)), np.int64)
    for term, holders in counted.select(F.explode("terms")).groupBy("col").count().collect():  # a row for each query term
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * holders + 1)))
    known = spark.sparkContext.broadcast((queries.terms, weights))
    strata = (counted.where(F.size("terms") > 0)
              .withColumn("m", 10 + F.expr(f"cast(90 * size as decimal(38, 0)) * {n} div {total}"))
              .repartitionByRange("m", "place").sortWithinPartitions("m"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = known.value
        best, rows = Best(len(terms), top), max(1, _CELLS // len(weights))
        for batch in given_back(batches):
            for start in range(0, batch.num_rows, rows):
                _visit(batch.slice(start, rows), terms, weights, best)
        found = [len(ids) for ids in best.ids]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(terms)), found)), pa.array(np.concatenate(best.ids)),
                                          pa.array(np.concatenate(best.scores))], names=["query", "doc_id", "score"])

    items = spark.createDataFrame(list(enumerate(queries.items)), T.StructType([T.StructField("query", T.LongType()), schema[0]]))
    found = strata.select("doc_id", "m", "terms", "times").mapInArrow(run, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return found.join(items, "query").select(*schema.fieldNames())


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each query that score above 0.

    ``docs`` has a whole-number ``doc_id`` and ``text``, ``queries`` have ``item_id`` and ``text``.  Terms are
    lower-cased runs of letters and digits.  Equal scores rank by ``doc_id``, a missing one last; repeated
    rows are documents of their own.  Queries that share an ``item_id`` are one, with the terms of all.
    Texts without terms, null or not, match nothing and don't count as documents.
    """
    texts = queries.select("item_id", text_bytes().alias("data"))
    size = texts.agg(F.sum(F.length("data") + 64)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = None
    for block in range(blocks):
        own = _search_block(docs, texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), top)
        found = own if found is None else found.unionAll(own)
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
