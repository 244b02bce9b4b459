"""Helpers shared by the training-data operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.session import checkpoint_dir

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and cut its lineage there.

    Later steps read the written rows, so every reader sees the same ones and a
    lost executor costs only the tasks it ran.
    """
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def frees_shuffles(frame: DataFrame) -> DataFrame:
    """``frame``, made so that a job which runs it deletes the files of its shuffles at the end.

    Without this they stay until the driver's JVM happens to collect garbage, which can be long after
    the next large shuffle.  It suits frames that run once, such as those that are saved.
    """
    conf, name = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return frame.select("*")  # a frame keeps the setting that it was made with
    finally:
        conf.set(name, before)


def text_bytes(name: str = "text") -> Column:
    """The UTF-8 bytes of a text column, null as empty."""
    return F.encode(F.coalesce(F.col(name).cast("string"), F.lit("")), "utf-8")


def map_batches(frame: DataFrame, step: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                schema: T.StructType | str) -> DataFrame:
    """Run ``step`` on every Arrow batch of ``frame``; it returns the columns of ``schema`` by name."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = step(batch)
                yield pa.RecordBatch.from_arrays([made[name] for name in names], names=names)

    return frame.mapInArrow(run, schema)


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``data`` (runs without ASCII white space) in lists of about ``size`` bytes.

    Texts of any length are split this way with a bounded number of word objects alive.
    """
    start = 0
    while start < len(data):
        if len(data) - start <= size:
            end = len(data)
        else:
            cut = _SPACE.search(data, start + size)
            end = cut.start() if cut else len(data)
        words = data[start:end].split()
        if words:
            yield words
        start = end


def connected_components(edges: DataFrame) -> DataFrame:
    """Label linked nodes with their group's smallest node: ``(a long, b long)`` to ``(node, root)``.

    The smallest nodes themselves have no row.  Alternates two steps until nothing
    changes: every node hangs its larger neighbours under its smallest neighbour,
    then its smaller neighbours too.  The number of turns grows with the logarithm
    of the longest chain.  The minima are written before they are joined back, so
    adaptive execution can split the links of a node that has very many.
    """
    links = saved(_directed(edges.select("a", "b")))
    mark = _mark(links)
    while True:
        larger = _hang(links, F.col("b") > F.col("a"))
        links = saved(_directed(_hang(larger, F.col("b") < F.col("a"))))
        now = _mark(links)
        if now == mark:
            break
        mark = now
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def _directed(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _hang(links: DataFrame, side: Column) -> DataFrame:
    """Link each node's neighbours on one ``side`` of it, and the node, to its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
    moved = both.where(side).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b")


def _mark(links: DataFrame) -> tuple:
    """A count and an order-free sum of hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
