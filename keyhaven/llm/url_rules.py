"""Judge urls by allow and block rules on hosts and paths.

A rule names a host and the start of a path; it fits the host, all its subdomains, and every
path that starts so.  A url is looked at from its host and from each parent domain: the
domain's labels in reverse order and then the path make a canonical key, and a rule is the
interval of all keys that begin with the rule's own key.  Such intervals nest and never
overlap otherwise.  One sorted sweep over interval ends and keys therefore finds the rule
that fits: the running count of open intervals is the height of the stack of active rules, and
its top is the last rule that opened at this height.

Everything is DataFrame functions: sorting, windows and equality joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 2)


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", slice_rows: int = 128) -> DataFrame:
    """``(row, host, path, rule, verdict)`` for every row of ``pages``, which has a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Of the rules that fit, the longest (host
    and path together) decides; ``rule`` is its host and path.  Where none fits, ``rule`` is null
    and the verdict is ``otherwise``.  Of rules that are equal but for their verdict, "block"
    wins; a rule without a host or verdict is ignored, and a null path is empty.

    Urls are swept once for each distinct host and path.  The urls below one domain are dealt
    into slices, each swept beside all rules of that domain.  A slice has at least as many
    urls as the domain has rules, so the repeated rules never outnumber the urls.
    """
    located = pages.select(F.struct("*").alias("row"), host_of(F.col("url")).alias("host"),
                           path_of(F.col("url")).alias("path"))
    known = (rules.where("host is not null and verdict is not null")
             .groupBy("host", F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max("verdict").alias("verdict"))
             .select(_reversed(F.col("host")).alias("domain"), F.col("path").alias("start"),
                     F.concat("host", "path").alias("rule"), "verdict"))

    labels = F.split(_reversed(F.col("host")), r"\.")
    seen = (located.select("host", "path").distinct()
            .select("host", "path", F.explode(F.transform(
                F.sequence(F.lit(1), F.size(labels)),
                lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))).alias("domain")))
    sizes = known.groupBy("domain").agg(F.count(F.lit(1)).alias("rules"))
    seen = seen.join(sizes, "domain")
    slices = seen.groupBy("domain").agg(
        F.ceil(F.count(F.lit(1)) / F.greatest(F.lit(slice_rows), F.max("rules"))).alias("slices"))
    seen = seen.join(slices, "domain").withColumn("slice", F.pmod(F.xxhash64("host", "path"), "slices"))
    known = (known.join(slices, "domain")
             .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))))

    # Keys are compared as bytes: 0xFF is no part of any UTF-8 text, so it closes an interval
    # after everything that begins with its rule.
    key = F.encode("start", "utf-8")
    decision = F.struct(F.length("rule").alias("length"), "rule", "verdict")
    nothing = F.lit(None).cast("string")
    # One column, or Spark keeps the rows where the joins by domain left them, all slices of a domain in one task.
    part = F.concat_ws("/", "slice", "domain").alias("part")
    sweep = (known.select(part, key.alias("key"), F.lit(1).alias("change"), decision.alias("open"),
                          nothing.alias("host"), nothing.alias("path"))
             .union(known.select(part, F.concat(key, F.unhex(F.lit("FF"))), F.lit(-1),
                                 F.when(F.lit(False), decision), nothing, nothing))
             .union(seen.select(part, F.encode("path", "utf-8"), F.lit(0),
                                F.lit(None).cast(known.select(decision.alias("d")).schema["d"].dataType),
                                "host", "path")))
    in_order = Window.partitionBy("part").orderBy("key", F.desc("change"))
    sweep = sweep.withColumn("height", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    # Closing a rule lowers the height to its parent's, which is still the last one opened there.
    same_height = Window.partitionBy("part", "height").orderBy("key", F.desc("change"))
    top = F.last("open", ignorenulls=True).over(same_height.rowsBetween(Window.unboundedPreceding, 0))
    best = (sweep.withColumn("top", top).where("change = 0 and height > 0")
            .groupBy("host", "path").agg(F.max("top").alias("best")))
    return (located.join(best, ["host", "path"], "left")
            .select("row", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")
