"""Structured Streaming versions of the feed intake and the change jobs.

Sources are folders of Parquet files that arrive over time (``listing_feed*``
or ``change_event*`` files); each run processes what has arrived
(``availableNow``) and records its progress in a checkpoint folder, so a
stopped job restarts where it left off.

* The feed intake appends to a Parquet file sink (exactly-once through the
  sink's own commit log), de-duplicating ``source_seq`` in the state store
  without a watermark, so late rows are never dropped.
* The change jobs keep what they know of each key in the state store.  A batch
  appends the new rows of the keys it touched, and readers take the newest row
  of each key, so a replayed batch changes nothing.

Every derived value comes from the same functions as in the batch jobs, in
``change_id`` order: a late event is judged by the state it followed when it
was captured, and a result that it takes the reason from is withdrawn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven import schema
from keyhaven.functions import parse
from keyhaven.operators import changes
from keyhaven.sources.snapshot import exists

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("entity", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("entity_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()), T.StructField("ingest_time", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])


def _source(spark: SparkSession, source_dir: str, pattern: str, table_schema: T.StructType,
            files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(table_schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- feed intake

def feed_intake(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                pattern: str = "listing_feed*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Append newly arrived feed rows, one per ``source_seq``, to the staged feed at ``sink_dir``."""
    raw = _source(spark, source_dir, pattern, schema.FEED_SCHEMA, files_per_batch)
    clean = raw.select("source_seq", "received_at",
                       *[parse.null_tokens(F.col(c)).alias(c) for c in schema.FEED_TEXT_COLUMNS])
    deduped = clean.dropDuplicates(["source_seq"])
    _run(deduped.writeStream.format("parquet").option("path", sink_dir).outputMode("append"), checkpoint)
    return spark.read.schema(schema.FEED_SCHEMA).parquet(sink_dir)


# ---------------------------------------------------------------- keyed results

def append_versions(rows: DataFrame, path: str, version: int) -> None:
    """Append the new rows of some keys; a higher version replaces a lower one, and equal ones are the same rows."""
    rows.withColumn("version", F.lit(version).cast("bigint")).write.mode("append").parquet(path)


def latest_versions(spark: SparkSession, path: str, table_schema: T.StructType, *keys: str) -> DataFrame:
    """The newest row of each key, and its ``version``."""
    full = T.StructType([*table_schema.fields, T.StructField("version", T.LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    others = [c for c in full.names if c not in keys]
    newest = spark.read.schema(full).parquet(path).groupBy(*keys).agg(F.max_by(F.struct(*others), "version").alias("_w"))
    return newest.select(*keys, "_w.*")


def _publish(results: DataFrame, path: str, key: str) -> DataFrame:
    """Append the results that are new or differ from the published ones, and return all that hold.

    A result that no longer holds, because a late change took its reason away, is appended as NULL.
    """
    spark = results.sparkSession
    now = results.select(key, F.struct(*results.columns).alias("row"))
    table_schema = T.StructType([T.StructField(f.name, f.dataType) for f in now.schema])
    before = latest_versions(spark, path, table_schema, key)
    version = (before.agg(F.max("version")).first()[0] or 0) + 1
    changed = now.join(before.select(key, F.col("row").alias("_old")), key, "full") \
        .filter(~F.col("row").eqNullSafe(F.col("_old"))).select(key, "row")
    append_versions(changed, path, version)
    return latest_versions(spark, path, table_schema, key).filter(F.col("row").isNotNull()).select("row.*")


def _changes(spark: SparkSession, source_dir: str, pattern: str, files_per_batch: int | None, entity: str, key: str,
             fields) -> DataFrame:
    """The stream's readable changes of one entity."""
    stream = _source(spark, source_dir, pattern, CHANGE_SCHEMA, files_per_batch).filter(F.col("entity") == entity)
    return changes.parse_payload(stream, fields).filter(~F.col("_bad")).select(
        "change_id", "op", F.col("entity_id").alias(key), "event_time", *[name for name, _ in fields])


def _keep_latest(stream: DataFrame, key: str, work_dir: str) -> DataFrame:
    """Each key's last captured change; Spark's state store holds it, so late changes don't replace it."""
    others = [c for c in stream.columns if c != key]
    last = stream.groupBy(key).agg(F.max_by(F.struct(*others), "change_id").alias("_w")).select(key, "_w.*")
    path = os.path.join(work_dir, "latest")
    _run(last.writeStream.outputMode("update").foreachBatch(lambda rows, batch: append_versions(rows, path, batch)),
         os.path.join(work_dir, "checkpoint"))
    return latest_versions(stream.sparkSession, path, last.schema, key).drop("version")


def _keep_steps(stream: DataFrame, key: str, field: str, value: str, work_dir: str) -> DataFrame:
    """``changes.status_steps`` over all changes so far.

    The state store holds each key's changes in chunks of bounded size.  A batch rewrites the steps of the
    chunks that got changes, early or late, and reads no others; redelivered copies fall together.
    """
    spark, path = stream.sparkSession, os.path.join(work_dir, "steps")
    others = [c for c in stream.columns if c != key]
    chunks = stream.groupBy(key, changes.chunk_of().alias("chunk")).agg(F.collect_set(F.struct(*others)).alias("changes"))
    columns = T.StructType([f for f in stream.schema])

    def rewrite(rows: DataFrame, batch: int) -> None:
        history = rows.select(key, F.inline("changes")).dropDuplicates(["change_id"])
        append_versions(changes.status_steps(history, key, field, value), path, batch)

    _run(chunks.writeStream.outputMode("update").foreachBatch(rewrite), os.path.join(work_dir, "checkpoint"))
    steps = changes.status_steps(spark.createDataFrame([], columns), key, field, value)
    return latest_versions(spark, path, steps.schema, key, "chunk").drop("version")


def deal_state(spark: SparkSession, deal: DataFrame, source_dir: str, work_dir: str,
               pattern: str = "change_event*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Keep the deal table current from streamed deal changes; returns the current deal state."""
    stream = _changes(spark, source_dir, pattern, files_per_batch, "deal", "transaction_id", changes.DEAL_FIELDS)
    return changes.deal_state_from_changes(deal, _keep_latest(stream, "transaction_id", work_dir))


def commission_accrual(spark: SparkSession, deal: DataFrame, employee: DataFrame, source_dir: str, work_dir: str,
                       pattern: str = "change_event*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Accrue commissions as deal changes stream in; returns one commission per transaction."""
    stream = _changes(spark, source_dir, pattern, files_per_batch, "deal", "transaction_id", changes.DEAL_FIELDS)
    steps = _keep_steps(stream, "transaction_id", "status", "completed", work_dir)
    return _publish(changes.commissions_from_steps(deal, employee, steps), os.path.join(work_dir, "commissions"),
                    "transaction_id")


def lead_conversion(spark: SparkSession, client_lead: DataFrame, client: DataFrame, source_dir: str, work_dir: str,
                    pattern: str = "change_event*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Convert leads into clients as lead changes stream in; one client per email."""
    stream = _changes(spark, source_dir, pattern, files_per_batch, "client_lead", "lead_id", changes.LEAD_FIELDS)
    steps = _keep_steps(stream, "lead_id", "lead_status", "converted", work_dir)
    return _publish(changes.clients_from_steps(client_lead, client, steps), os.path.join(work_dir, "clients"), "email")


def lead_source_funnel(spark: SparkSession, client_lead: DataFrame, source_dir: str, work_dir: str,
                       pattern: str = "change_event*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Leads per channel and current status, with each lead's current status kept as streaming state."""
    stream = _changes(spark, source_dir, pattern, files_per_batch, "client_lead", "lead_id", changes.LEAD_FIELDS)
    latest = _keep_latest(stream.select("lead_id", "change_id", F.col("lead_status").alias("status")), "lead_id", work_dir)
    return funnel_from_status(client_lead, latest.select("lead_id", "status"))


def funnel_from_status(client_lead: DataFrame, latest: DataFrame) -> DataFrame:
    """Leads per source by current status.

    ``latest`` holds (lead_id, status) for every lead with a captured change:
    that status wins, even when NULL; other leads keep their stored status.
    Leads seen only in the changes have a NULL source, which is its own group.
    """
    stored = client_lead.select("lead_id", "lead_source", F.col("lead_status").alias("_stored"))
    changed = latest.select("lead_id", F.col("status").alias("_status"), F.lit(True).alias("_changed"))
    leads = stored.join(changed, "lead_id", "full").select(
        "lead_source", F.when(F.col("_changed"), F.col("_status")).otherwise(F.col("_stored")).alias("status"))
    status = F.col("status")
    grouped = leads.groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(F.coalesce(status == "contacted", F.lit(False))).alias("contacted"),
        F.count_if(F.coalesce(status == "qualified", F.lit(False))).alias("qualified"),
        F.count_if(F.coalesce(status == "converted", F.lit(False))).alias("converted"))
    rate = F.try_divide(F.col("converted").cast("decimal(30,0)") * 100, F.col("total_leads").cast("decimal(30,0)"))
    return grouped.withColumn("conversion_rate_pct", F.round(rate, 2).cast("double"))


def lead_status_from_changes(lead_changes: DataFrame) -> DataFrame:
    """Batch form of the streamed state: each changed lead's last captured status."""
    return lead_changes.groupBy("lead_id").agg(F.max_by(F.col("lead_status"), F.col("change_id")).alias("status"))
