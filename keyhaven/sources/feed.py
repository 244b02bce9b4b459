"""Reading the raw listing feed from CSV files as they arrive from the field.

Every column is read as text (values are parsed by the cleansing jobs), the
missing-value tokens become NULL, and each row gets a ``source_seq`` in
arrival order when the files carry none: files in name order, rows in file
order.  The numbering needs no global window over the rows: per-block row
counts (one small row per file and partition) give each block its offset,
joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.functions import parse
from keyhaven.schema import FEED_TEXT_COLUMNS

POSITION_BITS = 33  # monotonically_increasing_id holds the position in its partition in the low 33 bits


def read_feed_csv(spark: SparkSession, path: str, first_seq: int = 1, multi_line: bool = False) -> DataFrame:
    """The feed CSV(s) at ``path`` with NULL for missing tokens and a ``source_seq`` in arrival order.

    Files are numbered in name order and rows in file order.  Within a
    file, Spark's splits keep their byte order across partitions, so
    (file, partition, position) orders the rows; one small aggregate per
    (file, partition) gives each block its offset.  ``first_seq`` continues a
    numbering across batches.  ``received_at`` is the file's modification
    time.  Quoted fields may hold newlines only with ``multi_line`` (each file
    is then one split).  The numbering is deterministic for a given set of
    files, so the result can be written once and reused.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS])
    raw = (spark.read.schema(text_schema).option("header", True).option("escape", '"')
           .option("multiLine", multi_line).option("mode", "PERMISSIVE").csv(path)
           .select("*", F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_modification_time").alias("_mtime"))
           .withColumn("_mid", F.monotonically_increasing_id()))
    located = raw.withColumns({"_part": F.shiftright("_mid", POSITION_BITS),
                               "_pos": F.col("_mid").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))})
    blocks = located.groupBy("_file", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    # One row per (file, partition) block, so this ordered window is small whatever the data size.
    offsets = blocks.withColumn("_offset", F.sum("_n").over(Window.orderBy("_file", "_part")) - F.col("_n"))
    numbered = located.join(offsets.select("_file", "_part", "_p0", "_offset"), ["_file", "_part"])
    return numbered.select(
        (F.lit(first_seq) + F.col("_offset") + F.col("_pos") - F.col("_p0")).cast("bigint").alias("source_seq"),
        F.col("_mtime").cast("timestamp_ntz").alias("received_at"),
        *[parse.null_tokens(c).alias(c) for c in FEED_TEXT_COLUMNS])


def write_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write tables to a relational database through Spark's JDBC writer (one table per name)."""
    for name, df in tables.items():
        df.write.jdbc(url=url, table=name, mode=mode, properties=properties)
