"""Writing snapshot tables to a target folder and reading them back.

Each write goes to a fresh version folder ``<target>/<table>/v-<run id>``;
only after every file of that version is written does a small pointer file
``<target>/<table>/_LATEST`` name it.  Readers follow the pointer, so a reader
sees either the previous version or the new one, never a half-written table,
and nothing previously written is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = "_LATEST"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file beside ``path`` and rename it over ``path``, so readers find the old text or the new."""
    fs, new = _fs(spark, f"{path}-{uuid.uuid4().hex}")
    out = fs.create(new, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    how = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(how, 1)
    options[0] = how.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(new, hadoop.Path(path), options)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine().strip()
    finally:
        reader.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, asked of the file system that holds it."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isFile()


def read_pointer(spark: SparkSession, path: str) -> str | None:
    """The text of a pointer file, or None when there is none yet."""
    fs, p = _fs(spark, path)
    return _read_text(spark, path) if fs.exists(p) else None


def write_table(df: DataFrame, target: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` and point readers at it; returns the version path."""
    version = f"{target.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.parquet(version)
    _write_text(df.sparkSession, f"{target.rstrip('/')}/{name}/{POINTER}", version)
    return version


def link_table(spark: SparkSession, path: str, target: str, name: str) -> None:
    """Let readers of table ``name`` under ``target`` read the one at ``path``, which is not copied."""
    _write_text(spark, f"{target.rstrip('/')}/{name}/{POINTER}", path)


def read_table(spark: SparkSession, target: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The latest written version of table ``name``, with a declared schema when given."""
    version = _read_text(spark, f"{target.rstrip('/')}/{name}/{POINTER}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def write_snapshot(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Persist every table and read each back with its declared schema.

    Returns one row per table: its name and the number of rows read back.
    """
    counts = []
    for name, df in tables.items():
        write_table(df, target, name)
        back = read_table(df.sparkSession, target, name, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
