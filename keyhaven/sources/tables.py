"""Reading the brokerage tables from a folder of Parquet files.

The folder can also be one that a job wrote: tables are then read in their latest version, and tables whose
children were written apart (as the feed load does) get their nested columns back.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keyhaven.operators.nested import FLAT_TABLES, flat_tables, with_children
from keyhaven.schema import FEED_SCHEMA
from keyhaven.sources.snapshot import POINTER, exists, is_file, read_pointer

SNAPSHOT_TABLES = (
    "office", "property_type", "employee", "client", "property",
    "appointment", "deal", "lease", "marketing_campaign", "client_lead",
)
LOADED_TABLES = (
    "office", "employee", "client", "client_role", "property_type", "property", "property_feature", "property_media",
    "appointment", "transaction", "commission", "lease", "payment_record", "marketing_campaign", "client_lead", "document",
)
FEED_TABLE = "listing_feed"
CHANGE_TABLE = "change_event"


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of one table: ``<dir>/<name>.parquet``, or a ``<dir>/<name>`` folder or its latest version."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    if exists(spark, single):
        return single
    folder = os.path.join(tables_dir, name)
    return read_pointer(spark, os.path.join(folder, POINTER)) or folder


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder and file pattern under which a stream finds a table's files; there must be some."""
    path = table_path(spark, tables_dir, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"{tables_dir} has no table {name}")
    return (tables_dir, f"{name}.parquet") if path == os.path.join(tables_dir, f"{name}.parquet") and is_file(spark, path) \
        else (path, "*.parquet")


def is_flat(spark: SparkSession, tables_dir: str) -> bool:
    """Whether a folder holds flat tables, as the feed load writes them."""
    return exists(spark, os.path.join(tables_dir, "transaction"))


class Tables:
    """Lazy, memoised access to the tables of one folder.

    ``Tables(spark, path).deal`` reads ``deal`` once per accessor; each read is
    an ordinary Parquet scan, so column pruning and filter pushdown still
    apply to every query that uses it.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in FLAT_TABLES and name not in self._cache and self.flat:
            _, own, _, child, _ = FLAT_TABLES[name]
            self._cache[name] = with_children(name, self.stored(own), self.stored(child))
        return self.stored(name) if name not in self._cache else self._cache[name]

    @cached_property
    def flat(self) -> bool:
        return is_flat(self.spark, self.tables_dir)

    def stored(self, name: str) -> DataFrame:
        """A table as it lies in the folder."""
        if name not in self._stored:
            reader = self.spark.read.schema(FEED_SCHEMA) if name == FEED_TABLE else self.spark.read
            self._stored[name] = reader.parquet(table_path(self.spark, self.tables_dir, name))
        return self._stored[name]

    def flat_tables(self) -> dict[str, DataFrame]:
        """All brokerage tables, each child table apart; a snapshot has no media and documents."""
        if self.flat:
            return {name: self.stored(name) for name in LOADED_TABLES}
        return flat_tables({name: self[name] for name in SNAPSHOT_TABLES})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
