"""CSV feed reading, keyed upsert, column defaults and the listing delete check."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feed_reference import na
from keyhaven.operators import changes, quality
from keyhaven.schema import FEED_TEXT_COLUMNS
from keyhaven.sources.feed import read_feed_csv
from keyhaven.sources.tables import Tables


def test_csv_feed_numbers_rows_in_file_order(spark, tmp_path):
    from conftest import data_root
    table = pq.read_table(os.path.join(data_root(), "sf0.01", "listing_feed.parquet")).to_pandas()
    table = table.sort_values("source_seq", kind="stable").reset_index(drop=True)
    parts = [table.iloc[:1000], table.iloc[1000:2000], table.iloc[2000:]]
    for i, part in enumerate(parts):
        part[list(FEED_TEXT_COLUMNS)].to_csv(tmp_path / f"feed-{i}.csv", index=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_feed_csv(spark, str(tmp_path), first_seq=100).orderBy("source_seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["source_seq"] for r in got] == list(range(100, 100 + len(table)))
    for r, (_, expected) in zip(got, table.iterrows()):
        for c in ("transaction_id", "mls_listing_number", "client_buyer_info", "list_price"):
            assert r[c] == na(expected[c]), (r["source_seq"], c)


def test_merge_by_key_first_and_last(spark):
    existing = spark.createDataFrame([(1, 0, "a", "x")], "k bigint, seq bigint, keep string, upd string")
    batch = spark.createDataFrame([(1, 5, "b", None), (2, 3, "c", "y"), (2, 4, "d", "z")],
                                  "k bigint, seq bigint, keep string, upd string")
    got = sorted(tuple(r) for r in changes.merge_by_key(existing, batch, "k", "seq", ["upd"]).collect())
    assert got == [(1, 0, "a", None), (2, 3, "c", "z")]
    absent = sorted(tuple(r) for r in changes.merge_by_key(existing, batch, "k", "seq").collect())
    assert absent == [(1, 0, "a", "x"), (2, 3, "c", "y")]


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, None)], "employee_id bigint, employment_status string")
    row = quality.apply_defaults(df, "employee").collect()[0]
    assert row["employment_status"] is None
    assert str(row["commission_rate"]) == "3.00"
    assert row["created_at"].isoformat() == "2024-12-31T00:00:00"


def test_property_delete_check(spark):
    from conftest import data_root
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    refs = {n: t[n] for n in ("appointment", "deal", "lease", "marketing_campaign", "client_lead")}
    got = {r["property_id"]: r["blocking_rows"] for r in quality.property_delete_check(t.property, refs).collect()}
    counts = {}
    for df in refs.values():
        for r in df.select("property_id").collect():
            if r[0] is not None:
                counts[r[0]] = counts.get(r[0], 0) + 1
    assert got == {pid: counts.get(pid, 0) for pid in got}
    assert set(got) == {r[0] for r in t.property.select("property_id").collect()}
    assert quality.property_delete_check(t.property, refs).filter(F.col("deletable") != (F.col("blocking_rows") == 0)) \
        .count() == 0
