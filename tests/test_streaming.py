"""Streaming jobs equal their batch forms, whatever the batch boundaries, stops and restarts."""

import json
import os
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyhaven import jobs
from keyhaven.operators import changes, cleanse
from keyhaven.sources.tables import Tables
from keyhaven.streaming import jobs as streams


def _split(table_path, out_dir, prefix, order, parts):
    """Write a table as ``parts`` files in arrival order; returns the file paths in order."""
    table = pq.read_table(table_path).sort_by([(order, "ascending")])
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def data(spark):
    from conftest import data_root
    d = os.path.join(data_root(), "sf0.01")
    return d, Tables(spark, d)


def _arrive(paths, landing, count):
    """Move the first ``count`` prepared files into the landing folder (hard links keep it cheap)."""
    for p in paths[:count]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_feed_intake_survives_restarts(spark, data, tmp_path):
    d, t = data
    prepared, landing = tmp_path / "prepared", tmp_path / "landing"
    prepared.mkdir()
    landing.mkdir()
    paths = _split(os.path.join(d, "listing_feed.parquet"), str(prepared), "listing_feed", "received_at", 5)
    sink, ckpt = str(tmp_path / "staged"), str(tmp_path / "ckpt")
    _arrive(paths, str(landing), 2)
    streams.feed_intake(spark, str(landing), sink, ckpt, files_per_batch=1)
    _arrive(paths, str(landing), 5)
    got = streams.feed_intake(spark, str(landing), sink, ckpt, files_per_batch=2)
    expected = cleanse.feed_rows(t.listing_feed)
    assert _multiset(got) == _multiset(expected)


@pytest.fixture(scope="module")
def change_files(data, tmp_path_factory):
    d, _ = data
    prepared = tmp_path_factory.mktemp("changes")
    return _split(os.path.join(d, "change_event.parquet"), str(prepared), "change_event", "ingest_time", 4)


def test_streamed_deal_state_equals_batch(spark, data, change_files, tmp_path):
    _, t = data
    landing = tmp_path / "landing"
    landing.mkdir()
    _arrive(change_files, str(landing), 1)
    streams.deal_state(spark, t.deal, str(landing), str(tmp_path / "work"))
    _arrive(change_files, str(landing), 4)
    got = streams.deal_state(spark, t.deal, str(landing), str(tmp_path / "work"))
    expected = changes.deal_state_from_changes(t.deal, changes.deal_change_rows(t.change_event)[0])
    assert _multiset(got) == _multiset(expected)


def test_streamed_accrual_equals_batch(spark, data, change_files, tmp_path):
    _, t = data
    landing = tmp_path / "landing"
    landing.mkdir()
    _arrive(change_files, str(landing), 2)
    streams.commission_accrual(spark, t.deal, t.employee, str(landing), str(tmp_path / "work"))
    _arrive(change_files, str(landing), 4)
    got = streams.commission_accrual(spark, t.deal, t.employee, str(landing), str(tmp_path / "work"))
    expected = changes.accrue_commissions(t.deal, t.employee, changes.deal_change_rows(t.change_event)[0])
    assert _multiset(got) == _multiset(expected)
    assert got.groupBy("transaction_id").count().filter("count > 1").count() == 0


def test_streamed_conversion_equals_batch(spark, data, change_files, tmp_path):
    _, t = data
    landing = tmp_path / "landing"
    landing.mkdir()
    _arrive(change_files, str(landing), 2)
    streams.lead_conversion(spark, t.client_lead, t.client, str(landing), str(tmp_path / "work"))
    _arrive(change_files, str(landing), 4)
    got = streams.lead_conversion(spark, t.client_lead, t.client, str(landing), str(tmp_path / "work"))
    expected = changes.convert_leads(t.client_lead, t.client, changes.lead_change_rows(t.change_event)[0])
    assert _multiset(got) == _multiset(expected)
    assert got.groupBy("email").count().filter("count > 1").count() == 0


def test_streamed_funnel_equals_batch(spark, data, change_files, tmp_path):
    _, t = data
    landing = tmp_path / "landing"
    landing.mkdir()
    _arrive(change_files, str(landing), 3)
    streams.lead_source_funnel(spark, t.client_lead, str(landing), str(tmp_path / "work"))
    _arrive(change_files, str(landing), 4)
    got = streams.lead_source_funnel(spark, t.client_lead, str(landing), str(tmp_path / "work"))
    latest = streams.lead_status_from_changes(changes.lead_change_rows(t.change_event)[0])
    expected = streams.funnel_from_status(t.client_lead, latest)
    assert _multiset(got) == _multiset(expected)


def test_late_redelivery_adds_nothing(spark, data, tmp_path):
    d, t = data
    prepared, landing = tmp_path / "prepared", tmp_path / "landing"
    prepared.mkdir()
    landing.mkdir()
    paths = _split(os.path.join(d, "listing_feed.parquet"), str(prepared), "listing_feed", "received_at", 2)
    # A later file that redelivers the first 50 rows of the first file (same source_seq, same content).
    copies = os.path.join(str(prepared), "listing_feed-999.parquet")
    pq.write_table(pq.read_table(paths[0]).slice(0, 50), copies)
    sink, ckpt = str(tmp_path / "staged"), str(tmp_path / "ckpt")
    _arrive(paths, str(landing), 2)
    streams.feed_intake(spark, str(landing), sink, ckpt)
    _arrive([copies], str(landing), 1)
    got = streams.feed_intake(spark, str(landing), sink, ckpt)
    assert _multiset(got) == _multiset(cleanse.feed_rows(t.listing_feed))


def _events(spark, entity, rows):
    """Made-up changes: id, changed row, op and payload."""
    made = [(i, entity, op, key, datetime(2025, 1, 1) + timedelta(hours=i), datetime(2025, 1, 9), json.dumps(payload))
            for i, key, op, payload in rows]
    return spark.createDataFrame(made, streams.CHANGE_SCHEMA)


def _in_turns(events, batches, job, folder):
    """Let the changes with the given ids arrive one batch after the other; the job's result after each."""
    for ids in batches:
        events.filter(F.col("change_id").isin(ids)).coalesce(1).write.mode("append").parquet(str(folder / "landing"))
        yield _multiset(job(str(folder / "landing"), str(folder / "work")))


def test_late_changes_move_and_cancel_conversions(spark, tmp_path):
    leads = spark.createDataFrame([(1, "new"), (2, "new"), (3, "new")], "lead_id long, lead_status string")
    clients = spark.createDataFrame([("known",)], "email string")
    lead = lambda email, status="converted": {"first_name": "A", "last_name": "B", "phone": "1", "email": email, "lead_status": status}
    events = _events(spark, "client_lead", [
        (3, 1, "update", lead("y")), (5, 1, "update", lead("x")),       # the late change 3 converts with another email
        (7, 2, "update", lead("x")), (6, 2, "update", lead(None)),      # 6 converts without an email, so 7 does not convert
        (60_000, 3, "update", lead("z")), (9, 3, "update", lead("w", "contacted")), (120_000, 3, "update", lead("known"))])
    turns = list(_in_turns(events, [[5, 7, 60_000], [5, 3], [6], [9, 120_000]],
                           lambda source, work: streams.lead_conversion(spark, leads, clients, source, work, "*.parquet"), tmp_path))
    assert [[r[4] for r in turn] for turn in turns] == [["x", "z"], ["y", "x", "z"], ["y", "z"], ["y", "z"]]
    assert turns[-1] == _multiset(changes.convert_leads(leads, clients, changes.lead_change_rows(events)[0]))


def test_a_late_change_cancels_an_accrual(spark, tmp_path):
    deals = spark.createDataFrame([(1, "pending"), (2, "pending")], "transaction_id long, status string") \
        .withColumn("commission", F.lit(None).cast("struct<commission_id:bigint>"))
    agents = spark.createDataFrame([(1, Decimal("3.00"))], "employee_id long, commission_rate decimal(4,2)")
    deal = lambda status: {"status": status, "listing_agent_id": 1, "transaction_amount": "500000"}
    events = _events(spark, "deal", [(5, 1, "update", deal("completed")), (4, 1, "insert", deal("completed")),
                                     (8, 2, "update", deal("completed")), (60_000, 1, "update", deal("pending")),
                                     (70_000, 1, "update", deal("completed"))])
    turns = list(_in_turns(events, [[5, 8], [4], [4, 8], [70_000], [60_000]],
                           lambda source, work: streams.commission_accrual(spark, deals, agents, source, work, "*.parquet"), tmp_path))
    assert [[r[:2] for r in turn] for turn in turns] == [[(1, 5), (2, 8)], [(2, 8)], [(2, 8)], [(2, 8)], [(1, 70_000), (2, 8)]]
    assert turns[-1] == _multiset(changes.accrue_commissions(deals, agents, changes.deal_change_rows(events)[0]))


STREAMS = [jobs.stream_feed_intake, jobs.stream_deal_state, jobs.stream_commission_accrual, jobs.stream_lead_conversion,
           jobs.stream_lead_source_funnel]


def test_tables_can_be_files_or_folders(spark, tmp_path):
    from conftest import data_root
    files = os.path.join(data_root(), "sf0.001")
    for name in ("listing_feed", "change_event", "deal", "employee", "client", "client_lead"):
        table = spark.read.parquet(os.path.join(files, f"{name}.parquet"))
        table.repartition(2).write.parquet(str(tmp_path / (f"{name}.parquet" if name == "change_event" else name)))
    for job in STREAMS:
        rows = _multiset(job(spark, files))
        assert rows and _multiset(job(spark, str(tmp_path))) == rows, job.__name__
    with pytest.raises(FileNotFoundError):
        jobs.stream_feed_intake(spark, str(tmp_path / "deal"))
