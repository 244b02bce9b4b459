"""Jobs that write tables: what they return must match what can be read back."""

import json
import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyhaven import jobs
from keyhaven.schema import PRIMARY_KEY
from keyhaven.sources import snapshot
from keyhaven.sources.tables import LOADED_TABLES, SNAPSHOT_TABLES, Tables

KEYS = dict(zip(LOADED_TABLES, (
    "office_id", "employee_id", "client_id", "client_role_id", "type_id", "property_id", "feature_id", "media_id", "appointment_id",
    "transaction_id", "commission_id", "lease_id", "payment_id", "campaign_id", "lead_id", "document_id"), strict=True))


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables_dir():
    from conftest import data_root
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def loads(spark, tables_dir, tmp_path_factory):
    """The same feed loaded onto the snapshot, and again onto the result: two folders and the jobs' counts."""
    first, second = (str(tmp_path_factory.mktemp(n)) for n in ("first", "second"))
    counts = [jobs.load_feed_snapshot(spark, tables_dir, first).collect(),
              jobs.load_feed_snapshot(spark, tables_dir, second, stored_dir=first).collect()]
    return [(first, {r["item"]: r for r in counts[0]}), (second, {r["item"]: r for r in counts[1]})]


def test_feed_load_stores_whole_tables(spark, tables_dir, loads):
    before, (target, counts) = Tables(spark, tables_dir).flat_tables(), loads[0]
    assert set(counts) == {*LOADED_TABLES, "feed_rows_read", "feed_rows_rejected"}
    for name in LOADED_TABLES:
        key = KEYS[name]
        whole, own = snapshot.read_table(spark, target, name), snapshot.read_table(spark, f"{target}/loaded", name)
        assert (whole.count(), own.count()) == (counts[name]["rows"], counts[name]["loaded"])
        assert own.exceptAll(whole).count() == 0
        if name in before:
            old = before[name].select(key)
            assert whole.count() == old.count() + own.join(old, key, "left_anti").count(), name
            assert old.join(whole, key, "left_anti").count() == 0
    rejected = snapshot.read_table(spark, f"{target}/loaded", "quarantine").filter(F.col("scope") == "row")
    assert counts["feed_rows_rejected"]["rows"] == rejected.select("source_seq").distinct().count()


def test_second_load_starts_from_the_first(spark, loads):
    (first, _), (second, counts) = loads
    for name in LOADED_TABLES:
        key = KEYS[name]
        old, new = snapshot.read_table(spark, first, name), snapshot.read_table(spark, second, name)
        repeats = lambda df: df.count() - df.select(key).distinct().count()
        assert repeats(new) == repeats(old), name  # no id is given twice
        assert old.select(key).join(new, key, "left_anti").count() == 0
    # Known offices, agents, types, listings, transactions and leases are found again.
    for name in ("office", "employee", "property_type", "transaction", "lease", "payment_record"):
        assert snapshot.read_table(spark, second, name).count() == snapshot.read_table(spark, first, name).count(), name


def test_reports_read_loaded_tables(spark, tables_dir, loads):
    loaded, before = Tables(spark, loads[0][0]), Tables(spark, tables_dir)
    for name in SNAPSHOT_TABLES:
        kinds = lambda df: [(f.name, f.dataType.simpleString()) for f in df.schema]
        assert sorted(kinds(loaded[name])) == sorted(kinds(before[name])), name
    assert loaded.deal.filter("commission is not null").count() == loaded.stored("commission").count()
    assert jobs.top_agents_by_commission(spark, loads[0][0]).count() > 0
    assert jobs.integrity_audit(spark, loads[0][0]).columns == ["table_name", "row_id", "rule"]


@pytest.fixture(scope="module")
def changed(spark, tables_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("changed"))
    return target, {r["output"]: r["rows"] for r in jobs.apply_change_stream(spark, tables_dir, target).collect()}


def test_change_job_stores_its_outputs(spark, tables_dir, changed):
    target, counts = changed
    tables = {"property", "deal", "client", "client_lead", "employee"}
    assert set(counts) == {*os.listdir(f"{target}/changes"), *tables}
    for name, job in (("accrued_commissions", jobs.accrue_commissions), ("converted_clients", jobs.convert_leads),
                      ("deal_state", jobs.deal_state_from_changes)):
        own, stored = job(spark, tables_dir), snapshot.read_table(spark, f"{target}/changes", name)
        assert counts[name] == own.count()
        assert own.exceptAll(stored).count() == 0, name


def test_changed_listings_equal_a_replay(spark, tables_dir, changed):
    before = Tables(spark, tables_dir)
    listings = {r.property_id: r.asDict() for r in before.property.drop("features").collect()}
    for c in sorted({r.change_id: r for r in before.change_event.collect()}.values(), key=lambda r: r.change_id):
        new = json.loads(c.payload)
        listing = listings.get(new.get("property_id"))
        if listing is None:
            continue
        if c.entity == "property":
            price = new["list_price"] and Decimal(new["list_price"])
            listing.update(current_status=new["current_status"], list_price=price, updated_at=c.event_time)
        elif c.entity == "deal" and c.op == "insert" and new["status"] == "completed":
            day, price = new["closing_date"], new["transaction_amount"]
            listing.update(current_status={"sale": "sold", "rental": "rented"}.get(new["transaction_type"]), updated_at=c.event_time,
                           date_sold=day and date.fromisoformat(day), sold_price=price and Decimal(price))
    after = Tables(spark, changed[0])
    assert {r.property_id: r.asDict() for r in after.property.drop("features").collect()} == listings
    assert after.property.count() == len(listings)


def test_jobs_start_from_the_changed_snapshot(spark, tables_dir, changed):
    before, after = Tables(spark, tables_dir), Tables(spark, changed[0])
    for name in SNAPSHOT_TABLES:
        assert after[name].schema.names == before[name].schema.names
        key = PRIMARY_KEY[name]
        assert before[name].select(key).exceptAll(after[name].select(key)).count() == 0, name
        added = after[name].count() - before[name].count()
        assert added == after[name].select(key).distinct().count() - before[name].select(key).distinct().count(), name
    paid = {r.transaction_id for r in before.deal.filter("commission is not null").collect()}
    accrued = {r.transaction_id for r in jobs.accrue_commissions(spark, tables_dir).collect()}
    assert {r.transaction_id for r in after.deal.filter("commission is not null").collect()} == paid | accrued
    assert after.client.count() == before.client.count() + jobs.convert_leads(spark, tables_dir).count()
    assert jobs.lead_funnel(spark, changed[0]).count() > 0


@pytest.mark.parametrize("job, table, key", [(jobs.client_delete_check, "client", "client_id"),
                                             (jobs.property_delete_check, "property", "property_id")])
def test_deletes_keep_exactly_the_blocked_rows(spark, tables_dir, tmp_path, job, table, key):
    decisions = {r[key]: r["deletable"] for r in job(spark, tables_dir, str(tmp_path)).collect()}
    left = {r[0] for r in snapshot.read_table(spark, str(tmp_path), table).select(key).collect()}
    assert left == {k for k, gone in decisions.items() if not gone} and any(decisions.values())


@pytest.mark.parametrize(("job", "table", "children"), [
    (jobs.client_delete_check, "client", {"client_role": "client_id"}),
    (jobs.property_delete_check, "property", {"property_feature": "property_id", "property_media": "property_id"})])
def test_deletes_take_children_of_loaded_tables_along(spark, loads, tmp_path, job, table, children):
    source, key = loads[0][0], KEYS[table]
    decisions = {r[key]: r["deletable"] for r in job(spark, source, str(tmp_path)).collect()}
    gone = {k for k, deletable in decisions.items() if deletable}
    assert gone and set(os.listdir(tmp_path)) == {table, *children}
    for name, column in {table: key, **children}.items():
        before, after = snapshot.read_table(spark, source, name), snapshot.read_table(spark, str(tmp_path), name)
        assert _multiset(after) == _multiset(before.filter(~F.col(column).isin(list(gone))).select(after.columns)), name
    blocking = {"client": (), "property": ("document", "appointment", "transaction", "lease", "client_lead")}[table]
    for name in blocking:
        assert not gone & {r[0] for r in snapshot.read_table(spark, source, name).select(key).distinct().collect()}, name


@pytest.mark.parametrize("job", [jobs.deal_change_rows, jobs.lead_change_rows])
def test_unreadable_changes_are_stored(spark, tmp_path, job):
    # Made-up changes for the test; the second payload of each entity is no JSON.
    rows = [(i, entity, "update", 1, payload) for i, (entity, payload) in enumerate(
        (e, p) for e in ("deal", "client_lead") for p in ('{"status": "pending", "lead_status": "new"}', "{oops"))]
    events = spark.createDataFrame(rows, "change_id long, entity string, op string, entity_id long, payload string")
    events.withColumns({c: F.lit("2025-01-01").cast("timestamp_ntz") for c in ("event_time", "ingest_time")}) \
        .write.parquet(str(tmp_path / "in" / "change_event"))
    kept = job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert kept.count() == 1
    assert snapshot.read_table(spark, str(tmp_path / "out"), "rejected_changes").count() == 1
