"""Worked examples and edge cases on tiny inputs built in the test (all rows are made up)."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyhaven.functions import common, parse
from keyhaven.functions.common import months_before
from keyhaven.operators import changes, cleanse, load, reports
from keyhaven.sources.tables import Tables


@pytest.fixture(scope="module")
def schemas(spark):
    from conftest import data_root
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    return {name: t[name].schema for name in ("office", "employee", "client", "property", "appointment", "deal",
                                              "lease", "client_lead", "change_event", "listing_feed")}


def make(spark, schema, rows):
    """A DataFrame of ``schema`` from dicts; columns a dict leaves out are NULL."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_months_before_clamps_to_month_end():
    assert months_before(dt.date(2024, 12, 31), 18) == dt.date(2023, 6, 30)
    assert months_before(dt.date(2024, 12, 31), 24) == dt.date(2022, 12, 31)
    assert months_before(dt.date(2024, 3, 31), 1) == dt.date(2024, 2, 29)


def test_lease_term_bands(spark, schemas):
    start = dt.date(2024, 1, 1)
    leases = make(spark, schemas["lease"], [
        {"lease_id": i, "lease_status": "active", "lease_start_date": start,
         "lease_end_date": start + dt.timedelta(days=d), "monthly_rent": Decimal("1000.00"),
         "security_deposit": Decimal("2000.00")} for i, d in ((1, 180), (2, 365), (3, 366))])
    got = {r["lease_term_category"]: r["lease_count"] for r in reports.lease_term_profile(leases).collect()}
    assert got == {"Short-term (≤6 months)": 1, "Standard (6-12 months)": 1, "Long-term (>12 months)": 1}


def test_management_scorecard_example(spark, schemas):
    # One agent, five listings, one completed deal, two clients, three appointments: 2 × 3 = 6 successes.
    office = make(spark, schemas["office"], [{"office_id": 1, "office_name": "North", "city": "Harlow",
                                              "is_active": True}])
    employee = make(spark, schemas["employee"], [{"employee_id": 7, "office_id": 1, "employment_status": "active"}])
    prop = make(spark, schemas["property"], [{"property_id": i, "listing_agent_id": 7,
                                              "date_listed": dt.date(2024, 1, 1)} for i in range(1, 6)])
    client = make(spark, schemas["client"], [{"client_id": i, "assigned_agent_id": 7} for i in (1, 2)])
    appt = make(spark, schemas["appointment"], [{"appointment_id": i, "agent_id": 7} for i in (1, 2, 3)])
    deal = make(spark, schemas["deal"], [{"transaction_id": 1, "property_id": 1, "status": "completed",
                                          "closing_date": dt.date(2024, 2, 1)}])
    lease = make(spark, schemas["lease"], [])
    row = reports.management_scorecard(office, employee, prop, client, lease, appt, deal).collect()[0]
    assert row["successful_transactions"] == 6
    assert row["success_rate"] == 120.0
    assert row["properties_per_agent"] == 5.0
    assert row["performance_rating"] == "Excellent Performance"
    assert row["avg_days_to_complete"] == 31.0


def test_top_agents_null_totals_rank_first(spark, schemas):
    old = dt.datetime(2020, 1, 1)
    recent = dt.datetime(2024, 6, 1)
    employee = make(spark, schemas["employee"], [{"employee_id": 1, "first_name": "A"},
                                                 {"employee_id": 2, "first_name": "B"}])
    commission = lambda cid, when: {"commission_id": cid, "total_commission_amount": Decimal("100.00"),
                                    "created_at": when}
    deal = make(spark, schemas["deal"], [
        {"transaction_id": 1, "listing_agent_id": 1, "commission": commission(1, old)},
        {"transaction_id": 2, "listing_agent_id": 2, "commission": commission(2, recent)}])
    got = [(r["rank"], r["agent_id"], r["total_commission"], r["transactions_count"])
           for r in reports.top_agents_by_commission(deal, employee).collect()]
    assert got == [(1, 1, None, 0), (2, 2, Decimal("100.00"), 1)]


def test_monthly_growth_skips_gaps(spark, schemas):
    deal = make(spark, schemas["deal"], [
        {"transaction_id": 1, "transaction_type": "sale", "closing_date": dt.date(2024, 1, 10),
         "transaction_amount": Decimal("100.00")},
        {"transaction_id": 2, "transaction_type": "sale", "closing_date": dt.date(2024, 3, 5),
         "transaction_amount": Decimal("150.00")}])
    lease = make(spark, schemas["lease"], [])
    rows = reports.monthly_revenue_growth(deal, lease).collect()
    march = [r for r in rows if r["month"] == dt.date(2024, 3, 1)][0]
    assert march["prev_month_revenue"] == Decimal("100.00")
    assert march["mom_growth_pct"] == 50.0


def test_accrual_example_and_first_only(spark, schemas):
    deal = make(spark, schemas["deal"], [{"transaction_id": 1, "status": "pending"}])
    employee = make(spark, schemas["employee"], [
        {"employee_id": 1, "commission_rate": Decimal("3.00")}, {"employee_id": 2, "commission_rate": Decimal("2.50")}])
    t0 = dt.datetime(2025, 1, 1)
    base = {"transaction_id": 1, "listing_agent_id": 1, "selling_agent_id": 2,
            "transaction_amount": Decimal("500000.00"), "ingest_time": t0, "event_time": t0}
    ch = spark.createDataFrame([
        dict(base, change_id=1, op="update", status="completed"),
        dict(base, change_id=2, op="update", status="in_escrow"),
        dict(base, change_id=3, op="update", status="completed")],
        "change_id bigint, op string, transaction_id bigint, event_time timestamp_ntz, ingest_time timestamp_ntz, "
        "listing_agent_id bigint, selling_agent_id bigint, status string, transaction_amount decimal(12,2)")
    rows = changes.accrue_commissions(deal, employee, ch).collect()
    assert [(r["change_id"], r["total_commission_amount"], r["listing_agent_amount"], r["selling_agent_amount"])
            for r in rows] == [(1, Decimal("30000.00"), Decimal("900.00"), Decimal("750.00"))]


def test_employee_numbering_example(spark, schemas):
    office = make(spark, schemas["office"], [{"office_id": 5, "office_code": "MID"}])
    employee = make(spark, schemas["employee"], [{"employee_id": 1, "employee_code": "MID-0007"},
                                                 {"employee_id": 2, "employee_code": "MIDX-0099"}])
    ev = make(spark, schemas["change_event"], [
        {"change_id": c, "entity": "employee", "op": "insert", "entity_id": e,
         "payload": f'{{"employee_id": {e}, "office_id": 5, "employee_code": "TEMP"}}'}
        for c, e in ((10, 100), (11, 101), (11, 101))])
    got = sorted((r["employee_id"], r["employee_code"]) for r in changes.number_new_employees(ev, employee, office)
                 .collect())
    assert got == [(100, "MID-0008"), (101, "MID-0009")]


def test_number_never_cut(spark, schemas):
    office = make(spark, schemas["office"], [{"office_id": 5, "office_code": "MID"}])
    employee = make(spark, schemas["employee"], [{"employee_id": 1, "employee_code": "MID-9999"}])
    ev = make(spark, schemas["change_event"], [{"change_id": 1, "entity": "employee", "op": "insert",
                                                "entity_id": 9, "payload": '{"employee_id": 9, "office_id": 5}'}])
    assert changes.number_new_employees(ev, employee, office).collect()[0]["employee_code"] == "MID-10000"


def _feed(spark, schemas, rows):
    return cleanse.feed_rows(make(spark, schemas["listing_feed"], rows))


def test_property_upsert_first_and_last(spark, schemas):
    rows = [
        {"source_seq": 1, "mls_listing_number": "MLS-77", "status_current": "ACTIVE", "list_price": "500000",
         "square_feet": "900", "listing_date": "2024-01-05", "property_address_full": "12 Elm St Harlow NY 10001"},
        {"source_seq": 2, "mls_listing_number": "MLS-77", "status_current": "PENDING", "list_price": "480000",
         "square_feet": "950", "listing_date": "2024-02-05"}]
    staged = load.stage_feed(_feed(spark, schemas, rows))
    prop = make(spark, schemas["property"], [])
    r = load.feed_property_upsert(staged, prop).collect()[0]
    assert (r["current_status"], r["list_price"], r["square_footage"], r["date_listed"], r["is_new"]) == \
        ("pending", Decimal("480000.00"), 900, dt.date(2024, 1, 5), True)


def test_commission_split_defaults(spark, schemas):
    rows = [
        {"source_seq": 1, "transaction_id": "TX-1", "final_price": "100000", "commission_total": "1000",
         "commission_split_info": "Selling: 300", "selling_agent_name": "Sam Lee", "payout_status": "Paid"},
        {"source_seq": 2, "transaction_id": "TX-2", "final_price": "100000", "commission_total": "1000",
         "selling_agent_name": "Sam Lee"},
        {"source_seq": 3, "transaction_id": "TX-3", "final_price": "100000", "commission_total": "1000",
         "commission_split_info": "Listing: 600, Selling: 400"},
        {"source_seq": 4, "transaction_id": "TX-3", "final_price": "100000", "commission_total": "5"}]
    staged = load.stage_feed(_feed(spark, schemas, rows))
    deal = make(spark, schemas["deal"], [])
    got = {r["transaction_code"]: (r["listing_agent_amount"], r["selling_agent_amount"], r["payout_status"])
           for r in load.feed_commissions(staged, deal).collect()}
    assert got == {"TX-1": (Decimal("500.00"), Decimal("500.00"), "pending"),
                   "TX-2": (Decimal("1000.00"), Decimal("0.00"), "pending"),
                   "TX-3": (Decimal("600.00"), Decimal("400.00"), "pending")}


def test_clients_reuse_known_buyer_email(spark, schemas):
    rows = [
        {"source_seq": 1, "transaction_type": "sale", "client_buyer_info": "Sam Lee | Nurse | Budget 1-2M | x",
         "client_contact_details": "Sam Lee: sam@x.example | 555-0100",
         "client_seller_info": "Ana Cruz | Chef | Budget 5K-x | quiet"},
        {"source_seq": 2, "transaction_type": "rental", "client_buyer_info": "Sam Lee | Nurse | |",
         "client_contact_details": "Sam Lee: sam@x.example | 555-0100", "client_seller_info": "Ana Cruz"},
        {"source_seq": 3, "transaction_type": "sale", "client_buyer_info": "Kim Park",
         "client_contact_details": "Kim Park: known@x.example | 555-0101"}]
    staged = load.stage_feed(_feed(spark, schemas, rows))
    client = make(spark, schemas["client"], [{"client_id": 1, "email": "known@x.example"}])
    new = load.feed_clients(staged, client)
    got = sorted((r["source_seq"], r["party"], r["email"], r["notes"]) for r in new.collect())
    assert got == [(1, "buyer", "sam@x.example", "Profession: Nurse. x"),
                   (1, "seller", "ana.cruz@email.com", "Profession: Chef. quiet"),
                   (2, "seller", "ana.cruz@email.com", None)]
    roles = sorted((r["source_seq"], r["role_type"]) for r in load.feed_client_roles(new, staged).collect())
    assert roles == [(1, "buyer"), (1, "seller"), (2, "landlord")]


def test_load_accrual_precedes_own_commission(spark, schemas):
    from keyhaven.operators import nested
    from keyhaven.plans import load as load_plan
    flat = lambda deal: {"transaction": deal.drop("commission"), "commission": nested.commission_rows(deal)}
    # Made-up feed rows of one stored pending deal: the second row marks it sold and carries its own
    # commission; the update to completed accrues first, so the 6% accrual wins.
    rows = spark.createDataFrame([
        ("TX-9", 1, True, "pending", Decimal("400000.00"), None, None, None, None, "pending"),
        ("TX-9", 2, True, "completed", Decimal("500000.00"), Decimal("1000.00"), None, None, None, "paid")],
        "transaction_id string, source_seq bigint, has_transaction boolean, r_transaction_status string, "
        "amount decimal(18,2), t_commission_total decimal(18,2), split_listing decimal(18,2), "
        "split_selling decimal(18,2), selling_agent_name string, r_payout_status string")
    transactions = spark.createDataFrame([("TX-9", False, 1)], "transaction_code string, is_new boolean, _first_seq bigint")
    deals = spark.createDataFrame([("TX-9", 90, 1, 2)], "transaction_code string, transaction_id bigint, "
                                                       "listing_agent_id bigint, selling_agent_id bigint")
    stored = make(spark, schemas["deal"], [{"transaction_id": 90, "transaction_code": "TX-9", "status": "pending"}])
    rates = spark.createDataFrame([(1, Decimal("3.00")), (2, Decimal("2.50"))], "employee_id bigint, commission_rate decimal(4,2)")
    got = load_plan._commission_rows(rows, rows, transactions, deals, flat(stored), rates,
                                     F.lit(dt.datetime(2024, 12, 31))).collect()
    assert [(r["transaction_id"], r["total_commission_amount"], r["listing_agent_amount"], r["selling_agent_amount"],
             r["payout_status"]) for r in got] == [(90, Decimal("30000.00"), Decimal("900.00"), Decimal("750.00"),
                                                    "pending")]
    # With a stored commission the transaction gets none.
    paid = make(spark, schemas["deal"], [{"transaction_id": 90, "transaction_code": "TX-9", "status": "pending",
                                          "commission": {"commission_id": 5}}])
    assert load_plan._commission_rows(rows, rows, transactions, deals, flat(paid), rates, F.lit(None)).count() == 0


def turned(ch, stored, value):
    steps = changes.status_steps(ch.withColumn("op", F.lit("update")), "transaction_id", "status", value)
    return changes.turned(steps, stored, "transaction_id", "status").select("transaction_id", "change_id")


def test_completions_across_chunks_of_a_hot_key(spark, monkeypatch):
    # Made-up history: one transaction holds most changes, so its rows span several chunks.
    monkeypatch.setattr(changes, "CHUNK_IDS", 7)
    statuses = ["pending", "completed", None, "completed", "cancelled"]
    rows = [(1, c, statuses[(c * 7) % 5]) for c in range(1, 400)] + [(2, c, "completed") for c in range(400, 420)]
    rows += [(3, 500, "completed"), (4, 501, "completed")]
    ch = spark.createDataFrame(rows, "transaction_id bigint, change_id bigint, status string")
    stored = spark.createDataFrame([(1, "pending"), (3, "completed"), (4, "pending")], "transaction_id bigint, status string")
    expected, last = set(), {1: "pending", 2: None, 3: "completed", 4: "pending"}
    for tid, cid, status in rows:
        if status == "completed" and last[tid] not in (None, "completed"):
            expected.add((tid, cid))
        last[tid] = status
    assert {tuple(r) for r in turned(ch, stored, "completed").collect()} == expected and (4, 501) in expected


@pytest.mark.parametrize("partitions", ["1", "8", "200"])
def test_completions_of_a_key_with_very_many_changes(spark, partitions):
    # Made-up history: one transaction holds nearly all of 120,000 changes.
    ch = spark.range(1, 120_001).selectExpr(
        "if(id % 1000 = 0, 2, 1) transaction_id", "id change_id", "concat('s', id * 7 % 11 % 3) status")
    stored = spark.createDataFrame([(1, "first")], "transaction_id int, status string")
    lag = F.lag("status").over(Window.partitionBy("transaction_id").orderBy("change_id"))
    before = F.when(F.col("change_id") == 1, "first").otherwise(lag)
    plain = ch.withColumn("before", before).filter("status = 's1' and before <> 's1'").select("transaction_id", "change_id")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = turned(ch, stored, "s1")
        assert got.count() == plain.count() > 30_000
        assert got.exceptAll(plain).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_ratios_of_very_large_sums_keep_their_value(spark):
    row = spark.range(1).select(
        common.ratio(F.lit("3000000000000000000000").cast("decimal(38,0)"), F.lit("2000000000000000000").cast("decimal(38,0)")).alias("r"),
        common.percent(F.lit("3000000000000000000000").cast("decimal(38,0)"), F.lit("4000000000000000000000").cast("decimal(38,0)")).alias("p"),
        parse.plain_decimal(F.lit("1.00499999999999")).alias("d"), parse.truncated_int(F.lit("12.99999999999999")).alias("i"),
        parse.plain_decimal(F.lit("-1.005")).alias("n")).first()
    assert (float(row.r), float(row.p), str(row.d), row.i, str(row.n)) == (1500.0, 75.0, "1.00", 12, "-1.01")
