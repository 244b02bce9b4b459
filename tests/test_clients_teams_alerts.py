"""Merging clients, team totals, listing alerts, amenity premiums and office counts on small made-up rows."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyhaven import jobs
from keyhaven.operators import matching, merge, premium, reports, teams
from keyhaven.session import checkpoint_dir
from keyhaven.sources.tables import Tables

ROLES = "array<struct<client_role_id bigint, role_type string, is_active boolean, created_at timestamp_ntz>>"


def test_merged_clients_keep_roles_and_first_phone(spark):
    # Made-up people and addresses.
    client = spark.createDataFrame([
        (7, "Ann", " ANN@x.example", None, [(1, "buyer", False, None)]),
        (9, "Ann B", "ann@x.example ", "555-0109", [(2, "buyer", True, None), (3, "seller", False, None)]),
        (10, "Ann C", "ann@x.example", "555-0110", None),
        (11, "Kim", "kim@email.com", None, None), (12, "Kim", "KIM@email.com", None, []), (13, "Lee", " ", None, None), (14, "Lee", None, None, None),
    ], f"client_id bigint, full_name string, email string, phone string, roles {ROLES}")
    ids = merge.staying_ids(client)
    assert {r.client_id: r.kept_id for r in ids.collect()} == {7: 7, 9: 7, 10: 7, 11: 11, 12: 12, 13: 13, 14: 14}
    merged = merge.merged_clients(client, ids)
    ann = merged.filter("client_id = 7").first()
    assert (ann.full_name, ann.phone, [(r.client_role_id, r.role_type, r.is_active) for r in ann.roles]) == \
        ("Ann", "555-0109", [(1, "buyer", True), (3, "seller", False)])
    assert merge.staying_ids(merged).filter("client_id <> kept_id").count() == 0
    deal = spark.createDataFrame([(1, 9, 10, None), (2, 99, 13, 7)], "transaction_id int, buyer_id bigint, seller_id bigint, renter_id bigint")
    moved = merge.repointed(deal, ("buyer_id", "seller_id", "renter_id"), ids)
    assert sorted(map(tuple, moved.collect())) == [(1, 7, 7, None), (2, 99, 13, 7)]


def test_merge_writes_whole_tables(spark, odd, tmp_path):
    report = jobs.merge_duplicate_clients(spark, odd, str(tmp_path))
    before, after = Tables(spark, odd), Tables(spark, str(tmp_path))
    assert report.count() == after.client.count() < before.client.count()
    for name in merge.PARTIES:
        assert after[name].schema == before[name].schema and after[name].count() == before[name].count()
    again = jobs.merge_duplicate_clients(spark, str(tmp_path), str(tmp_path / "again"))
    assert again.filter(F.col("merged_ids").contains(",")).count() == 0


def _teams(spark, managers):
    """Teams found by the job and by following every employee's managers; everyone closes one deal worth their id."""
    checkpoint_dir(spark)
    employee = spark.createDataFrame(list(managers.items()), "employee_id bigint, manager_id bigint")
    deal = spark.createDataFrame([(e, None, "completed", Decimal(e), (Decimal(2), Decimal(1))) for e in managers],
                                 "listing_agent_id bigint, selling_agent_id bigint, status string, transaction_amount decimal(12,2), "
                                 "commission struct<listing_agent_amount decimal(10,2), selling_agent_amount decimal(10,2)>")
    members = {m: {m} for m in managers.values() if m in managers}
    for e in managers:
        up, seen = managers[e], set()
        while up in managers and up not in seen:
            members[up].add(e)
            seen.add(up)
            up = managers[up]
    got = {r.employee_id: tuple(r)[1:] for r in teams.team_production(employee, deal).collect()}
    return got, {m: (len(t), len(t), Decimal(sum(t)), Decimal(2 * len(t))) for m, t in members.items()}


@pytest.mark.parametrize("managers", [
    {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 99},                       # a chain, and a manager who left
    {1: 1, 2: 1, 3: 2},                                                   # someone who manages themselves
    {1: 2, 2: 3, 3: 1, 4: 3, 5: 4, 6: 7, 7: 6, 8: None, 9: 8},            # circles of three and two with people below
    {**{i: i % 11 + 1 for i in range(1, 12)}, **{i: i - 1 for i in range(12, 40)}},  # a circle of eleven with a long tail
    {1: None, 2: None},
])
def test_teams_with_circles(spark, managers):
    got, expected = _teams(spark, managers)
    assert got == expected


def test_alerts_at_the_bounds_of_budgets(spark):
    day = dt.date(2024, 1, 1)
    prices = ["0.00", "0.01", "99.99", "100.00", "100.01", "250000.00", "9999999999.99"]
    listing = spark.createDataFrame([(i, " Harlow" if i % 2 else "Fenwick", "active", Decimal(p), day) for i, p in enumerate(prices)],
                                    "property_id bigint, city string, current_status string, list_price decimal(12,2), date_listed date")
    asks = [(None, None, None), ("harlow ", None, None), (" ", "100.00", "100.00"), ("", "100.01", "100.00"), (None, "0.01", "250000.00"),
            ("nowhere", None, None), (None, "250000.01", None), (None, None, "0.00")]
    leads = spark.createDataFrame([(i, "buying", "new", place, low and Decimal(low), high and Decimal(high)) for i, (place, low, high) in enumerate(asks)],
                                  "lead_id bigint, interest_type string, lead_status string, preferred_location string, "
                                  "budget_min decimal(12,2), budget_max decimal(12,2)")
    got = {}
    for r in matching.listing_alerts(leads, listing, k=3).orderBy("lead_id", "match_rank").collect():
        got.setdefault(r.lead_id, [r.matching_listings]).append(r.property_id)
    assert got == {0: [7, 0, 1, 2], 1: [3, 1, 3, 5], 2: [1, 3], 4: [5, 1, 2, 3], 6: [1, 6], 7: [1, 0]}


def _dense_premiums(rows):
    """The same price model solved with one dense matrix."""
    rows = [r for r in rows if r.current_status == "sold" and (r.sold_price or 0) > 0 and (r.square_footage or 0) > 0]
    names = [{(f.feature_name or "").strip(" ").lower() for f in r.features or []} - {""} for r in rows]
    marks = [n | {("type", r.property_type_id), ("zip", r.zip_code)} for n, r in zip(names, rows)]
    effects = sorted(set().union(*marks), key=str)
    x = np.array([[e in m for e in effects] + [1, np.log(r.square_footage)] for m, r in zip(marks, rows)], dtype=float)
    penalty = np.diag([1.0] * len(effects) + [0, 0])
    fit = np.linalg.solve(x.T @ x + penalty, x.T @ np.log([float(r.sold_price) for r in rows]))
    return {e: (x[:, i].sum(), 100 * np.expm1(fit[i])) for i, e in enumerate(effects) if isinstance(e, str)}


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_amenity_premiums_equal_a_dense_solution(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = {r.feature_name: (r.sales, r.premium_pct) for r in jobs.sale_amenity_premium(spark, tables).collect()}
    expected = _dense_premiums(Tables(spark, tables).property.collect())
    assert got.keys() == expected.keys()
    for name, (sales, pct) in expected.items():
        assert got[name][0] == sales and got[name][1] == pytest.approx(pct, abs=1e-4)


def test_amenity_premiums_of_few_sales(spark, sf0001):
    checkpoint_dir(spark)
    sold = Tables(spark, sf0001).property.filter("current_status = 'sold' and size(features) > 0").limit(1).withColumn("sold_price", F.lit(100))
    assert premium.sale_amenity_premium(sold.limit(0)).count() == 0
    assert all(abs(r.premium_pct) < 1e-6 for r in premium.sale_amenity_premium(sold).collect())


def test_weighted_deals_beyond_64_bits(spark, sf0001, monkeypatch):
    scores = spark.createDataFrame([("North", "Harlow", Decimal(10) ** 20)], "office_name string, city string, done_w decimal(38,0)").selectExpr(
        "*", "5L listings", "1L staff", "1L clients", "1L appointments", "1L leases", "done_w deals_w", "1L rent_w", "1L rent_n_w", "1L days_w", "1L closed_w")
    monkeypatch.setattr(reports, "_office_scores", lambda *_, **__: scores)
    for report in (reports.office_performance, reports.management_scorecard):
        assert report(*[None] * 7).first().successful_transactions == Decimal(10) ** 20
