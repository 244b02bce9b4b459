"""Integrity checks catch violations planted into otherwise real snapshot tables."""

import os

import pytest
from pyspark.sql import functions as F

from keyhaven.operators import quality
from keyhaven.sources.tables import SNAPSHOT_TABLES, Tables


@pytest.fixture(scope="module")
def planted(spark):
    from conftest import data_root
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    tables = {name: t[name] for name in SNAPSHOT_TABLES}
    office = tables["office"]
    # Made-up rows for the test: a copy of office 1 under a new id (repeats its code and email) with a
    # three-letter state, and an employee with an unknown office, a bad status and a rate above 15.
    tables["office"] = office.unionByName(
        office.filter(F.col("office_id") == 1).withColumn("office_id", F.lit(990001).cast("bigint"))
        .withColumn("state", F.lit("NYC")))
    employee = tables["employee"]
    tables["employee"] = employee.unionByName(
        employee.limit(1).withColumns({
            "employee_id": F.lit(990002).cast("bigint"), "office_id": F.lit(424242).cast("bigint"),
            "employment_status": F.lit("Active"), "commission_rate": F.lit(16).cast("decimal(4,2)"),
            "employee_code": F.lit(None).cast("string"), "email": F.lit("planted@example.test")}))
    lease = tables["lease"]
    tables["lease"] = lease.unionByName(
        lease.limit(1).withColumns({
            "lease_id": F.lit(990003).cast("bigint"),
            "lease_end_date": F.date_sub(F.col("lease_start_date"), 1),
            "monthly_rent": F.lit(0).cast("decimal(8,2)")}))
    return tables


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_planted_violations_are_found(planted):
    audit = _rows(quality.integrity_audit(planted))
    expected = {
        ("office", 990001, "unique:office.office_code"),
        ("office", 990001, "unique:office.email"),
        ("office", 990001, "capacity:state"),
        ("employee", 990002, "ref:employee.office_id"),
        ("employee", 990002, "domain:employee.employment_status"),
        ("employee", 990002, "rate"),
        ("employee", 990002, "required:employee_code"),
        ("lease", 990003, "lease_dates"),
        ("lease", 990003, "lease_amounts"),
    }
    assert expected <= audit


def test_audit_is_union_of_families(planted):
    families = [quality.required_column_violations, quality.capacity_violations, quality.domain_violations,
                quality.unique_key_violations, quality.reference_violations, quality.check_rule_violations]
    union = []
    for f in families:
        union.extend(tuple(r) for r in f(planted).collect())
    assert sorted(union) == sorted(tuple(r) for r in quality.integrity_audit(planted).collect())


def test_client_delete_check_counts_every_reference(spark, planted):
    appointment, deal, lease, client = planted["appointment"], planted["deal"], planted["lease"], planted["client"]
    got = {r["client_id"]: (r["deletable"], r["blocking_rows"], r["roles_removed"])
           for r in quality.client_delete_check(client, appointment, deal, lease).collect()}
    refs = {}
    for r in appointment.select("client_id").collect():
        refs[r[0]] = refs.get(r[0], 0) + 1
    for col in ("buyer_id", "seller_id", "renter_id", "landlord_id"):
        for r in deal.select(col).collect():
            refs[r[0]] = refs.get(r[0], 0) + 1
    for col in ("renter_id", "landlord_id"):
        for r in lease.select(col).collect():
            refs[r[0]] = refs.get(r[0], 0) + 1
    for r in client.select("client_id", "roles").collect():
        n = refs.get(r["client_id"], 0)
        assert got[r["client_id"]] == (n == 0, n, len(r["roles"] or []))


def test_client_delete_removes_only_deletable(spark, planted):
    client = planted["client"]
    requested = spark.createDataFrame([(1,), (1,), (2,), (987654321,)], "client_id bigint")
    decisions = quality.client_delete_check(client, planted["appointment"], planted["deal"], planted["lease"],
                                            requested)
    ids = {r["client_id"]: r["deletable"] for r in decisions.collect()}
    assert set(ids) <= {1, 2}
    remaining = {r[0] for r in quality.delete_with_children({"client": client}, "client", decisions)["client"].select("client_id").collect()}
    before = {r[0] for r in client.select("client_id").collect()}
    assert before - remaining == {i for i, ok in ids.items() if ok}


@pytest.mark.parametrize(("check", "scans"), [(quality.integrity_audit, 3), (quality.unique_key_violations, 2),
                                              (quality.reference_violations, 2), (quality.capacity_violations, 1)])
def test_each_table_is_scanned_few_times(spark, check, scans):
    from conftest import data_root
    folder = os.path.join(data_root(), "sf0.001")
    found = check({name: Tables(spark, folder)[name] for name in SNAPSHOT_TABLES})
    plan = found._jdf.queryExecution().sparkPlan().toString()
    for name in SNAPSHOT_TABLES:
        assert plan.count(f"/{name}.parquet") <= scans, name
    assert "/deal.parquet" in plan
