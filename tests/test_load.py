"""The whole feed load: resolved keys, unique ids, quarantine accounting, partition independence."""

import os

import pytest
from pyspark.sql import functions as F

from keyhaven import schema
from keyhaven.operators import cleanse, load
from keyhaven.operators.nested import flat_tables
from keyhaven.plans import load as load_plan
from keyhaven.plans import quarantine
from keyhaven.sources.tables import SNAPSHOT_TABLES, Tables
from test_quarantine import GOOD


@pytest.fixture(scope="module")
def loaded(spark):
    from conftest import data_root
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    snapshot = {n: t[n] for n in SNAPSHOT_TABLES}
    feed = cleanse.feed_rows(t.listing_feed)
    new, rejects = load_plan.normalize(feed, snapshot)
    return snapshot, feed, new, rejects


def _ids(df, col):
    return {r[0] for r in df.select(col).collect()}


def test_every_reference_resolves(loaded):
    snapshot, _, new, _ = loaded
    parents = {
        "office": _ids(snapshot["office"], "office_id") | _ids(new["office"], "office_id"),
        "employee": _ids(snapshot["employee"], "employee_id") | _ids(new["employee"], "employee_id"),
        "client": _ids(snapshot["client"], "client_id") | _ids(new["client"], "client_id"),
        "property": _ids(snapshot["property"], "property_id") | _ids(new["property"], "property_id"),
        "property_type": _ids(snapshot["property_type"], "type_id") | _ids(new["property_type"], "type_id"),
        "transaction": _ids(snapshot["deal"], "transaction_id") | _ids(new["transaction"], "transaction_id"),
        "lease": _ids(new["lease"], "lease_id"),
    }
    references = [
        ("employee", "office_id", "office"), ("property", "listing_office_id", "office"),
        ("property", "listing_agent_id", "employee"), ("property", "property_type_id", "property_type"),
        ("property_feature", "property_id", "property"), ("property_media", "property_id", "property"),
        ("property_media", "uploaded_by", "employee"), ("appointment", "agent_id", "employee"),
        ("appointment", "client_id", "client"), ("appointment", "property_id", "property"),
        ("transaction", "property_id", "property"), ("transaction", "listing_agent_id", "employee"),
        ("transaction", "selling_agent_id", "employee"), ("transaction", "buyer_id", "client"),
        ("transaction", "seller_id", "client"), ("transaction", "renter_id", "client"),
        ("transaction", "landlord_id", "client"), ("commission", "transaction_id", "transaction"),
        ("lease", "property_id", "property"), ("lease", "transaction_id", "transaction"),
        ("lease", "renter_id", "client"), ("lease", "landlord_id", "client"),
        ("payment_record", "lease_id", "lease"), ("marketing_campaign", "property_id", "property"),
        ("client_lead", "property_id", "property"), ("client_lead", "assigned_agent_id", "employee"),
        ("document", "transaction_id", "transaction"), ("document", "property_id", "property"),
        ("client_role", "client_id", "client"),
    ]
    for table, col, parent in references:
        values = _ids(new[table].filter(F.col(col).isNotNull()), col)
        missing = values - parents[parent]
        assert not missing, (table, col, sorted(missing)[:5])


def test_required_keys_are_set(loaded):
    _, _, new, _ = loaded
    required = {"property": ["listing_office_id", "listing_agent_id", "property_type_id", "date_listed"],
                "transaction": ["property_id", "listing_agent_id", "offer_date", "transaction_amount"],
                "lease": ["property_id", "transaction_id", "renter_id", "landlord_id", "lease_end_date"],
                "appointment": ["agent_id", "client_id", "property_id"],
                "employee": ["employee_code", "office_id"]}
    for table, cols in required.items():
        for col in cols:
            assert new[table].filter(F.col(col).isNull()).count() == 0, (table, col)


def test_new_ids_are_unique_and_fresh(loaded):
    snapshot, _, new, _ = loaded
    keys = {"office": ("office_id", "office"), "employee": ("employee_id", "employee"),
            "client": ("client_id", "client"), "lease": ("lease_id", "lease"),
            "marketing_campaign": ("campaign_id", "marketing_campaign"), "client_lead": ("lead_id", "client_lead")}
    for table, (key, stored) in keys.items():
        df = new[table]
        assert df.count() == df.select(key).distinct().count(), table
        assert not (_ids(df, key) & _ids(snapshot[stored], key)), table
    for table, key in (("appointment", "appointment_id"), ("property_feature", "feature_id"),
                       ("document", "document_id"), ("payment_record", "payment_id"), ("commission", "commission_id")):
        df = new[table]
        assert df.count() == df.select(key).distinct().count(), table


def test_quarantine_accounts_for_every_row(loaded):
    _, feed, new, rejects = loaded
    rejected = rejects.filter(F.col("scope") == quarantine.CORE).select("source_seq").distinct().count()
    staged = load.stage_feed(feed)
    accepted = quarantine.accepted_rows(staged, rejects).count()
    assert accepted + rejected == feed.count()


def test_results_do_not_depend_on_partitioning(spark, loaded):
    snapshot, feed, _, _ = loaded
    one = load.stage_feed(feed.coalesce(1))
    many = load.stage_feed(feed.repartition(13, "listing_office_name"))
    for job in (lambda s: load.feed_clients(s, snapshot["client"]),
                lambda s: load.feed_employees(s, snapshot["employee"]),
                lambda s: load.feed_property_upsert(s, snapshot["property"]),
                lambda s: load.feed_transaction_upsert(s, snapshot["deal"]),
                lambda s: load.feed_offices(s, snapshot["office"])):
        a, b = job(one), job(many)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loaded_rows_pass_the_table_rules(loaded):
    from pyspark.sql import types as T

    from keyhaven import schema
    from keyhaven.operators import quality
    _, _, new, _ = loaded
    flat = {k: new[k] for k in ("office", "employee", "client", "property_type", "property", "appointment",
                                "lease", "marketing_campaign", "client_lead")}
    flat["deal"] = new["transaction"]
    assert quality.required_column_violations(flat).count() == 0
    tables = dict(flat)
    tables.update({k: new[k] for k in ("client_role", "property_feature", "payment_record", "commission")})
    for (table, col), allowed in schema.DOMAINS.items():
        df = tables[table]
        assert df.filter(~F.col(col).isin(*allowed)).count() == 0, (table, col)
    for table, df in tables.items():
        for field in df.schema.fields:
            limit = schema.CAPACITY_BY_TABLE.get((table, field.name), schema.CAPACITY.get(field.name))
            if limit and isinstance(field.dataType, T.StringType):
                assert df.filter(F.length(field.name) > limit).count() == 0, (table, field.name)


@pytest.fixture(scope="module")
def redelivered(spark):
    """Made-up feed with one row delivered twice, and tables without rows."""
    from conftest import data_root
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    row = {"source_seq": 7, **dict.fromkeys(schema.FEED_TEXT_COLUMNS), **GOOD, "property_features_list": "Pool, Gym"}
    feed = spark.createDataFrame([tuple(row.get(c) for c in schema.FEED_SCHEMA.names)] * 2, schema.FEED_SCHEMA)
    return cleanse.delivered_rows(feed), {name: t[name].filter("false") for name in SNAPSHOT_TABLES}


def test_redelivered_rows_load_once(redelivered):
    new, rejects = load_plan.normalize(*redelivered)
    assert rejects.isEmpty()
    assert [new[t].count() for t in ("client", "property", "property_feature", "transaction", "lease", "document")] == [2, 1, 2, 1, 1, 1]


def test_feed_texts_stay_out_of_key_lookups(redelivered):
    feed, stored = redelivered[0].dropDuplicates(["source_seq"]), flat_tables(redelivered[1])
    core = load.stage_feed(feed)
    rows = load_plan._resolved_rows(
        core, stored, load.feed_offices(core, stored["office"]), load.feed_employees(core, stored["employee"]),
        load.feed_clients(core, stored["client"]), load.feed_property_types(core, stored["property_type"]),
        load.feed_property_upsert(core, stored["property"]), load.feed_transaction_upsert(core, stored["transaction"]))
    assert set(rows.columns) & set(schema.FEED_TEXT_COLUMNS) == {"transaction_id", "transaction_type"}
    row = rows.first()
    assert None not in (row.office_id, row.listing_agent_id, row.type_id, row.buyer_id, row.seller_id, row.property_id, row.deal_id)
