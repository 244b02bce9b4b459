"""Feed-cleansing jobs against row-at-a-time Python statements of the same rules."""

import os

import pyarrow.parquet as pq
import pytest

import feed_reference as ref
from keyhaven.operators import cleanse
from keyhaven.sources.tables import Tables


def _raw_rows(tables_dir):
    rows = {}
    for r in pq.read_table(os.path.join(tables_dir, "listing_feed.parquet")).to_pylist():
        rows[r["source_seq"]] = {k: (ref.na(v) if isinstance(v, str) or v is None else v) for k, v in r.items()}
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_case(request, spark):
    from conftest import data_root
    d = os.path.join(data_root(), request.param)
    return cleanse.feed_rows(Tables(spark, d).listing_feed).cache(), _raw_rows(d)


def _by_seq(df):
    return {r["source_seq"]: r for r in df.collect()}


def test_feed_rows_one_per_source_seq(feed_case):
    feed, raw = feed_case
    got = _by_seq(feed)
    assert set(got) == set(raw)
    for seq, r in raw.items():
        assert got[seq].asDict() == r


def test_typed_values(feed_case):
    feed, raw = feed_case
    got = _by_seq(cleanse.feed_typed_values(feed))
    for seq, r in raw.items():
        g = got[seq]
        for c in cleanse.DECIMAL_COLUMNS:
            assert g[c] == ref.plain_decimal(r[c]), (seq, c, r[c])
        assert g["square_feet"] == ref.trunc_int(r["square_feet"]), (seq, r["square_feet"])
        for c in cleanse.DATE_COLUMNS:
            assert g[c] == ref.parse_date(r[c]), (seq, c, r[c])


def test_addresses(feed_case):
    feed, raw = feed_case
    got = _by_seq(cleanse.parsed_property_addresses(feed))
    expected = {s: ref.address(r["property_address_full"]) for s, r in raw.items()
                if r["property_address_full"] is not None}
    assert set(got) == set(expected)
    for s, e in expected.items():
        g = got[s]
        assert (g["address"], g["city"], g["state"], g["zip_code"]) == e, s


def test_bed_bath_names_profiles_contacts_splits(feed_case):
    feed, raw = feed_case
    bb = _by_seq(cleanse.parsed_bed_bath(feed))
    names = _by_seq(cleanse.parsed_agent_names(feed))
    prof = _by_seq(cleanse.parsed_buyer_profiles(feed))
    cont = _by_seq(cleanse.parsed_buyer_contacts(feed))
    spl = _by_seq(cleanse.parsed_commission_splits(feed))
    for s, r in raw.items():
        assert (bb[s]["bedrooms"], bb[s]["bathrooms"]) == ref.bed_bath(r["bed_bath_info"]), s
        n = names[s]
        assert (n["listing_first_name"], n["listing_last_name"]) == ref.name(r["listing_agent_name"])
        assert (n["selling_first_name"], n["selling_last_name"]) == ref.name(r["selling_agent_name"])
        if r["client_buyer_info"] is None:
            assert s not in prof
        else:
            p = prof[s]
            assert (p["name"], p["profession"], p["budget_min"], p["budget_max"], p["notes"]) \
                == ref.profile(r["client_buyer_info"]), s
        assert (cont[s]["email"], cont[s]["phone"]) == ref.contacts(r["client_contact_details"],
                                                                    r["client_buyer_info"]), s
        assert (spl[s]["listing_amount"], spl[s]["selling_amount"]) == ref.splits(r["commission_split_info"]), s


def test_visits_documents_leases(feed_case):
    feed, raw = feed_case
    got = sorted(tuple(r) for r in cleanse.feed_visits(feed).collect())
    exp = sorted(v for s, r in raw.items() for v in ref.visits(s, r["appointment_history"]))
    assert got == exp
    got = sorted(tuple(r) for r in cleanse.feed_required_documents(feed).collect())
    exp = sorted(v for s, r in raw.items() for v in ref.documents(s, r["documents_required"]))
    assert got == exp
    got = {r["source_seq"]: (r["lease_start"], r["lease_end"]) for r in cleanse.parsed_lease_periods(feed).collect()}
    exp = {s: ref.lease_period(r) for s, r in raw.items()
           if r["transaction_type"] == "rental" and r["monthly_rent"] is not None}
    assert got == exp


def test_golden_parses(spark):
    rows = [("12 Oak Street New York NY 10001",), ("9 Elm St 4b NY 10001",), ("One Park Place NY 10001",),
            ("Brooklyn NY 11201",), ("12 Elm St Apt 4B Brooklyn NY 11201",)]
    df = spark.createDataFrame(rows, "property_address_full string").withColumn("source_seq", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).monotonically_increasing_id())
    got = [tuple(r)[1:] for r in cleanse.parsed_property_addresses(df).orderBy("source_seq").collect()]
    assert got == [("12", "Oak Street New York", "NY", "10001"), ("9 4b", "Elm St", "NY", "10001"),
                   (None, "One Park Place", "NY", "10001"), ("Brooklyn NY 11201", None, None, None),
                   ("12 Elm St Apt 4B", "Brooklyn", "NY", "11201")]
