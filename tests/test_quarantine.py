"""Each broken table rule rejects its row or child group, and rows that lean on earlier accepted ones pass."""

import pytest
from pyspark.sql import functions as F

from keyhaven import schema
from keyhaven.operators import cleanse, load
from keyhaven.plans import quarantine

# Made-up feed row that breaks no rule.
GOOD = {
    "transaction_id": "TX-1", "transaction_type": "rental", "status_current": "RENTED", "listing_office_name": "Test Office",
    "listing_office_phone": "(212) 555-0100", "listing_office_address": "1 Main Street New York NY 10001",
    "property_address_full": "2 Side Street New York NY 10002", "listing_agent_name": "Ann Agent", "listing_agent_email": "ann@a.example",
    "listing_agent_phone": "(212) 555-0101", "listing_agent_commission_rate": "3.0", "client_buyer_info": "Bo Buyer | Cook | Budget 1-2 | -",
    "client_seller_info": "Sue Seller | Baker | - | -", "mls_listing_number": "M1", "property_type": "Condo", "list_price": "500000",
    "final_price": "480000", "listing_date": "2024-01-02", "commission_total": "9000", "documents_required": "Contract",
    "lead_source": "Website", "monthly_rent": "2000", "security_deposit": "2000", "lease_start_end": "2024-02-01 - 2025-01-31",
    "campaign_type": "Online", "marketing_spend": "100",
}
LONG = "x" * 210
BROKEN = [  # changed columns, scope, reason
    ({"listing_office_name": None}, "row", "office:missing"),
    ({"listing_agent_name": None}, "row", "agent:missing"),
    ({"client_seller_info": f"{LONG} | Baker | - | -"}, "row", "client:seller_capacity"),
    ({"property_type": None}, "row", "property:type_missing"),
    ({"property_type": LONG}, "row", "property:type_name_capacity"),
    ({"list_price": "0"}, "row", "property:list_price"),
    ({"list_price": "99999999999"}, "row", "property:list_price_capacity"),
    ({"listing_date": "soon"}, "row", "property:date_listed"),
    ({"property_address_full": None}, "row", "property:address"),
    ({"mls_listing_number": LONG}, "row", "property:mls_capacity"),
    ({"property_features_list": f"Pool, {LONG}"}, "row", "feature:name_capacity"),
    ({"client_seller_info": None}, "row", "transaction:parties"),
    ({"final_price": "-5"}, "row", "transaction:amount"),
    ({"final_price": "99999999999"}, "row", "transaction:amount_capacity"),
    ({"transaction_id": LONG}, "row", "transaction:code_capacity"),
    ({"listing_office_name": "New Office", "listing_office_phone": None}, "row", "office:phone"),
    ({"listing_office_name": "Newer Office", "listing_office_phone": LONG}, "row", "office:capacity"),
    ({"listing_office_name": "TestOffice Two"}, "row", "office:code_taken"),
    ({"listing_agent_email": "n1@a.example", "listing_agent_phone": LONG}, "row", "agent:phone_capacity"),
    ({"listing_agent_email": "n2@a.example", "listing_agent_name": f"{LONG} Bell"}, "row", "agent:name_capacity"),
    ({"listing_agent_email": LONG}, "row", "agent:email_capacity"),
    ({"listing_agent_email": "n3@a.example", "listing_agent_commission_rate": "40"}, "row", "agent:commission_rate"),
    ({"client_buyer_info": f"{LONG} | Cook | - | -"}, "row", "client:buyer_capacity"),
    ({"security_deposit": None}, "lease", "lease:deposit_missing"),
    ({"security_deposit": "-1"}, "lease", "lease:deposit"),
    ({"monthly_rent": "1000000"}, "lease", "lease:rent"),
    ({"lease_start_end": "2025-02-01 - 2024-01-31"}, "lease", "lease:dates"),
    ({"lease_start_end": "2025-02-01 - later"}, "lease", "lease:end_missing"),
    ({"final_price": None}, "lease", "lease:no_transaction"),
    ({"transaction_id": "T" * 28}, "lease", "lease:number_capacity"),
    ({"commission_total": "-5"}, "commission", "commission:amount"),
    ({"commission_total": "999999999"}, "commission", "commission:capacity"),
    ({"marketing_spend": "1500000"}, "campaign", "campaign:spend_capacity"),
    ({"campaign_type": "o" * 120}, "campaign", "campaign:name_capacity"),
    ({"documents_required": f"Contract, {LONG}"}, "document", "document:name_capacity"),
    ({"client_buyer_info": f"{'y' * 60} Z | Cook | - | -"}, "lead", "lead:name_capacity"),
    ({"client_buyer_info": "Bo Buyer | Cook | Budget 1-99999999999 | -"}, "lead", "lead:budget_capacity"),
]


@pytest.fixture(scope="module")
def stored(spark):
    return {"office": spark.createDataFrame([(1, "Old Office", "OldOffice")], "office_id long, office_name string, office_code string"),
            "employee": spark.createDataFrame([(1, "old@a.example")], "employee_id long, email string"),
            "client": spark.createDataFrame([(1, None)], "client_id long, email string")}


def judged(spark, stored, changes):
    rows = [{"source_seq": i, **dict.fromkeys(schema.FEED_TEXT_COLUMNS), **GOOD, **change} for i, change in enumerate(changes)]
    feed = spark.createDataFrame([tuple(r.get(c) for c in schema.FEED_SCHEMA.names) for r in rows], schema.FEED_SCHEMA)
    staged = load.stage_feed(cleanse.feed_rows(feed))
    accepted, rejects = quarantine.split(staged, stored)
    whole = quarantine.verdicts(staged, rejects).collect()
    assert {r.source_seq for r in whole if r.accepted} == {r[0] for r in accepted.select("source_seq").collect()}
    assert len(whole) == len(rows)
    return {r.source_seq: {(x.scope, x.reason) for x in r.rejections} for r in whole}


def test_each_rule_rejects_its_row(spark, stored):
    found = judged(spark, stored, [{}, *(change for change, _, _ in BROKEN)])
    assert found[0] == set()
    for i, (change, scope, reason) in enumerate(BROKEN, 1):
        assert (scope, reason) in found[i], (change, found[i])
        assert scope == "row" or all(s != "row" for s, _ in found[i]), (change, found[i])


def test_later_rows_lean_on_accepted_ones(spark, stored):
    no_phone, bad_agent = {"listing_office_phone": None}, {"listing_agent_phone": LONG}
    other = {"listing_office_name": "B Office", "listing_agent_email": "b@a.example"}
    found = judged(spark, stored, [
        no_phone,                                    # 0: nobody opened the office yet
        {},                                          # 1: opens the office, creates the agent
        no_phone,                                    # 2: fine now
        other | bad_agent,                           # 3: the agent is not there yet
        no_phone | {"listing_agent_email": "b@a.example"},  # 4: creates agent b in an office that is there
        other | bad_agent,                           # 5: opens office B with agent b, who depends on 4, which depends on 1
        other | no_phone,                            # 6: depends on 5
        {"listing_office_name": "Old Office", "listing_office_phone": None, "listing_agent_email": "old@a.example"} | bad_agent,
    ])
    assert {i for i, reasons in found.items() if reasons} == {0, 3}


def test_empty_feed(spark, stored):
    assert judged(spark, stored, []) == {}


def test_codes_go_to_the_first_new_name(spark, stored):
    names = ["Old Office", "OldOffice West", "Lumen Gate One", "LumenGateOne", "LG One"]
    found = judged(spark, stored, [{"listing_office_name": n} for n in names])
    taken = {i for i, reasons in found.items() if ("row", "office:code_taken") in reasons}
    codes = {n: spark.range(1).select(load.office_code(F.lit(n))).first()[0] for n in names}
    wanted, used = set(), {"OldOffice": "Old Office"}
    for i, name in enumerate(names):
        if used.setdefault(codes[name], name) != name:
            wanted.add(i)
    assert taken == wanted and wanted
