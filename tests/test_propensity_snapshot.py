"""Lead propensity on held-out leads, and the snapshot writer's exact round trip."""

import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from keyhaven.operators import propensity
from keyhaven.sources import snapshot
from keyhaven.sources.tables import SNAPSHOT_TABLES, Tables


def _made_up_leads(spark, n=4000, seed=7):
    # Made-up leads for the test: referrals and mid budgets convert far more often than the rest.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        source = rnd.choice(["referral", "website", "walk_in", "advertisement"])
        budget = rnd.choice([Decimal(200000), Decimal(400000), Decimal(800000), Decimal(2000000), None])
        p = 0.15 + (0.55 if source == "referral" else 0) + (0.15 if budget == 400000 else 0)
        status = "converted" if rnd.random() < p else "closed_lost"
        rows.append((i, source, rnd.choice(["buying", "renting"]), budget, rnd.choice(["North", "South", None]),
                     status))
    return spark.createDataFrame(rows, "lead_id bigint, lead_source string, interest_type string, "
                                       "budget_max decimal(12,2), preferred_location string, lead_status string")


def test_held_out_ranking_beats_chance(spark):
    leads = _made_up_leads(spark)
    featured = propensity._features(leads)
    train = featured.filter(F.col("lead_id") % 5 != 0)
    held = featured.filter(F.col("lead_id") % 5 == 0)
    prior, rates = propensity.fit(train)
    scored = propensity.score(held, prior, rates).select("propensity", "lead_status").collect()
    pos = [r["propensity"] for r in scored if r["lead_status"] == "converted"]
    neg = [r["propensity"] for r in scored if r["lead_status"] != "converted"]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.75
    base_rate = len(pos) / len(scored)
    accuracy = sum((r["propensity"] >= 0.5) == (r["lead_status"] == "converted") for r in scored) / len(scored)
    assert accuracy > max(base_rate, 1 - base_rate)


def test_scores_only_open_leads(spark):
    from conftest import data_root
    lead = Tables(spark, os.path.join(data_root(), "sf0.01")).client_lead
    out = propensity.lead_conversion_propensity(lead)
    open_count = lead.filter(F.col("lead_status").isin(*propensity.OPEN_STATUSES)).count()
    assert out.count() == open_count
    assert out.filter((F.col("propensity") <= 0) | (F.col("propensity") >= 1)).count() == 0


def test_snapshot_round_trip_is_exact(spark, tmp_path):
    from conftest import data_root
    t = Tables(spark, os.path.join(data_root(), "odd"))
    tables = {name: t[name] for name in SNAPSHOT_TABLES}
    counts = {r["table_name"]: r["row_count"] for r in snapshot.write_snapshot(tables, str(tmp_path)).collect()}
    for name, df in tables.items():
        back = snapshot.read_table(spark, str(tmp_path), name, df.schema)
        assert counts[name] == df.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name
    # A second write becomes the new version; the first stays on disk untouched.
    snapshot.write_table(tables["office"].limit(3), str(tmp_path), "office")
    assert snapshot.read_table(spark, str(tmp_path), "office").count() == 3
    assert len([p for p in os.listdir(tmp_path / "office") if p.startswith("v-")]) == 2
