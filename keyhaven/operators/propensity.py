"""Lead conversion propensity: which lead segments convert, and a score for open leads.

Closed leads (``converted`` against ``closed_lost``) teach, per segment value
of source, interest, budget band and preferred location, a smoothed
conversion rate.  An open lead's score combines the evidence of its four
segment values in log-odds around the overall rate (a naive-Bayes style
additive model), so a value seen rarely moves the score little and an unseen
value not at all.  Everything is a handful of grouped counts joined back to
the leads: no model state leaves Spark and no pair of leads is ever formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WON, LOST = "converted", "closed_lost"
OPEN_STATUSES = ("new", "contacted", "qualified")
SEGMENTS = ("lead_source", "interest_type", "budget_band", "preferred_location")
BUDGET_BANDS = ((250000, "under_250k"), (500000, "250k_500k"), (1000000, "500k_1m"))


def budget_band(budget_max: Column) -> Column:
    band = F.when(budget_max.isNull(), F.lit("unknown"))
    for limit, name in BUDGET_BANDS:
        band = band.when(budget_max < limit, F.lit(name))
    return band.otherwise(F.lit("1m_plus"))


def _features(client_lead: DataFrame) -> DataFrame:
    return client_lead.select(
        "lead_id", "lead_status",
        F.coalesce(F.col("lead_source"), F.lit("unknown")).alias("lead_source"),
        F.coalesce(F.col("interest_type"), F.lit("unknown")).alias("interest_type"),
        budget_band(F.col("budget_max")).alias("budget_band"),
        F.coalesce(F.col("preferred_location"), F.lit("unknown")).alias("preferred_location"))


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def fit(closed: DataFrame, smoothing: float = 10.0) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Overall rate and per-segment smoothed rates from closed, featurised leads."""
    won = F.col("lead_status") == WON
    prior = closed.agg(((F.count_if(won) + 1.0) / (F.count(F.lit(1)) + 2.0)).alias("p0"))
    p0 = prior.scalar()
    rates = {}
    for seg in SEGMENTS:
        counts = closed.groupBy(seg).agg(F.count(F.lit(1)).alias("n"), F.count_if(won).alias("k"))
        rate = (F.col("k") + F.lit(smoothing) * p0) / (F.col("n") + F.lit(smoothing))
        rates[seg] = counts.select(seg, F.col("n").alias(f"{seg}_n"), rate.alias(f"{seg}_rate"))
    return prior, rates


def score(leads: DataFrame, prior: DataFrame, rates: dict[str, DataFrame]) -> DataFrame:
    """Propensity of each lead from the fitted segment rates."""
    p0 = prior.scalar()
    scored = reduce(lambda df, seg: df.join(rates[seg], seg, "left"), SEGMENTS, leads)
    evidence = [F.coalesce(_logit(F.col(f"{seg}_rate")) - _logit(p0), F.lit(0.0)) for seg in SEGMENTS]
    logit = _logit(p0) + reduce(lambda a, b: a + b, evidence)
    return scored.withColumn("propensity", F.lit(1.0) / (F.lit(1.0) + F.exp(-logit)))


def lead_conversion_propensity(client_lead: DataFrame, smoothing: float = 10.0) -> DataFrame:
    """Open leads scored by conversion likelihood, with the segment rates behind the score."""
    featured = _features(client_lead)
    closed = featured.filter(F.col("lead_status").isin(WON, LOST))
    prior, rates = fit(closed, smoothing)
    open_leads = featured.filter(F.col("lead_status").isin(*OPEN_STATUSES))
    out = score(open_leads, prior, rates)
    return out.select(
        "lead_id", "lead_status", *SEGMENTS,
        F.round("propensity", 4).alias("propensity"),
        *[F.round(F.col(f"{seg}_rate"), 4).alias(f"{seg}_rate") for seg in SEGMENTS])
