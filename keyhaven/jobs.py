"""Runnable jobs: each takes a Spark session and a folder of tables.

These are the entry points a scheduler calls.  Each reads the tables it
needs from ``tables_dir`` (one Parquet file or folder per table) and returns
the job's result; writing it out is left to the caller, except where a job's purpose is to write tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyhaven.operators import (
    changes, cleanse, load, matching, merge, nested, premium, propensity, quality, reports, teams,
)
from keyhaven.operators.nested import FLAT_TABLES
from keyhaven.plans import change as change_plan
from keyhaven.plans import load as load_plan
from keyhaven.plans import quarantine
from keyhaven.session import checkpoint_dir, scratch_path
from keyhaven.sources import snapshot
from keyhaven.sources.tables import CHANGE_TABLE, FEED_TABLE, SNAPSHOT_TABLES, Tables, stream_source, table_path
from keyhaven.streaming import jobs as streams


def _checkpointed(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared checkpoint folder, for jobs that read it more than once."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


# ---------------------------------------------------------------- reports

def features_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.features_by_price_band(Tables(spark, tables_dir).property)


def campaign_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.campaign_effectiveness(t.marketing_campaign, t.property)


def amenity_rent_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.amenity_rent_premium(t.property, t.lease)


def top_rental_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.top_rental_agents(t.employee, t.office, t.property, t.lease, t.appointment)


def tenant_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.tenant_reliability(t.client, t.lease)


def office_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.office_performance(t.office, t.employee, t.property, t.client, t.lease, t.appointment, t.deal)


def seasonal_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.seasonal_sales(t.deal, t.property)


def lease_term_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lease_term_profile(Tables(spark, tables_dir).lease)


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_activity(Tables(spark, tables_dir).deal)


def size_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.size_value(t.property, t.deal)


def neighborhood_security(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.neighborhood_security(Tables(spark, tables_dir).property)


def management_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.management_scorecard(t.office, t.employee, t.property, t.client, t.lease, t.appointment, t.deal)


def top_agents_by_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.top_agents_by_commission(t.deal, t.employee)


def days_on_market_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.days_on_market_by_type(t.property, t.property_type)


def lead_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lead_funnel(Tables(spark, tables_dir).client_lead)


def properties_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.properties_with_features(Tables(spark, tables_dir).property)


def office_closing_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.office_closing_rank(t.deal, t.property, t.office)


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.monthly_revenue_growth(t.deal, t.lease)


def dual_role_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dual_role_clients(Tables(spark, tables_dir).client)


def campaign_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.campaign_roi(t.marketing_campaign, t.deal)


def comparable_sales_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.comparable_sales_estimate(Tables(spark, tables_dir).property)


def lead_conversion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return propensity.lead_conversion_propensity(Tables(spark, tables_dir).client_lead)


def sale_amenity_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each amenity adds to sale prices, among listings alike in size, type and area."""
    checkpoint_dir(spark)
    return premium.sale_amenity_premium(Tables(spark, tables_dir).property)


def neighborhood_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.neighborhood_activity(t.property, t.appointment, t.client_lead, t.deal)


def listing_alerts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The newest matching listings for every open buyer lead."""
    t = Tables(spark, tables_dir)
    return matching.listing_alerts(t.client_lead, t.property, k)


def team_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals and commissions of every manager's team, at all depths of the hierarchy."""
    checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    return teams.team_production(t.employee, t.deal)


# ---------------------------------------------------------------- feed cleansing

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.feed_rows(Tables(spark, tables_dir).listing_feed)


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir)


def feed_typed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.feed_typed_values(_feed(spark, tables_dir))


def parsed_property_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.parsed_property_addresses(_feed(spark, tables_dir))


def parsed_bed_bath(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.parsed_bed_bath(_feed(spark, tables_dir))


def parsed_agent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.parsed_agent_names(_feed(spark, tables_dir))


def parsed_buyer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.parsed_buyer_profiles(_feed(spark, tables_dir))


def parsed_buyer_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.parsed_buyer_contacts(_feed(spark, tables_dir))


def feed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.feed_visits(_feed(spark, tables_dir))


def parsed_commission_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.parsed_commission_splits(_feed(spark, tables_dir))


def feed_required_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.feed_required_documents(_feed(spark, tables_dir))


def parsed_lease_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.parsed_lease_periods(_feed(spark, tables_dir))


def recoded_feed_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.recoded_feed_codes(_feed(spark, tables_dir))


# ---------------------------------------------------------------- nested child tables

def client_role_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.client_role_rows(Tables(spark, tables_dir).client)


def property_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.property_feature_rows(Tables(spark, tables_dir).property)


def commission_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.commission_rows(Tables(spark, tables_dir).deal)


def payment_record_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.payment_record_rows(Tables(spark, tables_dir).lease)


# ---------------------------------------------------------------- integrity

def _snapshot(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: t[name] for name in SNAPSHOT_TABLES}


def required_column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.required_column_violations(_snapshot(spark, tables_dir))


def capacity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.capacity_violations(_snapshot(spark, tables_dir))


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.domain_violations(_snapshot(spark, tables_dir))


def unique_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unique_key_violations(_snapshot(spark, tables_dir))


def reference_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reference_violations(_snapshot(spark, tables_dir))


def check_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_rule_violations(_snapshot(spark, tables_dir))


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.integrity_audit(_snapshot(spark, tables_dir))


def _delete(t: Tables, table: str, decisions: DataFrame, target: str) -> DataFrame:
    """Write what is left of a table and of the tables whose rows go with it; the given ones are not touched."""
    decisions = _checkpointed(decisions)
    left = quality.delete_with_children(t.flat_tables() if t.flat else {table: t[table]}, table, decisions)
    for name, rows in left.items():
        snapshot.write_table(rows, target, name)
    return decisions


def property_delete_check(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Deletability of every listing: features and media go with it, other references block.

    What stays is written under ``target`` (a fresh folder in the checkpoint area by default): table
    ``property``, and ``property_feature`` and ``property_media`` where these are tables of their own.
    """
    t = Tables(spark, tables_dir)
    refs = {n: t[n] for n in ("appointment", "deal", "lease", "marketing_campaign", "client_lead")}
    if t.flat:
        refs["document"] = t["document"]
    return _delete(t, "property", quality.property_delete_check(t.property, refs), target or scratch_path(spark, "listing-deletes"))


def client_delete_check(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Deletability of every client; what stays of ``client`` (and ``client_role``, if apart) is written under ``target``."""
    t = Tables(spark, tables_dir)
    decisions = quality.client_delete_check(t.client, t.appointment, t.deal, t.lease)
    return _delete(t, "client", decisions, target or scratch_path(spark, "client-deletes"))


def merge_duplicate_clients(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge client records that share an email.

    The clients that stay, and appointments, deals and leases with their ids, are written under ``target`` (a fresh
    folder in the checkpoint area by default); the given tables are not touched.
    """
    t, target = Tables(spark, tables_dir), target or scratch_path(spark, "client-merge")
    tables = {name: t[name] for name in ("client", *merge.PARTIES)}
    ids = _checkpointed(merge.staying_ids(t.client))
    merged = merge.merge_duplicate_clients(tables, ids)
    for name, rows in merged.items():
        if t.flat and name in FLAT_TABLES:
            column, own, _, child, _ = FLAT_TABLES[name]
            snapshot.write_table(rows.drop(column), target, own)
            snapshot.write_table(nested.child_table(merged, child), target, child)
        else:
            snapshot.write_table(rows, target, name)
    written = Tables(spark, target)
    return merge.merge_report({name: written[name] for name in merged}, ids)


# ---------------------------------------------------------------- captured changes

def deal_change_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Parsed deal changes; those that cannot be parsed are written as ``rejected_changes`` under ``target``."""
    rows, rejects = changes.deal_change_rows(Tables(spark, tables_dir).change_event)
    snapshot.write_table(rejects, target or scratch_path(spark, "deal-changes"), "rejected_changes")
    return rows


def lead_change_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Parsed lead changes; those that cannot be parsed are written as ``rejected_changes`` under ``target``."""
    rows, rejects = changes.lead_change_rows(Tables(spark, tables_dir).change_event)
    snapshot.write_table(rejects, target or scratch_path(spark, "lead-changes"), "rejected_changes")
    return rows


def deal_state_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.deal_state_from_changes(t.deal, changes.deal_change_rows(t.change_event)[0])


def close_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.close_properties(t.property, changes.deal_change_rows(t.change_event)[0])


def accrue_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.accrue_commissions(t.deal, t.employee, changes.deal_change_rows(t.change_event)[0])


def convert_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.convert_leads(t.client_lead, t.client, changes.lead_change_rows(t.change_event)[0])


def number_new_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.number_new_employees(t.change_event, t.employee, t.office)


def stamp_property_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.stamp_property_updates(t.property, t.change_event, changes.deal_change_rows(t.change_event)[0])


def apply_column_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.apply_column_defaults(Tables(spark, tables_dir).change_event)


# ---------------------------------------------------------------- feed load

def _staged(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, tables_dir)
    return t, load.stage_feed(cleanse.feed_rows(t.listing_feed))


def feed_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_offices(staged, t.office)


def feed_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_employees(staged, t.employee)


def feed_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_clients(staged, t.client)


def feed_client_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_client_roles(load.feed_clients(staged, t.client), staged)


def feed_property_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_property_types(staged, t.property_type)


def feed_property_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_property_upsert(staged, t.property).drop("property_id", "listing_key")


def feed_property_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, staged = _staged(spark, tables_dir)
    return load.feed_property_features(staged)


def feed_transaction_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_transaction_upsert(staged, t.deal).drop("transaction_id")


def feed_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, staged = _staged(spark, tables_dir)
    return load.feed_appointments(staged)


def feed_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_commissions(staged, t.deal)


def feed_deal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_deal_documents(staged, load.feed_transaction_upsert(staged, t.deal))


def feed_client_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, staged = _staged(spark, tables_dir)
    return load.feed_client_leads(staged)


def feed_property_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_property_media(staged, load.feed_property_upsert(staged, t.property))


def feed_leases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_leases(staged, t.lease)


def feed_lease_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    return load.feed_lease_payments(load.feed_leases(staged, t.lease))


def feed_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, staged = _staged(spark, tables_dir)
    return load.feed_campaigns(staged)


def feed_entity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, staged = _staged(spark, tables_dir)
    staged = _checkpointed(staged)  # parsed once for all five dimensions
    return load.feed_entity_keys(load.feed_offices(staged, t.office), load.feed_employees(staged, t.employee),
                                 load.feed_clients(staged, t.client), load.feed_property_upsert(staged, t.property),
                                 load.feed_transaction_upsert(staged, t.deal))


# ---------------------------------------------------------------- whole jobs

def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each feed row is accepted, and the table rules that it or a part of it breaks."""
    t, staged = _staged(spark, tables_dir)
    staged = _checkpointed(staged)
    _, rejects = quarantine.split(staged, {name: t[name] for name in ("office", "employee", "client")})
    return quarantine.verdicts(staged, rejects)


def load_feed_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None,
                       stored_dir: str | None = None) -> DataFrame:
    """Load the whole feed on top of the stored tables, write the sixteen whole tables under ``target``, and count.

    The stored tables are those of ``tables_dir``, or of ``stored_dir``, which can be the target of an earlier load.
    """
    feed = Tables(spark, tables_dir).listing_feed
    stored = Tables(spark, stored_dir or tables_dir).flat_tables()
    new, rejects = load_plan.normalize(cleanse.delivered_rows(feed), stored)
    return load_plan.store(cleanse.feed_rows(feed), stored, new, rejects, target or scratch_path(spark, "feed-load"))


def apply_change_stream(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Run the whole change job, write the snapshot after it under ``target``, and count the rows of its outputs.

    Tables without changes are not copied: the new snapshot refers to where they are.
    """
    t, stored = Tables(spark, tables_dir), _snapshot(spark, tables_dir)
    target = target or scratch_path(spark, "change-job")
    counts = change_plan.store(stored, change_plan.apply_changes(t.change_event, stored), target)
    for name in set(SNAPSHOT_TABLES).difference(r["output"] for r in counts.select("output").collect()):
        if t.flat and name in FLAT_TABLES:
            snapshot.write_table(stored[name], target, name)
        else:
            snapshot.link_table(spark, table_path(spark, tables_dir, name), target, name)
    return counts


def write_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the ten snapshot tables under ``target`` (a fresh folder in the checkpoint area by default)."""
    target = target or scratch_path(spark, "snapshot")
    return snapshot.write_snapshot(_snapshot(spark, tables_dir), target)


# ---------------------------------------------------------------- streaming

def stream_feed_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed file(s) of ``tables_dir`` into a fresh staged-feed sink."""
    work, (source, pattern) = scratch_path(spark, "feed-intake"), stream_source(spark, tables_dir, FEED_TABLE)
    return streams.feed_intake(spark, source, f"{work}/staged", f"{work}/checkpoint", pattern=pattern)


def stream_deal_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, (source, pattern) = Tables(spark, tables_dir), stream_source(spark, tables_dir, CHANGE_TABLE)
    return streams.deal_state(spark, t.deal, source, scratch_path(spark, "deal-state"), pattern)


def stream_commission_accrual(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, (source, pattern) = Tables(spark, tables_dir), stream_source(spark, tables_dir, CHANGE_TABLE)
    return streams.commission_accrual(spark, t.deal, t.employee, source, scratch_path(spark, "accrual"), pattern)


def stream_lead_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, (source, pattern) = Tables(spark, tables_dir), stream_source(spark, tables_dir, CHANGE_TABLE)
    return streams.lead_conversion(spark, t.client_lead, t.client, source, scratch_path(spark, "conversion"), pattern)


def stream_lead_source_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, (source, pattern) = Tables(spark, tables_dir), stream_source(spark, tables_dir, CHANGE_TABLE)
    return streams.lead_source_funnel(spark, t.client_lead, source, scratch_path(spark, "funnel"), pattern)
