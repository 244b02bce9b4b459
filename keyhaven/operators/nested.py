"""Flat child tables unnested from the snapshot's nested columns, and back.

Roles live inside client rows, features inside listings, payments inside
leases and the commission inside its deal.  These jobs give each child its
own table, one row per element, with the owning row's key attached.  They are
narrow transformations: no shuffle, one pass over the parent table.

A feed load works on flat tables, where a listing or client can have any number of
children; ``with_children`` gives its results the nested columns that reports and checks read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def client_role_rows(client: DataFrame) -> DataFrame:
    """One row per element of ``client.roles``."""
    return client.select("client_id", F.inline("roles")).select(
        "client_role_id", "client_id", "role_type", "is_active", "created_at")


def property_feature_rows(property: DataFrame) -> DataFrame:
    """One row per element of ``property.features``, repeats kept."""
    return property.select("property_id", F.inline("features")).select(
        "feature_id", "property_id", "feature_type", "feature_name", "feature_value")


def commission_rows(deal: DataFrame) -> DataFrame:
    """One row per deal with a commission, with the deal's agents attached."""
    c = F.col("commission")
    return deal.filter(c.isNotNull()).select(
        c["commission_id"].alias("commission_id"), "transaction_id",
        c["total_commission_amount"].alias("total_commission_amount"),
        "listing_agent_id", c["listing_agent_amount"].alias("listing_agent_amount"),
        "selling_agent_id", c["selling_agent_amount"].alias("selling_agent_amount"),
        c["office_split_percentage"].alias("office_split_percentage"),
        c["payout_status"].alias("payout_status"), c["payout_date"].alias("payout_date"),
        c["created_at"].alias("created_at"))


def payment_record_rows(lease: DataFrame) -> DataFrame:
    """One row per element of ``lease.payments``."""
    return lease.select("lease_id", F.inline("payments")).select(
        "payment_id", "lease_id", "payment_date", "amount", "payment_type", "payment_method",
        "reference_number", "status", "notes")


# Parent table, its nested column, its name and key as a flat table, and the child table with its elements' columns.
FLAT_TABLES = {
    "client": ("roles", "client", "client_id", "client_role", ("client_role_id", "role_type", "is_active", "created_at")),
    "property": ("features", "property", "property_id", "property_feature",
                 ("feature_id", "feature_type", "feature_name", "feature_value")),
    "deal": ("commission", "transaction", "transaction_id", "commission",
             ("commission_id", "total_commission_amount", "listing_agent_amount", "selling_agent_amount",
              "office_split_percentage", "payout_status", "payout_date", "created_at")),
    "lease": ("payments", "lease", "lease_id", "payment_record",
              ("payment_id", "payment_date", "amount", "payment_type", "payment_method", "reference_number", "status", "notes")),
}


def flat_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten snapshot tables as fourteen flat ones (deals are then named ``transaction``); flat ones stay as they are."""
    if "transaction" in tables:
        return tables
    made = {name: df for name, df in tables.items() if name not in FLAT_TABLES}
    for parent, (column, name, _, child, _) in FLAT_TABLES.items():
        made[name] = tables[parent].drop(column)
        made[child] = child_table(tables, child)
    return made


def with_children(parent: str, flat: DataFrame, children: DataFrame) -> DataFrame:
    """A snapshot table from its flat rows and child rows; rows without children get NULL."""
    column, _, key, _, fields = FLAT_TABLES[parent]
    element = F.struct(*fields)
    collected = F.min(element) if column == "commission" else F.sort_array(F.collect_list(element))
    return flat.join(children.groupBy(key).agg(collected.alias(column)), key, "left").select(*flat.columns, column)


def child_table(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """A nested child table by name, built from its parent in ``tables``."""
    builders = {"client_role": ("client", client_role_rows), "property_feature": ("property", property_feature_rows),
                "commission": ("deal", commission_rows), "payment_record": ("lease", payment_record_rows)}
    parent, build = builders[name]
    return build(tables[parent])
