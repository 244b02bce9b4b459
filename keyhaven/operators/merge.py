"""Merging client records of the same person.

Records with the same email are one client, whose smallest id stays.  Its roles are those of all
records, and appointments, deals and leases of the others are pointed at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyhaven.operators.quality import client_references

MADE_UP_DOMAIN = "@email.com"  # the feed load makes such addresses from names, so they identify nobody
PARTIES = {"appointment": ("client_id",), "deal": ("buyer_id", "seller_id", "renter_id", "landlord_id"),
           "lease": ("renter_id", "landlord_id")}


def _person(email: Column) -> Column:
    """What records of one person have in common; NULL if the email tells nothing."""
    plain = F.lower(F.trim(email))
    return F.when((plain != "") & ~plain.endswith(MADE_UP_DOMAIN), plain)


def staying_ids(client: DataFrame) -> DataFrame:
    """Every client id with ``kept_id``, the smallest id of the same person."""
    known = client.select("client_id", _person(F.col("email")).alias("person"))
    first = known.filter(F.col("person").isNotNull()).groupBy("person").agg(F.min("client_id").alias("first_id"))
    alone = known.filter(F.col("person").isNull()).select("client_id", F.col("client_id").alias("kept_id"))
    return known.join(first, "person").select("client_id", F.col("first_id").alias("kept_id")).unionByName(alone)


def merged_clients(client: DataFrame, ids: DataFrame) -> DataFrame:
    """The clients that stay, with the first phone and all roles of their records.

    A role type stands once, as the role with the smallest id, and is active if any copy is.
    """
    rows = client.join(ids, "client_id")
    phones = rows.filter(F.col("phone").isNotNull()).groupBy("kept_id").agg(F.min_by("phone", "client_id").alias("first_phone"))
    role = F.struct("client_role_id", "role_type", "is_active", "created_at")
    roles = (rows.select("kept_id", F.inline("roles")).groupBy("kept_id", "role_type")
             .agg(F.min(role).alias("role"), F.max("is_active").alias("active"))
             .groupBy("kept_id").agg(F.sort_array(F.collect_list(F.col("role").withField("is_active", F.col("active")))).alias("all_roles")))
    stays = rows.filter(F.col("client_id") == F.col("kept_id"))
    merged = stays.join(phones, "kept_id", "left").join(roles, "kept_id", "left")
    return merged.withColumns({"phone": F.col("first_phone"), "roles": F.coalesce("all_roles", "roles")}).select(client.columns)


def repointed(rows: DataFrame, columns: tuple[str, ...], ids: DataFrame) -> DataFrame:
    """``rows`` with the staying ids in ``columns``; ids that no client has are left alone."""
    moved = ids.filter(F.col("client_id") != F.col("kept_id"))
    out = rows
    for column in columns:
        new = moved.select(F.col("client_id").alias(column), F.col("kept_id").alias("_kept"))
        out = out.join(new, column, "left").withColumn(column, F.coalesce("_kept", column)).drop("_kept")
    return out.select(rows.columns)


def merge_duplicate_clients(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The client table and the tables that refer to clients after the merge; ``ids`` come from ``staying_ids``."""
    return {"client": merged_clients(tables["client"], ids)} | \
        {name: repointed(tables[name], columns, ids) for name, columns in PARTIES.items()}


def merge_report(merged: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """One row for each client that stays: the ids merged into it, its roles and how many rows refer to it now."""
    groups = ids.groupBy(F.col("kept_id").alias("client_id")).agg(F.sort_array(F.collect_list("client_id")).alias("members"))
    references = client_references(merged["appointment"], merged["deal"], merged["lease"])
    types = F.array_sort(F.array_distinct(F.array_compact(F.coalesce(F.col("roles.role_type"), F.array().cast("array<string>")))))
    return (merged["client"].join(groups, "client_id").join(references, "client_id", "left").select(
        "client_id", F.array_join(F.col("members").cast("array<string>"), ",").alias("merged_ids"), "full_name", "phone",
        F.array_join(types, ",").alias("role_types"), F.coalesce("references", F.lit(0)).alias("reference_rows")))
