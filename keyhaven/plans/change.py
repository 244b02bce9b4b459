"""The whole change job: captured changes applied to the snapshot, with derived rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyhaven.operators import changes
from keyhaven.operators.load import past_stored
from keyhaven.session import checkpoint_dir
from keyhaven.sources import snapshot


def apply_changes(change_event: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every output of the change job, keyed by name.

    The changes are read once, and deal and lead changes parsed once, into the shared checkpoint folder; the
    merged deal state, closings, accrued commissions, converted clients, employee codes and listing stamps
    all derive from those in capture order.
    """
    checkpoint_dir(change_event.sparkSession)
    change_event = change_event.dropDuplicates(["change_id"]).checkpoint()
    deal_changes, deal_rejects = changes.deal_change_rows(change_event)
    lead_changes, lead_rejects = changes.lead_change_rows(change_event)
    deal_changes, lead_changes = deal_changes.checkpoint(), lead_changes.checkpoint()
    return {
        "deal_state": changes.deal_state_from_changes(stored["deal"], deal_changes),
        "lead_state": _last(lead_changes, "lead_id", changes.LEAD_FIELDS),
        "closed_properties": changes.close_properties(stored["property"], deal_changes),
        "accrued_commissions": changes.accrue_commissions(stored["deal"], stored["employee"], deal_changes),
        "converted_clients": changes.convert_leads(stored["client_lead"], stored["client"], lead_changes),
        "employee_codes": changes.number_new_employees(change_event, stored["employee"], stored["office"]),
        "employee_inserts": changes.apply_column_defaults(change_event),
        "stamped_properties": changes.stamp_property_updates(stored["property"], change_event, deal_changes),
        "quarantined_changes": deal_rejects.unionByName(lead_rejects),
    }


def _last(rows: DataFrame, key: str, fields) -> DataFrame:
    """Each changed row's last captured values."""
    last = rows.groupBy(key).agg(F.max_by(F.struct(*[name for name, _ in fields]), "change_id").alias("_w"))
    return last.select(key, "_w.*")


def _overlaid(stored: DataFrame, changed: DataFrame, key: str, columns: list[str], add: bool = False) -> DataFrame:
    """``stored`` with the ``columns`` of ``changed``, NULLs too, in the rows that it has; with ``add``, also its new rows."""
    joined = stored.join(changed.select(key, F.struct(*columns).alias("_new")), key, "full" if add else "left")

    def value(name: str) -> Column:
        return F.when(F.col("_new").isNotNull(), F.col(f"_new.{name}")).otherwise(F.col(name)).alias(name)

    return joined.select(*[value(c) if c in columns else F.col(c) for c in stored.columns])


def _with_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """``stored`` and new rows, which leave the columns that they lack NULL."""
    typed = [F.col(f.name).cast(f.dataType) for f in stored.schema if f.name in rows.columns]
    return stored.unionByName(rows.select(*typed), allowMissingColumns=True)


def changed_tables(stored: dict[str, DataFrame], outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The whole tables that the changes touch, as they are after the last change."""
    listings = _overlaid(stored["property"], outputs["closed_properties"], "property_id", ["date_sold", "sold_price"])
    listings = _overlaid(listings, outputs["stamped_properties"], "property_id", ["current_status", "list_price", "updated_at"])

    deals = _overlaid(stored["deal"], outputs["deal_state"], "transaction_id", [name for name, _ in changes.DEAL_FIELDS], add=True)
    kind = stored["deal"].schema["commission"].dataType
    numbered = outputs["accrued_commissions"].withColumns({
        "commission_id": past_stored(stored["deal"].select("commission.commission_id"), "commission_id") + F.col("change_id"),
        "payout_date": F.lit(None).cast("date")})
    accrued = numbered.select("transaction_id", F.struct(*kind.names).cast(kind).alias("_accrued"))
    deals = deals.join(accrued, "transaction_id", "left").withColumn("commission", F.coalesce("commission", "_accrued")) \
        .select(*stored["deal"].columns)

    clients = outputs["converted_clients"].withColumns({
        "client_id": past_stored(stored["client"], "client_id") + F.col("change_id"), "is_vip": F.lit(False),
        "created_at": F.col("registration_date").cast("timestamp_ntz")})
    codes = outputs["employee_codes"].select("employee_id", "employee_code")
    hires = outputs["employee_inserts"].drop("employee_code").join(codes, "employee_id", "left")
    return {
        "property": listings, "deal": deals, "client": _with_rows(stored["client"], clients),
        "client_lead": _overlaid(stored["client_lead"], outputs["lead_state"], "lead_id",
                                 [name for name, _ in changes.LEAD_FIELDS], add=True),
        "employee": _with_rows(stored["employee"], hires),
    }


def store(stored: dict[str, DataFrame], outputs: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the changed tables under ``target`` and the job's other outputs under ``target/changes``.

    Returns ``(output, rows)`` as read back.
    """
    spark, own = stored["deal"].sparkSession, f"{target.rstrip('/')}/changes"
    derived = snapshot.write_snapshot(outputs, own)
    outputs = {name: snapshot.read_table(spark, own, name, rows.schema) for name, rows in outputs.items()}
    return derived.unionByName(snapshot.write_snapshot(changed_tables(stored, outputs), target)).toDF("output", "rows")
