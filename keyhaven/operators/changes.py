"""Change-driven jobs: captured row changes applied and their derived rows.

``change_event`` holds after-images of deal, lead, listing and employee rows,
captured after the snapshot and delivered possibly twice and possibly late.
Every job here dedupes on ``change_id`` and orders by ``change_id`` (capture
order), never by arrival, so late events land where they were captured.

Keyed "latest value" merges use ``max_by`` over a struct, which Spark
partially aggregates before the shuffle: a transaction or listing with very
many changes reaches the reducer as one partial row per task.  The
before-status lookups of commission accrual and lead conversion are a lag in
change order computed over range-partitioned chunks, so one key's long
history is split across tasks too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyhaven import schema
from keyhaven.session import DEFAULT_AS_OF
from keyhaven.functions.common import start_of

DEAL_FIELDS = (
    ("transaction_code", "string"), ("property_id", "bigint"), ("listing_agent_id", "bigint"),
    ("selling_agent_id", "bigint"), ("transaction_type", "string"), ("status", "string"),
    ("transaction_amount", "decimal(12,2)"), ("closing_date", "date"),
)
LEAD_FIELDS = (
    ("first_name", "string"), ("last_name", "string"), ("email", "string"), ("phone", "string"),
    ("assigned_agent_id", "bigint"), ("lead_status", "string"),
)
PROPERTY_FIELDS = (("current_status", "string"), ("list_price", "decimal(12,2)"))
EMPLOYEE_FIELDS = (
    ("employee_id", "bigint"), ("employee_code", "string"), ("first_name", "string"), ("last_name", "string"),
    ("email", "string"), ("phone", "string"), ("job_title", "string"), ("employment_status", "string"),
    ("office_id", "bigint"), ("manager_id", "bigint"), ("hire_date", "date"),
    ("commission_rate", "decimal(4,2)"), ("created_at", "timestamp_ntz"),
)
DEAL_STATE_COLUMNS = ("transaction_id",) + tuple(f for f, _ in DEAL_FIELDS) + ("last_change_id",)


def captured(change_event: DataFrame, entity: str, op: str | None = None) -> DataFrame:
    """One row per ``change_id`` of one entity (redelivered copies collapse)."""
    rows = change_event.filter(F.col("entity") == entity)
    if op is not None:
        rows = rows.filter(F.col("op") == op)
    return rows.dropDuplicates(["change_id"])


def _convert(text: Column, type_name: str) -> Column:
    if type_name == "string":
        return text
    if type_name == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if type_name == "timestamp_ntz":
        return F.try_to_timestamp(text).cast("timestamp_ntz")
    return text.try_cast(type_name)


def parse_payload(changes: DataFrame, fields) -> DataFrame:
    """Typed payload fields plus ``_bad`` (the payload is no JSON object, or a value does not convert).

    Every field is first read as JSON text with a declared all-string schema,
    then converted; a non-NULL text whose conversion is NULL marks the row bad.
    """
    text_schema = "struct<" + ",".join(f"`{name}`:string" for name, _ in fields) + ">"
    parsed = changes.withColumn("_obj", F.from_json("payload", text_schema)) \
        .withColumn("_keys", F.json_object_keys("payload"))
    typed = {name: _convert(F.col("_obj")[name], t) for name, t in fields}
    failures = [F.col("_obj")[name].isNotNull() & typed[name].isNull() for name, _ in fields]
    bad = F.col("_keys").isNull()
    for f in failures:
        bad = bad | f
    return parsed.withColumns(typed).withColumn("_bad", bad).drop("_obj")


def _change_rows(change_event: DataFrame, entity: str, id_name: str, fields) -> tuple[DataFrame, DataFrame]:
    rows = parse_payload(captured(change_event, entity), fields)
    good = rows.filter(~F.col("_bad")).select(
        "change_id", "op", F.col("entity_id").alias(id_name), "event_time", "ingest_time",
        *[name for name, _ in fields])
    bad = rows.filter(F.col("_bad")).select("change_id", "entity", "payload")
    return good, bad


def deal_change_rows(change_event: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed deal changes and the quarantined ones (unparseable payloads)."""
    return _change_rows(change_event, "deal", "transaction_id", DEAL_FIELDS)


def lead_change_rows(change_event: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed lead changes and the quarantined ones (unparseable payloads)."""
    return _change_rows(change_event, "client_lead", "lead_id", LEAD_FIELDS)


def property_change_rows(change_event: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed listing changes and the quarantined ones."""
    return _change_rows(change_event, "property", "property_id", PROPERTY_FIELDS)


# ---------------------------------------------------------------- keyed upsert

def merge_latest(state: DataFrame, updates: DataFrame, key: str, seq: str, columns: list[str]) -> DataFrame:
    """Keyed upsert: per key, the row with the highest ``seq`` wins (state rows rank below any update
    when their ``seq`` is NULL).  Replaying ``updates`` or splitting them into batches gives the same
    result, because the winner of a key depends only on the set of candidate rows.
    """
    order = F.coalesce(F.col(seq), F.lit(-1))
    candidates = state.select(key, seq, *columns).unionByName(updates.select(key, seq, *columns))
    latest = candidates.groupBy(key).agg(F.max_by(F.struct(seq, *columns), order).alias("_w"))
    return latest.select(key, *[F.col("_w")[c].alias(c) for c in [seq] + list(columns)])


def merge_by_key(existing: DataFrame, batch: DataFrame, key: str, seq: str,
                 update_columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Keyed upsert of ``batch`` into ``existing``, both carrying an order column ``seq``.

    Per key, columns in ``update_columns`` take the value of the last row
    (even when NULL) and every other column keeps the first row's value,
    existing rows ranking first.  With no update columns this is
    insert-if-absent.  One aggregate: ``min_by``/``max_by`` over structs,
    combined map-side, so a key repeated across a third of the batch reaches
    the reducer as one partial row per task.
    """
    others = [c for c in existing.columns if c not in (key, seq) and c not in update_columns]
    rank = F.struct(F.when(F.col("_existing"), 0).otherwise(1), F.col(seq))
    rows = existing.withColumn("_existing", F.lit(True)).unionByName(
        batch.select(*existing.columns).withColumn("_existing", F.lit(False)))
    aggs = [F.min_by(F.struct(seq, *others), rank).alias("_first")]
    if update_columns:
        aggs.append(F.max_by(F.struct(*update_columns), rank).alias("_last"))
    merged = rows.groupBy(key).agg(*aggs)
    picked = {c: F.col(f"_first.{c}") for c in [seq] + others}
    picked.update({c: F.col(f"_last.{c}") for c in update_columns})
    return merged.select(key, *[picked[c].alias(c) for c in existing.columns if c != key])


def deal_state(deal: DataFrame) -> DataFrame:
    """The stored deals as merge state (no change applied yet)."""
    return deal.select(*[F.col(c) for c in DEAL_STATE_COLUMNS[:-1]],
                       F.lit(None).cast("bigint").alias("last_change_id"))


def deal_state_from_changes(deal: DataFrame, deal_changes: DataFrame) -> DataFrame:
    """Each transaction with the values of its last captured change (by change_id), else as stored."""
    fields = [f for f, _ in DEAL_FIELDS]
    updates = deal_changes.select("transaction_id", F.col("change_id").alias("last_change_id"), *fields)
    merged = merge_latest(deal_state(deal), updates, "transaction_id", "last_change_id", fields)
    return merged.select(*DEAL_STATE_COLUMNS)


# ---------------------------------------------------------------- derivations

def _closing_events(deal_changes: DataFrame) -> DataFrame:
    fired = deal_changes.filter((F.col("op") == "insert") & (F.col("status") == "completed"))
    status = F.when(F.col("transaction_type") == "sale", "sold").when(F.col("transaction_type") == "rental", "rented")
    last = fired.groupBy("property_id").agg(F.max_by(F.struct(
        status.alias("current_status"), F.col("closing_date").alias("date_sold"),
        F.col("transaction_amount").alias("sold_price"), F.col("change_id").alias("closing_change_id"),
        F.col("event_time").alias("event_time")), F.col("change_id")).alias("_w"))
    return last.select("property_id", "_w.*")


def close_properties(property: DataFrame, deal_changes: DataFrame) -> DataFrame:
    """Listings closed by an inserted completed transaction; the last firing change decides."""
    closings = _closing_events(deal_changes).join(property.select("property_id"), "property_id", "left_semi")
    return closings.select("property_id", "current_status", "date_sold",
                           F.col("sold_price").cast("decimal(12,2)").alias("sold_price"), "closing_change_id")


# Change ids are unique, so a chunk of a key's history has at most this many rows.
CHUNK_IDS = 50_000


def chunk_of(change_id: str = "change_id") -> Column:
    """The part of its key's history that a change belongs to."""
    return F.floor(F.col(change_id) / F.lit(CHUNK_IDS)).cast("bigint")


def status_steps(changes: DataFrame, key: str, field: str, value: str) -> DataFrame:
    """Per key and chunk: the ``last`` value of ``field``, and the ``updates`` that set it to ``value``.

    A window partitioned by the key alone would put a key holding a third of all changes into one task, so
    the value before each update is looked up within its chunk.  The first change of a chunk (``opens``) has
    none yet; :func:`turned` finds it.  Whole chunks can be replaced when late changes arrive.
    """
    within = Window.partitionBy(key, "chunk").orderBy("change_id")
    rows = changes.withColumn("chunk", chunk_of()).withColumns({
        "before": F.lag(field).over(within), "opens": F.row_number().over(within) == 1})
    update = F.struct(*[c for c in rows.columns if c not in (key, "chunk")])
    sets = (F.col("op") == "update") & (F.col(field) == value)
    return rows.groupBy(key, "chunk").agg(F.max_by(field, "change_id").alias("last"),
                                          F.collect_list(F.when(sets, update)).alias("updates"))


def turned(steps: DataFrame, stored: DataFrame, key: str, field: str) -> DataFrame:
    """The updates in ``steps`` that changed a known other value, be it stored or set by an earlier change."""
    by_chunk = Window.partitionBy(key).orderBy("chunk")
    rows = steps.withColumns({"_earlier": F.lag("last").over(by_chunk), "_first": F.row_number().over(by_chunk) == 1}) \
        .join(stored.select(key, F.col(field).alias("_stored")), key, "left") \
        .withColumn("_outside", F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_earlier")))
    before = F.when(F.col("opens"), F.col("_outside")).otherwise(F.col("before"))
    return rows.select(key, "_outside", F.inline("updates")).filter(before.isNotNull() & (before != F.col(field))) \
        .drop("_outside", "before", "opens")


def accrue_commissions(deal: DataFrame, employee: DataFrame, deal_changes: DataFrame) -> DataFrame:
    """Commissions accrued when a transaction is updated to completed and has none yet.

    Total is 6% of the amount; each agent's share is the total times the
    agent's own rate (so shares need not add up).  Only the first accrual of
    a transaction counts.
    """
    return commissions_from_steps(deal, employee, status_steps(deal_changes, "transaction_id", "status", "completed"))


def commissions_from_steps(deal: DataFrame, employee: DataFrame, steps: DataFrame) -> DataFrame:
    """The commissions that completed transactions in ``steps`` accrue."""
    firing = turned(steps, deal, "transaction_id", "status")
    no_stored = firing.join(deal.filter(F.col("commission").isNotNull()).select("transaction_id"),
                            "transaction_id", "left_anti")
    rates = employee.select("employee_id", "commission_rate")
    listing = rates.select(F.col("employee_id").alias("listing_agent_id"), F.col("commission_rate").alias("_lr"))
    selling = rates.select(F.col("employee_id").alias("selling_agent_id"), F.col("commission_rate").alias("_sr"))
    priced = no_stored.join(listing, "listing_agent_id", "left").join(selling, "selling_agent_id", "left") \
        .filter(F.col("_lr").isNotNull())
    total = F.round(F.col("transaction_amount") * F.lit(0.06).cast("decimal(3,2)"), 2)
    priced = priced.withColumn("_total", total)

    def share(rate: str) -> Column:
        return F.round(F.col("_total") * F.col(rate) / 100, 2).try_cast("decimal(10,2)")

    rows = priced.select(
        "transaction_id", "change_id",
        F.col("_total").try_cast("decimal(10,2)").alias("total_commission_amount"),
        "listing_agent_id", share("_lr").alias("listing_agent_amount"),
        "selling_agent_id",
        F.when(F.col("selling_agent_id").isNull(), F.lit(0).cast("decimal(10,2)"))
        .otherwise(share("_sr")).alias("selling_agent_amount"),
        F.lit("pending").alias("payout_status"),
        F.lit(50).cast("decimal(4,2)").alias("office_split_percentage"),
        F.col("event_time").alias("created_at"))
    first = rows.groupBy("transaction_id").agg(F.min_by(F.struct(*rows.columns), F.col("change_id")).alias("_w"))
    return first.select("_w.*")


def convert_leads(client_lead: DataFrame, client: DataFrame, lead_changes: DataFrame) -> DataFrame:
    """Clients created when a lead is updated to converted and its email is new; one client per email."""
    return clients_from_steps(client_lead, client, status_steps(lead_changes, "lead_id", "lead_status", "converted"))


def clients_from_steps(client_lead: DataFrame, client: DataFrame, steps: DataFrame) -> DataFrame:
    """The clients that converted leads in ``steps`` create."""
    firing = turned(steps, client_lead, "lead_id", "lead_status").filter(F.col("email").isNotNull())
    known = client.select("email").filter(F.col("email").isNotNull()).distinct()
    creating = firing.join(known, "email", "left_anti").filter(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("phone").isNotNull())
    rows = creating.select(
        "lead_id", "change_id", F.lit("individual").alias("client_type"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "phone", "assigned_agent_id",
        F.concat(F.lit("Converted from lead ID: "), F.col("lead_id").cast("string")).alias("notes"),
        F.to_date("event_time").alias("registration_date"))
    first = rows.groupBy("email").agg(F.min_by(F.struct(*rows.columns), F.col("change_id")).alias("_w"))
    return first.select("_w.*")


def assign_employee_codes(hires: DataFrame, employee: DataFrame, office: DataFrame, order: str,
                          chunk: int = 1 << 16) -> DataFrame:
    """Add ``employee_code`` to new hires: office code, hyphen, running number of at least four digits.

    ``hires`` carries ``office_id`` and an ordering column.  The number
    continues from the highest integer suffix after the same prefix among
    stored codes (offices sharing a code share one numbering) and is padded
    to four digits but never cut.  Hires whose office is unknown get no row.

    Hires are numbered within ranges of ``chunk`` values of the ordering column (a whole number), on
    top of the count of all earlier ranges, so one office's hires are spread over many tasks.
    """
    prefixed = hires.join(office.select("office_id", F.concat(F.col("office_code"), F.lit("-")).alias("prefix")),
                          "office_id")
    code_shape = r"^(.*-)([0-9]+)$"
    existing = employee.filter(F.col("employee_code").rlike(code_shape)).select(
        F.regexp_extract("employee_code", code_shape, 1).alias("prefix"),
        F.regexp_extract("employee_code", code_shape, 2).try_cast("decimal(38,0)").alias("n"))
    highest = existing.groupBy("prefix").agg(F.max("n").alias("_base"))
    prefixed = prefixed.withColumn("_chunk", F.col(order) - F.pmod(F.col(order), F.lit(chunk)))
    earlier = Window.partitionBy("prefix").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = prefixed.groupBy("prefix", "_chunk").agg(F.count(F.lit(1)).alias("_n")) \
        .select("prefix", "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    running = F.col("_before") + F.row_number().over(Window.partitionBy("prefix", "_chunk").orderBy(order))
    numbered = prefixed.join(before, ["prefix", "_chunk"]).join(highest, "prefix", "left").withColumn(
        "_num", (F.coalesce(F.col("_base"), F.lit(0)) + running).cast("decimal(38,0)").cast("string"))
    code = F.concat(F.col("prefix"), F.when(F.length("_num") >= 4, F.col("_num")).otherwise(F.lpad("_num", 4, "0")))
    return numbered.withColumn("employee_code", code).drop("prefix", "_base", "_num", "_chunk", "_before")


def number_new_employees(change_event: DataFrame, employee: DataFrame, office: DataFrame) -> DataFrame:
    """Employee codes for inserted employees, numbered in capture order (see :func:`assign_employee_codes`)."""
    inserts = parse_payload(captured(change_event, "employee", "insert"),
                            (("employee_id", "bigint"), ("office_id", "bigint")))
    hires = inserts.filter(~F.col("_bad")).select("change_id", "employee_id", "office_id")
    return assign_employee_codes(hires, employee, office, "change_id") \
        .select("employee_id", "change_id", "office_id", "employee_code")


def stamp_property_updates(property: DataFrame, change_event: DataFrame, deal_changes: DataFrame) -> DataFrame:
    """Listings after their captured updates and closings, stamped with the time of the last one."""
    updates, _ = property_change_rows(change_event)
    events = updates.select("property_id", "change_id", "event_time", "current_status", "list_price",
                            F.lit(False).alias("closing")) \
        .unionByName(_closing_events(deal_changes).select(
            "property_id", F.col("closing_change_id").alias("change_id"), "event_time", "current_status",
            F.lit(None).cast("decimal(12,2)").alias("list_price"), F.lit(True).alias("closing")))
    last = events.groupBy("property_id").agg(
        F.max_by(F.struct("current_status", "event_time"), F.col("change_id")).alias("_last"),
        F.max_by(F.struct("list_price"), F.when(~F.col("closing"), F.col("change_id"))).alias("_price"))
    touched = property.select("property_id", F.col("list_price").alias("_stored_price")).join(last, "property_id")
    return touched.select(
        "property_id", F.col("_last.current_status").alias("current_status"),
        F.when(F.col("_price").isNotNull(), F.col("_price.list_price")).otherwise(F.col("_stored_price"))
        .cast("decimal(12,2)").alias("list_price"),
        F.col("_last.event_time").alias("updated_at"))


def apply_column_defaults(change_event: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Captured employee inserts completed with column defaults for omitted (not NULL) columns."""
    as_of = as_of or start_of(DEFAULT_AS_OF)
    rows = parse_payload(captured(change_event, "employee", "insert"), EMPLOYEE_FIELDS)
    keys = F.col("_keys")
    defaults = {"employment_status": F.lit(schema.EMPLOYEE_DEFAULTS["employment_status"]),
                "commission_rate": F.lit(schema.EMPLOYEE_DEFAULTS["commission_rate"]).cast("decimal(4,2)"),
                "created_at": F.lit(as_of).cast("timestamp_ntz")}  # the employee table's column defaults
    out = []
    for name, _ in EMPLOYEE_FIELDS:
        value = F.col(name)
        if name in defaults:
            value = F.when(F.coalesce(F.array_contains(keys, name), F.lit(False)), value).otherwise(defaults[name])
        out.append(value.alias(name))
    return rows.filter(~F.col("_bad")).select(*out)
