"""Integrity jobs: the database's constraints re-aimed as data-quality checks.

Parquet enforces nothing, so each constraint family is a job that lists its
violations as ``(table_name, row_id, rule)``.  The rules about single rows are
evaluated together, nested child rows included, in one scan of each table.
Keys of all tables, the ones rows hold and the ones they refer to, meet in one
aggregate, which turns a value held by a third of all rows into one row per
task; only values in conflict are looked up again.  So the whole audit scans
each table three times, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven import schema

VIOLATION_COLUMNS = ("table_name", "row_id", "rule")
#: Gives the rules of a table, as columns that hold a rule's name where it is broken, from the table's name, its
#: fields and a way to reach them: child rows are elements of a nested column.
Rules = Callable[[str, list[T.StructField], Callable[[str], Column]], list[Column]]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _broken(table: str, row_id: Column, rules: list[Column]) -> Column:
    """One violation for each broken rule of a row."""
    names = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return F.transform(names, lambda r: F.struct(F.lit(table).alias("table_name"), row_id.cast("bigint").alias("row_id"),
                                                 r.alias("rule")))


def _row_violations(tables: dict[str, DataFrame], *families: Rules) -> DataFrame:
    """The violations of all given families, from one scan of each table."""
    def rules(table: str, fields: list[T.StructField], value: Callable[[str], Column]) -> list[Column]:
        return [rule for family in families for rule in family(table, fields, value)]

    frames = []
    for table, key in schema.PRIMARY_KEY.items():
        if table not in tables:
            continue
        df, found = tables[table], []
        own = rules(table, df.schema.fields, F.col)
        if own:
            found.append(_broken(table, F.col(key), own))
        for child, (parent, nested, child_id) in schema.NESTED.items():
            if parent != table or nested not in df.columns:  # a flat table has its children elsewhere
                continue
            kind, column = df.schema[nested].dataType, F.col(nested)
            element = kind.elementType if isinstance(kind, T.ArrayType) else kind
            if not rules(child, element.fields, column.getItem):
                continue
            rows = column if isinstance(kind, T.ArrayType) else F.when(column.isNotNull(), F.array(column))
            found.append(F.flatten(F.transform(rows, _child_rules(child, child_id, element.fields, rules))))
        if found:
            none = F.array().cast("array<struct<table_name:string,row_id:bigint,rule:string>>")
            frames.append(df.select(F.inline(F.flatten(F.array(*[F.coalesce(f, none) for f in found])))))
    return _union(frames)


def _child_rules(child: str, child_id: str, fields: list[T.StructField], rules: Rules) -> Callable[[Column], Column]:
    return lambda e: _broken(child, e[child_id], rules(child, fields, lambda name: e[name]))


def _required(table: str, fields: list[T.StructField], value: Callable[[str], Column]) -> list[Column]:
    return [F.when(value(c).isNull(), F.lit(f"required:{c}")) for c in schema.REQUIRED.get(table, ())]


def _capacity(table: str, fields: list[T.StructField], value: Callable[[str], Column]) -> list[Column]:
    limits = {f.name: schema.CAPACITY_BY_TABLE.get((table, f.name), schema.CAPACITY.get(f.name))
              for f in fields if isinstance(f.dataType, T.StringType)}
    return [F.when(F.length(value(c)) > limit, F.lit(f"capacity:{c}")) for c, limit in limits.items() if limit is not None]


def _domains(table: str, fields: list[T.StructField], value: Callable[[str], Column]) -> list[Column]:
    return [F.when(~value(c).isin(*allowed), F.lit(f"domain:{table}.{c}"))
            for (owner, c), allowed in schema.DOMAINS.items() if owner == table]


def _fails(pred: Column, name: str) -> Column:
    """Rule name when the predicate is false; a NULL (unknown) result passes."""
    return F.when(~F.coalesce(pred, F.lit(True)), F.lit(name))


def _checks(table: str, fields: list[T.StructField], c: Callable[[str], Column]) -> list[Column]:
    """The ten business rules."""
    if table == "employee":
        return [_fails(c("commission_rate").between(0, 15), "rate")]
    if table == "client":
        company = (c("client_type") == "company") & c("company_name").isNotNull()
        return [_fails((c("client_type") == "individual") | company, "company")]
    if table == "property":
        return [_fails(c("list_price") > 0, "list_price"),
                _fails(c("sold_price").isNull() | (c("sold_price") > 0), "sold_price")]
    if table == "appointment":
        return [_fails(c("duration_minutes").between(1, 480), "duration")]
    if table == "deal":
        sale = (c("buyer_id").isNotNull() & c("seller_id").isNotNull()
                & c("renter_id").isNull() & c("landlord_id").isNull())
        rental = (c("buyer_id").isNull() & c("seller_id").isNull()
                  & c("renter_id").isNotNull() & c("landlord_id").isNotNull())
        parties = F.when(c("transaction_type") == "sale", sale).when(c("transaction_type") == "rental", rental) \
            .otherwise(F.lit(False))
        return [_fails(parties, "parties"), _fails((c("transaction_amount") > 0) & (c("offer_amount") > 0), "amounts")]
    if table == "commission":
        return [_fails(c("total_commission_amount") > 0, "commission_total")]
    if table == "lease":
        return [_fails(c("lease_end_date") > c("lease_start_date"), "lease_dates"),
                _fails((c("monthly_rent") > 0) & (c("security_deposit") >= 0), "lease_amounts")]
    return []


def required_column_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows leaving a required column NULL, one row per row and column."""
    return _row_violations(tables, _required)


def capacity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer (in characters) than their column's declared limit."""
    return _row_violations(tables, _capacity)


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside their column's allowed codes (exact, case-sensitive; NULL passes)."""
    return _row_violations(tables, _domains)


def check_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows failing one of the ten business check rules."""
    return _row_violations(tables, _checks)


def _key(table: str, column: str, value: Column, row_id: Column, refers: str | None = None) -> Column:
    """A value of a table's key that a row holds, or that a row of any table refers to by the rule ``refers``."""
    return F.struct(F.lit(table).alias("table"), F.lit(column).alias("column"), value.cast("string").alias("value"),
                    row_id.cast("bigint").alias("row_id"), F.lit(refers).cast("string").alias("refers"))


def _key_violations(tables: dict[str, DataFrame], unique: bool = True, references: bool = True) -> DataFrame:
    frames = []
    for table, key in schema.PRIMARY_KEY.items():
        if table not in tables:
            continue
        row_id, found = F.col(key), [_key(table, key, F.col(key), F.col(key))]
        if unique:
            found += [_key(table, c, F.col(c), row_id) for owner, c in schema.UNIQUE_KEYS if owner == table]
        if references:
            found += [_key(parent, parent_key, F.col(c).cast("bigint"), row_id, f"ref:{table}.{c}")
                      for owner, c, parent, parent_key in schema.REFERENCES if owner == table and parent in tables]
        keys = F.array(*found)
        if unique and table == "client":
            roles = F.transform("roles", lambda r: _key(
                "client_role", "role_type", F.concat(F.col("client_id").cast("string"), F.lit(":"), r["role_type"]),
                r["client_role_id"]))
            keys = F.concat(keys, F.coalesce(roles, F.slice(keys, 1, 0)))
        frames.append(tables[table].select(F.inline(F.filter(keys, lambda k: k["value"].isNotNull()))))
    keys = _union(frames)
    holder = F.when(F.col("refers").isNull(), F.col("row_id"))
    primary = F.array(*[F.lit(f"{t}.{k}") for t, k in schema.PRIMARY_KEY.items()])
    is_primary = F.array_contains(primary, F.concat("table", F.lit("."), "column"))
    conflicts = keys.groupBy("table", "column", "value").agg(
        F.min(holder).alias("first"), F.max(holder).alias("last"), F.count(holder).alias("holders")) \
        .filter(F.col("first").isNull() | (F.col("first") < F.col("last")) | (is_primary & (F.col("holders") > 1)))
    held = F.col("refers").isNull() & ((F.col("row_id") > F.col("first")) | is_primary)
    dangling = F.col("refers").isNotNull() & F.col("first").isNull()
    wanted = (held if unique else F.lit(False)) | (dangling if references else F.lit(False))
    found = keys.join(conflicts, ["table", "column", "value"]).filter(wanted).select(
        F.when(F.col("refers").isNull(), F.col("table"))
        .otherwise(F.regexp_extract("refers", r"^ref:(\w+)", 1)).alias("table_name"), "row_id",
        F.coalesce("refers", F.concat(F.lit("unique:"), "table", F.lit("."), "column")).alias("rule"))
    # A repeated row breaks a unique key once, but each copy has its own dangling references.
    times = F.when(F.col("rule").startswith("ref:"), F.col("count")).otherwise(1)
    return found.groupBy(*VIOLATION_COLUMNS).count() \
        .select(*VIOLATION_COLUMNS, F.explode(F.sequence(F.lit(1), times.cast("int")))).select(*VIOLATION_COLUMNS)


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows repeating a primary or unique key value held by a row with a smaller first column.

    NULL values never conflict, and a client has each role once.
    """
    return _key_violations(tables, references=False)


def reference_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL foreign key matches no parent row."""
    return _key_violations(tables, unique=False)


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of the snapshot across all six constraint families."""
    return _row_violations(tables, _required, _capacity, _domains, _checks).unionByName(_key_violations(tables))


def client_references(appointment: DataFrame, deal: DataFrame, lease: DataFrame) -> DataFrame:
    """How many appointments, deal parties and lease parties refer to each client id."""
    refs = _union([
        appointment.select(F.col("client_id").alias("cid")),
        *[deal.select(F.col(col).alias("cid")) for col in ("buyer_id", "seller_id", "renter_id", "landlord_id")],
        *[lease.select(F.col(col).alias("cid")) for col in ("renter_id", "landlord_id")],
    ]).filter(F.col("cid").isNotNull())
    return refs.groupBy(F.col("cid").alias("client_id")).agg(F.count(F.lit(1)).alias("references"))


def client_delete_check(client: DataFrame, appointment: DataFrame, deal: DataFrame, lease: DataFrame,
                        client_ids: DataFrame | None = None) -> DataFrame:
    """Which requested client deletions may proceed.

    ``client_ids`` is a one-column DataFrame of requested ids (repeats ignored);
    without it every client is assessed.  Roles are deleted with their client;
    any appointment, deal party or lease party referring to it blocks.
    """
    blocking = client_references(appointment, deal, lease).withColumnRenamed("references", "_blocking")
    candidates = client.select("client_id", F.coalesce(F.size("roles"), F.lit(0)).alias("roles_removed"))
    if client_ids is not None:
        wanted = client_ids.select(F.col(client_ids.columns[0]).cast("bigint").alias("client_id")).distinct()
        candidates = candidates.join(wanted, "client_id", "left_semi")
    out = candidates.join(blocking, "client_id", "left")
    n = F.coalesce(F.col("_blocking"), F.lit(0))
    return out.select("client_id", (n == 0).alias("deletable"), n.alias("blocking_rows"),
                      F.col("roles_removed").cast("int").alias("roles_removed"))


def delete_with_children(tables: dict[str, DataFrame], table: str, decisions: DataFrame) -> dict[str, DataFrame]:
    """The table without its deletable rows, and its child tables without the rows that go with them.

    Children inside a nested column go with their row anyway; child tables are taken from ``tables`` as far as they are there.
    """
    key = schema.PRIMARY_KEY[table]
    gone = decisions.filter("deletable").select(key)
    left = {table: tables[table].join(gone, key, "left_anti")}
    for child, column in schema.CASCADES[table].items():
        if child in tables:
            left[child] = tables[child].join(gone.withColumnRenamed(key, column), column, "left_anti")
    return left


def apply_defaults(df: DataFrame, table: str, as_of=None) -> DataFrame:
    """Add the table's omitted columns with their defaults; columns present (even NULL) are left alone."""
    from keyhaven.functions.common import as_date, start_of
    from keyhaven.session import DEFAULT_AS_OF
    day = as_date(as_of or DEFAULT_AS_OF)
    added = {}
    for col, value in schema.COLUMN_DEFAULTS[table].items():
        if col in df.columns:
            continue
        kind = schema.DEFAULT_TYPES.get(col)
        if value is schema.AS_OF:
            added[col] = F.lit(day) if kind == "date" else F.lit(start_of(day)).cast("timestamp_ntz")
        else:
            lit = F.lit(value)
            added[col] = lit.cast(kind) if kind else lit
    return df.withColumns(added) if added else df


def property_delete_check(property: DataFrame, references: dict[str, DataFrame],
                          property_ids: DataFrame | None = None) -> DataFrame:
    """Which requested listing deletions may proceed.

    Features and media go with their listing; any appointment, deal, lease,
    campaign, lead or document referring to it blocks.  ``references`` maps those table
    names to their DataFrames; ``property_ids`` is a one-column DataFrame of
    requested ids (every listing when omitted).
    """
    refs = _union([references[t].select(F.col("property_id").alias("pid"))
                   for t in ("appointment", "deal", "lease", "marketing_campaign", "client_lead", "document") if t in references])
    blocking = refs.filter(F.col("pid").isNotNull()).groupBy(F.col("pid").alias("property_id")) \
        .agg(F.count(F.lit(1)).alias("_blocking"))
    candidates = property.select("property_id", F.coalesce(F.size("features"), F.lit(0)).alias("features_removed"))
    if property_ids is not None:
        wanted = property_ids.select(F.col(property_ids.columns[0]).cast("bigint").alias("property_id")).distinct()
        candidates = candidates.join(wanted, "property_id", "left_semi")
    n = F.coalesce(F.col("_blocking"), F.lit(0))
    return candidates.join(blocking, "property_id", "left").select(
        "property_id", (n == 0).alias("deletable"), n.alias("blocking_rows"),
        F.col("features_removed").cast("int").alias("features_removed"))
