"""Split a staged feed into accepted and rejected rows before any table is written.

A feed row is rejected as a whole if the rows it would write to the main tables (office, agents, parties,
listing, features, transaction) break a table rule.  A broken rule of a child group (commission, documents,
lead, lease, campaign) only drops that group for that row.  Visits that can't be read are left out when
appointments are parsed, and those that can be read break no rule.

Some rules matter only to the row that creates an office, agent or buyer: once an earlier accepted row
created it, later rows can lack a phone or repeat a name that is too long.  So accepting a row can make
later ones acceptable.  These few rows are judged in turns, each against what the turns before accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyhaven.functions import parse
from keyhaven.operators import load
from keyhaven.schema import CAPACITY
from keyhaven.session import checkpoint_dir

CORE = "row"
MAX_RATE = 15  # percent; the employee table takes no higher commission rate


def _list(rules: dict[str, Column]) -> Column:
    """The names of the rules that a row breaks."""
    broken = F.array(*[F.when(F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()])
    return F.filter(broken, lambda r: r.isNotNull())


def _tagged(rules: dict[str, Column], **tags: Column) -> Column:
    """The broken rules as ``reason``, each with the same tags."""
    return F.transform(_list(rules), lambda r: F.struct(*[tag.alias(name) for name, tag in tags.items()], r.alias("reason")))


def _long(column: str, limit: str) -> Column:
    return F.length(column) > CAPACITY[limit]


def _exceeds(value: Column, type_name: str) -> Column:
    return value.isNotNull() & value.try_cast(type_name).isNull()


def _row_rules() -> dict[str, Column]:
    """Rules that every row must keep, whatever came before it."""
    has_parties = F.coalesce(F.col("b_name") != "", F.lit(False)) & F.coalesce(F.col("s_name") != "", F.lit(False))
    deal, offer = F.col("has_transaction"), F.col("t_offer_amount")
    return {
        "office:missing": F.col("listing_office_name").isNull(),
        "agent:missing": F.col("listing_agent_name").isNull(),
        "client:seller_capacity": _long("s_name", "full_name") | (F.length("s_name") + len("@email.com") > CAPACITY["email"]),
        "property:type_missing": F.col("r_type_name").isNull(),
        "property:type_name_capacity": _long("r_type_name", "type_name"),
        "property:list_price": F.coalesce(F.col("t_list_price"), F.lit(0)) <= 0,
        "property:list_price_capacity": _exceeds(F.col("t_list_price"), "decimal(12,2)"),
        "property:date_listed": F.col("t_listing_date").isNull(),
        "property:address": F.array_contains(F.transform(
            F.array("p_address", "p_city", "p_state", "p_zip"), lambda c: c.isNull()), True),
        "property:address_capacity": (_long("p_state", "state") | _long("p_zip", "zip_code") | _long("p_city", "city")
                                      | _long("p_address", "address")),
        "property:mls_capacity": _long("mls_listing_number", "mls_number"),
        "feature:name_capacity": F.exists(parse.split_on("property_features_list", ", "),
                                          lambda f: F.length(parse.strip(f)) > CAPACITY["feature_name"]),
        "transaction:parties": deal & ~F.coalesce(F.col("transaction_type").isin("sale", "rental") & has_parties, F.lit(False)),
        "transaction:amount": deal & ((F.col("amount") <= 0) | (offer < 0)),
        "transaction:amount_capacity": deal & (_exceeds(F.col("amount"), "decimal(12,2)") | _exceeds(offer, "decimal(12,2)")),
        "transaction:code_capacity": _long("transaction_id", "transaction_code"),
    }


def _agent(prefix: str, side: str, domain: str, rate: Column | None = None) -> tuple[str, Column, dict[str, Column]]:
    """An agent's key, and the rules for the row that creates the agent."""
    rules = {"agent:name_capacity": _long(f"{prefix}_first", "first_name") | _long(f"{prefix}_last", "last_name"),
             "agent:phone_capacity": _long(f"{side}_agent_phone", "phone"),
             "agent:email_capacity": F.length(load.agent_email(prefix, side, domain)) > CAPACITY["email"]}
    if rate is not None:
        rules["agent:commission_rate"] = (rate < 0) | (rate > MAX_RATE)
    named = F.col(f"{side}_agent_name").isNotNull()
    return "agent", load.agent_email(prefix, side, domain), {name: named & rule for name, rule in rules.items()}


def _created(domain: str) -> list[tuple[str, Column, dict[str, Column]]]:
    """What a row creates unless it is there: its kind, its key, and the rules for the row that creates it."""
    office = {"office:phone": F.col("listing_office_phone").isNull(),
              "office:capacity": (_long("listing_office_phone", "phone") | _long("listing_office_name", "office_name")
                                  | (F.length(F.coalesce("o_address", "listing_office_address")) > CAPACITY["address"])
                                  | _long("o_city", "city") | _long("o_state", "state") | _long("o_zip", "zip_code")),
              "office:address": F.coalesce("o_address", "listing_office_address").isNull()}
    buyer = {"client:buyer_capacity": (_long("b_name", "full_name") | _long("b_email", "email") | _long("b_phone", "phone")
                                       | (F.col("b_email").isNull() & (F.length("b_name") + 10 > CAPACITY["email"])))}
    return [("office", F.col("listing_office_name"), office),
            _agent("la", "listing", domain, F.col("t_listing_agent_commission_rate")), _agent("sa", "selling", domain),
            ("buyer", F.col("b_email"), buyer)]


def _group_rules() -> dict[str, dict[str, Column]]:
    """Rules of the child groups, by scope."""
    rent, deposit, total, spend = (F.col(f"t_{c}") for c in (
        "monthly_rent", "security_deposit", "commission_total", "marketing_spend"))
    is_lease = ((F.col("transaction_type") == "rental") & F.col("monthly_rent").isNotNull()
                & F.col("transaction_id").isNotNull())
    is_campaign = F.col("campaign_type").isNotNull() & F.col("marketing_spend").isNotNull()
    is_lead = F.col("client_buyer_info").isNotNull() & F.col("lead_source").isNotNull() & (F.col("b_name") != "")
    lease = {"lease:no_transaction": ~F.col("has_transaction"), "lease:end_missing": F.col("lease_end").isNull(),
             "lease:deposit_missing": deposit.isNull(),
             "lease:rent": ~F.coalesce((rent > 0) & rent.try_cast("decimal(8,2)").isNotNull(), F.lit(False)),
             "lease:deposit": (deposit < 0) | _exceeds(deposit, "decimal(8,2)"),
             "lease:dates": F.col("lease_end") <= F.col("lease_start"),
             "lease:number_capacity": F.length("transaction_id") + len("LEASE-") > CAPACITY["lease_number"]}
    return {
        "lease": {name: is_lease & rule for name, rule in lease.items()},
        "commission": {"commission:amount": F.col("has_transaction") & (total < 0),
                       "commission:capacity": F.col("has_transaction") & (total != 0) & _exceeds(total, "decimal(10,2)")},
        "campaign": {"campaign:start_missing": is_campaign & F.col("t_listing_date").isNull(),
                     "campaign:spend_capacity": is_campaign & _exceeds(spend, "decimal(8,2)"),
                     "campaign:name_capacity": is_campaign & (F.length("campaign_type") + 3 + F.coalesce(
                         F.length("mls_listing_number"), F.lit(0)) > CAPACITY["campaign_name"])},
        "document": {"document:name_capacity": F.col("has_transaction") & F.exists(
            parse.split_on("documents_required", ", "), lambda d: F.length(parse.strip(d)) > 200)},
        "lead": {"lead:name_capacity": is_lead & (_long("b_first", "first_name") | _long("b_last", "last_name")),
                 "lead:budget_capacity": is_lead & (_exceeds(F.col("b_budget_min"), "decimal(12,2)")
                                                    | _exceeds(F.col("b_budget_max"), "decimal(12,2)"))},
    }


def _lost_codes(rows: DataFrame, office: DataFrame) -> DataFrame:
    """New office names whose code a stored office or an earlier new name has."""
    new = rows.join(office.select(F.col("office_name").alias("name")), "name", "left_anti")
    first = new.filter("can_open").groupBy("name").agg(F.min("source_seq").alias("seq")) \
        .withColumn("office_code", load.office_code(F.col("name")))
    winner = first.join(office.select("office_code"), "office_code", "left_anti") \
        .groupBy("office_code").agg(F.min_by("name", "seq").alias("name"))
    return first.join(winner, ["office_code", "name"], "left_anti").select("name")


def split(staged: DataFrame, stored: dict[str, DataFrame], domain: str = load.DEFAULT_DOMAIN) -> tuple[DataFrame, DataFrame]:
    """The accepted rows of a staged feed, and the rejections as ``(source_seq, scope, reason)``.

    ``stored`` needs the tables ``office``, ``employee`` and ``client``.  Scope ``row`` rejects the whole row,
    any other scope that child group alone.  A row can have several rejections.
    """
    checkpoint_dir(staged.sparkSession)
    created = _created(domain)
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key, _ in created])
    needs = F.flatten(F.array(*[_tagged(rules, kind=F.lit(kind), key=key) for kind, key, rules in created]))
    groups = F.flatten(F.array(*[_tagged(rules, scope=F.lit(scope)) for scope, rules in _group_rules().items()]))
    judged = staged.select("source_seq", F.col("listing_office_name").alias("name"), _list(_row_rules()).alias("broken"),
                           keys.alias("keys"), needs.alias("needs"), groups.alias("groups")).checkpoint()

    sound = judged.filter(F.size("broken") == 0)
    can_open = ~F.exists("needs", lambda n: n["kind"] == "office")
    lost = _lost_codes(sound.select("source_seq", "name", can_open.alias("can_open")), stored["office"]).checkpoint()
    sound = sound.join(lost, "name", "left_anti")

    # What is there already counts as created before the first row.
    known = stored["office"].select(F.lit("office").alias("kind"), F.col("office_name").alias("key")) \
        .union(stored["employee"].select(F.lit("agent"), "email")).union(stored["client"].select(F.lit("buyer"), "email")) \
        .withColumn("source_seq", F.lit(-1).cast("bigint"))
    waiting = sound.filter(F.size("needs") > 0).select("source_seq", "keys", "needs").checkpoint()
    wanted = waiting.select(F.inline("needs")).select("kind", "key").distinct()
    accepted = sound.filter(F.size("needs") == 0).select("source_seq", F.inline("keys")).unionByName(known)
    while True:
        firsts = accepted.join(wanted, ["kind", "key"], "left_semi").groupBy("kind", "key") \
            .agg(F.min("source_seq").alias("first")).checkpoint()
        unmet = waiting.select("source_seq", F.inline("needs")).join(firsts, ["kind", "key"], "left") \
            .filter(F.col("first").isNull() | (F.col("first") >= F.col("source_seq"))).checkpoint()
        settled = waiting.join(unmet, "source_seq", "left_anti").checkpoint()
        if settled.isEmpty():
            break
        accepted = firsts.withColumnRenamed("first", "source_seq").unionByName(settled.select("source_seq", F.inline("keys")))
        waiting = waiting.join(settled, "source_seq", "left_anti").checkpoint()

    core = judged.select("source_seq", F.explode("broken").alias("reason")) \
        .unionByName(unmet.select("source_seq", "reason")) \
        .unionByName(judged.join(lost, "name", "left_semi").select("source_seq", F.lit("office:code_taken").alias("reason")))
    rejects = core.select("source_seq", F.lit(CORE).alias("scope"), "reason") \
        .unionByName(judged.select("source_seq", F.inline("groups"))).distinct().checkpoint()
    return accepted_rows(staged, rejects), rejects


def accepted_rows(staged: DataFrame, rejects: DataFrame, scope: str = CORE) -> DataFrame:
    """Staged rows without a rejection in ``scope``."""
    return staged.join(rejects.filter(F.col("scope") == scope).select("source_seq").distinct(),
                       "source_seq", "left_anti")


def verdicts(staged: DataFrame, rejects: DataFrame) -> DataFrame:
    """``(source_seq, accepted, rejections)`` for every staged row; dropped child groups leave a row accepted."""
    listed = rejects.groupBy("source_seq").agg(F.sort_array(F.collect_set(F.struct("scope", "reason"))).alias("rejections"))
    none = F.array().cast(listed.schema["rejections"].dataType)
    return staged.select("source_seq").join(listed, "source_seq", "left").select(
        "source_seq", F.coalesce(~F.exists("rejections", lambda r: r["scope"] == CORE), F.lit(True)).alias("accepted"),
        F.coalesce("rejections", none).alias("rejections"))
