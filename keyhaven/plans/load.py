"""The whole feed load: staged feed, quarantine, new table rows, and the whole tables with them.

The accepted feed rows are written once, parsed, into the cluster's shared
checkpoint folder, so no table job parses the feed again, and a lost executor
recomputes from there rather than from the raw files.  These rows are wide:
they are stored by column, and only keys, ids and statuses go through the joins
that resolve a row's keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyhaven.functions.common import as_date
from keyhaven.operators import changes, load
from keyhaven.operators.nested import flat_tables
from keyhaven.plans.quarantine import CORE, accepted_rows, split
from keyhaven.session import DEFAULT_AS_OF, scratch_path
from keyhaven.sources.snapshot import read_table, write_snapshot, write_table

CHILD_STRIDE = 100000  # ids of list items (visits, features, documents): row id × stride + position
#: Feed texts that no table takes as they are: staging has parsed all that is needed of them.
PARSED_TEXTS = (
    "received_at", "status_current", "property_address_full", "listing_agent_commission_rate", "client_seller_info",
    "client_contact_details", "property_type", "bed_bath_info", "square_feet", "list_price", "offer_amount",
    "final_price", "appraisal_amount", "listing_date", "offer_date", "accepted_date", "closing_date",
    "inspection_date", "commission_total", "commission_split_info", "payout_status", "security_deposit",
    "lease_start_end")


def _base(stored: dict[str, DataFrame], table: str, id_name: str) -> Column:
    """Where new ids of a table start; a snapshot can lack media and documents."""
    return load.past_stored(stored[table], id_name) if table in stored else F.lit(load.ID_BASE)


def _row_id(base: Column, seq: Column) -> Column:
    return (base + seq.cast("bigint") * load.ID_STRIDE).cast("bigint")


def _child_id(base: Column, seq: Column, pos: Column) -> Column:
    return (base + seq.cast("bigint") * CHILD_STRIDE + pos + 1).cast("bigint")


def _resolved_rows(core: DataFrame, snapshot: dict[str, DataFrame], offices: DataFrame, employees: DataFrame,
                   clients: DataFrame, types: DataFrame, listings: DataFrame, transactions: DataFrame,
                   domain: str = load.DEFAULT_DOMAIN) -> DataFrame:
    """Accepted feed rows' statuses, with the ids of their office, agents, parties, listing, type and transaction.

    Each id comes from the snapshot when the entity already exists there, else
    from the rows the load creates; every lookup is an equi-join on a
    de-duplicated key table, so it is a broadcast or a plain shuffle join.
    """
    def known(kind: str, table: DataFrame, key: str, id_name: str) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), F.col(key).alias("key"), F.col(id_name).alias("id"))

    def named(slot: str, kind: str, key: Column) -> Column:
        return F.struct(F.lit(slot).alias("slot"), F.lit(kind).alias("kind"), key.alias("key"))

    office_ids = snapshot["office"].groupBy("office_name").agg(F.min("office_id").alias("office_id")) \
        .unionByName(offices.select("office_name", "office_id"))
    type_ids = snapshot["property_type"].groupBy("type_name").agg(F.min("type_id").alias("type_id")) \
        .unionByName(types.select("type_name", "type_id"))
    agent_ids = snapshot["employee"].groupBy("email").agg(F.min("employee_id").alias("employee_id")) \
        .unionByName(employees.select("email", "employee_id"))
    known_clients = snapshot["client"].filter(F.col("email").isNotNull()).groupBy("email") \
        .agg(F.min("client_id").alias("_known_id"))
    first_new = clients.groupBy("email").agg(F.min_by("client_id", F.struct("source_seq", "party")).alias("_new_id"))
    buyers = known_clients.join(first_new, "email", "full").select("email", F.coalesce("_known_id", "_new_id").alias("client_id"))
    entities = known("agent", agent_ids, "email", "employee_id").unionByName(known("buyer", buyers, "email", "client_id")) \
        .unionByName(known("listing", listings, "listing_key", "property_id")) \
        .unionByName(known("transaction", transactions, "transaction_code", "transaction_id"))

    # One join looks up all keys of a row, and moves nothing else of it.
    names = core.select("source_seq", F.inline(F.array(
        named("listing_agent_id", "agent", load.agent_email("la", "listing", domain)),
        named("selling_agent_id", "agent", load.agent_email("sa", "selling", domain)),
        named("_reused_id", "buyer", F.col("b_email")), named("property_id", "listing", F.col("listing_key")),
        named("deal_id", "transaction", F.col("transaction_id"))))).filter(F.col("key").isNotNull())
    created = clients.select("source_seq", F.when(F.col("party") == "buyer", "_own_id").otherwise("seller_id").alias("slot"),
                             F.col("client_id").alias("id"))
    ids = names.join(entities, ["kind", "key"]).select("source_seq", "slot", "id").unionByName(created) \
        .groupBy("source_seq").agg(*[F.max(F.when(F.col("slot") == slot, F.col("id"))).alias(slot) for slot in (
            "listing_agent_id", "selling_agent_id", "_own_id", "_reused_id", "seller_id", "property_id", "deal_id")])
    return (core
            .join(office_ids.withColumnRenamed("office_name", "listing_office_name"), "listing_office_name", "left")
            .join(type_ids.withColumnRenamed("type_name", "r_type_name"), "r_type_name", "left")
            .withColumn("_buys", load._has_buyer(core))
            .select("source_seq", "transaction_id", "has_transaction", "transaction_type", "r_transaction_status",
                    "r_property_status", "t_closing_date", "amount", "office_id", "type_id", "_buys")
            .join(ids, "source_seq", "left")
            .withColumn("buyer_id", F.when(F.col("_buys"), F.coalesce("_own_id", "_reused_id")))
            .drop("_buys", "_own_id", "_reused_id"))


def _property_rows(rows: DataFrame, listings: DataFrame, transactions: DataFrame, property: DataFrame,
                   as_of: date) -> DataFrame:
    """New listings and stored listings the feed updates, flat, after upserts and closings.

    A listing's status is set by each of its rows (the upsert) and by the
    insert of a completed transaction on it (the closing); the latest of
    these, ordered by (source_seq, upsert before closing), wins.  Closings
    also set the sale date and price.
    """
    created = F.lit(as_of).cast("timestamp_ntz")
    upserts = rows.select("property_id", "source_seq", F.lit(0).alias("step"),
                          F.col("r_property_status").alias("status"),
                          F.lit(None).cast("date").alias("closing"), F.lit(None).cast("decimal(12,2)").alias("price"))
    firsts = rows.select("source_seq", "property_id", "transaction_id", "r_transaction_status", "transaction_type",
                         "t_closing_date", "amount")
    inserted = transactions.filter("is_new").select(F.col("transaction_code").alias("transaction_id"),
                                                    F.col("_first_seq").alias("source_seq"))
    closings = firsts.join(inserted, ["transaction_id", "source_seq"]) \
        .filter(F.col("r_transaction_status") == "completed").select(
            "property_id", "source_seq", F.lit(1).alias("step"),
            F.when(F.col("transaction_type") == "sale", "sold").when(F.col("transaction_type") == "rental", "rented")
            .alias("status"), F.col("t_closing_date").alias("closing"),
            F.col("amount").try_cast("decimal(12,2)").alias("price"))
    events = upserts.unionByName(closings).filter(F.col("property_id").isNotNull())
    order = F.struct("source_seq", "step")
    final = events.groupBy("property_id").agg(
        F.max_by("status", order).alias("_status"),
        F.max_by(F.struct("closing", "price"), F.when(F.col("step") == 1, order)).alias("_sold"))
    first_rows = rows.select(F.col("source_seq").alias("_seq"), F.col("office_id").alias("listing_office_id"),
                             "listing_agent_id", F.col("type_id").alias("property_type_id"))
    new = listings.filter("is_new").withColumnRenamed("source_seq", "_seq").join(first_rows, "_seq") \
        .join(final, "property_id") \
        .select("property_id", "mls_number", "property_type_id", "listing_office_id", "listing_agent_id",
                "address", "city", "state", "zip_code", "list_price", "square_footage", "bedrooms", "bathrooms",
                F.lit(None).cast("int").alias("year_built"), F.lit(None).cast("decimal(8,2)").alias("lot_size"),
                F.col("_status").alias("current_status"), "date_listed",
                F.col("_sold.closing").alias("date_sold"), F.col("_sold.price").alias("sold_price"),
                F.lit(None).cast("string").alias("description"), created.alias("created_at"),
                created.alias("updated_at"))
    updated = property.join(listings.filter(~F.col("is_new")).select("property_id", F.col("list_price").alias("_price")),
                          "property_id").join(final, "property_id")
    updated = updated.withColumns({
        "current_status": F.col("_status"), "list_price": F.col("_price"),
        "date_sold": F.when(F.col("_sold").isNotNull(), F.col("_sold.closing")).otherwise(F.col("date_sold")),
        "sold_price": F.when(F.col("_sold").isNotNull(), F.col("_sold.price")).otherwise(F.col("sold_price")),
        "updated_at": created}).select(*new.columns)
    return new.unionByName(updated)


def _commission_rows(rows: DataFrame, commission_rows_ok: DataFrame, transactions: DataFrame, deals: DataFrame,
                     stored: dict[str, DataFrame], rates: DataFrame, created: Column) -> DataFrame:
    """One commission per transaction the load touches, from accruals and the feed's own commissions.

    Each feed row that updates a transaction (every row of a stored one, and
    the rows after the first of a new one) from a known status other than
    completed to completed accrues 6% of its amount, split by the agents'
    own rates, unless the transaction already has a commission.  In the same
    row the accrual comes before the row's own commission.  The earliest
    candidate by (source_seq, accrual before own) wins; a transaction whose
    stored deal has a commission gets none.
    """
    firsts = transactions.select(F.col("transaction_code").alias("transaction_id"), "is_new", "_first_seq")
    is_update = ~F.col("is_new") | (F.col("source_seq") > F.col("_first_seq"))
    history = rows.filter("has_transaction").join(firsts, "transaction_id").select(
        "transaction_id", F.col("source_seq").alias("change_id"), F.when(is_update, "update").otherwise("insert").alias("op"),
        F.col("r_transaction_status").alias("status"), "amount")
    before = stored["transaction"].groupBy(F.col("transaction_code").alias("transaction_id")).agg(
        F.min_by("status", F.col("transaction_id")).alias("status"))
    steps = changes.status_steps(history, "transaction_id", "status", "completed")
    fired = changes.turned(steps, before, "transaction_id", "status").withColumnRenamed("change_id", "source_seq")
    agents = deals.select(F.col("transaction_code").alias("transaction_id"), F.col("transaction_id").alias("_tid"),
                          "listing_agent_id", "selling_agent_id")
    listing = rates.select(F.col("employee_id").alias("listing_agent_id"), F.col("commission_rate").alias("_lr"))
    selling = rates.select(F.col("employee_id").alias("selling_agent_id"), F.col("commission_rate").alias("_sr"))
    total = F.round(F.col("amount") * F.lit(0.06).cast("decimal(3,2)"), 2)

    def share(rate: str) -> Column:
        return F.round(F.col("_total") * F.col(rate) / 100, 2).try_cast("decimal(10,2)")

    accruals = fired.join(agents, "transaction_id").join(listing, "listing_agent_id", "left") \
        .join(selling, "selling_agent_id", "left").filter(F.col("_lr").isNotNull()).withColumn("_total", total) \
        .select("transaction_id", "source_seq", F.lit(1).alias("step"),
                F.col("_total").try_cast("decimal(10,2)").alias("total_commission_amount"),
                share("_lr").alias("listing_agent_amount"),
                F.when(F.col("selling_agent_id").isNull(), F.lit(0).cast("decimal(10,2)"))
                .otherwise(share("_sr")).alias("selling_agent_amount"),
                F.lit("pending").alias("payout_status"))
    own = load.commission_candidates(commission_rows_ok).select(
        F.col("transaction_code").alias("transaction_id"), "source_seq", F.lit(2).alias("step"),
        "total_commission_amount", "listing_agent_amount", "selling_agent_amount", "payout_status")
    candidates = accruals.unionByName(own)
    first = candidates.groupBy("transaction_id").agg(
        F.min_by(F.struct(*[c for c in candidates.columns if c != "transaction_id"]),
                 F.struct("source_seq", "step")).alias("_c"))
    paid = stored["transaction"].join(stored["commission"], "transaction_id", "left_semi") \
        .select(F.col("transaction_code").alias("transaction_id"))
    chosen = first.join(paid, "transaction_id", "left_anti").join(agents, "transaction_id")
    return chosen.select(
        (_row_id(_base(stored, "commission", "commission_id"), F.col("_c.source_seq")) + F.col("_c.step") - 1).alias("commission_id"),
        F.col("_tid").alias("transaction_id"), F.col("_c.total_commission_amount").alias("total_commission_amount"),
        "listing_agent_id", F.col("_c.listing_agent_amount").alias("listing_agent_amount"), "selling_agent_id",
        F.col("_c.selling_agent_amount").alias("selling_agent_amount"),
        F.lit(50).cast("decimal(4,2)").alias("office_split_percentage"),
        F.col("_c.payout_status").alias("payout_status"), F.lit(None).cast("date").alias("payout_date"),
        created.alias("created_at"))


def _cut(df: DataFrame, checkpoint: bool) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable checkpoint) when asked."""
    return df.checkpoint() if checkpoint else df


def normalize(feed: DataFrame, snapshot: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF,
              checkpoint: bool = True) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows the feed adds to (or changes in) each of the sixteen flat tables, plus the rejections.

    ``feed`` is the cleaned feed, with redeliveries (``delivered_rows``) or without (``feed_rows``); ``snapshot``
    has the stored tables, with nested columns or flat.  Core rejections drop the whole row before any dimension is built, so "first" means first
    accepted; group rejections drop only that group's rows.  Every child row
    refers to its parents by id, new or stored.
    """
    as_of, snapshot = as_date(as_of), flat_tables(snapshot)
    created = F.lit(as_of).cast("timestamp_ntz")
    # Rows are judged where they are read, and a row is accepted only if all its deliveries are.  So the
    # feed's wide rows move once: the same shuffle finds redeliveries and rejected rows.
    _, rejects = split(load.stage_feed(feed, as_of), snapshot)
    core = accepted_rows(load.stage_feed(feed.dropDuplicates(["source_seq"]), as_of), rejects).drop(*PARSED_TEXTS)
    if checkpoint:  # by column, for a reader takes few of them
        path = scratch_path(core.sparkSession, "accepted-feed")
        core.write.parquet(path)
        core = core.sparkSession.read.schema(core.schema).parquet(path)

    # Each dimension is materialized once: every table below reads it, and the
    # plans stay small instead of repeating the whole lineage per reader.
    offices = _cut(load.feed_offices(core, snapshot["office"]), checkpoint)
    employees = _cut(load.feed_employees(core, snapshot["employee"], as_of), checkpoint)
    clients = _cut(load.feed_clients(core, snapshot["client"], as_of), checkpoint)
    types = _cut(load.feed_property_types(core, snapshot["property_type"]), checkpoint)
    listings = _cut(load.feed_property_upsert(core, snapshot["property"]), checkpoint)
    transactions = _cut(load.feed_transaction_upsert(core, snapshot["transaction"], as_of)
                        .join(core.filter("has_transaction").groupBy(F.col("transaction_id").alias("transaction_code"))
                              .agg(F.min("source_seq").alias("_first_seq")), "transaction_code"), checkpoint)
    rows = _cut(_resolved_rows(core, snapshot, offices, employees, clients, types, listings, transactions),
                checkpoint)

    office_rows = offices.select(
        "office_id", "office_code", "office_name", "address", "city", "state", "zip_code", "phone", "email",
        F.lit(None).cast("bigint").alias("manager_id"), F.lit(True).alias("is_active"), created.alias("created_at"))
    hires = employees.join(offices.select("office_name", "office_id").unionByName(
        snapshot["office"].groupBy("office_name").agg(F.min("office_id").alias("office_id"))), "office_name", "left")
    all_offices = snapshot["office"].select("office_id", "office_code").unionByName(
        offices.select("office_id", "office_code"))
    coded = changes.assign_employee_codes(hires, snapshot["employee"], all_offices, "employee_id")
    employee_rows = coded.select(
        "employee_id", "employee_code", "first_name", "last_name", "email", "phone", "job_title", "employment_status",
        "office_id", F.lit(None).cast("bigint").alias("manager_id"), "hire_date", "commission_rate",
        created.alias("created_at"))
    client_rows = clients.select(
        "client_id", "client_type", "full_name", F.lit(None).cast("string").alias("company_name"), "email", "phone",
        *[F.lit(None).cast("string").alias(c) for c in ("address", "city", "state", "zip_code")],
        F.lit(None).cast("bigint").alias("assigned_agent_id"), "registration_date", F.lit(False).alias("is_vip"),
        "notes", created.alias("created_at"))
    role_rows = load.feed_client_roles(clients, core).select(
        (_base(snapshot, "client_role", "client_role_id") + F.col("source_seq") * load.ID_STRIDE
         + F.when(F.col("party") == "buyer", 0).otherwise(1)).alias("client_role_id"), "client_id", "role_type", "is_active", created.alias("created_at"))
    type_rows = types.select("type_id", "type_name", "description", "typical_features", "is_residential",
                             created.alias("created_at"))
    property_rows = _property_rows(rows, listings, transactions, snapshot["property"], as_of)
    features = load.feed_property_features(core).join(rows.select("source_seq", "property_id"), "source_seq")
    feature_rows = features.select(_child_id(_base(snapshot, "property_feature", "feature_id"), F.col("source_seq"), F.col("pos")).alias("feature_id"), "property_id",
                                   "feature_type", "feature_name", "feature_value")
    media = load.feed_property_media(core, listings).join(
        rows.select("source_seq", "property_id", "listing_agent_id"), "source_seq")
    media_rows = media.select(
        (_row_id(_base(snapshot, "property_media", "media_id"), F.col("source_seq"))
         + F.when(F.col("media_type") == "photo", 0).otherwise(1)).alias("media_id"),
        "property_id", "media_type", "file_url", "title", "description", "is_primary", "display_order",
        F.col("listing_agent_id").alias("uploaded_by"), created.alias("created_at"))
    visits = load.feed_appointments(core).join(rows.select("source_seq", "listing_agent_id", "buyer_id", "property_id"),
                                               "source_seq")
    appointment_rows = visits.select(
        _child_id(_base(snapshot, "appointment", "appointment_id"), F.col("source_seq"), F.col("pos")).alias("appointment_id"),
        F.col("listing_agent_id").alias("agent_id"),
        F.col("buyer_id").alias("client_id"), "property_id", "scheduled_datetime", "duration_minutes",
        "appointment_type", "status", "notes", "feedback", created.alias("created_at"),
        F.col("listing_agent_id").alias("created_by"))
    first_parties = rows.select(F.col("source_seq").alias("_first_seq"), F.col("property_id").alias("_pid"),
                                F.col("listing_agent_id").alias("_la"), F.col("selling_agent_id").alias("_sa"),
                                F.col("buyer_id").alias("_b"), F.col("seller_id").alias("_s"))
    sale = F.col("has_buyer_side")
    rental = F.coalesce(F.col("transaction_type") == "rental", F.lit(False)) & ~sale
    stored_deals = snapshot["transaction"]
    new_deals = transactions.filter("is_new").join(first_parties, "_first_seq").select(
        "transaction_id", "transaction_code", F.col("_pid").alias("property_id"),
        F.col("_la").alias("listing_agent_id"), F.col("_sa").alias("selling_agent_id"),
        F.when(sale, F.col("_b")).alias("buyer_id"), F.when(sale, F.col("_s")).alias("seller_id"),
        F.when(rental, F.col("_b")).alias("renter_id"), F.when(rental, F.col("_s")).alias("landlord_id"),
        "transaction_type", "status", "offer_date", "offer_amount", "accepted_date", "transaction_amount",
        "closing_date", created.alias("created_at"))
    changed_deals = stored_deals.join(transactions.filter(~F.col("is_new")).select(
        "transaction_id", F.col("status").alias("_status"), F.col("transaction_amount").alias("_amount")),
        "transaction_id").withColumns({"status": F.col("_status"), "transaction_amount": F.col("_amount")}) \
        .select(*new_deals.columns)
    rates = snapshot["employee"].select("employee_id", "commission_rate").unionByName(
        employees.select("employee_id", "commission_rate"))
    commission_rows = _commission_rows(rows, accepted_rows(core, rejects, "commission"), transactions,
                                       new_deals.unionByName(changed_deals), snapshot, rates, created)
    leases = load.feed_leases(accepted_rows(core, rejects, "lease"), snapshot["lease"]) \
        .join(rows.select("source_seq", "property_id", "deal_id", "buyer_id", "seller_id", "listing_agent_id"),
              "source_seq")
    lease_rows = leases.select(
        _row_id(_base(snapshot, "lease", "lease_id"), F.col("source_seq")).alias("lease_id"), "lease_number", "property_id",
        F.col("deal_id").alias("transaction_id"), F.col("buyer_id").alias("renter_id"),
        F.col("seller_id").alias("landlord_id"), "lease_start_date", "lease_end_date", "monthly_rent",
        "security_deposit", "lease_status", "lease_terms", created.alias("created_at"),
        F.col("listing_agent_id").alias("created_by"))
    payments = load.feed_lease_payments(leases.drop("property_id", "deal_id", "buyer_id", "seller_id",
                                                    "listing_agent_id"), as_of) \
        .join(lease_rows.select("lease_number", "lease_id"), "lease_number").join(leases.select("lease_number", "source_seq"), "lease_number")
    payment_rows = payments.select(
        (_row_id(_base(snapshot, "payment_record", "payment_id"), F.col("source_seq"))
         + F.when(F.col("payment_type") == "deposit", 0).otherwise(1)).alias("payment_id"),
        "lease_id", "payment_date", "amount", "payment_type", "payment_method", "reference_number", "status", "notes")
    campaigns = load.feed_campaigns(accepted_rows(core, rejects, "campaign")) \
        .join(rows.select("source_seq", "property_id", "listing_agent_id"), "source_seq")
    campaign_rows = campaigns.select(
        _row_id(_base(snapshot, "marketing_campaign", "campaign_id"), F.col("source_seq")).alias("campaign_id"), "property_id", "campaign_name", "campaign_type",
        "start_date", "end_date", "budget", "actual_cost", "leads_generated", "status",
        F.col("listing_agent_id").alias("created_by"), created.alias("created_at"))
    leads = load.feed_client_leads(accepted_rows(core, rejects, "lead")).join(rows.select("source_seq", "property_id", "listing_agent_id"),
                                              "source_seq")
    lead_rows = leads.select(
        _row_id(_base(snapshot, "client_lead", "lead_id"), F.col("source_seq")).alias("lead_id"), "first_name", "last_name", "email", "phone",
        "lead_source", "property_id", "interest_type", "budget_min", "budget_max",
        F.lit(None).cast("string").alias("preferred_location"), F.col("listing_agent_id").alias("assigned_agent_id"),
        "lead_status", "notes", F.lit(None).cast("date").alias("follow_up_date"), created.alias("created_at"))
    documents = load.feed_deal_documents(accepted_rows(core, rejects, "document"), transactions).join(
        rows.select("source_seq", "deal_id", "property_id", "listing_agent_id"), "source_seq")
    document_rows = documents.select(
        _child_id(_base(snapshot, "document", "document_id"), F.col("source_seq"), F.col("pos")).alias("document_id"), F.col("deal_id").alias("transaction_id"),
        "property_id", "document_type", "document_name", "file_path", "is_required",
        F.col("listing_agent_id").alias("uploaded_by"), created.alias("created_at"))

    new = {
        "office": office_rows, "employee": employee_rows, "client": client_rows, "client_role": role_rows,
        "property_type": type_rows, "property": property_rows, "property_feature": feature_rows,
        "property_media": media_rows, "appointment": appointment_rows,
        "transaction": new_deals.unionByName(changed_deals), "commission": commission_rows, "lease": lease_rows,
        "payment_record": payment_rows, "marketing_campaign": campaign_rows, "client_lead": lead_rows,
        "document": document_rows,
    }
    return new, rejects


#: Tables in which the load changes stored rows, and their keys; to all others it only adds rows.
CHANGED = {"property": "property_id", "transaction": "transaction_id"}


def whole_tables(stored: dict[str, DataFrame], new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with its kept, changed and new rows."""
    made = {}
    for name, rows in new.items():
        kept = stored.get(name)
        if kept is not None and name in CHANGED:
            kept = kept.join(rows.select(CHANGED[name]), CHANGED[name], "left_anti")
        made[name] = rows if kept is None else kept.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema]).unionByName(rows)
    return made


def store(feed: DataFrame, snapshot: dict[str, DataFrame], new: dict[str, DataFrame], rejects: DataFrame,
          target: str) -> DataFrame:
    """Write the sixteen whole tables under ``target``, from which reports and the next load can start.

    The load's own rows go to ``target/loaded``, with the rejections as ``quarantine``.  Returns ``(item, rows,
    loaded)``: the rows of each table as read back, and how many of them are new or changed; then the feed rows
    read and rejected.
    """
    spark, own = feed.sparkSession, f"{target.rstrip('/')}/loaded"
    for name, rows in {**new, "quarantine": rejects}.items():
        write_table(rows, own, name)
    loaded = {name: read_table(spark, own, name, rows.schema) for name, rows in new.items()}
    written = write_snapshot(whole_tables(flat_tables(snapshot), loaded), target).toDF("item", "rows")
    counts = None
    for name, rows in loaded.items():
        one = rows.agg(F.count(F.lit(1)).alias("loaded")).select(F.lit(name).alias("item"), "loaded")
        counts = one if counts is None else counts.unionByName(one)
    read = feed.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("feed_rows_read").alias("item"), "rows")
    rejected = read_table(spark, own, "quarantine", rejects.schema).filter(F.col("scope") == CORE) \
        .agg(F.count_distinct("source_seq").alias("rows")).select(F.lit("feed_rows_rejected").alias("item"), "rows")
    return written.join(counts, "item").unionByName(read.unionByName(rejected), allowMissingColumns=True)
