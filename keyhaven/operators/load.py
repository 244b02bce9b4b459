"""Normalization jobs: the raw feed into the brokerage's typed tables.

All jobs read one *staged* feed: the de-duplicated feed with every field parsed
once (see :func:`stage_feed`).  "First" and "last" always mean by
``source_seq``.  Per-key first/last values are ``min_by``/``max_by`` over
structs, which Spark aggregates partially before the shuffle, so a name or
code repeated across a third of the feed costs one partial row per task.

Surrogate ids of new entities come from the feed itself: the first
``source_seq`` of the entity times a fixed stride plus the entity's slot in
that row, past the highest id that its table holds.  They need no global
numbering window, do not depend on partitioning, and no load repeats or
changes an id of an earlier one, even if it reads the same feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyhaven.functions import parse, recode
from keyhaven.functions.common import as_date
from keyhaven.operators import cleanse
from keyhaven.session import DEFAULT_AS_OF

ID_BASE = 10 ** 15  # new feed ids start here, past every snapshot id
ID_STRIDE = 4  # at most four entities of one kind per feed row
DEFAULT_BRAND = (("Lumen", "LG"), ("Gate", ""), ("Realty", ""))  # office-code replacements, in order
DEFAULT_DOMAIN = "lumengate.example"  # mail domain of agents without an email
NO_PHONE = "(000) 000-0000"


def past_stored(stored: DataFrame, id_name: str) -> Column:
    """Where the ids of new rows start: past every stored one, and never below ``ID_BASE``."""
    return F.greatest(F.lit(ID_BASE), stored.select(F.max(id_name)).scalar() + 1)


def new_id(stored: DataFrame, id_name: str, seq: Column, slot: int = 0) -> Column:
    return (past_stored(stored, id_name) + seq.cast("bigint") * ID_STRIDE + slot).cast("bigint")


def _nullif_zero(c: Column) -> Column:
    return F.when(c != 0, c)


# ---------------------------------------------------------------- staging

def stage_feed(feed: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The feed with every field parsed once, one row per ``source_seq``.

    A chain of projections over the de-duplicated feed: no join and no
    further shuffle.  Jobs downstream select what they need (Catalyst prunes
    the rest); a whole load checkpoints it once, since every table job reads it.
    """
    as_of = as_date(as_of)
    text_columns = cleanse.DECIMAL_COLUMNS + ("square_feet",) + cleanse.DATE_COLUMNS
    df = feed.withColumns({f"_s_{c}": parse.strip(c) for c in text_columns})
    df = df.withColumns({
        **{f"t_{c}": parse.plain_decimal(f"_s_{c}", stripped=True) for c in cleanse.DECIMAL_COLUMNS},
        "t_square_feet": parse.truncated_int("_s_square_feet", stripped=True),
        **{f"t_{c}": parse.parse_date(f"_s_{c}", stripped=True) for c in cleanse.DATE_COLUMNS},
    }).drop(*[f"_s_{c}" for c in text_columns])
    df = parse.apply_stages(
        df,
        parse.address_stages("property_address_full", ("p_address", "p_city", "p_state", "p_zip")),
        parse.address_stages("listing_office_address", ("o_address", "o_city", "o_state", "o_zip")),
        parse.name_stages("listing_agent_name", "la_first", "la_last"),
        parse.name_stages("selling_agent_name", "sa_first", "sa_last"),
        parse.client_profile_stages("client_buyer_info", "b_"),
        parse.client_profile_stages("client_seller_info", "s_"))
    df = parse.with_name_parts(df, "b_name", "b_first", "b_last")
    contact = parse.contact_parts("client_contact_details", F.col("b_name"))
    bb = parse.bed_bath("bed_bath_info")
    split = parse.commission_split("commission_split_info")
    amount = F.coalesce(_nullif_zero(F.col("t_final_price")), _nullif_zero(F.col("t_offer_amount")))
    is_lease_row = (F.col("transaction_type") == "rental") & F.col("monthly_rent").isNotNull()
    period = cleanse.lease_period(as_of)
    df = df.withColumns({
        "b_email": contact["email"], "b_phone": contact["phone"],
        "bedrooms": bb["bedrooms"], "bathrooms": bb["bathrooms"],
        "split_listing": split["listing_amount"], "split_selling": split["selling_amount"],
        "r_lead_source": recode.lead_source(F.col("lead_source")),
        "r_payout_status": recode.payout_status(F.col("payout_status")),
        "r_type_name": recode.property_type_name(F.col("property_type")),
        "r_property_status": recode.property_status(F.col("status_current")),
        "r_transaction_status": recode.transaction_status(F.col("status_current")),
        "r_campaign_type": recode.campaign_type(F.col("campaign_type")),
        "amount": amount,
        "has_transaction": F.col("transaction_id").isNotNull() & amount.isNotNull(),
        "listing_key": F.coalesce(F.col("mls_listing_number"),
                                  F.concat(F.lit("#"), F.col("source_seq").cast("string"))),
        "lease_start": F.when(is_lease_row, period["lease_start"]),
        "lease_end": F.when(is_lease_row, period["lease_end"]),
    })
    return df


def _has_buyer(staged: DataFrame) -> Column:
    return F.col("b_name").isNotNull() & (F.col("b_name") != "")


# ---------------------------------------------------------------- dimensions

def office_code(name: Column, brand=DEFAULT_BRAND) -> Column:
    code = F.replace(name, F.lit(" "), F.lit(""))
    for old, new in brand:
        code = F.replace(code, F.lit(old), F.lit(new))
    return F.substring(code, 1, 10)


def feed_offices(staged: DataFrame, office: DataFrame, brand=DEFAULT_BRAND) -> DataFrame:
    """New offices for listing office names the office table lacks (first row per name wins)."""
    rows = staged.filter(F.col("listing_office_name").isNotNull()).join(
        office.select(F.col("office_name").alias("listing_office_name")), "listing_office_name", "left_anti")
    first = rows.groupBy("listing_office_name").agg(F.min_by(F.struct(
        "source_seq", "listing_office_address", "listing_office_phone", "o_address", "o_city", "o_state", "o_zip"),
        F.col("source_seq")).alias("_f")).select(F.col("listing_office_name").alias("office_name"), "_f.*")
    coded = first.withColumn("office_code", office_code(F.col("office_name"), brand))
    fresh = coded.join(office.select("office_code"), "office_code", "left_anti")
    winner = fresh.groupBy("office_code").agg(F.min("source_seq").alias("source_seq"))
    kept = fresh.join(winner, ["office_code", "source_seq"], "left_semi")
    return kept.select(
        "office_name", new_id(office, "office_id", F.col("source_seq")).alias("office_id"), "office_code",
        F.coalesce(F.col("o_address"), F.col("listing_office_address")).alias("address"),
        F.coalesce(F.col("o_city"), F.lit("New York")).alias("city"),
        F.coalesce(F.col("o_state"), F.lit("NY")).alias("state"),
        F.coalesce(F.col("o_zip"), F.lit("10001")).alias("zip_code"),
        F.col("listing_office_phone").alias("phone"),
        F.concat(F.lit("info@"), F.lower("office_code"), F.lit(".com")).alias("email"))


def agent_email(prefix: str, side: str, domain: str = DEFAULT_DOMAIN) -> Column:
    """The email that an agent is known by: the given one, or one made of the first name; NULL if there is no agent."""
    made = F.concat(F.lower(F.col(f"{prefix}_first")), F.lit("@" + domain))
    return F.when(F.col(f"{side}_agent_name").isNotNull(), F.coalesce(F.col(f"{side}_agent_email"), made))


def _agent_candidates(staged: DataFrame, domain: str) -> DataFrame:
    def agent(prefix: str, side: str, rank: int, rate: Column) -> Column:
        first, last = F.col(f"{prefix}_first"), F.col(f"{prefix}_last")
        return F.when(F.col(f"{side}_agent_name").isNotNull(), F.struct(
            F.lit(rank).alias("rank"), agent_email(prefix, side, domain).alias("email"),
            F.coalesce(first, F.lit("Unknown")).alias("first_name"),
            F.when(F.coalesce(last, F.lit("")) == "", F.lit("Agent")).otherwise(last).alias("last_name"),
            F.coalesce(F.col(f"{side}_agent_phone"), F.lit(NO_PHONE)).alias("phone"),
            rate.alias("commission_rate")))

    listing_rate = F.coalesce(_nullif_zero(F.col("t_listing_agent_commission_rate")), F.lit(3)) \
        .try_cast("decimal(4,2)")
    both = F.array(
        agent("la", "listing", 0, listing_rate),
        agent("sa", "selling", 1, F.lit(2.5).cast("decimal(4,2)")))
    return staged.select("source_seq", "listing_office_name",
                         F.inline(F.filter(both, lambda a: a.isNotNull()))).filter(F.col("email").isNotNull())


def feed_employees(staged: DataFrame, employee: DataFrame, as_of: date = DEFAULT_AS_OF,
                   domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """New employees for feed agents whose effective email the employee table lacks."""
    cand = _agent_candidates(staged, domain).join(employee.select("email"), "email", "left_anti")
    first = cand.groupBy("email").agg(F.min_by(F.struct(*[c for c in cand.columns if c != "email"]),
                                               F.struct("source_seq", "rank")).alias("_f"))
    return first.select(
        "email", (new_id(employee, "employee_id", F.col("_f.source_seq")) + F.col("_f.rank")).alias("employee_id"),
        F.col("_f.first_name").alias("first_name"), F.col("_f.last_name").alias("last_name"),
        F.col("_f.phone").alias("phone"), F.col("_f.listing_office_name").alias("office_name"),
        F.lit("Agent").alias("job_title"), F.lit("active").alias("employment_status"),
        F.lit(as_date(as_of)).alias("hire_date"), F.col("_f.commission_rate").alias("commission_rate"))


def _client_candidates(staged: DataFrame) -> DataFrame:
    def party(kind: str, rank: int, prefix: str, email: Column | None, phone: Column | None) -> Column:
        name, prof, notes = F.col(f"{prefix}_name"), F.col(f"{prefix}_profession"), F.col(f"{prefix}_notes")
        generated = F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), F.lit("@email.com"))
        given = email if email is not None else F.lit(None).cast("string")
        phone_value = F.coalesce(phone, F.lit(NO_PHONE)) if phone is not None else F.lit(NO_PHONE)
        note = F.when(F.coalesce(prof, F.lit("")) != "",
                      F.concat(F.lit("Profession: "), prof, F.lit("."),
                               F.coalesce(F.concat(F.lit(" "), notes), F.lit("")))).otherwise(notes)
        return F.when(name.isNotNull() & (name != ""), F.struct(
            F.lit(kind).alias("party"), F.lit(rank).alias("rank"), name.alias("full_name"),
            given.alias("given_email"), F.coalesce(given, generated).alias("email"),
            phone_value.alias("phone"),
            note.alias("notes")))

    both = F.array(party("buyer", 0, "b", F.col("b_email"), F.col("b_phone")),
                   party("seller", 1, "s", None, None))
    return staged.select("source_seq", "transaction_type", F.inline(F.filter(both, lambda p: p.isNotNull())))


def feed_clients(staged: DataFrame, client: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """New clients for the feed's buyers and sellers; a buyer whose email is known is reused instead."""
    cand = _client_candidates(staged)
    first = cand.groupBy("email").agg(F.min(F.struct("source_seq", "rank")).alias("_first"))
    known = client.select("email").filter(F.col("email").isNotNull()).distinct().withColumn("_known", F.lit(True))
    flagged = cand.join(first, "email", "left").join(known, "email", "left")
    is_first = (F.col("_first.source_seq") == F.col("source_seq")) & (F.col("_first.rank") == F.col("rank"))
    reused = F.col("given_email").isNotNull() & (F.col("_known").isNotNull() | ~is_first)
    fresh = flagged.filter((F.col("party") == "seller") | ~reused)
    return fresh.select(
        "source_seq", "party", (new_id(client, "client_id", F.col("source_seq")) + F.col("rank")).alias("client_id"),
        "full_name", "email", "phone",
        "notes", F.lit("individual").alias("client_type"), F.lit(as_date(as_of)).alias("registration_date"))


def feed_client_roles(new_clients: DataFrame, staged: DataFrame) -> DataFrame:
    """The role of each client created from the feed."""
    sale = F.coalesce(F.col("transaction_type") == "sale", F.lit(False))
    role = F.when(F.col("party") == "buyer", F.when(sale, "buyer").otherwise("renter")) \
        .otherwise(F.when(sale, "seller").otherwise("landlord"))
    return new_clients.join(staged.select("source_seq", "transaction_type"), "source_seq").select(
        "source_seq", "party", "client_id", role.alias("role_type"), F.lit(True).alias("is_active"))


def feed_property_types(staged: DataFrame, property_type: DataFrame) -> DataFrame:
    """New property types for recoded feed type names the property_type table lacks."""
    names = staged.filter(F.col("r_type_name").isNotNull()).groupBy(F.col("r_type_name").alias("type_name")) \
        .agg(F.min("source_seq").alias("_seq"))
    fresh = names.join(property_type.select("type_name"), "type_name", "left_anti")
    return fresh.select("type_name", new_id(property_type, "type_id", F.col("_seq")).alias("type_id"),
                        F.concat(F.lit("Property type: "), F.col("type_name")).alias("description"),
                        F.lit(True).alias("is_residential"), F.lit(None).cast("string").alias("typical_features"))


# ---------------------------------------------------------------- listings and transactions

def feed_property_upsert(staged: DataFrame, property: DataFrame) -> DataFrame:
    """Listings upserted on MLS number: new ones take first-row values; status and price follow the last row."""
    groups = staged.groupBy("listing_key").agg(
        F.first("mls_listing_number", ignorenulls=True).alias("mls_number"),
        F.min_by(F.struct("source_seq", "p_address", "p_city", "p_state", "p_zip", "t_square_feet", "bedrooms",
                          "bathrooms", "t_listing_date"), F.col("source_seq")).alias("_f"),
        F.max_by(F.struct("r_property_status", "t_list_price"), F.col("source_seq")).alias("_l"))
    stored = property.filter(F.col("mls_number").isNotNull()).groupBy("mls_number").agg(
        F.min_by(F.struct("property_id", "address", "city", "state", "zip_code", "square_footage", "bedrooms",
                          "bathrooms", "date_listed"), F.col("property_id")).alias("_s"))
    joined = groups.join(stored, "mls_number", "left")
    old = F.col("_s").isNotNull()

    def pick(stored_field: str, first_field: str) -> Column:
        return F.when(old, F.col(f"_s.{stored_field}")).otherwise(F.col(f"_f.{first_field}"))

    return joined.select(
        F.col("_f.source_seq").alias("source_seq"), "mls_number", (~old).alias("is_new"),
        pick("address", "p_address").alias("address"), pick("city", "p_city").alias("city"),
        pick("state", "p_state").alias("state"), pick("zip_code", "p_zip").alias("zip_code"),
        F.col("_l.t_list_price").try_cast("decimal(12,2)").alias("list_price"),
        pick("square_footage", "t_square_feet").alias("square_footage"),
        pick("bedrooms", "bedrooms").alias("bedrooms"), pick("bathrooms", "bathrooms").alias("bathrooms"),
        F.col("_l.r_property_status").alias("current_status"),
        pick("date_listed", "t_listing_date").alias("date_listed"),
        F.when(old, F.col("_s.property_id")).otherwise(
            new_id(property, "property_id", F.col("_f.source_seq"))).alias("property_id"),
        "listing_key")


def feed_property_features(staged: DataFrame) -> DataFrame:
    """Amenity rows from each feed row's feature list, repeats kept."""
    items = staged.select("source_seq", "mls_listing_number",
                          F.posexplode(parse.split_on("property_features_list", ", ")))
    return items.select("source_seq", F.col("pos").cast("int").alias("pos"),
                        F.col("mls_listing_number").alias("mls_number"), F.lit("amenity").alias("feature_type"),
                        parse.strip("col").alias("feature_name"), F.lit(None).cast("string").alias("feature_value")) \
        .filter(F.col("feature_name") != "")


def feed_transaction_upsert(staged: DataFrame, deal: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Transactions upserted on code, with amount, date and party fallbacks."""
    as_of = as_date(as_of)
    rows = staged.filter(F.col("has_transaction"))
    groups = rows.groupBy(F.col("transaction_id").alias("transaction_code")).agg(
        F.min_by(F.struct("source_seq", "transaction_type", "t_offer_date", "t_listing_date", "t_offer_amount",
                          "amount", "t_list_price", "t_accepted_date", "t_closing_date"),
                 F.col("source_seq")).alias("_f"),
        F.max_by(F.struct("r_transaction_status", "amount"), F.col("source_seq")).alias("_l"))
    stored = deal.groupBy("transaction_code").agg(F.min_by(F.struct(
        "transaction_id", "transaction_type", "offer_date", "offer_amount", "accepted_date", "closing_date"),
        F.col("transaction_id")).alias("_s"))
    joined = groups.join(stored, "transaction_code", "left")
    old = F.col("_s").isNotNull()
    offer_date = F.coalesce(F.col("_f.t_offer_date"), F.col("_f.t_listing_date"), F.lit(as_of))
    offer_amount = F.coalesce(_nullif_zero(F.col("_f.t_offer_amount")), F.col("_f.amount"),
                              F.col("_f.t_list_price"))
    return joined.select(
        "transaction_code", (~old).alias("is_new"),
        F.when(old, F.col("_s.transaction_type")).otherwise(F.col("_f.transaction_type")).alias("transaction_type"),
        F.col("_l.r_transaction_status").alias("status"),
        F.when(old, F.col("_s.offer_date")).otherwise(offer_date).alias("offer_date"),
        F.when(old, F.col("_s.offer_amount")).otherwise(offer_amount.try_cast("decimal(12,2)")).alias("offer_amount"),
        F.when(old, F.col("_s.accepted_date")).otherwise(F.col("_f.t_accepted_date")).alias("accepted_date"),
        F.col("_l.amount").try_cast("decimal(12,2)").alias("transaction_amount"),
        F.when(old, F.col("_s.closing_date")).otherwise(F.col("_f.t_closing_date")).alias("closing_date"),
        F.coalesce(F.col("_f.transaction_type") == "sale", F.lit(False)).alias("has_buyer_side"),
        F.when(old, F.col("_s.transaction_id")).otherwise(
            new_id(deal, "transaction_id", F.col("_f.source_seq"))).alias("transaction_id"))


# ---------------------------------------------------------------- child rows

def feed_appointments(staged: DataFrame) -> DataFrame:
    """Completed appointments from the visit history of rows with a buyer."""
    rows = staged.filter(_has_buyer(staged) & F.col("appointment_history").isNotNull())
    visits = cleanse.feed_visits(rows)
    return visits.select(
        "source_seq", "pos", F.col("visit_date").cast("timestamp_ntz").alias("scheduled_datetime"),
        "appointment_type", F.lit("completed").alias("status"), F.lit(60).alias("duration_minutes"),
        "notes", F.col("outcome").alias("feedback"))


def commission_candidates(staged: DataFrame) -> DataFrame:
    """Each feed row's own commission from its total and split text (before choosing one per transaction)."""
    total = _nullif_zero(F.col("t_commission_total"))
    listing, selling = _nullif_zero(F.col("split_listing")), _nullif_zero(F.col("split_selling"))
    half = F.round(total / 2, 2)
    has_selling_agent = F.col("selling_agent_name").isNotNull()
    listing_amount = F.when(listing.isNotNull(), listing).when(has_selling_agent & selling.isNotNull(), half) \
        .otherwise(total)
    selling_amount = F.when(listing.isNotNull(), F.coalesce(selling, F.lit(0))) \
        .when(has_selling_agent & selling.isNotNull(), half).otherwise(F.lit(0))
    return staged.filter(F.col("has_transaction") & total.isNotNull()).select(
        F.col("transaction_id").alias("transaction_code"), "source_seq",
        total.try_cast("decimal(10,2)").alias("total_commission_amount"),
        listing_amount.try_cast("decimal(10,2)").alias("listing_agent_amount"),
        selling_amount.try_cast("decimal(10,2)").alias("selling_agent_amount"),
        F.col("r_payout_status").alias("payout_status"),
        F.lit(50).cast("decimal(4,2)").alias("office_split_percentage"))


def feed_commissions(staged: DataFrame, deal: DataFrame) -> DataFrame:
    """One commission per feed transaction from the total and the split text (first qualifying row wins)."""
    rows = commission_candidates(staged)
    first = rows.groupBy("transaction_code").agg(
        F.min_by(F.struct(*[c for c in rows.columns if c != "transaction_code"]), F.col("source_seq")).alias("_f"))
    paid = deal.filter(F.col("commission").isNotNull()).select("transaction_code")
    return first.join(paid, "transaction_code", "left_anti").select("transaction_code", "_f.*")


def feed_deal_documents(staged: DataFrame, transactions: DataFrame) -> DataFrame:
    """Required deal documents per feed row, plus an appraisal report when appraised and inspected."""
    rows = staged.filter(F.col("has_transaction") & F.col("documents_required").isNotNull())
    items = cleanse.feed_required_documents(rows).select(
        "source_seq", "pos", "document_type", "document_name",
        F.concat(F.lit("/documents/"), F.replace(F.lower("document_name"), F.lit(" "), F.lit("_")),
                 F.lit(".pdf")).alias("file_path"),
        F.lit(True).alias("is_required"))
    ids = transactions.select(F.col("transaction_code").alias("transaction_id"), F.col("transaction_id").alias("_tid"))
    appraisal = rows.filter(F.coalesce(F.col("t_appraisal_amount") != 0, F.lit(False))
                            & F.col("t_inspection_date").isNotNull()) \
        .join(ids, "transaction_id").select(
            "source_seq", F.lit(-1).alias("pos"), F.lit("appraisal").alias("document_type"),
            F.lit("Property Appraisal Report").alias("document_name"),
            F.concat(F.lit("/documents/appraisal_"), F.col("_tid").cast("string"), F.lit(".pdf")).alias("file_path"),
            F.lit(True).alias("is_required"))
    return items.unionByName(appraisal)


def feed_client_leads(staged: DataFrame) -> DataFrame:
    """A converted lead for each feed buyer with a lead source."""
    rows = staged.filter(F.col("client_buyer_info").isNotNull() & F.col("lead_source").isNotNull()
                         & _has_buyer(staged))
    budget_max = F.col("b_budget_max")
    interest = F.when(budget_max.isNotNull() & (budget_max != 0) & (budget_max < 50000), "renting") \
        .otherwise("buying")
    return rows.select(
        "source_seq", F.coalesce(F.col("b_first"), F.lit("Unknown")).alias("first_name"),
        F.coalesce(F.col("b_last"), F.lit("")).alias("last_name"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("phone"),
        F.col("r_lead_source").alias("lead_source"), interest.alias("interest_type"),
        F.col("b_budget_min").try_cast("decimal(12,2)").alias("budget_min"),
        F.col("b_budget_max").try_cast("decimal(12,2)").alias("budget_max"),
        F.lit("converted").alias("lead_status"), F.col("b_notes").alias("notes"))


def feed_property_media(staged: DataFrame, listings: DataFrame) -> DataFrame:
    """The standard main photo and floor plan records of each feed row's listing."""
    ids = listings.select("listing_key", "property_id")
    rows = staged.select("source_seq", "listing_key").join(ids, "listing_key")
    folder = F.concat(F.lit("/media/property_"), F.col("property_id").cast("string"), F.lit("/"))
    media = F.array(
        F.struct(F.lit("photo").alias("media_type"), F.lit("Main Property Photo").alias("title"),
                 F.lit(True).alias("is_primary"), F.concat(folder, F.lit("main.jpg")).alias("file_url")),
        F.struct(F.lit("floor_plan").alias("media_type"), F.lit("Floor Plan").alias("title"),
                 F.lit(False).alias("is_primary"), F.concat(folder, F.lit("floorplan.pdf")).alias("file_url")))
    return rows.select("source_seq", F.inline(media)).select(
        "source_seq", "media_type", "title", "is_primary", F.lit(0).alias("display_order"),
        F.lit(None).cast("string").alias("description"), "file_url")


def feed_leases(staged: DataFrame, lease: DataFrame) -> DataFrame:
    """One lease per rental transaction from the feed, first valid row wins, existing numbers skipped."""
    rows = staged.filter((F.col("transaction_type") == "rental") & F.col("monthly_rent").isNotNull()
                         & F.col("transaction_id").isNotNull())
    rent, deposit = F.col("t_monthly_rent"), F.col("t_security_deposit")
    rent8, deposit8 = rent.try_cast("decimal(8,2)"), deposit.try_cast("decimal(8,2)")
    valid = (F.col("has_transaction") & F.col("lease_end").isNotNull() & deposit.isNotNull()
             & (rent > 0) & rent8.isNotNull() & (deposit >= 0) & deposit8.isNotNull()
             & (F.col("lease_end") > F.col("lease_start")))
    candidates = rows.filter(F.coalesce(valid, F.lit(False))).select(
        F.concat(F.lit("LEASE-"), F.col("transaction_id")).alias("lease_number"), "source_seq",
        F.col("lease_start").alias("lease_start_date"), F.col("lease_end").alias("lease_end_date"),
        rent8.alias("monthly_rent"), deposit8.alias("security_deposit"),
        F.lit("active").alias("lease_status"), "lease_terms")
    first = candidates.groupBy("lease_number").agg(
        F.min_by(F.struct(*[c for c in candidates.columns if c != "lease_number"]), F.col("source_seq")).alias("_f"))
    return first.join(lease.select("lease_number"), "lease_number", "left_anti").select("lease_number", "_f.*")


def feed_lease_payments(new_leases: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Security deposit (when not 0) and first month's rent payments of each new lease."""
    as_of = as_date(as_of)
    payments = F.array(
        F.when(F.col("security_deposit") != 0, F.struct(
            F.lit("deposit").alias("payment_type"), F.col("security_deposit").alias("amount"),
            F.lit("Security deposit payment").alias("notes"))),
        F.struct(F.lit("rent").alias("payment_type"), F.col("monthly_rent").alias("amount"),
                 F.lit("First month rent payment").alias("notes")))
    return new_leases.select("lease_number", F.inline(F.filter(payments, lambda p: p.isNotNull()))).select(
        "lease_number", "payment_type", "amount", F.lit("bank_transfer").alias("payment_method"),
        F.lit("completed").alias("status"), F.lit(as_of).alias("payment_date"), "notes",
        F.lit(None).cast("string").alias("reference_number"))


def feed_campaigns(staged: DataFrame) -> DataFrame:
    """A completed campaign for each feed row naming a campaign type and a spend."""
    spend = F.col("t_marketing_spend")
    spend8 = spend.try_cast("decimal(8,2)")
    rows = staged.filter(F.col("campaign_type").isNotNull() & F.col("marketing_spend").isNotNull()
                         & F.col("t_listing_date").isNotNull() & (spend.isNull() | spend8.isNotNull()))
    return rows.select(
        "source_seq",
        F.concat(F.col("campaign_type"), F.lit(" - "), F.coalesce(F.col("mls_listing_number"), F.lit("")))
        .alias("campaign_name"),
        F.col("r_campaign_type").alias("campaign_type"), F.col("t_listing_date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"), spend8.alias("budget"), spend8.alias("actual_cost"),
        F.lit("completed").alias("status"), F.lit(0).alias("leads_generated"))


def feed_entity_keys(offices: DataFrame, employees: DataFrame, clients: DataFrame, listings: DataFrame,
                     transactions: DataFrame) -> DataFrame:
    """Surrogate ids of every entity the feed creates, keyed by its natural key."""
    def keyed(df: DataFrame, entity: str, key: Column, id_col: str) -> DataFrame:
        return df.select(F.lit(entity).alias("entity"), key.alias("natural_key"), F.col(id_col).alias("id"))

    return (keyed(offices, "office", F.col("office_name"), "office_id")
            .unionByName(keyed(employees, "employee", F.col("email"), "employee_id"))
            .unionByName(keyed(clients, "client",
                               F.concat(F.col("source_seq").cast("string"), F.lit(":"), F.col("party")), "client_id"))
            .unionByName(keyed(listings.filter("is_new"), "property", F.col("listing_key"), "property_id"))
            .unionByName(keyed(transactions.filter("is_new"), "transaction", F.col("transaction_code"),
                               "transaction_id")))
