"""Feed-cleansing jobs: whole-table parsers over the raw listing feed.

Each job keeps ``source_seq`` so its output joins back to the feed row it came
from.  All of them are narrow (map-only) transformations of the
de-duplicated feed; the one shuffle is the de-duplication on ``source_seq``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyhaven.functions import parse, recode
from keyhaven.functions.common import as_date
from keyhaven.schema import FEED_TEXT_COLUMNS
from keyhaven.session import DEFAULT_AS_OF

DECIMAL_COLUMNS = ("list_price", "offer_amount", "final_price", "appraisal_amount", "commission_total",
                   "monthly_rent", "security_deposit", "marketing_spend", "listing_agent_commission_rate")
DATE_COLUMNS = ("listing_date", "offer_date", "accepted_date", "closing_date", "inspection_date")


def delivered_rows(listing_feed: DataFrame) -> DataFrame:
    """Every delivered row, redeliveries included, with missing-value tokens turned into NULL."""
    return listing_feed.select(
        F.col("source_seq").cast("bigint").alias("source_seq"), "received_at",
        *[parse.null_tokens(F.col(c).cast("string")).alias(c) for c in FEED_TEXT_COLUMNS])


def feed_rows(listing_feed: DataFrame) -> DataFrame:
    """One row per ``source_seq`` with missing-value tokens turned into NULL.

    Exact redeliveries share a ``source_seq`` and collapse to one row; rows
    with copied content but their own ``source_seq`` both stay.
    """
    return delivered_rows(listing_feed).dropDuplicates(["source_seq"])


def feed_typed_values(feed: DataFrame) -> DataFrame:
    """Money, rate, size and date text of each feed row as typed values (NULL when unparseable)."""
    text_columns = DECIMAL_COLUMNS + ("square_feet",) + DATE_COLUMNS
    stripped = feed.select("source_seq", *[parse.strip(c).alias(c) for c in text_columns])
    return stripped.select(
        "source_seq",
        *[parse.plain_decimal(c, stripped=True).alias(c) for c in DECIMAL_COLUMNS],
        parse.truncated_int("square_feet", stripped=True).alias("square_feet"),
        *[parse.parse_date(c, stripped=True).alias(c) for c in DATE_COLUMNS])


def parsed_property_addresses(feed: DataFrame) -> DataFrame:
    """Street address, city, state and zip of each feed row's property address."""
    rows = feed.filter(F.col("property_address_full").isNotNull()).select("source_seq", "property_address_full")
    return parse.with_address_parts(rows, "property_address_full") \
        .select("source_seq", "address", "city", "state", "zip_code")


def parsed_bed_bath(feed: DataFrame) -> DataFrame:
    """Bedroom and bathroom counts from the bed/bath text."""
    parts = parse.bed_bath("bed_bath_info")
    return feed.select("source_seq", parts["bedrooms"].alias("bedrooms"), parts["bathrooms"].alias("bathrooms"))


def parsed_agent_names(feed: DataFrame) -> DataFrame:
    """First and last names of the listing and selling agents."""
    rows = feed.select("source_seq", "listing_agent_name", "selling_agent_name")
    rows = parse.with_name_parts(rows, "listing_agent_name", "listing_first_name", "listing_last_name")
    rows = parse.with_name_parts(rows, "selling_agent_name", "selling_first_name", "selling_last_name")
    return rows.select("source_seq", "listing_first_name", "listing_last_name",
                       "selling_first_name", "selling_last_name")


def parsed_buyer_profiles(feed: DataFrame) -> DataFrame:
    """Name, profession, budget bounds and notes from the buyer record."""
    rows = feed.filter(F.col("client_buyer_info").isNotNull()).select("source_seq", "client_buyer_info")
    return parse.with_client_profile(rows, "client_buyer_info") \
        .select("source_seq", "name", "profession", "budget_min", "budget_max", "notes")


def parsed_buyer_contacts(feed: DataFrame) -> DataFrame:
    """The buyer's email and phone from the contact record."""
    rows = feed.select("source_seq", "client_buyer_info", "client_contact_details")
    rows = parse.with_client_profile(rows, "client_buyer_info", prefix="buyer_")
    contact = parse.contact_parts("client_contact_details", F.col("buyer_name"))
    return rows.select("source_seq", contact["email"].alias("email"), contact["phone"].alias("phone"))


def feed_visits(feed: DataFrame) -> DataFrame:
    """One row per valid visit of each feed row's appointment history."""
    pieces = feed.select("source_seq", F.posexplode(parse.split_on("appointment_history", parse.PIPE)))
    pieces = pieces.withColumn("fields", parse.split_on(parse.strip("col"), " - "))
    fields = F.col("fields")
    visits = pieces.select(
        "source_seq", F.col("pos").cast("int").alias("pos"), F.col("col").alias("notes"),
        F.size(fields).alias("n_fields"),
        parse.parse_date(F.get(fields, 0)).alias("visit_date"),
        parse.strip(F.get(fields, 1)).alias("kind"),
        F.coalesce(parse.strip(F.get(fields, 2)), F.lit("")).alias("attendees"),
        F.coalesce(parse.strip(F.get(fields, 3)), F.lit("")).alias("outcome"))
    return visits.filter((F.col("n_fields") >= 2) & F.col("visit_date").isNotNull()).select(
        "source_seq", "pos", "visit_date",
        F.when(F.col("kind") == "Final walkthrough", "inspection").otherwise("showing").alias("appointment_type"),
        "attendees", "outcome", "notes")


def parsed_commission_splits(feed: DataFrame) -> DataFrame:
    """Listing and selling commission amounts from the split text."""
    s = parse.commission_split("commission_split_info")
    return feed.select("source_seq", s["listing_amount"].alias("listing_amount"),
                       s["selling_amount"].alias("selling_amount"))


def feed_required_documents(feed: DataFrame) -> DataFrame:
    """Classified document names, one row per non-blank item of the required-documents list."""
    items = feed.select("source_seq", F.posexplode(parse.split_on("documents_required", ", ")))
    return items.select("source_seq", F.col("pos").cast("int").alias("pos"),
                        parse.strip("col").alias("document_name")) \
        .filter(F.col("document_name") != "") \
        .withColumn("document_type", recode.document_type(F.col("document_name")))


def lease_period(as_of: date = DEFAULT_AS_OF) -> dict[str, Column]:
    """Lease start and end from ``lease_start_end``, else from the closing date or ``as_of``.

    Exactly two dates around ' - ' give the range (a bad end stays NULL);
    otherwise the lease starts on the closing date (or ``as_of``) and ends
    365 days later.
    """
    as_of = as_date(as_of)
    text = F.col("lease_start_end")
    halves = parse.split_on(text, " - ")
    ranged = F.coalesce(text.contains(" - ") & (F.size(halves) == 2), F.lit(False))
    start = F.when(ranged, parse.parse_date(F.get(halves, 0)))
    end = F.when(ranged, parse.parse_date(F.get(halves, 1)))
    fallback = F.coalesce(parse.parse_date("closing_date"), F.lit(as_of))
    return {"lease_start": F.coalesce(start, fallback),
            "lease_end": F.when(start.isNotNull(), end).otherwise(F.date_add(fallback, 365))}


def parsed_lease_periods(feed: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Lease start and end of each rental row, from the range text or the closing date."""
    period = lease_period(as_of)
    rentals = feed.filter((F.col("transaction_type") == "rental") & F.col("monthly_rent").isNotNull())
    return rentals.select("source_seq", period["lease_start"].alias("lease_start"),
                          period["lease_end"].alias("lease_end"))


def recoded_feed_codes(feed: DataFrame) -> DataFrame:
    """The feed's free-text codes as database status, type, source and campaign values."""
    return feed.select(
        "source_seq",
        recode.lead_source(F.col("lead_source")).alias("lead_source"),
        recode.payout_status(F.col("payout_status")).alias("payout_status"),
        recode.property_type_name(F.col("property_type")).alias("property_type_name"),
        recode.property_status(F.col("status_current")).alias("property_status"),
        recode.transaction_status(F.col("status_current")).alias("transaction_status"),
        recode.campaign_type(F.col("campaign_type")).alias("campaign_type"))
