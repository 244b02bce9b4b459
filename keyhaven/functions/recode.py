"""Lookups that recode the feed's free-text codes into the database's values.

Lookups are exact and case-sensitive (campaign types are lower-cased with
spaces turned into underscores first).  Each is a literal map applied with
``try_element_at``, so it is a constant folded into generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed lead source -> lead_source code; anything else is 'other'.
LEAD_SOURCE = {"Website": "website", "Social Media": "social_media", "Referral": "referral",
               "Walk-in": "walk_in", "Open House": "walk_in",
               "Direct Marketing": "advertisement", "Direct Mail": "advertisement"}
# Feed payout status -> payout_status code; anything else is 'pending'.
PAYOUT_STATUS = {"Pending": "pending", "PAID": "paid", "Approved": "approved"}
# Feed property type -> property_type.type_name; anything else is kept as written.
PROPERTY_TYPE = {"Co-op": "Cooperative", "TH": "Townhouse", "Condo": "Condominium", "SFH": "Single Family Home"}
# Feed current status -> property.current_status; anything else is 'active'.
PROPERTY_STATUS = {"SOLD": "sold", "RENTED": "rented", "ACTIVE": "active", "PENDING": "pending"}
# Feed current status -> deal.status; anything else is 'pending'.
TRANSACTION_STATUS = {"SOLD": "completed", "RENTED": "completed", "ACTIVE": "pending", "PENDING": "in_escrow"}
# Normalised feed campaign type -> campaign_type code; anything else is 'online'.
CAMPAIGN_TYPE = {"online_marketing": "online", "online": "online",
                 "social_media": "social_media", "social_media_campaign": "social_media",
                 "print_advertising": "print", "print": "print",
                 "email_campaign": "email", "email": "email",
                 "direct_mail": "direct_mail",
                 "community_event": "open_house", "open_house": "open_house"}
# Required document name -> document_type code; anything else is 'other'.
DOCUMENT_TYPE = {"Title Report": "title_report", "Appraisal": "appraisal", "Disclosure": "disclosure",
                 "Contract": "contract", "Inspection": "inspection_report", "Insurance": "insurance",
                 "Survey": "other"}


def lookup(c: Column, mapping: dict[str, str], default: Column | str | None) -> Column:
    """``mapping[c]``, else ``default`` (a literal, a column, or NULL)."""
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.when(c.isNotNull(), F.try_element_at(table, c))
    if default is None:
        return found
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(found, fallback)


def lead_source(c: Column) -> Column:
    return lookup(c, LEAD_SOURCE, "other")


def payout_status(c: Column) -> Column:
    return lookup(c, PAYOUT_STATUS, "pending")


def property_type_name(c: Column) -> Column:
    return lookup(c, PROPERTY_TYPE, c)


def property_status(c: Column) -> Column:
    return lookup(c, PROPERTY_STATUS, "active")


def transaction_status(c: Column) -> Column:
    return lookup(c, TRANSACTION_STATUS, "pending")


def campaign_type(c: Column) -> Column:
    return lookup(F.replace(F.lower(c), F.lit(" "), F.lit("_")), CAMPAIGN_TYPE, "online")


def document_type(c: Column) -> Column:
    return lookup(c, DOCUMENT_TYPE, "other")
