"""Schemas and integrity rules of the brokerage tables, kept as data.

The integrity jobs, the loaders and the snapshot writer all read these
declarations, so a rule is stated once.  Nested lists of a parent row
(client roles, listing features, lease payments, the deal's commission) are
checked as tables of their own.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_TEXT_COLUMNS = (
    "transaction_id", "transaction_type", "status_current", "listing_office_name", "listing_office_phone",
    "listing_office_address", "property_address_full", "listing_agent_name", "listing_agent_email",
    "listing_agent_phone", "listing_agent_commission_rate", "selling_agent_name", "selling_agent_email",
    "selling_agent_phone", "client_buyer_info", "client_seller_info", "client_contact_details",
    "mls_listing_number", "property_type", "bed_bath_info", "square_feet", "property_features_list",
    "list_price", "offer_amount", "final_price", "appraisal_amount", "listing_date", "offer_date",
    "accepted_date", "closing_date", "inspection_date", "appointment_history", "commission_total",
    "commission_split_info", "payout_status", "documents_required", "lead_source", "monthly_rent",
    "security_deposit", "lease_start_end", "lease_terms", "campaign_type", "marketing_spend",
)

FEED_SCHEMA = T.StructType(
    [T.StructField("source_seq", T.LongType()), T.StructField("received_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS])

# Primary key (first column) of each snapshot table.
PRIMARY_KEY = {
    "office": "office_id", "property_type": "type_id", "employee": "employee_id", "client": "client_id",
    "property": "property_id", "appointment": "appointment_id", "deal": "transaction_id",
    "lease": "lease_id", "marketing_campaign": "campaign_id", "client_lead": "lead_id",
}

# Nested child tables: (child name, parent table, array or struct column, child id field).
NESTED = {
    "client_role": ("client", "roles", "client_role_id"),
    "property_feature": ("property", "features", "feature_id"),
    "commission": ("deal", "commission", "commission_id"),
    "payment_record": ("lease", "payments", "payment_id"),
}

# Columns that must not be NULL, per table.
REQUIRED = {
    "office": ("office_code", "office_name", "address", "city", "state", "zip_code", "phone", "email"),
    "employee": ("employee_code", "first_name", "last_name", "email", "phone", "job_title", "employment_status",
                 "office_id", "hire_date"),
    "client": ("client_type", "full_name", "email", "phone", "registration_date"),
    "property_type": ("type_name",),
    "property": ("property_type_id", "listing_office_id", "listing_agent_id", "address", "city", "state",
                 "zip_code", "list_price", "current_status", "date_listed"),
    "appointment": ("agent_id", "client_id", "property_id", "scheduled_datetime", "created_by"),
    "deal": ("transaction_code", "property_id", "listing_agent_id", "transaction_type", "offer_date",
             "offer_amount", "transaction_amount"),
    "lease": ("lease_number", "property_id", "transaction_id", "renter_id", "landlord_id", "lease_start_date",
              "lease_end_date", "monthly_rent", "security_deposit", "lease_status", "created_by"),
    "marketing_campaign": ("property_id", "campaign_name", "campaign_type", "start_date", "created_by"),
    "client_lead": ("first_name", "last_name", "lead_source", "interest_type"),
}

# Declared text lengths, by column name; a limit applies in every table with that column.
CAPACITY = {
    "state": 2, "office_code": 10, "zip_code": 10, "phone": 20, "employee_code": 20,
    "transaction_code": 30, "lease_number": 30,
    "city": 50, "first_name": 50, "last_name": 50, "job_title": 50, "type_name": 50, "mls_number": 50,
    "reference_number": 50,
    "office_name": 100, "email": 100, "feature_name": 100, "campaign_name": 100, "preferred_location": 100,
    "full_name": 150, "company_name": 150,
    "address": 200, "feature_value": 200,
}
# Limits that apply to one table's column only.
CAPACITY_BY_TABLE = {("property_type", "description"): 200}

# Allowed codes, per (table, column).
EMPLOYMENT_STATUS = ("active", "inactive", "terminated")
CLIENT_TYPE = ("individual", "company")
ROLE_TYPE = ("buyer", "seller", "renter", "landlord")
PROPERTY_STATUS = ("active", "pending", "sold", "rented", "withdrawn")
APPOINTMENT_TYPE = ("showing", "open_house", "virtual_tour", "inspection")
APPOINTMENT_STATUS = ("scheduled", "confirmed", "completed", "cancelled", "no_show")
TRANSACTION_TYPE = ("sale", "rental")
TRANSACTION_STATUS = ("pending", "in_escrow", "completed", "cancelled")
PAYOUT_STATUS = ("pending", "approved", "paid")
LEASE_STATUS = ("active", "expired", "terminated", "renewed")
PAYMENT_TYPE = ("rent", "deposit", "late_fee", "utility", "maintenance", "other")
PAYMENT_METHOD = ("check", "cash", "bank_transfer", "online", "money_order")
PAYMENT_STATUS = ("completed", "pending", "failed", "refunded")
CAMPAIGN_TYPE = ("online", "print", "social_media", "open_house", "email", "direct_mail")
CAMPAIGN_STATUS = ("planned", "active", "paused", "completed", "cancelled")
LEAD_SOURCE = ("website", "referral", "walk_in", "phone_call", "social_media", "advertisement", "other")
INTEREST_TYPE = ("buying", "selling", "renting", "leasing")
LEAD_STATUS = ("new", "contacted", "qualified", "converted", "closed_lost")
FEATURE_TYPE = ("amenity", "appliance", "structural", "outdoor", "parking")
DOCUMENT_TYPE = ("contract", "disclosure", "inspection_report", "appraisal", "title_report", "insurance", "other")

DOMAINS = {
    ("employee", "employment_status"): EMPLOYMENT_STATUS,
    ("client", "client_type"): CLIENT_TYPE,
    ("client_role", "role_type"): ROLE_TYPE,
    ("property", "current_status"): PROPERTY_STATUS,
    ("appointment", "appointment_type"): APPOINTMENT_TYPE,
    ("appointment", "status"): APPOINTMENT_STATUS,
    ("deal", "transaction_type"): TRANSACTION_TYPE,
    ("deal", "status"): TRANSACTION_STATUS,
    ("commission", "payout_status"): PAYOUT_STATUS,
    ("lease", "lease_status"): LEASE_STATUS,
    ("payment_record", "payment_type"): PAYMENT_TYPE,
    ("payment_record", "payment_method"): PAYMENT_METHOD,
    ("payment_record", "status"): PAYMENT_STATUS,
    ("marketing_campaign", "campaign_type"): CAMPAIGN_TYPE,
    ("marketing_campaign", "status"): CAMPAIGN_STATUS,
    ("client_lead", "lead_source"): LEAD_SOURCE,
    ("client_lead", "interest_type"): INTEREST_TYPE,
    ("client_lead", "lead_status"): LEAD_STATUS,
    ("property_feature", "feature_type"): FEATURE_TYPE,
}

# Unique keys besides the primary keys: (table, column).
UNIQUE_KEYS = (
    ("office", "office_code"), ("office", "email"), ("employee", "employee_code"), ("employee", "email"),
    ("property_type", "type_name"), ("property", "mls_number"), ("deal", "transaction_code"),
    ("lease", "lease_number"),
)

# Foreign keys: (table, column, parent table, parent key).
REFERENCES = (
    ("office", "manager_id", "employee", "employee_id"),
    ("employee", "manager_id", "employee", "employee_id"),
    ("client", "assigned_agent_id", "employee", "employee_id"),
    ("property", "listing_agent_id", "employee", "employee_id"),
    ("appointment", "agent_id", "employee", "employee_id"),
    ("appointment", "created_by", "employee", "employee_id"),
    ("deal", "listing_agent_id", "employee", "employee_id"),
    ("deal", "selling_agent_id", "employee", "employee_id"),
    ("lease", "created_by", "employee", "employee_id"),
    ("marketing_campaign", "created_by", "employee", "employee_id"),
    ("client_lead", "assigned_agent_id", "employee", "employee_id"),
    ("employee", "office_id", "office", "office_id"),
    ("property", "listing_office_id", "office", "office_id"),
    ("property", "property_type_id", "property_type", "type_id"),
    ("appointment", "client_id", "client", "client_id"),
    ("deal", "buyer_id", "client", "client_id"),
    ("deal", "seller_id", "client", "client_id"),
    ("deal", "renter_id", "client", "client_id"),
    ("deal", "landlord_id", "client", "client_id"),
    ("lease", "renter_id", "client", "client_id"),
    ("lease", "landlord_id", "client", "client_id"),
    ("appointment", "property_id", "property", "property_id"),
    ("deal", "property_id", "property", "property_id"),
    ("lease", "property_id", "property", "property_id"),
    ("marketing_campaign", "property_id", "property", "property_id"),
    ("client_lead", "property_id", "property", "property_id"),
    ("lease", "transaction_id", "deal", "transaction_id"),
)

# Child rows that are deleted with their parent: per table, the child tables and their reference to it.
# Any other reference to a row blocks its deletion.
CASCADES = {
    "client": {"client_role": "client_id"},
    "property": {"property_feature": "property_id", "property_media": "property_id"},
}

# Column defaults per table, filled only where a column is omitted (an explicit NULL stays NULL).
# AS_OF marks "the report date" (a timestamp at midnight, or the date itself for date columns).
AS_OF = object()
COLUMN_DEFAULTS = {
    "office": {"is_active": True, "created_at": AS_OF},
    "employee": {"employment_status": "active", "commission_rate": "3.00", "created_at": AS_OF},
    "client": {"client_type": "individual", "registration_date": AS_OF, "is_vip": False, "created_at": AS_OF},
    "client_role": {"is_active": True, "created_at": AS_OF},
    "property_type": {"is_residential": True, "created_at": AS_OF},
    "property": {"current_status": "active", "date_listed": AS_OF, "created_at": AS_OF, "updated_at": AS_OF},
    "property_feature": {"created_at": AS_OF},
    "property_media": {"is_primary": False, "display_order": 0, "upload_date": AS_OF},
    "appointment": {"duration_minutes": 60, "appointment_type": "showing", "status": "scheduled",
                    "created_at": AS_OF},
    "transaction": {"status": "pending", "created_at": AS_OF},
    "commission": {"office_split_percentage": "50.00", "payout_status": "pending", "created_at": AS_OF},
    "lease": {"lease_status": "active", "created_at": AS_OF},
    "payment_record": {"status": "completed", "created_at": AS_OF},
    "marketing_campaign": {"leads_generated": 0, "status": "planned", "created_at": AS_OF},
    "client_lead": {"lead_status": "new", "created_at": AS_OF},
    "document": {"upload_date": AS_OF, "is_required": False},
}
DEFAULT_TYPES = {"commission_rate": "decimal(4,2)", "office_split_percentage": "decimal(4,2)",
                 "registration_date": "date", "date_listed": "date", "duration_minutes": "int",
                 "display_order": "int", "leads_generated": "int"}
EMPLOYEE_DEFAULTS = COLUMN_DEFAULTS["employee"]
