"""Business reports over the brokerage snapshot.

Each report is a function from DataFrames (and a report date ``as_of`` where it
looks back in time) to a lazy DataFrame.  Large facts are aggregated to their
join key before they meet another table, so no report builds the row product
of two facts and a hot agent or office is reduced to one row per task by
partial aggregation before any shuffle.  Small scalar reference values (an
overall mean, the mean of kept groups) are scalar subqueries planned by
Catalyst, never values pulled through the Spark driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyhaven.functions.common import (
    as_date, count_where, dec, exact_mean, months_before, percent, ratio, rounded,
    start_of, weighted_mean,
)
from keyhaven.session import DEFAULT_AS_OF

PRICE_BANDS = ("Under $300K", "$300K-500K", "$500K-750K", "Over $750K")
SEASONS = ("Q1 (Jan-Mar)", "Q2 (Apr-Jun)", "Q3 (Jul-Sep)", "Q4 (Oct-Dec)")
LEASE_TERMS = ("Short-term (≤6 months)", "Standard (6-12 months)", "Long-term (>12 months)")
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
ACTIVITY_LEVELS = ("High Activity", "Normal Activity", "Low Activity")
SIZE_BANDS = ("Small (<1000 sqft)", "Medium (1000-1500 sqft)",
              "Large (1500-2000 sqft)", "Extra Large (>2000 sqft)")
SECURITY_RATINGS = ("High Security Area", "Medium Security Area", "Standard Area")
PERFORMANCE_RATINGS = ("Excellent Performance", "Good Performance", "Average Performance")
SECURITY_WORDS = ("security", "alarm", "gate")


def _price_band(price: Column) -> Column:
    return (F.when(price < 300000, PRICE_BANDS[0])
            .when(price < 500000, PRICE_BANDS[1])
            .when(price < 750000, PRICE_BANDS[2])
            .otherwise(PRICE_BANDS[3]))


def _days(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


# ---------------------------------------------------------------- features

def features_by_price_band(property: DataFrame) -> DataFrame:
    """Feature counts per list-price band and each feature's share of its band."""
    listed = property.filter(F.col("current_status").isin("active", "sold") & (F.col("list_price") > 0))
    rows = listed.select(_price_band(F.col("list_price")).alias("price_range"), F.inline("features"))
    counts = (rows.groupBy("price_range", "feature_type", "feature_name")
              .agg(F.count(F.lit(1)).alias("feature_count"))
              .filter(F.col("feature_count") >= 5))
    band_total = F.sum("feature_count").over(Window.partitionBy("price_range"))
    return (counts
            .withColumn("percentage_in_range", rounded(percent(F.col("feature_count"), band_total), 2))
            .orderBy("price_range", F.desc_nulls_first("percentage_in_range")))


def amenity_rent_premium(property: DataFrame, lease: DataFrame) -> DataFrame:
    """Mean rent of active leases on rented listings per feature, against all active leases."""
    active = (lease.filter(F.col("lease_status") == "active").select("property_id", "monthly_rent")
              .join(property.select("property_id", "current_status", "square_footage", "features"),
                    "property_id"))
    overall = active.agg(exact_mean("monthly_rent").alias("m")).scalar()
    rows = (active.filter(F.col("current_status") == "rented")
            .select("monthly_rent", "square_footage", F.inline("features")))
    per_sqft = F.when(F.col("square_footage") != 0,
                      ratio(F.col("monthly_rent"), F.col("square_footage")))
    grouped = (rows.groupBy("feature_type", "feature_name")
               .agg(F.count(F.lit(1)).alias("properties_with_feature"),
                    exact_mean("monthly_rent").alias("_mean_rent"),
                    exact_mean(per_sqft).alias("_per_sqft"))
               .filter(F.col("properties_with_feature") >= 3))
    return (grouped.select(
        "feature_type", "feature_name", "properties_with_feature",
        rounded(F.col("_mean_rent"), 0).alias("avg_rent_with_feature"),
        rounded(F.col("_mean_rent") - overall, 0).alias("rent_premium"),
        rounded(F.col("_per_sqft"), 2).alias("rent_per_sqft"))
        .orderBy(F.desc_nulls_first("rent_premium")))


def neighborhood_security(property: DataFrame) -> DataFrame:
    """Share of listing-feature rows that mention security, per city and zip.

    A listing contributes one row per feature (or one row when it has none);
    the counts are taken per listing from the feature array, so the feature
    list is never exploded.
    """
    listed = property.filter(F.col("current_status").isin("active", "sold") & (F.col("list_price") > 0))

    def mentions_security(f: Column) -> Column:
        name = F.lower(f["feature_name"])
        return F.coalesce(
            name.contains(SECURITY_WORDS[0]) | name.contains(SECURITY_WORDS[1]) | name.contains(SECURITY_WORDS[2]),
            F.lit(False))

    per_listing = listed.select(
        "city", "zip_code", "list_price",
        F.greatest(F.coalesce(F.size("features"), F.lit(0)), F.lit(1)).alias("n"),
        F.coalesce(F.size(F.filter("features", mentions_security)), F.lit(0)).alias("n_security"))
    areas = (per_listing.groupBy("city", "zip_code")
             .agg(F.sum("n").alias("total_properties"),
                  F.sum(dec("list_price", 30, 2) * F.col("n")).alias("_value_sum"),
                  F.sum("n_security").alias("security_properties"))
             .filter(F.col("total_properties") >= 5)
             .withColumn("_avg_value", weighted_mean(F.col("_value_sum"), F.col("total_properties")))
             .withColumn("_pct", percent(F.col("security_properties"), F.col("total_properties"))))
    mean_of_areas = areas.agg(F.avg("_avg_value").alias("m")).scalar()
    rating = (F.when(F.col("_pct") >= 50, SECURITY_RATINGS[0])
              .when(F.col("_pct") >= 25, SECURITY_RATINGS[1])
              .otherwise(SECURITY_RATINGS[2]))
    return (areas.select(
        "city", "zip_code", "total_properties",
        rounded(F.col("_avg_value"), 0).alias("avg_property_value"),
        "security_properties",
        rounded(F.col("_pct"), 2).alias("security_feature_percentage"),
        rating.alias("security_rating"),
        rounded(ratio(F.col("_avg_value") * 100, mean_of_areas, 10, 10), 2).alias("relative_value_index"))
        .orderBy(F.desc_nulls_first("security_feature_percentage"), F.desc_nulls_first("avg_property_value")))


def properties_with_features(property: DataFrame, patterns=("pool", "garage")) -> DataFrame:
    """Listings having a feature matching every pattern (case-insensitive), with all feature names."""
    def has_feature_like(pattern: str) -> Column:
        return F.exists("features", lambda f: F.coalesce(
            F.lower(f["feature_name"]).contains(pattern.lower()), F.lit(False)))

    cond = F.lit(True)
    for pattern in patterns:
        cond = cond & has_feature_like(pattern)
    names = F.filter(F.transform("features", lambda f: f["feature_name"]), lambda n: n.isNotNull())
    return property.filter(cond).select(
        "property_id", "address", "city", "state",
        F.array_join(F.array_sort(names), ", ").alias("features"))


# ---------------------------------------------------------------- marketing

def campaign_effectiveness(marketing_campaign: DataFrame, property: DataFrame,
                           as_of: date = DEFAULT_AS_OF, months: int = 18, min_campaigns: int = 5) -> DataFrame:
    """Recent completed campaigns by type: cost, leads per dollar and sold share."""
    since = months_before(as_date(as_of), months)
    campaigns = (marketing_campaign
                 .filter((F.col("status") == "completed") & (F.col("start_date") >= F.lit(since)))
                 .join(property.select("property_id", "current_status"), "property_id"))
    leads_per_dollar = F.when(F.col("actual_cost") != 0,
                              ratio(F.col("leads_generated"), F.col("actual_cost"), 10, 2))
    grouped = (campaigns.groupBy("campaign_type")
               .agg(F.count(F.lit(1)).alias("total_campaigns"),
                    exact_mean("budget").alias("_b"),
                    exact_mean("actual_cost").alias("_c"),
                    exact_mean("leads_generated").alias("_l"),
                    exact_mean(leads_per_dollar).alias("_lpd"),
                    count_where(F.col("current_status") == "sold").alias("properties_sold"))
               .filter(F.col("total_campaigns") >= min_campaigns))
    return (grouped.select(
        "campaign_type", "total_campaigns",
        rounded(F.col("_b"), 0).alias("avg_budget"),
        rounded(F.col("_c"), 0).alias("avg_actual_cost"),
        rounded(F.col("_l"), 0).alias("avg_leads_generated"),
        rounded(F.col("_lpd"), 4).alias("leads_per_dollar"),
        "properties_sold",
        rounded(percent(F.col("properties_sold"), F.col("total_campaigns")), 2).alias("success_rate"))
        .orderBy(F.desc_nulls_first("success_rate"), F.desc_nulls_first("leads_per_dollar")))


def campaign_roi(marketing_campaign: DataFrame, deal: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Deal revenue closed on each recent campaign's listing while it ran, per cost and per lead."""
    as_of = as_date(as_of)
    since = months_before(as_of, 12)
    recent = marketing_campaign.filter(F.col("start_date") >= F.lit(since)).select(
        "campaign_id", "property_id", "start_date",
        F.coalesce(F.col("end_date"), F.lit(as_of)).alias("_until"))
    deals = deal.select(F.col("property_id").alias("_pid"), "closing_date", "transaction_amount")
    credited = (recent.join(deals, (recent.property_id == deals._pid)
                            & deals.closing_date.between(recent.start_date, recent._until), "inner")
                .groupBy("campaign_id").agg(F.sum("transaction_amount").alias("_rev")))
    out = marketing_campaign.select("campaign_id", "campaign_name", "actual_cost", "leads_generated") \
        .join(credited, "campaign_id", "left")
    revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(38,2)")
    return (out.select(
        "campaign_id", "campaign_name", "actual_cost", "leads_generated",
        revenue.alias("total_revenue"),
        rounded(F.when(F.col("actual_cost") != 0, ratio(revenue, F.col("actual_cost"), 10, 2)), 2)
        .alias("roi_multiplier"),
        rounded(F.when(F.col("leads_generated") != 0, ratio(revenue, F.col("leads_generated"))), 2)
        .alias("revenue_per_lead"))
        .orderBy(F.desc_nulls_last("roi_multiplier")))


def lead_funnel(client_lead: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """This year's leads per source by current status, with the converted share."""
    as_of = as_date(as_of)
    since = start_of(date(as_of.year, 1, 1))
    leads = client_lead.filter(F.col("created_at") >= F.lit(since))
    status = F.col("lead_status")
    grouped = leads.groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("total_leads"),
        count_where(status == "contacted").alias("contacted"),
        count_where(status == "qualified").alias("qualified"),
        count_where(status == "converted").alias("converted"))
    return (grouped.withColumn("conversion_rate_pct",
                               rounded(percent(F.col("converted"), F.col("total_leads")), 2))
            .orderBy(F.desc_nulls_first("conversion_rate_pct")))


# ---------------------------------------------------------------- rentals

def top_rental_agents(employee: DataFrame, office: DataFrame, property: DataFrame,
                      lease: DataFrame, appointment: DataFrame, min_leases: int = 3) -> DataFrame:
    """Active agents with at least ``min_leases`` active leases on rented listings they list."""
    rented = property.filter(F.col("current_status") == "rented").select(
        "property_id", F.col("listing_agent_id").alias("employee_id"),
        F.concat(F.coalesce(F.col("bedrooms").cast("string"), F.lit("")), F.lit("-bed")).alias("label"))
    leases = (lease.filter(F.col("lease_status") == "active")
              .groupBy("property_id")
              .agg(F.count(F.lit(1)).alias("n_leases"),
                   F.sum(dec("monthly_rent", 30, 2)).alias("rent_sum"),
                   F.count("monthly_rent").alias("rent_n")))
    # Leases are aggregated per listing and listings per agent, so the hot agent
    # reaches the agent-level shuffle as one partial row per task.
    per_agent = (rented.join(leases, "property_id")
                 .groupBy("employee_id")
                 .agg(F.count(F.lit(1)).alias("rental_properties_managed"),
                      F.sum("n_leases").alias("active_leases"),
                      F.sum("rent_sum").alias("_rent_sum"),
                      F.sum("rent_n").alias("_rent_n"),
                      F.array_join(F.array_sort(F.collect_set("label")), ", ").alias("property_types_managed"))
                 .filter(F.col("active_leases") >= min_leases))
    appointments = appointment.groupBy(F.col("agent_id").alias("employee_id")) \
        .agg(F.count(F.lit(1)).alias("_appts"))
    agents = (employee.filter(F.col("employment_status") == "active")
              .join(office.select("office_id", "office_name"), "office_id"))
    return (agents.join(per_agent, "employee_id")
            .join(appointments, "employee_id", "left")
            .select("employee_id",
                    F.concat_ws(" ", "first_name", "last_name").alias("agent_name"),
                    "phone", "email", "office_name", "rental_properties_managed",
                    F.col("active_leases").cast("bigint").alias("active_leases"),
                    rounded(weighted_mean(F.col("_rent_sum"), F.col("_rent_n")), 0).alias("avg_rental_price"),
                    "property_types_managed",
                    F.coalesce(F.col("_appts"), F.lit(0)).alias("total_appointments"))
            .orderBy(F.desc_nulls_first("rental_properties_managed")))


def tenant_reliability(client: DataFrame, lease: DataFrame) -> DataFrame:
    """Per active renter with leases: lease counts, span, weighted rent and payment success."""
    renters = client.filter(F.exists("roles", lambda r: F.coalesce(
        (r["role_type"] == "renter") & r["is_active"], F.lit(False)))) \
        .select("client_id", "full_name", "email", "registration_date")
    n_pay = F.coalesce(F.size("payments"), F.lit(0))
    n_ok = F.coalesce(F.size(F.filter("payments", lambda p: F.coalesce(p["status"] == "completed", F.lit(False)))),
                      F.lit(0))
    weight = F.greatest(n_pay, F.lit(1))
    per_renter = (lease.select(F.col("renter_id").alias("client_id"), "lease_status", "monthly_rent",
                               "lease_start_date", "lease_end_date",
                               n_pay.alias("n_pay"), n_ok.alias("n_ok"), weight.alias("w"))
                  .groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("total_leases"),
                       count_where(F.col("lease_status") == "active").alias("current_leases"),
                       F.sum(dec("monthly_rent", 30, 2) * F.col("w")).alias("_rent_w"),
                       F.sum(F.when(F.col("monthly_rent").isNotNull(), F.col("w"))).alias("_w"),
                       F.min("lease_start_date").alias("first_lease_date"),
                       F.max("lease_end_date").alias("latest_lease_end"),
                       F.sum("n_pay").cast("bigint").alias("total_payments_made"),
                       F.sum("n_ok").cast("bigint").alias("successful_payments")))
    return (renters.join(per_renter, "client_id")
            .select("client_id", "full_name", "email", "registration_date", "total_leases", "current_leases",
                    rounded(weighted_mean(F.col("_rent_w"), F.col("_w")), 0).alias("avg_rental_amount"),
                    "first_lease_date", "latest_lease_end", "total_payments_made", "successful_payments",
                    rounded(percent(F.col("successful_payments"), F.col("total_payments_made")), 2)
                    .alias("payment_success_rate"))
            .orderBy(F.desc_nulls_first("payment_success_rate"), F.desc_nulls_first("total_leases")))


def lease_term_profile(lease: DataFrame) -> DataFrame:
    """Active and expired leases by term band: duration, rent and deposit figures."""
    duration = _days(F.col("lease_end_date"), F.col("lease_start_date"))
    category = (F.when(duration <= 180, LEASE_TERMS[0])
                .when(duration <= 365, LEASE_TERMS[1])
                .otherwise(LEASE_TERMS[2]))
    deposit_ratio = F.when(F.col("security_deposit").isNotNull() & (F.col("monthly_rent") != 0),
                   ratio(F.col("security_deposit"), F.col("monthly_rent"), 10, 2))
    leases = lease.filter(F.col("lease_status").isin("active", "expired")) \
        .select(category.alias("lease_term_category"), duration.alias("d"), "monthly_rent",
                "security_deposit", deposit_ratio.alias("r"))
    grouped = leases.groupBy("lease_term_category").agg(
        F.count(F.lit(1)).alias("lease_count"),
        exact_mean("d").alias("_d"),
        exact_mean("monthly_rent").alias("_rent"),
        exact_mean("security_deposit").alias("_dep"),
        exact_mean("r").alias("_r"),
        F.min("monthly_rent").alias("_min"),
        F.max("monthly_rent").alias("_max"))
    return (grouped.select(
        "lease_term_category", "lease_count",
        rounded(F.col("_d"), 0).alias("avg_duration_days"),
        rounded(F.col("_rent"), 0).alias("avg_monthly_rent"),
        rounded(F.col("_dep"), 0).alias("avg_security_deposit"),
        rounded(F.col("_r"), 1).alias("deposit_to_rent_ratio"),
        rounded(F.col("_min"), 0).alias("min_rent"),
        rounded(F.col("_max"), 0).alias("max_rent"))
        .orderBy("avg_duration_days"))


# ---------------------------------------------------------------- sales

def seasonal_sales(deal: DataFrame, property: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Completed sales closed in the last 24 months by quarter of the year."""
    since = months_before(as_date(as_of), 24)
    sales = (deal.filter((F.col("transaction_type") == "sale") & (F.col("status") == "completed")
                         & (F.col("closing_date") >= F.lit(since)))
             .select("property_id", "closing_date", "transaction_amount")
             .join(property.select("property_id", "list_price", "date_listed"), "property_id"))
    sale_to_list = F.when(F.col("list_price") != 0,
                   ratio(F.col("transaction_amount") * 100, F.col("list_price"), 10, 2))
    grouped = (sales.groupBy(F.quarter("closing_date").alias("quarter"))
               .agg(F.count(F.lit(1)).alias("total_sales"),
                    exact_mean("transaction_amount").alias("_p"),
                    exact_mean(_days(F.col("closing_date"), F.col("date_listed"))).alias("_d"),
                    exact_mean(sale_to_list).alias("_r"),
                    count_where(F.col("transaction_amount") > F.col("list_price")).alias("sales_above_asking")))
    season = F.element_at(F.array(*[F.lit(s) for s in SEASONS]), F.col("quarter"))
    return (grouped.select(
        "quarter", season.alias("season"), "total_sales",
        rounded(F.col("_p"), 0).alias("avg_sale_price"),
        rounded(F.col("_d"), 0).alias("avg_days_on_market"),
        rounded(F.col("_r"), 2).alias("avg_sale_to_list_ratio"),
        "sales_above_asking")
        .orderBy("quarter"))


def monthly_activity(deal: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Offers of the last 24 months by month of the year, tiered against the mean month."""
    since = months_before(as_date(as_of), 24)
    offers = deal.filter(F.col("offer_date") >= F.lit(since))
    grouped = offers.groupBy(F.month("offer_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        count_where(F.col("transaction_type") == "sale").alias("sales"),
        count_where(F.col("transaction_type") == "rental").alias("rentals"),
        exact_mean("transaction_amount").alias("_v"),
        count_where(F.col("status") == "completed").alias("_done"))
    # At most twelve rows remain, so the window over all of them is one small task.
    months = Window.partitionBy(F.lit(0))
    n_months = F.count(F.lit(1)).over(months)
    all_offers = F.sum("total_transactions").over(months)
    total = F.col("total_transactions")
    # total >= 1.2 × (all / n)  <=>  5 × n × total >= 6 × all, kept in integers.
    level = (F.when(total * n_months * 5 >= all_offers * 6, ACTIVITY_LEVELS[0])
             .when(total * n_months * 5 >= all_offers * 4, ACTIVITY_LEVELS[1])
             .otherwise(ACTIVITY_LEVELS[2]))
    return (grouped.select(
        "month",
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("month")).alias("month_name"),
        F.ceil(F.col("month") / 3).cast("int").alias("quarter"),
        "total_transactions", "sales", "rentals",
        rounded(F.col("_v"), 0).alias("avg_transaction_value"),
        rounded(percent(F.col("_done"), total), 2).alias("completion_rate"),
        level.alias("activity_level"))
        .orderBy("month"))


def size_value(property: DataFrame, deal: DataFrame) -> DataFrame:
    """Listing size bands by price per square foot, days to sell and sell-through.

    Each listing counts once per sale deal (or once without one).  Sales are
    first reduced to one row per listing, so the listing side is joined 1:1
    and weighted by its number of sale rows.
    """
    sales = (deal.filter(F.col("transaction_type") == "sale")
             .groupBy("property_id")
             .agg(F.count(F.lit(1)).alias("n_sales"),
                  count_where(F.col("status") == "completed").alias("n_done"),
                  F.sum(F.unix_date("closing_date")).alias("close_days"),
                  F.count("closing_date").alias("n_closed")))
    sqft = F.col("square_footage")
    band = (F.when(sqft < 1000, SIZE_BANDS[0]).when(sqft < 1500, SIZE_BANDS[1])
            .when(sqft < 2000, SIZE_BANDS[2]).otherwise(SIZE_BANDS[3]))
    listings = (property.filter(sqft.isNotNull() & (F.col("list_price") > 0))
                .select("property_id", "list_price", "square_footage", "date_listed", band.alias("size_category"))
                .join(sales, "property_id", "left"))
    rows = F.greatest(F.coalesce(F.col("n_sales"), F.lit(0)), F.lit(1))
    pps = F.when(sqft != 0, ratio(F.col("list_price"), F.col("square_footage")))
    n_closed = F.coalesce(F.col("n_closed"), F.lit(0))
    days_sum = F.coalesce(F.col("close_days"), F.lit(0)) - n_closed * F.unix_date("date_listed")
    per_listing = listings.select("size_category", rows.alias("w"), "list_price", pps.alias("pps"),
                                  F.coalesce(F.col("n_done"), F.lit(0)).alias("n_done"),
                                  days_sum.alias("days_sum"), n_closed.alias("n_closed"))
    grouped = per_listing.groupBy("size_category").agg(
        F.sum("w").alias("property_count"),
        F.sum(dec("list_price", 30, 2) * F.col("w")).alias("_price_w"),
        F.sum(F.col("pps") * F.col("w")).alias("_pps_w"),
        F.sum(F.when(F.col("pps").isNotNull(), F.col("w"))).alias("_pps_n"),
        F.min("pps").alias("_pps_min"),
        F.max("pps").alias("_pps_max"),
        F.sum("n_done").alias("sold_count"),
        F.sum("days_sum").alias("_days"),
        F.sum("n_closed").alias("_closed"))
    return (grouped.select(
        "size_category", "property_count",
        rounded(weighted_mean(F.col("_price_w"), F.col("property_count")), 0).alias("avg_list_price"),
        rounded(ratio(F.col("_pps_w"), F.col("_pps_n")), 2).alias("avg_price_per_sqft"),
        rounded(F.col("_pps_min"), 2).alias("min_price_per_sqft"),
        rounded(F.col("_pps_max"), 2).alias("max_price_per_sqft"),
        F.col("sold_count").cast("bigint").alias("sold_count"),
        rounded(ratio(F.col("_days"), F.col("_closed")), 0).alias("avg_days_to_sell"),
        rounded(percent(F.col("sold_count"), F.col("property_count")), 2).alias("sell_through_rate"))
        .orderBy("avg_price_per_sqft"))


def days_on_market_by_type(property: DataFrame, property_type: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Mean days from listing to sale (or to the report date) per property type."""
    as_of = as_date(as_of)
    days = _days(F.coalesce(F.col("date_sold"), F.lit(as_of)), F.col("date_listed"))
    per_type = property.groupBy(F.col("property_type_id").alias("type_id")).agg(
        F.sum(days).alias("_days"), F.count(days).alias("_n"), F.count(F.lit(1)).alias("_rows"))
    grouped = (per_type.join(property_type.select("type_id", "type_name"), "type_id")
               .groupBy("type_name")
               .agg(F.sum("_days").alias("_days"), F.sum("_n").alias("_n"), F.sum("_rows").alias("properties_count")))
    return (grouped.select(
        "type_name",
        rounded(ratio(F.col("_days"), F.col("_n")), 2).alias("avg_days_on_market"),
        F.col("properties_count").cast("bigint").alias("properties_count"))
        .orderBy(F.desc_nulls_first("avg_days_on_market")))


def office_closing_rank(deal: DataFrame, property: DataFrame, office: DataFrame) -> DataFrame:
    """Listing offices ranked by mean days from offer to closing on sales; ties share a rank."""
    sales = (deal.filter((F.col("transaction_type") == "sale") & F.col("closing_date").isNotNull())
             .select("property_id", _days(F.col("closing_date"), F.col("offer_date")).alias("d"))
             .join(property.select("property_id", F.col("listing_office_id").alias("office_id")), "property_id"))
    per_office = sales.groupBy("office_id").agg(F.avg("d").alias("avg_days_to_close"),
                                                F.count(F.lit(1)).alias("total_sales"))
    ranked = per_office.join(office.select("office_id", "office_name"), "office_id")
    # One row per office remains, so a single ordered window is cheap.
    return (ranked.select(F.rank().over(Window.orderBy("avg_days_to_close")).cast("int").alias("closing_rank"),
                          "office_id", "office_name", "avg_days_to_close", "total_sales")
            .orderBy("closing_rank"))


def top_agents_by_commission(deal: DataFrame, employee: DataFrame, as_of: date = DEFAULT_AS_OF,
                             k: int = 5) -> DataFrame:
    """Top ``k`` listing agents by whole commission created in the last year (NULL totals first)."""
    since = start_of(months_before(as_date(as_of), 12))
    commissions = deal.filter(F.col("commission").isNotNull()).select(
        F.col("listing_agent_id").alias("agent_id"),
        F.col("commission.total_commission_amount").alias("amount"),
        (F.col("commission.created_at") >= F.lit(since)).alias("recent"))
    per_agent = commissions.groupBy("agent_id").agg(
        F.sum(F.when(F.col("recent"), F.col("amount"))).cast("decimal(38,2)").alias("total_commission"),
        count_where(F.col("recent")).alias("transactions_count"))
    candidates = per_agent.join(
        employee.select(F.col("employee_id").alias("agent_id"), "first_name", "last_name"), "agent_id")
    # The top-k itself is the report: Spark plans it as a distributed take-ordered.
    top = candidates.orderBy(F.desc_nulls_first("total_commission"), F.asc("agent_id")).limit(k)
    order = Window.orderBy(F.desc_nulls_first("total_commission"), F.asc("agent_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "agent_id", "first_name",
                      "last_name", "total_commission", "transactions_count").orderBy("rank")


def monthly_revenue_growth(deal: DataFrame, lease: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly sale revenue plus rent income over the last year, with growth on the previous month present."""
    since = months_before(as_date(as_of), 12)
    sales = (deal.filter((F.col("transaction_type") == "sale") & (F.col("closing_date") >= F.lit(since)))
             .groupBy(F.trunc("closing_date", "month").alias("month"))
             .agg(F.sum("transaction_amount").alias("sale_revenue")))
    payments = lease.select(F.inline("payments"))
    rents = (payments.filter((F.col("payment_type") == "rent") & (F.col("payment_date") >= F.lit(since)))
             .groupBy(F.trunc("payment_date", "month").alias("month"))
             .agg(F.sum("amount").alias("rental_income")))
    zero = F.lit(0).cast("decimal(38,2)")
    months = sales.join(rents, "month", "full").select(
        "month",
        F.coalesce(F.col("sale_revenue").cast("decimal(38,2)"), zero).alias("sale_revenue"),
        F.coalesce(F.col("rental_income").cast("decimal(38,2)"), zero).alias("rental_income"))
    total = (F.col("sale_revenue") + F.col("rental_income")).cast("decimal(38,2)")
    with_total = months.withColumn("total_revenue", total)
    # Months are few (one row per calendar month present), so one ordered window suffices.
    prev = F.lag("total_revenue").over(Window.orderBy("month"))
    growth = F.when(F.col("prev_month_revenue") != 0, ratio(
        (F.col("total_revenue") - F.col("prev_month_revenue")) * 100, F.col("prev_month_revenue"), 10, 2))
    return (with_total.withColumn("prev_month_revenue", prev)
            .withColumn("mom_growth_pct", rounded(growth, 2))
            .orderBy("month"))


def dual_role_clients(client: DataFrame) -> DataFrame:
    """Clients holding both an active buyer role and an active seller role."""
    def holds(role: str) -> Column:
        return F.exists("roles", lambda r: F.coalesce((r["role_type"] == role) & r["is_active"], F.lit(False)))
    return client.filter(holds("buyer") & holds("seller")).select(
        "client_id", "full_name", F.lit("buyer, seller").alias("roles"))


def comparable_sales_estimate(property: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Price active listings from the mean price per square foot of last year's sales of the same zip and type.

    Comparable sales are reduced to one row per (zip, type) first, so the
    estimate is an equi-join of listings to a small aggregate, never a pairing
    of listings with sales.
    """
    as_of = as_date(as_of)
    comps = (property.filter((F.col("current_status") == "sold")
                             & (F.col("date_sold") > F.date_sub(F.lit(as_of), days))
                             & (F.col("date_sold") <= F.lit(as_of))
                             & (F.col("sold_price") > 0) & (F.col("square_footage") > 0))
             .groupBy("zip_code", "property_type_id")
             .agg(F.count(F.lit(1)).alias("comp_count"),
                  F.sum(ratio(F.col("sold_price"), F.col("square_footage"), 10, 0).try_cast("decimal(28,12)"))
                  .alias("_pps_sum")))
    active = property.filter((F.col("current_status") == "active") & (F.col("square_footage") != 0)) \
        .select("property_id", "list_price", "square_footage", "zip_code", "property_type_id")
    joined = active.join(comps, ["zip_code", "property_type_id"], "left")
    mean_pps = ratio(F.col("_pps_sum"), F.col("comp_count"), 12, 0)
    return joined.select(
        "property_id", "list_price",
        F.coalesce(F.col("comp_count"), F.lit(0)).alias("comp_count"),
        mean_pps.cast("double").alias("comp_price_per_sqft"),
        rounded(mean_pps * F.col("square_footage"), 0).alias("estimated_price"))


# ---------------------------------------------------------------- neighborhoods

def neighborhood_activity(property: DataFrame, appointment: DataFrame, client_lead: DataFrame, deal: DataFrame) -> DataFrame:
    """Listings, showings, leads, offers and closings of each neighborhood by month, and how their sum changed.

    A neighborhood is a city and zip code.  Events are counted per listing and month before they meet their
    listing, so a listing with very many events joins as a few rows.  A month without any event has no row
    and counts as 0 for the change of the next one.
    """
    counts = ("new_listings", "showings", "leads", "offers", "closings")
    closed = F.col("status") == "completed"
    sale_amount = F.when(F.col("transaction_type") == "sale", F.col("transaction_amount"))

    def events(rows: DataFrame, day: str, kind: str, *more: str, value: Column = F.lit(None)) -> DataFrame:
        return rows.filter(F.col(day).isNotNull()).select(
            *more, F.trunc(F.col(day).cast("date"), "month").alias("month"), F.lit(kind).alias("kind"),
            value.cast("decimal(38,2)").alias("value"))

    on_listings = (events(appointment, "scheduled_datetime", "showings", "property_id")
                   .unionByName(events(client_lead, "created_at", "leads", "property_id"))
                   .unionByName(events(deal, "offer_date", "offers", "property_id"))
                   .unionByName(events(deal.filter(closed), "closing_date", "closings", "property_id", value=sale_amount))
                   .filter(F.col("property_id").isNotNull())
                   .groupBy("property_id", "month", "kind").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
                   .join(property.select("property_id", "city", "zip_code"), "property_id").drop("property_id"))
    listed = events(property, "date_listed", "new_listings", "city", "zip_code").withColumn("n", F.lit(1).cast("bigint"))
    months = (on_listings.unionByName(listed).groupBy("city", "zip_code", "month").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == c, F.col("n"))), F.lit(0)).alias(c) for c in counts],
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("sales_value"), F.sum("n").alias("events")))
    order = Window.partitionBy("city", "zip_code").orderBy("month")  # one row a month
    follows = F.lag("month").over(order) == F.add_months("month", -1)
    before = F.when(follows, F.lag("events").over(order)).otherwise(0)
    return months.select("city", "zip_code", "month", *counts, "sales_value", (F.col("events") - before).alias("activity_change"))


# ---------------------------------------------------------------- offices

def _office_scores(office: DataFrame, employee: DataFrame, property: DataFrame, client: DataFrame,
                   lease: DataFrame, appointment: DataFrame, deal: DataFrame, active_leases_only: bool) -> DataFrame:
    """Per-office sums of the fanned-out office/staff/listing join, without building it.

    Joining each staff member to listings, clients, leases, appointments and
    deals at once repeats every deal row max(1, clients) × max(1, appointments)
    × max(1, leases) times, and every lease row with max(1, deals) in place of
    leases.  The same sums come from per-key counts: facts are counted per
    listing and per agent, multiplied by the repeat factors, then summed per
    office.  Everything is partial-aggregated before a shuffle.
    """
    staff = (employee.filter(F.col("employment_status") == "active")
             .select("employee_id", "office_id")
             .join(office.filter(F.col("is_active")).select("office_id", "office_name", "city"), "office_id"))
    clients = client.groupBy(F.col("assigned_agent_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("c"))
    appts = appointment.groupBy(F.col("agent_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("a"))
    leases_src = lease.filter(F.col("lease_status") == "active") if active_leases_only else lease
    leases = leases_src.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("n_l"),
        F.sum(dec("monthly_rent", 30, 2)).alias("rent_sum"),
        F.count("monthly_rent").alias("rent_n"))
    deals = deal.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("n_t"),
        count_where(F.col("status") == "completed").alias("n_done"),
        F.sum(F.unix_date("closing_date")).alias("close_days"),
        F.count("closing_date").alias("n_closed"))
    z = F.lit(0)
    per_listing = (property.select("property_id", F.col("listing_agent_id").alias("employee_id"), "date_listed")
                   .join(leases, "property_id", "left").join(deals, "property_id", "left")
                   .select("employee_id",
                           F.greatest(F.coalesce(F.col("n_l"), z), F.lit(1)).alias("lf"),
                           F.greatest(F.coalesce(F.col("n_t"), z), F.lit(1)).alias("tf"),
                           F.coalesce(F.col("n_l"), z).alias("n_l"),
                           F.coalesce(F.col("n_t"), z).alias("n_t"),
                           F.coalesce(F.col("n_done"), z).alias("n_done"),
                           F.coalesce(F.col("rent_sum"), z).alias("rent_sum"),
                           F.coalesce(F.col("rent_n"), z).alias("rent_n"),
                           (F.coalesce(F.col("close_days"), z)
                            - F.coalesce(F.col("n_closed"), z) * F.unix_date("date_listed")).alias("days_sum"),
                           F.coalesce(F.col("n_closed"), z).alias("n_closed")))
    per_agent = per_listing.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("n_l").alias("leases"),
        F.sum(F.col("lf") * F.col("n_done")).alias("done_x"),
        F.sum(F.col("lf") * F.col("n_t")).alias("deals_x"),
        F.sum(F.col("tf") * F.col("rent_sum")).alias("rent_x"),
        F.sum(F.col("tf") * F.col("rent_n")).alias("rent_n_x"),
        F.sum(F.col("lf") * F.col("days_sum")).alias("days_x"),
        F.sum(F.col("lf") * F.col("n_closed")).alias("closed_x"))
    c = F.coalesce(F.col("c"), z)
    a = F.coalesce(F.col("a"), z)
    # Weights multiply counts of whole facts, which soon leaves 64 bits.
    w = F.greatest(c, F.lit(1)).cast("decimal(18,0)") * F.greatest(a, F.lit(1)).cast("decimal(18,0)")
    per_staff = (staff.join(clients, "employee_id", "left").join(appts, "employee_id", "left")
                 .join(per_agent, "employee_id", "left")
                 .select("office_id", "office_name", "city", c.alias("c"), a.alias("a"), w.alias("w"),
                         *[F.coalesce(F.col(n), z).alias(n) for n in
                           ("listings", "leases", "done_x", "deals_x", "rent_x", "rent_n_x", "days_x", "closed_x")]))
    return per_staff.groupBy("office_id", "office_name", "city").agg(
        F.count(F.lit(1)).alias("staff"),
        F.sum("listings").alias("listings"),
        F.sum("leases").alias("leases"),
        F.sum("c").alias("clients"),
        F.sum("a").alias("appointments"),
        F.sum(F.col("w") * F.col("done_x")).alias("done_w"),
        F.sum(F.col("w") * F.col("deals_x")).alias("deals_w"),
        F.sum(F.col("w") * F.col("rent_x")).alias("rent_w"),
        F.sum(F.col("w") * F.col("rent_n_x")).alias("rent_n_w"),
        F.sum(F.col("w") * F.col("days_x")).alias("days_w"),
        F.sum(F.col("w") * F.col("closed_x")).alias("closed_w"))


def office_performance(office: DataFrame, employee: DataFrame, property: DataFrame, client: DataFrame,
                       lease: DataFrame, appointment: DataFrame, deal: DataFrame, min_listings: int = 3) -> DataFrame:
    """Active offices through their active staff, weighted as the office/staff/fact join counts rows."""
    s = _office_scores(office, employee, property, client, lease, appointment, deal, active_leases_only=False)
    return (s.filter(F.col("listings") >= min_listings).select(
        "office_name", F.col("city").alias("office_location"),
        F.col("staff").alias("total_staff"),
        F.col("listings").cast("bigint").alias("properties_managed"),
        F.col("clients").cast("bigint").alias("clients_served"),
        rounded(weighted_mean(F.col("rent_w"), F.col("rent_n_w")), 0).alias("avg_rental_price"),
        F.col("appointments").cast("bigint").alias("appointments_handled"),
        F.col("done_w").try_cast("decimal(38,0)").alias("successful_transactions"),
        rounded(percent(F.col("done_w"), F.col("deals_w")), 2).alias("transaction_success_rate"))
        .orderBy(F.desc_nulls_first("transaction_success_rate"), F.desc_nulls_first("properties_managed")))


def management_scorecard(office: DataFrame, employee: DataFrame, property: DataFrame, client: DataFrame,
                         lease: DataFrame, appointment: DataFrame, deal: DataFrame, min_listings: int = 5) -> DataFrame:
    """Active offices with enough listings, scored on active leases, deals, closing time and listings per agent."""
    s = _office_scores(office, employee, property, client, lease, appointment, deal, active_leases_only=True)
    rate = percent(F.col("done_w"), F.col("listings"))
    rating = (F.when(rate >= 80, PERFORMANCE_RATINGS[0]).when(rate >= 60, PERFORMANCE_RATINGS[1])
              .otherwise(PERFORMANCE_RATINGS[2]))
    return (s.filter(F.col("listings") >= min_listings).select(
        "office_name", "city",
        F.col("staff").alias("total_agents"),
        F.col("listings").cast("bigint").alias("properties_managed"),
        F.col("leases").cast("bigint").alias("active_leases"),
        F.col("clients").cast("bigint").alias("clients_served"),
        rounded(weighted_mean(F.col("rent_w"), F.col("rent_n_w")), 0).alias("avg_rent_managed"),
        F.col("done_w").try_cast("decimal(38,0)").alias("successful_transactions"),
        F.col("appointments").cast("bigint").alias("appointments_handled"),
        rounded(ratio(F.col("days_w"), F.col("closed_w")), 0).alias("avg_days_to_complete"),
        F.try_divide(F.col("listings"), F.col("staff")).cast("bigint").cast("double").alias("properties_per_agent"),
        rounded(rate, 2).alias("success_rate"),
        rating.alias("performance_rating"))
        .orderBy(F.desc_nulls_first("success_rate"), F.desc_nulls_first("properties_per_agent")))

