"""Matching buyer leads with listings.

Comparing every lead with every listing in its budget would cost their product.  Instead, prices are cut
into blocks of 1, 4, 16, ... cents.  Each block of a city stores its number of listings and its newest ones, and a
budget is put together from the few blocks that fill it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyhaven.operators.propensity import OPEN_STATUSES

#: Any decimal(12,2) in cents, moved up by this much, is at least 0 and below 4 ** LEVELS.
SHIFT, LEVELS = 10 ** 12, 21
EVERYWHERE = ""


def _place(city: Column) -> Column:
    return F.coalesce(F.lower(F.trim(city)), F.lit(EVERYWHERE))


def _cents(price: Column) -> Column:
    return (price * 100).cast("bigint") + SHIFT


def _block(number: Column, level: int) -> Column:
    """One name for the block with this number among those of 4 ** level cents."""
    return number * (LEVELS + 1) + level


def _span(start: Column, end: Column) -> Column:
    """The numbers from ``start`` up to, not including, ``end``."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _filling_blocks(low: Column, end: Column) -> Column:
    """The largest blocks that fill the cents from ``low`` up to ``end`` without overlap: at most six of each size."""
    def inside(level: int) -> tuple[Column, Column]:
        size = 4 ** level
        return F.floor((low + (size - 1)) / size), F.floor(end / size)

    def of_size(level: int) -> Column:
        (first, last), (up_first, up_last) = inside(level), inside(level + 1)
        larger = up_first < up_last  # what larger blocks fill is left to them
        numbers = F.concat(_span(first, F.when(larger, up_first * 4).otherwise(last)),
                           _span(F.when(larger, up_last * 4).otherwise(last), last))
        return F.transform(numbers, lambda n: _block(n, level))

    return F.concat(*[of_size(level) for level in range(LEVELS + 1)])


def _price_blocks(listings: DataFrame, k: int) -> DataFrame:
    """Per place and price block: how many listings it holds, and its ``k`` newest."""
    cents = _cents(F.col("list_price"))
    blocks = F.array(*[_block(F.floor(cents / 4 ** n), n) for n in range(LEVELS + 1)])
    rows = (listings.filter(F.col("list_price").isNotNull())
            .select("property_id", (-F.unix_date("date_listed")).alias("age"), blocks.alias("blocks"),
                    F.explode(F.array_distinct(F.array(_place(F.col("city")), F.lit(EVERYWHERE)))).alias("place"))
            .select("property_id", "age", "place", F.explode("blocks").alias("block")))
    block = ("place", "block")
    newest = Window.partitionBy(*block).orderBy(F.col("age").asc_nulls_last(), "property_id")
    top = (rows.withColumn("n", F.row_number().over(newest)).filter(F.col("n") <= k)
           .groupBy(*block).agg(F.collect_list(F.struct(F.col("age").isNull().alias("undated"), "age", "property_id")).alias("newest")))
    return rows.groupBy(*block).agg(F.count(F.lit(1)).alias("listings")).join(top, list(block))


def listing_alerts(client_lead: DataFrame, property: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest active listings for every open buyer lead, and how many match in all.

    A listing matches in the preferred city (any, if the lead names none) and within the budget; a missing
    bound is open.  Leads that ask for the same are answered once.
    """
    asked = ["place", "low", "end"]
    leads = (client_lead.filter((F.col("interest_type") == "buying") & F.col("lead_status").isin(*OPEN_STATUSES))
             .select("lead_id", _place(F.col("preferred_location")).alias("place"),
                     F.coalesce(_cents(F.col("budget_min")), F.lit(0)).alias("low"),
                     F.coalesce(_cents(F.col("budget_max")) + 1, F.lit(4 ** LEVELS)).alias("end")))
    blocks = _price_blocks(property.filter(F.col("current_status") == "active"), k)
    answers = (leads.select(*asked).distinct()
               .select(*asked, F.explode(_filling_blocks(F.col("low"), F.col("end"))).alias("block"))
               .join(blocks, ["place", "block"]).groupBy(*asked)
               .agg(F.sum("listings").alias("matching_listings"),
                    F.slice(F.array_sort(F.flatten(F.collect_list("newest"))), 1, k).alias("newest")))
    return (leads.join(answers, asked).select("lead_id", "matching_listings", F.posexplode("newest").alias("position", "match"))
            .select("lead_id", (F.col("position") + 1).alias("match_rank"), F.col("match.property_id").alias("property_id"),
                    "matching_listings"))
