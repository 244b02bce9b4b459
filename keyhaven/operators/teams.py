"""What each manager's whole team produces.

Every employee names at most one manager, so the hierarchy is a forest whose roots may be circles.  Sums climb it
in steps of doubling length: after step k an employee holds the sums of everyone less than 2**k levels
below.  That takes as many steps as the depth has binary digits and one row per employee, where listing all pairs of
manager and member would take a row for every level above every employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("team_size", "closed_deals", "deal_value", "commission_earned")


def _own_production(employee: DataFrame, deal: DataFrame) -> DataFrame:
    """Each employee's own deals and commissions, as a team of one."""
    done = F.col("status") == "completed"
    listing = deal.select(
        F.col("listing_agent_id").alias("employee_id"), F.when(done, 1).otherwise(0).alias("closed"),
        F.when(done, F.col("transaction_amount")).alias("value"), F.col("commission.listing_agent_amount").alias("earned"))
    selling = deal.select(F.col("selling_agent_id").alias("employee_id"), F.lit(0).alias("closed"),
                          F.lit(None).cast("decimal(12,2)").alias("value"), F.col("commission.selling_agent_amount").alias("earned"))
    totals = listing.unionByName(selling).groupBy("employee_id").agg(
        F.sum("closed").alias("closed_deals"), F.sum("value").alias("deal_value"), F.sum("earned").alias("commission_earned"))
    money = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("deal_value", "commission_earned")]
    return employee.select("employee_id").join(totals, "employee_id", "left").select(
        "employee_id", F.lit(1).cast("bigint").alias("team_size"), F.coalesce("closed_deals", F.lit(0)).alias("closed_deals"), *money)


def circles(links: DataFrame) -> DataFrame:
    """The employees who are their own manager at some remove, each with the smallest id of the circle as ``circle_id``.

    ``links`` has ``employee_id`` and ``up``, the manager or NULL.  Following managers for longer and longer, only members
    of circles are still reached; when their number no longer falls, the others are gone.
    """
    ahead = links.withColumn("least", F.col("employee_id"))
    reached = None
    while True:
        there = ahead.select(F.col("employee_id").alias("up"), F.col("up").alias("next"), F.col("least").alias("least_there"))
        ahead = ahead.join(there, "up", "left").select(
            "employee_id", F.col("next").alias("up"), F.least("least", "least_there").alias("least"),
            (F.col("least_there") < F.col("least")).alias("fell")).checkpoint()
        now = ahead.filter(F.col("up").isNotNull()).agg(F.count_distinct("up"), F.count_if("fell")).first()
        if now[0] == 0 or (now[0] == reached and now[1] == 0):
            return ahead.join(ahead.select(F.col("up").alias("employee_id")).distinct(), "employee_id", "left_semi") \
                .select("employee_id", F.col("least").alias("circle_id"))
        reached = now[0]


def _climb(nodes: DataFrame) -> DataFrame:
    """Add to every row of a forest the sums of all rows below it."""
    while not nodes.filter(F.col("up").isNotNull()).isEmpty():
        below = nodes.filter(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")) \
            .agg(*[F.sum(c).alias(f"more_{c}") for c in SUMS])
        there = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"))
        nodes = nodes.join(there, "up", "left").join(below, "node", "left").select(
            "node", F.col("next").alias("up"),
            *[(F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))).cast(nodes.schema[c].dataType).alias(c) for c in SUMS]).checkpoint()
    return nodes


def team_production(employee: DataFrame, deal: DataFrame) -> DataFrame:
    """Size, closed deals and commissions of every manager's team at all depths, the manager included.

    Managers in a circle lead each other and so share one team.  A manager who is not an employee leads nobody.
    The session needs a checkpoint folder.
    """
    ids = employee.select(F.col("employee_id").alias("up"))
    links = employee.select("employee_id", F.col("manager_id").alias("up")).join(ids, "up", "left_semi") \
        .unionByName(employee.join(ids, F.col("manager_id") == F.col("up"), "left_anti")
                     .select("employee_id", F.lit(None).cast("bigint").alias("up"))).checkpoint()
    nodes = links.join(circles(links), "employee_id", "left").select(
        "employee_id", F.coalesce("circle_id", "employee_id").alias("node"),
        F.when(F.col("circle_id").isNull(), F.col("up")).alias("up")).checkpoint()
    # A circle is one node of the forest.
    above = nodes.select(F.col("employee_id").alias("up"), F.col("node").alias("up_node"))
    own = nodes.join(_own_production(employee, deal), "employee_id").join(above, "up", "left") \
        .groupBy("node").agg(F.max("up_node").alias("up"), *[F.sum(c).alias(c) for c in SUMS]).checkpoint()
    managers = links.select(F.col("up").alias("employee_id")).distinct()
    return nodes.select("employee_id", "node").join(managers, "employee_id", "left_semi") \
        .join(_climb(own), "node").select("employee_id", *SUMS)
