"""Who would pay more if every property moved towards one tax rate on its market value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.plans.estimate import BILL_MEMBERS_SQL, bills
from parceltax.session import stable

#: Steps that a range of rates is divided into, each one row for the driver.
STEPS = 1000


def uniform_rate(billed: DataFrame, change: float) -> float | None:
    """The lowest rate at which limited bills add up to the present ones. None without bills.

    ``billed`` has ``tax`` and ``value``, both above 0. As the rate rises, a property's new bill first
    stays at its lower limit, then follows its value, then stays at its upper limit. So between two
    rates where some property meets a limit, the total is a straight line. Each pass sums what changes
    at these rates over a few steps and looks closer at the step in which the total is reached.
    """
    tax = F.col("tax").cast("decimal(20,2)")
    low, high = (tax * F.lit(1 + sign * change).cast("decimal(7,4)") for sign in (-1, 1))
    value = F.col("value").cast("decimal(20,0)")
    limits = F.array(
        F.struct((low / F.col("value")).cast("double").alias("rate"), (-low).alias("fixed"), value.alias("moving")),
        F.struct((high / F.col("value")).cast("double").alias("rate"), high.alias("fixed"), (-value).alias("moving")),
    )
    turns = stable(billed.select(F.inline(limits)).groupBy("rate").agg(F.sum("fixed").alias("fixed"), F.sum("moving").alias("moving")))
    total, fixed = billed.agg(F.sum(tax), F.sum(low)).first()
    if total is None:
        return None
    moving, goal = 0, float(total) * (1 - 1e-13)
    first, last = turns.agg(F.min("rate"), F.max("rate")).first()
    while True:
        step = F.floor((F.col("rate") - first) / ((last - first) / STEPS or 1.0))
        steps = turns.where(F.col("rate").between(first, last)).groupBy(step.alias("step")).agg(
            F.min("rate").alias("first"), F.max("rate").alias("last"), F.sum("fixed").alias("fixed"), F.sum("moving").alias("moving"))
        for row in sorted(steps.collect()):
            if float(fixed) + row["first"] * float(moving) >= goal:
                return float(total - fixed) / float(moving)
            if float(fixed + row["fixed"]) + row["last"] * float(moving + row["moving"]) >= goal:
                break
            fixed, moving = fixed + row["fixed"], moving + row["moving"]
        if row["first"] == row["last"]:
            return row["first"]
        first, last = row["first"], row["last"]


def equal_rate_transition(spark: SparkSession, data_dir: str, change: float = 0.2) -> DataFrame:
    """Each bill under one rate for all properties, changed by at most ``change``, at equal revenue."""
    tax, value = F.col("TaxBill"), F.col("CurrentMarketTotalValue")
    billed = stable(bills(spark, data_dir).where((tax > 0) & (value > 0)).select("ComponentPropertyBoroughBlockLots", "TaxBill", value.alias("_value")))
    rate = F.lit(uniform_rate(billed.select(tax.alias("tax"), F.col("_value").alias("value")), change)).cast("double")
    bill = tax.cast("double")
    return billed.select(
        "ComponentPropertyBoroughBlockLots", bill.alias("TaxBill"), rate.alias("UniformRate"),
        F.least(F.greatest(rate * F.col("_value"), bill * (1 - change)), bill * (1 + change)).alias("NewTaxBill"),
    ).withColumn("ChangeRatio", F.col("NewTaxBill") / F.col("TaxBill"))


# ------------------------------------------------------------------ oracle SQL

EQUAL_RATE_TRANSITION_SQL = "WITH" + BILL_MEMBERS_SQL + """, billed AS (
  SELECT ComponentPropertyBoroughBlockLots, CAST(TaxBill AS DOUBLE) AS t, CAST(CurrentMarketTotalValue AS DOUBLE) AS v
  FROM properties WHERE Longitude IS NOT NULL AND TaxBill > 0 AND CurrentMarketTotalValue > 0),
turns AS (SELECT 0.8 * t / v AS rate FROM billed UNION SELECT 1.2 * t / v FROM billed),
sums AS (
  SELECT rate, sum(least(greatest(rate * v, 0.8 * t), 1.2 * t)) AS revenue, sum(t) AS total FROM turns, billed GROUP BY rate),
around AS (
  SELECT max(rate) FILTER (revenue < total * (1 - 1e-13)) AS r1, max(revenue) FILTER (revenue < total * (1 - 1e-13)) AS s1,
    min(rate) FILTER (revenue >= total * (1 - 1e-13)) AS r2, min(revenue) FILTER (revenue >= total * (1 - 1e-13)) AS s2,
    any_value(total) AS total FROM sums),
uniform AS (SELECT r1 + (r2 - r1) * (total - s1) / (s2 - s1) AS u FROM around)
SELECT ComponentPropertyBoroughBlockLots, t AS TaxBill, u AS UniformRate,
  least(greatest(u * v, 0.8 * t), 1.2 * t) AS NewTaxBill, least(greatest(u * v, 0.8 * t), 1.2 * t) / t AS ChangeRatio
FROM billed, uniform
"""
