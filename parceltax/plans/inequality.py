"""How unequal effective tax rates are, and whether tax falls harder on low-value properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parceltax.functions.ids import as_text
from parceltax.plans.estimate import BILL_MEMBERS_SQL, bills
from parceltax.session import stable
from parceltax.sources.tables import read_table

#: Stands for the whole city among the council districts' numbers, as text.
CITY = "city"


def with_lower_total(rows: DataFrame, key: str, order: str, step: Column, amount: str) -> DataFrame:
    """Add ``_below``: the total ``amount`` of the key's rows with a smaller ``order``.

    ``step`` grows with ``order``. Totals run over the few steps first and then within each step, so no
    task has to sort all rows of a key.
    """
    cut = rows.withColumn("_step", step)
    before = Window.partitionBy(key).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "_step").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast("decimal(38,2)")
    steps = cut.groupBy(key, "_step").agg(F.sum(amount).alias("_total")).select(
        key, "_step", F.coalesce(F.sum("_total").over(before), nothing).alias("_before"))
    return cut.join(steps, [key, "_step"]).withColumn("_below", F.col("_before") + F.coalesce(F.sum(amount).over(within), nothing))


def inequality(billed: DataFrame) -> DataFrame:
    """The Gini index of the rates and the Suits index of the bills, for each ``area``.

    ``billed`` has ``area, rate, bill, value``. The Gini index is 0 when all rates are equal. The Suits
    index is 0 for a tax in proportion to value, and below 0 when low-value properties bear more.
    """
    rates = billed.groupBy("area", "rate").agg(F.count(F.lit(1)).cast("decimal(38,2)").alias("n"))
    ranked = with_lower_total(rates, "area", "rate", F.floor(F.col("rate") * 10_000), "n")
    n, below = F.col("n").cast("double"), F.col("_below").cast("double")
    gini = ranked.groupBy("area").agg(
        F.sum(n).alias("_n"), F.try_divide(F.sum(F.col("rate") * n * (2 * below + n)), F.sum(F.col("rate") * n)).alias("_mean"),
    ).select("area", F.col("_n").cast("long").alias("Properties"), F.round(F.col("_mean") / F.col("_n") - 1, 9).alias("RateGini"))
    values = billed.groupBy("area", "value").agg(
        F.sum(F.col("bill").cast("decimal(38,2)")).cast("decimal(38,2)").alias("tax"), F.count(F.lit(1)).alias("n"))
    paid = with_lower_total(values, "area", "value", F.floor(F.log("value") * 200), "tax")
    tax, market = F.col("tax").cast("double"), F.col("value").cast("double") * F.col("n")
    suits = paid.groupBy("area").agg(
        F.round(1 - F.try_divide(F.sum(market * (2 * F.col("_below").cast("double") + tax)), F.sum(market) * F.sum(tax)), 9).alias("SuitsIndex"))
    return gini.join(suits, "area")


def rate_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inequality of effective rates and progressivity of bills, citywide and per council district."""
    councils = read_table(spark, data_dir, "lots").groupBy(as_text("bbl").alias("BoroughBlockLot")).agg(F.max("council").alias("_council"))
    rate, bill, value = F.col("EffectiveTaxRate"), F.col("TaxBill"), F.col("CurrentMarketTotalValue")
    usable = bills(spark, data_dir).where(F.col("BoroughBlockLot").isNotNull() & (rate >= 0) & (bill >= 0) & (value > 0))
    areas = F.array_compact(F.array(F.lit(CITY), F.col("_council").cast("string")))
    billed = usable.join(councils, "BoroughBlockLot", "left").select(
        F.explode(areas).alias("area"), rate.alias("rate"), bill.alias("bill"), value.alias("value"))
    city = F.col("area") == CITY
    return inequality(stable(billed)).select(
        F.when(city, CITY).otherwise("district").alias("Scope"), F.when(~city, F.col("area")).cast("long").alias("CouncilDistrict"),
        "Properties", "RateGini", "SuitsIndex")


# ------------------------------------------------------------------ oracle SQL

RATE_INEQUALITY_SQL = "WITH" + BILL_MEMBERS_SQL + """, councils AS (
  SELECT CAST(bbl AS VARCHAR) AS BoroughBlockLot, max(council) AS council FROM lots GROUP BY 1),
usable AS (
  SELECT council, EffectiveTaxRate AS rate, CAST(TaxBill AS DOUBLE) AS bill, CAST(CurrentMarketTotalValue AS DOUBLE) AS v
  FROM properties LEFT JOIN councils USING (BoroughBlockLot)
  WHERE Longitude IS NOT NULL AND BoroughBlockLot IS NOT NULL AND EffectiveTaxRate >= 0 AND TaxBill >= 0 AND CurrentMarketTotalValue > 0),
areas AS (
  SELECT 'city' AS Scope, NULL AS d, rate, bill, v FROM usable
  UNION ALL SELECT 'district', council, rate, bill, v FROM usable WHERE council IS NOT NULL),
pairs AS (
  SELECT a.Scope, a.d, sum(abs(a.rate - b.rate)) AS apart FROM areas a JOIN areas b ON a.Scope = b.Scope AND a.d IS NOT DISTINCT FROM b.d
  GROUP BY 1, 2),
steps AS (SELECT Scope, d, v, sum(v) AS market, sum(bill) AS tax FROM areas GROUP BY ALL),
curve AS (
  SELECT *, sum(tax) OVER (PARTITION BY Scope, d ORDER BY v) AS upto, sum(tax) OVER (PARTITION BY Scope, d) AS taxes,
    sum(market) OVER (PARTITION BY Scope, d) AS markets FROM steps),
suits AS (SELECT Scope, d, 1 - sum(market / markets * (2 * upto - tax) / nullif(taxes, 0)) AS suits FROM curve GROUP BY 1, 2),
counts AS (SELECT Scope, d, count(*) AS n, avg(rate) AS mean FROM areas GROUP BY 1, 2)
SELECT c.Scope, CAST(c.d AS BIGINT) AS CouncilDistrict, n AS Properties,
  round(apart / nullif(2.0 * n * n * mean, 0), 9) AS RateGini, round(suits, 9) AS SuitsIndex
FROM counts c JOIN pairs p ON p.Scope = c.Scope AND p.d IS NOT DISTINCT FROM c.d
  JOIN suits s ON s.Scope = c.Scope AND s.d IS NOT DISTINCT FROM c.d
"""
