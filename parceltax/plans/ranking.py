"""Rate breakpoints per class, percentile positions, colour bands and
rankings over the estimated bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parceltax.functions import display
from parceltax.operators.quantiles import (
    ALL_PERCENTILES,
    approx_quantiles,
    rank_quantiles,
)
from parceltax.plans.estimate import BILL_MEMBERS_SQL, bills
from parceltax.session import stable

# Tax classes that have breakpoints.
RATED_CLASSES = [1, 2, 3, 4]


def _positive_rates(bills_df: DataFrame) -> DataFrame:
    rate = F.col("EffectiveTaxRate")
    return bills_df.where(
        F.col("TaxClass").isin(RATED_CLASSES) & rate.isNotNull() & ~F.isnan(rate) & (rate > 0)
    )


def class_breakpoints(bills_df: DataFrame, exact: bool = True) -> DataFrame:
    """``(TaxClass, RateCount, Breakpoints)``: 101 breakpoints, percentiles 0
    to 100, of the positive effective rates of each class 1-4."""
    rated = _positive_rates(bills_df)
    q = (rank_quantiles if exact else approx_quantiles)(
        rated, ["TaxClass"], "EffectiveTaxRate", ALL_PERCENTILES
    )
    return q.select(
        "TaxClass", F.col("_m").alias("RateCount"), F.col("_values").alias("Breakpoints")
    )


def with_percentile(bills_df: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Add ``Position`` (breakpoints strictly below the rate) and
    ``Percentile`` (Position / 101 * 100).  NULL for a NULL or NaN rate or a
    class without breakpoints.  The breakpoint table has at most one row per
    rated class, so it is broadcast."""
    bp = F.broadcast(breakpoints.select("TaxClass", F.col("Breakpoints").alias("_bp")))
    rate = F.col("EffectiveTaxRate")
    joined = bills_df.join(bp, "TaxClass", "left")
    known = rate.isNotNull() & ~F.isnan(rate) & F.col("_bp").isNotNull()
    position = F.when(known, F.size(F.filter("_bp", lambda b: b < rate))).cast("int")
    return joined.withColumn("Position", position).withColumn(
        "Percentile", F.col("Position") / F.lit(101.0) * F.lit(100.0)
    ).drop("_bp")


def with_comparison(ranked: DataFrame) -> DataFrame:
    """Turn ``Percentile`` into the comparison shown to users."""
    p = F.col("Percentile")
    lower = p < 50
    share = F.when(lower, F.round(F.lit(100.0) - p, 0)).otherwise(F.round(p, 0)).cast("int")
    return (
        ranked.withColumn("Comparator", F.when(p.isNotNull(), F.when(lower, "lower").otherwise("higher")))
        .withColumn("ComparatorPercentile", F.when(p.isNotNull(), share))
        .withColumn(
            "ComparisonColor",
            F.when(p.isNotNull(), F.when(lower, display.LOWER_COLOR).otherwise(display.HIGHER_COLOR)),
        )
        .withColumn(
            "ComparisonText",
            F.concat(F.col("Comparator"), F.lit(" than "),
                     F.col("ComparatorPercentile").cast("string"), F.lit("%")),
        )
    )


def with_rate_band(bills_df: DataFrame) -> DataFrame:
    """Add ``BandIndex`` and ``BandColor`` of the effective rate."""
    idx = display.rate_band_index(F.col("EffectiveTaxRate"))
    return bills_df.withColumn("BandIndex", idx).withColumn(
        "BandColor", display.rate_band_color(F.col("BandIndex"))
    )


# ------------------------------------------------------------------ jobs

def class_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 101 effective-rate breakpoints per tax class."""
    return class_breakpoints(bills(spark, data_dir), exact=True)


def class_rate_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate breakpoints per class (rank error at most 1/10,000 of the
    class size), with an exact count."""
    return class_breakpoints(bills(spark, data_dir), exact=False)


def district_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective-rate quartiles per assembly district and tax class."""
    b = bills(spark, data_dir)
    rated = b.where(
        F.col("AssemblyDistrict").isNotNull() & F.col("TaxClass").isNotNull()
        & (F.col("EffectiveTaxRate") > 0) & ~F.isnan("EffectiveTaxRate")
    )
    q = rank_quantiles(rated, ["AssemblyDistrict", "TaxClass"], "EffectiveTaxRate",
                       [0, 25, 50, 75, 100])
    return q.select(
        "AssemblyDistrict", "TaxClass", F.col("_m").alias("RateCount"),
        *[F.col("_values")[i].alias(f"P{p}") for i, p in enumerate([0, 25, 50, 75, 100])],
    )


def rate_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bill's position among its class's breakpoints, as a percentile."""
    b = stable(bills(spark, data_dir))
    ranked = with_percentile(b, class_breakpoints(b))
    return ranked.select(
        "ComponentPropertyBoroughBlockLots", "TaxClass", "EffectiveTaxRate", "Position",
        "Percentile",
    )


def rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bill's class comparison: lower or higher than a share of its class."""
    b = stable(bills(spark, data_dir))
    compared = with_comparison(with_percentile(b, class_breakpoints(b)))
    return compared.select(
        "ComponentPropertyBoroughBlockLots", "Comparator", "ComparatorPercentile",
        "ComparisonColor", "ComparisonText",
    )


def rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bill's colour band."""
    return with_rate_band(bills(spark, data_dir)).select(
        "ComponentPropertyBoroughBlockLots", "EffectiveTaxRate", "BandColor", "BandIndex"
    )


def rate_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills and market value per tax class and colour band."""
    banded = with_rate_band(bills(spark, data_dir))
    return banded.groupBy("TaxClass", "BandIndex").agg(
        F.first("BandColor").alias("BandColor"),
        F.count(F.lit(1)).alias("Properties"),
        F.sum("CurrentMarketTotalValue").alias("MarketValue"),
    )


def top_rate_properties(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest effective rates of each tax class.

    The ``row_number() <= k`` filter lets Spark keep only the top ``k`` per
    class in every task before the shuffle, so a large class never gathers
    its rows in one place.
    """
    rate = F.col("EffectiveTaxRate")
    b = bills(spark, data_dir).where(F.col("TaxClass").isNotNull() & rate.isNotNull() & ~F.isnan(rate))
    order = Window.partitionBy("TaxClass").orderBy(
        rate.desc(), F.col("ComponentPropertyBoroughBlockLots").asc()
    )
    return b.withColumn("Rank", F.row_number().over(order).cast("int")).where(
        F.col("Rank") <= k
    ).select("TaxClass", "Rank", "ComponentPropertyBoroughBlockLots", "BoroughBlockLot",
             "EffectiveTaxRate")


def value_decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective rate by market-value decile within each tax class.

    Decile boundaries are the exact market values at percentiles 10, 20, ...,
    90 of the class's properties (rank ``max(1, ceil(p * m / 100))``); a
    property falls in decile 1 + the number of boundaries strictly below its
    value.  Each decile reports its properties, value range, total bill and
    aggregate rate (total bill / total value), which shows whether lower-value
    properties carry higher rates.  Only bills with a class, a positive market
    value and a bill take part.
    """
    b = stable(bills(spark, data_dir).where(
        F.col("TaxClass").isNotNull() & (F.col("CurrentMarketTotalValue") > 0)
        & F.col("TaxBill").isNotNull()
    ).select("TaxClass", "CurrentMarketTotalValue", "TaxBill"))
    bounds = rank_quantiles(b, ["TaxClass"], "CurrentMarketTotalValue",
                            list(range(10, 100, 10)), bucket_width=1000.0)
    market = F.col("CurrentMarketTotalValue")
    # one row per class with nine numbers: small and bounded, so broadcast
    placed = b.join(F.broadcast(bounds.select("TaxClass", F.col("_values").alias("_b"))),
                    "TaxClass")
    placed = placed.withColumn(
        "Decile", (F.size(F.filter("_b", lambda x: x < market)) + 1).cast("int")
    )
    out = placed.groupBy("TaxClass", "Decile").agg(
        F.count(F.lit(1)).alias("Properties"),
        F.min(market).alias("MinMarketValue"),
        F.max(market).alias("MaxMarketValue"),
        F.sum(market).alias("MarketValue"),
        F.sum(F.col("TaxBill").cast("decimal(38,2)")).alias("_bill"),
    )
    return out.select(
        "TaxClass", "Decile", "Properties", "MinMarketValue", "MaxMarketValue", "MarketValue",
        F.col("_bill").cast("double").alias("TotalTaxBill"),
        (F.col("_bill").cast("double") / F.col("MarketValue")).alias("AggregateRate"),
    )


# ------------------------------------------------------------------ oracle SQL

_BILLS = "WITH" + BILL_MEMBERS_SQL + ", bills AS (SELECT * FROM properties WHERE Longitude IS NOT NULL)\n"

CLASS_BREAKPOINTS_CTE_SQL = """
rated AS (
  SELECT TaxClass, EffectiveTaxRate AS r FROM bills
  WHERE TaxClass IN (1, 2, 3, 4) AND EffectiveTaxRate > 0),
ranked AS (
  SELECT TaxClass, r, row_number() OVER (PARTITION BY TaxClass ORDER BY r) AS rn,
         count(*) OVER (PARTITION BY TaxClass) AS m FROM rated),
targets AS (
  SELECT DISTINCT TaxClass, m, i, greatest(1, (i * m + 99) // 100) AS rk
  FROM ranked, range(0, 101) t(i)),
breakpoints AS (
  SELECT t.TaxClass, t.m AS RateCount, list(r.r ORDER BY t.i) AS Breakpoints
  FROM targets t JOIN ranked r ON r.TaxClass = t.TaxClass AND r.rn = t.rk
  GROUP BY t.TaxClass, t.m)
"""

CLASS_RATE_QUANTILES_SQL = (
    _BILLS + "," + CLASS_BREAKPOINTS_CTE_SQL + "SELECT TaxClass, RateCount, Breakpoints FROM breakpoints"
)

DISTRICT_RATE_QUANTILES_SQL = _BILLS + """,
rated AS (
  SELECT AssemblyDistrict, TaxClass, EffectiveTaxRate AS r FROM bills
  WHERE AssemblyDistrict IS NOT NULL AND TaxClass IS NOT NULL AND EffectiveTaxRate > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY AssemblyDistrict, TaxClass ORDER BY r) AS rn,
         count(*) OVER (PARTITION BY AssemblyDistrict, TaxClass) AS m FROM rated)
SELECT AssemblyDistrict, TaxClass, any_value(m) AS RateCount,
  max(r) FILTER (WHERE rn = greatest(1, (0 * m + 99) // 100)) AS P0,
  max(r) FILTER (WHERE rn = greatest(1, (25 * m + 99) // 100)) AS P25,
  max(r) FILTER (WHERE rn = greatest(1, (50 * m + 99) // 100)) AS P50,
  max(r) FILTER (WHERE rn = greatest(1, (75 * m + 99) // 100)) AS P75,
  max(r) FILTER (WHERE rn = greatest(1, (100 * m + 99) // 100)) AS P100
FROM ranked GROUP BY AssemblyDistrict, TaxClass
"""

RATE_PERCENTILE_SQL = _BILLS + "," + CLASS_BREAKPOINTS_CTE_SQL + """,
positions AS (
  SELECT b.ComponentPropertyBoroughBlockLots, b.TaxClass, b.EffectiveTaxRate,
    CASE WHEN b.EffectiveTaxRate IS NOT NULL AND q.Breakpoints IS NOT NULL THEN
      CAST(len(list_filter(q.Breakpoints, lambda x: x < b.EffectiveTaxRate)) AS INTEGER) END AS Position
  FROM bills b LEFT JOIN breakpoints q ON q.TaxClass = b.TaxClass)
SELECT *, Position / 101.0 * 100.0 AS Percentile FROM positions
"""

RATE_COMPARISON_SQL = """
WITH p AS (""" + RATE_PERCENTILE_SQL + """),
c AS (
  SELECT ComponentPropertyBoroughBlockLots, Percentile,
    CASE WHEN Percentile < 50 THEN 'lower' WHEN Percentile IS NOT NULL THEN 'higher' END AS Comparator,
    CAST(CASE WHEN Percentile < 50 THEN round(CAST(100 - Percentile AS DECIMAL(20,10)), 0)
              ELSE round(CAST(Percentile AS DECIMAL(20,10)), 0) END AS INTEGER) AS ComparatorPercentile
  FROM p)
SELECT ComponentPropertyBoroughBlockLots, Comparator, ComparatorPercentile,
  CASE WHEN Comparator = 'lower' THEN '#137900' WHEN Comparator = 'higher' THEN '#F12F4D' END
    AS ComparisonColor,
  Comparator || ' than ' || CAST(ComparatorPercentile AS VARCHAR) || '%' AS ComparisonText
FROM c
"""

BAND_INDEX_SQL = """CASE WHEN EffectiveTaxRate IS NULL OR isnan(EffectiveTaxRate) OR EffectiveTaxRate > 1 THEN 1
    WHEN EffectiveTaxRate <= 0 THEN 1 WHEN EffectiveTaxRate <= 0.003 THEN 2
    WHEN EffectiveTaxRate <= 0.007 THEN 3 WHEN EffectiveTaxRate <= 0.010 THEN 4
    WHEN EffectiveTaxRate <= 0.015 THEN 5 WHEN EffectiveTaxRate <= 0.025 THEN 6
    WHEN EffectiveTaxRate <= 0.035 THEN 7 WHEN EffectiveTaxRate <= 0.045 THEN 8 ELSE 9 END"""

BAND_COLORS_SQL = """['#000000', '#137900', '#449500', '#83B000', '#CAC600', '#E3A100', '#E86610',
  '#ED3020', '#F12F4D']"""

RATE_BANDS_SQL = _BILLS + f""", banded AS (
  SELECT ComponentPropertyBoroughBlockLots, EffectiveTaxRate, TaxClass, CurrentMarketTotalValue,
    CAST({BAND_INDEX_SQL} AS INTEGER) AS BandIndex FROM bills)
SELECT ComponentPropertyBoroughBlockLots, EffectiveTaxRate, {BAND_COLORS_SQL}[BandIndex] AS BandColor,
  BandIndex FROM banded
"""

RATE_BAND_DISTRIBUTION_SQL = _BILLS + f""", banded AS (
  SELECT TaxClass, CurrentMarketTotalValue, CAST({BAND_INDEX_SQL} AS INTEGER) AS BandIndex FROM bills)
SELECT TaxClass, BandIndex, any_value({BAND_COLORS_SQL}[BandIndex]) AS BandColor,
  count(*) AS Properties, CAST(sum(CurrentMarketTotalValue) AS BIGINT) AS MarketValue
FROM banded GROUP BY TaxClass, BandIndex
"""

TOP_RATE_PROPERTIES_SQL = _BILLS + """, ranked AS (
  SELECT TaxClass, CAST(row_number() OVER (PARTITION BY TaxClass
      ORDER BY EffectiveTaxRate DESC, ComponentPropertyBoroughBlockLots) AS INTEGER) AS Rank,
    ComponentPropertyBoroughBlockLots, BoroughBlockLot, EffectiveTaxRate
  FROM bills WHERE TaxClass IS NOT NULL AND EffectiveTaxRate IS NOT NULL)
SELECT * FROM ranked WHERE Rank <= 10
"""

VALUE_DECILE_RATES_SQL = _BILLS + """,
valued AS (
  SELECT TaxClass, CurrentMarketTotalValue AS v, TaxBill FROM bills
  WHERE TaxClass IS NOT NULL AND CurrentMarketTotalValue > 0 AND TaxBill IS NOT NULL),
ranked AS (
  SELECT TaxClass, v, row_number() OVER (PARTITION BY TaxClass ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY TaxClass) AS m FROM valued),
bounds AS (
  SELECT r.TaxClass, list(r.v ORDER BY p.p) AS b
  FROM ranked r JOIN (SELECT DISTINCT TaxClass, m FROM ranked) c USING (TaxClass)
  JOIN range(10, 100, 10) p(p) ON r.rn = greatest(1, (p.p * c.m + 99) // 100)
  GROUP BY r.TaxClass),
placed AS (
  SELECT v.*, CAST(len(list_filter(b.b, lambda x: x < v.v)) + 1 AS INTEGER) AS Decile
  FROM valued v JOIN bounds b USING (TaxClass))
SELECT TaxClass, Decile, count(*) AS Properties, min(v) AS MinMarketValue, max(v) AS MaxMarketValue,
  CAST(sum(v) AS BIGINT) AS MarketValue, CAST(sum(CAST(TaxBill AS DECIMAL(38,2))) AS DOUBLE) AS TotalTaxBill,
  CAST(sum(CAST(TaxBill AS DECIMAL(38,2))) AS DOUBLE) / sum(v) AS AggregateRate
FROM placed GROUP BY TaxClass, Decile
"""
