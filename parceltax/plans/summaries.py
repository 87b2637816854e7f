"""Roll-ups of the estimated bills by district, class and owner, and the
review lists of unusual bills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parceltax.plans.estimate import BILL_MEMBERS_SQL, bills


def tax_summary(bills_df: DataFrame, *keys: str) -> DataFrame:
    """Per group: bill rows, market value, total bill and the aggregate rate
    (sum of bills / sum of market value over rows where both are known).
    Every sum is partial-aggregated before the shuffle."""
    both = F.col("TaxBill").isNotNull() & F.col("CurrentMarketTotalValue").isNotNull()
    out = bills_df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Properties"),
        F.sum("CurrentMarketTotalValue").alias("MarketValue"),
        cents_sum(F.col("TaxBill")).alias("TotalTaxBill"),
        cents_sum(F.when(both, F.col("TaxBill"))).alias("_bill"),
        F.sum(F.when(both, F.col("CurrentMarketTotalValue"))).alias("_market"),
    )
    return out.withColumn(
        "AggregateRate",
        F.when(F.col("_market") != 0, F.col("_bill") / F.col("_market")),
    ).drop("_bill", "_market")


def cents_sum(amount: Column) -> Column:
    """Sum of amounts in whole cents, exact and independent of row order."""
    return F.sum(amount.cast(T.DecimalType(38, 2))).cast("double")


def district_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills summarised per assembly district."""
    return tax_summary(bills(spark, data_dir), "AssemblyDistrict")


def council_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills summarised per council district."""
    return tax_summary(bills(spark, data_dir), "CouncilDistrict")


def community_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills summarised per community district."""
    return tax_summary(bills(spark, data_dir), "CommunityDistrict")


def class_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills summarised per tax class, condominiums apart."""
    return tax_summary(bills(spark, data_dir), "TaxClass", "IsCondoProperty")


def owner_portfolios(spark: SparkSession, data_dir: str, min_properties: int = 2) -> DataFrame:
    """Owners (exact name text) holding at least ``min_properties`` bills."""
    b = bills(spark, data_dir).where(F.col("OwnerName").isNotNull())
    return b.groupBy("OwnerName").agg(
        F.count(F.lit(1)).alias("Properties"),
        F.sum("CurrentMarketTotalValue").alias("MarketValue"),
        cents_sum(F.col("TaxBill")).alias("TotalTaxBill"),
    ).where(F.col("Properties") >= min_properties)


# Owner texts are compared ignoring letter case and accents.
OWNER_COLLATION = "UNICODE_CI_AI"


def owner_name_portfolios(spark: SparkSession, data_dir: str,
                          min_properties: int = 2) -> DataFrame:
    """Owners holding at least ``min_properties`` bills, with owner texts
    matched across case, accents and spacing (trimmed, inner runs of white
    space as one space, then compared under a case- and accent-insensitive
    collation).  ``OwnerName`` is the group's first spelling in binary order;
    ``Spellings`` counts its distinct exact texts."""
    b = bills(spark, data_dir).where(F.col("OwnerName").isNotNull())
    spaced = F.regexp_replace(F.regexp_replace("OwnerName", r"^\s+|\s+$", ""), r"\s+", " ")
    named = b.withColumn("_name", spaced)
    out = named.groupBy(F.collate(F.col("_name"), OWNER_COLLATION).alias("_match")).agg(
        F.min("_name").alias("OwnerName"),
        F.count_distinct("OwnerName").alias("Spellings"),
        F.count(F.lit(1)).alias("Properties"),
        F.sum("CurrentMarketTotalValue").alias("MarketValue"),
        cents_sum(F.col("TaxBill")).alias("TotalTaxBill"),
    )
    return out.where(F.col("Properties") >= min_properties).drop("_match")


def negative_bill_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills below zero: abatements exceed the tax."""
    return bills(spark, data_dir).where(F.col("TaxBill") < 0).select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot", "TaxBill",
        "SumOfAppliedAbatements", "CurrentTaxableValue", "CurrentExemptionValue",
    )


def unrated_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills with no bill or no effective rate, with the reason."""
    b = bills(spark, data_dir)
    return b.where(F.col("TaxBill").isNull() | F.col("EffectiveTaxRate").isNull()).select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot", "TaxBill", "EffectiveTaxRate",
        "CurrentMarketTotalValue",
        F.when(F.col("TaxBill").isNull(), F.lit("no bill")).otherwise(F.lit("no market value"))
        .alias("Reason"),
    )


# ------------------------------------------------------------------ oracle SQL

_BILLS = "WITH" + BILL_MEMBERS_SQL + ", bills AS (SELECT * FROM properties WHERE Longitude IS NOT NULL)\n"


def _summary_sql(*keys: str) -> str:
    k = ", ".join(keys)
    return _BILLS + f"""
SELECT {k}, count(*) AS Properties, CAST(sum(CurrentMarketTotalValue) AS BIGINT) AS MarketValue,
  sum(TaxBill) AS TotalTaxBill,
  CASE WHEN sum(CurrentMarketTotalValue) FILTER (WHERE TaxBill IS NOT NULL AND CurrentMarketTotalValue IS NOT NULL) <> 0
    THEN sum(TaxBill) FILTER (WHERE TaxBill IS NOT NULL AND CurrentMarketTotalValue IS NOT NULL)
       / sum(CurrentMarketTotalValue) FILTER (WHERE TaxBill IS NOT NULL AND CurrentMarketTotalValue IS NOT NULL)
  END AS AggregateRate
FROM bills GROUP BY {k}
"""


DISTRICT_TAX_SUMMARY_SQL = _summary_sql("AssemblyDistrict")
COUNCIL_TAX_SUMMARY_SQL = _summary_sql("CouncilDistrict")
COMMUNITY_TAX_SUMMARY_SQL = _summary_sql("CommunityDistrict")
CLASS_TAX_SUMMARY_SQL = _summary_sql("TaxClass", "IsCondoProperty")

OWNER_PORTFOLIOS_SQL = _BILLS + """
SELECT OwnerName, count(*) AS Properties, CAST(sum(CurrentMarketTotalValue) AS BIGINT) AS MarketValue,
  sum(TaxBill) AS TotalTaxBill
FROM bills WHERE OwnerName IS NOT NULL GROUP BY OwnerName HAVING count(*) >= 2
"""

NEGATIVE_BILL_PROPERTIES_SQL = _BILLS + """
SELECT ComponentPropertyBoroughBlockLots, BoroughBlockLot, TaxBill, SumOfAppliedAbatements,
  CurrentTaxableValue, CurrentExemptionValue
FROM bills WHERE TaxBill < 0
"""

UNRATED_PROPERTIES_SQL = _BILLS + """
SELECT ComponentPropertyBoroughBlockLots, BoroughBlockLot, TaxBill, EffectiveTaxRate,
  CurrentMarketTotalValue, CASE WHEN TaxBill IS NULL THEN 'no bill' ELSE 'no market value' END AS Reason
FROM bills WHERE TaxBill IS NULL OR EffectiveTaxRate IS NULL
"""

# strip_accents leaves letters without a decomposition, such as Ø, which
# the accent-insensitive collation reads as O; those are mapped first.
OWNER_NAME_PORTFOLIOS_SQL = _BILLS + r""",
named AS (
  SELECT *, regexp_replace(regexp_replace(OwnerName, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name
  FROM bills WHERE OwnerName IS NOT NULL)
SELECT min(name) AS OwnerName, count(DISTINCT OwnerName) AS Spellings, count(*) AS Properties,
  CAST(sum(CurrentMarketTotalValue) AS BIGINT) AS MarketValue,
  CAST(sum(CAST(TaxBill AS DECIMAL(38,2))) AS DOUBLE) AS TotalTaxBill
FROM named GROUP BY upper(strip_accents(translate(name, 'Øø', 'Oo'))) HAVING count(*) >= 2
"""
