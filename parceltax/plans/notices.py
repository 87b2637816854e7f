"""Bringing stored bills up to date with the value notices sent during a tax year.

The bills of the tentative roll are stored once, by property, and not changed afterwards. The notices
touch few properties, so only these are estimated again; all others keep their stored row. As the
current table is always made from the stored tentative one, notices can be applied again at any time,
also after a run that stopped part way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.functions.ids import property_group_key
from parceltax.operators import billing
from parceltax.plans.estimate import BILL_COLUMNS_SQL, BILL_MEMBERS_SQL, member_rows
from parceltax.session import stable
from parceltax.sources.catalog import DEFAULT_TTL_DAYS, publish
from parceltax.sources.tables import BILLING_YEAR, read_table

TENTATIVE, CURRENT = "tentative_tax_bills", "estimated_tax_bills"

#: What makes a bill row another one.
COMPARED = ["ComponentPropertyBoroughBlockLots", "CurrentMarketTotalValue", "TaxBill", "EffectiveTaxRate"]


def property_bills(spark: SparkSession, data_dir: str, roll: DataFrame, year: int, period: int) -> DataFrame:
    """The mappable properties' bills under a roll, with their ``PropertyGroupKey``."""
    others = (read_table(spark, data_dir, name) for name in ("lots", "abatements", "districts"))
    members = member_rows(roll, *others, billing.tax_rates(spark), year, period)
    return billing.mappable(billing.roll_up(members)).select("PropertyGroupKey", *billing.BILL_COLUMNS)


def store_tentative_bills(spark: SparkSession, data_dir: str, year: int = BILLING_YEAR, period: int = 1,
                          namespace: str = "propertytax", ttl_days: int = DEFAULT_TTL_DAYS) -> None:
    """Store the bills of the tentative roll by property, and replace the current bills with them."""
    publish(property_bills(spark, data_dir, read_table(spark, data_dir, "assessments"), year, period), TENTATIVE, namespace, ttl_days)
    publish(spark.table(f"`{namespace}`.`{TENTATIVE}`").select(*billing.BILL_COLUMNS), CURRENT, namespace, ttl_days)


def apply_notices(spark: SparkSession, data_dir: str, year: int = BILLING_YEAR, period: int = 1, notices_period: int = 2,
                  namespace: str = "propertytax", ttl_days: int = DEFAULT_TTL_DAYS) -> DataFrame:
    """Replace the current bills with those after the notices; return the properties whose row changed.

    All rows of a parcel with a notice give way to its notice rows. A property is estimated again when
    one of its parcels, before or after, has a notice.
    """
    rolls = read_table(spark, data_dir, "assessments").where(F.col("year") == year).withColumn("PropertyGroupKey", property_group_key())
    tentative, notices = (rolls.where(F.col("period") == one) for one in (period, notices_period))
    noticed = notices.select("parid").distinct()
    touched = stable(tentative.join(noticed, "parid", "left_semi").select("PropertyGroupKey").union(notices.select("PropertyGroupKey")).distinct())
    updated = tentative.join(noticed, "parid", "left_anti").withColumn("period", F.lit(notices_period)).unionByName(notices)
    again = updated.join(touched, "PropertyGroupKey", "left_semi").drop("PropertyGroupKey")
    after = stable(property_bills(spark, data_dir, again, year, notices_period))
    stored = spark.table(f"`{namespace}`.`{TENTATIVE}`")
    current = stored.join(touched, "PropertyGroupKey", "left_anti").unionByName(after)
    publish(current.select(*billing.BILL_COLUMNS), CURRENT, namespace, ttl_days)

    old, new = (
        rows.select("PropertyGroupKey", F.struct(*COMPARED).alias(name))
        for rows, name in ((stored.join(touched, "PropertyGroupKey", "left_semi"), "old"), (after, "new"))
    )
    same = reduce(lambda a, b: a & b, (F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in COMPARED))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return old.join(new, "PropertyGroupKey", "full").withColumn("Change", change).where("Change is not null").select(
        "PropertyGroupKey", "Change", F.col("old.TaxBill").alias("BillBefore"), F.col("new.TaxBill").alias("BillAfter"),
        F.col("old.EffectiveTaxRate").alias("RateBefore"), F.col("new.EffectiveTaxRate").alias("RateAfter"))


def apply_value_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tentative roll's bills, bring them up to date with the notices, and list what changed."""
    store_tentative_bills(spark, data_dir)
    return apply_notices(spark, data_dir)


# ------------------------------------------------------------------ oracle SQL

_SNAPSHOT = "SELECT * FROM assessments WHERE year = 2026 AND period = 3"
_UPDATED = """SELECT * FROM assessments WHERE year = 2026 AND (period = 2 OR period = 1
  AND parid NOT IN (SELECT parid FROM assessments WHERE year = 2026 AND period = 2))"""
_BEFORE_MEMBERS = BILL_MEMBERS_SQL.replace(_SNAPSHOT, _SNAPSHOT.replace("period = 3", "period = 1"))
_AFTER_MEMBERS = BILL_MEMBERS_SQL.replace(_SNAPSHOT, _UPDATED)

UPDATED_BILLS_SQL = f"WITH {_AFTER_MEMBERS} SELECT {BILL_COLUMNS_SQL} FROM properties WHERE Longitude IS NOT NULL"

APPLY_VALUE_NOTICES_SQL = f"""
WITH old AS (WITH {_BEFORE_MEMBERS} SELECT * FROM properties WHERE Longitude IS NOT NULL),
new AS (WITH {_AFTER_MEMBERS} SELECT * FROM properties WHERE Longitude IS NOT NULL)
SELECT coalesce(old.PropertyGroupKey, new.PropertyGroupKey) AS PropertyGroupKey,
  CASE WHEN old.PropertyGroupKey IS NULL THEN 'added' WHEN new.PropertyGroupKey IS NULL THEN 'removed' ELSE 'changed' END AS Change,
  old.TaxBill AS BillBefore, new.TaxBill AS BillAfter, old.EffectiveTaxRate AS RateBefore, new.EffectiveTaxRate AS RateAfter
FROM old FULL JOIN new ON old.PropertyGroupKey = new.PropertyGroupKey
WHERE old.PropertyGroupKey IS NULL OR new.PropertyGroupKey IS NULL
  OR old.ComponentPropertyBoroughBlockLots <> new.ComponentPropertyBoroughBlockLots
  OR old.CurrentMarketTotalValue IS DISTINCT FROM new.CurrentMarketTotalValue
  OR old.TaxBill IS DISTINCT FROM new.TaxBill OR old.EffectiveTaxRate IS DISTINCT FROM new.EffectiveTaxRate
"""
