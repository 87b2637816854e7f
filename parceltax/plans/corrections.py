"""Bills with every parcel and abatement counted once, against the bills as delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.operators import billing
from parceltax.plans.estimate import BILL_MEMBERS_SQL, member_rows
from parceltax.sources.catalog import publish
from parceltax.sources.tables import extract_assessments, read_table

#: How a parcel's row is chosen: the greatest of these in turn, NULLs lowest.
REVISION_ORDER = [
    "extracrdt", "curmkttot", "parid", "condo_number", "curtaxclass", "curtxbtot", "curtxbextot",
    "bldg_class", "owner", "year", "period",
]


def latest_revisions(snapshot: DataFrame) -> DataFrame:
    """One row per parcel of a snapshot with all columns: its latest revision."""
    latest = F.max(F.struct(*REVISION_ORDER)).alias("_latest")
    return snapshot.groupBy("parid").agg(latest).select("_latest.*")


def surplus_rows(df: DataFrame, source: str, key: str, order: list[str], reason: str) -> DataFrame:
    """What ``df`` holds beyond one row per ``key``, the greatest by ``order`` (all its columns).

    Equal rows are one row here, with their number in ``surplus_copies``: ``source, reason, id,
    surplus_copies, content`` (the row as JSON).
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    kept = counted.groupBy(key).agg(F.max(F.struct(*order)).alias("_kept"))
    is_kept = F.struct(*order).eqNullSafe(F.col("_kept"))
    surplus = F.col("_copies") - is_kept.cast("long")
    return counted.join(kept, key).where(surplus > 0).select(
        F.lit(source).alias("source"),
        F.when(is_kept, "repeats the kept row").otherwise(reason).alias("reason"),
        F.col(key).alias("id"),
        surplus.alias("surplus_copies"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("content"),
    )


def repeated_rows(df: DataFrame, source: str, key: str) -> DataFrame:
    """Further copies of rows equal in all columns, in the form of :func:`surplus_rows`."""
    return df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("surplus_copies")).where("surplus_copies > 0").select(
        F.lit(source).alias("source"), F.lit("repeats the kept row").alias("reason"), F.col(key).alias("id"),
        "surplus_copies", F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("content"),
    )


def _summed(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("PropertyGroupKey").agg(billing.rounded_bill(F.sum(billing.bill_term())).alias(name))


def bill_corrections(spark: SparkSession, data_dir: str, namespace: str = "propertytax",
                     quarantine: str = "quarantined_rows") -> DataFrame:
    """Properties whose delivered bill differs from the bill with each source row counted once.

    The surplus snapshot, abatement and lot rows are stored as ``namespace.quarantine`` with their
    source and reason; the source tables stay as they are.
    """
    assessments, lots, abatements, districts = (
        read_table(spark, data_dir, name) for name in ("assessments", "lots", "abatements", "districts"))
    rates = billing.tax_rates(spark)
    snapshot = extract_assessments(assessments, all_columns=True)
    counted = billing.for_period(abatements)
    publish(
        reduce(DataFrame.unionByName, [
            surplus_rows(snapshot, "assessments", "parid", REVISION_ORDER, "another revision is kept"),
            repeated_rows(counted, "abatements", "parid"),
            surplus_rows(lots, "lots", "bbl", lots.columns, "another row of the lot is kept"),
        ]),
        quarantine, namespace,
    )
    delivered = _summed(member_rows(assessments, lots, abatements, districts, rates), "DeliveredBill")
    once = member_rows(latest_revisions(snapshot), None, counted.distinct(), None, rates)
    both = delivered.join(_summed(once, "CorrectedBill"), "PropertyGroupKey", "full")
    cents = [F.col(name).cast("decimal(30,2)") for name in ("DeliveredBill", "CorrectedBill")]
    return both.where(~F.col("DeliveredBill").eqNullSafe(F.col("CorrectedBill"))).select(
        "PropertyGroupKey", "DeliveredBill", "CorrectedBill", (cents[0] - cents[1]).cast("double").alias("Overcharge"))


# ------------------------------------------------------------------ oracle SQL

BILL_CORRECTIONS_SQL = "WITH" + BILL_MEMBERS_SQL + """,
latest AS (
  SELECT * FROM snapshot QUALIFY row_number() OVER (PARTITION BY parid ORDER BY
    extracrdt DESC NULLS LAST, curmkttot DESC NULLS LAST, condo_number DESC NULLS LAST,
    curtaxclass DESC NULLS LAST, curtxbtot DESC NULLS LAST, curtxbextot DESC NULLS LAST,
    bldg_class DESC NULLS LAST, owner DESC NULLS LAST) = 1),
abated_once AS (
  SELECT parid, sum(appliedabt) AS abated
  FROM (SELECT DISTINCT * FROM abatements WHERE taxyr = 2025 AND period = '2Q') GROUP BY parid),
corrected AS (
  SELECT CAST(coalesce(a.condo_number, a.parid) AS VARCHAR) AS PropertyGroupKey,
    CAST(round(sum((CAST(curtxbtot AS DECIMAL(20,0)) - CAST(curtxbextot AS DECIMAL(20,0))) * r.TaxRate
      - coalesce(CAST(t.abated AS DECIMAL(28,2)), 0)), 2) AS DOUBLE) AS CorrectedBill
  FROM latest a LEFT JOIN abated_once t USING (parid)
  LEFT JOIN rates r ON r.TaxClass = CAST(left(a.curtaxclass, 1) AS BIGINT) GROUP BY 1)
SELECT PropertyGroupKey, p.TaxBill AS DeliveredBill, c.CorrectedBill,
  round(p.TaxBill - c.CorrectedBill, 2) AS Overcharge
FROM properties p FULL JOIN corrected c USING (PropertyGroupKey)
WHERE p.TaxBill IS DISTINCT FROM c.CorrectedBill
"""
