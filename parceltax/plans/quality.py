"""Data-quality checks on the source tables and snapshot comparisons.

These find the rows that make the estimate surprising: repeated deliveries,
lots or parcels without a partner, condominiums mixing classes, and how
values moved between snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.functions.ids import as_text, borough_digit, tax_class
from parceltax.sources.tables import (
    BILLING_PERIOD,
    BILLING_YEAR,
    SCHEMAS,
    extract_assessments,
    read_table,
)


def repeated_rows(df: DataFrame, min_copies: int = 2) -> DataFrame:
    """Distinct rows (all columns, NULLs equal) occurring ``min_copies`` or
    more times, with ``Copies``.  Grouping treats NULLs as equal."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("Copies")).where(
        F.col("Copies") >= min_copies
    )


def duplicate_abatement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abatement rows delivered more than once."""
    return repeated_rows(read_table(spark, data_dir, "abatements"))


def duplicate_assessment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(parid, year, period) listed more than once, with its distinct versions.

    Distinct versions are counted as distinct whole rows in a first
    aggregation (partial, map-side), then rolled up per key, so no task holds
    a key's rows.
    """
    a = read_table(spark, data_dir, "assessments")
    versions = a.groupBy(*SCHEMAS["assessments"].fieldNames()).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_key = versions.groupBy("parid", "year", "period").agg(
        F.sum("_n").alias("Rows"),
        F.count(F.lit(1)).alias("DistinctVersions"),
        F.max("extracrdt").alias("LatestExtract"),
    )
    return per_key.where(F.col("Rows") >= 2)


def duplicate_lot_bbls(spark: SparkSession, data_dir: str) -> DataFrame:
    """BBLs with two or more lot rows, and their distinct owner texts."""
    lots = read_table(spark, data_dir, "lots")
    return lots.groupBy("bbl").agg(
        F.count(F.lit(1)).alias("LotRows"),
        F.count_distinct("ownername").alias("DistinctOwners"),
    ).where(F.col("LotRows") >= 2).select(
        as_text("bbl").alias("BoroughBlockLot"), "LotRows", "DistinctOwners"
    )


def orphan_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot BBLs with no parcel in the billing snapshot."""
    lots = read_table(spark, data_dir, "lots")
    snapshot = extract_assessments(read_table(spark, data_dir, "assessments"))
    counted = lots.groupBy("bbl").agg(F.count(F.lit(1)).alias("LotRows"))
    parcels = snapshot.select(F.col("parid").alias("bbl")).distinct()
    return counted.join(parcels, "bbl", "left_anti").select(
        as_text("bbl").alias("BoroughBlockLot"), "LotRows"
    )


def unmatched_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot parcels with no lot row."""
    lots = read_table(spark, data_dir, "lots").select(F.col("bbl").alias("parid")).distinct()
    snapshot = extract_assessments(read_table(spark, data_dir, "assessments"))
    per_parcel = snapshot.groupBy("parid").agg(
        F.count(F.lit(1)).alias("SnapshotRows"),
        F.sum("curmkttot").alias("MarketValue"),
        F.bool_or(F.col("condo_number").isNotNull()).alias("IsCondoMember"),
    )
    return per_parcel.join(lots, "parid", "left_anti").select(
        as_text("parid").alias("BoroughBlockLot"), "SnapshotRows", "MarketValue", "IsCondoMember"
    )


def mixed_class_condos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condominiums whose parcels carry two or more tax classes.

    Classes are first reduced to distinct (condo, class) pairs map-side, so
    the per-condo set is at most the handful of classes."""
    snapshot = extract_assessments(read_table(spark, data_dir, "assessments")).where(
        F.col("condo_number").isNotNull()
    ).withColumn("_class", tax_class())
    rows = snapshot.groupBy("condo_number").agg(F.count(F.lit(1)).alias("ParcelRows"))
    classes = snapshot.where(F.col("_class").isNotNull()).select("condo_number", "_class").distinct()
    per_condo = classes.groupBy("condo_number").agg(
        F.array_sort(F.collect_list("_class")).alias("_classes")
    ).where(F.size("_classes") >= 2)
    return per_condo.join(rows, "condo_number").select(
        as_text("condo_number").alias("CondoNumber"),
        F.array_join(F.transform("_classes", lambda c: c.cast("string")), "|").alias("Classes"),
        F.size("_classes").cast("bigint").alias("ClassCount"),
        "ParcelRows",
    )


def _chosen_rows(assessments: DataFrame, before: tuple[int, int],
                 after: tuple[int, int]) -> DataFrame:
    """Per parid present in both snapshots: the chosen row of each (latest
    extract, then greatest market, then taxable value, then class text)."""
    snaps = assessments.where(
        ((F.col("year") == before[0]) & (F.col("period") == before[1]))
        | ((F.col("year") == after[0]) & (F.col("period") == after[1]))
    )
    is_after = (F.col("year") == after[0]) & (F.col("period") == after[1])
    row = F.struct("extracrdt", "curmkttot", "curtxbtot", "curtaxclass")
    picked = snaps.groupBy("parid").agg(
        F.max(F.when(~is_after, row)).alias("b"),
        F.max(F.when(is_after, row)).alias("a"),
    )
    return picked.where(F.col("b").isNotNull() & F.col("a").isNotNull())


def value_changes(assessments: DataFrame, before: tuple[int, int] = (2025, 3),
                  after: tuple[int, int] = (2026, 3)) -> DataFrame:
    """Each parcel's market and taxable value in two snapshots."""
    chosen = _chosen_rows(assessments, before, after)
    mb, ma = F.col("b.curmkttot"), F.col("a.curmkttot")
    return chosen.select(
        "parid",
        mb.alias("MarketBefore"), ma.alias("MarketAfter"),
        F.col("b.curtxbtot").alias("TaxableBefore"), F.col("a.curtxbtot").alias("TaxableAfter"),
        (ma - mb).alias("MarketChange"),
        F.when(mb != 0, ma / mb).alias("MarketRatio"),
        tax_class(F.col("a.curtaxclass")).alias("_after_class"),
    )


def snapshot_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market and taxable value per parcel, final 2025 vs final 2026."""
    return value_changes(read_table(spark, data_dir, "assessments")).drop("_after_class")


def assessment_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year market value change by borough and tax class."""
    changes = value_changes(read_table(spark, data_dir, "assessments"))
    both = F.col("MarketBefore").isNotNull() & F.col("MarketAfter").isNotNull()
    out = changes.groupBy(
        borough_digit("parid").alias("Borough"), F.col("_after_class").alias("TaxClass")
    ).agg(
        F.count(F.lit(1)).alias("Parcels"),
        F.sum("MarketBefore").alias("MarketBefore"),
        F.sum("MarketAfter").alias("MarketAfter"),
        F.sum(F.when(both, F.col("MarketBefore"))).alias("_b"),
        F.sum(F.when(both, F.col("MarketAfter"))).alias("_a"),
    )
    return out.withColumn(
        "GrowthRatio", F.when(F.col("_b") != 0, F.col("_a") / F.col("_b"))
    ).drop("_a", "_b")


def abatement_program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied abatements per tax year, quarter and program."""
    ab = read_table(spark, data_dir, "abatements")
    return ab.groupBy("taxyr", "period", "abtcode").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_distinct("parid").alias("Parcels"),
        F.sum("appliedabt").alias("TotalApplied"),
    )


def billing_snapshot(spark: SparkSession, data_dir: str, year: int = BILLING_YEAR,
                     period: int = BILLING_PERIOD) -> DataFrame:
    """The snapshot the estimate bills from (all columns)."""
    return extract_assessments(read_table(spark, data_dir, "assessments"), year, period,
                               all_columns=True)


# ------------------------------------------------------------------ oracle SQL

DUPLICATE_ABATEMENT_ROWS_SQL = """
SELECT parid, taxyr, period, abtcode, appliedabt, count(*) AS Copies
FROM abatements GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_ASSESSMENT_ROWS_SQL = """
WITH v AS (SELECT parid, condo_number, curtaxclass, curmkttot, curtxbtot, curtxbextot,
             bldg_class, owner, year, period, extracrdt, count(*) AS n FROM assessments GROUP BY ALL)
SELECT parid, year, period, CAST(sum(n) AS BIGINT) AS Rows, count(*) AS DistinctVersions,
  max(extracrdt) AS LatestExtract
FROM v GROUP BY parid, year, period HAVING sum(n) >= 2
"""

DUPLICATE_LOT_BBLS_SQL = """
SELECT CAST(bbl AS VARCHAR) AS BoroughBlockLot, count(*) AS LotRows,
  count(DISTINCT ownername) AS DistinctOwners
FROM lots GROUP BY bbl HAVING count(*) >= 2
"""

ORPHAN_LOTS_SQL = """
SELECT CAST(bbl AS VARCHAR) AS BoroughBlockLot, count(*) AS LotRows FROM lots
WHERE bbl NOT IN (SELECT parid FROM assessments WHERE year = 2026 AND period = 3)
GROUP BY bbl
"""

UNMATCHED_PARCELS_SQL = """
SELECT CAST(parid AS VARCHAR) AS BoroughBlockLot, count(*) AS SnapshotRows,
  CAST(sum(curmkttot) AS BIGINT) AS MarketValue, bool_or(condo_number IS NOT NULL) AS IsCondoMember
FROM assessments
WHERE year = 2026 AND period = 3 AND parid NOT IN (SELECT bbl FROM lots)
GROUP BY parid
"""

MIXED_CLASS_CONDOS_SQL = """
WITH s AS (SELECT condo_number, CAST(left(curtaxclass, 1) AS BIGINT) AS c FROM assessments
           WHERE year = 2026 AND period = 3 AND condo_number IS NOT NULL)
SELECT CAST(condo_number AS VARCHAR) AS CondoNumber,
  string_agg(DISTINCT CAST(c AS VARCHAR), '|' ORDER BY CAST(c AS VARCHAR)) AS Classes,
  count(DISTINCT c) AS ClassCount, count(*) AS ParcelRows
FROM s GROUP BY condo_number HAVING count(DISTINCT c) >= 2
"""

_CHOSEN_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parid, year, period
    ORDER BY extracrdt DESC NULLS LAST, curmkttot DESC NULLS LAST, curtxbtot DESC NULLS LAST,
             curtaxclass DESC NULLS LAST) AS rn
  FROM assessments WHERE (year = 2025 AND period = 3) OR (year = 2026 AND period = 3)),
b AS (SELECT * FROM ranked WHERE rn = 1 AND year = 2025),
a AS (SELECT * FROM ranked WHERE rn = 1 AND year = 2026),
changes AS (
  SELECT b.parid, b.curmkttot AS MarketBefore, a.curmkttot AS MarketAfter,
    b.curtxbtot AS TaxableBefore, a.curtxbtot AS TaxableAfter,
    a.curmkttot - b.curmkttot AS MarketChange,
    CASE WHEN b.curmkttot <> 0 THEN a.curmkttot / b.curmkttot END AS MarketRatio,
    CAST(left(a.curtaxclass, 1) AS BIGINT) AS after_class
  FROM b JOIN a ON a.parid = b.parid)
"""

SNAPSHOT_VALUE_CHANGES_SQL = _CHOSEN_SQL + """
SELECT parid, MarketBefore, MarketAfter, TaxableBefore, TaxableAfter, MarketChange, MarketRatio
FROM changes
"""

ASSESSMENT_CHANGE_SUMMARY_SQL = _CHOSEN_SQL + """
SELECT CAST(left(CAST(parid AS VARCHAR), 1) AS INTEGER) AS Borough, after_class AS TaxClass,
  count(*) AS Parcels, CAST(sum(MarketBefore) AS BIGINT) AS MarketBefore,
  CAST(sum(MarketAfter) AS BIGINT) AS MarketAfter,
  CASE WHEN sum(MarketBefore) FILTER (WHERE MarketBefore IS NOT NULL AND MarketAfter IS NOT NULL) <> 0
    THEN sum(MarketAfter) FILTER (WHERE MarketBefore IS NOT NULL AND MarketAfter IS NOT NULL)
       / sum(MarketBefore) FILTER (WHERE MarketBefore IS NOT NULL AND MarketAfter IS NOT NULL) END
    AS GrowthRatio
FROM changes GROUP BY 1, 2
"""

ABATEMENT_PROGRAM_TOTALS_SQL = """
SELECT taxyr, period, abtcode, count(*) AS Rows, count(DISTINCT parid) AS Parcels,
  CAST(sum(appliedabt) AS DECIMAL(28,2)) AS TotalApplied
FROM abatements GROUP BY taxyr, period, abtcode
"""
