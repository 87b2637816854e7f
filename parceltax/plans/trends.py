"""How the tax burden moves: exemptions by class and borough, and each
property's bill and rate under two final rolls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parceltax.functions.ids import borough_digit, tax_class
from parceltax.operators import billing
from parceltax.plans.estimate import BILL_MEMBERS_SQL, bills, member_rows, placed_lots
from parceltax.plans.ranking import CLASS_BREAKPOINTS_CTE_SQL, class_breakpoints
from parceltax.session import stable
from parceltax.sources.tables import extract_assessments, read_table


def exemption_share_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and tax class of the final 2026 roll: parcel rows, taxable
    and exempt value, the share of taxable value exempted (over rows with
    both values), and the rows fully exempt (exempt equal to taxable)."""
    snapshot = extract_assessments(read_table(spark, data_dir, "assessments"))
    both = F.col("curtxbtot").isNotNull() & F.col("curtxbextot").isNotNull()
    out = snapshot.groupBy(
        borough_digit("parid").alias("Borough"), tax_class().alias("TaxClass")
    ).agg(
        F.count(F.lit(1)).alias("Parcels"),
        F.sum("curtxbtot").alias("TaxableValue"),
        F.sum("curtxbextot").alias("ExemptValue"),
        F.sum(F.when(both, F.col("curtxbtot"))).alias("_t"),
        F.sum(F.when(both, F.col("curtxbextot"))).alias("_e"),
        F.count(F.when(both & (F.col("curtxbextot") == F.col("curtxbtot")), 1))
        .alias("FullyExempt"),
    )
    return out.select(
        "Borough", "TaxClass", "Parcels", "TaxableValue", "ExemptValue",
        F.when(F.col("_t") != 0, F.col("_e") / F.col("_t")).alias("ExemptShare"),
        "FullyExempt",
    )


def rate_change_between_snapshots(spark: SparkSession, data_dir: str,
                                  before: tuple[int, int, int] = (2025, 3, 2024),
                                  after: tuple[int, int, int] = (2026, 3, 2025)) -> DataFrame:
    """Each property's bill and effective rate under two final rolls (year,
    period, abatement tax year), at the current class rates, for properties
    present in both.

    Lots are placed in districts once and reused for both rolls.  Both
    roll-ups come out hash-partitioned on the property key, so joining them
    adds no shuffle.
    """
    a, lo, ab, d = (read_table(spark, data_dir, n)
                    for n in ("assessments", "lots", "abatements", "districts"))
    placed = stable(placed_lots(lo, d))
    rates = billing.tax_rates(spark)

    def rolled(year: int, period: int, tax_year: int, tag: str) -> DataFrame:
        members = member_rows(a, None, ab, None, rates, year, period, tax_year, placed=placed)
        return billing.roll_up(members).select(
            "PropertyGroupKey",
            F.col("TaxBill").alias(f"TaxBill{tag}"),
            F.col("EffectiveTaxRate").alias(f"EffectiveTaxRate{tag}"),
        )

    joined = rolled(*before, "Before").join(rolled(*after, "After"), "PropertyGroupKey")
    return joined.withColumn(
        "RateChange", F.col("EffectiveTaxRateAfter") - F.col("EffectiveTaxRateBefore")
    )


def district_burden_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assembly district's aggregate effective rate per tax class next
    to the citywide aggregate rate of that class (bills over market value,
    over bills with both known), with their difference and ratio.

    The per-district totals are aggregated first; the citywide totals are a
    window over that small table, so the bills are shuffled once.
    """
    b = bills(spark, data_dir).where(
        F.col("TaxClass").isNotNull() & F.col("TaxBill").isNotNull()
        & F.col("CurrentMarketTotalValue").isNotNull()
    )
    per_district = b.groupBy("AssemblyDistrict", "TaxClass").agg(
        F.count(F.lit(1)).alias("Properties"),
        F.sum(F.col("TaxBill").cast("decimal(38,2)")).alias("_bill"),
        F.sum("CurrentMarketTotalValue").alias("_market"),
    )
    of_class = Window.partitionBy("TaxClass")
    joined = per_district.withColumn("_city_bill", F.sum("_bill").over(of_class)).withColumn(
        "_city_market", F.sum("_market").over(of_class)
    ).where(F.col("AssemblyDistrict").isNotNull())
    district_rate = F.when(F.col("_market") != 0, F.col("_bill").cast("double") / F.col("_market"))
    city_rate = F.when(
        F.col("_city_market") != 0, F.col("_city_bill").cast("double") / F.col("_city_market")
    )
    out = joined.select(
        "AssemblyDistrict", "TaxClass", "Properties",
        district_rate.alias("DistrictRate"), city_rate.alias("CitywideRate"),
    )
    return out.withColumn("RateGap", F.col("DistrictRate") - F.col("CitywideRate")).withColumn(
        "RateRatio", F.when(F.col("CitywideRate") != 0, F.col("DistrictRate") / F.col("CitywideRate"))
    )


def condo_unit_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per condominium of the final 2026 roll: how far its units' own
    effective rates spread.  A unit's rate is its own bill term ((taxable -
    exempt) x its class rate - its abatement total for the billing quarter)
    over its market value; units with no market value, rate or term are left
    out.  Each unit is billed at its own class rate, so mixed classes spread."""
    a, ab = (read_table(spark, data_dir, n) for n in ("assessments", "abatements"))
    parcels = billing.normalize_assessments(extract_assessments(a))
    parcels = billing.attach_abatements(parcels, billing.abatement_totals(ab))
    parcels = billing.attach_rates(parcels, billing.tax_rates(spark))
    units = parcels.where(
        F.col("IsCondoUnit") & (F.col("CurrentMarketTotalValue") != 0)
    ).withColumn("_term", billing.bill_term())
    units = units.where(F.col("_term").isNotNull()).withColumn(
        "_rate", billing.effective_rate(F.col("_term"), F.col("CurrentMarketTotalValue"))
    )
    out = units.groupBy("CondoNumber").agg(
        F.count(F.lit(1)).alias("Units"),
        F.min("_rate").alias("MinUnitRate"),
        F.max("_rate").alias("MaxUnitRate"),
    )
    return out.withColumn("RateSpread", F.col("MaxUnitRate") - F.col("MinUnitRate"))


def class_rate_history(spark: SparkSession, data_dir: str,
                       rolls: tuple[tuple[int, int, int], ...] = ((2025, 3, 2024), (2026, 3, 2025)),
                       ) -> DataFrame:
    """The 101 effective-rate breakpoints of each tax class under several
    final rolls (year, period, abatement tax year), one row per roll and
    class, to follow how each class's rate distribution moves.  Lots are
    placed in districts once for all rolls."""
    a, lo, ab, d = (read_table(spark, data_dir, n)
                    for n in ("assessments", "lots", "abatements", "districts"))
    placed = stable(placed_lots(lo, d))
    rates = billing.tax_rates(spark)
    parts = []
    for year, period, tax_year in rolls:
        members = member_rows(a, None, ab, None, rates, year, period, tax_year, placed=placed)
        rolled = billing.mappable(billing.roll_up(members))
        parts.append(class_breakpoints(rolled).select(
            F.lit(year).cast("int").alias("Year"), F.lit(period).cast("int").alias("Period"),
            "TaxClass", "RateCount", "Breakpoints",
        ))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ oracle SQL

EXEMPTION_SHARE_BY_CLASS_SQL = """
SELECT CAST(left(CAST(parid AS VARCHAR), 1) AS INTEGER) AS Borough,
  CAST(left(curtaxclass, 1) AS BIGINT) AS TaxClass, count(*) AS Parcels,
  CAST(sum(curtxbtot) AS BIGINT) AS TaxableValue, CAST(sum(curtxbextot) AS BIGINT) AS ExemptValue,
  CASE WHEN sum(curtxbtot) FILTER (WHERE curtxbtot IS NOT NULL AND curtxbextot IS NOT NULL) <> 0
    THEN sum(curtxbextot) FILTER (WHERE curtxbtot IS NOT NULL AND curtxbextot IS NOT NULL)
       / sum(curtxbtot) FILTER (WHERE curtxbtot IS NOT NULL AND curtxbextot IS NOT NULL) END
    AS ExemptShare,
  count(*) FILTER (WHERE curtxbextot = curtxbtot) AS FullyExempt
FROM assessments WHERE year = 2026 AND period = 3
GROUP BY 1, 2
"""


def _roll_sql(year: int, period: int, tax_year: int) -> str:
    return (
        "WITH" + BILL_MEMBERS_SQL
        .replace("year = 2026 AND period = 3", f"year = {year} AND period = {period}")
        .replace("taxyr = 2025", f"taxyr = {tax_year}")
        + "SELECT PropertyGroupKey, TaxBill, EffectiveTaxRate FROM properties"
    )


RATE_CHANGE_BETWEEN_SNAPSHOTS_SQL = (
    "WITH b AS (" + _roll_sql(2025, 3, 2024) + "), a AS (" + _roll_sql(2026, 3, 2025) + ")\n"
    "SELECT b.PropertyGroupKey, b.TaxBill AS TaxBillBefore, "
    "b.EffectiveTaxRate AS EffectiveTaxRateBefore, a.TaxBill AS TaxBillAfter, "
    "a.EffectiveTaxRate AS EffectiveTaxRateAfter, "
    "a.EffectiveTaxRate - b.EffectiveTaxRate AS RateChange\n"
    "FROM b JOIN a USING (PropertyGroupKey)"
)

DISTRICT_BURDEN_GAP_SQL = "WITH" + BILL_MEMBERS_SQL + """,
bills AS (SELECT * FROM properties WHERE Longitude IS NOT NULL AND TaxClass IS NOT NULL
          AND TaxBill IS NOT NULL AND CurrentMarketTotalValue IS NOT NULL),
d AS (SELECT AssemblyDistrict, TaxClass, count(*) AS Properties,
        sum(CAST(TaxBill AS DECIMAL(38,2))) AS bill, sum(CurrentMarketTotalValue) AS market
      FROM bills WHERE AssemblyDistrict IS NOT NULL GROUP BY AssemblyDistrict, TaxClass),
c AS (SELECT TaxClass, sum(CAST(TaxBill AS DECIMAL(38,2))) AS bill,
        sum(CurrentMarketTotalValue) AS market FROM bills GROUP BY TaxClass),
r AS (SELECT d.AssemblyDistrict, d.TaxClass, d.Properties,
        CASE WHEN d.market <> 0 THEN CAST(d.bill AS DOUBLE) / d.market END AS DistrictRate,
        CASE WHEN c.market <> 0 THEN CAST(c.bill AS DOUBLE) / c.market END AS CitywideRate
      FROM d JOIN c USING (TaxClass))
SELECT *, DistrictRate - CitywideRate AS RateGap,
  CASE WHEN CitywideRate <> 0 THEN DistrictRate / CitywideRate END AS RateRatio
FROM r
"""

CONDO_UNIT_RATE_SPREAD_SQL = """
WITH totals AS (
  SELECT parid, sum(appliedabt) AS abated FROM abatements
  WHERE taxyr = 2025 AND period = '2Q' GROUP BY parid),
rates AS (
  SELECT TaxClass, CAST(TaxRate AS DECIMAL(7,6)) AS TaxRate
  FROM (VALUES (1, '0.2031'), (2, '0.1227'), (3, '0.1276'), (4, '0.1065')) t(TaxClass, TaxRate)),
units AS (
  SELECT CAST(a.condo_number AS VARCHAR) AS CondoNumber, a.curmkttot AS m,
    (CAST(a.curtxbtot AS DECIMAL(20,0)) - CAST(a.curtxbextot AS DECIMAL(20,0))) * r.TaxRate
      - coalesce(CAST(t.abated AS DECIMAL(28,2)), 0) AS term
  FROM assessments a
  LEFT JOIN totals t ON t.parid = a.parid
  LEFT JOIN rates r ON r.TaxClass = CAST(left(a.curtaxclass, 1) AS BIGINT)
  WHERE a.year = 2026 AND a.period = 3 AND a.condo_number IS NOT NULL AND a.bldg_class <> 'R0'
    AND a.curmkttot <> 0),
rated AS (
  SELECT CondoNumber,
    CAST(sign(term) * sign(m) * ((200 * abs(CAST(term * 1000000 AS HUGEINT)) + abs(m))
         // (2 * abs(CAST(m AS HUGEINT)))) AS DOUBLE) / 100000000 AS rate
  FROM units WHERE term IS NOT NULL)
SELECT CondoNumber, count(*) AS Units, min(rate) AS MinUnitRate, max(rate) AS MaxUnitRate,
  max(rate) - min(rate) AS RateSpread
FROM rated GROUP BY CondoNumber
"""


def _roll_breakpoints_sql(year: int, period: int, tax_year: int) -> str:
    members = (
        BILL_MEMBERS_SQL
        .replace("year = 2026 AND period = 3", f"year = {year} AND period = {period}")
        .replace("taxyr = 2025", f"taxyr = {tax_year}")
    )
    return (
        "SELECT * FROM (WITH" + members
        + ", bills AS (SELECT * FROM properties WHERE Longitude IS NOT NULL),"
        + CLASS_BREAKPOINTS_CTE_SQL
        + f"SELECT CAST({year} AS INTEGER) AS Year, CAST({period} AS INTEGER) AS Period, "
        "TaxClass, RateCount, Breakpoints FROM breakpoints)"
    )


CLASS_RATE_HISTORY_SQL = (
    _roll_breakpoints_sql(2025, 3, 2024) + "\nUNION ALL\n" + _roll_breakpoints_sql(2026, 3, 2025)
)
