"""The tax-bill estimate and the jobs that expose its steps.

``estimate_tax_bills`` is one lazy plan: snapshot parcels are left-joined to
their lots (already placed in districts), their quarter's abatement totals and
their class rate, then rolled up per property.  Shuffles: the abatement
totals and the lot join are both keyed on the parcel id, so the parcel side is
exchanged once for the two joins; the roll-up shuffles once on the property
key after map-side partial aggregation.  Districts and rates are broadcast.

Each job function takes ``(spark, data_dir)`` and reads the Parquet tables
there.  The ``*_SQL`` constants state the same results in DuckDB SQL over the
raw tables; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.functions.ids import as_text
from parceltax.operators import billing
from parceltax.operators.spatial import attach_districts
from parceltax.sources.catalog import publish
from parceltax.sources.tables import (
    ABATEMENT_PERIOD,
    ABATEMENT_TAX_YEAR,
    BILLING_PERIOD,
    BILLING_YEAR,
    extract_assessments,
    read_table,
)

# Lot attributes the estimate carries, renamed.
_LOT_ATTRIBUTES = {
    "latitude": "Latitude", "longitude": "Longitude", "council": "CouncilDistrict",
    "cd": "CommunityDistrict", "yearbuilt": "YearBuilt", "address": "Address",
    "ownername": "OwnerName",
}


def placed_lots(lots: DataFrame, districts: DataFrame) -> DataFrame:
    """Lot rows keyed by ``parid`` with their attributes and containing
    district (one row per containing district, NULL when none).

    Districts are attached to lots before lots meet parcels, so each lot point
    is tested once however many parcels share it.
    """
    cols = [F.col(src).alias(dst) for src, dst in _LOT_ATTRIBUTES.items()]
    located = attach_districts(lots.select("bbl", *_LOT_ATTRIBUTES), districts)
    return located.select(F.col("bbl").alias("parid"), *cols, "AssemblyDistrict")


def member_rows(
    assessments: DataFrame,
    lots: DataFrame | None,
    abatements: DataFrame | None,
    districts: DataFrame | None,
    rates: DataFrame | None,
    year: int = BILLING_YEAR,
    period: int = BILLING_PERIOD,
    tax_year: int = ABATEMENT_TAX_YEAR,
    abatement_period: str = ABATEMENT_PERIOD,
    scenario_rates: DataFrame | None = None,
    placed: DataFrame | None = None,
) -> DataFrame:
    """One row per snapshot parcel x matching lot row x containing district,
    with its abatement total and rate; unmatched parts are NULL.

    Nothing guards against fan-out: a BBL with two lot rows, or a point in
    two districts, repeats the parcel and counts its values twice.  Any input
    given as ``None`` is left out (its columns are NULL).  ``placed`` is the
    output of :func:`placed_lots`, when a caller reuses it across snapshots.
    """
    parcels = billing.normalize_assessments(extract_assessments(assessments, year, period))
    if placed is not None:
        parcels = parcels.join(placed, "parid", "left")
    elif lots is not None:
        if districts is not None:
            lot_side = placed_lots(lots, districts)
        else:
            lot_side = lots.select(
                F.col("bbl").alias("parid"),
                *[F.col(s).alias(d) for s, d in _LOT_ATTRIBUTES.items()],
                F.lit(None).cast("bigint").alias("AssemblyDistrict"),
            )
        parcels = parcels.join(lot_side, "parid", "left")
    else:
        parcels = parcels.select(
            "*",
            *[F.lit(None).cast(t).alias(d) for d, t in [
                ("Latitude", "double"), ("Longitude", "double"),
                ("CouncilDistrict", "bigint"), ("CommunityDistrict", "bigint"),
                ("YearBuilt", "bigint"), ("Address", "string"), ("OwnerName", "string"),
                ("AssemblyDistrict", "bigint"),
            ]],
        )
    if abatements is not None:
        totals = billing.abatement_totals(abatements, tax_year, abatement_period)
        parcels = billing.attach_abatements(parcels, totals)
    else:
        parcels = parcels.withColumn(
            "SumOfAppliedAbatements", F.lit(None).cast("decimal(28,2)")
        )
    if rates is not None:
        parcels = billing.attach_rates(parcels, rates)
    else:
        parcels = parcels.withColumn("TaxRate", F.lit(None).cast(billing.RATE_TYPE))
    if scenario_rates is not None:
        parcels = billing.attach_rates(parcels, scenario_rates, "ScenarioRate")
    return parcels


def estimate_tax_bills(
    assessments: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    districts: DataFrame,
    rates: DataFrame | None = None,
    year: int = BILLING_YEAR,
    period: int = BILLING_PERIOD,
    tax_year: int = ABATEMENT_TAX_YEAR,
    abatement_period: str = ABATEMENT_PERIOD,
    require_latitude: bool = False,
) -> DataFrame:
    """Every mappable property's estimated bill and effective rate (19
    columns, see ``billing.BILL_COLUMNS``)."""
    spark = assessments.sparkSession
    rates = billing.tax_rates(spark) if rates is None else rates
    members = member_rows(assessments, lots, abatements, districts, rates,
                          year, period, tax_year, abatement_period)
    return billing.mappable(billing.roll_up(members), require_latitude).select(
        *billing.BILL_COLUMNS
    )


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimate over the tables in ``data_dir``, not stored."""
    a, lo, ab, d = _tables(spark, data_dir, "assessments", "lots", "abatements", "districts")
    return estimate_tax_bills(a, lo, ab, d)


def all_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rolled-up property, mappable or not, with its group key."""
    a, lo, ab, d = _tables(spark, data_dir, "assessments", "lots", "abatements", "districts")
    members = member_rows(a, lo, ab, d, billing.tax_rates(spark))
    return billing.roll_up(members)


# ------------------------------------------------------------------ jobs

def estimated_tax_bills(spark: SparkSession, data_dir: str, namespace: str = "propertytax",
                        table: str = "estimated_tax_bills") -> DataFrame:
    """Estimate every property's bill and rate, store it as ``namespace.table``
    replacing the previous version with a 56-day expiry, and return the
    stored rows."""
    publish(bills(spark, data_dir), table, namespace, ttl_days=56)
    return spark.table(f"`{namespace}`.`{table}`")


def tax_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's estimated bill, mappable or not."""
    return all_properties(spark, data_dir).select("PropertyGroupKey", "TaxBill")


def effective_tax_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's effective rate: unrounded bill / market value."""
    return all_properties(spark, data_dir).select("PropertyGroupKey", "EffectiveTaxRate")


def rate_scenario_bills(spark: SparkSession, data_dir: str,
                        scenario: Mapping[int, str | float] | None = None) -> DataFrame:
    """Every mappable property's bill under alternative class rates, next to
    the current bill, computed in the same single roll-up."""
    scenario = scenario if scenario is not None else {1: "0.1900", 2: "0.1250",
                                                      3: "0.1276", 4: "0.1100"}
    a, lo, ab, d = _tables(spark, data_dir, "assessments", "lots", "abatements", "districts")
    members = member_rows(a, lo, ab, d, billing.tax_rates(spark),
                          scenario_rates=billing.tax_rates(spark, scenario))
    rolled = billing.mappable(billing.roll_up(members, scenario_rate_col="ScenarioRate"))
    return rolled.select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot",
        F.col("TaxBill").alias("BaseTaxBill"), "ScenarioTaxBill", "BillChange",
    )


def condo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot parcels collapsed into properties with summed values and
    abatements; every group kept, lot or not."""
    a, ab = _tables(spark, data_dir, "assessments", "abatements")
    parcels = billing.normalize_assessments(extract_assessments(a))
    parcels = billing.attach_abatements(parcels, billing.abatement_totals(ab))
    return parcels.groupBy("PropertyGroupKey").agg(
        F.count(F.lit(1)).alias("ParcelRows"),
        F.sum("CurrentMarketTotalValue").alias("CurrentMarketTotalValue"),
        F.sum("CurrentTaxableValue").alias("CurrentTaxableValue"),
        F.sum("CurrentExemptionValue").alias("CurrentExemptionValue"),
        F.sum("SumOfAppliedAbatements").alias("SumOfAppliedAbatements"),
    )


def representative_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's greatest member BBL that is not a condo unit."""
    (a,) = _tables(spark, data_dir, "assessments")
    parcels = billing.normalize_assessments(extract_assessments(a))
    return parcels.groupBy("PropertyGroupKey").agg(
        F.max(F.when(F.col("IsCondoUnit") == F.lit(False), F.col("BoroughBlockLot")))
        .alias("BoroughBlockLot")
    )


def component_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's member BBLs, ascending, pipe-joined, repeats kept."""
    (a,) = _tables(spark, data_dir, "assessments")
    parcels = billing.normalize_assessments(extract_assessments(a))
    return parcels.groupBy("PropertyGroupKey").agg(
        F.array_join(F.array_sort(F.collect_list("BoroughBlockLot")), "|")
        .alias("ComponentPropertyBoroughBlockLots"),
        F.count(F.lit(1)).alias("MemberCount"),
    )


def property_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member's descriptive attributes on each property, every group."""
    a, lo, d = _tables(spark, data_dir, "assessments", "lots", "districts")
    members = member_rows(a, lo, None, d, None)
    rolled = members.groupBy("PropertyGroupKey").agg(
        *[billing.pick_member_value(c) for c in billing.PICKED_COLUMNS],
        F.bool_or(F.col("condo_number").isNotNull()).alias("IsCondoProperty"),
    )
    return rolled.select(
        "PropertyGroupKey", "CondoNumber", "IsCondoProperty", "TaxClass",
        "AssemblyDistrict", "CouncilDistrict", "CommunityDistrict", "Latitude",
        "Longitude", "YearBuilt", "Address", "OwnerName",
    )


def mappable_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties with a member lot longitude, without the group key."""
    a, lo, d = _tables(spark, data_dir, "assessments", "lots", "districts")
    members = member_rows(a, lo, None, d, None)
    rolled = members.groupBy("PropertyGroupKey").agg(
        F.array_join(F.array_sort(F.collect_list("BoroughBlockLot")), "|")
        .alias("ComponentPropertyBoroughBlockLots"),
        F.max(F.when(F.col("IsCondoUnit") == F.lit(False), F.col("BoroughBlockLot")))
        .alias("BoroughBlockLot"),
        F.max(F.col("Longitude").isNotNull()).alias("_located"),
    )
    return rolled.where("_located").select("ComponentPropertyBoroughBlockLots", "BoroughBlockLot")


# ---- parcel-level steps

def normalize_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows as parcel rows: text ids, class digit, unit flag."""
    (a,) = _tables(spark, data_dir, "assessments")
    return billing.normalize_assessments(extract_assessments(a)).select(
        "BoroughBlockLot", "CondoNumber", "TaxClass", "BuildingClass", "IsCondoUnit",
        "CurrentMarketTotalValue", "CurrentTaxableValue", "CurrentExemptionValue",
    )


def normalize_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot rows as located lots."""
    (lo,) = _tables(spark, data_dir, "lots")
    return billing.normalize_lots(lo)


def condo_unit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot parcel's three-valued condo-unit flag."""
    (a,) = _tables(spark, data_dir, "assessments")
    return billing.normalize_assessments(extract_assessments(a)).select(
        "BoroughBlockLot", "IsCondoUnit"
    )


def property_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot parcel's property key."""
    (a,) = _tables(spark, data_dir, "assessments")
    return billing.normalize_assessments(extract_assessments(a)).select(
        "BoroughBlockLot", "PropertyGroupKey"
    )


def citywide_condo_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lot row's citywide condo number."""
    (lo,) = _tables(spark, data_dir, "lots")
    return billing.normalize_lots(lo).select("BoroughBlockLot", "CondoNumber")


def abatement_period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abatement rows of the billing quarter and tax year."""
    (ab,) = _tables(spark, data_dir, "abatements")
    return billing.for_period(ab)


def abatement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-parcel abatement totals of the billing quarter."""
    (ab,) = _tables(spark, data_dir, "abatements")
    return billing.abatement_totals(ab).select(
        as_text("parid").alias("BoroughBlockLot"), "SumOfAppliedAbatements"
    )


def join_abatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot parcel with its parcel's abatement total."""
    a, ab = _tables(spark, data_dir, "assessments", "abatements")
    parcels = billing.normalize_assessments(extract_assessments(a))
    return billing.attach_abatements(parcels, billing.abatement_totals(ab)).select(
        "BoroughBlockLot", "SumOfAppliedAbatements"
    )


def join_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot parcel with the rate of its class."""
    (a,) = _tables(spark, data_dir, "assessments")
    parcels = billing.normalize_assessments(extract_assessments(a))
    return billing.attach_rates(parcels, billing.tax_rates(spark)).select(
        "BoroughBlockLot", "TaxClass", "TaxRate"
    )


def join_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot parcel with each of its lot rows, or NULL lot columns."""
    a, lo = _tables(spark, data_dir, "assessments", "lots")
    members = member_rows(a, lo, None, None, None)
    return members.select(
        "BoroughBlockLot", "CondoNumber", "TaxClass", "Latitude", "Longitude", "Address",
        "OwnerName", "YearBuilt", "CouncilDistrict", "CommunityDistrict",
    )


def run_date() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d")


# ------------------------------------------------------------------ oracle SQL
# DuckDB statements over the raw tables (views named after them).  Containment
# is tested against every edge by brute force, with the same planar rule.

BILL_MEMBERS_SQL = r"""
boundary_text AS (
  SELECT assembly_district AS district, trim(the_geom) AS g FROM districts),
boundary_json AS (
  SELECT district,
    CASE WHEN upper(g) LIKE 'MULTIPOLYGON%' THEN j
         WHEN upper(g) LIKE 'POLYGON%' THEN '[' || j || ']' END AS j
  FROM (SELECT district, g,
          replace(replace(regexp_replace(regexp_replace(g, '^[A-Za-z]+\s*', ''),
            '([-+0-9.eE]+)\s+([-+0-9.eE]+)', '[\1,\2]', 'g'), '(', '['), ')', ']') AS j
        FROM boundary_text)),
boundary_parts AS (SELECT district, CAST(j AS DOUBLE[][][][]) AS parts FROM boundary_json),
part_rings AS (
  SELECT district, generate_subscripts(parts, 1) AS p, unnest(parts) AS rings FROM boundary_parts),
rings AS (SELECT district, p, unnest(rings) AS ring FROM part_rings),
ring_steps AS (SELECT district, p, ring, unnest(generate_series(1, len(ring) - 1)) AS i FROM rings),
edges AS (
  SELECT district, p, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM ring_steps),
lots_r AS (SELECT row_number() OVER () AS rid, * FROM lots),
part_hits AS (
  SELECT l.rid, e.district, e.p,
    count(*) FILTER (WHERE (e.y1 > l.latitude) <> (e.y2 > l.latitude)
      AND ((e.x2 - e.x1) * (l.latitude - e.y1) - (l.longitude - e.x1) * (e.y2 - e.y1))
          * sign(e.y2 - e.y1) > 0) AS crossings,
    count(*) FILTER (WHERE (e.x2 - e.x1) * (l.latitude - e.y1) - (l.longitude - e.x1) * (e.y2 - e.y1) = 0
      AND l.longitude >= least(e.x1, e.x2)) AS touches
  FROM lots_r l JOIN edges e
    ON l.latitude >= least(e.y1, e.y2) AND l.latitude <= greatest(e.y1, e.y2)
   AND l.longitude <= greatest(e.x1, e.x2)
  GROUP BY l.rid, e.district, e.p),
lot_districts AS (
  SELECT DISTINCT rid, district FROM part_hits WHERE crossings % 2 = 1 AND touches = 0),
placed_lots AS (
  SELECT l.*, d.district AS AssemblyDistrict FROM lots_r l LEFT JOIN lot_districts d USING (rid)),
snapshot AS (SELECT * FROM assessments WHERE year = 2026 AND period = 3),
abatement_totals AS (
  SELECT parid, sum(appliedabt) AS abated FROM abatements
  WHERE taxyr = 2025 AND period = '2Q' GROUP BY parid),
rates AS (
  SELECT TaxClass, CAST(TaxRate AS DECIMAL(7,6)) AS TaxRate
  FROM (VALUES (1, '0.2031'), (2, '0.1227'), (3, '0.1276'), (4, '0.1065')) t(TaxClass, TaxRate)),
members AS (
  SELECT CAST(a.parid AS VARCHAR) AS bbl,
    coalesce(CAST(a.condo_number AS VARCHAR), CAST(a.parid AS VARCHAR)) AS gk,
    CAST(a.condo_number AS VARCHAR) AS condo,
    (a.condo_number IS NOT NULL AND a.bldg_class <> 'R0') AS is_unit,
    coalesce(NOT (a.condo_number IS NOT NULL AND a.bldg_class <> 'R0'), false) AS pref,
    CAST(left(a.curtaxclass, 1) AS BIGINT) AS cls,
    a.curmkttot, a.curtxbtot, a.curtxbextot,
    CAST(t.abated AS DECIMAL(28,2)) AS abated, r.TaxRate AS rate,
    l.latitude, l.longitude, l.council, l.cd, l.yearbuilt, l.address, l.ownername,
    l.AssemblyDistrict
  FROM snapshot a
  LEFT JOIN placed_lots l ON l.bbl = a.parid
  LEFT JOIN abatement_totals t ON t.parid = a.parid
  LEFT JOIN rates r ON r.TaxClass = CAST(left(a.curtaxclass, 1) AS BIGINT)),
rolled AS (
  SELECT gk AS PropertyGroupKey,
    max(CASE WHEN is_unit = false THEN bbl END) AS BoroughBlockLot,
    string_agg(bbl, '|' ORDER BY bbl) AS ComponentPropertyBoroughBlockLots,
    (max({'a': pref, 'b': bbl, 'v': condo}) FILTER (WHERE condo IS NOT NULL)).v AS CondoNumber,
    (max({'a': pref, 'b': bbl, 'v': AssemblyDistrict}) FILTER (WHERE AssemblyDistrict IS NOT NULL)).v AS AssemblyDistrict,
    (max({'a': pref, 'b': bbl, 'v': council}) FILTER (WHERE council IS NOT NULL)).v AS CouncilDistrict,
    (max({'a': pref, 'b': bbl, 'v': cd}) FILTER (WHERE cd IS NOT NULL)).v AS CommunityDistrict,
    (max({'a': pref, 'b': bbl, 'v': latitude}) FILTER (WHERE latitude IS NOT NULL)).v AS Latitude,
    (max({'a': pref, 'b': bbl, 'v': longitude}) FILTER (WHERE longitude IS NOT NULL)).v AS Longitude,
    (max({'a': pref, 'b': bbl, 'v': yearbuilt}) FILTER (WHERE yearbuilt IS NOT NULL)).v AS YearBuilt,
    (max({'a': pref, 'b': bbl, 'v': address}) FILTER (WHERE address IS NOT NULL)).v AS Address,
    (max({'a': pref, 'b': bbl, 'v': ownername}) FILTER (WHERE ownername IS NOT NULL)).v AS OwnerName,
    (max({'a': pref, 'b': bbl, 'v': cls}) FILTER (WHERE cls IS NOT NULL)).v AS TaxClass,
    bool_or(condo IS NOT NULL) AS IsCondoProperty,
    CAST(sum(curmkttot) AS BIGINT) AS CurrentMarketTotalValue,
    CAST(sum(curtxbtot) AS BIGINT) AS CurrentTaxableValue,
    CAST(sum(curtxbextot) AS BIGINT) AS CurrentExemptionValue,
    CAST(sum(abated) AS DOUBLE) AS SumOfAppliedAbatements,
    sum((CAST(curtxbtot AS DECIMAL(20,0)) - CAST(curtxbextot AS DECIMAL(20,0))) * rate
        - coalesce(abated, 0)) AS bill
  FROM members GROUP BY gk),
properties AS (
  SELECT *, CAST(round(bill, 2) AS DOUBLE) AS TaxBill,
    CASE WHEN CurrentMarketTotalValue <> 0 AND bill IS NOT NULL THEN
      CAST(sign(bill) * sign(CurrentMarketTotalValue)
           * ((200 * abs(CAST(bill * 1000000 AS HUGEINT)) + abs(CurrentMarketTotalValue))
              // (2 * abs(CAST(CurrentMarketTotalValue AS HUGEINT)))) AS DOUBLE) / 100000000
    END AS EffectiveTaxRate
  FROM rolled)
"""

BILL_COLUMNS_SQL = ", ".join(billing.BILL_COLUMNS)

ESTIMATED_TAX_BILLS_SQL = (
    "WITH" + BILL_MEMBERS_SQL
    + f"SELECT {BILL_COLUMNS_SQL} FROM properties WHERE Longitude IS NOT NULL"
)

TAX_BILL_SQL = "WITH" + BILL_MEMBERS_SQL + "SELECT PropertyGroupKey, TaxBill FROM properties"

EFFECTIVE_TAX_RATE_SQL = (
    "WITH" + BILL_MEMBERS_SQL + "SELECT PropertyGroupKey, EffectiveTaxRate FROM properties"
)

MAPPABLE_PROPERTIES_SQL = (
    "WITH" + BILL_MEMBERS_SQL
    + "SELECT ComponentPropertyBoroughBlockLots, BoroughBlockLot FROM properties "
    "WHERE Longitude IS NOT NULL"
)

PROPERTY_ATTRIBUTES_SQL = (
    "WITH" + BILL_MEMBERS_SQL
    + "SELECT PropertyGroupKey, CondoNumber, IsCondoProperty, TaxClass, AssemblyDistrict, "
    "CouncilDistrict, CommunityDistrict, Latitude, Longitude, YearBuilt, Address, OwnerName "
    "FROM properties"
)

RATE_SCENARIO_BILLS_SQL = (
    "WITH" + BILL_MEMBERS_SQL.replace(
        "rolled AS (",
        """scenario AS (
  SELECT TaxClass, CAST(TaxRate AS DECIMAL(7,6)) AS ScenarioRate
  FROM (VALUES (1, '0.1900'), (2, '0.1250'), (3, '0.1276'), (4, '0.1100')) t(TaxClass, TaxRate)),
scenario_members AS (
  SELECT m.*, s.ScenarioRate FROM members m LEFT JOIN scenario s ON s.TaxClass = m.cls),
scenario_bills AS (
  SELECT gk, sum((CAST(curtxbtot AS DECIMAL(20,0)) - CAST(curtxbextot AS DECIMAL(20,0)))
                 * ScenarioRate - coalesce(abated, 0)) AS scenario_bill
  FROM scenario_members GROUP BY gk),
rolled AS (""",
    )
    + """SELECT p.ComponentPropertyBoroughBlockLots, p.BoroughBlockLot, p.TaxBill AS BaseTaxBill,
  CAST(round(s.scenario_bill, 2) AS DOUBLE) AS ScenarioTaxBill,
  CAST(round(s.scenario_bill, 2) - round(p.bill, 2) AS DOUBLE) AS BillChange
FROM properties p JOIN scenario_bills s ON s.gk = p.PropertyGroupKey
WHERE p.Longitude IS NOT NULL"""
)

CONDO_ROLLUP_SQL = """
WITH snapshot AS (SELECT * FROM assessments WHERE year = 2026 AND period = 3),
totals AS (
  SELECT parid, sum(appliedabt) AS abated FROM abatements
  WHERE taxyr = 2025 AND period = '2Q' GROUP BY parid)
SELECT coalesce(CAST(a.condo_number AS VARCHAR), CAST(a.parid AS VARCHAR)) AS PropertyGroupKey,
  count(*) AS ParcelRows,
  CAST(sum(curmkttot) AS BIGINT) AS CurrentMarketTotalValue,
  CAST(sum(curtxbtot) AS BIGINT) AS CurrentTaxableValue,
  CAST(sum(curtxbextot) AS BIGINT) AS CurrentExemptionValue,
  CAST(sum(t.abated) AS DECIMAL(38,2)) AS SumOfAppliedAbatements
FROM snapshot a LEFT JOIN totals t ON t.parid = a.parid
GROUP BY 1
"""

REPRESENTATIVE_LOT_SQL = """
SELECT coalesce(CAST(condo_number AS VARCHAR), CAST(parid AS VARCHAR)) AS PropertyGroupKey,
  max(CASE WHEN (condo_number IS NOT NULL AND bldg_class <> 'R0') = false
      THEN CAST(parid AS VARCHAR) END) AS BoroughBlockLot
FROM assessments WHERE year = 2026 AND period = 3 GROUP BY 1
"""

COMPONENT_LOTS_SQL = """
SELECT coalesce(CAST(condo_number AS VARCHAR), CAST(parid AS VARCHAR)) AS PropertyGroupKey,
  string_agg(CAST(parid AS VARCHAR), '|' ORDER BY CAST(parid AS VARCHAR))
    AS ComponentPropertyBoroughBlockLots,
  count(*) AS MemberCount
FROM assessments WHERE year = 2026 AND period = 3 GROUP BY 1
"""

NORMALIZE_ASSESSMENTS_SQL = """
SELECT CAST(parid AS VARCHAR) AS BoroughBlockLot, CAST(condo_number AS VARCHAR) AS CondoNumber,
  CAST(left(curtaxclass, 1) AS BIGINT) AS TaxClass, bldg_class AS BuildingClass,
  (condo_number IS NOT NULL AND bldg_class <> 'R0') AS IsCondoUnit,
  curmkttot AS CurrentMarketTotalValue, curtxbtot AS CurrentTaxableValue,
  curtxbextot AS CurrentExemptionValue
FROM assessments WHERE year = 2026 AND period = 3
"""

NORMALIZE_LOTS_SQL = """
SELECT CAST(bbl AS VARCHAR) AS BoroughBlockLot, address AS Address, zipcode AS ZipCode,
  borough AS Borough, ownername AS OwnerName, council AS CouncilDistrict,
  cd AS CommunityDistrict, latitude AS Latitude, longitude AS Longitude,
  CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
       THEN {'lon': longitude, 'lat': latitude} END AS Point,
  yearbuilt AS YearBuilt, unitsres AS ResidentialUnits,
  left(CAST(bbl AS VARCHAR), 1) || CAST(condono AS VARCHAR) AS CondoNumber
FROM lots
"""

CONDO_UNIT_FLAG_SQL = """
SELECT CAST(parid AS VARCHAR) AS BoroughBlockLot,
  (condo_number IS NOT NULL AND bldg_class <> 'R0') AS IsCondoUnit
FROM assessments WHERE year = 2026 AND period = 3
"""

PROPERTY_GROUP_KEY_SQL = """
SELECT CAST(parid AS VARCHAR) AS BoroughBlockLot,
  coalesce(CAST(condo_number AS VARCHAR), CAST(parid AS VARCHAR)) AS PropertyGroupKey
FROM assessments WHERE year = 2026 AND period = 3
"""

CITYWIDE_CONDO_NUMBER_SQL = """
SELECT CAST(bbl AS VARCHAR) AS BoroughBlockLot,
  left(CAST(bbl AS VARCHAR), 1) || CAST(condono AS VARCHAR) AS CondoNumber
FROM lots
"""

ABATEMENT_PERIOD_FILTER_SQL = """
SELECT parid, taxyr, period, abtcode, appliedabt FROM abatements
WHERE taxyr = 2025 AND period = '2Q'
"""

ABATEMENT_TOTALS_SQL = """
SELECT CAST(parid AS VARCHAR) AS BoroughBlockLot,
  CAST(sum(appliedabt) AS DECIMAL(28,2)) AS SumOfAppliedAbatements
FROM abatements WHERE taxyr = 2025 AND period = '2Q' GROUP BY parid
"""

JOIN_ABATEMENTS_SQL = """
WITH totals AS (
  SELECT parid, CAST(sum(appliedabt) AS DECIMAL(28,2)) AS s FROM abatements
  WHERE taxyr = 2025 AND period = '2Q' GROUP BY parid)
SELECT CAST(a.parid AS VARCHAR) AS BoroughBlockLot, t.s AS SumOfAppliedAbatements
FROM assessments a LEFT JOIN totals t ON t.parid = a.parid
WHERE a.year = 2026 AND a.period = 3
"""

JOIN_RATES_SQL = """
WITH rates AS (
  SELECT TaxClass, CAST(TaxRate AS DECIMAL(7,6)) AS TaxRate
  FROM (VALUES (1, '0.2031'), (2, '0.1227'), (3, '0.1276'), (4, '0.1065')) t(TaxClass, TaxRate))
SELECT CAST(a.parid AS VARCHAR) AS BoroughBlockLot, CAST(left(a.curtaxclass, 1) AS BIGINT) AS TaxClass,
  r.TaxRate
FROM assessments a LEFT JOIN rates r ON r.TaxClass = CAST(left(a.curtaxclass, 1) AS BIGINT)
WHERE a.year = 2026 AND a.period = 3
"""

JOIN_LOTS_SQL = """
SELECT CAST(a.parid AS VARCHAR) AS BoroughBlockLot, CAST(a.condo_number AS VARCHAR) AS CondoNumber,
  CAST(left(a.curtaxclass, 1) AS BIGINT) AS TaxClass, l.latitude AS Latitude,
  l.longitude AS Longitude, l.address AS Address, l.ownername AS OwnerName,
  l.yearbuilt AS YearBuilt, l.council AS CouncilDistrict, l.cd AS CommunityDistrict
FROM assessments a LEFT JOIN lots l ON l.bbl = a.parid
WHERE a.year = 2026 AND a.period = 3
"""
