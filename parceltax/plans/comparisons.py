"""How differently similar properties are taxed, and how much of a value change is construction."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.functions.ids import as_text
from parceltax.plans.estimate import BILL_MEMBERS_SQL, bills
from parceltax.plans.report import MAP_BOUNDS
from parceltax.plans.summaries import cents_sum
from parceltax.sources.tables import extract_assessments, read_table

#: Building classes of rental apartment buildings (walk-up C, elevator D; no co-operatives).
RENTAL_CLASSES = ["C1", "C2", "C3", "C4", "C5", "C7", "C9", "D1", "D2", "D3", "D5", "D6", "D7", "D8", "D9"]

#: Jobs that add value: new buildings and major alterations.
VALUE_JOBS = ["NB", "A1"]

#: Metres between comparable properties, at most, and the earth's radius for them.
NEARBY_M, RADIUS_M = 500, 6_371_000

#: The columns that number a tile by latitude, longitude and value, and how many tiles a region has along each.
TILE, REGION_TILES = ("_y", "_x", "_step"), 3


def lot_places(lots: DataFrame) -> DataFrame:
    """One point per BBL inside the map's area: ``BoroughBlockLot, _lat, _lon``."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return lots.where(
        lat.between(MAP_BOUNDS["south"], MAP_BOUNDS["north"]) & lon.between(MAP_BOUNDS["west"], MAP_BOUNDS["east"])
    ).groupBy(as_text("bbl").alias("BoroughBlockLot")).agg(F.max("latitude").alias("_lat"), F.max("longitude").alias("_lon"))


def rental_condo_gap(spark: SparkSession, data_dir: str, min_units: int = 4, small_units: int = 10) -> DataFrame:
    """Effective rates of rental and condominium buildings per community district and size."""
    lots = read_table(spark, data_dir, "lots").groupBy(as_text("bbl").alias("BoroughBlockLot")).agg(
        F.max("unitsres").alias("_units"), F.max("cd").alias("_cd"))
    rentals = extract_assessments(read_table(spark, data_dir, "assessments")).where(
        F.col("bldg_class").isin(RENTAL_CLASSES)
    ).select(as_text("parid").alias("BoroughBlockLot"), F.lit(True).alias("_rental")).distinct()
    billed = bills(spark, data_dir).where(
        F.col("TaxBill").isNotNull() & (F.col("CurrentMarketTotalValue") > 0)
    ).select("BoroughBlockLot", "IsCondoProperty", "TaxBill", "CurrentMarketTotalValue")
    sized = billed.join(lots.where((F.col("_units") >= min_units) & F.col("_cd").isNotNull()), "BoroughBlockLot")
    condo = F.col("IsCondoProperty")
    rental = ~condo & F.col("_rental").isNotNull()
    totals = sized.join(rentals, "BoroughBlockLot", "left").where(condo | rental).groupBy(
        F.col("_cd").alias("CommunityDistrict"),
        F.when(F.col("_units") <= small_units, "small").otherwise("large").alias("BuildingSize"),
    ).agg(
        F.count_if(rental).alias("RentalBuildings"), F.count_if(condo).alias("CondoBuildings"),
        *[
            F.try_divide(cents_sum(F.when(kind, F.col("TaxBill"))),
                         F.sum(F.when(kind, F.col("CurrentMarketTotalValue")))).alias(name)
            for kind, name in ((rental, "RentalRate"), (condo, "CondoRate"))
        ],
    )
    return totals.withColumn("RateGap", F.col("RentalRate") - F.col("CondoRate"))


def permit_adjusted_values(spark: SparkSession, data_dir: str, before: int = 2025, after: int = 2026,
                           start: datetime = datetime(2025, 1, 5, tzinfo=timezone.utc),
                           end: datetime = datetime(2026, 1, 5, tzinfo=timezone.utc)) -> DataFrame:
    """Each property's market value in two final rolls, less the construction completed between.

    A parcel's row in a roll is its latest revision. Its property comes from the later roll, or the
    earlier one when only that lists it.
    """
    latest = F.struct("extracrdt", "curmkttot", "condo_number")
    parcels = read_table(spark, data_dir, "assessments").where(
        F.col("year").isin(before, after) & (F.col("period") == 3)
    ).groupBy("parid").agg(
        F.max(F.when(F.col("year") == before, latest)).alias("_before"),
        F.max(F.when(F.col("year") == after, latest)).alias("_after"),
    )
    jobs = read_table(spark, data_dir, "building_permits").where(
        F.col("job_type").isin(VALUE_JOBS) & (F.col("completed_at") >= F.lit(start))
        & (F.col("completed_at") < F.lit(end)) & F.col("bbl").isNotNull()
    ).select("job_id", F.col("bbl").alias("parid"), "declared_cost").dropDuplicates(["job_id"])
    built = jobs.groupBy("parid").agg(F.sum("declared_cost").alias("_cost"))
    condo = F.when(F.col("_after").isNotNull(), F.col("_after.condo_number")).otherwise(F.col("_before.condo_number"))
    change = F.col("AdjustedMarketAfter") - F.col("MarketBefore")
    return (
        parcels.join(built, "parid", "left")
        .groupBy(F.coalesce(condo, "parid").cast("string").alias("PropertyGroupKey"))
        .agg(
            F.sum("_before.curmkttot").alias("MarketBefore"),
            F.sum("_after.curmkttot").alias("MarketAfter"),
            F.coalesce(F.sum("_cost"), F.lit(0)).cast("long").alias("ConstructionValue"),
        )
        .withColumn("AdjustedMarketAfter", F.col("MarketAfter") - F.col("ConstructionValue"))
        .withColumn("ReassessmentChange", change)
        .withColumn("ReassessmentRatio", F.try_divide("AdjustedMarketAfter", "MarketBefore"))
    )


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin in sorted columns, and the end."""
    changes = np.any([np.diff(column) != 0 for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], changes, [True]])) if len(columns[0]) else np.array([], int)


def region_comparables(region: pd.DataFrame) -> pd.DataFrame:
    """The own properties of a region's tiles, each with the number of its comparables and the median of
    their rates.  Properties with the same place and value share one search."""
    region = region.sort_values([*TILE, "_value", "_lat", "_lon"], ignore_index=True)
    value, rate, lat, lon = (region[name].to_numpy() for name in ("_value", "EffectiveTaxRate", "_lat", "_lon"))
    y, x = np.radians(lat), np.radians(lon)
    points = np.column_stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)])
    points -= points[0]  # small numbers keep the products below exact
    squares = (points**2).sum(axis=1)
    # |a - b|^2 = |b|^2 - 2ab + |a|^2, on straight lines through the earth
    others = np.column_stack([squares, points])
    limits = (2 * math.sin(NEARBY_M / RADIUS_M / 2)) ** 2 - squares
    tenth = value // 10
    least, most = value - tenth, value + np.minimum(tenth, np.iinfo(np.int64).max - value)
    first, last = np.empty_like(value), np.empty_like(value)
    for start, end in pairwise(runs(*(region[name].to_numpy() for name in TILE))):
        tile = slice(start, end)
        first[tile] = start + np.searchsorted(value[tile], least[tile], "left")
        last[tile] = start + np.searchsorted(value[tile], most[tile], "right")
    own = np.flatnonzero(region["_own"].to_numpy())
    counts, medians = np.zeros(len(own), np.int64), np.full(len(own), np.nan)
    for start, end in pairwise(runs(value[own], lat[own], lon[own])):
        at = own[start]
        nearby = slice(first[at], last[at])
        found = rate[nearby][others[nearby] @ np.array([1, *(-2 * points[at])]) <= limits[at]]
        count = len(found) - 1  # without the property itself
        counts[start:end] = count
        if count:
            low, high = (count - 1) // 2, count // 2
            found.partition(range(low, high + 2))
            mine = rate[own[start:end]]
            middle = [np.where(mine <= found[k], found[k + 1], found[k]) for k in (low, high)]
            medians[start:end] = (middle[0] + middle[1]) / 2
    return region.loc[own, ["ComponentPropertyBoroughBlockLots", "BoroughBlockLot", "EffectiveTaxRate"]].assign(
        Comparables=counts, _median=medians)


def with_comparables(rows: DataFrame) -> DataFrame:
    """Each property (``ComponentPropertyBoroughBlockLots, BoroughBlockLot, EffectiveTaxRate, _value, _lat,
    _lon``) with the number of its ``Comparables`` and the ``_median`` of their rates.

    The map and the range of values are divided into tiles. Each property is compared in its own tile,
    which also gets copies of the properties just outside, so pairs never leave the task that finds them.
    Neighbouring tiles are handed over together as a region, because most are small.
    """
    high = math.degrees(NEARBY_M * 1.01 / RADIUS_M)
    wide = high / math.cos(math.radians(MAP_BOUNDS["north"] + high))
    # by axis: the position, how far comparables reach, and the side of a tile
    axes = [(F.col("_lat"), high, 2 * high), (F.col("_lon"), wide, 2 * wide), (F.log("_value"), math.log(1.12), math.log(2))]
    tiles, own = rows, F.lit(True)
    for name, (position, reach, side) in zip(TILE, axes, strict=True):
        tiles = tiles.withColumn(name, F.explode(F.sequence(F.floor((position - reach) / side), F.floor((position + reach) / side))))
        own &= F.col(name) == F.floor(position / side)
    texts = [F.when(F.col("_own"), F.col(name)).alias(name) for name in ("ComponentPropertyBoroughBlockLots", "BoroughBlockLot")]
    return tiles.withColumn("_own", own).select(*TILE, "_own", *texts, "EffectiveTaxRate", "_value", "_lat", "_lon").groupBy(
        *[F.floor(F.col(name) / REGION_TILES) for name in TILE]).applyInPandas(region_comparables, "ComponentPropertyBoroughBlockLots string, BoroughBlockLot string, "
                             "EffectiveTaxRate double, Comparables long, _median double")


def comparable_property_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located property's rate against the median of nearby properties of similar value."""
    value = F.col("CurrentMarketTotalValue")
    rows = bills(spark, data_dir).where(F.col("EffectiveTaxRate").isNotNull() & (value > 0)).select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot", "EffectiveTaxRate", value.alias("_value")
    ).join(lot_places(read_table(spark, data_dir, "lots")), "BoroughBlockLot")
    return with_comparables(rows).select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot", "EffectiveTaxRate", "Comparables",
        F.round("_median", 9).alias("MedianRate"), F.round(F.col("EffectiveTaxRate") - F.col("_median"), 9).alias("RateGap"),
    )


# ------------------------------------------------------------------ oracle SQL

_BILLS = "WITH" + BILL_MEMBERS_SQL + ", bills AS (SELECT * FROM properties WHERE Longitude IS NOT NULL)\n"

RENTAL_CONDO_GAP_SQL = _BILLS + """, sizes AS (
  SELECT CAST(bbl AS VARCHAR) AS BoroughBlockLot, max(unitsres) AS units, max(cd) AS district FROM lots GROUP BY 1),
kinds AS (
  SELECT s.*, TaxBill, CurrentMarketTotalValue AS market, IsCondoProperty AS condo
  FROM bills JOIN sizes s USING (BoroughBlockLot)
  WHERE TaxBill IS NOT NULL AND CurrentMarketTotalValue > 0 AND units >= 4 AND district IS NOT NULL
    AND (IsCondoProperty OR BoroughBlockLot IN (SELECT CAST(parid AS VARCHAR) FROM snapshot
      WHERE regexp_full_match(bldg_class, 'C[1-579]|D[1-35-9]')))),
totals AS (
  SELECT district AS CommunityDistrict, CASE WHEN units <= 10 THEN 'small' ELSE 'large' END AS BuildingSize,
    count(*) FILTER (NOT condo) AS RentalBuildings, count(*) FILTER (condo) AS CondoBuildings,
    sum(TaxBill) FILTER (NOT condo) / sum(market) FILTER (NOT condo) AS RentalRate,
    sum(TaxBill) FILTER (condo) / sum(market) FILTER (condo) AS CondoRate
  FROM kinds GROUP BY 1, 2)
SELECT *, RentalRate - CondoRate AS RateGap FROM totals
"""

PERMIT_ADJUSTED_VALUES_SQL = """
WITH latest AS (
  SELECT * FROM assessments WHERE year IN (2025, 2026) AND period = 3
  QUALIFY row_number() OVER (PARTITION BY parid, year ORDER BY extracrdt DESC NULLS LAST,
    curmkttot DESC NULLS LAST, condo_number DESC NULLS LAST) = 1),
keyed AS (
  SELECT *, CAST(coalesce(first_value(condo_number) OVER (PARTITION BY parid ORDER BY year DESC), parid) AS VARCHAR) AS k
  FROM latest),
jobs AS (
  SELECT DISTINCT job_id, bbl, declared_cost FROM building_permits
  WHERE job_type IN ('NB', 'A1') AND completed_at >= TIMESTAMP '2025-01-05' AND completed_at < TIMESTAMP '2026-01-05'),
costs AS (
  SELECT k, sum(declared_cost) AS cost FROM jobs JOIN (SELECT DISTINCT parid, k FROM keyed) ON bbl = parid GROUP BY k),
totals AS (
  SELECT k AS PropertyGroupKey, CAST(sum(curmkttot) FILTER (year = 2025) AS BIGINT) AS MarketBefore,
    CAST(sum(curmkttot) FILTER (year = 2026) AS BIGINT) AS MarketAfter,
    CAST(coalesce(any_value(cost), 0) AS BIGINT) AS ConstructionValue
  FROM keyed LEFT JOIN costs USING (k) GROUP BY k)
SELECT *, MarketAfter - ConstructionValue AS AdjustedMarketAfter,
  MarketAfter - ConstructionValue - MarketBefore AS ReassessmentChange,
  (MarketAfter - ConstructionValue) / nullif(MarketBefore, 0) AS ReassessmentRatio FROM totals
"""

COMPARABLE_PROPERTY_RATES_SQL = _BILLS + """, places AS (
  SELECT CAST(bbl AS VARCHAR) AS BoroughBlockLot, max(latitude) AS lat, max(longitude) AS lon FROM lots
  WHERE latitude BETWEEN 40.40309 AND 41.20 AND longitude BETWEEN -74.47253 AND -73.56091 GROUP BY 1),
located AS (
  SELECT PropertyGroupKey AS k, ComponentPropertyBoroughBlockLots, BoroughBlockLot, EffectiveTaxRate AS rate,
    CurrentMarketTotalValue AS v, radians(lat) AS lat, radians(lon) AS lon
  FROM bills JOIN places USING (BoroughBlockLot) WHERE EffectiveTaxRate IS NOT NULL AND CurrentMarketTotalValue > 0),
near AS (
  SELECT a.k, count(*) AS n, median(b.rate) AS m FROM located a JOIN located b
    ON a.k <> b.k AND 10 * b.v BETWEEN 9 * a.v AND 11 * a.v
    AND 12742000 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= 500
  GROUP BY a.k)
SELECT ComponentPropertyBoroughBlockLots, BoroughBlockLot, rate AS EffectiveTaxRate, coalesce(n, 0) AS Comparables,
  round(m, 9) AS MedianRate, round(rate - m, 9) AS RateGap
FROM located LEFT JOIN near USING (k)
"""
