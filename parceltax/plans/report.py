"""The property detail report, map layers and lookups over the bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.functions import display
from parceltax.plans.estimate import BILL_MEMBERS_SQL, bills
from parceltax.plans.ranking import (
    BAND_INDEX_SQL,
    BAND_COLORS_SQL,
    CLASS_BREAKPOINTS_CTE_SQL,
    class_breakpoints,
    with_comparison,
    with_percentile,
    with_rate_band,
)
from parceltax.session import stable
from parceltax.sources.tables import read_table

# Bases of the two links in the report: the finance record takes the BBL,
# the zoning map takes borough/block/lot.
FINANCE_BASE = "https://finance.example/parcel?pin="
ZONING_BASE = "https://zoning.example/lot/"

# The map's allowed area (inclusive).
MAP_BOUNDS = {"south": 40.40309, "north": 41.20, "west": -74.47253, "east": -73.56091}


def with_links(bills_df: DataFrame, finance_base: str = FINANCE_BASE,
               zoning_base: str = ZONING_BASE) -> DataFrame:
    """Add Borough, Block, Lot (zeros kept) and the two links."""
    bbl = F.col("BoroughBlockLot")
    boro, block, lot = display.bbl_parts(bbl)
    return (
        bills_df.withColumn("Borough", boro).withColumn("Block", block).withColumn("Lot", lot)
        .withColumn("FinanceLink", F.concat(F.lit(finance_base), bbl))
        .withColumn("ZoningLink", F.concat(F.lit(zoning_base), F.concat_ws("/", boro, block, lot)))
        .withColumn("ZoningLink", F.when(bbl.isNotNull(), F.col("ZoningLink")))
    )


def with_display_amounts(bills_df: DataFrame) -> DataFrame:
    """Add the market value, bill and rate as the report writes them."""
    return (
        bills_df.withColumn("MarketValueText", display.dollars_text(F.col("CurrentMarketTotalValue")))
        .withColumn("TaxBillText", display.dollars_text(F.col("TaxBill")))
        .withColumn("RateText", display.percent_text(F.col("EffectiveTaxRate")))
    )


def within_bounds(bills_df: DataFrame, south: float, north: float, west: float,
                  east: float) -> DataFrame:
    """Bills whose point lies in the box, edges included; NULL points out."""
    lat, lon = F.col("Latitude"), F.col("Longitude")
    return bills_df.where(lat.between(south, north) & lon.between(west, east))


def styled(bills_df: DataFrame, zoom: float, touch: bool, selected: str | None) -> DataFrame:
    """Add marker colour, radius and opacity for one zoom level, device and
    selected BBL (exact text; NULL never matches)."""
    radius = display.marker_radius(zoom, touch)
    chosen = F.coalesce(F.col("BoroughBlockLot") == F.lit(selected), F.lit(False)) \
        if selected is not None else F.lit(False)
    return (
        with_rate_band(bills_df)
        .withColumn("PointRadius", F.when(chosen, F.lit(radius * 2)).otherwise(F.lit(radius)))
        .withColumn("FillOpacity", F.when(chosen, F.lit(display.SELECTED_FILL_OPACITY))
                    .otherwise(F.lit(display.FILL_OPACITY)))
    )


def report(bills_df: DataFrame, breakpoints: DataFrame | None = None,
           finance_base: str = FINANCE_BASE, zoning_base: str = ZONING_BASE) -> DataFrame:
    """The detail report of every bill, as columns (no markup).

    Without ``breakpoints`` they are computed from the same bills, which are
    then checkpointed first so the estimate runs once for both uses.
    """
    if breakpoints is None:
        bills_df = stable(bills_df)
        breakpoints = class_breakpoints(bills_df)
    ranked = with_comparison(with_percentile(bills_df, breakpoints))
    full = with_links(with_display_amounts(with_rate_band(ranked)), finance_base, zoning_base)
    return full.select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot", "Address", "OwnerName",
        "TaxClass", display.class_description(F.col("TaxClass")).alias("ClassDescription"),
        "MarketValueText", "TaxBillText", "RateText", F.col("BandColor").alias("RateColor"),
        "ComparisonText", "ComparisonColor", "FinanceLink", "ZoningLink",
    )


def lookup(bills_df: DataFrame, bbls: DataFrame, bbl_col: str = "bbl") -> DataFrame:
    """Bills whose BoroughBlockLot equals one of the given texts exactly,
    each once.  The ids are de-duplicated first (map-side), so a property
    clicked millions of times costs one row per task."""
    ids = bbls.select(F.col(bbl_col).alias("BoroughBlockLot")).where(
        F.col("BoroughBlockLot").isNotNull()
    ).distinct()
    return bills_df.join(ids, "BoroughBlockLot", "left_semi")


# ------------------------------------------------------------------ jobs

def property_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail report of every property."""
    return report(bills(spark, data_dir))


def parcel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bill's BBL split into parts, with its two links."""
    return with_links(bills(spark, data_dir)).select(
        "ComponentPropertyBoroughBlockLots", "Borough", "Block", "Lot", "FinanceLink",
        "ZoningLink",
    )


def class_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bill's tax class in words."""
    return bills(spark, data_dir).select(
        "ComponentPropertyBoroughBlockLots", "TaxClass",
        display.class_description(F.col("TaxClass")).alias("ClassDescription"),
    )


def formatted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bill's value, bill and rate as text."""
    return with_display_amounts(bills(spark, data_dir)).select(
        "ComponentPropertyBoroughBlockLots", "MarketValueText", "TaxBillText", "RateText"
    )


def bounds_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills inside the map's allowed area."""
    return within_bounds(bills(spark, data_dir), **MAP_BOUNDS).select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot", "Latitude", "Longitude"
    )


def map_layer(spark: SparkSession, data_dir: str, zoom: float = 18.25, touch: bool = True,
              selected: str | None = "1009907501") -> DataFrame:
    """Every bill styled as a map point."""
    s = styled(bills(spark, data_dir), zoom, touch, selected)
    return s.select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot",
        F.col("BandColor").alias("FillColor"), F.col("BandColor").alias("StrokeColor"),
        "PointRadius", "FillOpacity",
        F.lit(display.STROKE_WEIGHT).cast("int").alias("StrokeWeight"),
        F.lit(display.STROKE_OPACITY).alias("StrokeOpacity"),
    )


def viewport_layer(spark: SparkSession, data_dir: str, south: float = 40.70,
                   north: float = 40.80, west: float = -74.02, east: float = -73.93,
                   zoom: float = 17.5, touch: bool = False,
                   selected: str | None = "1009907501") -> DataFrame:
    """The styled points of one map view."""
    inside = within_bounds(bills(spark, data_dir), south, north, west, east)
    return styled(inside, zoom, touch, selected).select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot",
        F.col("BandColor").alias("Color"), "PointRadius", "FillOpacity",
    )


def property_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bills of the properties users clicked."""
    clicks = read_table(spark, data_dir, "map_requests").where(F.col("kind") == "click")
    return lookup(bills(spark, data_dir), clicks).select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot", "TaxBill", "EffectiveTaxRate"
    )


# ------------------------------------------------------------------ oracle SQL

_BILLS = "WITH" + BILL_MEMBERS_SQL + ", bills AS (SELECT * FROM properties WHERE Longitude IS NOT NULL)\n"

PARCEL_LINKS_SQL = _BILLS + """
SELECT ComponentPropertyBoroughBlockLots, substr(BoroughBlockLot, 1, 1) AS Borough,
  substr(BoroughBlockLot, 2, 5) AS Block, substr(BoroughBlockLot, 7, 4) AS Lot,
  'https://finance.example/parcel?pin=' || BoroughBlockLot AS FinanceLink,
  'https://zoning.example/lot/' || substr(BoroughBlockLot, 1, 1) || '/' || substr(BoroughBlockLot, 2, 5)
    || '/' || substr(BoroughBlockLot, 7, 4) AS ZoningLink
FROM bills
"""

CLASS_DESCRIPTIONS_SQL = _BILLS + """
SELECT ComponentPropertyBoroughBlockLots, TaxClass,
  CASE TaxClass WHEN 1 THEN 'Residential with up to three units'
    WHEN 2 THEN 'Residential with four or more units' WHEN 3 THEN 'Utilities'
    WHEN 4 THEN 'Commercial or industrial' END AS ClassDescription
FROM bills
"""

_MARKET_TEXT = """CASE WHEN CurrentMarketTotalValue IS NULL THEN NULL ELSE
    CASE WHEN CurrentMarketTotalValue < 0 THEN '-' ELSE '' END || '$'
    || format('{:,}', abs(CurrentMarketTotalValue)) END"""

_BILL_TEXT = """CASE WHEN TaxBill IS NULL THEN NULL ELSE
    CASE WHEN round(CAST(TaxBill AS DECIMAL(38,2)), 0) < 0 THEN '-' ELSE '' END || '$'
    || format('{:,}', CAST(abs(round(CAST(TaxBill AS DECIMAL(38,2)), 0)) AS HUGEINT)) END"""

_RATE_TEXT = r"""CASE WHEN EffectiveTaxRate IS NULL OR isnan(EffectiveTaxRate) THEN '0.0%' ELSE
    regexp_replace(regexp_replace(CAST(round(CAST(EffectiveTaxRate AS DECIMAL(38,10)) * 100, 2) AS VARCHAR),
      '(\.[0-9]*?)0+$', '\1'), '\.$', '') || '%' END"""

FORMATTED_AMOUNTS_SQL = _BILLS + f"""
SELECT ComponentPropertyBoroughBlockLots, {_MARKET_TEXT} AS MarketValueText,
  {_BILL_TEXT} AS TaxBillText, {_RATE_TEXT} AS RateText
FROM bills
"""

BOUNDS_FILTER_SQL = _BILLS + """
SELECT ComponentPropertyBoroughBlockLots, BoroughBlockLot, Latitude, Longitude FROM bills
WHERE Latitude BETWEEN 40.40309 AND 41.20 AND Longitude BETWEEN -74.47253 AND -73.56091
"""

MAP_LAYER_SQL = _BILLS + f"""
SELECT ComponentPropertyBoroughBlockLots, BoroughBlockLot,
  {BAND_COLORS_SQL}[{BAND_INDEX_SQL}] AS FillColor, {BAND_COLORS_SQL}[{BAND_INDEX_SQL}] AS StrokeColor,
  CASE WHEN BoroughBlockLot = '1009907501' THEN 14.0 ELSE 7.0 END AS PointRadius,
  CASE WHEN BoroughBlockLot = '1009907501' THEN 0.8 ELSE 0.3 END AS FillOpacity,
  2 AS StrokeWeight, 1.0 AS StrokeOpacity
FROM bills
"""

VIEWPORT_LAYER_SQL = _BILLS + f"""
SELECT ComponentPropertyBoroughBlockLots, BoroughBlockLot,
  {BAND_COLORS_SQL}[{BAND_INDEX_SQL}] AS Color,
  CASE WHEN BoroughBlockLot = '1009907501' THEN 6.0 ELSE 3.0 END AS PointRadius,
  CASE WHEN BoroughBlockLot = '1009907501' THEN 0.8 ELSE 0.3 END AS FillOpacity
FROM bills
WHERE Latitude BETWEEN 40.70 AND 40.80 AND Longitude BETWEEN -74.02 AND -73.93
"""

PROPERTY_LOOKUP_SQL = _BILLS + """
SELECT ComponentPropertyBoroughBlockLots, BoroughBlockLot, TaxBill, EffectiveTaxRate FROM bills
WHERE BoroughBlockLot IN (SELECT bbl FROM map_requests WHERE kind = 'click' AND bbl IS NOT NULL)
"""

PROPERTY_REPORT_SQL = _BILLS + "," + CLASS_BREAKPOINTS_CTE_SQL + f""",
positioned AS (
  SELECT b.*, CASE WHEN b.EffectiveTaxRate IS NOT NULL AND q.Breakpoints IS NOT NULL THEN
      len(list_filter(q.Breakpoints, lambda x: x < b.EffectiveTaxRate)) / 101.0 * 100.0 END AS p
  FROM bills b LEFT JOIN breakpoints q ON q.TaxClass = b.TaxClass),
compared AS (
  SELECT *, CASE WHEN p < 50 THEN 'lower' WHEN p IS NOT NULL THEN 'higher' END AS cmp,
    CAST(CASE WHEN p < 50 THEN round(CAST(100 - p AS DECIMAL(20,10)), 0)
              ELSE round(CAST(p AS DECIMAL(20,10)), 0) END AS INTEGER) AS share
  FROM positioned)
SELECT ComponentPropertyBoroughBlockLots, BoroughBlockLot, Address, OwnerName, TaxClass,
  CASE TaxClass WHEN 1 THEN 'Residential with up to three units'
    WHEN 2 THEN 'Residential with four or more units' WHEN 3 THEN 'Utilities'
    WHEN 4 THEN 'Commercial or industrial' END AS ClassDescription,
  {_MARKET_TEXT} AS MarketValueText, {_BILL_TEXT} AS TaxBillText, {_RATE_TEXT} AS RateText,
  {BAND_COLORS_SQL}[{BAND_INDEX_SQL}] AS RateColor,
  cmp || ' than ' || CAST(share AS VARCHAR) || '%' AS ComparisonText,
  CASE WHEN cmp = 'lower' THEN '#137900' WHEN cmp = 'higher' THEN '#F12F4D' END AS ComparisonColor,
  'https://finance.example/parcel?pin=' || BoroughBlockLot AS FinanceLink,
  'https://zoning.example/lot/' || substr(BoroughBlockLot, 1, 1) || '/' || substr(BoroughBlockLot, 2, 5)
    || '/' || substr(BoroughBlockLot, 7, 4) AS ZoningLink
FROM compared
"""

CLICKED_BILLS_SQL = _BILLS + """,
clicks AS (SELECT DISTINCT request_id, session_id, event_time, bbl FROM map_requests WHERE kind = 'click')
SELECT c.request_id, c.session_id, c.event_time, c.bbl, b.BoroughBlockLot, b.TaxBill,
  b.EffectiveTaxRate
FROM clicks c LEFT JOIN bills b ON b.BoroughBlockLot = c.bbl
"""
