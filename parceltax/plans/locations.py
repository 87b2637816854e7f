"""A place on the map for every property, also where its lots have no usable point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.functions.ids import as_text, property_group_key
from parceltax.plans.report import MAP_BOUNDS
from parceltax.sources.tables import extract_assessments, read_table


def on_map(latitude: Column, longitude: Column) -> Column:
    return latitude.between(MAP_BOUNDS["south"], MAP_BOUNDS["north"]) & longitude.between(MAP_BOUNDS["west"], MAP_BOUNDS["east"])


def property_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's place and where it comes from.

    The first of these that lies on the map: its lots' points (``lot``), the same with latitude and
    longitude exchanged (``swapped``), and the middle of all lots in the tax block of its smallest
    parcel (``block``). Else the source is ``none``.
    """
    lots = read_table(spark, data_dir, "lots").select("bbl", F.col("latitude").alias("y"), F.col("longitude").alias("x"))
    y, x = F.col("y"), F.col("x")
    right, swapped = on_map(y, x), on_map(x, y)
    points = lots.where(right | swapped).groupBy(F.col("bbl").alias("parid")).agg(
        F.max(F.when(right, y)).alias("_y"), F.max(F.when(right, x)).alias("_x"),
        F.max(F.when(swapped, x)).alias("_y2"), F.max(F.when(swapped, y)).alias("_x2"))
    parcels = extract_assessments(read_table(spark, data_dir, "assessments")).select("parid", property_group_key().alias("PropertyGroupKey"))
    placed = parcels.join(points, "parid", "left").groupBy("PropertyGroupKey").agg(
        F.min("parid").alias("_first"), *[F.max(name).alias(name) for name in ("_y", "_x", "_y2", "_x2")]
    ).withColumn("_block", F.when(F.coalesce("_y", "_y2").isNull(), F.substring(as_text("_first"), 1, 6)))
    blocks = lots.where(right).groupBy(F.substring(as_text("bbl"), 1, 6).alias("_block")).agg(F.median("y").alias("_y3"), F.median("x").alias("_x3"))
    source = F.when(F.col("_y").isNotNull(), "lot").when(F.col("_y2").isNotNull(), "swapped").when(F.col("_y3").isNotNull(), "block")
    return placed.join(blocks, "_block", "left").select(
        "PropertyGroupKey", F.coalesce("_y", "_y2", "_y3").alias("Latitude"), F.coalesce("_x", "_x2", "_x3").alias("Longitude"),
        F.coalesce(source, F.lit("none")).alias("PlaceSource"))


# ------------------------------------------------------------------ oracle SQL

PROPERTY_LOCATIONS_SQL = """
WITH parcels AS (
  SELECT DISTINCT parid, CAST(coalesce(condo_number, parid) AS VARCHAR) AS k FROM assessments WHERE year = 2026 AND period = 3),
points AS (
  SELECT bbl, latitude AS y, longitude AS x, 1 AS source FROM lots UNION ALL SELECT bbl, longitude, latitude, 2 FROM lots),
good AS (SELECT * FROM points WHERE y BETWEEN 40.40309 AND 41.20 AND x BETWEEN -74.47253 AND -73.56091),
found AS (
  SELECT k, source, max(y) AS y, max(x) AS x FROM parcels JOIN good ON bbl = parid GROUP BY ALL
  UNION ALL
  SELECT k, 3, median(y), median(x) FROM (SELECT k, min(parid) AS parid FROM parcels GROUP BY k) p
  JOIN good g ON g.source = 1 AND left(CAST(bbl AS VARCHAR), 6) = left(CAST(parid AS VARCHAR), 6) GROUP BY k),
best AS (SELECT k, min(source) AS source, arg_min(y, source) AS y, arg_min(x, source) AS x FROM found GROUP BY k)
SELECT k AS PropertyGroupKey, y AS Latitude, x AS Longitude,
  CASE source WHEN 1 THEN 'lot' WHEN 2 THEN 'swapped' WHEN 3 THEN 'block' ELSE 'none' END AS PlaceSource
FROM (SELECT DISTINCT k FROM parcels) LEFT JOIN best USING (k)
"""
