"""The bills as map tiles, so that a map can show tax burden without loading each property."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.functions.display import rate_band_color, rate_band_index
from parceltax.plans.comparisons import lot_places
from parceltax.plans.estimate import BILL_MEMBERS_SQL, bills
from parceltax.sources.catalog import publish
from parceltax.sources.tables import read_table

#: The map's lowest zoom level, and the deepest that has tiles.
ZOOMS = (13, 19)


def tile_totals(placed: DataFrame, zooms: tuple[int, int] = ZOOMS) -> DataFrame:
    """Totals of the bills (with ``_lat, _lon``) in each Web Mercator tile of each zoom level.

    Bills are added up by the smallest tiles first. A tile's number at a lower zoom is that number
    without its last bits, so all levels come from those few totals.
    """
    low, high = zooms
    side = float(2**high)
    bill, value = F.col("TaxBill").cast("decimal(38,2)"), F.col("CurrentMarketTotalValue")
    both = bill.isNotNull() & value.isNotNull()
    smallest = placed.groupBy(
        F.floor((F.col("_lon") + 180) / 360 * side).alias("_x"),
        F.floor((1 - F.asinh(F.tan(F.radians("_lat"))) / math.pi) / 2 * side).alias("_y"),
    ).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_value"), F.sum(bill).alias("_bill"),
        F.sum(F.when(both, bill)).alias("_billed"), F.sum(F.when(both, value)).alias("_taxed"),
    )
    levels = smallest.withColumn("Zoom", F.explode(F.sequence(F.lit(low), F.lit(high))))
    number = lambda name: F.expr(f"shiftright({name}, {high} - Zoom)")
    totals = levels.groupBy("Zoom", number("_x").alias("TileX"), number("_y").alias("TileY")).agg(
        F.sum("_n").alias("Properties"), F.sum("_value").alias("MarketValue"), F.sum("_bill").cast("double").alias("TotalTaxBill"),
        F.try_divide(F.sum("_billed").cast("double"), F.sum("_taxed")).alias("AggregateRate"),
    )
    return totals.withColumn("Color", rate_band_color(rate_band_index(F.col("AggregateRate"))))


def map_tiles(spark: SparkSession, data_dir: str, namespace: str = "propertytax", table: str = "map_tiles") -> DataFrame:
    """Store the tiles of every zoom level as ``namespace.table``, replacing the previous version, and
    return the stored rows. Bills without a place on the map are left out."""
    placed = bills(spark, data_dir).select("BoroughBlockLot", "TaxBill", "CurrentMarketTotalValue").join(
        lot_places(read_table(spark, data_dir, "lots")), "BoroughBlockLot")
    publish(tile_totals(placed), table, namespace)
    return spark.table(f"`{namespace}`.`{table}`")


# ------------------------------------------------------------------ oracle SQL

MAP_TILES_SQL = "WITH" + BILL_MEMBERS_SQL + """, places AS (
  SELECT CAST(bbl AS VARCHAR) AS BoroughBlockLot, max(latitude) AS lat, max(longitude) AS lon FROM lots
  WHERE latitude BETWEEN 40.40309 AND 41.20 AND longitude BETWEEN -74.47253 AND -73.56091 GROUP BY 1),
tiles AS (
  SELECT CAST(z AS INTEGER) AS Zoom, CAST(floor((lon + 180) / 360 * 2 ** z) AS BIGINT) AS TileX,
    CAST(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** z) AS BIGINT) AS TileY, TaxBill AS b, CurrentMarketTotalValue AS v
  FROM properties JOIN places USING (BoroughBlockLot), range(13, 20) levels(z) WHERE Longitude IS NOT NULL),
totals AS (
  SELECT Zoom, TileX, TileY, count(*) AS Properties, CAST(sum(v) AS BIGINT) AS MarketValue, CAST(sum(b) AS DOUBLE) AS TotalTaxBill,
    CAST(sum(b) FILTER (v IS NOT NULL) AS DOUBLE) / nullif(CAST(sum(v) FILTER (b IS NOT NULL) AS DOUBLE), 0) AS AggregateRate
  FROM tiles GROUP BY ALL)
SELECT *, CASE WHEN AggregateRate IS NULL OR AggregateRate <= 0 OR AggregateRate > 1 THEN '#000000'
  WHEN AggregateRate <= 0.003 THEN '#137900' WHEN AggregateRate <= 0.007 THEN '#449500' WHEN AggregateRate <= 0.010 THEN '#83B000'
  WHEN AggregateRate <= 0.015 THEN '#CAC600' WHEN AggregateRate <= 0.025 THEN '#E3A100' WHEN AggregateRate <= 0.035 THEN '#E86610'
  WHEN AggregateRate <= 0.045 THEN '#ED3020' ELSE '#F12F4D' END AS Color
FROM totals
"""
