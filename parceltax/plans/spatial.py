"""District boundary jobs: parsing, the point-in-district join and its
coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parceltax.operators import spatial
from parceltax.plans.estimate import BILL_MEMBERS_SQL
from parceltax.sources.tables import read_table


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's boundary parsed: parts, rings, vertices and bounds."""
    return spatial.load_boundaries(read_table(spark, data_dir, "districts"))


def spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lot row in every district containing its point, or NULL."""
    return spatial.spatial_join(
        read_table(spark, data_dir, "lots"), read_table(spark, data_dir, "districts")
    )


def district_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located lot rows no district contains, per borough."""
    return spatial.district_coverage_gaps(
        read_table(spark, data_dir, "lots"), read_table(spark, data_dir, "districts")
    )


def overlapping_district_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot rows inside two or more districts."""
    return spatial.overlapping_district_hits(
        read_table(spark, data_dir, "lots"), read_table(spark, data_dir, "districts")
    )


# ------------------------------------------------------------------ oracle SQL

LOAD_BOUNDARIES_SQL = "WITH" + BILL_MEMBERS_SQL + """,
verts AS (SELECT district, unnest(flatten(flatten(parts))) AS v FROM boundary_parts)
SELECT b.district AS AssemblyDistrictNumber, CAST(len(b.parts) AS INTEGER) AS Polygons,
  CAST(len(flatten(b.parts)) AS INTEGER) AS Rings, CAST(len(flatten(flatten(b.parts))) AS BIGINT) AS Vertices,
  (SELECT min(v[1]) FROM verts x WHERE x.district = b.district) AS MinLon,
  (SELECT max(v[1]) FROM verts x WHERE x.district = b.district) AS MaxLon,
  (SELECT min(v[2]) FROM verts x WHERE x.district = b.district) AS MinLat,
  (SELECT max(v[2]) FROM verts x WHERE x.district = b.district) AS MaxLat
FROM boundary_parts b
"""

SPATIAL_JOIN_SQL = "WITH" + BILL_MEMBERS_SQL + """
SELECT CAST(bbl AS VARCHAR) AS BoroughBlockLot, longitude AS Longitude, latitude AS Latitude,
  AssemblyDistrict FROM placed_lots
"""

DISTRICT_COVERAGE_GAPS_SQL = "WITH" + BILL_MEMBERS_SQL + """,
per_row AS (
  SELECT rid, any_value(borough) AS borough, count(AssemblyDistrict) AS n FROM placed_lots
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY rid)
SELECT borough AS Borough, count(*) AS LocatedRows, count(*) FILTER (WHERE n = 0) AS UncoveredRows,
  (count(*) - count(*) FILTER (WHERE n = 0)) / count(*) AS CoveredShare
FROM per_row GROUP BY borough
"""

OVERLAPPING_DISTRICT_HITS_SQL = "WITH" + BILL_MEMBERS_SQL + """
SELECT CAST(any_value(bbl) AS VARCHAR) AS BoroughBlockLot, any_value(longitude) AS Longitude,
  any_value(latitude) AS Latitude, CAST(count(*) AS INTEGER) AS DistrictCount,
  string_agg(CAST(AssemblyDistrict AS VARCHAR), '|' ORDER BY AssemblyDistrict) AS Districts
FROM placed_lots WHERE AssemblyDistrict IS NOT NULL GROUP BY rid HAVING count(*) >= 2
"""
