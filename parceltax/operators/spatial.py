"""District boundaries and the point-in-district join.

Plan at scale: the boundary table is fixed (one row per district) while lots
grow with the city.  Boundaries are cut into horizontal bands of
``band_height`` degrees; each band row holds every edge whose y-span meets the
band.  A lot joins the single band row of its latitude (an equi-join, so no
nested loop), and the containment test runs on that row's edges.

A grid-cell index spares most lots that test: an occupied cell that no edge comes near lies wholly inside the same districts,
so it is resolved once from its centre and its lots take the answer from an
equi-join.  Spark chooses how to join both helper tables by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parceltax.functions.geometry import (
    closed_ring,
    crossed_keys,
    inside_keys,
    near_edges,
    parse_parts,
    parts_vertices,
    ring_edges,
    touched_keys,
    well_formed,
    wkt_json,
)
from parceltax.functions.ids import as_text
from parceltax.session import stable

# Default band height in degrees of latitude.
BAND_HEIGHT = 0.002


def parse_boundaries(districts: DataFrame, id_col: str = "assembly_district",
                     wkt_col: str = "the_geom") -> DataFrame:
    """``(AssemblyDistrictNumber, parts)``: WKT parsed into nested arrays,
    NULL ``parts`` when it cannot be parsed."""
    as_json = districts.select(
        F.col(id_col).alias("AssemblyDistrictNumber"), wkt_json(F.col(wkt_col)).alias("_json")
    )
    parsed = as_json.select("AssemblyDistrictNumber", parse_parts(F.col("_json")).alias("_parts"))
    return parsed.select(
        "AssemblyDistrictNumber",
        F.when(well_formed(F.col("_parts")), F.col("_parts")).alias("parts"),
    )


def load_boundaries(districts: DataFrame, id_col: str = "assembly_district",
                    wkt_col: str = "the_geom") -> DataFrame:
    """One row per district with its part, ring and vertex counts and bounds;
    all NULL for a boundary that cannot be parsed."""
    parsed = parse_boundaries(districts, id_col, wkt_col)
    parts = F.col("parts")
    verts = parts_vertices(parts)
    ok = parts.isNotNull()
    return parsed.select(
        "AssemblyDistrictNumber",
        F.when(ok, F.size(parts)).cast("int").alias("Polygons"),
        F.when(ok, F.size(F.flatten(parts))).cast("int").alias("Rings"),
        F.when(ok, F.size(verts)).cast("bigint").alias("Vertices"),
        F.array_min(F.transform(verts, lambda v: v[0])).alias("MinLon"),
        F.array_max(F.transform(verts, lambda v: v[0])).alias("MaxLon"),
        F.array_min(F.transform(verts, lambda v: v[1])).alias("MinLat"),
        F.array_max(F.transform(verts, lambda v: v[1])).alias("MaxLat"),
    )


def boundary_edges(districts: DataFrame, id_col: str = "assembly_district",
                   wkt_col: str = "the_geom") -> DataFrame:
    """One row per boundary edge: district, part, coordinates and bounds."""
    parsed = parse_boundaries(districts, id_col, wkt_col).where(F.col("parts").isNotNull())
    parts = parsed.select("AssemblyDistrictNumber", F.posexplode("parts").alias("part", "rings"))
    rings = parts.select(
        "AssemblyDistrictNumber", "part", F.explode("rings").alias("ring")
    ).select("AssemblyDistrictNumber", "part", closed_ring(F.col("ring")).alias("ring"))
    pairs = rings.select(
        "AssemblyDistrictNumber", "part", F.explode(ring_edges(F.col("ring"))).alias("e")
    )
    edges = pairs.select(
        F.col("AssemblyDistrictNumber").alias("district"),
        F.col("part").cast("int").alias("part"),
        F.col("e")["0"][0].alias("x1"), F.col("e")["0"][1].alias("y1"),
        F.col("e")["1"][0].alias("x2"), F.col("e")["1"][1].alias("y2"),
    )
    return edges.where((F.col("y1") != F.col("y2")) | (F.col("x1") != F.col("x2")))


def band_index(edges: DataFrame, band_height: float = BAND_HEIGHT) -> DataFrame:
    """``(band, edges)``: each band's edges, an edge copied into every band
    its y-span meets."""
    h = F.lit(float(band_height))
    e = edges.select(
        "x1", "y1", "x2", "y2",
        F.least("x1", "x2").alias("minx"), F.greatest("x1", "x2").alias("maxx"),
        F.least("y1", "y2").alias("miny"), F.greatest("y1", "y2").alias("maxy"),
        F.struct(F.col("district").alias("d"), F.col("part").alias("p")).alias("k"),
    )
    banded = e.withColumn(
        "band",
        F.explode(F.sequence(
            F.floor(F.col("miny") / h).cast("long"), F.floor(F.col("maxy") / h).cast("long")
        )),
    )
    return banded.groupBy("band").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2", "minx", "maxx", "miny", "maxy", "k"))
        .alias("edges")
    )


def boundary_extent(edges: DataFrame, cell_size: float = BAND_HEIGHT) -> dict[str, int] | None:
    """Size facts of the boundaries, from one small aggregate: edge copies
    in the band table, and the range of grid cells their bounding box spans
    (``b0..b1`` bands, ``c0..c1`` columns).  ``None`` when there are no edges."""
    h = F.lit(float(cell_size))
    row = edges.select(
        F.sum(F.floor(F.greatest("y1", "y2") / h) - F.floor(F.least("y1", "y2") / h) + 1)
        .alias("copies"),
        F.floor(F.min(F.least("x1", "x2")) / h).alias("c0"),
        F.floor(F.max(F.greatest("x1", "x2")) / h).alias("c1"),
        F.floor(F.min(F.least("y1", "y2")) / h).alias("b0"),
        F.floor(F.max(F.greatest("y1", "y2")) / h).alias("b1"),
    ).first()
    if row["copies"] is None:
        return None
    return row.asDict()


def boundary_cells(edges: DataFrame, cell_size: float = BAND_HEIGHT) -> DataFrame:
    """``(_band, _col)`` of every grid cell within one cell of some edge's
    bounding box.  A cell outside this set has no edge anywhere near it, even
    allowing for rounding when a point's cell is computed."""
    h = F.lit(float(cell_size))
    spans = edges.select(
        (F.floor(F.least("x1", "x2") / h) - 1).alias("c0"),
        (F.floor(F.greatest("x1", "x2") / h) + 1).alias("c1"),
        (F.floor(F.least("y1", "y2") / h) - 1).alias("b0"),
        (F.floor(F.greatest("y1", "y2") / h) + 1).alias("b1"),
    )
    rows = spans.select(F.explode(F.sequence("b0", "b1")).alias("_band"), "c0", "c1")
    return rows.select("_band", F.explode(F.sequence("c0", "c1")).alias("_col")).distinct()


def _contained(df: DataFrame, bands: DataFrame, px: Column, py: Column,
               band_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: districts containing (px, py), tested edge by edge
    against the band row ``band_col`` names (NULL band: no test, NULL)."""
    joined = df.join(bands, df[band_col] == bands["band"], "left")
    near = joined.withColumn("_near", near_edges(F.col("edges"), px, py))
    tested = near.withColumn("_crossed", crossed_keys(F.col("_near"), px, py)).withColumn(
        "_touched", touched_keys(F.col("_near"), px, py)
    )
    inside = tested.withColumn("_keys", inside_keys(F.col("_crossed"), F.col("_touched")))
    return inside.withColumn(
        out_col, F.array_sort(F.array_distinct(F.transform("_keys", lambda k: k["d"])))
    ).drop("band", "edges", "_near", "_crossed", "_touched", "_keys")


def interior_cell_districts(cells: DataFrame, edges: DataFrame, bands: DataFrame,
                            cell_size: float = BAND_HEIGHT) -> DataFrame:
    """``(_band, _col, _cell_districts)`` for each given cell that no edge
    comes near.  No boundary crosses such a cell, so every point in it lies
    in the same districts as the cell's centre, which is tested once."""
    h = float(cell_size)
    interior = cells.join(boundary_cells(edges, cell_size), ["_band", "_col"], "left_anti")
    centres = interior.select(
        "_band", "_col",
        ((F.col("_col") + 0.5) * F.lit(h)).alias("_cx"),
        ((F.col("_band") + 0.5) * F.lit(h)).alias("_cy"),
    ).withColumn("_cb", F.floor(F.col("_cy") / F.lit(h)))
    tested = _contained(centres, bands, F.col("_cx"), F.col("_cy"), "_cb", "_found")
    return tested.select(
        "_band", "_col", F.coalesce(F.col("_found"), F.array().cast("array<bigint>"))
        .alias("_cell_districts"),
    )


def locate_points(points: DataFrame, districts: DataFrame, lon_col: str = "longitude",
                  lat_col: str = "latitude", out_col: str = "districts",
                  band_height: float = BAND_HEIGHT) -> DataFrame:
    """Add ``out_col``: the ascending numbers of every district containing the
    point; empty when none does or a coordinate is NULL.  Row count and order
    of ``points`` are unchanged.

    Points are placed in grid cells of ``band_height`` degrees; points
    outside the boundaries' bounding box are in no district.  Occupied cells
    that no boundary comes near are resolved once each and their points take
    the districts from a plain equi-join, so only points in cells near a
    boundary are tested edge by edge against their band.
    """
    edges = stable(boundary_edges(districts))
    extent = boundary_extent(edges, band_height)
    empty = F.array().cast("array<bigint>")
    if extent is None:
        return points.withColumn(out_col, empty)
    bands = band_index(edges, band_height)
    h = F.lit(float(band_height))
    px, py = F.col(lon_col), F.col(lat_col)
    located = px.isNotNull() & py.isNotNull()
    keyed = points.withColumn(
        "_band", F.when(located, F.floor(py / h))
    ).withColumn("_col", F.when(located, F.floor(px / h)))
    in_box = F.col("_band").between(extent["b0"], extent["b1"]) & F.col("_col").between(
        extent["c0"], extent["c1"]
    )
    keyed = keyed.withColumn("_in_box", F.coalesce(in_box, F.lit(False)))
    cells = keyed.where("_in_box").select("_band", "_col").distinct()
    index = interior_cell_districts(cells, edges, bands, band_height)
    known = keyed.join(index, ["_band", "_col"], "left")
    pending = known.withColumn(
        "_test_band",
        F.when(F.col("_in_box") & F.col("_cell_districts").isNull(), F.col("_band")),
    )
    tested = _contained(pending, bands, px, py, "_test_band", "_found")
    return tested.withColumn(
        out_col, F.coalesce(F.col("_cell_districts"), F.col("_found"), empty)
    ).drop("_band", "_col", "_in_box", "_cell_districts", "_test_band", "_found")


def attach_districts(points: DataFrame, districts: DataFrame, lon_col: str = "longitude",
                     lat_col: str = "latitude", out_col: str = "AssemblyDistrict",
                     band_height: float = BAND_HEIGHT) -> DataFrame:
    """Left spatial join: one row per containing district, or one row with a
    NULL district when none contains the point.  Overlaps fan out."""
    located = locate_points(points, districts, lon_col, lat_col, "_districts", band_height)
    return located.withColumn(out_col, F.explode_outer("_districts")).drop("_districts")


def spatial_join(lots: DataFrame, districts: DataFrame) -> DataFrame:
    """Each lot row placed in the districts containing its point."""
    placed = attach_districts(lots.select("bbl", "longitude", "latitude"), districts)
    return placed.select(
        as_text("bbl").alias("BoroughBlockLot"),
        F.col("longitude").alias("Longitude"),
        F.col("latitude").alias("Latitude"),
        "AssemblyDistrict",
    )


def district_coverage_gaps(lots: DataFrame, districts: DataFrame) -> DataFrame:
    """Per borough: located lot rows, those no district contains, and the
    covered share."""
    located = lots.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    tested = locate_points(located.select("borough", "longitude", "latitude"), districts)
    return (
        tested.groupBy(F.col("borough").alias("Borough"))
        .agg(
            F.count(F.lit(1)).alias("LocatedRows"),
            F.count(F.when(F.size("districts") == 0, 1)).alias("UncoveredRows"),
        )
        .withColumn(
            "CoveredShare",
            (F.col("LocatedRows") - F.col("UncoveredRows")) / F.col("LocatedRows"),
        )
    )


def overlapping_district_hits(lots: DataFrame, districts: DataFrame) -> DataFrame:
    """Lot rows whose point two or more districts contain."""
    tested = locate_points(lots.select("bbl", "longitude", "latitude"), districts)
    return tested.where(F.size("districts") >= 2).select(
        as_text("bbl").alias("BoroughBlockLot"),
        F.col("longitude").alias("Longitude"),
        F.col("latitude").alias("Latitude"),
        F.size("districts").cast("int").alias("DistrictCount"),
        F.array_join(F.transform("districts", lambda d: d.cast("string")), "|").alias("Districts"),
    )
