"""Parsing district boundaries from WKT text."""

from __future__ import annotations

from parceltax.operators.spatial import load_boundaries
from parceltax.sources.tables import SCHEMAS


def test_wkt_variants(spark):
    rows = [
        (1, "MULTIPOLYGON (((0 0, 4 0, 4 3, 0 3, 0 0)), ((10 10, 11 10, 11 11, 10 10)))"),
        (2, "  polygon((0 0,2 0,2 2,0 2,0 0),(0.5 0.5, 1 0.5, 1 1, 0.5 0.5))  "),
        (3, "MultiPolygon(((-74.1 40.5, -73.9 40.5, -73.9 40.7, -74.1 40.5)))"),
        (4, "POINT (1 2)"),
        (5, "POLYGON ((0 0 1, 1 0 1, 1 1 1, 0 0 1))"),
        (6, "POLYGON EMPTY"),
        (7, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0))"),
        (8, "not a shape"),
        (9, "POLYGON ((1e-3 2.5E1, 3 4, 5 6, 1e-3 2.5E1))"),
        (10, "POLYGON ((.5 0., +1 -.25, 01 2.e1, .5 0.))"),
        (11, "POLYGON ((1 2, 3 . , 5 6, 1 2))"),
        (12, "POLYGON ((1 2, 3, 5 6, 1 2))"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["districts"])
    got = {r["AssemblyDistrictNumber"]: tuple(r)[1:] for r in load_boundaries(df).collect()}
    assert got[1] == (2, 2, 9, 0.0, 11.0, 0.0, 11.0)
    assert got[2] == (1, 2, 9, 0.0, 2.0, 0.0, 2.0)
    assert got[3] == (1, 1, 4, -74.1, -73.9, 40.5, 40.7)
    assert got[9] == (1, 1, 4, 0.001, 5.0, 4.0, 25.0)
    assert got[10] == (1, 1, 4, 0.5, 1.0, -0.25, 20.0)
    for bad in (4, 5, 6, 7, 8, 11, 12):
        assert got[bad] == (None,) * 7, bad
