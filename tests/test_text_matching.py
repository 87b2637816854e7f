"""Letter case in address search, white space in boundaries, and results on any file system."""

from __future__ import annotations

import math
import random

import pytest

from parceltax.operators.search import nearest_cells, search_addresses
from parceltax.operators.spatial import load_boundaries, locate_points
from parceltax.streaming import requests


@pytest.mark.parametrize("typed", ["ΟΔΟΣ", "οδοσ", "οδος", "Οδοσα 1", " ΟΔΟΣΑ"])
def test_any_letter_case_finds_the_lot(spark, typed):
    lots = spark.createDataFrame([(1, "ΟΔΟΣΑ 1", "MN", 40.7, -74.0)],
                                 "bbl long, address string, borough string, latitude double, longitude double")
    queries = spark.createDataFrame([(5, typed, None, None)],
                                    "query_id long, text string, focus_lat double, focus_lon double")
    assert [r["BoroughBlockLot"] for r in search_addresses(queries, lots).collect()] == ["1"]


@pytest.mark.parametrize("before", ["\t", "\n ", "\r\n"])
def test_white_space_around_a_boundary(spark, before):
    districts = spark.createDataFrame([(7, f"{before}polygon\t((0 0, 1 0, 1 1, 0 1, 0 0)){before}")],
                                      "assembly_district long, the_geom string")
    assert load_boundaries(districts).first()["Vertices"] == 5
    points = spark.createDataFrame([(0.5, 0.5)], "longitude double, latitude double")
    assert locate_points(points, districts, band_height=0.1).first()["districts"] == [7]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_results_are_read_by_any_form_of_path(spark, tmp_path, prefix):
    output = f"{prefix}{tmp_path}/answers"
    assert requests.read_search_results(spark, output).count() == 0
    row = [(1, 1, "1000010001", "1 MAIN ST, MN")]
    spark.createDataFrame(row, "request_id long, HitRank int, BoroughBlockLot string, Label string").write.parquet(f"{output}/batch=0")
    assert requests.read_search_results(spark, output).count() == 1


def test_landed_text_without_line_breaks_is_read_by_several_tasks(spark, tmp_path):
    from parceltax.sources.text import load_csv

    path = tmp_path / "rows.csv"
    path.write_text("id,name\n" + "".join(f'{k},"a, {k}"\n' for k in range(20_000)))
    whole, split = (load_csv(spark, str(path), "id long, name string", multi_line=m) for m in (True, False))
    assert whole.rdd.getNumPartitions() == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert load_csv(spark, str(path), "id long, name string", multi_line=False).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(whole.collect()) == sorted(split.collect())


def test_a_popular_text_typed_from_many_places(spark):
    """The nearest lots of each place equal those found by measuring every lot, though only
    cells near the place are looked into."""
    rng = random.Random(5)
    lots = [(k, f"MAIN ST {k % 50}", "MN", 40.5 + rng.random() / 2, -74.2 + rng.random() / 2) for k in range(1500)]
    lots += lots[:40] + [(9000 + k, "MAIN ST 7", "QN", 40.7, -73.9) for k in range(15)]  # repeated rows and ties
    lots += [(9900, "MAIN ST", "BK", math.nan, -74.0), (9901, "MAIN ROAD", "BK", -33.9, 179.999)]
    places = [(k, "main st" if k % 4 else "main r", 40.4 + rng.random(), -74.5 + rng.random()) for k in range(60)]
    places += [(60, "MAIN ST", 40.7, -73.9), (61, "main", -33.9, -179.999), (62, "main st", None, -74.0), (63, "main", None, None)]
    lot_table = spark.createDataFrame(lots, "bbl long, address string, borough string, latitude double, longitude double")
    queries = spark.createDataFrame(places, "query_id long, text string, focus_lat double, focus_lon double")

    def metres(lat1, lon1, lat2, lon2):
        if math.isnan(lat2):
            return math.inf
        a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
        return 2 * 6371008.8 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))

    expected = []
    for query_id, text, lat, lon in places:
        found = [(0.0 if lat is None else round(metres(lat, lon, y, x), 6), str(bbl))
                 for bbl, address, _, y, x in lots if address.lower().startswith(text.lower())]
        expected += [(query_id, rank, bbl) for rank, (_, bbl) in enumerate(sorted(found)[:10], 1)]
    hits = search_addresses(queries, lot_table).select("query_id", "HitRank", "BoroughBlockLot")
    assert sorted(map(tuple, hits.collect())) == expected


def test_a_place_looks_only_into_cells_that_can_hold_its_nearest_lots(spark):
    # made-up matches: one lot in each of 400 cells
    matches = spark.range(400).selectExpr(
        "'MAIN' _q", "40.5 + 0.01D * (id % 20) AS Latitude", "-74.0 + 0.01D * floor(id / 20) AS Longitude")
    matches = matches.selectExpr("*", "Latitude AS _clat", "Longitude AS _clon")
    place = spark.createDataFrame([("MAIN", 40.6, -73.9)], "_q string, _flat double, _flon double")
    assert 5 <= nearest_cells(place, matches, 5).count() < 12
