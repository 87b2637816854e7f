"""The estimate and its neighbours against the DuckDB statements on random
small tables with odd rows: repeated parcels and lots, NULL classes, values
and coordinates, lower-case class letters, units without lots, negative and
NULL abatements, other quarters and years, and points exactly on district
edges and vertices.  All rows are made up for the test.
"""

from __future__ import annotations

import os
import random
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from parceltax.plans import estimate, ranking, report, spatial, summaries
from parceltax.sources.tables import SCHEMAS
from tests.compare import assert_same, duck
from tests.test_golden_cases import DISTRICTS


def _tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    parids = [b * 1_000_000_000 + blk * 10_000 + lot
              for b in (1, 2, 3) for blk in (1, 2, 3) for lot in (1, 2, 1001, 1002, 7501)]
    condos = [None, None, None, 10001, 10002, 30001]
    classes = ["1", "1A", "2", "2a", "2C", "3", "4", "5", None]
    assessments = []
    for _ in range(160):
        parid = rng.choice(parids)
        condo = rng.choice(condos) if parid % 10_000 >= 1000 else None
        year, period = rng.choice([(2026, 3)] * 6 + [(2025, 3), (2026, 1)])
        value = rng.choice([0, 1000, 250_000, 1_000_001, None])
        taxable = None if value is None else rng.choice([value * 6 // 100, value * 45 // 100, None])
        exempt = rng.choice([0, 0, None, taxable])
        assessments.append((
            parid, condo, rng.choice(classes), value, taxable, exempt,
            rng.choice(["R0", "R4", "A1", None]), "OWNER", year, period, None,
        ))
    lots = []
    edge_points = [(-73.9, 40.75), (-73.9, 40.7), (-74.0, 40.72), (-73.95, 40.75),
                   (-73.96, 40.74), (-73.65, 40.8), (-73.85, 40.75)]
    for parid in parids:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            if rng.random() < 0.3:
                lon, lat = rng.choice(edge_points)
            else:
                lon = round(rng.uniform(-74.05, -73.55), 4)
                lat = round(rng.uniform(40.65, 40.85), 4)
            if rng.random() < 0.1:
                lat = None
            if rng.random() < 0.05:
                lon = None
            lots.append((parid, lat, lon, "MN", rng.choice([1, None]), 101, "10001",
                         rng.choice(["1 MAIN ST", None]), rng.choice(["A", "B", None]),
                         rng.choice([1950, None]), 1, 0, 0, None))
    abatements = []
    for _ in range(80):
        amount = rng.choice(["12.34", "-5.00", "0.01", None, "1000.50"])
        abatements.append((
            rng.choice(parids), rng.choice([2024, 2025, 2025]),
            rng.choice(["1Q", "2Q", "2Q", "2q", None]), "AB01",
            None if amount is None else Decimal(amount),
        ))
    return {"assessments": assessments, "lots": lots, "abatements": abatements,
            "districts": DISTRICTS}


@pytest.fixture(scope="module", params=[1, 2, 3])
def random_dir(request, spark):
    folder = tempfile.mkdtemp(prefix=f"random-tables-{request.param}-")
    for name, rows in _tables(request.param).items():
        table = spark.createDataFrame(rows, SCHEMAS[name]).toArrow()
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


CASES = [
    (estimate.bills, estimate.ESTIMATED_TAX_BILLS_SQL),
    (estimate.tax_bill, estimate.TAX_BILL_SQL),
    (estimate.effective_tax_rate, estimate.EFFECTIVE_TAX_RATE_SQL),
    (estimate.property_attributes, estimate.PROPERTY_ATTRIBUTES_SQL),
    (estimate.condo_rollup, estimate.CONDO_ROLLUP_SQL),
    (spatial.spatial_join, spatial.SPATIAL_JOIN_SQL),
    (spatial.overlapping_district_hits, spatial.OVERLAPPING_DISTRICT_HITS_SQL),
    (ranking.class_rate_quantiles, ranking.CLASS_RATE_QUANTILES_SQL),
    (report.formatted_amounts, report.FORMATTED_AMOUNTS_SQL),
    (summaries.class_tax_summary, summaries.CLASS_TAX_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_random_tables(spark, random_dir, job, sql):
    assert_same(job(spark, random_dir), duck(random_dir), sql)


def test_random_tables_cell_index(spark, random_dir):
    from parceltax.operators.spatial import locate_points
    from parceltax.sources.tables import read_table

    points = read_table(spark, random_dir, "lots").select("bbl", "longitude", "latitude")
    districts = read_table(spark, random_dir, "districts")

    def placed(height):
        out = locate_points(points, districts, band_height=height).collect()
        return sorted((r["bbl"], str(r["longitude"]), str(r["latitude"]), tuple(r["districts"]))
                      for r in out)

    assert placed(0.002) == placed(5.0)  # in large cells every point is tested
