"""Hand-worked cases for the estimate, built as small tables in the test.

Two districts (one with a hole, one a two-part multipolygon), fifteen parcels
covering the period filter, condominium roll-up, units without lots, mixed
classes, zero market value, negative bills, NULL flags and values, a point on
an edge, a repeated lot row and a class without a rate.  The parcel ids,
owners and amounts are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from parceltax.plans.estimate import estimate_tax_bills
from parceltax.sources.tables import SCHEMAS

DISTRICTS = [
    (1, "POLYGON ((-74 40.7, -73.9 40.7, -73.9 40.8, -74 40.8, -74 40.7), "
        "(-73.96 40.74, -73.94 40.74, -73.94 40.76, -73.96 40.76, -73.96 40.74))"),
    (2, "MULTIPOLYGON (((-73.9 40.7, -73.8 40.7, -73.9 40.8, -73.9 40.7)), "
        "((-73.7 40.7, -73.6 40.7, -73.6 40.8, -73.7 40.8, -73.7 40.7)))"),
]

# parid, condo, class, building class, market, taxable, exempt
PARCELS = [
    ("a", 1000010001, None, "1", "A1", 1000000, 60000, 10000),
    ("b", 1000027501, 100001, "2", "R0", 0, 0, 0),
    ("b", 1000021001, 100001, "2", "R4", 200000, 90000, 0),
    ("b", 1000021002, 100001, "2C", "R4", 300000, 135000, 35000),
    ("b", 1000021003, 100001, "4", "RK", 100000, 45000, 0),
    ("c", 2000030001, None, "4", "V1", 0, 1000, 0),
    ("d", 2000040001, None, "1", "A1", 100000, 1000, 0),
    ("e", 3000051001, 300002, "2", "R4", 100000, 45000, 0),
    ("e", 3000051002, 300002, "2", None, 100000, 45000, None),
    ("f", 4000060001, None, "3", "U1", 100000, 45000, 0),
    ("g", 4000070001, None, "4", "K1", 1000, 50, 0),
    ("h", 5000080001, None, "1", "A1", 200000, 10000, 0),
    ("i", 5000090001, None, "5", "Z9", 100000, 10000, 0),
    ("j", 5000100001, None, "1", "A1", 100000, 6000, 0),
    ("k", 5000110001, None, "1", "A1", 100000, 6000, 0),
]

# parid, period, amount (tax year 2025)
ABATEMENTS = [
    (1000010001, "2Q", "100"), (1000010001, "2Q", "50"), (1000010001, "1Q", "999"),
    (1000021001, "2Q", "500"), (2000040001, "2Q", "300"), (3000051002, "2Q", "200"),
]

# bbl, lon, lat
LOTS = [
    (1000010001, -73.98, 40.72), (1000027501, -73.88, 40.72), (2000030001, -73.95, 40.75),
    (2000040001, -73.65, 40.75), (3000051001, -73.82, 40.78), (4000060001, -73.98, None),
    (4000070001, -74.0, 40.75), (5000080001, -73.92, 40.78), (5000080001, -73.92, 40.78),
    (5000090001, -73.92, 40.72), (5000110001, None, 40.72),
]

# case: (BBL, district, class, market, abated, bill, rate)
EXPECTED = {
    "a": ("1000010001", 1, 1, 1000000, 150.0, 10005.00, 0.01000500),
    "b": ("1000027501", 2, 2, 600000, 500.0, 27605.50, 0.04600917),
    "c": ("2000030001", None, 4, 0, None, 106.50, None),
    "d": ("2000040001", 2, 1, 100000, 300.0, -96.90, -0.00096900),
    "e": (None, None, 2, 200000, 200.0, 5521.50, 0.02760750),
    "f": ("4000060001", None, 3, 100000, None, 5742.00, 0.05742000),
    "g": ("4000070001", None, 4, 1000, None, 5.33, 0.00532500),
    "h": ("5000080001", 1, 1, 400000, None, 4062.00, 0.01015500),
    "i": ("5000090001", 1, 5, 100000, None, None, None),
}


def _inputs(spark):
    assessments = spark.createDataFrame(
        [(p, c, cls, m, t, e, b, "OWNER", 2026, 3, None)
         for _, p, c, cls, b, m, t, e in PARCELS],
        SCHEMAS["assessments"],
    )
    lots = spark.createDataFrame(
        [(bbl, lat, lon, "MN", 1, 101, "10001", "1 MAIN STREET", "OWNER", 1950, 1, 0, 0, None)
         for bbl, lon, lat in LOTS],
        SCHEMAS["lots"],
    )
    abatements = spark.createDataFrame(
        [(p, 2025, q, "AB01", Decimal(a)) for p, q, a in ABATEMENTS], SCHEMAS["abatements"]
    )
    districts = spark.createDataFrame(DISTRICTS, SCHEMAS["districts"])
    return assessments, lots, abatements, districts


@pytest.fixture(scope="module")
def bills(spark):
    rows = estimate_tax_bills(*_inputs(spark)).collect()
    return {r["ComponentPropertyBoroughBlockLots"]: r for r in rows}


def _components(case: str) -> str:
    members = sorted(str(p) for c, p, *_ in PARCELS if c == case)
    if case == "h":
        members = members * 2
    return "|".join(sorted(members))


def test_only_mappable_properties(bills):
    assert sorted(bills) == sorted(_components(c) for c in EXPECTED)


@pytest.mark.parametrize("case", sorted(EXPECTED))
def test_case(bills, case):
    bbl, district, cls, market, abated, bill, rate = EXPECTED[case]
    row = bills[_components(case)]
    assert row["BoroughBlockLot"] == bbl
    assert row["AssemblyDistrict"] == district
    assert row["TaxClass"] == cls
    assert row["CurrentMarketTotalValue"] == market
    assert row["SumOfAppliedAbatements"] == abated
    assert row["TaxBill"] == bill
    assert row["EffectiveTaxRate"] == rate


def test_condo_flags(bills):
    assert bills[_components("b")]["IsCondoProperty"] is True
    assert bills[_components("b")]["CondoNumber"] == "100001"
    assert bills[_components("a")]["IsCondoProperty"] is False
    assert bills[_components("a")]["CondoNumber"] is None


def test_latitude_not_required(bills):
    row = bills[_components("f")]
    assert row["Longitude"] == -73.98 and row["Latitude"] is None


def test_market_value_is_conserved(spark):
    from parceltax.operators.billing import roll_up, tax_rates
    from parceltax.plans.estimate import member_rows

    a, lo, ab, d = _inputs(spark)
    members = member_rows(a, None, ab, d, tax_rates(spark))
    total = roll_up(members).agg({"CurrentMarketTotalValue": "sum"}).first()[0]
    assert total == sum(p[5] for p in PARCELS)


def test_same_result_on_any_partitioning(spark, bills):
    a, lo, ab, d = _inputs(spark)
    again = estimate_tax_bills(a.repartition(5), lo.repartition(3), ab.repartition(4), d).collect()
    assert {r["ComponentPropertyBoroughBlockLots"]: r.asDict() for r in again} == {
        k: v.asDict() for k, v in bills.items()
    }


def test_cell_index_gives_the_same_districts(spark):
    from parceltax.operators.spatial import locate_points

    _, lots, _, districts = _inputs(spark)
    points = lots.select("bbl", "longitude", "latitude")

    def placed(height):
        out = locate_points(points, districts, band_height=height).collect()
        return sorted((r["bbl"], r["longitude"], r["latitude"], tuple(r["districts"])) for r in out)

    assert placed(0.002) == placed(5.0)  # in large cells every point is tested
