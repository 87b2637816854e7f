"""Hand-worked cases for corrections, construction and search quality, and the laws of a release.

The parcels, amounts and requests are made up for the test.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from parceltax.plans import comparisons, corrections, estimate, refresh, release, search
from parceltax.sources.catalog import table_expiry
from parceltax.sources.tables import SCHEMAS
from parceltax.sources.text import load_csv

OLD, NEW = datetime(2026, 5, 1), datetime(2026, 5, 20)
SQUARE = "POLYGON ((-74 40.7, -73.9 40.7, -73.9 40.8, -74 40.8, -74 40.7))"


def parcel(parid, taxable, market=100_000, seen=OLD, year=2026, condo=None):
    return (parid, condo, "1", market, taxable, 0, "A1", None, year, 3, seen)


def lot(bbl, address="1 Main"):
    return (bbl, 40.75, -73.95, "MN", 1, 101, None, address, None, 1900, 1, 1, 0, None)


@pytest.fixture
def folder(spark, tmp_path):
    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_corrections_count_each_source_row_once(spark, folder):
    abated = (2, 2025, "2Q", "X", Decimal("100.00"))
    data = folder(
        assessments=[parcel(1, 1000), parcel(1, 2000, seen=NEW), parcel(2, 10_000), parcel(3, 1000), parcel(4, 1000)],
        abatements=[abated, abated, (3, 2025, "2Q", "X", Decimal("5.00"))],
        lots=[lot(2), lot(3), lot(4), lot(4, "1 Main Street")],
        districts=[(1, SQUARE)],
    )
    found = corrections.bill_corrections(spark, data, "corrections_test").collect()
    assert {tuple(row) for row in found} == {
        ("1", 609.3, 406.2, 203.1), ("2", 1831.0, 1931.0, -100.0), ("4", 406.2, 203.1, 203.1)}
    kept_out = spark.table("corrections_test.quarantined_rows").collect()
    assert {(row.source, row.reason, row.id, row.surplus_copies) for row in kept_out} == {
        ("assessments", "another revision is kept", 1, 1),
        ("abatements", "repeats the kept row", 2, 1),
        ("lots", "another row of the lot is kept", 4, 1),
    }


def test_construction_is_taken_off_the_later_value(spark, folder):
    done, late = datetime(2025, 6, 1), datetime(2026, 1, 5)
    job = (1, 10, "NB", done, done, 300)
    data = folder(
        assessments=[
            parcel(10, 0, 1000, year=2025), parcel(10, 0, 2000), parcel(11, 0, 500, year=2025, condo=7),
            parcel(12, 0, 700, condo=7), parcel(13, 0, 0, year=2025), parcel(13, 0, 50)],
        building_permits=[
            job, job, (2, 10, "A2", done, done, 999), (3, 10, "A1", done, late, 999), (4, 10, "A1", done, None, 999),
            (5, 12, "A1", done, done, None), (6, None, "NB", done, done, 999), (7, 11, "NB", done, done, 40)],
    )
    assert {tuple(row) for row in comparisons.permit_adjusted_values(spark, data).collect()} == {
        ("10", 1000, 2000, 300, 1700, 700, 1.7), ("7", 500, 700, 40, 660, 160, 1.32), ("13", 0, 50, 0, 50, 50, None)}


def shuffled_bytes(plan) -> int:
    """Bytes that an executed plan sent between tasks."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    own = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(shuffled_bytes(children.apply(k)) for k in range(children.size()))


def test_comparables_in_one_place_are_not_shuffled_in_pairs(spark):
    sizes = {}
    for count in (300, 1200):
        rows = spark.range(count).selectExpr(
            "string(id) AS ComponentPropertyBoroughBlockLots", "string(id) AS BoroughBlockLot", "id / 1000 AS EffectiveTaxRate",
            "1000L AS _value", "40.7D AS _lat", "-73.9D AS _lon")
        compared = comparisons.with_comparables(rows)
        found = {int(row[1]): (row["Comparables"], row["_median"]) for row in compared.collect()}
        half = count // 2  # without one of the lower half, the middle one moves up
        assert found == {k: (count - 1, (half if k < half else half - 1) / 1000) for k in range(count)}
        sizes[count] = shuffled_bytes(compared._jdf.queryExecution().executedPlan())
    assert 0 < sizes[1200] < 5 * sizes[300]


def test_search_quality_by_hand(spark):
    requests = spark.createDataFrame(
        [(1, "search", " main "), (1, "search", " main "), (2, "search", "main"), (3, "search", "oak"),
         (4, "search", "ab"), (5, "click", None), (6, "search", "elms")], "request_id long, kind string, query_text string")
    hits = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (6, 1, "c")], "request_id long, HitRank int, BoroughBlockLot string")
    opens = spark.createDataFrame(
        [(1, "b"), (1, "b"), (2, "x"), (3, None), (5, "a")], "request_id long, opened_bbl string")
    assert {tuple(row) for row in search.hit_quality(requests, hits, opens).collect()} == {
        (4, 3, 0, 2, 1, 0, 0.25), (3, 1, 1, 0, 0, 0, None)}


def test_release_after_a_stop_equals_the_estimate(spark, sf_small, tmp_path, monkeypatch):
    options = {"year": 2026, "period": 3, "tax_year": 2025, "namespace": "release_test", "folder": str(tmp_path)}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(release, "export_bills", stop)
        with pytest.raises(InterruptedError):
            release.yearly_release(spark, sf_small, **options)
    released = release.yearly_release(spark, sf_small, **options).count()
    stored, bills = spark.table("release_test.estimated_tax_bills"), estimate.bills(spark, sf_small)
    assert stored.exceptAll(bills).isEmpty() and stored.count() == bills.count() == released
    exported = load_csv(spark, f"{tmp_path}/EstimatedTaxBills{estimate.run_date()}", refresh.BILL_SCHEMA)
    assert exported.exceptAll(stored).isEmpty() and exported.count() == released
    for name, rows in spark.table("release_test.row_counts").collect():
        assert spark.table(f"release_test.{name}").count() == rows
        times = table_expiry(spark, "release_test", name)
        assert (times["expires_at"] - times["written_at"]).days == 56
