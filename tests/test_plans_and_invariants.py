"""Plan shape and invariants of the estimate.

The physical plans must keep the work in the JVM (no Python evaluation), avoid
nested-loop and Cartesian joins, and push the snapshot filter into the scan.
The district join must not depend on the band height, and the percentile must
never fall as the rate grows.
"""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parceltax.operators import spatial
from parceltax.plans import estimate, ranking, report, search
from parceltax.plans.ranking import with_percentile
from parceltax.sources.tables import read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_estimate_plan_shape(spark, sf_small):
    plan = _physical(estimate.bills(spark, sf_small))
    for name in FORBIDDEN:
        assert name not in plan
    assert "EqualTo(year,2026)" in plan and "EqualTo(period,3)" in plan
    assert "EqualTo(taxyr,2025)" in plan


def test_other_plans_stay_in_the_jvm(spark, sf_small):
    for df in (
        report.property_report(spark, sf_small),
        search.address_search(spark, sf_small),
        ranking.top_rate_properties(spark, sf_small),
    ):
        plan = _physical(df)
        for name in FORBIDDEN:
            assert name not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _physical(estimate.tax_bill(spark, sf_small))
    assert "owner:" not in plan and "extracrdt" not in plan


def test_band_height_does_not_change_the_join(spark, sf_small):
    lots = read_table(spark, sf_small, "lots")
    districts = read_table(spark, sf_small, "districts")

    def placed(h):
        out = spatial.locate_points(
            lots.select("bbl", "longitude", "latitude"), districts, band_height=h,
        )
        return sorted(
            (r["bbl"], r["longitude"], r["latitude"], tuple(r["districts"])) for r in out.collect()
        )

    fine = placed(0.0005)
    assert fine == placed(0.002) == placed(0.05)
    assert any(d for *_, d in fine)
    assert fine == placed(5.0)


def test_each_parcel_in_exactly_one_property(spark, sf_small):
    parcels = estimate.property_group_key(spark, sf_small)
    snapshot_rows = read_table(spark, sf_small, "assessments").where(
        (F.col("year") == 2026) & (F.col("period") == 3)
    ).count()
    members = estimate.component_lots(spark, sf_small).agg(F.sum("MemberCount")).first()[0]
    assert parcels.count() == snapshot_rows == members


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-0.05, max_value=0.2, allow_nan=False), min_size=2, max_size=30))
def test_percentile_never_falls_as_rate_grows(spark, rates):
    bp = spark.createDataFrame(
        [(1, [0.001 * i for i in range(1, 102)])], "TaxClass bigint, Breakpoints array<double>"
    )
    bills = spark.createDataFrame(
        [(str(i), 1, r) for i, r in enumerate(rates)],
        "ComponentPropertyBoroughBlockLots string, TaxClass bigint, EffectiveTaxRate double",
    )
    rows = sorted(
        (r["EffectiveTaxRate"], r["Percentile"]) for r in with_percentile(bills, bp).collect()
    )
    percentiles = [p for _, p in rows]
    assert percentiles == sorted(percentiles)


def test_no_test_data_path_in_library():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "parceltax")
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith(".py"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    assert "/root/testdata" not in fh.read()
