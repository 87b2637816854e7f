"""Colour bands, text formats, marker styles, percentile positions and the
rank quantiles, on small tables built here."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from parceltax.functions import display
from parceltax.operators.quantiles import approx_quantiles, rank_quantiles
from parceltax.plans.ranking import with_comparison, with_percentile


def _one_col(spark, values, kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_rate_bands(spark):
    rates = [-0.001, 0.0, 1.5, float("nan"), None, 0.003, 0.0031, 1.0, 0.012]
    df = _one_col(spark, rates).select(
        "x", display.rate_band_index(F.col("x")).alias("i")
    ).select("x", "i", display.rate_band_color(F.col("i")).alias("c"))
    got = [(r["i"], r["c"]) for r in df.collect()]
    assert got == [
        (1, "#000000"), (1, "#000000"), (1, "#000000"), (1, "#000000"), (1, "#000000"),
        (2, "#137900"), (3, "#449500"), (9, "#F12F4D"), (5, "#CAC600"),
    ]


def test_dollars_text(spark):
    df = _one_col(spark, [1234.5, 2.5, -96.9, 0.0, None, 1234567.49])
    got = [r[0] for r in df.select(display.dollars_text(F.col("x"))).collect()]
    assert got == ["$1,235", "$3", "-$97", "$0", None, "$1,234,567"]


def test_dollars_text_whole_numbers(spark):
    df = _one_col(spark, [0, 1000, -5], "bigint")
    got = [r[0] for r in df.select(display.dollars_text(F.col("x"))).collect()]
    assert got == ["$0", "$1,000", "-$5"]


def test_percent_text(spark):
    df = _one_col(spark, [0.015, 0.0, 0.0123456, float("nan"), None, 0.01235, -0.0009690, 0.1,
                          -0.01235])
    got = [r[0] for r in df.select(display.percent_text(F.col("x"))).collect()]
    assert got == ["1.5%", "0%", "1.23%", "0.0%", "0.0%", "1.24%", "-0.1%", "10%", "-1.24%"]


def test_class_description(spark):
    df = _one_col(spark, [1, 2, 3, 4, 5, None], "bigint")
    got = [r[0] for r in df.select(display.class_description(F.col("x"))).collect()]
    assert got == [
        "Residential with up to three units", "Residential with four or more units",
        "Utilities", "Commercial or industrial", None, None,
    ]


@pytest.mark.parametrize("zoom,touch,radius", [
    (15.0, False, 0.5), (15.5, True, 0.5), (16.0, False, 1.0), (17.0, True, 1.5),
    (18.0, True, 5.0), (18.25, True, 7.0), (19.0, False, 10.0), (20.0, True, 17.0),
    (17.5, False, 3.0),
])
def test_marker_radius(spark, zoom, touch, radius):
    assert display.marker_radius(zoom, touch) == radius
    df = spark.createDataFrame([(zoom, touch)], "z double, t boolean")
    assert df.select(display.marker_radius_col(F.col("z"), F.col("t"))).first()[0] == radius


def test_percentile_and_comparison(spark):
    breakpoints = spark.createDataFrame(
        [(1, [round(0.001 * i, 3) for i in range(1, 102)])], "TaxClass bigint, Breakpoints array<double>"
    )
    bills = spark.createDataFrame(
        [("a", 1, 0.001), ("b", 1, 0.050), ("c", 1, 0.051), ("d", 1, 0.052), ("e", 1, 0.2),
         ("f", 1, None), ("g", 7, 0.05)],
        "ComponentPropertyBoroughBlockLots string, TaxClass bigint, EffectiveTaxRate double",
    )
    rows = {
        r["ComponentPropertyBoroughBlockLots"]: r
        for r in with_comparison(with_percentile(bills, breakpoints)).collect()
    }
    assert [rows[k]["Position"] for k in "abcde"] == [0, 49, 50, 51, 101]
    assert math.isclose(rows["b"]["Percentile"], 48.5149, abs_tol=1e-4)
    assert [rows[k]["ComparisonText"] for k in "abcde"] == [
        "lower than 100%", "lower than 51%", "lower than 50%", "higher than 50%",
        "higher than 100%",
    ]
    assert rows["a"]["ComparisonColor"] == "#137900" and rows["e"]["ComparisonColor"] == "#F12F4D"
    for k in "fg":
        assert rows[k]["Position"] is None and rows[k]["ComparisonText"] is None


def _exact(values, percents):
    s = sorted(values)
    m = len(s)
    return [s[max(1, -(-p * m // 100)) - 1] for p in percents]


def test_rank_quantiles_match_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g, n in [(1, 1), (2, 7), (3, 250), (4, 1000)]:
        for _ in range(n):
            # repeated values and a wide range, on an 8-place grid
            rows.append((g, round(rng.choice([0.05, 0.0123, rng.random() * 3, rng.random()]), 8)))
    df = spark.createDataFrame(rows, "g bigint, v double")
    percents = list(range(101))
    got = {r["g"]: (r["_m"], r["_values"]) for r in rank_quantiles(df, ["g"], "v", percents).collect()}
    for g in (1, 2, 3, 4):
        values = [v for gg, v in rows if gg == g]
        assert got[g][0] == len(values)
        assert got[g][1] == _exact(values, percents)


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(11)
    values = [round(rng.random() ** 3, 8) for _ in range(5000)]
    df = spark.createDataFrame([(1, v) for v in values], "g bigint, v double")
    (row,) = approx_quantiles(df, ["g"], "v").collect()
    s = sorted(values)
    m = len(s)
    assert row["_m"] == m
    assert row["_values"] == sorted(row["_values"])
    for p, v in enumerate(row["_values"]):
        exact_rank = max(1, -(-p * m // 100))
        ranks = [i + 1 for i, x in enumerate(s) if x == v]
        assert ranks, "breakpoint must be one of the values"
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * m
