"""Jobs whose exact rows are open, checked by the laws they promise."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from parceltax.plans import ranking, refresh
from parceltax.plans.estimate import bills
from parceltax.sources.tables import read_table


def test_extract_limit_is_a_capped_sub_multiset(spark, odd_dir):
    extract = refresh.extract_assessments(spark, odd_dir)
    for n in (0, 7, 1000, 10**9):
        capped = refresh.extract_limit(spark, odd_dir, n)
        got = Counter(tuple(r) for r in capped.collect())
        whole = Counter(tuple(r) for r in extract.collect())
        assert sum(got.values()) == min(n, sum(whole.values()))
        assert all(whole[row] >= k for row, k in got.items())


def test_approximate_breakpoints_stay_within_rank_bound(spark, odd_dir):
    b = bills(spark, odd_dir)
    approx = {r["TaxClass"]: r for r in ranking.class_breakpoints(b, exact=False).collect()}
    rated = b.where(F.col("TaxClass").isin(1, 2, 3, 4) & (F.col("EffectiveTaxRate") > 0))
    for cls, row in approx.items():
        values = sorted(r[0] for r in rated.where(F.col("TaxClass") == cls)
                        .select("EffectiveTaxRate").collect())
        m = len(values)
        assert row["RateCount"] == m
        assert row["Breakpoints"] == sorted(row["Breakpoints"]) and len(row["Breakpoints"]) == 101
        for i, v in enumerate(row["Breakpoints"]):
            exact = max(1, -(-i * m // 100))
            ranks = [j + 1 for j, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * m


def test_row_counts_include_repeats(spark, odd_dir):
    counts = {r["table_name"]: r["row_count"] for r in refresh.row_count_audit(spark, odd_dir).collect()}
    for name in ("assessments", "lots", "abatements", "districts"):
        assert counts[name] == read_table(spark, odd_dir, name).count()
