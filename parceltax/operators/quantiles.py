"""Exact and approximate rank quantiles per group, without one task per group.

A window ``row_number()`` partitioned by tax class would sort each class in a
single task; one class can hold a third of all properties.  The exact method
here never sorts more than one value bucket in one place:

1. count each distinct (group, value) -- partial aggregation, skew-safe;
2. total the counts per value bucket (``floor(value / bucket_width)``) and run
   a cumulative sum over the buckets of each group -- the bucket count is
   bounded by the value range, not by the row count;
3. find the bucket holding each target rank, and only inside those buckets
   order the distinct values to pick the one at the rank.

Effective rates have 8 decimal places, so a bucket of width 1e-4 holds at most
10,000 distinct values however many properties share them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parceltax.session import stable

# Percentiles 0, 1, ..., 100.
ALL_PERCENTILES = list(range(101))


def target_rank(percent: Column, count: Column) -> Column:
    """1-based rank of percentile ``percent`` among ``count`` sorted values:
    ``max(1, ceil(percent * count / 100))`` in integer arithmetic."""
    return F.greatest(
        F.lit(1).cast("long"),
        F.floor((percent.cast("long") * count + F.lit(99)) / F.lit(100)).cast("long"),
    )


def rank_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                   percents: Sequence[int] = ALL_PERCENTILES,
                   bucket_width: float = 1e-4) -> DataFrame:
    """``group_cols + [_m, _values]``: for each group with values, the value
    at rank ``max(1, ceil(p * m / 100))`` for each ``p`` in ``percents`` (in
    that order), ``m`` being the group's number of values.  Rows with a NULL
    value or group column are ignored."""
    groups = list(group_cols)
    keep = F.col(value_col).isNotNull()
    for g in groups:
        keep = keep & F.col(g).isNotNull()
    values = df.select(*groups, F.col(value_col).alias("_v")).where(keep)
    # Both passes read the value counts; checkpoint them so the input plan
    # runs once.
    distinct = stable(values.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_n")))
    bucketed = distinct.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)).cast("long"))
    per_bucket = bucketed.groupBy(*groups, "_b").agg(F.sum("_n").alias("_bn"))
    running = Window.partitionBy(*groups).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = per_bucket.withColumn("_hi", F.sum("_bn").over(running)).withColumn(
        "_lo", F.col("_hi") - F.col("_bn")
    )
    totals = per_bucket.groupBy(*groups).agg(F.sum("_bn").alias("_m"))
    targets = totals.select(
        *groups, "_m",
        F.posexplode(F.array(*[F.lit(int(p)) for p in percents])).alias("_i", "_p"),
    ).withColumn("_rank", target_rank(F.col("_p"), F.col("_m")))
    located = (
        targets.join(cum, groups)
        .where((F.col("_rank") > F.col("_lo")) & (F.col("_rank") <= F.col("_hi")))
        .select(*groups, "_m", "_i", "_b", (F.col("_rank") - F.col("_lo")).alias("_r"))
    )
    wanted = located.select(*groups, "_b").distinct()
    order = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        bucketed.join(wanted, [*groups, "_b"])
        .withColumn("_chi", F.sum("_n").over(order))
        .withColumn("_clo", F.col("_chi") - F.col("_n"))
    )
    picked = (
        located.join(ranked, [*groups, "_b"])
        .where((F.col("_r") > F.col("_clo")) & (F.col("_r") <= F.col("_chi")))
        .select(*groups, "_m", "_i", "_v")
    )
    return picked.groupBy(*groups).agg(
        F.first("_m").alias("_m"),
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_v"))), lambda s: s["_v"])
        .alias("_values"),
    )


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     percents: Sequence[int] = ALL_PERCENTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """``group_cols + [_m, _values]`` with ``percentile_approx``: each value
    is one of the group's values, its rank within ``m / accuracy`` of the
    exact one.  Summaries merge map-side, so any group size is fine."""
    fractions = F.array(*[F.lit(p / 100.0) for p in percents])
    return df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_m"),
        F.percentile_approx(value_col, fractions, accuracy).alias("_values"),
    )
