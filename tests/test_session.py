"""The shared scratch area and lineage cuts."""

from __future__ import annotations

from pyspark.sql import functions as F

from parceltax.session import checkpoint_root, scratch_dir, stable


def test_scratch_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    a, b = scratch_dir(spark, "probe"), scratch_dir(spark, "probe")
    assert a != b
    for path in (a, b):
        assert path.removeprefix("file:").startswith(root.rstrip("/"))


def test_stable_keeps_rows(spark):
    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id"))
    cut = stable(df)
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in df.collect())
