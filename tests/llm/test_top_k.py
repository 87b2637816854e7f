"""Exact top-k search against sorting all products."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from parceltax.llm import top_k


def test_equals_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 40)
    draw = random.Random(2)
    rows = [(k, [draw.gauss(k % 3, 0.3) for _ in range(6)]) for k in range(600)]
    rows += [(k, [0.5] * 6) for k in range(600, 900)]  # one vector in a third of the rows: ties
    odd = [(1000, None), (1050, [1.0, None] * 3), (1100, [float("nan")] * 6), (1150, [float("inf")] * 6), (None, [1.0] * 6), (1200, [0.0] * 6)]
    frame = spark.createDataFrame([(a, b, 0) for a, b in rows + odd], "vec_id long, embedding array<double>, score int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(k, [int(256 * x // 1) for x in v]) for k, v in [*rows, odd[-1]]]
    expected = set()
    for query, vector in whole:
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), k) for k, other in whole if k != query)
            expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(scores[:5], 1)}
    assert {tuple(row) for row in top_k.nearest_embeddings(spark, str(tmp_path)).collect()} == expected


def test_very_large_components(spark):
    rows = [(0, [3, 1]), (1, [5_120_000_000, 2]), (2, [-5_120_000_000, 900]), (3, [7, 7])]
    found = top_k.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0, 3)
    assert [tuple(row) for row in found.orderBy("rank").collect()] == [(0, 1, 1, 15_360_000_002), (0, 2, 3, 28), (0, 3, 2, -15_359_999_100)]


def test_few_and_no_rows(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    spark.createDataFrame([(0, [1.0]), (1, [2.0])], schema).write.parquet(f"{tmp_path}/few/embeddings.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert [tuple(row) for row in top_k.nearest_embeddings(spark, f"{tmp_path}/few").collect()] == [(0, 1, 1, 131072)]
    assert top_k.nearest_embeddings(spark, f"{tmp_path}/none").count() == 0
