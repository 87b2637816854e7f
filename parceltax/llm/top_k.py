"""Exact top-k inner products with a pivot-distance index.

One more component gives all vectors the same length, so the largest inner product is the nearest
vector. Each vector is filed under its nearest pivot, in a ring of distances from it, and rings are
cut into blocks of bounded size. For a query at distance d from a pivot, vectors at distance r from
that pivot are at least ``|d - r|`` away. A query first looks at its own ring; the k-th best score
there bounds how far the other rings can matter, and only those within the bound are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parceltax.llm.storage import written

#: Pivots, and rings around each.
PIVOTS, RINGS = 16, 8

#: About how many vectors and queries a block holds.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512

#: Distances are rounded; bounds are widened by this share, and by this share of a ring.
SLACK, RING_SLACK = 1e-9, 1e-6

PACKED = "pivot int, ring int, part int, n int, ids binary, vectors binary, distances binary"


def integers(embedding: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for vectors with a null or non-finite one."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    found = np.zeros((len(rows), width), "i8")
    for place, row in enumerate(rows):
        found[place, : len(row)] = row
    return found


def _distances(vectors: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Distances to each pivot once all have the length of the longest vector."""
    own, theirs = ((x.astype("f8") ** 2).sum(axis=1) for x in (vectors, pivots))
    rest = np.sqrt(np.maximum(longest - own, 0))[:, None] * np.sqrt(np.maximum(longest - theirs, 0))
    return np.sqrt(np.maximum(2 * (longest - vectors.astype("f8") @ pivots.astype("f8").T - rest), 0))


def _products(queries: np.ndarray, vectors: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products. Floats hold them exactly below 2**53, and are faster."""
    if longest < 1 << 52:
        return (queries.astype("f8") @ vectors.astype("f8").T).astype("i8")
    return queries @ vectors.T


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query with all rows but its own.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long); ``is_query`` chooses the queries.
    Null ids and vectors take no part, missing components are 0, and ties go to the smaller id.
    Rows that repeat an id are its own rows, and only one of them is a query. Returns ``query_id,
    rank, vec_id, score``, with fewer ranks where fewer rows exist.
    """
    rows = written(vectors.filter("vec_id is not null and vector is not null").select("vec_id", "vector", is_query.alias("is_query")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    width, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    width, longest = width or 0, longest or 0.0
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()["vector"]
    pivots = np.unique(_matrix(sample, width), axis=0) if len(sample) else np.zeros((1, width), "i8")
    step = 2 * np.sqrt(longest) / RINGS or 1.0

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch["vector"], width)
                distances = _distances(matrix, pivots, longest)
                pivot = distances.argmin(axis=1)
                distance = distances[np.arange(len(batch)), pivot]
                yield pd.DataFrame(
                    {
                        "vec_id": batch["vec_id"], "is_query": batch["is_query"].fillna(False).astype(bool), "pivot": pivot,
                        "ring": (distance / step).astype("i4"), "distance": distance, "packed": [row.tobytes() for row in matrix],
                    }
                )

    filed = written(
        rows.mapInPandas(file, "vec_id long, is_query boolean, pivot int, ring int, distance double, packed binary"), "filed-vectors"
    )

    def packed(found: DataFrame, size: int, purpose: str) -> DataFrame:
        """One row per block of a ring, its vectors by distance from the pivot."""
        parts = found.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / size).alias("parts"))

        def pack(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["distance", "vec_id"])
            first = block.iloc[0]
            columns = [block["vec_id"].to_numpy("i8").tobytes(), b"".join(block["packed"]), block["distance"].to_numpy("f8").tobytes()]
            return pd.DataFrame([(first["pivot"], first["ring"], first["part"], len(block), *columns)])

        cut = found.join(F.broadcast(parts), ["pivot", "ring"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
        return written(cut.groupBy("pivot", "ring", "part").applyInPandas(pack, PACKED), purpose)

    blocks = packed(filed, BLOCK_VECTORS, "vector-blocks")
    asking = written(filed.filter("is_query").dropDuplicates(["vec_id"]), "queries")
    queries = packed(asking, BLOCK_QUERIES, "query-blocks")
    asked = queries.select("pivot", "ring", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best of each query in each block, none below the query's bound."""
        for batch in batches:
            for row in batch.itertuples():
                q_ids, ids = np.frombuffer(row.q_ids, "i8"), np.frombuffer(row.ids, "i8")
                asks, has = (np.frombuffer(x, "i8").reshape(n, width) for x, n in ((row.q_vectors, len(q_ids)), (row.vectors, len(ids))))
                bounds = np.frombuffer(row.bounds, "i8") if row.bounds else np.full(len(q_ids), np.iinfo("i8").min)
                reach = np.sqrt(np.maximum(2.0 * (longest - bounds.astype("f8")), 0)) * (1 + SLACK) + RING_SLACK * step
                away, radii = _distances(asks, pivots[[row.pivot]], longest)[:, 0], np.frombuffer(row.distances, "f8")
                # the annulus of this block that can matter to any of the queries
                first, last = np.searchsorted(radii, [(away - reach).min(), (away + reach).max() * (1 + SLACK)])
                ids, scores = ids[first:last], _products(asks, has[first:last], longest)
                for place, query in enumerate(q_ids):
                    usable = np.flatnonzero((scores[place] >= bounds[place]) & (ids != query))
                    best = usable[np.lexsort((ids[usable], -scores[place][usable]))][:k]
                    if len(best):
                        yield pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[place][best]})

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)

    hits = "query_id long, vec_id long, score long"
    near = asked.join(blocks.filter("part = 0"), ["pivot", "ring"]).withColumn("bounds", F.lit(None).cast("binary"))
    seeds = best(near.mapInPandas(search, hits)).filter(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    rings = blocks.groupBy("pivot", "ring").agg(F.count("*").alias("parts")).select("pivot", "ring").toPandas()

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each ring that can matter to some of a batch's queries, with those queries."""
        for batch in batches:
            if not len(batch):
                continue
            asks = np.stack([np.frombuffer(x, "i8") for x in batch["packed"]]) if width else np.zeros((len(batch), 0), "i8")
            ids = batch["vec_id"].to_numpy("i8")
            bounds = np.array([np.iinfo("i8").min if pd.isna(x) else int(x) for x in batch["bound"]], "i8")
            reach = np.sqrt(np.maximum(2.0 * (longest - bounds.astype("f8")), 0)) * (1 + SLACK) + RING_SLACK * step
            away = _distances(asks, pivots, longest)
            for pivot, ring in rings.itertuples(index=False, name=None):
                d = away[:, pivot]
                chosen = np.flatnonzero((d - reach <= (ring + 1) * step) & (d + reach >= ring * step))
                for start in range(0, len(chosen), BLOCK_QUERIES):
                    some = chosen[start : start + BLOCK_QUERIES]
                    yield pd.DataFrame([(pivot, ring, ids[some].tobytes(), asks[some].tobytes(), bounds[some].tobytes())])

    bounded = asking.join(seeds, F.col("vec_id") == F.col("query_id"), "left")
    visits = bounded.select("vec_id", "packed", F.col("bound").cast("string").alias("bound")).mapInPandas(
        spread, "pivot int, ring int, q_ids binary, q_vectors binary, bounds binary"
    )
    found = visits.join(blocks, ["pivot", "ring"]).mapInPandas(search, hits)
    return best(found).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth embedding with all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_inner_products(rows.select("vec_id", integers(F.col("embedding")).alias("vector")), F.col("vec_id") % 50 == 0)
