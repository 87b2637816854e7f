"""Near-duplicate texts: a Jaccard similarity join on word n-grams with MinHash banding.

Texts with the same n-gram set form one class from the start, so copies are compared once. A
class's MinHash values are cut into bands; classes that agree on a whole band meet in a bucket.
There every pair is verified on its full n-gram sets. A large bucket is cut into blocks, and each
pair of blocks is a unit of work of bounded size: no bucket is too large, and no pair is skipped.
Of a bucket's links only each class's number of links and a link to its group leave the task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.llm.shingles import connected, mixed, shingles
from parceltax.llm.storage import small_text_batches, written

#: Words in an n-gram, and the similarity from which texts are near-duplicates.
WORDS, SIMILARITY = 5, 0.8

#: MinHash values in a band, and the share of pairs at the threshold that must meet.
BAND_ROWS, RECALL = 6, 0.9999

#: A block of a bucket holds about this many classes, or n-grams if that is reached first.
BLOCK_CLASSES, BLOCK_NGRAMS = 1024, 2_000_000


def band_count(similarity: float, rows: int, recall: float) -> int:
    """Bands needed for pairs of a similarity to meet in one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def band_keys(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A set's bucket in each band."""
    draw = np.random.default_rng(7).integers(1, 1 << 32, (2, bands * rows, 1), "u4")
    values, least = (ngrams >> np.uint64(32)).astype("u4"), np.full(bands * rows, (1 << 32) - 1, "u4")
    for start in range(0, len(values), 2048):
        np.minimum(least, (values[start : start + 2048] * (draw[0] | 1) + draw[1]).min(axis=1), out=least)
    keys = np.arange(bands, dtype="u8")
    for row in least.reshape(bands, rows).T:
        keys = mixed(keys + row)
    return keys.view("i8")


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of a left and a right set have at least the similarity."""
    sizes = np.array([len(one) for one in sets])
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    keep = counts[places] > 1
    owners, columns = np.repeat(np.arange(len(sets)), sizes)[keep], shared[places[keep]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(left), len(right)), "f4")
    for start in range(0, int(shared[-1]) + 1, 4096):
        first, last = np.searchsorted(columns, [start, start + 4096])
        has = np.zeros((len(sets), 4096), "f4")
        has[owners[first:last], columns[first:last] - start] = 1
        common += has[left] @ has[right].T
    either = sizes[left][:, None] + sizes[right] - common
    return np.nonzero(common >= similarity * either - 1e-6)


def _links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame | None:
    """The links of one pair of blocks: each linked class, its group here and its new links."""
    sets = [np.frombuffer(one, "u8") for one in rows["ngrams"]]
    side = rows["block"].to_numpy()
    same = rows["first_block"].iloc[0] == rows["last_block"].iloc[0]
    left = np.arange(len(rows)) if same else np.flatnonzero(side == rows["first_block"])
    right = left if same else np.flatnonzero(side == rows["last_block"])
    if not len(left) or not len(right):
        return None
    a, b = _similar(sets, left, right, similarity)
    a, b = left[a], right[b]
    a, b = (a[a < b], b[a < b]) if same else (a, b)
    if not len(a):
        return None
    # a pair that also meets in an earlier band is counted there
    keys, band = np.stack([np.frombuffer(one, "i8") for one in rows["bands"]]), int(rows["band"].iloc[0])
    new = np.ones(len(a), bool)
    for earlier in range(band):
        new &= keys[a, earlier] != keys[b, earlier]
    links = np.bincount(a[new], minlength=len(rows)) + np.bincount(b[new], minlength=len(rows))
    group = np.arange(len(rows))
    while True:
        least = group.copy()
        np.minimum.at(least, a, group[b])
        np.minimum.at(least, b, group[a])
        least = least[least]
        if (least == group).all():
            break
        group = least
    linked = np.unique(np.concatenate([a, b]))
    keys = rows["set_key"].to_numpy()
    return pd.DataFrame({"a": keys[linked], "b": keys[group[linked]], "links": links[linked]})


def near_duplicates(
    docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, rows: int = BAND_ROWS, recall: float = RECALL
) -> DataFrame:
    """``doc_id, text_key, class_id, n_links`` for each row of ``docs`` (``doc_id, text``).

    Texts linked directly or through others share a ``class_id``, the smallest doc_id among them;
    ``n_links`` counts the different n-gram sets that a row's text is similar to. ``text_key`` is
    the text's SHA-256. Rows without words (null and empty texts among them) stay alone.
    """
    small_text_batches(docs.sparkSession)
    bands = band_count(similarity, rows, recall)

    @F.pandas_udf("set_key binary, n_ngrams long, bands binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                ngrams = shingles(text, words)
                key = hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest() if len(ngrams) else None
                found.append((key, len(ngrams), band_keys(ngrams, bands, rows).tobytes() if key else None))
            yield pd.DataFrame(found, columns=["set_key", "n_ngrams", "bands"])

    @F.pandas_udf("binary")
    def ngram_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text, words).tobytes())

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in _units(batches):
            if (found := _links(unit, similarity)) is not None:
                yield found

    whole = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", whole.alias("text"), F.unhex(F.sha2(whole, 256)).alias("text_key"))
    members = written(texts.select("doc_id", "text_key", sketch("text").alias("_s")).select("doc_id", "text_key", "_s.*"), "sketches")
    classes = written(
        members.filter("set_key is not null")
        .groupBy("set_key")
        .agg(*[F.min(name).alias(name) for name in ("doc_id", "text_key", "n_ngrams", "bands")]),
        "text-classes",
    )
    slots = classes.select(
        "set_key",
        "n_ngrams",
        F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"),
        F.col("bands").alias("_keys"),
    ).select("set_key", "n_ngrams", "band", F.substring("_keys", F.col("band") * 8 + 1, F.lit(8)).alias("bucket"))
    # close classes meet in many bands; of buckets with the same members the first is enough
    crowded = written(
        slots.groupBy("band", "bucket")
        .agg(
            F.count("*").alias("n"), F.sum("n_ngrams").alias("ngrams"),
            F.bit_xor(F.xxhash64("set_key")).alias("members"), F.bit_xor(F.xxhash64("set_key", F.lit(1))).alias("again"),
        )
        .filter("n > 1")
        .groupBy("n", "ngrams", "members", "again")
        .agg(F.min(F.struct("band", "bucket")).alias("first"))
        .select(
            "first.*",
            F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("ngrams") / BLOCK_NGRAMS)).cast("int").alias("blocks"),
        ),
        "buckets",
    )
    meeting = written(slots.join(crowded, ["band", "bucket"]).select("set_key", "band", "bucket", "blocks"), "meetings")
    wanted = classes.join(meeting.select("set_key").distinct(), "set_key", "left_semi").select("set_key", "text_key", "bands")
    sets = written(
        texts.select("text_key", "text")
        .join(wanted, "text_key")
        .dropDuplicates(["set_key"])
        .select("set_key", "bands", ngram_set("text").alias("ngrams")),
        "ngram-sets",
    )
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    placed = meeting.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = ["band", "bucket", "first_block", "last_block"]
    work = (
        placed.select(
            "set_key", "band", "bucket", "block",
            F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("last_block"),
        )
        .join(sets, "set_key")
        .repartition(*unit)
        .sortWithinPartitions(*unit)
    )
    links = written(work.mapInPandas(linked, "a binary, b binary, links long"), "links")
    counts = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("n_links"))
    groups = connected(links).withColumnRenamed("node", "set_key")
    placed_classes = classes.join(groups, "set_key").join(counts, "set_key").select("set_key", "doc_id", "component", "n_links")
    first = placed_classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    labels = classes.select("set_key", F.col("doc_id").alias("_own")).join(
        placed_classes.join(first, "component").select("set_key", "class_id", "n_links"), "set_key", "left"
    )
    return members.select("doc_id", "text_key", "set_key").join(written(labels, "class-labels"), "set_key", "left").select(
        "doc_id",
        "text_key",
        F.coalesce("class_id", "_own", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of sorted batches, those of one bucket and pair of blocks at a time."""
    names, held, at = ["band", "bucket", "first_block", "last_block"], [], None
    for batch in batches:
        keys = list(batch[names].itertuples(index=False, name=None))
        cuts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]] + [len(keys)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if keys[start] != at:
                if held:
                    yield pd.concat(held, ignore_index=True)
                held, at = [], keys[start]
            held.append(batch.iloc[start:end])
    if held:
        yield pd.concat(held, ignore_index=True)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "class_id", "n_links")
