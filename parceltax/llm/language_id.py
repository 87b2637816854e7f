"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte 3-grams, weighted by TF-IDF and of length 1. Each language's
training vectors are clustered, and a text gets the language of the centroid with the largest
cosine. A text far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.llm.storage import small_text_batches

#: Length of a text's vector.
DIMENSIONS = 4096

#: About how many distinct texts of each language the centroids are learned from.
SAMPLE_ROWS = 500

#: Centroids of each language.
CENTROIDS = 4

#: Texts whose largest cosine is below this are in none of the languages.
LEAST_COSINE = 0.05

#: The language of texts without a letter.
UNDETERMINED = "und"

#: ASCII bytes other than letters become spaces.
LETTERS = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256))


@dataclass(frozen=True)
class Languages:
    """``weights`` are the inverse document frequencies; row k of ``centroids`` belongs to ``names[k]``."""

    weights: np.ndarray
    centroids: np.ndarray
    names: list[str]


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed 3-gram of bytes occurs in a text, whatever its case."""
    data = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b" ", "u1").astype("u4")
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]
    if len(data) < 3:
        return np.zeros(DIMENSIONS)
    codes = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(codes, minlength=DIMENSIONS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def clustered(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centroids of unit vectors by cosine. Starts from vectors far from one another."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> Languages:
    """Learn from ``text, lang`` rows. Null texts and languages and texts without letters are left out.

    Repeated texts count once. Of a language with more than ``sample_rows`` texts about that many are
    used, chosen by a hash of the text. Only their vectors reach the driver.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    sizes = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return Languages(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), [])

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.minimum(ngram_counts(text), 65535).astype("<u2").tobytes())

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / n))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    drawn = usable.filter(draw < share).dropDuplicates(["lang", "text"])
    rows = drawn.select("lang", vector("text").alias("counts")).toPandas().sort_values(["lang", "counts"])
    counts = np.stack([np.frombuffer(one, "<u2") for one in rows["counts"]]).astype("f4") if len(rows) else np.zeros((0, DIMENSIONS), "f4")
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    vectors, names, found = _unit(np.log1p(counts) * weights), [], []
    for lang in sorted(sizes):
        own = vectors[(rows["lang"] == lang).to_numpy()]
        if len(own):
            found.append(clustered(own, centroids))
            names += [lang] * len(found[-1])
    return Languages(weights, np.concatenate(found) if found else np.zeros((0, DIMENSIONS)), names)


def identify(df: DataFrame, languages: Languages, text: str = "text", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the largest cosine, 0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0, and rejected. Whole texts count.
    Existing columns of these names are replaced.
    """
    small_text_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(languages)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            found = []
            for start in range(0, len(texts), 256):
                counts = np.stack([ngram_counts(one) for one in texts.iloc[start : start + 256]])
                cosines = _unit(np.log1p(counts) * model.weights) @ model.centroids.T
                best = cosines.argmax(axis=1)
                found += [(model.names[k], float(min(1, max(0, row[k])))) for k, row in zip(best, cosines, strict=True)]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    lettered: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages.names))
    guess = nearest(F.coalesce(F.col(text), F.lit(""))) if languages.names else F.lit(None).cast("struct<lang_pred:string,score:double>")
    return (
        df.withColumn("_guess", guess)
        .withColumn("lang_pred", F.when(lettered, F.col("_guess.lang_pred")).otherwise(F.lit(UNDETERMINED)))
        .withColumn("score", F.when(lettered, F.col("_guess.score")).otherwise(F.lit(0.0)))
        .withColumn("rejected", F.col("score") < least_cosine)
        .drop("_guess")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs.drop("lang"), learn(docs.filter(~held_out).select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
