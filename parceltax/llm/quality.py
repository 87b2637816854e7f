"""Text quality by a convolutional network over bytes, written in numpy.

Each filter looks at every stretch of ``WIDTH`` bytes of a document. Its strongest response anywhere
in the text is kept, and the kept responses are combined into one probability. Long texts are read
in overlapping chunks, so memory stays bounded and no stretch is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.llm.storage import small_text_batches

#: Bytes a filter sees, filters, and numbers that stand for a byte.
WIDTH, FILTERS, EMBEDDING = 6, 16, 8

#: Bytes looked at together; the next chunk starts ``WIDTH - 1`` bytes before this one's end.
CHUNK_BYTES = 16_384

#: Labelled rows of each class to learn from, and the longest text among them, in characters.
SAMPLE_ROWS, SAMPLE_CHARS = 1500, 20_000

#: Passes over the labelled rows, rows in a step, and the step size.
EPOCHS, BATCH_ROWS, STEP = 12, 32, 0.02

#: Rows with at least this probability are predicted to be good.
GOOD = 0.3


@dataclass(frozen=True)
class Network:
    """``table[k, b]`` is what byte ``b`` in place ``k`` adds to each filter's response."""

    table: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    offset: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        pooled = strongest(texts, self.table)[0]
        return logistic(np.maximum(pooled + self.biases, 0) @ self.weights + self.offset)


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def strongest(texts: list[str], table: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's largest response in each text and, on request, the bytes that gave it.

    Texts are laid end to end with zero bytes between them, so a stretch touches one text only. An
    empty text has the responses to zero bytes.
    """
    width, _, filters = table.shape
    gap = bytes(width - 1)
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(gap + b"".join(one + gap for one in encoded), "u1")
    starts = np.cumsum([0, *(len(one) + width - 1 for one in encoded)])
    found = np.full((len(texts), filters), -np.inf, "f4")
    at = np.zeros((len(texts), filters), "i8")
    for first in range(0, int(starts[-1]), CHUNK_BYTES):
        last = min(first + CHUNK_BYTES, int(starts[-1]))
        responses = table[0].take(data[first:last], axis=0)
        for place in range(1, width):
            responses += table[place].take(data[first + place : last + place], axis=0)
        low, high = np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, last)
        cuts = np.maximum(starts[low:high] - first, 0)
        if places:
            for text, start, end in zip(range(low, high), cuts, [*cuts[1:], last - first], strict=True):
                best = responses[start:end].argmax(axis=0)
                value = responses[start + best, np.arange(filters)]
                at[text] = np.where(value > found[text], first + start + best, at[text])
                found[text] = np.maximum(found[text], value)
        else:
            found[low:high] = np.maximum(found[low:high], np.maximum.reduceat(responses, cuts, axis=0))
    return found, data[at[..., None] + np.arange(width)] if places else None


def train(texts: list[str], good: np.ndarray, share: float, seed: int = 0) -> Network:
    """Learn from texts and whether each is good. ``share`` is the share of good ones outside the sample.

    Only the stretch with a filter's strongest response changes that filter (Adam, log loss).
    """
    draw = np.random.default_rng(seed)
    values = {
        "bytes": draw.normal(0, 0.5, (256, EMBEDDING)), "filters": draw.normal(0, 0.3, (WIDTH, EMBEDDING, FILTERS)),
        "biases": np.zeros(FILTERS), "weights": draw.normal(0, 0.3, FILTERS), "offset": np.zeros(1),
    }
    means, squares = ({name: np.zeros_like(value) for name, value in values.items()} for _ in range(2))
    steps = 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(texts))
        for start in range(0, len(order), BATCH_ROWS):
            rows = order[start : start + BATCH_ROWS]
            table = np.einsum("be,kef->kbf", values["bytes"], values["filters"]).astype("f4")
            pooled, seen = strongest([texts[row] for row in rows], table, places=True)
            active = np.maximum(pooled + values["biases"], 0)
            error = (logistic(active @ values["weights"] + values["offset"]) - good[rows]) / len(rows)
            back = np.outer(error, values["weights"]) * (active > 0)
            inputs = values["bytes"][seen]
            slopes = {
                "bytes": np.zeros_like(values["bytes"]), "filters": np.einsum("rf,rfke->kef", back, inputs),
                "biases": back.sum(axis=0), "weights": error @ active, "offset": error.sum(keepdims=True),
            }
            np.add.at(slopes["bytes"], seen, np.einsum("rf,kef->rfke", back, values["filters"]))
            steps += 1
            for name, slope in slopes.items():
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.001 * (slope**2 - squares[name])
                scale = np.sqrt(squares[name] / (1 - 0.999**steps)) + 1e-8
                values[name] -= STEP * (1 - epoch / EPOCHS) * means[name] / (1 - 0.9**steps) / scale
    table = np.einsum("be,kef->kbf", values["bytes"], values["filters"]).astype("f4")
    drawn = np.clip(good.mean(), 1e-6, 1 - 1e-6)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    shift = np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
    return Network(table, values["biases"], values["weights"], float(values["offset"][0] + shift))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network:
    """Learn from ``docs`` (``doc_id, text``) and their ``labels`` (``doc_id, good``: 1 or 0).

    At most ``sample_rows`` rows of each class are used, chosen by a hash of their id, and of these the
    texts of up to ``SAMPLE_CHARS`` characters. Null labels and ids are left out; of repeated labels for
    an id the greatest counts. Without labelled texts every text gets probability 0.5, and with one
    class only, nearly 0 or 1.
    """
    known = labels.filter("doc_id is not null and good is not null").groupBy("doc_id").agg(F.max("good").alias("good"))
    sizes = {row["good"]: row["n"] for row in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    chosen = [known.filter(F.col("good") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for label in (0, 1)]
    texts = docs.filter(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toPandas()
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    if not len(rows):
        return Network(np.zeros((WIDTH, 256, FILTERS), "f4"), np.zeros(FILTERS), np.zeros(FILTERS), 0.0)
    return train(rows["text"].tolist(), rows["good"].to_numpy("f8"), sizes.get(1, 0) / total)


def score(df: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that each whole text is good. A null text counts as empty.

    An existing column ``score`` is replaced.
    """
    small_text_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.probabilities(texts.tolist()), dtype="f8")

    return df.withColumn("score", probability(F.coalesce(F.col(text), F.lit(""))))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a hash of their id, which nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    known = ~is_held_out(F.col("doc_id"))
    found = score(docs, learn(docs.filter(known), labels.filter(known)))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
