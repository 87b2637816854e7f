"""Hashes of word n-grams, and connected groups of linked keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltax.llm.storage import written

#: Which bytes of lower-case UTF-8 text belong to words: digits, letters and all beyond ASCII.
WORD_BYTES = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])

#: An odd multiplier and its inverse modulo 2**64: a word's hash doesn't depend on where it stands.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, at least ``size`` of them."""
    if len(_POWERS.get(base, ())) < size:
        steps = np.full(1 << max(16, size.bit_length()), base, "u8")
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype="u8")
    return _POWERS[base][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order, whatever its case."""
    data = np.frombuffer(text.lower().encode(), "u1")
    inside = np.concatenate([[False], WORD_BYTES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(data * _powers(BASE, len(data)), dtype="u8")])
    return mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(data) + 1)[starts])


def shingles(text: str, words: int) -> np.ndarray:
    """The distinct hashes of a text's word n-grams, ascending. A shorter text is one n-gram."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    found = np.zeros(len(hashes) - size + 1, "u8")
    for place in range(size):
        found = found * np.uint64(BASE) + hashes[place : place + len(found)]
    return np.unique(mixed(found))


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``a, b`` edges; a component is its smallest node.

    Each round every node takes the smallest label around it, and then that label's own label,
    so the rounds grow with the logarithm of a chain's length.
    """
    pairs = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = written(pairs.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        around = pairs.join(labels, pairs["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = written(
            labels.join(around, labels["node"] == around["a"]).select(
                "node", F.least("component", "near").alias("component"), F.col("component").alias("former")
            ),
            "labels",
        )
        own = nearer.select(F.col("node").alias("_at"), F.col("component").alias("_of"))
        jumped = written(
            nearer.join(own, F.col("component") == F.col("_at")).select("node", F.least("component", "_of").alias("component"), "former"),
            "labels",
        )
        labels = jumped.select("node", "component")
        if jumped.filter("component != former").isEmpty():
            return labels
