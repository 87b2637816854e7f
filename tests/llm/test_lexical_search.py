"""Ranked search by words against a plain scan of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from parceltax.llm import lexical_search
from tests.llm.conftest import odd_texts, prose


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda found: found.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, k: int) -> list[tuple]:
    counted = [(doc_id, Counter(plain_words(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(words) for _, words in counted), sum(words.total() for _, words in counted)
    held = Counter(word for _, words in counted for word in words)
    rows = []
    for item_id in {item_id for item_id, _ in items}:
        asked = {word for one, text in items if one == item_id for word in plain_words(text)}
        scores = []
        for doc_id, words in counted:
            norm = 50 + 50 * words.total() * n_docs // n_words
            factor = lambda word: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[word] + 1)))
            score = sum(factor(word) * (10**9 * words[word] // (1000 * words[word] + 20 * norm)) for word in asked if words[word])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize(("shard_docs", "columns", "first_look"), [(2048, 4096, 32), (40, 8, 1)])
def test_search_agrees_with_a_plain_scan(spark, monkeypatch, shard_docs, columns, first_look):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(lexical_search, "COLUMNS", columns)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 8)
    monkeypatch.setattr(lexical_search, "FIRST_LOOK", first_look)
    docs = [(1000 + k, prose(k % 250, 20 + k % 90)) for k in range(300)] + odd_texts()
    items = [(k, prose(k * 7, 12)) for k in range(20)] + [(3, "one été"), (None, "KA lo"), (90, None), (91, ""), (92, "nothing_here"), (93, "é")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as n").repartition(3)
    found = lexical_search.top_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_search(docs, items, 10), key=repr)


def test_blocks_are_skipped_only_below_the_floor():
    draw = np.random.default_rng(1)
    sizes = np.full(1000, 12, "i4")
    words = np.concatenate([draw.choice(400, 12, replace=False) for _ in sizes]).astype("i4")
    weights = draw.integers(1, 1_000_000, len(words))
    shard = lexical_search.Shard.unpacked(lexical_search.Shard.built(np.arange(1000), sizes, words, weights).packed())
    factors, asked = draw.integers(0, 9000, 400), np.arange(0, 400, 20)
    scores = np.where(np.isin(words, asked), factors[words] * weights, 0).reshape(1000, 12).sum(axis=1)
    best = lexical_search.Best(1)
    shard.search(asked, factors, best, 15)
    order = np.lexsort((np.arange(1000), -scores))[:15]
    assert best.docs.tolist() == order.tolist() and best.scores.tolist() == scores[order].tolist()


def test_search_without_documents_or_queries(spark, no_documents, documents):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.top_documents(no_documents, items).count() == 0
    assert lexical_search.top_documents(documents, items.filter("false")).count() == 0
