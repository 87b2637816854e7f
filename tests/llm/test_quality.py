"""The byte network against a plain convolution, and its accuracy on texts held out."""

from __future__ import annotations

import numpy as np
from zlib import crc32

from parceltax.llm import quality
from tests.llm.conftest import odd_texts, prose


def test_strongest_responses_cover_whole_texts(monkeypatch):
    monkeypatch.setattr(quality, "CHUNK_BYTES", 50)
    table = np.random.default_rng(2).normal(size=(6, 256, 4)).astype("f4")
    texts = ["", "a", *(prose(k, k * 9) for k in range(6)), "", "é" * 200, "x" * 49]
    found, stretches = quality.strongest(texts, table, places=True)
    assert np.array_equal(found, quality.strongest(texts, table)[0])
    for text, row, seen in zip(texts, found, stretches, strict=True):
        data = bytes(5) + text.encode() + bytes(5)
        plain = [sum(table[k, data[at + k]] for k in range(6)) for at in range(len(data) - 5)]
        assert np.allclose(np.max(plain, axis=0), row, atol=1e-5)
        assert [bytes(one) for one in seen] == [data[at : at + 6] for at in np.argmax(plain, axis=0)]


def test_quality_of_documents_held_out(spark, table):
    # the bad texts are made up: prose with signs after some words
    texts = [(k, prose(k, 60) if k % 3 else prose(k, 30) + " $$$ ".join(prose(k + 1, 30).split())) for k in range(900)]
    odd = [(k + 5000 if k else None, text) for k, text in odd_texts()]
    labels = [(k, int(k % 3 > 0)) for k in range(900)] + [(1, 1), (5001, None), (None, 0), (9999, 1)]
    folder = table(spark.createDataFrame(texts + odd, "doc_id long, text string"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).collect()
    assert len(rows) == len(texts) + len(odd)
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3) for row in rows)
    assert all(row["held_out"] == (row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % 5 == 0) for row in rows)
    held_out = [row["predicted"] == (row["doc_id"] % 3 > 0) for row in rows if row["held_out"] and row["doc_id"] < 900]
    assert len(held_out) > 100 and np.mean(held_out) > 0.97


def test_quality_without_labels_or_documents(spark, no_documents, documents):
    labels = spark.createDataFrame([], "doc_id long, good int")
    network = quality.learn(documents, labels)
    assert {row["score"] for row in quality.score(documents, network).collect()} == {0.5}
    assert quality.score(no_documents, network).count() == 0
    one_class = quality.learn(documents, documents.selectExpr("doc_id", "1 as good"))
    assert all(row["score"] > 0.9 for row in quality.score(documents, one_class).collect())
