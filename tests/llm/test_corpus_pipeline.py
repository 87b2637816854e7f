"""The corpus pipeline keeps clean documents and drops what its stages find."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import SCHEMA, odd_texts, prose


def test_stages(spark, table, tokenizers_dir):
    clean = [(k, prose(k + 3000, 150)) for k in range(40)]
    items = [prose(900 + k, 40) for k in range(5)]
    copies = [(100 + k, clean[k][1] + (" more" if k % 2 else "")) for k in range(10)]
    leaked = [(200 + k, f"{prose(k, 60)} {item} {prose(k + 70, 60)}") for k, item in enumerate(items)]
    odd = [(None if doc_id is None else 300 + doc_id, text) for doc_id, text in odd_texts()]
    rows = [(doc_id, text, "aa", "made up", 0) for doc_id, text in clean + copies + leaked + odd]
    folder = table(spark.createDataFrame(rows, SCHEMA))
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    ids = [row["doc_id"] for row in found]
    assert set(range(40)) <= set(ids) and not {*range(100, 110), *range(200, 205), 301, 302, 303} & set(ids)
    assert len(ids) == len(set(ids)) and {305, 310} <= set(ids) and 306 not in ids
    assert all(row["exact"] and len(row["ids"]) > 0 for row in found)


def test_no_documents(spark, table, no_documents, tokenizers_dir):
    folder = table(no_documents)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
