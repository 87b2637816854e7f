"""Rows that the text jobs must cope with."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def prose(seed: int, words: int) -> str:
    """Invented text, the same for each seed."""
    draw = random.Random(seed)
    parts = ["ka", "lo", "mir", "ten", "su", "ve", "dor", "an", "is", "gra", "pel", "oth"]
    made = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(word.capitalize() + "." if draw.random() < 0.1 else word for word in made)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and invented texts: nulls, blanks, repeats, long runs, other scripts, special strings."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(5, 300)), (6, prose(5, 300)), (6, prose(5, 300)),
        (7, "x" * 3000), (8, "a  b \n\n c d  e\x1cf\x85g  "), (9, "été 東京 don't I'LL !!!  <|endoftext|> end<|endoftext|>x"),
        (10, prose(10, 30_000)), (None, "no id here"), (None, None), (11, "\U0001f600 İstanbul 123 4567"),
        (12, prose(12, 300)), (13, "one"),
    ]


@pytest.fixture
def documents(spark: SparkSession):
    rows = [(doc_id, text, "en" if doc_id else None, "made up", len(text or "")) for doc_id, text in odd_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def no_documents(spark: SparkSession):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def table(tmp_path):
    """Writes a table into a folder of its own, with a column the jobs don't know, and names the folder."""

    def write(df, name: str = "documents") -> str:
        df.selectExpr("*", "1 as n_tokens", "'x' as score").write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
