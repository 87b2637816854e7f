"""A training corpus from raw documents, in stages that are written and read back.

Each stage is a function of ``(spark, docs, data_dir)``. All but the last keep or drop whole rows
and return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.llm import byte_pairs, decontamination, language_id, ngram_join
from parceltax.llm.storage import written


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are in; texts without a letter go."""
    languages = language_id.learn(docs.select("text", "lang"))
    found = language_id.identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), languages)
    return found.filter(~F.col("rejected")).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id.

    Of rows that share that id and text one stays. Texts without words are no duplicates.
    """
    found = ngram_join.near_duplicates(docs.select("doc_id", "text"))
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_id"), "text_key").distinct()
    keyed = docs.withColumn("_key", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    rows = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("text_key")), "left_semi")
    return rows.dropDuplicates(["doc_id", "_key"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    leaked = written(decontamination.leaks(docs.select("doc_id", "text"), items).select(F.col("doc_id").alias("_id")).distinct(), "leaked")
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, which decode to the text exactly."""
    ranks = byte_pairs.rank_file()
    coded = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.withColumn("exact", exact).drop("decoded")


STAGES = [
    ("language identification", known_languages),
    ("near-duplicates", distinct_texts),
    ("benchmark decontamination", without_benchmarks),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return written(STAGES[-1][1](spark, docs, data_dir), "corpus")
