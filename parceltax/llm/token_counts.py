"""Token counts with a cache keyed by text and tokenizer digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.llm.storage import loaded, shipped_file
from parceltax.llm.word_tokens import WordEncoder
from parceltax.session import scratch_dir

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"

#: Documents with more tokens than this are flagged.
TOKEN_LIMIT = 512


def tokenizer_version(name: str, data: bytes) -> str:
    """A digest of the vocabulary file and the library's version: counts may change with either."""
    library = sentencepiece if name.endswith(".model") else tokenizers
    return hashlib.sha256(data + library.__version__.encode()).hexdigest()[:32]


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text, encoding only texts not counted before.

    ``cache`` is a folder of stored counts, created when missing; new counts are appended to it.
    Texts are matched by the SHA-256 of their UTF-8 bytes; null counts as the empty text. No other
    normalisation applies, since white space and case change the count. One run at a time may
    write to a cache. A ``.model`` file is read by sentencepiece, a ``.json`` file by tokenizers.
    """
    spark = docs.sparkSession
    vocabulary = shipped_file(spark, tokenizer_file)
    version = tokenizer_version(tokenizer_file, vocabulary.value)
    pieces = tokenizer_file.endswith(".model")

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if pieces:
            model = loaded("pieces", vocabulary.value, lambda x: sentencepiece.SentencePieceProcessor(model_proto=x))
            for texts in batches:
                yield texts.map(lambda one: len(model.encode(one)))
        else:
            encoder = loaded("words", vocabulary.value, WordEncoder)
            for texts in batches:
                yield pd.Series([len(ids) for ids in encoder.encode(texts.tolist())], dtype="i8")

    def stored() -> DataFrame:
        found = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return found.filter(F.col("tokenizer") == version).select(F.col("digest").alias("_digest"), "n_tokens")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.drop("n_tokens").withColumn("_digest", F.unhex(F.sha2(whole, 256)))
    misses = (
        keyed.select("_digest", whole.alias("_text"))
        .join(stored(), "_digest", "left_anti")
        .dropDuplicates(["_digest"])
    )
    (
        misses.select(F.col("_digest").alias("digest"), counted("_text").alias("n_tokens"), F.lit(version).alias("tokenizer"))
        .write.mode("append").partitionBy("tokenizer").parquet(cache)
    )
    return keyed.join(stored(), "_digest", "left").drop("_digest")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(sized, tokenizer_file, scratch_dir(spark, "token-counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
