"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids travel as binary: little-endian unsigned 32-bit integers, one after another.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.llm.storage import loaded, shipped_file, small_text_batches

#: How texts are split before merging; the published pattern of these rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts above this many characters are encoded in parts.
PART_CHARS = 100_000

#: A space or line end after a letter or digit always starts a new match of the pattern.
SAFE_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[ \n])")


#: White space of this length is taken out before the pattern runs, which would run out of stack on it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters, cut only at safe boundaries."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encoding(data: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's bytes, without special tokens."""
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, data.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def whole_piece(data: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's bytes that takes each text as one match of the pattern."""
    return encoding(data, "(?s:.+)")


def encoded(text: str, codec: tiktoken.Encoding, whole: Callable[[], tiktoken.Encoding]) -> Iterator[list[int]]:
    """The ids of a text, part by part. ``whole`` gives the encoding of single matches, which few texts need.

    The pattern makes one match of a run of white space, but leaves the last character to what follows.
    """
    start = 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 50_000 else ():
        end = run.end() - (run.end() < len(text))
        yield from map(codec.encode_ordinary, parts(text[start : run.start()]))
        yield whole().encode_ordinary(text[run.start() : end])
        start = end
    yield from map(codec.encode_ordinary, parts(text[start:]))


def encode(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as column ``ids`` (it replaces one of that name).

    A null or empty text has no ids (empty binary). Strings of special tokens are plain text.
    """
    small_text_batches(df.sparkSession)
    ranks = shipped_file(df.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = loaded("tiktoken", ranks.value, encoding)
        whole = lambda: loaded("tiktoken-piece", ranks.value, whole_piece)
        for texts in batches:
            yield pd.Series(b"".join(np.array(ids, "<u4").tobytes() for ids in encoded(text, codec, whole)) for text in texts)

    return df.withColumn(ids, ids_of(F.coalesce(F.col(text), F.lit(""))))


def decode(df: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for as column ``decoded``.

    The bytes need not be valid UTF-8 when the ids are a part of a text. Null ids give no bytes.
    """
    ranks = shipped_file(df.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = loaded("tiktoken", ranks.value, encoding)
        for packed in batches:
            yield pd.Series(codec.decode_bytes(np.frombuffer(row, "<u4").tolist()) for row in packed)

    return df.withColumn(decoded, bytes_of(F.coalesce(F.col(ids), F.lit(b""))))


def rank_file(folder: str | None = None) -> str:
    """The many-language rank file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, rank_file()), rank_file())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
