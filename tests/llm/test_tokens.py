"""Token ids, counts and files against the libraries called on each whole text."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from parceltax.llm import byte_pairs, token_counts, token_files
from parceltax.llm.word_tokens import WordEncoder
from tests.llm.conftest import odd_texts


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_byte_pairs_equal_the_library(table, documents, spark, tokenizers_dir):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(byte_pairs.rank_file(), "rb"))}
    codec = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for doc_id, text in odd_texts():
        ids = codec.encode_ordinary(text or "")
        expected[doc_id, len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, byte_pairs.encoded_documents(spark, table(documents)).collect())) == expected


def test_parts_join_to_the_text_and_keep_its_ids():
    text = odd_texts()[10][1] + "  \n end"
    parts = list(byte_pairs.parts(text, 1000))
    assert "".join(parts) == text and len(parts) > 50
    ranks = byte_pairs.encoding(open(byte_pairs.rank_file(), "rb").read())
    assert [one for part in parts for one in ranks.encode_ordinary(part)] == ranks.encode_ordinary(text)


def test_very_long_white_space_is_one_match_but_for_its_last_character(spark, tokenizers_dir):
    data = open(byte_pairs.rank_file(), "rb").read()
    codec, whole = byte_pairs.encoding(data), byte_pairs.whole_piece(data)
    size, mixed = 5_000_000, " \n\t\u3000" * 20_000
    cases = [(f"one{char * size}two", ["one", char * (size - 1), *([" two"] if char == " " else [char, "two"])]) for char in " \n\t"]
    cases += [(char * size, [char * size]) for char in " \n"] + [(f"{mixed}!{mixed}", [mixed[:-1], mixed[-1], "!", mixed])]
    rows = byte_pairs.encode(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "k int, text string"), byte_pairs.rank_file())
    found = {row["k"]: row["ids"] for row in rows.select("k", "ids").collect()}
    for k, (_, pieces) in enumerate(cases):
        assert found[k] == packed([one for piece in pieces for one in whole.encode_ordinary(piece)])
    short = f"a{' ' * 60_000}b\n{mixed[:60_000]}1 {' ' * 49_999}c{' ' * 60_000}"
    assert [one for ids in byte_pairs.encoded(short, codec, lambda: whole) for one in ids] == codec.encode_ordinary(short)


def library_ids(folder: str) -> list[tuple[int | None, str, list[int]]]:
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return [(doc_id, text or "", tokenizer.encode(text or "", add_special_tokens=False).ids) for doc_id, text in odd_texts()]


def test_word_encoder_equals_the_library_on_whole_texts(tokenizers_dir):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizers_dir, name)
        encoder, tokenizer = WordEncoder(open(path, "rb").read()), Tokenizer.from_file(path)
        assert encoder.by_word == (name == "byte_bpe_50k.json")
        spaces = ["a  b", "a\n b\n  c \n", "\n\nx", "it's 's <|endoftext|> b<|endoftext|>c", "a\u00a0b \u2003c", "\x1c a ", " a", "x\t y", "\r\n a b", "  "]
        texts = [text or "" for _, text in odd_texts()] + spaces
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [ids.tolist() for ids in encoder.encode(texts)] == expected
        assert [ids.tolist() for text in texts for ids in encoder.encode([text])] == expected


def test_counts_equal_the_library(table, documents, spark, tokenizers_dir):
    expected = Counter((doc_id, len(text.encode()), len(ids), len(ids) > 512) for doc_id, text, ids in library_ids(tokenizers_dir))
    assert Counter(map(tuple, token_counts.document_token_counts(spark, table(documents)).collect())) == expected


def test_only_new_texts_are_added_to_the_cache(documents, spark, tokenizers_dir, tmp_path):
    path, cache = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), str(tmp_path / "counts")
    first = token_counts.count_tokens(documents.filter("doc_id < 8"), path, cache).count()
    stored = spark.read.parquet(cache).count()
    assert (first, stored) == (8, 5)  # null, empty and the repeated text count once
    again = token_counts.count_tokens(documents, path, cache)
    assert again.filter("n_tokens is null").count() == 0
    digests = spark.read.parquet(cache).groupBy("digest").count()
    assert digests.count() == len({text or "" for _, text in odd_texts()}) and digests.filter("count > 1").isEmpty()


def test_sentencepiece_counts(documents, tokenizers_dir, tmp_path):
    counted = token_counts.count_tokens(documents, os.path.join(tokenizers_dir, "piece_bpe_32k.model"), str(tmp_path / "counts"))
    assert {row["n_tokens"] for row in counted.filter("text = 'one'").collect()} == {1}


def test_token_files_round_trip(table, documents, spark, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 500)
    rows = token_files.tokenized_documents(spark, table(documents)).orderBy("start").collect()
    ordered = sorted(library_ids(tokenizers_dir), key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode()))
    start = 0
    for row, (doc_id, _, ids) in zip(rows, ordered, strict=True):
        assert tuple(row) == (doc_id, start, len(ids) + 1, zlib.crc32(packed([*ids, 0])))
        start += len(ids) + 1


@pytest.mark.parametrize("block", [1, 16, 8192])
@pytest.mark.parametrize("size", [0, 1, 128, 700])
def test_shard_answers_from_single_blocks(monkeypatch, block, size):
    monkeypatch.setattr(token_files, "BLOCK", block)
    ids = np.random.default_rng(3).integers(0, 40, size).astype("<u4")
    shard = token_files.Shard(token_files.pack(ids, np.array([size, 0]), [5, None]))
    assert (shard.tokens() == ids).all() and shard.doc_ids == [5, None] and shard.lengths.tolist() == [size, 0]
    assert [shard.token(k) for k in range(size)] == ids.tolist()
    for token in (0, 17, 39, 63, 64, 1000):
        assert shard.count(token, size // 9, size // 2) == (ids[size // 9 : size // 2] == token).sum()
        assert shard.places(token) == np.flatnonzero(ids == token).tolist()
    with pytest.raises(IndexError):
        shard.token(size)


def test_one_question_unpacks_few_blocks(monkeypatch):
    ids = np.random.default_rng(4).integers(0, 50_000, 1_000_000).astype("<u4")
    shard = token_files.Shard(token_files.pack(ids, np.array([len(ids)]), [1]))
    unpacked, block = [], token_files.Shard._block
    monkeypatch.setattr(token_files.Shard, "_block", lambda self, *at: unpacked.append(at) or block(self, *at))
    assert shard.token(765_432) == ids[765_432] and len(set(unpacked)) <= 16
    unpacked.clear()
    assert shard.count(int(ids[7]), 5, 900_000) == (ids[5:900_000] == ids[7]).sum() and len(set(unpacked)) <= 32


def test_empty_tables(table, no_documents, spark, tokenizers_dir):
    folder = table(no_documents)
    for job in (byte_pairs.encoded_documents, token_counts.document_token_counts, token_files.tokenized_documents):
        assert job(spark, folder).count() == 0
