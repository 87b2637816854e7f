"""Language-model scores: the probability of a text over all its segmentations into subwords.

A published vocabulary gives the pieces. Their probabilities are counted on the training texts,
since the vocabulary's own scores are merge ranks. A word's probability is the sum over every way
to spell it with pieces, by a forward recursion over its characters. No piece spans two words, so a
text's probability is the product over its words and its end.

Each distinct word is scored once. Documents are kept in blocks as lists of places by word; a block
gets back one row for each of its distinct words, not for each place. Common words would meet in one
task there. They are few, so every task knows their scores and adds them up while it reads the texts.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.llm.storage import loaded, shipped_file, written

#: Lower-cases A-Z and leaves other bytes.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: The token that ends each text, in place of a word.
END = b""

#: Documents and bytes of text after which a block closes.
BLOCK_DOCS, BLOCK_BYTES = 50_000, 24_000_000

#: A word is common when it is one in so many tokens or more. So there are no more common words than
#: this; longer ones than ``COMMON_BYTES`` are not counted among them.
COMMON, COMMON_BYTES = 10_000, 100

#: What is summed over a text's words.
SUMS = ["n_known", "base_score", "score"]

#: Marks the start of a word in the vocabulary.
WORD_START = chr(0x2581)

LOG_10 = math.log(10)

#: What no piece of the vocabulary begins with.
NO_PIECE = object()


def words_of(text: str) -> list[bytes]:
    """The words of a text, parted by ASCII white space, with A-Z lower-case."""
    return text.encode().translate(LOWER).split()


def with_prefixes(pieces: dict[str, float]) -> dict[str, float | None]:
    """The pieces' log probabilities, and None for what only begins a piece."""
    return {piece[:size]: None for piece in pieces for size in range(1, len(piece))} | pieces


def spell(word: str, pieces: dict[str, float | None]) -> float:
    """The log probability of a word, summed over all its segmentations."""
    text = WORD_START + word
    reached: list[float | None] = [0.0] + [None] * len(text)
    for start in range(len(text)):
        before = reached[start]
        if before is None:
            continue
        for end in range(start + 1, len(text) + 1):
            piece = pieces.get(text[start:end], NO_PIECE)
            if end == start + 1 and (piece is None or piece is NO_PIECE):
                piece = _by_bytes(text[start], pieces) or piece
            if piece is NO_PIECE:
                break
            if piece is None:
                continue
            path, other = before + piece, reached[end]
            if other is not None:
                if other > path:
                    path, other = other, path
                path += math.log1p(math.exp(other - path))
            reached[end] = path
            if end == start + 1 and text[start:end] not in pieces:
                break
    return reached[-1] if reached[-1] is not None else -math.inf


def _by_bytes(char: str, pieces: dict[str, float | None]) -> float | None:
    """The log probability of a character spelled by the vocabulary's pieces for bytes."""
    found = [pieces.get(f"<0x{byte:02X}>") for byte in char.encode()]
    return None if None in found else sum(found)


def text_scores(docs: DataFrame, is_training: Column, vocabulary_file: str) -> DataFrame:
    """Log10 probabilities of each whole text of ``docs`` (``doc_id, text``).

    ``is_training`` chooses the rows to learn from. Returns ``doc_id, is_training, n_tokens``
    (words and one end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (add-one smoothed word frequencies) and ``score`` (subwords). A null text is empty: only its
    end counts. ``vocabulary_file`` is a sentencepiece model with pieces for bytes.
    """
    spark = docs.sparkSession
    vocabulary = shipped_file(spark, vocabulary_file)
    texts = docs.select("doc_id", F.coalesce(is_training, F.lit(False)).alias("is_training"), F.coalesce("text", F.lit("")).alias("text"))
    model = lambda data: sentencepiece.SentencePieceProcessor(model_proto=data)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def frame() -> pd.DataFrame:
            every = list(counts[True].keys() | counts[False].keys())
            return pd.DataFrame({"word": every, "n": [counts[True][word] for word in every]})

        for batch in batches:
            for text, training in zip(batch["text"], batch["is_training"], strict=True):
                counts[bool(training)].update([*words_of(text), END])
            if sum(map(len, counts.values())) > 500_000:
                yield frame()
                counts = {True: Counter(), False: Counter()}
        yield frame()

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = loaded("pieces", vocabulary.value, model)
        totals = np.zeros(pieces.get_piece_size(), "i8")
        for batch in batches:
            found = pieces.encode([word.decode() for word in batch["word"]], num_threads=1)
            sizes = [len(ids) for ids in found]
            every = np.fromiter((one for ids in found for one in ids), "i8", sum(sizes))
            totals += np.bincount(every, np.repeat(batch["n"], sizes), len(totals)).astype("i8")
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"piece": used, "n": totals[used]})

    known = written(
        texts.select("text", "is_training").mapInPandas(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "words",
    )
    tokens, distinct, ends = known.agg(
        F.sum("n"), F.count_if(F.col("n") > 0), F.sum(F.when(F.octet_length("word") == 0, F.col("n")))
    ).first()
    tokens, distinct, ends = tokens or 0, distinct or 0, ends or 0
    counted = known.filter((F.col("n") > 0) & (F.octet_length("word") > 0)).mapInPandas(count_pieces, "piece int, n long")
    seen = {row["piece"]: row["n"] for row in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    pieces = model(vocabulary.value)
    usable = [k for k in range(pieces.get_piece_size()) if not (pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_unused(k))]
    total = math.log(sum(seen.get(k, 0) + 1 for k in usable) + ends + 1)
    logs = {pieces.id_to_piece(k): math.log(seen.get(k, 0) + 1) - total for k in usable}
    end_log = math.log(ends + 1) - total
    shared = spark.sparkContext.broadcast(with_prefixes(logs))

    @F.pandas_udf("double")
    def spelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value
        for words in batches:
            yield words.map(lambda word: (spell(word.decode(), table) if word else end_log) / LOG_10)

    base = F.log10((F.col("n") + 1) / F.lit(float(tokens + distinct + 1)))
    scored = written(known.select("word", "n", (F.col("n") > 0).alias("known"), base.alias("base"), spelled("word").alias("log")), "word-scores")
    common = scored.filter((F.col("n") > 0) & (F.col("n") * COMMON >= tokens) & (F.octet_length("word") <= COMMON_BYTES))
    frequent = spark.sparkContext.broadcast({bytes(row["word"]): (1.0, row["base"], row["log"]) for row in common.collect()})

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A block's row for each distinct word that isn't common, and one that lists its documents.

        That row has the sums over the common words. Its key holds a space, so that it is no word's.
        """
        scores = frequent.value
        task, number, size = TaskContext.get().partitionId(), 0, 0
        codes: dict[bytes, int] = {}
        held: list[np.ndarray] = []
        rows: list[tuple[str | None, bool, int]] = []

        def frames() -> Iterator[pd.DataFrame]:
            block = task << 32 | number
            words, every = list(codes), np.concatenate(held)
            owners = np.repeat(np.arange(len(held), dtype="<u2"), [len(one) for one in held])
            rare = np.array([word not in scores for word in words])
            values = np.array([scores.get(word, (0.0, 0.0, 0.0)) for word in words])
            sums = [np.bincount(owners, values[every, k], len(held)).tolist() for k in range(3)]
            listed = json.dumps([(*row, *found) for row, *found in zip(rows, *sums, strict=True)])
            yield pd.DataFrame({"block": [block], "word": [b" %d" % block], "places": [listed.encode()]})
            left = rare[every]
            every, owners = every[left], owners[left]
            ends = np.cumsum(np.bincount(every, minlength=len(words))) * 2
            packed, starts = owners[np.argsort(every, kind="stable")].tobytes(), np.concatenate([[0], ends[:-1]]).tolist()
            others = np.flatnonzero(rare).tolist()
            for first in range(0, len(others), 20_000):
                some = others[first : first + 20_000]
                yield pd.DataFrame({"block": block, "word": [words[k] for k in some], "places": [packed[starts[k] : ends[k]] for k in some]})

        for batch in batches:
            for doc_id, training, text in zip(batch["doc_id"], batch["is_training"], batch["text"], strict=True):
                held.append(np.array([codes.setdefault(word, len(codes)) for word in [*words_of(text), END]], "i4"))
                rows.append((doc_id, bool(training), len(held[-1])))
                size += len(text)
                if len(held) >= BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield from frames()
                    number, size, codes, held, rows = number + 1, 0, {}, [], []
        if held:
            yield from frames()

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The documents of each block, with the sums over their words."""
        docs: dict[int, list] = {}
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, rows in batch.groupby("block"):
                listed = rows["log"].isna()
                for places in rows["places"][listed]:
                    docs[block] = json.loads(places)
                words = rows[~listed]
                owners = np.frombuffer(b"".join(words["places"]), "<u2")
                sizes = words["places"].map(len).to_numpy("i8") // 2
                total = sums.setdefault(block, np.zeros((3, BLOCK_DOCS)))
                for place, name in enumerate(("known", "base", "log")):
                    total[place] += np.bincount(owners, np.repeat(words[name].to_numpy("f8"), sizes), BLOCK_DOCS)
        for block, rows in docs.items():
            found = pd.DataFrame(rows, columns=["doc_id", "is_training", "n_tokens", *SUMS])
            if block in sums:
                found[SUMS] += sums[block][:, : len(rows)].T
            yield found

    found = (
        texts.withColumn("doc_id", F.col("doc_id").cast("string"))
        .mapInPandas(places, "block long, word binary, places binary")
        .join(scored, "word", "left")
        .select("block", "places", F.col("known").cast("int").alias("known"), "base", "log")
        .repartition("block")
        .mapInPandas(add_up, "doc_id string, is_training boolean, n_tokens long, n_known double, base_score double, score double")
    )
    return found.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "is_training", "n_tokens", F.col("n_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    found = text_scores(docs, F.coalesce(training, F.lit(True)), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
