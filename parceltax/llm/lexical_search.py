"""Exact top-k search by words, with posting lists cut into blocks of similar documents.

Documents are indexed in shards. For each word of the queries, a shard lists the documents that hold
it, grouped so that similar ones share a block. A block's summary holds, for every word, the largest
weight that any of its documents gives it. The summary bounds the score of all documents in the block,
so a block is left out only when its bound is below the query's k-th best score so far.

Words are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased. Weights and
scores are whole numbers, in the manner of BM25.
"""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parceltax.llm.storage import file_system, small_text_batches, written
from parceltax.session import scratch_dir

#: Documents of a shard, and about how many share a block.
SHARD_DOCS, BLOCK_DOCS = 4096, 64

#: Shards that a task searches.
TASK_SHARDS = 8

#: Bytes of query texts that one index is made for; more are searched in turns.
QUERY_BYTES = 8_000_000

#: Words share this many columns of a summary, and its weights are rounded up to this step.
COLUMNS, WEIGHT_STEP = 4096, 4096

#: Length of the vectors that documents are compared by.
SKETCH = 64

#: One shard in so many is searched first, for a bound that all others start from.
FIRST_LOOK = 32

#: Makes a word of each run of other bytes: A-Z become a-z, and ASCII signs become spaces.
WORD_BYTES = bytes(ord(chr(byte).lower()) if byte > 127 or chr(byte).isalnum() else 32 for byte in range(128)) + bytes(range(128, 256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """Row k of ``words`` are the places in the vocabulary of the words of the query ``ids[k]``."""

    ids: list[int | None]
    words: list[np.ndarray]
    vocabulary: dict[bytes, int]


@dataclass
class Best:
    """The best documents of one query so far; those below ``floor`` cannot be among the final ones."""

    floor: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, "i8"))
    docs: np.ndarray = field(default_factory=lambda: np.zeros(0, "i8"))

    def add(self, scores: np.ndarray, docs: np.ndarray, k: int) -> None:
        usable = scores >= self.floor
        scores, docs = np.concatenate([self.scores, scores[usable]]), np.concatenate([self.docs, docs[usable]])
        order = np.lexsort((docs, -scores))[:k]
        self.scores, self.docs = scores[order], docs[order]
        if len(order) == k:
            self.floor = max(self.floor, int(self.scores[-1]))


def compiled(rows: pd.DataFrame) -> Queries:
    """Queries from ``item_id, text`` rows; those that share an id are one query."""
    words: dict[int | None, set[bytes]] = {}
    for item_id, text in zip(rows["item_id"], rows["text"], strict=True):
        words.setdefault(None if pd.isna(item_id) else int(item_id), set()).update(words_of(text))
    vocabulary = {word: place for place, word in enumerate(sorted(set().union(*words.values())))}
    return Queries(list(words), [np.array(sorted(vocabulary[one] for one in found), "i8") for found in words.values()], vocabulary)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each range, one after another."""
    shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return np.arange(len(shift)) + shift


class Shard:
    """The documents of one shard, with the posting lists of their words.

    ``docs`` are ids, ``sizes`` how many ``words`` each has, and ``weights`` what those give it. List k is
    that of word ``listed[k]``, which gives a document at most ``peaks[k]``; it has ``list_blocks[k]``
    blocks of ``block_sizes`` members, with one row of ``summaries`` each.
    """

    ARRAYS = ("docs", "sizes", "words", "weights", "listed", "peaks", "list_blocks", "block_sizes", "members", "summaries")

    def __init__(self, **arrays: np.ndarray) -> None:
        self.arrays = arrays
        self.docs, self.sizes, self.words, self.weights = (arrays[name] for name in self.ARRAYS[:4])
        self.listed, self.peaks, self.list_blocks, self.block_sizes = (arrays[name] for name in self.ARRAYS[4:8])
        self.members, self.summaries = arrays["members"], arrays["summaries"]
        self.doc_starts, self.list_starts, self.block_starts = (
            np.cumsum(sizes, dtype="i8") - sizes for sizes in (self.sizes, self.list_blocks, self.block_sizes)
        )

    @classmethod
    def unpacked(cls, data: bytes) -> Shard:
        with np.load(io.BytesIO(zstandard.decompress(data))) as arrays:
            return cls(**arrays)

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.arrays)
        return zstandard.compress(out.getvalue(), 1)

    @classmethod
    def built(cls, docs: np.ndarray, sizes: np.ndarray, words: np.ndarray, weights: np.ndarray) -> Shard:
        """A shard of documents with at least one word each."""
        owners = np.repeat(np.arange(len(sizes), dtype="i4"), sizes)
        columns = np.zeros((len(sizes), COLUMNS), "u1")
        np.maximum.at(columns, (owners, words % COLUMNS), (-(-weights // WEIGHT_STEP)).astype("u1"))
        sketches = np.bincount(owners * SKETCH + words % SKETCH, weights, len(sizes) * SKETCH).reshape(-1, SKETCH).astype("f4")
        sketches /= np.linalg.norm(sketches, axis=1, keepdims=True)
        order = np.argsort(words, kind="stable")
        members = owners[order]
        listed, starts, counts = np.unique(words[order], return_index=True, return_counts=True)
        blocks, block_sizes = np.ones(len(listed), "i4"), []
        for place, (start, count) in enumerate(zip(starts.tolist(), counts.tolist(), strict=True)):
            if count <= BLOCK_DOCS:
                block_sizes.append([count])
                continue
            some = members[start : start + count]
            vectors = sketches[some]
            nearest = (vectors @ vectors[::BLOCK_DOCS].T).argmax(axis=1)
            members[start : start + count] = some[np.argsort(nearest, kind="stable")]
            found = np.bincount(nearest)
            block_sizes.append(found[found > 0])
            blocks[place] = len(block_sizes[-1])
        sized = np.concatenate(block_sizes).astype("i4")
        summaries = np.stack([columns[members[end - size : end]].max(axis=0) for size, end in zip(sized, np.cumsum(sized), strict=True)])
        return cls(
            docs=docs, sizes=sizes, words=words, weights=weights, listed=listed, peaks=np.maximum.reduceat(weights[order], starts),
            list_blocks=blocks, block_sizes=sized, members=members, summaries=summaries,
        )

    def search(self, words: np.ndarray, factors: np.ndarray, best: Best, k: int) -> None:
        """Add this shard's documents to the best of one query. ``factors`` are by word, of the whole vocabulary."""
        lists = np.searchsorted(self.listed, words)
        lists = lists[self.listed[np.minimum(lists, len(self.listed) - 1)] == words]
        lists = lists[np.argsort(self.peaks[lists] * factors[self.listed[lists]])]
        found = self.listed[lists]
        # a document that is only in the first of these lists scores less than the floor
        needed = lists[np.cumsum(self.peaks[lists] * factors[found]) >= best.floor]
        blocks = ranges(self.list_starts[needed], self.list_blocks[needed])
        bounds = self.summaries[blocks[:, None], found % COLUMNS].astype("f8") @ factors[found] * WEIGHT_STEP
        order = np.argsort(-bounds)
        blocks, bounds = blocks[order], bounds[order]
        own = np.zeros(len(factors), "i8")
        own[words] = factors[words]
        fresh, start, step = np.ones(len(self.docs), bool), 0, 4
        while start < len(blocks) and bounds[start] >= best.floor:
            some = blocks[start : start + step][bounds[start : start + step] >= best.floor]
            docs = np.unique(self.members[ranges(self.block_starts[some], self.block_sizes[some])])
            docs = docs[fresh[docs]]
            fresh[docs] = False
            if len(docs):
                sizes = self.sizes[docs]
                places = ranges(self.doc_starts[docs], sizes)
                best.add(np.add.reduceat(own[self.words[places]] * self.weights[places], np.cumsum(sizes) - sizes), self.docs[docs], k)
            start, step = start + step, step * 2


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id, rank, doc_id, score``, with scores above 0.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``, with whole-number ids. Equal
    scores go by ascending ``doc_id``. Null texts have no words. Documents without an id count in the
    word statistics but are not returned, repeated rows are documents of their own, and queries that
    share an ``item_id`` are one query with all their words.
    """
    spark = docs.sparkSession
    small_text_batches(spark)
    asked = queries.filter("text is not null").select("item_id", "text")
    turns = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = None
    for turn in range(turns):
        some = compiled(asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).toPandas())
        hits = _searched(docs, some, k)
        found = hits if found is None else found.union(hits)
    return found


def _searched(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each document's length in words, and how often it has each word of the queries."""
        place = shared.value.vocabulary.get
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                counts = Counter(map(place, words))
                counts.pop(None, None)
                rows.append((len(words), np.array(list(counts), "i4").tobytes(), np.array(list(counts.values()), "i4").tobytes()))
            yield pd.DataFrame(rows, columns=["n", "words", "counts"]).assign(doc_id=batch["doc_id"])

    def count_docs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(shared.value.vocabulary), "i8")
        for batch in batches:
            totals += np.bincount(np.frombuffer(b"".join(batch["words"]), "i4"), minlength=len(totals))
        held = np.flatnonzero(totals)
        yield pd.DataFrame({"word": held, "n": totals[held]})

    texts = docs.filter("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    vectors = written(texts.mapInPandas(count_words, "doc_id long, n long, words binary, counts binary"), "word-counts")
    n_docs, n_words = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    held = np.zeros(len(queries.vocabulary), "i8")
    for row in vectors.select("words").mapInPandas(count_docs, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        held[row["word"]] = row["n"]
    factors = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1))) for n in held.tolist()], "i8")

    folder, shard_docs = scratch_dir(spark, "word-index"), SHARD_DOCS

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= shard_docs:
                yield pd.concat(held)
                held = []
        if sum(map(len, held)):
            yield pd.concat(held)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One file for each task, shard after shard, and where each shard lies."""
        file = f"{folder}/{TaskContext.get().taskAttemptId()}"
        system, path = file_system(file)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(path) as out:
            for rows in gathered(batches):
                sizes = (rows["words"].map(len) // 4).to_numpy("i4")
                words, counts = (np.frombuffer(b"".join(rows[name]), "i4") for name in ("words", "counts"))
                norms = np.repeat(50 + 50 * rows["n"].to_numpy("i8") * n_docs // n_words, sizes)
                weights = 1_000_000_000 * counts.astype("i8") // (1000 * counts.astype("i8") + 20 * norms)
                data = Shard.built(rows["doc_id"].to_numpy("i8"), sizes, words, weights).packed()
                yield pd.DataFrame({"file": [file], "start": [out.tell()], "size": [len(data)]})
                out.write(data)

    def search(floors: dict[int, int]):
        known = spark.sparkContext.broadcast((factors, floors))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            by_word, least = known.value
            best = [Best(least.get(query, 1)) for query in range(len(shared.value.ids))]
            for batch in batches:
                for file, start, size in batch.itertuples(index=False, name=None):
                    system, path = file_system(file)
                    with system.open_input_file(path) as stream:
                        shard = Shard.unpacked(stream.read_at(size, start))
                    for words, own in zip(shared.value.words, best, strict=True):
                        shard.search(words, by_word, own, k)
            for query, own in enumerate(best):
                if len(own.docs):
                    yield pd.DataFrame({"query": query, "doc_id": own.docs, "score": own.scores})

        return run

    hits = "query int, doc_id long, score long"
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")

    def best(shards: DataFrame, floors: dict[int, int]) -> DataFrame:
        tasks = -(-shards.count() // TASK_SHARDS)
        every = shards.repartition(max(1, tasks)).mapInPandas(search(floors), hits)
        return every.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)

    usable = vectors.filter((F.octet_length("words") > 0) & F.col("doc_id").isNotNull())
    shards = written(usable.mapInPandas(index, "file string, start long, size long"), "word-shards")
    first = best(shards.filter(F.pmod(F.xxhash64("file", "start"), F.lit(FIRST_LOOK)) == 0), {}).filter(F.col("rank") == k)
    found = best(shards, {row["query"]: row["score"] for row in first.collect()})
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return top_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
