"""Token-id files: one wavelet matrix per shard.

A wavelet matrix stores ids as bit-planes. Plane by plane, from the highest bit, the ids are
dealt into those with a 0 and those with a 1, each side in its former order. Each plane is
compressed in blocks, and the file holds the count of ones before each block. "How many ones before
here" (rank) and "where is the n-th one" (select) so unpack a single block. They give single tokens,
counts of a token in a range and the places of a token without restoring the ids.

File: ``WVM2``, the header's length (4 bytes), the header (JSON: tokens, documents, zeros in each
plane, bytes of the next two parts), document lengths (8 bytes each), document ids (8 bytes each,
and a null flag), for each plane the ones before each block and in all (4 bytes each), the end of
each plane's blocks (8 bytes each), and the blocks. Numbers are little-endian. The document parts
and the blocks are zstd-compressed.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parceltax.llm.storage import file_system, loaded, shipped_file, written
from parceltax.llm.word_tokens import WordEncoder
from parceltax.session import scratch_dir

MAGIC = b"WVM2"

#: Bytes of a plane that are compressed together.
BLOCK = 8192

#: A shard closes with the document that brings it to this many tokens.
SHARD_TOKENS = 4_000_000

#: Ends each document.
END_ID = 0

MANIFEST_SCHEMA = "part int, shard int, n_docs long, n_tokens long, path string"


def pack(ids: np.ndarray, lengths: np.ndarray, doc_ids: list[int | None]) -> bytes:
    """The file of one shard: all ``ids``, and the length and id of each document."""
    planes = int(ids.max(initial=0)).bit_length() or 1
    compress = zstandard.ZstdCompressor(level=1).compress
    zeros, before, blocks, rest = [], [], [], ids.astype("<u4" if planes > 16 else "<u2")
    for plane in reversed(range(planes)):
        ones = (rest & rest.dtype.type(1 << plane)).astype(bool)
        bits = np.packbits(ones, bitorder="little")
        parts = range(0, len(bits), BLOCK)
        before.append(np.cumsum([0, *(int(np.bitwise_count(bits[k : k + BLOCK]).sum()) for k in parts)]))
        blocks += [compress(bits[k : k + BLOCK].tobytes()) for k in parts]
        low = np.compress(~ones, rest)
        zeros.append(len(low))
        rest = np.concatenate([low, np.compress(ones, rest)])
    known = np.array([one is not None for one in doc_ids], "u1")
    docs = [
        compress(part)
        for part in (lengths.astype("<i8").tobytes(), np.array([one or 0 for one in doc_ids], "<i8").tobytes() + known.tobytes())
    ]
    header = json.dumps({"tokens": len(ids), "docs": len(doc_ids), "zeros": zeros, "parts": [len(part) for part in docs]}).encode()
    ends = np.cumsum([len(block) for block in blocks], dtype="<i8")
    return b"".join(
        [MAGIC, len(header).to_bytes(4, "little"), header, *docs, np.array(before, "<u4").tobytes(), ends.tobytes(), *blocks]
    )


class Shard:
    """One shard file in memory. Blocks stay compressed until a question needs them."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        start = 8 + int.from_bytes(data[4:8], "little")
        header = json.loads(data[8:start])
        self.n_tokens, self.zeros, self._n_docs = header["tokens"], header["zeros"], header["docs"]
        self._unpack = zstandard.ZstdDecompressor().decompress
        self._docs = []
        for size in header["parts"]:
            self._docs.append(data[start : start + size])
            start += size
        planes, blocks = len(self.zeros), -(-self.n_tokens // (8 * BLOCK))
        self._before = np.frombuffer(data, "<u4", planes * (blocks + 1), start).reshape(planes, blocks + 1).astype("i8")
        start += 4 * planes * (blocks + 1)
        ends = np.frombuffer(data, "<i8", planes * blocks, start)
        start += 8 * planes * blocks
        self._ends = (start + np.concatenate([[0], ends])).tolist()
        self._data = memoryview(data)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The tokens of each document."""
        return np.frombuffer(self._unpack(self._docs[0]), "<i8")

    @cached_property
    def doc_ids(self) -> list[int | None]:
        """The id of each document."""
        data = self._unpack(self._docs[1])
        ids, known = np.frombuffer(data, "<i8", self._n_docs), data[8 * self._n_docs :]
        return [int(one) if flag else None for one, flag in zip(ids, known, strict=True)]

    def _block(self, plane: int, block: int) -> np.ndarray:
        """The packed bits of one block."""
        k = plane * (self._before.shape[1] - 1) + block
        return np.frombuffer(self._unpack(self._data[self._ends[k] : self._ends[k + 1]]), "u1")

    def _rank(self, plane: int, place: int) -> int:
        """The ones of a plane before a place."""
        block, rest = divmod(place, 8 * BLOCK)
        found = int(self._before[plane, block])
        if rest:
            bits = self._block(plane, block)
            found += int(np.bitwise_count(bits[: rest // 8]).sum())
            if rest % 8:
                found += (int(bits[rest // 8]) & ((1 << rest % 8) - 1)).bit_count()
        return found

    def _select(self, plane: int, one: bool, ranks: np.ndarray) -> np.ndarray:
        """Where a plane's ones, or zeros, with these ascending ranks stand."""
        before = self._before[plane]
        if not one:
            before = np.minimum(np.arange(len(before)) * 8 * BLOCK, self.n_tokens) - before
        cuts = np.searchsorted(ranks, before)
        found = np.empty_like(ranks)
        for block in np.flatnonzero(np.diff(cuts)).tolist():
            bits = np.unpackbits(self._block(plane, block), bitorder="little")
            inside = slice(cuts[block], cuts[block + 1])
            found[inside] = np.flatnonzero(bits == one)[ranks[inside] - before[block]] + block * 8 * BLOCK
        return found

    def token(self, place: int) -> int:
        """The id at one place."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        found = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._rank(plane, place)
            one = self._rank(plane, place + 1) - ones
            found = 2 * found + one
            place = zeros + ones if one else place - ones
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the last plane's order holds the token's occurrences between two places."""
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            one = token >> (len(self.zeros) - plane - 1) & 1
            start, end = ((zeros + self._rank(plane, x) if one else x - self._rank(plane, x)) for x in (start, end))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs between two places."""
        first, last = self._range(token, start, self.n_tokens if end is None else end)
        return last - first

    def places(self, token: int) -> list[int]:
        """Every place of a token, ascending."""
        found = np.arange(*self._range(token, 0, self.n_tokens))
        for plane in reversed(range(len(self.zeros))):
            if len(found):
                one = bool(found[0] >= self.zeros[plane])
                found = self._select(plane, one, found - self.zeros[plane] if one else found)
        return found.tolist()

    def tokens(self) -> np.ndarray:
        """All ids in order, from the lowest plane up."""
        rest = np.zeros(self.n_tokens, "<u4" if len(self.zeros) > 16 else "<u2")
        for step, plane in enumerate(reversed(range(len(self.zeros)))):
            blocks = [self._block(plane, block) for block in range(self._before.shape[1] - 1)]
            packed = np.concatenate([np.zeros(0, "u1"), *blocks])
            ones = np.unpackbits(packed, count=self.n_tokens, bitorder="little").astype(bool)
            before, zeros = np.empty_like(rest), self.zeros[plane]
            np.place(before, ~ones, rest[:zeros])
            np.place(before, ones, rest[zeros:] | (1 << step))
            rest = before
        return rest


def write_shards(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encode ``doc_id, text`` rows into shard files under ``folder``, in ascending doc_id order.

    Null ids come first, equal ids stay together, a null text is empty; each document ends with
    ``END_ID`` and is never divided. Returns the manifest, one row per shard in order. A task that
    runs again writes files of new names; only those in the manifest count.
    """
    spark = docs.sparkSession
    vocabulary = shipped_file(spark, tokenizer_file)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = loaded("words", vocabulary.value, WordEncoder), TaskContext.get()
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        end, shard = np.array([END_ID], "<u4"), 0
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        size = 0

        def close() -> pd.DataFrame:
            path = f"tokens-{task.partitionId():06d}-{shard:04d}-{task.taskAttemptId()}.wvm"
            lengths = np.array([len(one) + 1 for one in ids], "<i8")
            with system.open_output_stream(f"{root}/{path}") as out:
                out.write(pack(np.concatenate([part for one in ids for part in (one, end)]), lengths, doc_ids))
            return pd.DataFrame([(task.partitionId(), shard, len(ids), int(lengths.sum()), f"{folder}/{path}")])

        for batch in batches:
            for doc_id, found in zip(batch["doc_id"], encoder.encode(batch["text"].tolist()), strict=True):
                ids.append(found)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(found) + 1
                if size >= SHARD_TOKENS:
                    yield close()
                    shard, size, ids, doc_ids = shard + 1, 0, [], []
        if ids:
            yield close()

    ordered = (
        docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("doc_id").alias("_at"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("_at")
        .sortWithinPartitions("_at", "text")
        .select("doc_id", "text")
    )
    return written(ordered.mapInPandas(write, MANIFEST_SCHEMA), "token-manifest")


def read_shards(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start`` (tokens before it) and ``ids``, packed
    as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                system, name = file_system(path)
                with system.open_input_stream(name) as stream:
                    shard = Shard(stream.read())
                ends = np.cumsum(shard.lengths)
                ids = shard.tokens()
                for first in range(0, len(ends), 1000):
                    rows = range(first, min(first + 1000, len(ends)))
                    begins = [int(ends[row] - shard.lengths[row]) for row in rows]
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array([shard.doc_ids[row] for row in rows], "Int64"),
                            "start": [start + begin for begin in begins],
                            "ids": [ids[begin : ends[row]].astype("<u4").tobytes() for row, begin in zip(rows, begins, strict=True)],
                        }
                    )

    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    files = max(1, manifest.count())
    return placed.select("path", "start").repartition(files).mapInPandas(read, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to token files, read them back and return each one's place and digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = read_shards(write_shards(docs, tokenizer_file, scratch_dir(spark, "token-files")))
    return found.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
