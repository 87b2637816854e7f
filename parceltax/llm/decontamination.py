"""Benchmark decontamination: passages of benchmark items inside documents, edits included.

A copy with scattered edits still holds some bytes of its item unchanged in a row. Such a seed is
looked up at every byte of a text, so neither words nor spaces matter. How long an item's seeds are
follows from ``RECALL``: the longest that copies at the least accepted similarity still hold with
that chance.

Where a seed is found, the up to 64 bytes of the item around it are compared with the text there,
for many places at once, by bit-parallel edit distance. Where they are close, the exact distance
between the whole item and the part of the text that fits it best decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.llm.shingles import WORD_BYTES
from parceltax.llm.storage import small_text_batches, written

#: Share of an item's length that must remain after edits.
SIMILARITY = 0.8

#: Share of copies with edits all over, at the least accepted similarity, that must hold a seed.
RECALL = 0.97

#: Lengths that seeds can have. Each one in use is a pass over the texts.
SEED_SIZES = (1, 2, 4, 6, 8, 10, 12)

#: Items of fewer bytes are found only unchanged: with an edit they are often other words.
SHORT = 32

#: Bytes around a seed that are compared first, and by how much their place may shift.
AROUND, SHIFT = 64, 12

#: How much denser than in the whole copy edits around a seed may be.
DENSER = 1.6

#: Pairs of equal seeds looked at together.
PAIRS = 1_000_000

#: Bytes of text handled at once, and of items: more items take another pass over the texts.
BATCH_BYTES, ITEM_BYTES = 250_000, 8_000_000

WORDS_ONLY = bytes(byte if inside else 32 for byte, inside in enumerate(WORD_BYTES))


def normal(text: str) -> bytes:
    """A text's lower-case words with single spaces, as UTF-8."""
    return b" ".join(text.lower().encode().translate(WORDS_ONLY).split())


def allowed_edits(length: int, similarity: float) -> int:
    """The most edits that an item of this length may have."""
    return int(length * (1 - similarity) + 1e-6)


def seed_chance(length: int, size: int, similarity: float) -> float:
    """How likely a copy keeps ``size`` bytes in a row, each byte being edited independently."""
    if length < size:
        return 0.0
    run = similarity**size
    without = [1.0] * size + [1 - run]
    for end in range(size + 1, length + 1):
        without.append(without[-1] - run * (1 - similarity) * without[end - size - 1])
    return 1 - without[length]


@cache
def seed_size(length: int, similarity: float) -> int:
    """The longest seed that reaches the recall. Seeds of 4 bytes miss next to no copy."""
    length = min(length, 1000)
    return max((size for size in SEED_SIZES if seed_chance(length, size, similarity) >= RECALL), default=4)


def seeds(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each place on. ``data`` ends with 16 more bytes."""
    heads = np.ndarray((len(data) - 16,), "<u8", data, strides=(1,))
    if size <= 8:
        found = heads << np.uint64(64 - 8 * size)
    else:
        found = heads * np.uint64(0x9E3779B97F4A7C15)
        found += np.ndarray((len(data) - 16,), "<u8", data, offset=size - 8, strides=(1,))
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found


@dataclass(frozen=True)
class Items:
    """Benchmark items, one after the other in ``data``, and their seeds.

    ``owners`` and ``parts`` give the item and the compared part of each place in ``data``. Row k of
    ``masks`` tells for each kind of byte where part k has it. ``tables`` has for each size of seeds
    a filter by their first bits, the seeds in order, and their places.
    """

    ids: list[str | None]
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    owners: np.ndarray
    parts: np.ndarray
    part_starts: np.ndarray
    masks: np.ndarray
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def indexed(rows: list[tuple[str | None, bytes]], similarity: float) -> Items:
    """The seeds of items, none of them empty."""
    lengths = np.array([len(item) for _, item in rows], "i8")
    starts = np.cumsum(lengths + 1) - lengths
    data = np.frombuffer(b"\1" + b"\1".join(item for _, item in rows) + b"\1" * (AROUND + 16), "u1")
    edits = np.array([allowed_edits(n, similarity) if n >= SHORT else 0 for n in lengths.tolist()], "i8")
    owners, parts = np.zeros(len(data), "i4"), np.zeros(len(data), "i4")
    part_starts: list[int] = []
    places: dict[int, list[np.ndarray]] = {}
    for k, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist(), strict=True)):
        last = max(0, -(-(length - AROUND) // 32))
        owners[start : start + length] = k
        parts[start : start + length] = len(part_starts) + np.clip((np.arange(length) - 16) // 32, 0, last)
        part_starts += [start + max(0, min(32 * part, length - AROUND)) for part in range(last + 1)]
        if length < SHORT:
            size, count = max(size for size in SEED_SIZES if size <= length), 1
        else:
            size = seed_size(length, similarity)
            count = length - size + 1
        places.setdefault(size, []).append(np.arange(start, start + count))
    firsts = np.array(part_starts, "i8")
    masks = np.zeros((len(firsts), 32), "u8")
    for place in range(AROUND):
        inside = np.flatnonzero(place < lengths[owners[firsts]])
        masks[inside, data[firsts[inside] + place] & 31] |= np.uint64(1 << place)
    tables = {}
    for size, found in places.items():
        at = np.concatenate(found)
        keys = seeds(data, size)[at]
        order = np.argsort(keys, kind="stable")
        bits = max(20, (8 * len(keys)).bit_length())
        has = np.zeros(1 << bits, bool)
        has[keys >> np.uint64(64 - bits)] = True
        tables[size] = has, keys[order], at[order]
    return Items([one for one, _ in rows], data, starts, lengths, edits, owners, parts, firsts, masks, tables)


def seed_hits(data: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Places in a text and in the items with the same seed, the first of each common stretch."""
    at, of = [], []
    for size, (has, keys, places) in items.tables.items():
        found = seeds(data, size)
        hits = np.flatnonzero(has[found >> np.uint64(65 - len(has).bit_length())])
        firsts = np.searchsorted(keys, found[hits], "left")
        totals = np.cumsum(np.searchsorted(keys, found[hits], "right") - firsts)
        cuts = np.searchsorted(totals, np.arange(PAIRS, totals[-1] if len(totals) else 0, PAIRS))
        counts = np.diff(totals, prepend=0)
        for block in np.split(np.arange(len(hits)), cuts):
            count = counts[block]
            text = np.repeat(hits[block], count)
            item = places[np.repeat(firsts[block] - np.cumsum(count) + count, count) + np.arange(len(text))]
            new = data[text - 1] != items.data[item - 1]
            at.append(text[new])
            of.append(item[new])
    return np.concatenate(at), np.concatenate(of)


def close_around(data: np.ndarray, at: np.ndarray, of: np.ndarray, items: Items, similarity: float) -> np.ndarray:
    """Whether the item's part around each common seed is close to the text there."""
    parts, owners = items.parts[of], items.owners[of]
    sizes = np.minimum(items.lengths[owners], AROUND)
    most = np.minimum(items.edits[owners], (sizes * (1 - similarity) * DENSER).astype("i8"))
    begins = at - (of - items.part_starts[parts]) - SHIFT
    masks, rows, last = items.masks.ravel(), parts.astype("i8") * 32, (sizes - 1).astype("u8")
    one = np.uint64(1)
    more, less = np.full(len(at), ~np.uint64(0)), np.zeros(len(at), "u8")
    distance = sizes.astype("i8")
    least = distance.copy()
    for step in range(AROUND + 2 * SHIFT):
        same = masks[rows + (data[begins + step] & 31)]
        diagonal = (((same & more) + more) ^ more) | same | less
        up, down = less | ~(diagonal | more), diagonal & more
        distance += ((up >> last) & one).view("i8")
        distance -= ((down >> last) & one).view("i8")
        np.minimum(least, distance, out=least)
        up <<= one
        more, less = (down << one) | ~(diagonal | up), up & diagonal
    return least <= most


def fitting_distance(item: bytes, text: bytes) -> int:
    """The edit distance between an item and the part of a text that fits it best."""
    masks: dict[int, int] = {}
    for place, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << place
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, distance = full, 0, len(item)
    least = distance
    for byte in text:
        same = masks.get(byte, 0)
        diagonal = (((same & more) + more) ^ more) | same | less
        up, down = less | (full & ~(diagonal | more)), diagonal & more
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            least = min(least, distance)
        up = up << 1 & full
        more, less = (down << 1 & full) | (full & ~(diagonal | up)), up & diagonal
    return least


def found_items(texts: list[bytes], items: Items, similarity: float) -> Iterator[tuple[int, int, int]]:
    """``text, item, distance`` of the items found in normal texts."""
    gap = b"\0" * (2 * AROUND + SHIFT)
    data = np.frombuffer(gap + gap.join(texts) + gap, "u1")
    begins = np.cumsum([len(gap)] + [len(one) + len(gap) for one in texts[:-1]])
    at, of = seed_hits(data, items)
    short = items.lengths[items.owners[of]] < SHORT
    for place, k in set(zip(at[short].tolist(), items.owners[of[short]].tolist(), strict=True)):
        end = place + int(items.lengths[k])
        start = int(items.starts[k])
        whole = items.data[start : start + end - place]
        # only ASCII letters and digits are part of a longer word: other scripts may have no spaces
        cut = any(WORD_BYTES[data[[a, b]]].all() and (data[[a, b]] < 128).all() for a, b in ((place - 1, place), (end - 1, end)))
        if not cut and np.array_equal(data[place:end], whole):
            yield int(np.searchsorted(begins, place, "right")) - 1, k, 0
    at, of = at[~short], of[~short]
    close = np.concatenate([np.zeros(0, bool)] + [close_around(data, at[k : k + 4096], of[k : k + 4096], items, similarity) for k in range(0, len(at), 4096)])
    at, of = at[close], of[close]
    if not len(at):
        return
    owners, docs = items.owners[of], np.searchsorted(begins, at, "right") - 1
    copies = at - (of - items.starts[owners])
    order = np.lexsort((copies, owners, docs))
    copies, owners, docs = copies[order], owners[order], docs[order]
    # places less than an item apart are measured together
    apart = (np.diff(docs) != 0) | (np.diff(owners) != 0) | (np.diff(copies) > items.lengths[owners[1:]])
    edges = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(copies)]]).tolist()
    for first, end in zip(edges[:-1], edges[1:], strict=True):
        k, doc = int(owners[first]), int(docs[first])
        start, length, most = int(items.starts[k]), int(items.lengths[k]), int(items.edits[k])
        low, high = int(copies[first] - begins[doc]) - most, int(copies[end - 1] - begins[doc]) + length + most
        distance = fitting_distance(items.data[start : start + length].tobytes(), texts[doc][max(0, low) : max(0, high)])
        if distance <= most:
            yield doc, k, distance


def leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, distance, similarity`` for each item found in a document.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Case, punctuation and white
    space don't count; the distance is in bytes of UTF-8. An item is found where some part of the
    text, of any length, has an edit distance of at most ``1 - similarity`` of the item's length.
    Items under ``SHORT`` bytes must stand unchanged, as whole words. Null and empty texts hold
    nothing.
    """
    spark = docs.sparkSession
    small_text_batches(spark)
    texts = docs.filter("text is not null").select(F.col("doc_id").cast("string").alias("doc_id"), "text")

    def search(known: list[tuple[str | None, bytes]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(indexed(known, similarity))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches:
                ids, held, size = batch["doc_id"].tolist(), [], 0
                for place, text in enumerate(batch["text"]):
                    held.append(normal(text))
                    size += len(held[-1])
                    if size > BATCH_BYTES or place == len(batch) - 1:
                        first = place + 1 - len(held)
                        rows = [
                            (ids[first + doc], index.ids[k], distance, 1 - distance / int(index.lengths[k]))
                            for doc, k, distance in found_items(held, index, similarity)
                        ]
                        if rows:
                            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "similarity"])
                        held, size = [], 0

        return written(texts.mapInPandas(find, "doc_id string, item_id string, distance int, similarity double"), "found-items")

    found = spark.createDataFrame([], "doc_id string, item_id string, distance int, similarity double")
    known, size = [], 0
    for row in items.filter("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if item := normal(row["text"]):
            known.append((row["item_id"], item))
            size += len(item)
        if size > ITEM_BYTES:
            found, known, size = found.union(search(known)), [], 0
    if known:
        found = found.union(search(known))
    types = {name: frame.schema[name].dataType for name, frame in (("doc_id", docs), ("item_id", items))}
    return (
        found.groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("distance"), F.max("similarity").alias("similarity"))
        .select(*[F.col(name).cast(kind).alias(name) for name, kind in types.items()], "distance", "similarity")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return leaks(docs.select("doc_id", "text"), items.select("item_id", "text"))
