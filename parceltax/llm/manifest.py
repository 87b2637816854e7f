"""A Merkle manifest of a dataset: one root digest that vouches for every row.

A row's digest is a leaf. Within each group, runs of ``FAN_OUT`` leaves are hashed into one digest,
and so on until one is left; the groups' digests are hashed in the same way into the root. The tree
is stored as records from a digest to the digests it was made of. A request for a leaf starts at the
root and takes one child a level, which the digits of the leaf's place choose. The children it passes
by are the leaf's proof: with them, a copy of the row can be checked against the root alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parceltax.llm.storage import written

#: How many digests are hashed into one.
FAN_OUT = 3

#: Bytes of a digest.
SIZE = 32

#: What a document's leaf covers, in this order.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Tree:
    """``leaves`` have ``group, place``; ``tops`` one digest a group; ``records[h]`` joins h + 1 levels of leaves."""

    leaves: DataFrame
    tops: DataFrame
    records: list[DataFrame]


def row_digest(*fields: Column) -> Column:
    """The SHA-256 (binary) of a row: each field as its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(one), F.lit(":"), one), F.lit("-")) for one in texts]))


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its group, from 0, and the group's ``size``.

    Rows are dealt out by ranges of group and order, so a large group is spread over many tasks.
    """
    keys = ["group", *order, "digest", "_tie"]
    tied = written(rows.withColumn("_tie", F.monotonically_increasing_id()), "leaves")
    ranges = tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    ordered = written(ranges.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "ordered-leaves")
    group = Window.partitionBy("group")
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ordered.groupBy("_part", "group").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
        .select(
            F.col("_part").alias("_of"), F.col("group").alias("_group"),
            (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(group).alias("size"),
        )
    )
    found = ordered.join(parts, (F.col("_part") == F.col("_of")) & F.col("group").eqNullSafe(F.col("_group")))
    return found.withColumn("place", F.col("_at") + F.col("_shift")).drop("_part", "_of", "_at", "_shift", "_group")


def grow(rows: DataFrame, order: list[str]) -> Tree:
    """The trees over the ``digest`` of ``rows``, one for each ``group``, with leaves ascending by ``order``.

    Nulls come first. Other columns stay with their leaf. Each level is a table of its own.
    """
    leaves = written(_placed(rows, order), "placed-leaves")
    nodes, records = leaves.select("group", "place", "size", "digest"), []
    tops = nodes.filter("size = 1")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        child = [F.max(F.when(F.col("place") % FAN_OUT == k, F.col("digest"))) for k in range(FAN_OUT)]
        runs = nodes.filter("size > 1").groupBy("group", F.floor(F.col("place") / FAN_OUT).alias("place"), F.ceil(F.col("size") / FAN_OUT).alias("size"))
        joined = runs.agg(F.concat(*[F.coalesce(one, F.lit(b"")) for one in child]).alias("children"))
        nodes = written(joined.withColumn("digest", _digest(_text(F.col("children")))), "digests")
        records.append(nodes.select("digest", "children"))
        tops = tops.union(nodes.filter("size = 1").select(*tops.columns))
        largest = -(-largest // FAN_OUT)
    return Tree(leaves, tops.select("group", "digest"), records)


def _beside(children: Column, digit: Column) -> Column:
    """The siblings of one child, as a segment of the path."""
    at = (digit * SIZE).cast("int")
    return F.struct(F.substring(children, F.lit(1), at).alias("before"), F.substring(children, at + SIZE + 1, F.lit(FAN_OUT * SIZE)).alias("after"))


def _looked_up(found: DataFrame, records: DataFrame) -> DataFrame:
    """Add the ``children`` of each ``digest``, null for a digest without a record here."""
    return found.join(records.dropDuplicates(["digest"]), "digest", "left")


def _descend(found: DataFrame, records: DataFrame) -> DataFrame:
    """From each digest to its children, with their siblings at the end of their ``path``."""
    digit = F.explode(F.sequence(F.lit(0), F.coalesce(F.octet_length("children") / SIZE, F.lit(1)).cast("int") - 1))
    known = F.col("children").isNotNull()
    return (
        _looked_up(found, records).withColumn("_digit", digit)
        .withColumn("place", F.when(known, F.col("place") * FAN_OUT + F.col("_digit")).otherwise(F.col("place")))
        .withColumn("path", F.when(known, F.concat("path", F.array(_beside(F.col("children"), F.col("_digit"))))).otherwise(F.col("path")))
        .withColumn("digest", F.when(known, F.substring("children", F.col("_digit") * SIZE + 1, F.lit(SIZE))).otherwise(F.col("digest")))
        .drop("children", "_digit")
    )


def proofs(rows: DataFrame, order: list[str]) -> DataFrame:
    """Every row of ``rows`` (``group, digest`` and others) with ``subroot``, ``root`` and ``path``.

    ``path`` lists the siblings from the leaf up to the root, each as the digests before and after.
    Requests that share the upper part of their way walk it together, so a level costs as many
    look-ups as it has digests. Repeated rows are leaves of their own; an empty table has no rows.
    """
    trees = grow(rows, order)
    above = grow(trees.tops.select(F.lit(0).alias("group"), F.col("group").alias("name"), "digest"), ["name"])
    nowhere = F.array().cast("array<struct<before:binary,after:binary>>")
    found = above.tops.select("digest", F.col("digest").alias("root"), F.lit(0).cast("long").alias("place"), nowhere.alias("path"))
    for records in reversed(above.records):
        found = _descend(found, records)
    names = above.leaves.select("name", F.col("place").alias("_place"))
    found = found.join(names, F.col("place") == F.col("_place")).drop("_place")
    found = found.withColumn("subroot", F.col("digest")).withColumn("place", F.lit(0).cast("long"))
    for records in reversed(trees.records[1:]):
        found = _descend(found, records)
    runs = _looked_up(found, trees.records[0]) if trees.records else found.withColumn("children", F.lit(None).cast("binary"))
    runs = runs.select("name", F.col("place").alias("_run"), "children", "path", "subroot", "root")
    asked = trees.leaves.withColumn("_of", F.floor(F.col("place") / FAN_OUT))
    last = F.when(F.col("children").isNotNull(), F.array(_beside(F.col("children"), F.col("place") % FAN_OUT))).otherwise(nowhere)
    return (
        asked.join(runs, F.col("group").eqNullSafe(F.col("name")) & (F.col("_of") == F.col("_run")))
        .withColumn("path", F.reverse(F.concat("path", last)))
        .drop("_of", "_run", "name", "children", "place", "size")
    )


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path, as hex text."""
    return F.aggregate(path, _text(digest), lambda below, run: F.sha2(F.concat(_text(run["before"]), below, _text(run["after"])), 256))


def path_digest(path: Column) -> Column:
    """The digest of all siblings along a path, as hex text."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(_text(run["before"]), _text(run["after"]))), ""), 256)


def verified_documents(docs: DataFrame) -> DataFrame:
    """Check a received copy of each document's text against the manifest of the documents.

    ``docs`` has the ``DOCUMENT_FIELDS`` and ``received``, the copy's text. Documents are grouped by
    source and ordered by id. Returns ``doc_id``, the digests ``leaf``, ``subroot`` and ``root``,
    ``proof_sha256``, the root that the copy leads to (``folded_root``) and whether it is ``verified``.
    """
    fields = [F.col(name) for name in DOCUMENT_FIELDS]
    leaves = docs.select(
        F.col("source").alias("group"), "doc_id", row_digest(*fields).alias("digest"),
        row_digest(*fields[:-1], F.col("received")).alias("copy"),
    )
    found = proofs(leaves, ["doc_id"])
    named = found.select(
        "doc_id", _text(F.col("digest")).alias("leaf"), _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"),
        path_digest(F.col("path")).alias("proof_sha256"), folded(F.col("copy"), F.col("path")).alias("folded_root"),
    )
    return named.withColumn("verified", F.col("folded_root") == F.col("root"))
