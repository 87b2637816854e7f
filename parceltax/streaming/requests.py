"""Answering map requests as they arrive, with Structured Streaming.

Requests land as Parquet files.  Both jobs read them as a stream, drop
repeated deliveries by ``request_id`` with streaming state (no watermark:
a request may arrive arbitrarily late and must still be answered exactly
once), and write each micro-batch's answers to its own folder, replaced if
the batch is replayed.  Progress lives in a checkpoint folder, so restarting
with the same checkpoint and output resumes where the last run stopped,
without losing or repeating results.

The state keeps one entry per request id ever seen; at scale run it with the
RocksDB state store (``build_session`` sets it), which spills to local disk
and checkpoints incrementally.

Static sides are written once per run (bills, the address index),
partitioned by key prefix.  A micro-batch has few distinct keys, so Spark
broadcasts them and prunes the static table to the partitions of those prefixes
instead of reading or shuffling all of it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.operators.search import (
    PREFIX_PARTITION,
    address_index,
    normalized_searches,
    partitioned_index,
    top_hits,
)
from parceltax.plans.estimate import bills
from parceltax.session import scratch_dir
from parceltax.sources.tables import SCHEMAS, read_table


def landed_source(data_dir: str, name: str) -> str:
    """Stream source path of a landed table: a pattern that names its folder
    or its single file (a file source takes no plain file)."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def request_stream(spark: SparkSession, source: str, kind: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Map requests, of one kind unless ``kind`` is None, each ``request_id`` once."""
    reader = spark.readStream.schema(SCHEMAS["map_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    requests = reader.parquet(source)
    if kind is not None:
        requests = requests.where(F.col("kind") == F.lit(kind))
    return requests.dropDuplicates(["request_id"])


def run_click_lookup(spark: SparkSession, source: str, bills_df: DataFrame, output: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Answer every click in ``source`` with the clicked property's bill and
    rate (NULLs when no bill has that BBL text), each request once.  Runs
    until the files present now are processed (``availableNow``), then stops.

    Each micro-batch looks up only its distinct clicked BBLs: broadcast when
    few, which lets Spark read only the matching ``_p4`` partitions of a
    bill table written by :func:`write_bill_lookup`.  The batch writes its
    own folder ``output/batch=<id>`` in overwrite mode, so a batch replayed
    after a failure replaces its earlier attempt.
    """
    lookup = bills_df.select(
        "BoroughBlockLot", "TaxBill", "EffectiveTaxRate",
        *([BILL_PREFIX] if BILL_PREFIX in bills_df.columns else []),
    )
    clicks = request_stream(spark, source, "click", max_files_per_trigger).select(
        "request_id", "session_id", "event_time", "bbl"
    )

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ids = batch.where(F.col("bbl").isNotNull()).select(
            F.col("bbl").alias("BoroughBlockLot")
        ).distinct()
        keys = ["BoroughBlockLot"]
        if BILL_PREFIX in lookup.columns:
            ids = ids.withColumn(BILL_PREFIX, F.substring("BoroughBlockLot", 1, PREFIX_LENGTH))
            keys = [BILL_PREFIX, "BoroughBlockLot"]
        matched = lookup.join(ids, keys).select("BoroughBlockLot", "TaxBill", "EffectiveTaxRate")
        rows = batch.join(matched, batch["bbl"] == matched["BoroughBlockLot"], "left").select(
            "request_id", "session_id", "event_time", "bbl", "BoroughBlockLot", "TaxBill",
            "EffectiveTaxRate",
        )
        rows.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")
        batch.unpersist()

    query = (
        clicks.writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def run_search_requests(spark: SparkSession, source: str, index: DataFrame, output: str,
                        checkpoint: str, k: int = 10,
                        max_files_per_trigger: int | None = None) -> None:
    """Answer every search in ``source`` with up to ``k`` lots near the map
    centre of the search.  Each micro-batch writes its own folder
    ``output/batch=<id>`` in overwrite mode, so a batch replayed after a
    failure replaces its earlier attempt instead of adding to it."""
    searches = request_stream(spark, source, "search", max_files_per_trigger)

    def answer(batch: DataFrame, batch_id: int) -> None:
        norm = normalized_searches(batch, "request_id", "query_text", "center_lat", "center_lon")
        norm = norm.persist()
        hits = top_hits(norm, index, k)
        s, h = norm.alias("s"), hits.alias("h")
        rows = s.join(
            h,
            (F.col("s._q") == F.col("h._q"))
            & F.col("s._flat").eqNullSafe(F.col("h._flat"))
            & F.col("s._flon").eqNullSafe(F.col("h._flon")),
        ).select("s.request_id", "h.HitRank", "h.BoroughBlockLot", "h.Label")
        rows.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")
        norm.unpersist()

    query = (
        searches.writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


# Address index with its prefix partition column, as written for the stream.
INDEX_SCHEMA = (
    "_addr string, BoroughBlockLot string, Label string, Longitude double, "
    "Latitude double, _key string, _p3 string"
)

# Bill lookup table written for the click stream, partitioned by the first
# four characters of the BBL (borough and the block's leading digits).
BILL_PREFIX, PREFIX_LENGTH = "_p4", 4
BILL_LOOKUP_SCHEMA = (
    "BoroughBlockLot string, TaxBill double, EffectiveTaxRate double, _p4 string"
)
CLICK_RESULT_SCHEMA = (
    "request_id bigint, session_id string, event_time timestamp, bbl string, "
    "BoroughBlockLot string, TaxBill double, EffectiveTaxRate double, batch int"
)

SEARCH_RESULT_SCHEMA = "request_id bigint, HitRank int, BoroughBlockLot string, Label string, batch int"


def read_results(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The rows of all micro-batches written to ``output`` so far."""
    try:
        return spark.read.schema(schema).parquet(output).drop("batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).drop("batch")


def read_search_results(spark: SparkSession, output: str) -> DataFrame:
    """All answered searches written so far (none before the first batch)."""
    return read_results(spark, output, SEARCH_RESULT_SCHEMA)


def read_click_results(spark: SparkSession, output: str) -> DataFrame:
    """All answered clicks written so far (none before the first batch)."""
    return read_results(spark, output, CLICK_RESULT_SCHEMA)


def write_bill_lookup(bills_df: DataFrame, path: str) -> str:
    """Write the bills' lookup columns partitioned by BBL prefix, a small prefix
    in one file and a large one by several tasks.  Bills without a BBL can't be
    clicked and are left out."""
    lookup = bills_df.where(F.col("BoroughBlockLot").isNotNull()).select("BoroughBlockLot", "TaxBill", "EffectiveTaxRate").withColumn(
        BILL_PREFIX, F.substring("BoroughBlockLot", 1, PREFIX_LENGTH)
    )
    lookup.hint("rebalance", BILL_PREFIX).write.mode("overwrite").partitionBy(BILL_PREFIX).parquet(path)
    return path


def read_bill_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned bill lookup, its prefix kept as text."""
    return spark.read.schema(BILL_LOOKUP_SCHEMA).parquet(path)


def write_search_index(lots: DataFrame, path: str) -> str:
    """Write the address index of ``lots`` partitioned by key prefix, a
    small prefix in one file and a large one by several tasks."""
    index = partitioned_index(address_index(lots))
    index.hint("rebalance", PREFIX_PARTITION).write.mode("overwrite").partitionBy(
        PREFIX_PARTITION
    ).parquet(path)
    return path


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned address index, its prefix kept as text."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


# ------------------------------------------------------------------ jobs

def click_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed map requests once through the click lookup (fresh
    checkpoint and output under the session's checkpoint folder) and return
    the answers."""
    work = scratch_dir(spark, "click-lookup")
    write_bill_lookup(bills(spark, data_dir), f"{work}/bills")
    run_click_lookup(spark, landed_source(data_dir, "map_requests"),
                     read_bill_lookup(spark, f"{work}/bills"), f"{work}/output",
                     f"{work}/checkpoint")
    return read_click_results(spark, f"{work}/output")


def search_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed map requests once through the address search and
    return the answers."""
    work = scratch_dir(spark, "search-requests")
    write_search_index(read_table(spark, data_dir, "lots"), f"{work}/index")
    run_search_requests(spark, landed_source(data_dir, "map_requests"),
                        read_search_index(spark, f"{work}/index"), f"{work}/output",
                        f"{work}/checkpoint")
    return read_search_results(spark, f"{work}/output")
