"""Visits to the map, from the stream of its requests.

A visit ends when a session makes no request for half an hour. Requests may arrive late without any
limit, and a late one can join two visits, so no micro-batch can close a visit for good. Each one
therefore stores what its requests add up to per session and half-hour slot. Two requests in one slot
are always less than the gap apart, so slots never need to be split again; reading the visits joins
the slots that follow one another closely enough. A busy session is one row a slot, not one a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parceltax.session import scratch_dir
from parceltax.streaming.requests import landed_source, read_results, request_stream

#: Seconds without a request after which the next one starts a new visit.
GAP_SECONDS = 1800

SLOT_SCHEMA = (
    "session_id string, slot bigint, first timestamp, last timestamp, requests bigint, clicks bigint, "
    "searches bigint, bbls array<string>, batch int"
)


def run_visit_slots(spark: SparkSession, source: str, output: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Add up the requests in ``source`` by session and slot, each request once.

    Runs until the files present now are processed, then stops. Each micro-batch writes its own folder
    of ``output`` and replaces it when replayed, so a restart with the same ``checkpoint`` loses and
    repeats nothing.
    """
    requests = request_stream(spark, source, None, max_files_per_trigger).select("session_id", "event_time", "kind", "bbl")

    def add_up(batch: DataFrame, batch_id: int) -> None:
        clicked = F.col("kind") == "click"
        slots = batch.groupBy("session_id", F.floor(F.unix_seconds("event_time") / GAP_SECONDS).alias("slot")).agg(
            F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("requests"),
            F.count_if(clicked).alias("clicks"), F.count_if(F.col("kind") == "search").alias("searches"),
            F.collect_set(F.when(clicked, F.col("bbl"))).alias("bbls"),
        )
        slots.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    query = (
        requests.writeStream.foreachBatch(add_up)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """All visits in the requests processed so far, with what was done in each."""
    slots = read_results(spark, output, SLOT_SCHEMA)
    in_order = Window.partitionBy("session_id").orderBy("first", "last")
    quiet = F.col("first") >= F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) + F.expr(f"INTERVAL {GAP_SECONDS} SECONDS")
    visits = slots.withColumn("_quiet", F.coalesce(quiet, F.lit(False)).cast("int")).withColumn(
        "_visit", F.sum("_quiet").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # one row for each clicked property; the first of a slot carries the slot's numbers
    spread = visits.select("session_id", "_visit", "first", "last", "requests", "clicks", "searches", F.posexplode_outer("bbls").alias("_place", "_bbl"))
    once = lambda name: F.sum(F.when(F.coalesce("_place", F.lit(0)) == 0, F.col(name)).otherwise(0))
    return spread.groupBy("session_id", "_visit").agg(
        F.min("first").alias("VisitStart"), F.max("last").alias("VisitEnd"), once("requests").alias("Requests"),
        once("clicks").alias("Clicks"), once("searches").alias("Searches"), F.count_distinct("_bbl").alias("PropertiesClicked"),
    ).drop("_visit")


def map_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed map requests once and return the visits they make up."""
    work = scratch_dir(spark, "map-sessions")
    run_visit_slots(spark, landed_source(data_dir, "map_requests"), f"{work}/slots", f"{work}/checkpoint")
    return read_visits(spark, f"{work}/slots")


# ------------------------------------------------------------------ oracle SQL

MAP_SESSIONS_SQL = """
WITH requests AS (SELECT DISTINCT request_id, session_id, kind, event_time, bbl FROM map_requests),
gaps AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time) AS gap FROM requests),
visits AS (
  SELECT *, count(*) FILTER (gap >= INTERVAL 30 MINUTES) OVER (PARTITION BY session_id ORDER BY event_time) AS visit FROM gaps)
SELECT session_id, min(event_time) AS VisitStart, max(event_time) AS VisitEnd, count(*) AS Requests,
  count(*) FILTER (kind = 'click') AS Clicks, count(*) FILTER (kind = 'search') AS Searches,
  count(DISTINCT bbl) FILTER (kind = 'click') AS PropertiesClicked
FROM visits GROUP BY session_id, visit
"""
