"""Address search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.operators.search import MIN_QUERY, search_addresses, strip_text
from parceltax.operators.typos import search_with_typos
from parceltax.plans.estimate import bills
from parceltax.plans.ranking import with_rate_band
from parceltax.plans.report import PROPERTY_REPORT_SQL, lookup, with_display_amounts
from parceltax.session import stable
from parceltax.sources.tables import read_table
from parceltax.streaming.requests import search_request_stream


def address_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` lots for each typed address, nearest its focus first."""
    return search_addresses(
        read_table(spark, data_dir, "address_queries"), read_table(spark, data_dir, "lots"), k
    )


def typo_address_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` lots for each typed address, typing errors forgiven, the best match first."""
    return search_with_typos(
        read_table(spark, data_dir, "address_queries"), read_table(spark, data_dir, "lots"), k
    )


def search_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed address answered with the bill, rate and colour of its best
    match, formatted as in its report."""
    best = stable(address_search(spark, data_dir, k=1).select("query_id", "BoroughBlockLot"))
    found = lookup(bills(spark, data_dir), best, "BoroughBlockLot")
    rep = with_display_amounts(with_rate_band(found)).withColumnRenamed("BandColor", "RateColor")
    return best.join(rep, "BoroughBlockLot").select(
        "query_id", "BoroughBlockLot", "TaxBillText", "RateText", "RateColor"
    )


def hit_quality(requests: DataFrame, hits: DataFrame, opens: DataFrame) -> DataFrame:
    """How well searches found the property opened next, by the typed text's length.

    A search's rank is the lowest rank of a hit on the opened property; without one it counts as 0
    in the mean reciprocal rank. Repeated deliveries change nothing.
    """
    text_length = F.length(strip_text(F.col("query_text")))
    searches = requests.where((F.col("kind") == "search") & (text_length >= MIN_QUERY)).select(
        "request_id", text_length.alias("TextLength")).dropDuplicates(["request_id"])
    opened = opens.where(F.col("opened_bbl").isNotNull()).select("request_id", "opened_bbl").dropDuplicates(["request_id"])
    ranks = hits.join(opened, "request_id", "left").groupBy("request_id").agg(
        F.min(F.when(F.col("BoroughBlockLot") == F.col("opened_bbl"), F.col("HitRank"))).alias("_rank"),
        F.lit(True).alias("_hit"))
    found = searches.join(ranks, "request_id", "left").join(opened, "request_id", "left")
    is_opened, rank = F.col("opened_bbl").isNotNull(), F.col("_rank")
    return found.groupBy("TextLength").agg(
        F.count(F.lit(1)).alias("Searches"),
        F.count_if(F.col("_hit").isNull()).alias("WithoutHits"),
        F.count_if(is_opened).alias("Opened"),
        F.count(rank).alias("OpenedFromHits"),
        F.count_if(rank == 1).alias("OpenedFirst"),
        F.avg(F.when(is_opened, F.coalesce(F.lit(1.0) / rank, F.lit(0.0)))).alias("MeanReciprocalRank"),
    )


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well address search finds the property whose report was opened, by text length."""
    return hit_quality(read_table(spark, data_dir, "map_requests"), search_request_stream(spark, data_dir),
                       read_table(spark, data_dir, "report_opens"))


# ------------------------------------------------------------------ oracle SQL

_SEARCH_TEMPLATE = r"""
WITH q AS (
  SELECT {id} AS query_id, lower(regexp_replace({text}, '^\s+|\s+$', '', 'g')) AS q,
    {lat} AS focus_lat, {lon} AS focus_lon
  FROM {source} WHERE length(regexp_replace({text}, '^\s+|\s+$', '', 'g')) >= 3),
l AS (
  SELECT lower(address) AS a, CAST(bbl AS VARCHAR) AS BoroughBlockLot,
    address || ', ' || borough AS Label, longitude AS Longitude, latitude AS Latitude
  FROM lots WHERE address IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT q.query_id, l.*,
    CASE WHEN q.focus_lat IS NOT NULL AND q.focus_lon IS NOT NULL THEN
      2 * 6371008.8 * asin(sqrt(pow(sin(radians(l.Latitude - q.focus_lat) / 2), 2)
        + cos(radians(q.focus_lat)) * cos(radians(l.Latitude))
          * pow(sin(radians(l.Longitude - q.focus_lon) / 2), 2)))
    ELSE 0.0 END AS d
  FROM q JOIN l ON starts_with(l.a, q.q)),
ranked AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id
      ORDER BY d, BoroughBlockLot, Label, Longitude, Latitude) AS INTEGER) AS HitRank,
    BoroughBlockLot, Label, Longitude, Latitude
  FROM pairs)
SELECT * FROM ranked WHERE HitRank <= 10
"""

ADDRESS_SEARCH_SQL = _SEARCH_TEMPLATE.format(
    id="query_id", text="text", lat="focus_lat", lon="focus_lon", source="address_queries"
)

SEARCH_REQUESTS_SQL = (
    "WITH hits AS ("
    + _SEARCH_TEMPLATE.format(
        id="request_id", text="query_text", lat="center_lat", lon="center_lon",
        source="(SELECT DISTINCT request_id, query_text, center_lat, center_lon "
               "FROM map_requests WHERE kind = 'search')",
    )
    + ") SELECT query_id AS request_id, HitRank, BoroughBlockLot, Label FROM hits"
)

SEARCH_TO_REPORT_SQL = (
    "WITH hits AS (" + ADDRESS_SEARCH_SQL + "), report AS (" + PROPERTY_REPORT_SQL + ")\n"
    "SELECT h.query_id, r.BoroughBlockLot, r.TaxBillText, r.RateText, r.RateColor\n"
    "FROM hits h JOIN report r ON r.BoroughBlockLot = h.BoroughBlockLot WHERE h.HitRank = 1"
)

SEARCH_QUALITY_SQL = "WITH answers AS (" + SEARCH_REQUESTS_SQL + r"""), searches AS (
  SELECT DISTINCT request_id, length(regexp_replace(query_text, '^\s+|\s+$', '', 'g')) AS n
  FROM map_requests WHERE kind = 'search' AND length(regexp_replace(query_text, '^\s+|\s+$', '', 'g')) >= 3),
opened AS (SELECT DISTINCT request_id, opened_bbl FROM report_opens WHERE opened_bbl IS NOT NULL),
ranked AS (
  SELECT s.request_id, s.n, o.opened_bbl, count(a.HitRank) AS hits,
    min(a.HitRank) FILTER (a.BoroughBlockLot = o.opened_bbl) AS place
  FROM searches s LEFT JOIN opened o USING (request_id) LEFT JOIN answers a USING (request_id) GROUP BY ALL)
SELECT CAST(n AS INTEGER) AS TextLength, count(*) AS Searches, count(*) FILTER (hits = 0) AS WithoutHits,
  count(opened_bbl) AS Opened, count(place) AS OpenedFromHits, count(*) FILTER (place = 1) AS OpenedFirst,
  avg(coalesce(1.0 / place, 0)) FILTER (opened_bbl IS NOT NULL) AS MeanReciprocalRank
FROM ranked GROUP BY n
"""
