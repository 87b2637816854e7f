"""Batch address search: typed prefixes resolved to lots.

Matching is a case-insensitive prefix test on lot addresses.  To avoid
comparing every query with every lot, lots are indexed by their
case-folded address prefixes of 3 to ``max_key`` characters; a query joins on its own
prefix of ``min(len, max_key)`` characters (an equi-join), and the full
prefix test then runs only on that key's candidates.

Skew: identical searches are answered once -- queries are reduced to
distinct (text, focus) pairs, and the hits are joined back to every query id.
A popular text typed from many places meets its lots once, not once per
place: they are counted per map cell, and each place looks only into the cells
that can hold its nearest ``k``.  The ``row_number() <= k`` filter lets Spark keep only the
best ``k`` per search in each task before the shuffle, so a short, popular
prefix never gathers all its candidates in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parceltax.functions.ids import as_text

# Longest address prefix used as a join key.
MAX_KEY = 8
# Shortest query that is searched.
MIN_QUERY = 3
# Mean earth radius in metres, for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8
# Side of a map cell in degrees, about a kilometre.
CELL_DEGREES = 0.01
# Metres by which a computed distance may be off.
DISTANCE_SLACK_M = 1.0


def strip_text(c: Column) -> Column:
    """Text without leading and trailing (Unicode) white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def folded(c: Column) -> Column:
    """Text whose letters' case does not matter.  Lower case alone depends on a
    letter's neighbours (a final sigma), so it is raised again."""
    return F.upper(F.lower(c))


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                   radius: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def address_index(lots: DataFrame, max_key: int = MAX_KEY) -> DataFrame:
    """Searchable lot rows (address and both coordinates known), one row per
    indexed prefix length: ``_key, _addr, BoroughBlockLot, Label, Longitude,
    Latitude``.  Repeated lot rows stay repeated."""
    addr = folded(F.col("address"))
    usable = lots.where(
        F.col("address").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull() & (F.length(addr) >= MIN_QUERY)
    ).select(
        addr.alias("_addr"),
        as_text("bbl").alias("BoroughBlockLot"),
        F.concat(F.col("address"), F.lit(", "), F.col("borough")).alias("Label"),
        F.col("longitude").alias("Longitude"),
        F.col("latitude").alias("Latitude"),
    )
    lengths = F.sequence(F.lit(MIN_QUERY), F.least(F.lit(max_key), F.length("_addr")))
    return usable.withColumn("_len", F.explode(lengths)).withColumn(
        "_key", F.expr("substring(_addr, 1, _len)")
    ).drop("_len")


def normalized_searches(queries: DataFrame, id_col: str, text_col: str, lat_col: str,
                        lon_col: str, max_key: int = MAX_KEY) -> DataFrame:
    """Searchable queries: ``id_col, _q (case folded, stripped), _flat, _flon,
    _key``.  Queries shorter than three characters, or NULL, are dropped; a
    focus that lacks a coordinate is none."""
    text = strip_text(F.col(text_col))
    placed = F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull()
    q = queries.select(
        F.col(id_col), text.alias("_text"),
        F.when(placed, F.col(lat_col)).alias("_flat"), F.when(placed, F.col(lon_col)).alias("_flon"),
    ).where(F.length("_text") >= MIN_QUERY)
    q = q.withColumn("_q", folded(F.col("_text"))).drop("_text")
    return q.withColumn("_key", F.expr(f"substring(_q, 1, least(length(_q), {int(max_key)}))"))


PREFIX_PARTITION = "_p3"


def partitioned_index(index: DataFrame) -> DataFrame:
    """The index with ``_p3``, the first three characters of its key, to
    write it partitioned so a small batch of searches reads only the
    partitions of its own prefixes."""
    return index.withColumn(PREFIX_PARTITION, F.substring("_key", 1, MIN_QUERY))


def nearest_cells(places: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """The map cells that can hold the ``k`` matches nearest each place:
    ``_q, _flat, _flon, _clat, _clon``.

    A lot is no further from a place than its cell's centre plus the cell's
    radius, and no nearer than the centre less the radius.  The nearest cells
    that hold ``k`` lots together set the limit; cells wholly beyond it are
    left out.
    """
    from_centre = great_circle_m(F.col("_clat"), F.col("_clon"), F.col("Latitude"), F.col("Longitude"))
    cells = matches.groupBy("_q", "_clat", "_clon").agg(
        F.count(F.lit(1)).alias("_lots"), (F.max(from_centre) + DISTANCE_SLACK_M).alias("_radius")
    )
    centre = great_circle_m(F.col("_flat"), F.col("_flon"), F.col("_clat"), F.col("_clon"))
    place = Window.partitionBy("_q", "_flat", "_flon")
    outward = place.orderBy("_furthest").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = (
        places.join(cells, "_q")
        .withColumn("_furthest", centre + F.col("_radius"))
        .withColumn("_nearest", centre - F.col("_radius"))
        .withColumn("_seen", F.sum("_lots").over(outward))
        .withColumn("_limit", F.min(F.when(F.col("_seen") >= k, F.col("_furthest"))).over(place))
    )
    return reached.where(F.col("_limit").isNull() | (F.col("_nearest") <= F.col("_limit"))).select(
        "_q", "_flat", "_flon", "_clat", "_clon"
    )


def top_hits(searches: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """Best ``k`` lots per distinct (text, focus): ``_q, _flat, _flon,
    HitRank, BoroughBlockLot, Label, Longitude, Latitude``.

    When ``index`` carries the ``_p3`` prefix partition column, the join uses
    it too, so Spark can prune the index to the partitions of the searches'
    prefixes before reading it.
    """
    texts = searches.select("_q", "_key").distinct()
    keys = ["_key"]
    if PREFIX_PARTITION in index.columns:
        texts = texts.withColumn(PREFIX_PARTITION, F.substring("_key", 1, MIN_QUERY))
        keys = [PREFIX_PARTITION, "_key"]
    matches = texts.join(index, keys).where(F.col("_addr").startswith(F.col("_q"))).select(
        "_q", "BoroughBlockLot", "Label", "Longitude", "Latitude"
    )
    return nearest_matches(searches.select("_q", "_flat", "_flon").distinct(), matches, k)


def nearest_matches(places: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """The ``k`` matches (``_q, BoroughBlockLot, Label, Longitude, Latitude``) nearest each place
    (``_q, _flat, _flon``), in the columns of :func:`top_hits`."""
    matches = matches.select(
        "*", (F.round(F.col("Latitude") / CELL_DEGREES) * CELL_DEGREES).alias("_clat"),
        (F.round(F.col("Longitude") / CELL_DEGREES) * CELL_DEGREES).alias("_clon"),
    )
    near = nearest_cells(places.where(F.col("_flat").isNotNull()), matches, k)
    pairs = near.join(matches, ["_q", "_clat", "_clon"]).unionByName(
        places.where(F.col("_flat").isNull()).join(matches, "_q")
    )
    dist = F.when(
        F.col("_flat").isNotNull(),
        great_circle_m(F.col("_flat"), F.col("_flon"), F.col("Latitude"), F.col("Longitude")),
    ).otherwise(F.lit(0.0))
    order = Window.partitionBy("_q", "_flat", "_flon").orderBy(
        dist.asc(), F.col("BoroughBlockLot").asc(), F.col("Label").asc(),
        F.col("Longitude").asc(), F.col("Latitude").asc(),
    )
    ranked = pairs.withColumn("HitRank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("HitRank") <= k).select(
        "_q", "_flat", "_flon", "HitRank", "BoroughBlockLot", "Label", "Longitude", "Latitude"
    )


def search_addresses(queries: DataFrame, lots: DataFrame, k: int = 10, id_col: str = "query_id",
                     text_col: str = "text", lat_col: str = "focus_lat",
                     lon_col: str = "focus_lon", max_key: int = MAX_KEY) -> DataFrame:
    """Up to ``k`` lots per query, nearest the focus first: ``id_col,
    HitRank, BoroughBlockLot, Label, Longitude, Latitude``."""
    searches = normalized_searches(queries, id_col, text_col, lat_col, lon_col, max_key)
    hits = top_hits(searches, address_index(lots, max_key), k)
    s, h = searches.alias("s"), hits.alias("h")
    joined = s.join(
        h,
        (F.col("s._q") == F.col("h._q"))
        & F.col("s._flat").eqNullSafe(F.col("h._flat"))
        & F.col("s._flon").eqNullSafe(F.col("h._flon")),
    )
    return joined.select(
        F.col(f"s.{id_col}"), "h.HitRank", "h.BoroughBlockLot", "h.Label", "h.Longitude",
        "h.Latitude",
    )
