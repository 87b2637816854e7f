"""Address search that forgives typing errors.

Comparing every typed text with every address is out of the question. But a text with few errors still
shares most of its characters, in order, with the address. So the distinct parts of texts and addresses that
``PARTS`` names meet by an equi-join: a key is the places where errors may be, and the characters left when
some are skipped there. Only parts within the allowed errors have a key in common. The exact number of
errors is then counted on whole texts.

Hits with fewer errors always come first. So texts are compared without errors, then with one, then with
two, and a text that has enough lots is not compared further.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain, combinations, combinations_with_replacement, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parceltax.functions.ids import as_text
from parceltax.operators.search import MIN_QUERY, nearest_matches, strip_text
from parceltax.session import stable

#: Stands for any number of errors beyond those.
TOO_MANY = 99

#: A text may have one error for every four characters, and two at most. What is compared first, by the number
#: of errors: for texts of so many characters and more, the place where the part begins, the characters of a
#: key, and those of the text's part. Keys of long texts begin behind the usual house number when two errors
#: are allowed: few streets have many addresses.
PARTS = {
    0: {3: (0, 3, 3), 4: (0, 4, 4), 6: (0, 6, 6), 9: (0, 9, 9)},
    1: {4: (0, 3, 4), 5: (0, 4, 5), 6: (0, 5, 6), 8: (0, 7, 8), 12: (0, 11, 12)},
    2: {8: (0, 6, 8), 10: (0, 8, 10), 13: (5, 6, 40)},
}


def with_typo_keys(parts: DataFrame, name: str, typos: int, kept: int) -> DataFrame:
    """Each part with its keys (``_key``): ``typos`` places of errors, and the first ``kept`` characters that
    remain when up to one character per error is skipped there."""
    shapes = []
    for number, places in enumerate(combinations_with_replacement(range(kept), typos)):
        for skipped in sorted({some for size in range(typos + 1) for some in combinations(places, size)}):
            gaps = [place + before for before, place in enumerate(skipped)]
            runs = [(start + 1, end - start) for start, end in zip([0, *(gap + 1 for gap in gaps)], [*gaps, kept + len(gaps)], strict=True)]
            runs += [(1, 0)] * (typos + 1 - len(runs))
            shapes.append((f"{number}:", kept + len(gaps), *chain(*runs)))
    names = [f"_{name}{run}" for run in range(typos + 1) for name in ("start", "size")]
    table = parts.sparkSession.createDataFrame(shapes, ", ".join(["_places string", "_length int", *(f"{one} int" for one in names)]))
    runs = [F.col(name).substr(F.col(start), F.col(size)) for start, size in zip(names[::2], names[1::2], strict=True)]
    return parts.crossJoin(F.broadcast(table)).where(F.length(name) >= F.col("_length")).select(
        name, F.concat("_places", *runs).alias("_key"))


def count_typos(typed: Column, address: Column, most: int) -> Column:
    """The fewest insertions, deletions and replacements of a character that turn ``typed`` into some
    beginning of ``address``; ``TOO_MANY`` above ``most``."""
    counts = [
        F.levenshtein(typed, F.substring(address, F.lit(1), F.length(typed) + longer), most)
        for longer in range(-most, most + 1)
    ]
    # beyond the limit the distance is given as -1
    return F.array_min(F.array(*[F.pmod(count, F.lit(TOO_MANY + 1)) for count in counts]))


def addresses_with_typos(texts: DataFrame, addresses: DataFrame, typos: int) -> DataFrame:
    """Pairs of a text and an address with exactly so many errors: ``_q, _addr, _lots, Typos``."""
    # many tasks, although the tables are small: each part has many keys
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found, sizes = [], [*PARTS[typos], None]
    for shortest, longer in pairwise(sizes):
        start, kept, width = PARTS[typos][shortest]
        length = F.length("_q")
        fitting = length >= shortest if longer is None else (length >= shortest) & (length < longer)
        typed = texts.where(fitting).select("_q", F.substring("_q", start + 1, width).alias("_typed"))
        known = addresses.select("_addr", "_lots", F.substring("_addr", start + 1, width + typos).alias("_known"))
        left = with_typo_keys(typed.select("_typed").distinct(), "_typed", typos, kept)
        right = with_typo_keys(known.select("_known").repartition(tasks, "_known").distinct(), "_known", typos, kept)
        near = left.join(right, "_key").where(count_typos(F.col("_typed"), F.col("_known"), typos) <= typos)
        pairs = typed.join(near.select("_typed", "_known").distinct(), "_typed").join(known, "_known")
        found.append(pairs.where(count_typos(F.col("_q"), F.col("_addr"), typos) == typos).select(
            "_q", "_addr", "_lots", F.lit(typos).alias("Typos")))
    return reduce(DataFrame.unionByName, found)


def similar_addresses(texts: DataFrame, addresses: DataFrame, k: int) -> DataFrame:
    """Pairs of a typed text (``_q``) and an address (``_addr``) it may stand for, with their ``Typos``.

    Texts are distinct, addresses too, with the number of their lots (``_lots``); both are in lower case.
    Pairs with more errors are left out for a text that has ``k`` lots with fewer.
    """
    found, missing = [], texts.select("_q", F.lit(k).cast("long").alias("_missing"))
    for typos in PARTS:
        pairs = stable(addresses_with_typos(missing, addresses, typos))
        found.append(pairs.drop("_lots"))
        lots = pairs.groupBy("_q").agg(F.sum("_lots").alias("_lots"))
        missing = stable(missing.join(lots, "_q", "left").select(
            "_q", (F.col("_missing") - F.coalesce("_lots", F.lit(0))).alias("_missing")).where(F.col("_missing") > 0))
    return reduce(DataFrame.unionByName, found)


def search_with_typos(queries: DataFrame, lots: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` lots per query, those with the fewest typing errors first and then the nearest.

    ``queries`` has ``query_id, text, focus_lat, focus_lon``. Lots whose address begins with the text as
    typed come first, in the order of the exact search.
    """
    placed = F.col("focus_lat").isNotNull() & F.col("focus_lon").isNotNull()
    searches = queries.where(F.length(strip_text(F.col("text"))) >= MIN_QUERY).select(
        "query_id", F.lower(strip_text(F.col("text"))).alias("_q"),
        F.when(placed, F.col("focus_lat")).alias("_flat"), F.when(placed, F.col("focus_lon")).alias("_flon"))
    usable = lots.where(F.col("address").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.lower("address").alias("_addr"), as_text("bbl").alias("BoroughBlockLot"),
        F.concat(F.col("address"), F.lit(", "), F.col("borough")).alias("Label"),
        F.col("longitude").alias("Longitude"), F.col("latitude").alias("Latitude"))
    addresses = stable(usable.groupBy("_addr").agg(F.count(F.lit(1)).alias("_lots")))
    similar = similar_addresses(searches.select("_q").distinct(), addresses, k)
    # texts are ranked for each number of errors apart, so the number becomes a part of the text
    level = F.concat(F.col("Typos").cast("string"), F.lit(":"), F.col("_q"))
    matches = similar.join(usable, "_addr").withColumn("_q", level)
    places = searches.select("_q", "_flat", "_flon").distinct().join(similar.select("_q", "Typos").distinct(), "_q")
    ranked = nearest_matches(places.select(level.alias("_q"), "_flat", "_flon"), matches.drop("_addr", "Typos"), k)
    hits = ranked.withColumn("Typos", F.substring("_q", 1, 1).cast("int")).withColumn("_q", F.expr("substring(_q, 3)"))
    order = Window.partitionBy("_q", "_flat", "_flon").orderBy("Typos", "HitRank")
    best = hits.withColumn("HitRank", F.row_number().over(order)).where(F.col("HitRank") <= k)
    s, h = searches.alias("s"), best.alias("h")
    same = (F.col("s._q") == F.col("h._q")) & F.col("s._flat").eqNullSafe(F.col("h._flat")) & F.col("s._flon").eqNullSafe(F.col("h._flon"))
    return s.join(h, same).select("s.query_id", "h.HitRank", "h.BoroughBlockLot", "h.Label", "h.Longitude", "h.Latitude", "h.Typos")
