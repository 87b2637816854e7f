"""Owner networks, searches with typing errors and visits, against plain versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from parceltax.operators.networks import networks
from parceltax.operators.search import search_addresses
from parceltax.operators.typos import search_with_typos, similar_addresses
from parceltax.plans.owners import owner_networks
from parceltax.sources.tables import SCHEMAS, read_table
from parceltax.streaming import visits


def plain_networks(rows) -> dict[int, tuple[int, int, int]]:
    """Networks of ``bbl, ownername, address, borough`` rows by merging groups one link at a time."""
    group, owners, holders = {}, defaultdict(set), defaultdict(set)
    for bbl, owner, address, borough in rows:
        group.setdefault(bbl, {bbl})
        owner = re.sub(r"\s", "", owner or "").upper()
        address = " ".join((address or "").split()).upper()
        if owner:
            owners[bbl].add(owner)
            holders["owner", owner].add(bbl)
        if address:
            holders["address", borough, address].add(bbl)
    for holder in holders.values():
        merged = set().union(*(group[bbl] for bbl in holder))
        for bbl in merged:
            group[bbl] = merged
    return {bbl: (min(found), len(found), len(set().union(*(owners[one] for one in found)))) for bbl, found in group.items()}


def test_owner_networks(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        rows = read_table(spark, folder, "lots").select("bbl", "ownername", "address", "borough").collect()
        found = {row["bbl"]: tuple(row)[1:] for row in owner_networks(spark, folder).collect()}
        assert found == plain_networks([tuple(row) for row in rows])


def test_long_chains_and_no_links(spark):
    chain = [(k, k + 1) for k in range(300)] + [(1000, 1002), (1001, 1002), (5, 5)]
    draw = random.Random(3)
    draw.shuffle(chain)
    found = {tuple(row) for row in networks(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {(k, 0) for k in range(1, 301)} | {(1001, 1000), (1002, 1000)}
    assert networks(spark.createDataFrame([], "a long, b long")).count() == 0


def fewest_typos(typed: str, address: str) -> int:
    """Edits from ``typed`` to its nearest beginning of ``address``, by the full table."""
    row = list(range(len(address) + 1))
    for place, char in enumerate(typed, 1):
        before, row = row, [place]
        for at, other in enumerate(address, 1):
            row.append(min(before[at] + 1, row[-1] + 1, before[at - 1] + (char != other)))
    return min(row)


def test_addresses_with_typing_errors(spark, sf_small):
    lots = read_table(spark, sf_small, "lots")
    known = [row[0] for row in lots.select("address").distinct().orderBy("address").collect() if row[0]]
    draw = random.Random(4)
    typed = []
    for address in draw.sample(known, 120):  # made-up typing errors in real addresses
        chars = list(address[: draw.randint(3, 20)])
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(chars))
            chars[at] = draw.choice(["", "e", chars[at] + "1", chars[at].swapcase()])
        typed.append("".join(chars))
    typed += [" ", None, "12", "xyz", known[0], f"  {known[0].upper()} "]
    queries = spark.createDataFrame([(k, text, 40.7 if k % 2 else None, -73.9) for k, text in enumerate(typed)], SCHEMAS["address_queries"])
    found = search_with_typos(queries, lots, 10_000).collect()
    usable = [row for row in lots.collect() if row["address"] and row["latitude"] is not None and row["longitude"] is not None]
    expected = defaultdict(int)
    for k, text in enumerate(typed):
        text = (text or "").strip().lower()
        for row in usable if len(text) >= 3 else ():
            typos = fewest_typos(text, row["address"].lower())
            if typos <= min(2, len(text) // 4):
                expected[k, str(row["bbl"]), typos] += 1
    counted = defaultdict(int)
    for row in found:
        counted[row["query_id"], row["BoroughBlockLot"], row["Typos"]] += 1
    assert counted == expected and len(expected) > 100
    best = {tuple(row) for row in search_with_typos(queries, lots).collect()}
    assert best == {tuple(row) for row in found if row["HitRank"] <= 10}
    assert all(a["Typos"] <= b["Typos"] for a in found for b in found if a["query_id"] == b["query_id"] and a["HitRank"] + 1 == b["HitRank"])


def test_texts_with_enough_lots_are_not_compared_further(spark):
    texts = spark.createDataFrame([("12 oak street",), ("12 elm street",)], "_q string")
    addresses = spark.createDataFrame(
        [("12 oak street", 2), ("13 oak street", 5), ("12 elm street", 1), ("13 elm street", 1), ("34 elm street", 9)],
        "_addr string, _lots long")
    found = {tuple(row) for row in similar_addresses(texts, addresses, 2).select("_q", "_addr", "Typos").collect()}
    assert found == {("12 oak street", "12 oak street", 0), ("12 elm street", "12 elm street", 0), ("12 elm street", "13 elm street", 1)}


def test_exact_hits_come_first(spark, odd_dir):
    queries, lots = read_table(spark, odd_dir, "address_queries"), read_table(spark, odd_dir, "lots")
    exact = {tuple(row) for row in search_addresses(queries, lots).collect()}
    forgiving = search_with_typos(queries, lots)
    assert exact == {tuple(row)[:6] for row in forgiving.where("Typos = 0").collect()}


def test_late_requests_join_visits_across_runs(spark, tmp_path):
    # made-up requests: the last file brings a late one between two visits, and repeats
    minutes = [[(1, 0), (2, 29), (3, 60), (4, 200)], [(5, 230), (2, 29)], [(6, 45), (7, 229), (1, 0)]]
    expected = [{(0, 29, 2), (60, 60, 1), (200, 200, 1)}, {(0, 29, 2), (60, 60, 1), (200, 200, 1), (230, 230, 1)}, {(0, 60, 4), (200, 230, 3)}]
    for number, (part, visit_times) in enumerate(zip(minutes, expected, strict=True)):
        rows = spark.createDataFrame([(k, "s", "click", at, "b") for k, at in part], "request_id long, session_id string, kind string, at int, bbl string")
        timed = rows.select("request_id", "session_id", "kind", F.timestamp_seconds(F.col("at") * 60 + 1_780_000_200).alias("event_time"), "bbl")
        timed.write.parquet(f"{tmp_path}/in/part={number}")
        visits.run_visit_slots(spark, f"{tmp_path}/in/*", f"{tmp_path}/slots", f"{tmp_path}/checkpoint")
        found = visits.read_visits(spark, f"{tmp_path}/slots").select(
            ((F.unix_seconds("VisitStart") - 1_780_000_200) / 60).cast("int"), ((F.unix_seconds("VisitEnd") - 1_780_000_200) / 60).cast("int"),
            "Requests", "PropertiesClicked").collect()
        assert {tuple(row)[:3] for row in found} == visit_times and all(row["PropertiesClicked"] == 1 for row in found)
