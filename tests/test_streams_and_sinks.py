"""Streaming resume and de-duplication, publishing, CSV round trips and the
address search against a brute-force answer."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parceltax.operators.search import address_index, search_addresses
from parceltax.sources.catalog import publish, publish_report, table_expiry
from parceltax.sources.tables import SCHEMAS
from parceltax.sources.text import export_csv, load_csv
from parceltax.streaming.requests import (
    read_bill_lookup,
    read_click_results,
    read_search_results,
    write_bill_lookup,
    run_click_lookup,
    run_search_requests,
)


def _request(rid, kind, bbl=None, text=None, lat=None, lon=None, late_days=0):
    t = datetime(2026, 7, 1, 12, 0, tzinfo=timezone.utc)
    arrived = t.replace(day=1 + late_days)
    return (rid, "s1", kind, t, arrived, bbl, text, 17.0, False, lat, lon)


def _land(spark, folder, name, rows):
    """Land one Parquet file of requests in the watched folder."""
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, SCHEMAS["map_requests"]).toArrow()
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_click_stream_resumes_without_repeats(spark):
    work = tempfile.mkdtemp(prefix="click-stream-")
    source, out, ckpt = (os.path.join(work, x) for x in ("in", "out", "ckpt"))
    # made-up bills and clicks for the test
    bills = spark.createDataFrame(
        [("1000010001", 10.0, 0.01), ("1000020002", 20.0, 0.02)],
        "BoroughBlockLot string, TaxBill double, EffectiveTaxRate double",
    )
    _land(spark, source, "part1", [
        _request(1, "click", "1000010001"), _request(1, "click", "1000010001"),
        _request(2, "click", "1000010042.0"), _request(3, "view"),
    ])
    run_click_lookup(spark, source, bills, out, ckpt)
    first = read_click_results(spark, out).count()
    assert first == 2
    # a repeat of request 1 arrives days late, with new clicks
    _land(spark, source, "part2", [
        _request(1, "click", "1000010001", late_days=3), _request(4, "click", "1000020002"),
        _request(5, "click", None),
    ])
    run_click_lookup(spark, source, bills, out, ckpt)
    rows = {r["request_id"]: r for r in read_click_results(spark, out).collect()}
    assert sorted(rows) == [1, 2, 4, 5]
    assert rows[1]["TaxBill"] == 10.0 and rows[4]["EffectiveTaxRate"] == 0.02
    assert rows[2]["BoroughBlockLot"] is None and rows[5]["TaxBill"] is None
    # a rerun with nothing new adds nothing
    run_click_lookup(spark, source, bills, out, ckpt)
    assert read_click_results(spark, out).count() == 4


def _lots(spark):
    # made-up lots for the test
    rows = [
        (1000010001, 40.70, -74.00, "MN", "12 MAIN STREET"),
        (1000010002, 40.80, -74.00, "MN", "12 MAIN STREET"),
        (1000010003, 40.71, -74.00, "BK", "12 Maple Avenue"),
        (1000010004, 40.71, -74.00, "BK", "120 MAIN STREET"),
        (1000010004, 40.71, -74.00, "BK", "120 MAIN STREET"),
        (1000010005, None, -74.00, "BK", "12 MAIN STREET"),
        (1000010006, 40.72, -74.01, "QN", "ÉCOLE STREET"),
        (1000010007, 40.72, -74.01, "QN", None),
        (1000010008, 40.72, -74.01, "QN", "12"),
    ]
    return spark.createDataFrame(
        [(b, lat, lon, boro, None, None, None, addr, None, None, None, None, None, None)
         for b, lat, lon, boro, addr in rows],
        SCHEMAS["lots"],
    )


def _brute_force(lots, queries, k):
    out = []
    for qid, text, flat, flon in queries:
        q = (text or "").strip()
        if text is None or len(q) < 3:
            continue
        hits = []
        for r in lots:
            if r["address"] is None or r["latitude"] is None or r["longitude"] is None:
                continue
            if not r["address"].lower().startswith(q.lower()):
                continue
            if flat is None or flon is None:
                d = 0.0
            else:
                p1, p2 = math.radians(flat), math.radians(r["latitude"])
                dl = math.radians(r["longitude"] - flon)
                a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
                d = 2 * math.asin(math.sqrt(a))
            label = f"{r['address']}, {r['borough']}"
            hits.append((d, str(r["bbl"]), label, r["longitude"], r["latitude"]))
        hits.sort()
        out += [(qid, i + 1, h[1], h[2], h[3], h[4]) for i, h in enumerate(hits[:k])]
    return sorted(out)


def test_address_search_matches_brute_force(spark):
    lots = _lots(spark)
    # made-up searches for the test
    queries = [
        (1, "  12 main", 40.79, -74.0), (2, "12 MAIN STREET", None, None), (3, "12", None, None),
        (4, None, None, None), (5, "12 m", 40.70, -74.0), (6, "école", None, None),
        (7, "12 MAIN STREET", None, None), (8, "  ", None, None), (9, "12 ma", 40.0, None),
    ]
    qdf = spark.createDataFrame(queries, SCHEMAS["address_queries"])
    for k in (1, 2, 10):
        got = sorted(tuple(r) for r in search_addresses(qdf, lots, k=k).collect())
        assert got == _brute_force(lots.collect(), queries, k)


def test_search_stream_answers_each_request_once(spark):
    work = tempfile.mkdtemp(prefix="search-stream-")
    source, out, ckpt = (os.path.join(work, x) for x in ("in", "out", "ckpt"))
    index = address_index(_lots(spark))
    _land(spark, source, "part1", [
        _request(1, "search", text="12 main", lat=40.79, lon=-74.0),
        _request(1, "search", text="12 main", lat=40.79, lon=-74.0),
        _request(2, "search", text="1"),
    ])
    run_search_requests(spark, source, index, out, ckpt)
    _land(spark, source, "part2", [
        _request(1, "search", text="12 main", lat=40.79, lon=-74.0, late_days=2),
        _request(3, "search", text="école"),
    ])
    run_search_requests(spark, source, index, out, ckpt)
    rows = sorted(tuple(r) for r in read_search_results(spark, out).collect())
    assert [r[:2] for r in rows] == [(1, 1), (1, 2), (3, 1)]
    assert rows[0][2] == "1000010002"


def test_publish_replaces_and_records_expiry(spark):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    publish(df, "numbers", "parceltax_test", ttl_days=56)
    publish(df, "numbers", "parceltax_test", ttl_days=56)
    report = publish_report(spark, "parceltax_test", "numbers").first()
    assert report["row_count"] == 5 and report["expires_in_days"] == 56
    times = table_expiry(spark, "parceltax_test", "numbers")
    assert (times["expires_at"] - times["written_at"]).days == 56


def test_csv_round_trip_keeps_text_whole(spark):
    # made-up lot rows with quoting hazards for the test
    rows = [
        (1000010001, 40.7, -74.0, "MN", 1, 101, "01234", ' 12 "A" ST, REAR ', "O'NEIL, \"JO\"",
         1900, 1, 10, 0, None),
        (1000010002, None, None, "BK", None, None, None, "", "ÉCOLE\nSECOND LINE", None, None,
         None, None, 42),
        (1000010003, 0.0, 0.0, "QN", 3, 403, "", None, None, 0, 0, 0, 0, None),
    ]
    lots = spark.createDataFrame(rows, SCHEMAS["lots"])
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "lots")
    export_csv(lots, folder)
    back = load_csv(spark, folder, SCHEMAS["lots"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_partitioned_index_gives_the_same_hits(spark):
    from parceltax.operators.search import normalized_searches, top_hits
    from parceltax.streaming.requests import read_search_index, write_search_index

    lots = _lots(spark)
    folder = os.path.join(tempfile.mkdtemp(prefix="search-index-"), "index")
    write_search_index(lots, folder)
    # made-up searches for the test
    queries = spark.createDataFrame(
        [(1, "12 main", 40.79, -74.0), (2, "école", None, None), (3, "120 M", None, None)],
        SCHEMAS["address_queries"],
    )
    norm = normalized_searches(queries, "query_id", "text", "focus_lat", "focus_lon")

    def hits(index):
        return sorted(tuple(r) for r in top_hits(norm, index, 10).collect())

    plain = hits(address_index(lots))
    assert plain == hits(read_search_index(spark, folder))
    assert len(plain) == 5


def test_partitioned_bill_lookup_gives_the_same_answers(spark):
    work = tempfile.mkdtemp(prefix="click-lookup-")
    # made-up bills and clicks for the test
    bills = spark.createDataFrame(
        [("1000010001", 10.0, 0.01), ("2000020002", 20.0, 0.02), (None, 5.0, 0.5)],
        "BoroughBlockLot string, TaxBill double, EffectiveTaxRate double",
    )
    write_bill_lookup(bills, os.path.join(work, "bills"))
    lookup = read_bill_lookup(spark, os.path.join(work, "bills"))
    answers = []
    for name, side in (("plain", bills), ("partitioned", lookup)):
        source = os.path.join(work, name, "in")
        _land(spark, source, "part1", [
            _request(1, "click", "1000010001"), _request(2, "click", "2000020002"),
            _request(3, "click", "2000020002 "), _request(4, "click", None),
        ])
        out = os.path.join(work, name, "out")
        run_click_lookup(spark, source, side, out, os.path.join(work, name, "ckpt"))
        answers.append(sorted(
            (r["request_id"], r["BoroughBlockLot"], r["TaxBill"])
            for r in read_click_results(spark, out).collect()
        ))
    assert answers[0] == answers[1] == [
        (1, "1000010001", 10.0), (2, "2000020002", 20.0), (3, None, None), (4, None, None),
    ]


def test_publish_replaces_files_left_by_an_earlier_session(spark):
    from parceltax.sources.catalog import ensure_namespace, table_location

    ensure_namespace(spark, "parceltax_earlier")
    location = table_location(spark, "parceltax_earlier", "leftover")
    # files at the table's place that this session's catalog does not know
    spark.range(3).write.mode("overwrite").parquet(location)
    publish(spark.range(7).withColumn("v", F.col("id")), "leftover", "parceltax_earlier")
    stored = spark.table("parceltax_earlier.leftover")
    assert stored.count() == 7 and stored.columns == ["id", "v"]
