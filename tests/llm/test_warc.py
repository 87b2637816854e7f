"""Archives written, read back and split at every place."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter

from parceltax.llm import warc
from tests.llm.conftest import odd_texts


def test_round_trip(spark, table):
    rows = [(k, f"https://example.org/{k}", text) for k, (_, text) in enumerate(odd_texts())]
    rows.append((None, None, "an invented page without an id"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.archived_pages(spark, table(pages, "pages")).collect()
    first: dict[str, int] = {}
    for page_id, _, html in rows:
        first.setdefault(html or "", page_id)
    expected = Counter()
    for page_id, _, html in rows:
        data, other = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[page_id, len(data), digest, *(("response", None) if other == page_id else ("revisit", other))] += 1
    assert Counter(map(tuple, found)) == expected


def test_each_record_belongs_to_one_split():
    whole = [warc.record(str(k), None, f"page {k} ".encode() * (k * 40), None, "2026-01-01T00:00:00Z") for k in range(12)]
    # made-up damage: stray magic bytes and half a member between two records
    parts = [gzip.compress(one) for one in whole]
    data = b"".join(parts[:6]) + warc.GZIP_MAGIC + b"junk" + gzip.compress(b"not a record") + parts[0][:30] + b"".join(parts[6:])
    for size in (1, 7, 100, 1000, len(data)):
        found = [one for start in range(0, len(data), size) for one in warc.records(io.BytesIO(data), start, min(start + size, len(data)))]
        assert found == whole


def test_payloads_and_small_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    files = warc.write_archives(pages, str(tmp_path / "archives"), "2026-01-01T00:00:00Z", min_revisit_bytes=5)
    found = warc.read_archives(files).collect()
    assert [(row["record_type"], bytes(row["payload"])) for row in found] == [("response", b"same")] * 2


def test_no_pages(spark, table):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived_pages(spark, table(pages, "pages")).count() == 0
