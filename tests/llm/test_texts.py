"""Licenses, languages, near-duplicates, benchmark leaks and scores against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np

from parceltax.llm import decontamination, language_id, license_scan, ngram_join, text_scores
from parceltax.llm.shingles import connected
from tests.llm.conftest import odd_texts, prose


def base_places(text: str) -> tuple[int, list[tuple[int, str]]]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for phrase, label in license_scan.BASE_PHRASES.items():
        parts = phrase.split()
        found += [(k, label) for k in range(len(words)) if words[k : k + len(parts)] == parts]
    return len(words), found


def test_licenses(spark, table):
    texts = [text for _, text in odd_texts()] + [
        "Licensed under the Apache License, Version 2.0. All Rights\nReserved", "cc by cc-by CC BY-NC 4.0", "cc by",
        "GNU Lesser General Public License, version 2.1 or the GENERAL public license", "SPDX-License-Identifier: MIT",
        "all rights reserved " * 2000, "xcc by, general publics license",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in license_scan.document_licenses(spark, table(docs)).collect()}
    for doc_id, text in enumerate(texts):
        words, places = base_places(text or "")
        starts, row = [at for at, _ in places], found[doc_id]
        expected = (words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(row)[1:6] == expected
        assert 0 <= row["score"] <= 1 and {x for _, x in places} <= set(row["labels"].split(","))
    labels = [found[k]["labels"] for k in range(len(odd_texts()), len(texts))]
    assert labels[0] == "apache-2.0,reserved" and labels[1] == "cc-by,cc-by-nc-4.0" and labels[4] == "mit"
    assert labels[3] == "gpl,lgpl-2.1" and labels[6] == ""


def test_license_versions_in_every_form(spark):
    names = {
        "apache-1.1": "Apache License", "apache-2.0": "Apache License", "gpl-1.0": "GNU General Public License",
        "gpl-2.0": "GNU General Public License", "gpl-3.0": "GNU General Public License", "lgpl-2.0": "GNU Library General Public License",
        "lgpl-2.1": "GNU Lesser General Public License", "lgpl-3.0": "GNU Lesser General Public License",
        "agpl-3.0": "GNU Affero General Public License", "gfdl-1.1": "GNU Free Documentation License",
        "gfdl-1.2": "GNU Free Documentation License", "gfdl-1.3": "GNU Free Documentation License", "mpl-1.0": "Mozilla Public License",
        "mpl-1.1": "Mozilla Public License", "mpl-2.0": "Mozilla Public License", "epl-1.0": "Eclipse Public License",
        "epl-2.0": "Eclipse Public License", "cddl-1.0": "Common Development and Distribution License", "cpl-1.0": "Common Public License",
        "eupl-1.1": "European Union Public Licence", "eupl-1.2": "European Union Public Licence", "artistic-1.0": "Artistic License",
        "artistic-2.0": "Artistic License", "bsl-1.0": "Boost Software License", "busl-1.1": "Business Source License",
        "psf-2.0": "Python Software Foundation License", "php-3.01": "PHP License", "ofl-1.1": "SIL Open Font License",
        "odbl-1.0": "Open Database License", "odc-by-1.0": "Open Data Commons Attribution License", "ogl-uk-3.0": "Open Government Licence",
    }
    forms = ["{}", "v{}", "v. {}", "version {}"]
    cases = [(label, f"{name} {form.format(label.split('-')[-1])}") for label, name in names.items() for form in forms]
    cases += [(label, f"the {names[f'{label}-{version}']} applies") for label, version in (("mpl", "2.0"), ("epl", "2.0"), ("eupl", "1.2"), ("artistic", "2.0"), ("gpl", "3.0"))]
    docs = spark.createDataFrame([(label, f"Under {text} here") for label, text in cases], "label string, text string")
    for row in license_scan.scan(docs).collect():
        found = [(one["label"], one["minus_end"] - -one["start"]) for one in row["detections"]]
        words = len(re.findall("[a-z0-9]+", row["text"].lower())) - 2 - (row["text"].startswith("Under the ")) * 2
        assert found == [(row["label"], -words)], row["text"]


def test_licenses_of_no_documents(spark, table, no_documents):
    assert license_scan.document_licenses(spark, table(no_documents)).count() == 0


def test_every_rule_passes_its_own_gates():
    for rule in license_scan.rules():
        for keyword in rule.keyword.split(","):
            assert re.search(license_scan.STEMS, f" {keyword} "), keyword


def test_languages(spark, table):
    draw = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mir"], "bb": ["été", "vous", "eau"], "cc": ["ung", "sch", "ü"]}
    made = [(k, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(40)), lang) for k, lang in enumerate(list(sounds) * 60)]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 !?", "bb"), (1003, "東京" * 9, None), (None, made[1][1], None)]
    docs = spark.createDataFrame(made + odd, "doc_id long, text string, lang string")
    rows = language_id.document_languages(spark, table(docs)).collect()
    found = {row["doc_id"]: row for row in rows}
    for doc_id, _, lang in made:
        assert found[doc_id]["lang_pred"] == lang and found[doc_id]["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
    assert [found[k]["lang_pred"] for k in (1000, 1001, 1002, None)] == ["und", "und", "und", "bb"]
    assert found[1003]["rejected"] and not found[0]["rejected"]
    unlearned = language_id.identify(docs, language_id.learn(docs.filter("false")))
    assert {row["lang_pred"] for row in unlearned.collect()} == {"und"}


def test_a_repeated_text_is_learned_once(spark):
    texts = [(prose(k, 30), "aa") for k in range(40)] + [("été eau vous " * 5, "bb"), (None, "bb"), ("12", "cc")]
    once = spark.createDataFrame(texts, "text string, lang string")
    many = once.union(spark.range(5000).selectExpr("'été eau vous été' as text", "'bb' as lang")).union(once)
    few = once.union(spark.createDataFrame([("été eau vous été", "bb")], "text string, lang string"))
    for frame in (many, few):
        found = language_id.learn(frame)
        assert found.names == ["aa"] * 4 + ["bb"] * 2
    assert np.allclose(language_id.learn(many).centroids, language_id.learn(few).centroids)


def edited(text: str, share: float, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("changed" if draw.random() < share else word for word in text.split())


def test_near_duplicates_lose_no_link(spark, monkeypatch):
    texts = [prose(k, 120) for k in range(30)] + [edited(prose(0, 120), share, k) for k in range(60) for share in (0.005, 0.02)]
    texts += [text for _, text in odd_texts()] + [texts[3].upper()]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
        sets.append(frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else None)
    group, links = list(range(len(texts))), defaultdict(set)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if one == high else one for one in group]
                if sets[a] != sets[b]:
                    links[a].add(sets[b])
                    links[b].add(sets[a])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (1024, 8):  # whole buckets, and buckets cut into blocks
        monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", size)
        found = sorted(ngram_join.near_duplicates(docs).select("doc_id", "class_id", "n_links").collect())
        assert [tuple(row) for row in found] == [(k, group[k], len(links[k])) for k in range(len(texts))]


def test_no_near_duplicates(no_documents, documents):
    assert ngram_join.near_duplicates(no_documents).count() == 0
    assert ngram_join.near_duplicates(documents).count() == len(odd_texts())


def test_bands_reach_the_recall():
    bands = ngram_join.band_count(0.8, 6, 0.9999)
    assert 1 - (1 - 0.8**6) ** bands >= 0.9999 > 1 - (1 - 0.8**6) ** (bands - 1)


def test_connected_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (102, 101)], "a long, b long")
    assert {tuple(row) for row in connected(chain).collect()} == {(k, 0) for k in range(41)} | {(k, 100) for k in (100, 101, 102)}


def typos(text: str, share: float, seed: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(["", char + "e", "o"]) if draw.random() < share else char for char in text)


def test_benchmark_leaks(spark):
    items = [prose(500 + k, 40) for k in range(60)]
    docs = [(k, f"{prose(k, 50)} {typos(item, 0.03, k) if k % 2 else item.upper()}\n{prose(k + 90, 50)}") for k, item in enumerate(items)]
    clean = [(1000 + k, prose(2000 + k, 200)) for k in range(60)]
    odd = [(2000 + k, text) for k, (_, text) in enumerate(odd_texts())] + [(None, items[0])]
    frame = spark.createDataFrame(docs + clean + odd, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.leaks(frame, benchmark).collect()}
    expected = {(k, k) for k in range(60)} | {(None, 0)}
    assert found <= expected and {pair for pair in expected if pair[1] % 2 == 0} <= found
    assert len(found) >= 0.95 * len(expected)
    assert decontamination.leaks(frame, benchmark.filter("false")).count() == 0
    assert decontamination.leaks(frame.filter("false"), benchmark).count() == 0


def scattered(text: str, share: float, seed: int) -> str:
    """A copy with exactly this share of its characters deleted, replaced or followed by another."""
    draw, chars = random.Random(seed), list(text)
    for at in draw.sample(range(len(chars)), int(share * len(chars))):
        other = draw.choice("abcdefghijklmnopqrstuvwxyz")
        chars[at] = draw.choice(["", other, chars[at] + other])
    return "".join(chars)


def test_benchmark_copies_with_edits_all_over_are_found(spark):
    items = [decontamination.normal(prose(700 + k, 14 + k % 40)).decode() for k in range(200)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    # the copies are edited for this test
    docs = [
        (1000 * percent + k, f"{prose(k, 50)} {scattered(item, percent / 100, k)} {prose(k + 300, 50)}")
        for percent in (5, 10, 15, 20) for k, item in enumerate(items)
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = Counter(row["doc_id"] // 1000 for row in decontamination.leaks(frame, benchmark).collect() if row["doc_id"] % 1000 == row["item_id"])
    assert all(found[percent] >= 0.95 * len(items) for percent in (5, 10, 15, 20)), found


def test_seeds_reach_the_recall():
    for length in (80, 200, 400, 5000):
        size = decontamination.seed_size(length, 0.8)
        assert decontamination.seed_chance(length, size, 0.8) >= decontamination.RECALL


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    items = ["Paris", "6 x 7 = 42", "What is the boiling point of water?", "水の沸点は何度ですか", "水在标准大气压下的沸点是多少摄氏度请选择正确的答案", "น้ำเดือดที่อุณหภูมิเท่าใด", "a"]
    texts = [f"Some words before, {item} and after." for item in items[:3]] + [f"前文{item}後文" for item in items[3:6]] + ["comparison of parishes, 16 x 7 = 421"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert found == {(k, k) for k in range(6)}


def test_benchmark_copies_of_another_length_and_at_the_limit(spark):
    item = decontamination.normal(prose(900, 60)).decode()[:200].strip().ljust(200, "x")
    clause = "only " * 5
    texts = [item[:90] + item[114:], item[:100] + clause[:24] + item[100:], item[:80] + "0" * 40 + item[120:], item[:80] + "0" * 41 + item[121:]]
    docs = spark.createDataFrame([(k, f"{prose(k, 40)} {text} {prose(k + 50, 40)}") for k, text in enumerate(texts)], "doc_id long, text string")
    rows = decontamination.leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    found = {row["doc_id"]: row["distance"] for row in rows}
    assert set(found) == {0, 1, 2} and found[0] <= 24 and found[1] <= 24 and found[2] == 40


def test_word_frequencies_and_scores(spark, table, documents, tokenizers_dir, monkeypatch):
    folder = table(documents)
    rows = text_scores.document_scores(spark, folder).collect()
    texts = [(doc_id, text_scores.words_of(text or "") + [b""]) for doc_id, text in odd_texts()]
    held_out = lambda doc_id: doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2
    counts = Counter(word for doc_id, words in texts if not held_out(doc_id) for word in words)
    total = sum(counts.values())
    expected = Counter()
    for doc_id, words in texts:
        score = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words)
        expected[doc_id, held_out(doc_id), len(words), sum(counts[word] > 0 for word in words), total, round(score, 6)] += 1
    assert Counter((*tuple(row)[:5], round(row["base_score"], 6)) for row in rows) == expected
    assert all(-math.inf < row["score"] < 0 for row in rows)
    rounded = lambda rows: Counter((*tuple(row)[:5], round(row["base_score"], 6), round(row["score"], 6)) for row in rows)
    for common in (0, 20):  # no words are common, or only the most frequent ones
        monkeypatch.setattr(text_scores, "COMMON", common)
        assert rounded(text_scores.document_scores(spark, folder).collect()) == rounded(rows)


def test_a_word_is_summed_over_every_segmentation():
    start = text_scores.WORD_START
    pieces = {start: 0.1, "a": 0.2, "b": 0.1, "ab": 0.05, f"{start}a": 0.3, "<0xC3>": 0.01, "<0xA9>": 0.02}
    logs = text_scores.with_prefixes({piece: math.log(chance) for piece, chance in pieces.items()})
    assert math.isclose(math.exp(text_scores.spell("ab", logs)), 0.1 * 0.2 * 0.1 + 0.1 * 0.05 + 0.3 * 0.1)
    assert math.isclose(math.exp(text_scores.spell("é", logs)), 0.1 * 0.01 * 0.02)


def test_no_scores(spark, table, no_documents, tokenizers_dir):
    assert text_scores.document_scores(spark, table(no_documents)).count() == 0
    assert os.path.exists(os.path.join(tokenizers_dir, "piece_bpe_32k.model")) and np.isfinite(0.0)
