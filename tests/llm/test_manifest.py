"""The manifest against a plain recursive tree."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from parceltax.llm import manifest
from tests.llm.conftest import SCHEMA


def plain_digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    texts = [None if value is None else str(value) for value in row]
    return plain_digest(*("-" if text is None else f"{len(text.encode())}:{text}" for text in texts))


def plain_tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest, and each leaf's siblings from its own run up."""
    beside, level, at = [[] for _ in digests], digests, list(range(len(digests)))
    while len(level) > 1:
        for leaf, place in enumerate(at):
            first = place - place % 3
            beside[leaf] += [one for k, one in enumerate(level[first : first + 3], first) if k != place]
        at = [place // 3 for place in at]
        level = [plain_digest(*level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], beside


def expected(rows) -> set[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, bytes.fromhex(plain_leaf(fields(row)))))
        trees[name] = plain_tree([plain_leaf(fields(row)) for row in groups[name]])
    root, above = plain_tree([trees[name][0] for name in names])
    return {
        (row[0], plain_leaf(fields(row)), trees[name][0], root, plain_digest(*trees[name][1][k], *above[place]))
        for place, name in enumerate(names) for k, row in enumerate(groups[name])
    }


def fields(row):
    doc_id, text, lang, source, n_chars = row
    return doc_id, source, lang, n_chars, text


def test_manifest_agrees_with_a_plain_tree(spark):
    sizes = {None: 4, "a": 1, "é": 28, "z": 10, "Z": 3, "": 2, "b": 9}
    rows = [(k * 7 % 100 + 100 * place, f"text {k}\nof {source}", None if k % 5 else "en", source, k) for place, (source, n) in enumerate(sizes.items()) for k in range(n)]
    rows += [(None, None, None, None, None), (5000, "", "en", "z", 0), (5000, "", "en", "z", 0), (5001, "w " * 50_000, "en", "z", 9)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "if(doc_id % 2 = 0, replace(text, '\n', ''), text) as received", "1 as digest", "2 as place", "3 as path")
    found = manifest.verified_documents(docs.repartition(4)).collect()
    assert len(found) == len(rows) and {tuple(row)[:5] for row in found} == expected(rows)
    changed = {row[0] for row in rows if row[0] is not None and row[0] % 2 == 0 and "\n" in row[1]}
    for row in found:
        assert row["verified"] == (row["folded_root"] == row["root"]) == (row["doc_id"] not in changed)


def test_manifests_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1)], SCHEMA).selectExpr("*", "text as received")
    row = manifest.verified_documents(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof_sha256"] == plain_digest()
    assert manifest.verified_documents(docs.filter("false")).count() == 0
