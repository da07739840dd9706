"""The manifest's hashes and proofs against trees built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from reelhouse.llm.manifest import folded_root, leaf_digest, merkle_manifest
from reelhouse.llm.queries import verified_documents

DOCS = "doc_id long, lang string, text string, leaf int"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(hashes: list[str]) -> list[list[str]]:
    levels = [hashes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _beside(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    steps = []
    for level in levels[:-1]:
        first = place - place % 2
        steps.append(("".join(level[first:place]), "".join(level[place + 1 : first + 2])))
        place //= 2
    return steps


def _expected(rows) -> list[tuple]:
    groups: dict = {}
    for doc_id, lang, text, _ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, _leaf(doc_id, text)))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in langs]
    top = _tree([tree[-1][0] for tree in trees])
    out = []
    for nth, lang in enumerate(langs):
        for place, (known, doc_id, leaf) in enumerate(sorted(groups[lang])):
            proof = _beside(trees[nth], place) + _beside(top, nth)
            out.append((doc_id if known else None, leaf, trees[nth][-1][0], top[-1][0], proof))
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, str(r[1:])))


def test_manifest_equals_trees_built_in_python(spark):
    rows = [(i * 7 % 150, "de", f"text {i}", 0) for i in range(150)]  # three buckets, the last one not full
    rows += [(i, "en", None if i % 3 else "", 0) for i in range(65)]  # one node more than a bucket
    rows += [(5, None, "no language", 0), (6, "é", "one row", 0), (None, "de", "no id", 0)]
    rows += [(7, "fr", "repeated", 0), (7, "fr", "repeated", 0), (7, "fr", "same id", 0)]
    docs = spark.createDataFrame(rows, DOCS)  # with a column named like one of the result
    found = merkle_manifest(docs, leaf_digest(F.col("doc_id"), F.col("text")), keep=("lang",))
    got = [
        (r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect()
    ]
    assert _sorted(got) == _sorted(_expected(rows))
    assert found.where(folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}", 0) for i in range(10)], DOCS)
    original = leaf_digest(F.col("doc_id"), F.col("text"))
    text = F.when(F.col("doc_id") == 3, "changed").otherwise(F.col("text"))
    found = verified_documents(docs, original, leaf_digest(F.col("doc_id"), text)).collect()
    assert [r.doc_id for r in found if not r.verified] == [3]
    by_id = {r.doc_id: r for r in found}
    proof = next(p for i, *_, p in _expected([(i, "en", f"text {i}", 0) for i in range(10)]) if i == 9)
    assert by_id[9].proof_sha256 == _hash("".join(left + right for left, right in proof))


def test_single_and_missing_rows(spark):
    one = spark.createDataFrame([(1, "en", "only", 0)], DOCS)
    leaf = leaf_digest(F.col("doc_id"), F.col("text"))
    row = merkle_manifest(one, leaf).first()
    assert row.leaf == row.subroot == row.root == _leaf(1, "only") and row.proof == []
    assert merkle_manifest(one.limit(0), leaf).collect() == []
