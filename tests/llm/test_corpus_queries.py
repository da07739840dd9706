"""Counts and digests that the corpus jobs report, on small stored tables.  All
texts, persons and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from reelhouse.llm import queries

LINE = "this passage of well over fifty bytes stands in several documents"
TEXTS = {
    1: f"First. {LINE}",
    2: f"Second! {LINE} and é more",
    3: "write to jo.doe@mail.example or 10.0.0.255, not 10.0.0.256; call +49 (30) 123456-78",
    4: "card 4111 1111 1111 1111 is fine, 4111 1111 1111 1112 is not",
    5: None,
    6: "",
}


def _sha(value: str | bytes) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "web", len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet"
    )
    items = [("b2", LINE), ("b10", "Stands in several"), ("b3", "nowhere to be found"), ("b4", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _rows(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_repeated_passages(spark, folder):
    found = _rows(queries.document_repeated_passages(spark, folder))
    kept = {i: (t or "").encode() for i, t in TEXTS.items()}
    kept[2] = b"Second!" + " and é more".encode()  # the blank before the line repeats too
    assert {i: r.kept_sha256 for i, r in found.items()} == {i: _sha(data) for i, data in kept.items()}
    assert (found[2].n_bytes, found[2].n_removed, found[2].n_spans) == (len(TEXTS[2].encode()), len(LINE) + 1, 1)


def test_benchmark_overlap(spark, folder):
    found = _rows(queries.document_benchmark_overlap(spark, folder))
    words = len(LINE.split())
    assert tuple(found[1])[1:] == (words + 1, words, 2, _sha("b10,b2"), True)
    assert tuple(found[5])[1:] == tuple(found[6])[1:] == (0, 0, 0, _sha(""), False)


def test_personal_data(spark, folder):
    found = _rows(queries.document_personal_data(spark, folder))
    text, card = TEXTS[3], "4111 1111 1111 1111"

    def span(kind: str, value: str, text: str) -> str:
        return f"{kind}:{text.index(value)}:{text.index(value) + len(value)}"

    spans = [
        span("email", "jo.doe@mail.example", text), span("ip", "10.0.0.255", text), span("phone", "+49 (30) 123456-78", text)
    ]
    assert tuple(found[3])[1:6] == (1, 1, 0, 1, _sha(",".join(spans)))
    assert tuple(found[4])[1:6] == (0, 0, 1, 0, _sha(span("card", card, TEXTS[4])))
    assert tuple(found[5])[1:6] == (0, 0, 0, 0, _sha(""))


def test_shards_and_duplicates(spark, folder):
    shards = _rows(queries.document_shards(spark, folder))
    for i, text in TEXTS.items():
        data = (text or "").encode()
        assert (shards[i]["size"], shards[i].text_crc32, shards[i].law) == (len(data) + 8, zlib.crc32(data), "bytes")
    assert shards[5].shard == shards[6].shard and {shards[5].slot, shards[6].slot} == {0, 1}
    copies = _rows(queries.document_exact_duplicates(spark, folder))
    assert tuple(copies[5])[1:] == (6, 2, False, _sha("")) and copies[6].kept
    near = _rows(queries.document_near_duplicates(spark, folder))
    assert near[5].fingerprint == "0" * 16 and near[6].component_id == 5
