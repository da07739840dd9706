"""Every stage of the corpus pipeline on small rows, odd ones included.  All
texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string"


def _text(seed: int, words: int = 40) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefghijklmnop", k=6)) for _ in range(words))


def _docs(spark, rows, folder):
    """Stored, as every stage finds its documents."""
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "clash") for i, t in rows], DOCS)
    docs.write.parquet(folder)
    return spark.read.parquet(folder)


def _kept(stage, spark, docs, folder=""):
    kept = stage(spark, docs, folder)
    assert kept.schema == docs.schema
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_one_row_of_each_text_stays(spark, scratch_dir):
    a, b = _text(1), _text(2)
    rows = [(1, a), (1, a), (1, a), (None, a), (None, b), (None, b), (3, None), (4, ""), (1, b + " more"), (2, a)]
    docs = _docs(spark, rows, f"{scratch_dir}/docs")
    assert _kept(pipeline.drop_exact_copies, spark, docs) == sorted([(2, a), (None, b), (4, ""), (1, b + " more")], key=str)


def test_one_document_of_each_near_copy_group_stays(spark, scratch_dir):
    long = _text(3, 400)
    near = long[:-6] + "zzzzzz"
    other = _text(4, 400)
    rows = [(7, long), (5, near), (5, other), (None, other), (None, None), (None, "")]
    docs = _docs(spark, rows, f"{scratch_dir}/docs")
    kept = _kept(pipeline.drop_near_copies, spark, docs)
    assert (5, near) in kept and (5, other) in kept and len(kept) == 3  # one of the empty texts


def test_benchmark_passages_are_dropped(spark, scratch_dir):
    item = _text(5, 20)
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, f"before {item} after"), (2, _text(6)), (3, None), (4, _text(7, 2000) + " " + item)]
    docs = _docs(spark, rows, f"{scratch_dir}/docs")
    assert [i for i, _ in _kept(pipeline.drop_contaminated, spark, docs, scratch_dir)] == [2, 3, 4]


def test_toxic_documents_are_dropped(spark, scratch_dir):
    rows = [(i, _text(i) + (" vile nasty" if i % 4 == 0 else "")) for i in range(200)] + [(None, None), (900, "")]
    docs = _docs(spark, rows, f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = {i for i, _ in _kept(pipeline.drop_toxic, spark, docs, scratch_dir)}
    assert kept == {i for i in range(200) if i % 4} | {None, 900}


def test_every_token_is_packed_once(spark, scratch_dir):
    docs = _docs(spark, [(1, "é" * 10_000), (2, None), (None, "x"), (None, "yy"), (2, None)], f"{scratch_dir}/docs")
    rows = pipeline.pack(spark, docs, "").collect()
    assert sum(r.n_tokens for r in rows) == 20_001 + 1 + 2 + 3 + 1


@pytest.mark.parametrize("with_rows", [True, False])
def test_the_whole_pipeline_also_without_rows_or_labels(spark, scratch_dir, with_rows):
    rows = [(1, _text(1)), (2, _text(1)), (3, _text(2)), (None, None)] if with_rows else []
    _docs(spark, rows, f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = pipeline.run(spark, scratch_dir)
    assert "sequence" in packed.columns
    assert sorted((r.doc_id or 0) for r in packed.collect()) == ([0, 2, 3] if with_rows else [])
