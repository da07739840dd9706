"""Held-out accuracy of the text classifiers on the corpus tables, and odd
texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.linear import fit_hinge, labelled_sample
from reelhouse.llm.quality import fit_quality, ngram_features
from reelhouse.llm.toxicity import fit_toxicity, with_toxicity


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


def test_quality_on_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = [r.score for r in rows if r.quality == 1]
    poor = [r.score for r in rows if r.quality == 0]
    above = sum((g > p) + 0.5 * (g == p) for g in good for p in poor) / (len(good) * len(poor))
    assert above > 0.9
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.85


def test_toxicity_on_unseen_documents(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    unseen = F.col("doc_id") % 4 == 0
    chain = fit_toxicity(docs, labels.where(~unseen), ("low_quality", "toxic"))
    rows = with_toxicity(docs.where(unseen), chain).join(labels, "doc_id").select("toxic", "toxicity.toxic").toDF("is", "p").collect()
    toxic = [r.p > queries.TOXIC_ABOVE for r in rows if r["is"] == 1]
    clean = [r.p > queries.TOXIC_ABOVE for r in rows if r["is"] == 0]
    print("caught", sum(toxic) / len(toxic), "of", len(toxic), "; false alarms", sum(clean) / len(clean))
    assert sum(toxic) > 0.8 * len(toxic) and sum(clean) < 0.01 * len(clean)
    odd = spark.createDataFrame([(None, "clash"), ("", "clash"), ("word " * 100_000, "clash")], "text string, toxicity string")
    assert [0 <= r.toxicity.toxic <= 1 for r in with_toxicity(odd, chain).collect()] == [True] * 3


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    chain = fit_toxicity(docs, nothing, ("toxic",))
    assert [r.toxicity.toxic for r in with_toxicity(docs, chain).collect()] == [0.5, 0.5]
    assert fit_quality(docs, nothing).score("some text") == 0.5


def test_repeated_ids_do_not_enlarge_the_sample(spark):
    docs = spark.createDataFrame([(i % 10, f"text {i}", "clash") for i in range(200)], "doc_id long, text string, one string")
    labels = spark.createDataFrame([(i % 10, i % 2) for i in range(30)], "doc_id long, quality int")
    assert labelled_sample(docs, labels, "doc_id", "text", ["quality"], 100).count() == 10


def test_features_are_the_distinct_byte_sequences_of_the_whole_text():
    text = "aé" * 3 + "x" * (1 << 20) + "end"  # longer than what is read at once
    data = ("aé" * 3 + "x" * 9 + "end").encode()
    distinct = {data[i : i + n] for n in (2, 3, 4) for i in range(len(data) - n + 1)}
    assert len(ngram_features(text)) == len(distinct)
    assert len(ngram_features("")) == len(ngram_features(None)) == 0


def test_the_fit_separates_what_can_be_separated():
    rows = [(np.array([i % 2, 2 + i % 3]), np.ones(2)) for i in range(60)]
    labels = np.array([i % 2 for i in range(60)])
    weights = fit_hinge(rows, labels, 5, cost=10.0)
    margins = np.array([weights[at] @ values + weights[-1] for at, values in rows])
    assert ((margins > 0) == (labels == 1)).all()
    # no weights do better on the objective that the fit minimises
    def loss(w):
        hinge = [max(0.0, 1 - (1 if y else -1) * (w[at] @ v + w[-1])) for (at, v), y in zip(rows, labels)]
        return w @ w / 2 + 10 * sum(hinge)
    noise = np.random.default_rng(1)
    assert all(loss(weights) <= loss(weights + noise.normal(scale=0.05, size=6)) + 1e-3 for _ in range(200))


def test_labels_without_meaning_give_no_certain_scores(spark):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(30))
    rows = [(i, text(), rng.randint(0, 1)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert all(0.2 < model.score(text()) < 0.8 for _ in range(50))
    assert all(0.1 < model.score(t) < 0.9 for _, t, _ in rows)
