"""Repeated passages against a version that looks every string up."""

import random

from pyspark.sql import functions as F

from reelhouse.llm.repeated_passages import PASSAGE, bucketed_runs, without_repeated_passages

COLUMNS = "doc_id long, text string, spans string"


def expected(rows):
    """Kept bytes per row, by a dictionary of every passage of the corpus."""
    first = {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    for doc_id, data in texts:
        if doc_id is not None:
            for at in range(len(data) - PASSAGE + 1):
                passage = data[at : at + PASSAGE]
                first[passage] = min(first.get(passage, doc_id), doc_id)
    found = []
    for doc_id, data in texts:
        gone = set()
        if doc_id is not None:
            for at in range(len(data) - PASSAGE + 1):
                if first[data[at : at + PASSAGE]] < doc_id:
                    gone.update(range(at, at + PASSAGE))
        found.append((doc_id, len(data), bytes(b for i, b in enumerate(data) if i not in gone)))
    return found


def check(spark, rows, **options):
    found = without_repeated_passages(spark.createDataFrame(rows, COLUMNS).repartition(3), **options)
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in found.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(got, key=order) == sorted(expected(rows), key=order)
    for row in found.collect():
        assert sum(s["end"] - s["start"] for s in row["spans"]) == row["n_bytes"] - len(row["kept"])


def made_up_corpus(seed, documents):
    rng = random.Random(seed)
    words = ["ab", "the", "über", "lorem", "x", "ipsum-dolor", "12", "é"]
    phrase = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [phrase(rng.randint(5, 60)) for _ in range(6)]
    rows = []
    for doc_id in range(documents):
        parts = [rng.choice(shared) if rng.random() < 0.5 else phrase(rng.randint(1, 30)) for _ in range(4)]
        rows.append((doc_id, rng.choice(["", " "]).join(parts), "clash"))
    return rows


def test_equals_lookup_of_every_string(spark):
    check(spark, made_up_corpus(1, 60), bucket_bytes=2000)


def test_odd_rows(spark):
    long = " ".join(str(i * i) for i in range(20_000))
    rows = [
        (1, None, ""), (2, "", ""), (3, "a" * 49, ""), (4, "a" * 49, ""), (5, "a" * 300, ""), (6, "a" * 200, ""),
        (6, "a" * 200, ""), (6, "b" + "a" * 60, ""), (None, "a" * 100, ""), (None, None, ""),
        (8, long, ""), (7, "start " + long[1000:90_000], ""), (9, long[70_000:] + "é" * 40, ""),
    ]
    check(spark, rows)


def test_one_anchor_over_many_buckets(spark):
    """A passage of one repeated byte has one anchor; its copies fill several
    range partitions and are compared across them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(i, "=" * (60 + i % 5) + str(i % 9) + "=" * 55, "") for i in range(80)]
        check(spark, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_copies_of_one_text_are_dealt_over_many_buckets(spark):
    text = " ".join(str(i * i) for i in range(300))
    docs = spark.range(0, 1600, 1, 16).select(
        "id", F.lit(7).cast("long").alias("text_hash"), F.lit(text).cast("binary").alias("data")
    )
    sizes = bucketed_runs(docs, 8).groupBy("bucket").agg(F.sum(F.octet_length("blob")).alias("size")).collect()
    assert max(r["size"] for r in sizes) < sum(r["size"] for r in sizes) / 4


def _with_common_line(documents):
    """Every text has the same line, each between other words."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    line = "This line of more than fifty bytes stands in every single document."
    return [(i, f"{word()} {word()} {line} {word()} {word()}", "") for i in range(documents)]


def test_a_common_line_is_removed_from_all_but_one(spark):
    check(spark, _with_common_line(150) + made_up_corpus(2, 30), bucket_bytes=3000)


def test_runs_of_a_common_line_are_dealt_over_many_buckets(spark):
    docs = spark.createDataFrame(_with_common_line(3000), COLUMNS).repartition(16).select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("data")
    )
    sizes = bucketed_runs(docs, 8).groupBy("bucket").agg(F.sum(F.octet_length("blob")).alias("size")).collect()
    assert max(r["size"] for r in sizes) < sum(r["size"] for r in sizes) / 4


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], COLUMNS)).count() == 0
