"""Personal data against Python's own regular expressions, and discovery of
identifiers without a known shape.  All persons and numbers are made up."""

import random
import re

from pyspark.sql import functions as F

from reelhouse.llm.personal_data import KINDS, listed, maybe_in, personal_data

SHAPES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) <= 255 for part in value.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def expected(text):
    found = [
        (m.start(), KINDS.index(kind), m.end())
        for kind, shape in SHAPES.items()
        for m in re.finditer(shape, text or "")
        if valid(kind, m.group())
    ]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_shapes_equal_python_expressions(spark):
    rng = random.Random(5)
    bits = [
        "a@b.c", "_x@y-z.org", "@", ".", "..", "+1 (988) 555-2485", "+", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.02.3.4", " ", " ", "é😀", "word", "%", "-", "12", "\n", "(", "007",
    ]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 25))) for _ in range(600)]
    texts += [None, "", "1" * 60_000, "a" * 60_000 + "@", "1." * 30_000, "a.b@" * 9000, "+1(" * 9000, "4111111111111111 " * 900]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    found = personal_data(docs).select("doc_id", listed(F.col("shaped")).alias("spans")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row["spans"] == expected(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_patterns_discover_identifiers_of_unknown_shape(spark):
    rows = [f"Please write to member{i}@club.example today" for i in range(6)]
    rows += ["Please write to agent-0077x, please", "They like to agent-0078x and left to room-1234 again"]
    # the value found behind "write to" also supports "known as"
    rows += ["He is known as agent-0077x here", "She is known as member1@club.example", "It is known as member2@club.example now"]
    rows += ["Also known as other-5555"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: [rows[r["doc_id"]][s["start"] : s["end"]] for s in r["discovered"]] for r in personal_data(docs).collect()}
    assert {k: v for k, v in found.items() if v} == {6: ["agent-0077x"], 8: ["agent-0077x"], 11: ["other-5555"]}


def test_numbers_in_groups_and_words_with_digits_before(spark):
    rows = [f"You can call me +1 (988) 555-248{i} now" for i in range(6)]
    rows += ["Or call me 555 123 4567, 8 to 5", "Just call me (555) 123-4567.", "Then call me 123 45 6789", "Now call me 12 34 then"]
    rows += [f"Flat 7 of house 1{i} member{i}@club.example" for i in range(4)] + ["At 5 to house 23 agent-0077x"]
    rows += [f"7 8x 9y a{i}@club.example b{i}@club.example c{i}@club.example" for i in range(3)] + ["7 8x 9y agent-0088x"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: [rows[r["doc_id"]][s["start"] : s["end"]] for s in r["discovered"]] for r in personal_data(docs).collect()}
    assert {k: v for k, v in found.items() if v} == {
        6: ["555 123 4567"], 7: ["(555) 123-4567"], 8: ["123 45 6789"], 14: ["agent-0077x"], 18: ["agent-0088x"],
    }


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_word_pair_filter_grows_with_what_it_holds(spark):
    known = spark.range(200_000).selectExpr("concat('pair ', id) as context")
    assert known.where(maybe_in(known, F.col("context"))).count() == 200_000
    others = spark.range(20_000).selectExpr("concat('other ', id) as context")
    assert others.where(maybe_in(known, F.col("context"))).count() < 0.2 * 20_000
