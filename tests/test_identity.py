"""Groups of registrations against comparing every pair; names are made up."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.edits import lookup_keys, piece_keys
from reelhouse.plans.identity import identity_groups, search_keys

COLUMNS = "customer_id bigint, copy int, first_name string, last_name string, address string, city_id bigint"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_no_text_within_reach_is_missed(spark, max_edits):
    dice = random.Random(max_edits)
    words = sorted({"".join(dice.choices("abé", k=dice.randint(0, 9))) for _ in range(150)})
    texts = spark.createDataFrame([(w,) for w in words], "t string")
    left = texts.select(F.col("t").alias("a"), F.explode(piece_keys(F.col("t"), max_edits)).alias("key"))
    for longer in (None, range(max_edits + 1)):
        right = texts.select(F.col("t").alias("b"), F.explode(lookup_keys(F.col("t"), max_edits, longer)).alias("key"))
        found = {(r.a, r.b) for r in left.join(right, "key").select("a", "b").distinct().collect()}
        close = {(a, b) for a, b in itertools.product(words, words) if _edits(a, b) <= max_edits}
        assert {p for p in close if longer is None or len(p[1]) >= len(p[0])} <= found


def _expected(rows) -> dict:
    group = {r[:2]: r[:2] for r in rows}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        names = [f"{r[2]} {r[3]}".lower() for r in (a, b)]
        if None in (a[4], b[4], a[5], b[5]) or a[5] != b[5]:
            continue
        if _edits(*names) <= 2 and _edits(a[4].lower(), b[4].lower()) <= 2:
            low, high = sorted((top(a[:2]), top(b[:2])))
            group[high] = low
    tops = [top(r[:2]) for r in rows]
    return {r[:2]: (t[0], tops.count(t)) for r, t in zip(rows, tops)}


def test_groups_equal_those_of_all_pairs(spark):
    dice = random.Random(5)
    rows = []
    for i in range(120):
        name, street = dice.choice(["ANNA", "Änne", "BO", ""]), dice.choice(["1 Elm Way", "21 Elm Way", "7 Oak Street", ""])
        cut = dice.randint(0, 3)
        rows.append((i // 2, i % 2, name[cut:], dice.choice(["LEE", "Leeds", "MORA"]), street[: len(street) - cut // 2], i % 2))
    rows += [(900, 0, "ANNA", "LEE", None, 1), (901, 0, "ANNA", "LEE", "1 Elm Way", None)]
    rows += [(902, 0, "SAME", "TEXT", "Long Road 1", 7), (903, 0, "same", "text", "long road 1", 7)]
    got = {(r.customer_id, r.copy): (r.group_id, r.group_size) for r in identity_groups(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == _expected(rows)


def test_no_registrations(spark):
    assert identity_groups(spark.createDataFrame([], COLUMNS)).count() == 0


def test_lookups_of_name_and_address_add_up(spark):
    rows = [(1, 1, "anna maria leeds", "1723 elm tree way"), (2, 1, "nna maria leed", "723 elm tree way"), (3, 2, "anna maria leeds", "1723 elm tree way")]
    texts = spark.createDataFrame(rows, "id int, city_id int, name string, address string")
    by_name, by_address = search_keys(texts, 2)
    long = F.lit("x" * 30)
    names, streets = spark.range(1).select(F.size(lookup_keys(long, 2)), F.size(lookup_keys(long, 2, range(3)))).first()
    keys = by_name.union(by_address).groupBy("id").count().agg(F.max("count")).first()[0]
    assert keys <= 3 * (names + streets) < names * streets
    found = by_name.join(by_address.withColumnRenamed("id", "other"), "key").where("id <> other")
    assert {tuple(sorted(r)) for r in found.select("id", "other").collect()} == {(1, 2)}


def test_rows_that_come_twice_count_twice(spark):
    rows = [(1, 0, "ANNA", "LEE", "1 Elm Way", 1)] * 2 + [(2, 0, "BO", "MORA", "7 Oak Street", 1), (2, 0, "CARL", "SMITH", "90 Long Road", 1)]
    rows += [(3, 0, None, None, None, 1)] * 2 + [(4, 0, None, "MARTENS", "5 Mill Lane", 2), (5, 0, "", "MARTENS", "5 Mill Lane", 2)]
    got = sorted(map(tuple, identity_groups(spark.createDataFrame(rows, COLUMNS)).collect()))
    assert got == [(1, 0, 1, 2)] * 2 + [(2, 0, 2, 2)] * 2 + [(3, 0, 3, 2)] * 2 + [(4, 0, 4, 2), (5, 0, 4, 2)]
