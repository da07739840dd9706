"""Finding and applying changes, tables that widen, and as-of joins."""

from __future__ import annotations

import itertools
from collections import Counter
from decimal import Decimal

import pytest

from reelhouse.operators.asof import join_as_of
from reelhouse.plans.changes import apply_changes, table_changes
from reelhouse.plans.revenue import PAYMENTS_AGAINST_RENTAL_STATE_SQL, payments_against_rental_state
from reelhouse.sources.evolving import read_deliveries, store_delivery
from tests.compare import assert_same, duck

ROW = "id int, name string, tags array<string>"
BEFORE = [(1, "a", ["x"]), (1, "a", ["x"]), (2, "b", None), (3, None, []), (4, "same", None), (None, "no key", None)]
AFTER = [(1, "a", ["x"]), (2, "B", None), (4, "same", None), (5, "new", None), (5, "new", None), (None, "no key", None)]


def test_changes_count_repeats_and_tell_new_keys(spark):
    before, after = spark.createDataFrame(BEFORE, ROW), spark.createDataFrame(AFTER, ROW)
    found = {(r.id, r.name): tuple(r)[3:] for r in table_changes(before, after, ["id"]).collect()}
    assert found == {
        (1, "a"): ("changed", 2, 1), (2, "b"): ("changed", 1, 0), (2, "B"): ("changed", 0, 1),
        (3, None): ("removed", 1, 0), (5, "new"): ("added", 0, 2),
    }
    swapped = {(r.id, r.name): tuple(r)[3:] for r in table_changes(after, before, ["id"]).collect()}
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert swapped == {key: (turned[c], b, a) for key, (c, a, b) in found.items()}
    assert table_changes(before, before, ["id"]).isEmpty()


def test_changes_lead_from_one_copy_to_the_other(spark, scratch_dir):
    for one, other in itertools.permutations([BEFORE, AFTER, []], 2):
        a, b = spark.createDataFrame(one, ROW), spark.createDataFrame(other, ROW)
        later = apply_changes(a, table_changes(a, b, ["id"]))
        assert Counter(map(str, later.collect())) == Counter(map(str, b.collect()))


def _delivery(spark, values, schema):
    return spark.createDataFrame(values, schema)


def test_columns_come_go_and_widen(spark, scratch_dir):
    first = _delivery(spark, [(1, 7, Decimal("1.25"), 0.5, "x")], "id int, n int, price decimal(4,2), f float, old string")
    second = _delivery(
        spark, [(2, 2**40, Decimal("123456.789"), 0.1, True)], "id int, n long, price decimal(9,3), f double, new boolean"
    )
    rows = {}
    for name, order in {"a": [first, second], "b": [second, first]}.items():
        path = f"{scratch_dir}/{name}"
        reports = [store_delivery(df, path, str(df is second)).collect() for df in order]
        assert reports[0] == []
        changes = {(r.column, r.change, r.old_type, r.new_type) for r in reports[1]}
        if name == "a":
            assert changes == {
                ("n", "widened", "int", "bigint"), ("price", "widened", "decimal(4,2)", "decimal(9,3)"),
                ("f", "widened", "float", "double"), ("new", "added", None, "boolean"), ("old", "dropped", "string", None),
            }
        else:  # narrower types are no change
            assert changes == {("old", "added", None, "string"), ("new", "dropped", "boolean", None)}
        rows[name] = {r.id: r.asDict() for r in read_deliveries(spark, path).collect()}
    assert rows["a"] == rows["b"] == {
        1: {"id": 1, "n": 7, "price": Decimal("1.250"), "f": 0.5, "old": "x", "new": None},
        2: {"id": 2, "n": 2**40, "price": Decimal("123456.789"), "f": 0.1, "old": None, "new": True},
    }


def test_another_kind_is_refused_and_a_repeated_delivery_replaced(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    store_delivery(_delivery(spark, [(1, 1)], "id int, n int"), path, "monday")
    with pytest.raises(ValueError, match="column n is string"):
        store_delivery(_delivery(spark, [(2, "two", 2)], "id int, n string, extra int"), path, "tuesday")
    assert [tuple(r) for r in read_deliveries(spark, path).collect()] == [(1, 1)]
    store_delivery(_delivery(spark, [(1, 5), (3, 3)], "id int, n int"), path, "monday")
    assert sorted(tuple(r) for r in read_deliveries(spark, path).collect()) == [(1, 5), (3, 3)]


def test_payments_meet_the_state_of_their_time(spark, tables_dir):
    assert_same(payments_against_rental_state(spark, tables_dir), duck(tables_dir), PAYMENTS_AGAINST_RENTAL_STATE_SQL)


def test_as_of_join_equals_a_lookup_per_row(spark):
    rows = [(k, t) for k in (1, 2, 3, None) for t in range(6)]
    states = [(1, 2, "a"), (1, 4, "b"), (1, 4, "b"), (2, 9, "late"), (None, 0, "no key")]
    joined = join_as_of(
        spark.createDataFrame(rows, "k int, t int"), spark.createDataFrame(states, "k int, since int, v string"), "k", "t", "since"
    )
    for r in joined.collect():
        valid = [s for s in states if s[0] == r.k and r.k is not None and s[1] <= r.t]
        assert (r.state and tuple(r.state)) == max(valid, key=lambda s: s[1], default=None)
        assert r.key_known == (r.k in (1, 2))
    assert joined.count() == len(rows)
