"""Merging deliveries by key: latest wins, replays and late old rows change nothing."""

from __future__ import annotations

import datetime as dt

from reelhouse.plans.current_rentals import (
    RENTAL_COLUMNS,
    RENTAL_HISTORY_SQL,
    merge_rental_history,
    merge_rentals,
    read_current_rentals,
    read_rental_history,
)
from tests.compare import assert_same, duck

SCHEMA = (
    "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
    "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz"
)


def _row(rid, updated_day, returned=True):
    start = dt.datetime(2024, 1, 1)
    return (
        rid, start, 1, 1, start + dt.timedelta(days=3) if returned else None, 1,
        start + dt.timedelta(days=updated_day),
    )


def test_latest_wins_across_ranges_and_replays(spark, scratch_dir):
    target = f"{scratch_dir}/current"
    newer = spark.createDataFrame([_row(1, 5), _row(7, 2), _row(15, 9)], SCHEMA)
    older = spark.createDataFrame([_row(1, 1, returned=False), _row(15, 3), _row(22, 4)], SCHEMA)
    merge_rentals(spark, target, newer, part_width=10)
    merge_rentals(spark, target, older, part_width=10)  # late, older versions
    merge_rentals(spark, target, newer, part_width=10)  # replay
    got = {r.rental_id: r.last_update.day for r in read_current_rentals(spark, target).collect()}
    assert got == {1: 6, 7: 3, 15: 10, 22: 5}
    assert read_current_rentals(spark, target).columns == RENTAL_COLUMNS


def test_history_places_late_states_between_their_neighbours(spark, scratch_dir):
    target = f"{scratch_dir}/states"
    for days in ([5, 1], [3], [5, 1]):  # day 3 arrives late, the first delivery twice
        merge_rental_history(spark, target, spark.createDataFrame([_row(1, d) for d in days], SCHEMA), part_width=10)
    got = sorted((r.valid_from.day, r.valid_to and r.valid_to.day) for r in read_rental_history(spark, target).collect())
    assert got == [(2, 4), (4, 6), (6, None)]


def test_history_equals_its_statement(spark, tables_dir, scratch_dir):
    rentals = spark.read.parquet(f"{tables_dir}/rentals.parquet")
    merge_rental_history(spark, f"{scratch_dir}/states", rentals)
    assert_same(read_rental_history(spark, f"{scratch_dir}/states"), duck(tables_dir), RENTAL_HISTORY_SQL)


def test_untouched_ranges_are_not_rewritten(spark, scratch_dir):
    import glob
    import os

    target = f"{scratch_dir}/current"
    merge_rentals(spark, target, spark.createDataFrame([_row(1, 1), _row(25, 1)], SCHEMA), part_width=10)
    far = glob.glob(f"{target}/key_range=2/*.parquet")
    stamp = {p: os.path.getmtime(p) for p in far}
    merge_rentals(spark, target, spark.createDataFrame([_row(2, 2)], SCHEMA), part_width=10)
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{target}/key_range=2/*.parquet")} == stamp
    assert read_current_rentals(spark, target).count() == 3


def test_day_counts_recover_from_a_lost_table(spark, scratch_dir):
    import shutil

    from reelhouse.streaming.rentals import read_day_counts, start_rentals_per_day

    rows = [_row(1, 1), _row(2, 1, returned=False), _row(1, 4, returned=False)]
    source, root = f"{scratch_dir}/source", f"{scratch_dir}/state"
    spark.createDataFrame(rows[:2], SCHEMA).write.mode("append").parquet(source)
    start_rentals_per_day(spark, source, spark.createDataFrame([], SCHEMA).schema, root,
                          f"{scratch_dir}/checkpoint", part_width=10).awaitTermination()
    # The day table is lost (made by this test run); the next batch rebuilds it.
    shutil.rmtree(f"{root}/day_counts")
    spark.createDataFrame(rows[2:], SCHEMA).write.mode("append").parquet(source)
    start_rentals_per_day(spark, source, spark.createDataFrame([], SCHEMA).schema, root,
                          f"{scratch_dir}/checkpoint", part_width=10).awaitTermination()
    got = [tuple(r) for r in read_day_counts(spark, root).collect()]
    assert got == [(dt.date(2024, 1, 1), 2, 0)]


def test_a_merge_writes_rows_to_its_target_only(spark, scratch_dir):
    import glob

    from reelhouse.session import shared_root

    def kept():
        return set(glob.glob(f"{shared_root(spark).removeprefix('file:')}/**/part-*", recursive=True))

    before = kept()
    for day in (1, 2):
        merge_rentals(spark, f"{scratch_dir}/current", spark.createDataFrame([_row(1, day)], SCHEMA), part_width=10)
    assert kept() <= before


def test_day_counts_are_kept_per_id_range(spark, scratch_dir):
    from reelhouse.streaming.rentals import read_day_counts, start_rentals_per_day

    source, root = f"{scratch_dir}/source", f"{scratch_dir}/state"
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in ([_row(1, 1), _row(25, 1)], [_row(2, 2, returned=False), _row(1, 1)]):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(source)
        start_rentals_per_day(spark, source, schema, root, f"{scratch_dir}/checkpoint", part_width=10).awaitTermination()
    ranges = {r.key_range: r.rental_count for r in spark.read.parquet(f"{root}/range_counts").collect()}
    assert ranges == {0: 2, 2: 1}
    assert [tuple(r) for r in read_day_counts(spark, root).collect()] == [(dt.date(2024, 1, 1), 3, 2)]


def test_a_merge_reads_touched_ranges_and_splits_a_large_one(spark, scratch_dir):
    import glob

    from reelhouse.operators.merge import key_range, touched_rows

    target = f"{scratch_dir}/current"
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small data would be merged into one task
    try:
        merge_rentals(spark, target, spark.createDataFrame([_row(i, 1) for i in range(400)], SCHEMA), part_width=300)
    finally:
        spark.conf.set(setting, before)
    assert len(glob.glob(f"{target}/key_range=0/*.parquet")) > 1
    old = touched_rows(spark, target, spark.createDataFrame([_row(350, 2)], SCHEMA), key_range("rental_id", 300))
    assert sorted(r.rental_id for r in old.collect()) == list(range(300, 400))
    plan = old._jdf.queryExecution().executedPlan().toString()
    assert "(key_range" in plan.split("PartitionFilters: [")[1].split("]")[0]
