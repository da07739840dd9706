"""The out-of-stock feed: landing, parsing, gating, loading and its reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import stock_feed as s
from tests.compare import assert_same, duck


def _drops(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "stock_drops.parquet"))


def _landed(drops, raw):
    s.land_drops(drops, raw)
    return s.read_landed(drops.sparkSession, raw)


def test_no_data_days(spark, tables_dir):
    got = s.stock_no_data_days(_drops(spark, tables_dir))
    assert_same(got, duck(tables_dir), s.STOCK_NO_DATA_DAYS_SQL)


def test_rejects(spark, tables_dir):
    got = s.stock_drop_rejects(_drops(spark, tables_dir))
    assert_same(got, duck(tables_dir), s.STOCK_DROP_REJECTS_SQL)


def test_body_items(spark, tables_dir):
    got = s.body_items(_drops(spark, tables_dir))
    assert_same(got, duck(tables_dir), s.STOCK_BODY_ITEMS_SQL)


def test_late_fetch_replaces_landed_one(spark, scratch_dir):
    # made-up responses for the test: one pair fetched twice, landed in two runs
    rows = [
        (1, 7, "2024-03-01", "2024-03-01 08:00:00", 200, '[{"product_id": 1, "date": "2024-03-01"}]'),
        (2, 7, "2024-03-01", "2024-03-01 09:00:00", 200, '[{"product_id": "2", "date": "2024-03-01"}]'),
        (3, 8, "2024-03-01", "2024-03-01 07:00:00", 500, "<html>oops</html>"),
    ]
    schema = "drop_id bigint, warehouse_id bigint, load_date string, received_at string, http_status int, body string"
    df = spark.createDataFrame(rows, schema).select(
        "drop_id", "warehouse_id", F.to_date("load_date").alias("load_date"),
        F.to_timestamp_ntz("received_at").alias("received_at"), "http_status", "body",
    )
    raw = f"{scratch_dir}/raw"
    s.land_drops(df.where("drop_id = 2"), raw)
    landed = _landed(df.where("drop_id <> 2"), raw)  # older fetch arrives later
    got = {(r.warehouse_id, r.drop_id) for r in landed.collect()}
    assert got == {(7, 2), (8, 3)}
    items, _, rejects = s.split_items(landed)
    assert [r.product_id for r in items.collect()] == [2]
    assert [r.reason for r in rejects.collect()] == ["http_error"]


def test_feed_health_days_add_up(spark, tables_dir):
    health = s.stock_feed_health(_drops(spark, tables_dir)).collect()
    for r in health:
        assert r.data_days + r.no_data_days + r.empty_days + r.rejected_days == r.days


def test_landing_keeps_any_body_exactly(spark, scratch_dir):
    import datetime as dt

    # made-up bodies for the test: empty, line breaks inside and at the end
    bodies = ["", "[]\n", '[{"product_id": 1,\n "date": "2024-01-01"}]', "\n\n<html>\r\n</html>\n"]
    rows = [(i, i, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 5), 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "drop_id bigint, warehouse_id bigint, load_date date, received_at timestamp_ntz, http_status int, body string")
    landed = {r.warehouse_id: r.body for r in _landed(df, f"{scratch_dir}/raw").collect()}
    assert landed == dict(enumerate(bodies))


def _fetches(spark, rows):
    """Made-up responses: (drop_id, warehouse, day of May 2025, status, body)."""
    return spark.createDataFrame(
        [(i, w, f"2025-05-{d:02}", f"2025-06-01 00:00:{i:02}", status, body) for i, w, d, status, body in rows],
        "drop_id long, warehouse_id long, load_date string, received_at string, http_status int, body string",
    ).withColumns({"load_date": F.to_date("load_date"), "received_at": F.to_timestamp("received_at")})


def test_only_complete_json_is_accepted(spark):
    good = '{"product_id": "105", "date": "2025-05-01"}'
    bodies = [
        f"[{good}]", f" [{good}] ", "[]", f"[{good}]<html>", "[] x", "[] []", "1] x", '[],"end":1', f"[{good}", "", None,
        '[{"product_id": "105\\n", "date": "2025-05-01"}]',
    ]
    drops = _fetches(spark, [(i, i, 1, 200, body) for i, body in enumerate(bodies)])
    assert sorted(r.drop_id for r in s.stock_drop_rejects(drops).collect()) == [3, 4, 5, 6, 7, 8, 9, 10]
    items = {r.drop_id: r.product_id for r in s.body_items(drops).collect()}
    assert items == {0: 105, 1: 105, 11: None}


def test_a_repeated_field_is_complete_json_in_any_session(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")  # Spark's default
    body = '[{"product_id": 1, "product_id": 2, "date": "2025-05-01"}]'
    drops = _fetches(spark, [(1, 1, 1, 200, body)])
    assert s.stock_drop_rejects(drops).count() == 0
    assert [r.product_id for r in s.body_items(drops).collect()] == [2]


def test_a_daily_run_loads_its_dates_only(spark, tables_dir, scratch_dir):
    dates = [r[0] for r in _drops(spark, tables_dir).select("load_date").distinct().orderBy("load_date").take(2)]
    first, second = (d.isoformat() for d in dates)
    jobs.stock_items_daily_load(spark, tables_dir, scratch_dir, load_dates=[first])
    assert os.listdir(f"{scratch_dir}/raw/bodies").count(f"load_date={second}") == 0
    got = jobs.stock_items_daily_load(spark, tables_dir, scratch_dir, load_dates=[second])
    read = s.read_landed(spark, f"{scratch_dir}/raw", [second])
    assert {r[0] for r in read.select("load_date").distinct().collect()} == {dates[1]}
    assert s.read_landed(spark, f"{scratch_dir}/raw", ["1999-01-01"]).count() == 0
    every = jobs.stock_items_daily_load(spark, tables_dir, f"{scratch_dir}/every")
    assert_same_rows(got, every.where(F.col("load_date").isin(dates)))


def assert_same_rows(left, right):
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_outputs_share_the_elements_of_odd_bodies(spark):
    # made-up bodies for the test: cut off, of other kinds, with text behind the JSON, and fetched twice
    good, message = '{"product_id": 1, "date": "2025-05-01"}', '{"message": "No out_of_stock items for this date"}'
    odd = '[{"product_id": "07", "date": "2025-05-02"}, {"product_id": 1.0, "date": "2025-05-01"}, [1], null, "x", {"product_id": 2, "date": "2025-02-30"}]'
    bodies = [f"[{good}, {good}]", odd, f"[{good}", f"[{good}] and more", f"[{good}],[1", good, message, f"[{message}]", "", "[]", "null", "7", None]
    rows = [(i, 1, 1, 200, b) for i, b in enumerate(bodies)] + [(20, 1, 1, 500, f"[{good}]"), (21, 1, 1, None, f"[{good}]"), (22, 1, 1, 200, f"[{good}]")]
    fetches = _fetches(spark, [*rows, rows[-1]])
    found = s.response_elements(fetches)
    items, elements, responses = s.split_items(fetches, found)
    assert sorted((r.product_id, r.item_date.day) for r in items.collect()) == [(1, 1)] * 5 + [(7, 2)]
    assert sorted((r.drop_id, r.position, r.element) for r in elements.collect()) == [
        (1, 1, '{"date":"2025-05-01","product_id":1}'), (1, 2, "[1]"), (1, 3, "null"), (1, 4, '"x"'),
        (1, 5, '{"date":"2025-02-30","product_id":2}'), (7, 0, message.replace(": ", ":")),
    ]
    assert {r.drop_id: r.reason for r in responses.collect()} == dict.fromkeys([2, 3, 4, 5, 8, 10, 11, 12], "malformed") | {20: "http_error"}
    # what the caller keeps is what both outputs are made of
    items, elements, _ = s.split_items(fetches, found.where("drop_id = 1"))
    assert (items.count(), elements.count()) == (1, 5)


def test_later_landing_keeps_no_second_copy_of_bodies(spark, scratch_dir, monkeypatch):
    frame, copied = type(spark.range(0)), []
    plain = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: copied.append(self.columns) or plain(self, *a))
    fetches = _fetches(spark, [(1, 7, 1, 200, "[]"), (2, 7, 1, 200, "[1]"), (3, 8, 2, 200, "[3]"), (4, 9, 3, 200, "[4]")])
    for delivery in ("drop_id in (2, 3)", "drop_id in (1, 4)", "drop_id = 3"):
        s.land_drops(fetches.where(delivery), f"{scratch_dir}/raw")
    landed = s.read_landed(spark, f"{scratch_dir}/raw").select("warehouse_id", "drop_id", "body").collect()
    assert sorted(map(tuple, landed)) == [(7, 2, "[1]"), (8, 3, "[3]"), (9, 4, "[4]")]
    assert copied and not any("body" in columns for columns in copied)
