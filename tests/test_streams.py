"""Stream jobs stopped and restarted: nothing lost, nothing counted twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from reelhouse.streaming.payments import read_revenue_per_day, start_revenue_per_day
from reelhouse.streaming.stock import start_stock_items

PAYMENT_SCHEMA = (
    "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, "
    "amount decimal(5,2), payment_date timestamp_ntz"
)
DROP_SCHEMA = (
    "drop_id bigint, warehouse_id bigint, load_date date, received_at timestamp_ntz, "
    "http_status int, body string"
)


def test_revenue_counts_each_payment_once_across_restarts(spark, scratch_dir):
    day = dt.datetime(2024, 5, 1, 10)
    first = [(1, 1, 1, 1, Decimal("2.50"), day), (2, 1, 1, 2, Decimal("-1.00"), day)]
    second = [(2, 1, 1, 2, Decimal("-1.00"), day),  # delivered again
              (3, 2, 1, 3, Decimal("4.00"), day - dt.timedelta(days=40))]  # late
    source, target, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    schema = spark.createDataFrame([], PAYMENT_SCHEMA).schema
    spark.createDataFrame(first, PAYMENT_SCHEMA).write.mode("append").parquet(source)
    start_revenue_per_day(spark, source, schema, target, ck).awaitTermination()
    spark.createDataFrame(second, PAYMENT_SCHEMA).write.mode("append").parquet(source)
    start_revenue_per_day(spark, source, schema, target, ck).awaitTermination()
    got = sorted(tuple(r) for r in read_revenue_per_day(spark, target).collect())
    assert got == [(dt.date(2024, 3, 22), Decimal("4.00"), 1), (dt.date(2024, 5, 1), Decimal("1.50"), 2)]


def test_payment_ids_are_kept_on_disk_whatever_the_session_says(spark, scratch_dir):
    import glob

    key = "spark.sql.streaming.stateStore.providerClass"
    set_before = spark.conf.get(key)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, in_memory)
    try:
        rows = spark.createDataFrame([(1, 1, 1, 1, Decimal("2.50"), dt.datetime(2024, 5, 1))], PAYMENT_SCHEMA)
        rows.write.parquet(f"{scratch_dir}/src")
        start_revenue_per_day(
            spark, f"{scratch_dir}/src", rows.schema, f"{scratch_dir}/out", f"{scratch_dir}/ck"
        ).awaitTermination()
        assert spark.conf.get(key) == in_memory
    finally:
        spark.conf.set(key, set_before)
    assert glob.glob(f"{scratch_dir}/ck/state/**/*.changelog", recursive=True)
