"""Plan shapes the reports rely on at scale: no all-pairs joins, pruned
scans, partition filters on dated reads."""

from __future__ import annotations

import inspect
import os

import pytest

from reelhouse.plans import activity, catalog, costars, estimates, reports, revenue, source_queries

MODULES = (reports, catalog, activity, revenue, costars, estimates, source_queries)
# Reports whose plans are built by iterating (they run jobs while building).
ITERATIVE = {"actor_costar_components", "actor_separation"}
REPORTS = sorted(
    (name, fn)
    for module in MODULES
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if getattr(fn, "__wrapped__", None) is not None and fn.__module__ == module.__name__
    and not name.startswith("_") and name not in ITERATIVE and "out_root" not in inspect.signature(fn).parameters
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", REPORTS, ids=[n for n, _ in REPORTS])
def test_no_all_pairs_join(spark, data_root, name, fn):
    plan = _plan(fn(spark, os.path.join(data_root, "sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_report_reads_only_needed_rental_columns(spark, data_root):
    plan = _plan(reports.films_without_copies(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<film_id:bigint,title:string>" in plan
    plan = _plan(activity.rental_hours(spark, os.path.join(data_root, "sf0.01")))
    assert "customer_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_one_date_read_prunes_partitions(spark, scratch_dir):
    from reelhouse.plans.stock_feed import ITEM_SCHEMA, stock_items_for_date
    from reelhouse.sources.layers import write_dated

    # made-up items for the test, two load dates
    rows = [(d, 1, 2, d) for d in ("2024-01-01", "2024-01-02")]
    df = spark.createDataFrame(rows, "load_date string, warehouse_id bigint, product_id bigint, item_date string")
    df = df.selectExpr("cast(load_date as date) load_date", "warehouse_id", "product_id",
                       "cast(item_date as date) item_date")
    write_dated(df, f"{scratch_dir}/silver/stock_items")
    got = stock_items_for_date(spark, scratch_dir, "2024-01-02")
    assert got.count() == 1
    assert "PartitionFilters: [isnotnull(load_date" in _plan(got)
    assert got.schema == ITEM_SCHEMA.__class__(
        [ITEM_SCHEMA[c] for c in ["load_date", "warehouse_id", "product_id", "item_date"]]
    )
