"""Command line: run one report or job and write its result as parquet.

    python -m reelhouse top_revenue_category /data/store /results/top_revenue_category
    spark-submit --py-files reelhouse.zip reelhouse/__main__.py medallion_all_tables \\
        /data/store /results/layer_counts --work-root /lake/store

Tables that grow with deliveries take the folder of the new files and the table
or lake that they go into.  Streams take up where they last stopped and end when
all files are read, so a scheduler can call them again and again.

    python -m reelhouse current_rentals_stream /landing/rentals /lake/rentals
    python -m reelhouse renter_erasure /requests/2025-06-30 /lake/store --backups /backups

The session is built here (the application's entry point) with the
recommended settings; the cluster's ``spark.checkpoint.dir`` must name a
shared folder.  Jobs that write layers write under ``--work-root``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelhouse import jobs
from reelhouse.plans import (
    activity,
    baskets,
    bookkeeping,
    catalog,
    costars,
    current_rentals,
    estimates,
    forecast,
    models,
    reports,
    revenue,
    source_queries,
    star_schema,
)
from reelhouse.session import apply_recommended_conf
from reelhouse.sources.warehouse import FolderWarehouse
from reelhouse.streaming import payments, rentals, stock

REPORT_MODULES = (
    reports, catalog, activity, revenue, costars, estimates, models, star_schema, baskets, bookkeeping,
    forecast, source_queries,
)
JOB_NAMES = (
    "store_tables_to_bronze", "silver_distinct_tables", "silver_to_warehouse",
    "medallion_all_tables", "stock_drops_landing", "stock_items_daily_load",
    "stock_items_for_date", "stock_day_run", "stock_drop_rejects", "stock_no_data_days", "stock_body_items",
    "stock_outs_per_product", "stock_out_streaks", "stock_feed_health", "rental_backup_csv", "backup_restore",
    "rental_quality_quarantine",
)


def _merge(into):
    return lambda spark, source, target: into(spark, target, spark.read.parquet(source))


def _stream(start, target: str = ""):
    """Run a stream over the files in ``source`` until it has read them all;
    its progress is kept beside what it writes."""

    def run(spark: SparkSession, source: str, out: str) -> None:
        schema = spark.read.parquet(source).schema
        start(spark, source, schema, f"{out}{target}", checkpoint=f"{out}/checkpoint").awaitTermination()

    return run


def _stock_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str):
    return stock.start_stock_items(spark, source, schema, out, FolderWarehouse(spark, f"{out}/warehouse"), checkpoint)


def _erasure(spark: SparkSession, source: str, out: str, backups: str | None = None) -> None:
    jobs.renter_erasure(spark, spark.read.parquet(source).select("customer_id"), out, backups)


# Jobs over a folder of new files and the folder that they change.
DELIVERY_JOBS = {
    "current_rentals_merge": _merge(current_rentals.merge_rentals),
    "rental_version_history": _merge(current_rentals.merge_rental_history),
    "current_rentals_stream": _stream(rentals.start_current_rentals, "/current"),
    "rentals_per_day_stream": _stream(rentals.start_rentals_per_day),
    "revenue_per_day_stream": _stream(payments.start_revenue_per_day, "/per_day"),
    "stock_items_stream": _stream(_stock_stream),
    "renter_erasure": _erasure,
}


def available() -> dict:
    found = {name: getattr(jobs, name) for name in JOB_NAMES}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            defined_here = getattr(fn, "__wrapped__", None) is not None and fn.__module__ == module.__name__
            if defined_here and not name.startswith("_") and name not in found:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    runnable = available()
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=sorted([*runnable, *DELIVERY_JOBS]))
    parser.add_argument("tables", help="folder holding the store's parquet tables, or a delivery's new files")
    parser.add_argument("output", help="folder to write the result to (replaced), or that a delivery changes")
    parser.add_argument("--work-root", help="output root of jobs that write layers")
    parser.add_argument("--backups", help="folder of dated backups, for renter_erasure")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reelhouse-{args.name}").getOrCreate()
    apply_recommended_conf(spark)
    options = {}
    if args.name in DELIVERY_JOBS:
        if args.backups and args.name == "renter_erasure":
            options["backups"] = args.backups
        DELIVERY_JOBS[args.name](spark, args.tables, args.output.rstrip("/"), **options)
        return
    fn = runnable[args.name]
    if args.work_root and "out_root" in inspect.signature(fn).parameters:
        options["out_root"] = args.work_root
    fn(spark, args.tables, **options).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
