"""Runnable jobs: each takes a session and the folder of the store's tables.

These are the entry points a scheduler calls.  Jobs that write take an
output root; without one they write under a new folder in the session's
shared work root (the checkpoint directory the cluster names), never a
machine-local temporary folder on a cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import medallion, stock_feed
from reelhouse.plans.activity import rental_quality_quarantine as _quarantine
from reelhouse.plans.backup import rental_backup_csv as _backup
from reelhouse.plans.backup import restore_backup, restore_report
from reelhouse.plans.erasure import erase_renters, without_erased
from reelhouse.session import work_dir
from reelhouse.sources.layers import write_snapshot
from reelhouse.sources.tables import STORE_TABLES, RentalTables, read_table
from reelhouse.sources.warehouse import FolderWarehouse


def _out(spark: SparkSession, out_root: str | None, name: str) -> str:
    return out_root.rstrip("/") if out_root else work_dir(spark, name)


def _warehouse(spark: SparkSession, root: str, warehouse):
    return warehouse if warehouse is not None else FolderWarehouse(spark, f"{root}/warehouse")


# ------------------------------------------------------------ store layers


def _delivered(spark: SparkSession, tables_root: str, root: str) -> RentalTables:
    """The store's tables, without what was erased from the layers before."""
    return without_erased(RentalTables(spark, tables_root), root)


def store_tables_to_bronze(
    spark: SparkSession, tables_root: str, out_root: str | None = None,
    tables: Sequence[str] = STORE_TABLES,
) -> DataFrame:
    """Bronze copy of every store table; rows per table read back."""
    root = _out(spark, out_root, "bronze")
    return medallion.tables_to_bronze(_delivered(spark, tables_root, root), root, tables)


def silver_distinct_tables(
    spark: SparkSession, tables_root: str, out_root: str | None = None,
    tables: Sequence[str] = STORE_TABLES,
) -> DataFrame:
    """Bronze copies, then the silver layer of distinct rows; silver row
    counts read back."""
    root = _out(spark, out_root, "silver")
    medallion.tables_to_bronze(_delivered(spark, tables_root, root), root, tables).collect()
    return medallion.bronze_to_silver(spark, root, tables)


def silver_to_warehouse(
    spark: SparkSession, tables_root: str, out_root: str | None = None, warehouse=None,
    tables: Sequence[str] = STORE_TABLES,
) -> DataFrame:
    """Bronze and silver layers, then every silver table loaded into the
    warehouse (a folder warehouse under the output root unless one is
    given); warehouse row counts read back."""
    root = _out(spark, out_root, "warehouse")
    medallion.tables_to_bronze(_delivered(spark, tables_root, root), root, tables).collect()
    medallion.bronze_to_silver(spark, root, tables).collect()
    return medallion.silver_to_warehouse(spark, root, _warehouse(spark, root, warehouse), tables)


def medallion_all_tables(
    spark: SparkSession, tables_root: str, out_root: str | None = None, warehouse=None,
    tables: Sequence[str] = STORE_TABLES,
) -> DataFrame:
    """All bronze, then all silver, then all warehouse loads."""
    root = _out(spark, out_root, "medallion")
    return medallion.run_layers(
        _delivered(spark, tables_root, root), root, _warehouse(spark, root, warehouse), tables
    )


# -------------------------------------------------------------- stock feed


def _drops(spark: SparkSession, tables_root: str) -> DataFrame:
    return read_table(spark, tables_root, "stock_drops")


def stock_drops_landing(spark: SparkSession, tables_root: str, out_root: str | None = None) -> DataFrame:
    """Land the counted fetches; the landed fetches read back."""
    root = _out(spark, out_root, "landing")
    stock_feed.land_drops(_drops(spark, tables_root), f"{root}/raw")
    return stock_feed.read_landed(spark, f"{root}/raw")


def stock_items_daily_load(
    spark: SparkSession, tables_root: str, out_root: str | None = None, warehouse=None,
    load_dates: Sequence[str] | None = None,
) -> DataFrame:
    """Land the fetches, then load their items through bronze, silver and
    warehouse; the silver items of all dates read back.

    A daily run names its ``load_dates`` (yyyy-mm-dd): only their fetches are
    landed and only their folders read and rewritten.  Without them every
    date is loaded.
    """
    root = _out(spark, out_root, "stock-load")
    drops = _drops(spark, tables_root)
    if load_dates is not None:
        drops = drops.where(F.col("load_date").isin([F.lit(d).cast("date") for d in load_dates]))
    stock_feed.land_drops(drops, f"{root}/raw")
    return stock_feed.load_stock_items(
        spark, f"{root}/raw", root, _warehouse(spark, root, warehouse), dates=load_dates
    )


def stock_items_for_date(
    spark: SparkSession, tables_root: str, load_date: str | None = None,
    out_root: str | None = None, warehouse=None,
) -> DataFrame:
    """Load all dates, load ``load_date`` once more, and read that date's
    silver items.  Without a date the earliest fetched load date is used."""
    root = _out(spark, out_root, "stock-date")
    drops = _drops(spark, tables_root)
    if load_date is None:
        load_date = drops.agg(F.min("load_date")).first()[0].isoformat()
    stock_feed.land_drops(drops, f"{root}/raw")
    target = _warehouse(spark, root, warehouse)
    stock_feed.load_stock_items(spark, f"{root}/raw", root, target)
    stock_feed.load_stock_items(spark, f"{root}/raw", root, target, dates=[load_date])
    return stock_feed.stock_items_for_date(spark, root, load_date)


def stock_day_run(
    spark: SparkSession, tables_root: str, load_date: str | None = None,
    out_root: str | None = None, warehouse=None,
) -> DataFrame:
    """The daily run: load one date through raw zone, bronze, silver and
    warehouse, and report how each warehouse's counted fetch turned out.

    ``outcome`` is 'no_data', 'rejected' or 'loaded'; ``items`` are the rows
    that the warehouse table then holds.  Other dates stay untouched.  Without
    a date the earliest fetched load date is used.
    """
    root = _out(spark, out_root, "stock-day")
    drops = _drops(spark, tables_root)
    if load_date is None:
        load_date = drops.agg(F.min("load_date")).first()[0].isoformat()
    target = _warehouse(spark, root, warehouse)
    stock_items_daily_load(spark, tables_root, root, target, load_dates=[load_date])
    day = F.col("load_date") == F.lit(load_date).cast("date")
    outcome = (
        F.when(stock_feed.has_no_data_message("body"), "no_data")
        .when(stock_feed.reject_reason(F.col("http_status"), F.col("body")).isNotNull(), "rejected")
        .otherwise("loaded")
    )
    fetched = stock_feed.counted_fetches(drops.where(day)).select(
        "warehouse_id", "drop_id", outcome.alias("outcome")
    )
    loaded = (
        target.read("stock_items", schema=stock_feed.ITEM_SCHEMA)
        .where(day)
        .groupBy("warehouse_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    items = F.when(F.col("outcome") == "loaded", F.coalesce("n", F.lit(0))).otherwise(0)
    return fetched.join(loaded, "warehouse_id", "left").select(
        "warehouse_id", "drop_id", "outcome", items.cast("bigint").alias("items")
    )


def stock_drop_rejects(spark: SparkSession, tables_root: str, out_root: str | None = None) -> DataFrame:
    """Write the rejected fetches with their raw bodies apart from the good
    items; the written rejects without the bodies."""
    path = f"{_out(spark, out_root, 'stock-rejects')}/stock_responses"
    _, _, rejects = stock_feed.split_items(stock_feed.counted_fetches(_drops(spark, tables_root)))
    write_snapshot(rejects, path)
    return spark.read.parquet(path).select("drop_id", "warehouse_id", "load_date", "http_status", "reason")


def stock_no_data_days(spark: SparkSession, tables_root: str) -> DataFrame:
    return stock_feed.stock_no_data_days(_drops(spark, tables_root))


def stock_body_items(spark: SparkSession, tables_root: str) -> DataFrame:
    return stock_feed.body_items(_drops(spark, tables_root))


def _items(spark: SparkSession, tables_root: str) -> DataFrame:
    """Distinct items of the counted fetches, straight from the table."""
    items, _, _ = stock_feed.split_items(stock_feed.counted_fetches(_drops(spark, tables_root)))
    return items.distinct()


def stock_outs_per_product(spark: SparkSession, tables_root: str) -> DataFrame:
    return stock_feed.stock_outs_per_product(_items(spark, tables_root))


def stock_out_streaks(spark: SparkSession, tables_root: str) -> DataFrame:
    return stock_feed.stock_out_streaks(_items(spark, tables_root))


def stock_feed_health(spark: SparkSession, tables_root: str) -> DataFrame:
    return stock_feed.stock_feed_health(_drops(spark, tables_root))


# ----------------------------------------------------- backups, quarantine


def rental_backup_csv(
    spark: SparkSession, tables_root: str, backup_date: str | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """CSV backup under ``<out>/<backup_date>`` (default: today's date)."""
    root = _out(spark, out_root, "backup")
    if backup_date is None:
        backup_date = spark.range(1).select(F.current_date()).first()[0].isoformat()
    return _backup(spark, tables_root, backup_root=root, backup_date=backup_date)


def backup_restore(
    spark: SparkSession, tables_root: str, backup_date: str | None = None, backup_root: str | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Rebuild tables from the backup of ``backup_date`` and report what it could
    not give back.  Without a backup folder, a new backup is made and tried."""
    root = _out(spark, out_root, "restore")
    if backup_root is None:
        backup_date, backup_root = backup_date or "2025-12-31", f"{root}/backups"
        rental_backup_csv(spark, tables_root, backup_date, backup_root)
    return restore_report(
        RentalTables(spark, tables_root), restore_backup(spark, backup_root, backup_date, f"{root}/restored")
    )


def renter_erasure(
    spark: SparkSession, customer_ids: Sequence[int] | DataFrame, out_root: str, backup_root: str | None = None,
    warehouse=None,
) -> DataFrame:
    """Erase renters' personal data from the layers under ``out_root``, the
    warehouse and all backups; every renter as silver holds them afterwards."""
    return erase_renters(spark, out_root, _warehouse(spark, out_root, warehouse), customer_ids, backup_root)


def rental_quality_quarantine(
    spark: SparkSession, tables_root: str, out_root: str | None = None
) -> DataFrame:
    """Write the clean rentals and the quarantine; the quarantine read back."""
    root = _out(spark, out_root, "quality")
    return _quarantine(spark, tables_root, out_root=root)
