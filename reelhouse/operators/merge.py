"""Merging deliveries into a table that keeps the latest row per key.

The target is a parquet folder partitioned by a key range
(``key div part_width``).  A merge reads only the ranges the delivery
touches, keeps the latest row per key among old and new rows, and rewrites
those ranges with dynamic partition overwrite; ranges the delivery does not
touch are neither read nor written.  Ids handed out in increasing order
keep a delivery's new rows in few, recent ranges.

Merging is idempotent: replaying a delivery, or delivering an older version
after a newer one, leaves the target unchanged.  Dynamic partition overwrite
writes the merged ranges beside the old ones and swaps them in when all tasks
are done, so a merge can read the ranges that it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.dedupe import latest_per_key
from reelhouse.sources.layers import path_exists

PART_COLUMN = "key_range"


def key_range(key: str, part_width: int) -> Column:
    return F.floor(F.col(key) / F.lit(part_width)).cast("bigint")


def touched_rows(spark: SparkSession, target: str, delivery: DataFrame, part: Column) -> DataFrame | None:
    """Target rows in the parts (key ranges) the delivery touches, None if the
    target does not exist yet.  The touched parts, each of many ids and so
    few, are read from the delivery first and reach the scan as literal
    partition filters."""
    if not path_exists(spark, target):
        return None
    touched = [r[0] for r in delivery.select(part).distinct().collect()]
    wanted = F.col(PART_COLUMN).isin([r for r in touched if r is not None])
    if None in touched:
        wanted = wanted | F.col(PART_COLUMN).isNull()
    return spark.read.schema(delivery.withColumn(PART_COLUMN, part).schema).parquet(target).where(wanted)


def upsert_latest(
    spark: SparkSession,
    target: str,
    delivery: DataFrame,
    key: str,
    order: Sequence[str],
    part_width: int = 50_000_000,
    keep_versions: bool = False,
    part: Column | None = None,
) -> None:
    """Merge ``delivery`` into ``target``: per key the row greatest in
    ``order`` wins; rows tied on it must be copies of each other.  With
    ``keep_versions`` the other rows stay too, copies of each once.  The
    target is partitioned by ranges of ``part_width`` keys, or by ``part``, which
    must be the same bigint for all rows of a key.

    Rows are dealt once, by range and key, for finding the latest row and for
    writing alike, so a range that takes most of a delivery is written by
    several tasks.
    """
    part = key_range(key, part_width) if part is None else part
    merged = delivery.withColumn(PART_COLUMN, part)
    old = touched_rows(spark, target, delivery, part)
    if old is not None:
        merged = merged.unionByName(old.select(*merged.columns))
    (
        latest_per_key(
            merged.repartitionByRange(PART_COLUMN, key),
            [PART_COLUMN, key, *(order if keep_versions else ())],
            order,
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART_COLUMN)
        .parquet(target)
    )


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop(PART_COLUMN)
