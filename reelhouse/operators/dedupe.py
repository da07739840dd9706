"""Removing repeats: latest version per key, one row per key, whole-row distinct."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_desc: Sequence[str]
) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order_desc`` (in order).

    Written as ``row_number() == 1`` over a window partitioned by the key.
    Catalyst places a partial ``WindowGroupLimit`` before the shuffle, so each
    map task already drops older versions and only one row per key and task
    crosses the network.  Rows tied on every ordering column must be copies
    of each other for the result to be deterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_desc])
    return (
        df.withColumn("_version", F.row_number().over(window))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies.

    ``dropDuplicates`` is a hash aggregate with a map-side partial step.
    """
    return df.dropDuplicates(list(keys))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct whole row once; NULLs compare equal, text exactly."""
    return df.distinct()
