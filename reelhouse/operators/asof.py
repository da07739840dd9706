"""As-of joins: each row meets the state that was valid at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, states: DataFrame, key: str, row_time: str, state_time: str) -> DataFrame:
    """``rows`` with two more columns: ``state``, the latest row of ``states``
    with the same ``key`` whose ``state_time`` is not after ``row_time`` (a
    struct, NULL if there is none), and ``key_known``, whether ``states`` has the
    key at all.

    Both tables are sorted together once per key and the last state seen is
    carried forward, so a key with many states and many rows costs a sort and
    not their product.  Rows without a key meet nothing; they are spread over
    the tasks by their time.  States equal in key and time must be copies.
    """
    nothing = F.lit(None)
    events = rows.select(
        F.col(key).alias("key"), F.col(row_time).alias("time"), F.lit(1).alias("side"),
        F.struct("*").alias("row"), nothing.cast(states.schema).alias("state"),
    ).unionAll(
        states.where(F.col(key).isNotNull()).select(
            key, state_time, F.lit(0), nothing.cast(rows.schema), F.struct("*")
        )
    )
    same_key = Window.partitionBy("key", F.when(F.col("key").isNull(), F.xxhash64("time")))
    so_far = same_key.orderBy("time", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumn("state", F.last("state", ignorenulls=True).over(so_far))
        .withColumn("key_known", F.min("side").over(same_key) == 0)
        .where("side = 1")
        .select("row.*", "state", "key_known")
    )
