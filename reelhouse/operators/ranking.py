"""Ordering operators: top-N with ties and top-1 with a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_with_ties(
    df: DataFrame,
    order_col: str,
    n: int,
    partition_by: Sequence[str] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """Rows whose rank by ``order_col`` (descending) is at most ``n``.

    A row's rank is one plus the number of rows with a strictly greater value
    (SQL ``rank``), so ``fetch first n rows with ties`` semantics hold: counts
    9,8,8,8,8 with n=3 keep five rows.  NULLs sort first, as descending order
    does in PostgreSQL.

    With ``partition_by`` the ranking is per group, a shuffle on the group
    keys with a partial ``WindowGroupLimit`` in each map task.  Without it
    the threshold is found first - the n-th value in descending order, from
    a bounded ``orderBy().limit(n)`` (top-k per task, never a global sort) -
    and every row at or above it is kept by a plain filter, so tied rows are
    never funnelled through one task however many there are.
    """
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(F.col(order_col).desc_nulls_first())
        ranked = df.withColumn("_rank", F.rank().over(window)).where(F.col("_rank") <= n)
        if rank_col:
            return ranked.withColumnRenamed("_rank", rank_col)
        return ranked.drop("_rank")

    col = F.col(order_col)
    top = df.select(col.alias("_v")).orderBy(F.col("_v").desc_nulls_first()).limit(n)
    # One scalar subquery: the n-th value (least of the top n), how many rows
    # the top holds and how many of them are non-NULL.
    cut = top.agg(
        F.struct(
            F.min("_v").alias("value"),
            F.count(F.lit(1)).alias("rows"),
            F.count("_v").alias("valued"),
        ).alias("cut")
    ).scalar()
    keep = (
        (cut.getField("rows") < F.lit(n))
        | col.isNull()
        | ((cut.getField("valued") > 0) & (col >= cut.getField("value")))
    )
    kept = df.where(keep)
    if not rank_col:
        return kept
    # Rank = 1 + rows with a strictly greater value.  The kept rows hold at
    # most n distinct values (plus NULL), so ranks are computed on that tiny
    # frame and broadcast back; tied rows never meet in one task.
    values = kept.groupBy(col.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    above = Window.orderBy(F.col("_v").desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = values.select(
        "_v", (F.coalesce(F.sum("_c").over(above), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return kept.join(F.broadcast(ranks), col.eqNullSafe(F.col("_v"))).drop("_v")


def top_one(df: DataFrame, order_desc: Column | str, tie_break_asc: Sequence[str]) -> DataFrame:
    """The single greatest row by ``order_desc``; ties go to the smallest
    ``tie_break_asc`` values.  Planned as ``TakeOrderedAndProject``: each task
    keeps its best row, no global sort."""
    order = F.col(order_desc) if isinstance(order_desc, str) else order_desc
    return df.orderBy(order.desc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break_asc]).limit(1)
