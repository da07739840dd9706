"""What changed in a table between two stored copies."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE_COLUMNS = ("change", "rows_before", "rows_after")


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct table row that the two copies hold a different
    number of times, NULLs counting as equal.

    ``rows_before`` and ``rows_after`` are these numbers.  ``change`` is 'added'
    if only ``after`` has the row's key, 'removed' if only ``before`` has it, else
    'changed': a changed record gives its old row and its new one.  Equal
    copies give no row.

    Both copies are dealt to tasks by key once; counting equal rows and telling
    whether a key is new both happen there.  Columns must be of types that can
    be grouped by, and none may be named like the three above.
    """
    columns = before.columns
    both = before.select("*", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(*columns, F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    key = Window.partitionBy(*keys)
    change = (
        F.when(F.max("rows_before").over(key) == 0, "added")
        .when(F.max("rows_after").over(key) == 0, "removed")
        .otherwise("changed")
    )
    return (
        both.repartition(*keys)
        .groupBy(*columns)
        .agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"))
        .select(*columns, change.alias("change"), "rows_before", "rows_after")
        .where("rows_before <> rows_after")
    )


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The later copy, from the earlier one and what :func:`table_changes`
    found: rows without a change stay, the others appear ``rows_after`` times."""
    columns = before.columns
    touched = changes.select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = functools.reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    times = F.sequence(F.lit(1).cast("bigint"), "rows_after")
    now = changes.where("rows_after > 0").select(*columns, F.explode(times).alias("_nth")).drop("_nth")
    return before.join(touched, same, "left_anti").unionByName(now)
