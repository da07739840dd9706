"""The current state and the history of every rental, kept up to date by
merging deliveries.

Rental rows arrive in deliveries of any split (by day of last update, by
hour, replays of earlier deliveries).  ``merge_rentals`` folds one delivery
into a target table that holds, per rental_id, the row with the greatest
last_update.  Rows equal in rental_id and last_update are the same row.
``merge_rental_history`` keeps all states, and ``read_rental_history`` adds the
time span in which each was the latest, so that a past report can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.merge import read_merged, upsert_latest

RENTAL_COLUMNS = [
    "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
    "last_update",
]


def merge_rentals(spark: SparkSession, target: str, delivery: DataFrame, part_width: int = 50_000_000) -> None:
    """Merge one delivery of rental rows into the current-state table."""
    upsert_latest(
        spark, target, delivery.select(*RENTAL_COLUMNS), "rental_id", ["last_update"], part_width
    )


def read_current_rentals(spark: SparkSession, target: str) -> DataFrame:
    return read_merged(spark, target).select(*RENTAL_COLUMNS)


def merge_rental_history(
    spark: SparkSession, target: str, delivery: DataFrame, part_width: int = 50_000_000
) -> None:
    """Merge one delivery of rental rows into the table of all states."""
    upsert_latest(
        spark, target, delivery.select(*RENTAL_COLUMNS), "rental_id", ["last_update"], part_width,
        keep_versions=True,
    )


def read_rental_history(spark: SparkSession, target: str) -> DataFrame:
    """Every state with the span from ``valid_from`` to ``valid_to`` (the next
    state's start, NULL for the latest) in which it was the latest.

    Spans follow from the stored states, so a state that arrives late takes
    its place without any stored span being changed.
    """
    later = Window.partitionBy("rental_id").orderBy("last_update")
    return read_merged(spark, target).select(
        "rental_id",
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(later).alias("valid_to"),
        "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
    )


RENTAL_HISTORY_SQL = """
select distinct on (rental_id, last_update)
    rental_id, last_update as valid_from,
    (select min(n.last_update) from rentals n
     where n.rental_id = r.rental_id and n.last_update > r.last_update) as valid_to,
    rental_date, inventory_id, customer_id, return_date, staff_id
from rentals r
"""

CURRENT_RENTALS_SQL = """
select rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
from rentals
qualify row_number() over (partition by rental_id order by last_update desc) = 1
"""
