"""Per-film rollups of rentals and payments that several reports start from.

Reports that fan rentals or payments out to actors or categories first count
them per copy and then per film, so the rows that meet the bridge tables are
one per film, not one per rental: the partial aggregates shrink the shuffle
and a renter or film that holds a large share of all rows never reaches one
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import elapsed_micros, sum_micros
from reelhouse.sources.tables import RentalTables


def rentals_per_film(t: RentalTables) -> DataFrame:
    """film_id, rental_count: current rentals per film of the copy.

    Rentals of copies missing from inventory drop out.  The film need not
    exist in ``films``; callers join films when they need that.
    """
    per_copy = t.current_rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("n").alias("rental_count"))
    )


def payments_per_film(t: RentalTables) -> DataFrame:
    """film_id, revenue, payment_count, rental_count for paid current rentals.

    Payments count once per payment_id; those with a NULL or unknown
    rental_id, or whose rental's copy is missing from inventory, drop out.
    ``rental_count`` is the number of distinct rentals paid.
    """
    per_rental = (
        t.payments_once.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    per_copy = (
        per_rental.join(t.current_rentals.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("payments").alias("payments"),
            F.count(F.lit(1)).alias("rentals"),
        )
    )
    return (
        per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("payments").alias("payment_count"),
            F.sum("rentals").alias("rental_count"),
        )
    )


def returned_micros_per_film(t: RentalTables, renters: DataFrame | None = None) -> DataFrame:
    """film_id[, extra renter columns], micros, rentals for current rentals.

    ``micros`` is the exact total of (return_date - rental_date) in
    microseconds over the group's rentals, NULL when every one is open.
    With ``renters`` (customer_id plus grouping columns) only those renters'
    rentals count, grouped by their columns too.  Rentals are summed per
    renter and copy before they meet the renters, so a renter with very many
    rentals brings one row per copy to the join.
    """
    rentals = t.current_rentals.select(
        "inventory_id", "customer_id", elapsed_micros("rental_date", "return_date").alias("m")
    )
    keys = ["inventory_id"] if renters is None else ["inventory_id", "customer_id"]
    per_copy = rentals.groupBy(*keys).agg(
        sum_micros("m").alias("micros"), F.count(F.lit(1)).alias("rentals")
    )
    extra: list[str] = []
    if renters is not None:
        extra = [c for c in renters.columns if c != "customer_id"]
        per_copy = per_copy.join(renters, "customer_id")
    return (
        per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", *extra)
        .agg(F.sum("micros").alias("micros"), F.sum("rentals").alias("rentals"))
    )
