"""Estimates: distinct renters per film and hour quantiles per category.

``percentile_approx`` merges quantile summaries built in every map task
instead of sorting each group's values in one task - the category with the
most rentals would otherwise be sorted whole by one task.  Distinct renters
are counted exactly by default, with a HyperLogLog++ sketch as an option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import elapsed_micros, micros_to_hours
from reelhouse.sources.tables import RentalTables, on_tables


@on_tables
def approx_distinct_renters_per_film(t: RentalTables, relative_sd: float | None = None) -> DataFrame:
    """Distinct renters per film.

    By default the count is exact: a two-phase distinct aggregate whose
    shuffle key is the (film, renter) pair, so even a film rented by a
    large share of all renters is spread over many tasks, and each map task
    drops repeated pairs before the shuffle.  With ``relative_sd`` a
    HyperLogLog++ sketch per film is merged instead, which shuffles one
    small sketch per film and task rather than the pairs; its error is
    about ``relative_sd``, and a small group can be off by one hash
    collision.
    """
    pairs = t.current_rentals.select("inventory_id", "customer_id").join(
        t.inventory.select("inventory_id", "film_id"), "inventory_id"
    )
    if relative_sd is None:
        return (
            pairs.select("film_id", "customer_id")
            .distinct()
            .groupBy("film_id")
            .agg(F.count(F.lit(1)).alias("renters"))
        )
    return pairs.groupBy("film_id").agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("bigint").alias("renters")
    )


APPROX_DISTINCT_RENTERS_EXACT_SQL = """
with cur as (
    select * from rentals
    qualify row_number() over (partition by rental_id order by last_update desc) = 1
)
select i.film_id, count(distinct r.customer_id) as renters
from cur r join inventory i on i.inventory_id = r.inventory_id
group by i.film_id
"""


@on_tables
def approx_rental_hours_quantiles(t: RentalTables, accuracy: int = 10_000) -> DataFrame:
    """Per category name: returned rentals, and estimated median and 90th
    percentile of their hours (rank error at most 1/``accuracy`` of the
    group size)."""
    categories = t.categories.select("category_id", F.col("name").alias("category_name"))
    hours = (
        t.current_rentals.where(F.col("return_date").isNotNull())
        .select("inventory_id", micros_to_hours(elapsed_micros("rental_date", "return_date")).alias("h"))
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(t.category_links, "film_id")
        .join(categories, "category_id")
    )
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    return hours.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("rentals"), q.alias("q")
    ).select(
        "category_name", "rentals",
        F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"),
    )


RENTAL_HOURS_BY_CATEGORY_SQL = """
with cur as (
    select * from rentals
    qualify row_number() over (partition by rental_id order by last_update desc) = 1
)
select c.name as category_name,
       (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0 as hours
from cur r join inventory i on i.inventory_id = r.inventory_id
join (select distinct film_id, category_id from film_categories) fc on fc.film_id = i.film_id
join categories c on c.category_id = fc.category_id
where r.return_date is not null
"""
