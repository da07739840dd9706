"""A star schema for reporting: rentals as facts, with films, renters and days
as dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import elapsed_hours
from reelhouse.plans.reports import CURRENT_RENTALS_CTE
from reelhouse.session import work_dir
from reelhouse.sources.layers import write_snapshot
from reelhouse.sources.tables import RentalTables, on_tables

# Fact columns and the dimension and key that each refers to.
REFERENCES = (
    ("film_id", "films", "film_id"),
    ("customer_id", "renters", "customer_id"),
    ("rental_day", "days", "day"),
    ("return_day", "days", "day"),
)


def rental_facts(t: RentalTables) -> DataFrame:
    """One row per rental: its days, copy, renter, hours and payments.
    Payments are summed per rental before they meet the rentals."""
    paid = (
        t.payments_once.where("rental_id is not null")
        .groupBy("rental_id")
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("amount"))
    )
    return (
        t.current_rentals.join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "left")
        .join(paid, "rental_id", "left")
        .select(
            "rental_id",
            F.to_date("rental_date").alias("rental_day"),
            F.to_date("return_date").alias("return_day"),
            "film_id",
            "store_id",
            "customer_id",
            elapsed_hours("rental_date", "return_date").alias("hours"),
            F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
            F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
        )
    )


def _keys(facts: DataFrame, dimension: str) -> DataFrame:
    """Every key of a dimension that the facts use, once."""
    used = [facts.select(F.col(column).alias(key)) for column, name, key in REFERENCES if name == dimension]
    together = used[0] if len(used) == 1 else used[0].union(used[1])
    return together.distinct().dropna()


def dimensions(t: RentalTables, facts: DataFrame) -> dict[str, DataFrame]:
    """The films, renters and days of ``facts``; an id unknown to the store's
    tables gets a row of NULL attributes."""
    categories = (
        t.category_links.join(t.categories.select("category_id", "name"), "category_id")
        .groupBy("film_id")
        .agg(F.array_sort(F.collect_set("name")).alias("categories"))
    )
    films = t.films.select("film_id", "title", "release_year", "rating", "rental_rate")
    places = t.addresses.join(t.cities.select("city_id", "city", "country"), "city_id", "left")
    renters = t.renters.select("customer_id", "first_name", "last_name", "store_id", "active", "address_id").join(
        places.select("address_id", "city", "country"), "address_id", "left"
    )
    return {
        "films": _keys(facts, "films").join(films, "film_id", "left").join(categories, "film_id", "left"),
        "renters": _keys(facts, "renters").join(renters.drop("address_id"), "customer_id", "left"),
        "days": _keys(facts, "days").select(
            "day",
            F.year("day").alias("year"),
            F.month("day").alias("month"),
            F.weekday("day").alias("weekday"),
        ),
    }


@on_tables
def rental_star_schema(t: RentalTables, out_root: str | None = None) -> DataFrame:
    """Write the fact table and its dimensions under ``out_root``, replacing
    earlier ones, and return the facts read back.

    Raises an error if a key of the facts does not have exactly one row in its
    dimension, as when an id stands twice in the store's films or renters.
    """
    root = (out_root or work_dir(t.spark, "star")).rstrip("/")
    write_snapshot(rental_facts(t), f"{root}/rentals")
    facts = t.spark.read.parquet(f"{root}/rentals")
    for name, rows in dimensions(t, facts).items():
        write_snapshot(rows, f"{root}/{name}")
    for column, name, key in REFERENCES:
        found = t.spark.read.parquet(f"{root}/{name}").groupBy(F.col(key).alias(column)).count()
        used = facts.select(column).distinct().dropna()
        wrong = used.join(found, column, "left").where("count is null or count != 1").limit(1).count()
        if wrong:
            raise ValueError(f"{column} of the rentals does not have exactly one row each in {name}")
    return facts


RENTAL_STAR_SCHEMA_SQL = f"""
with {CURRENT_RENTALS_CTE},
paid as (
    select rental_id, count(*) as n, sum(amount) as amount
    from (select distinct on (payment_id) payment_id, rental_id, amount from payments)
    group by rental_id
)
select cur.rental_id, cast(rental_date as date) as rental_day, cast(return_date as date) as return_day,
       i.film_id, i.store_id, cur.customer_id,
       (epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0 as hours,
       coalesce(paid.n, 0) as payment_count, cast(coalesce(paid.amount, 0) as decimal(18,2)) as amount
from cur
left join inventory i on i.inventory_id = cur.inventory_id
left join paid on paid.rental_id = cur.rental_id
"""
