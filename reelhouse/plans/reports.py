"""The store's classic relational reports.

Each report follows PostgreSQL semantics: ``concat`` skips NULL, descending
order puts NULL first, ``count(col)`` skips NULL, a subquery count with no
match is 0.  Each has an SQL text beside it that states the same result over
tables registered under their names; the tests run it in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.predicates import starts_with_a_or_has_dash
from reelhouse.functions.text import spaced_label
from reelhouse.functions.time import micros_to_hours
from reelhouse.operators.joins import unmatched
from reelhouse.operators.ranking import top_n_with_ties, top_one
from reelhouse.plans.rollups import payments_per_film, rentals_per_film, returned_micros_per_film
from reelhouse.sources.tables import RentalTables, on_tables

# Current rentals as an SQL common table expression: the latest version of
# each rental_id.
CURRENT_RENTALS_CTE = """cur as (
    select * from rentals
    qualify row_number() over (partition by rental_id order by last_update desc) = 1
)"""


@on_tables
def films_per_category(t: RentalTables) -> DataFrame:
    """Films per category name, largest first.

    Films without a category link, and links to an unknown category, fall
    into one NULL group.  A repeated link counts once; names are kept as
    stored, so 'Drama' and ' Drama' are separate rows.
    """
    categories = t.categories.select("category_id", F.col("name").alias("category_name"))
    return (
        t.films.select("film_id")
        .join(t.category_links, "film_id", "left")
        .join(categories, "category_id", "left")
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("film_count"))
        .orderBy(F.col("film_count").desc_nulls_first(), F.col("category_name").asc_nulls_first())
    )


FILMS_PER_CATEGORY_SQL = """
select c.name as category_name, count(*) as film_count
from films f
left join (select distinct film_id, category_id from film_categories) fc on fc.film_id = f.film_id
left join categories c on c.category_id = fc.category_id
group by c.name
order by film_count desc, category_name nulls first
"""


@on_tables
def rentals_per_actor_name(t: RentalTables) -> DataFrame:
    """Rentals per actor full name ('FIRST LAST'), most rented first.

    Each current rental counts once for every distinct actor of its film.
    Actors sharing a full name are merged, as the report asks.  Rentals are
    counted per film before meeting the cast, so the fan-out to actors works
    on one row per film.
    """
    per_film = rentals_per_film(t).join(t.films.select("film_id"), "film_id")
    actors = t.actors.select(
        "actor_id", spaced_label("first_name", "last_name").alias("actor_name")
    )
    return (
        per_film.join(t.cast_links, "film_id")
        .join(actors, "actor_id")
        .groupBy("actor_name")
        .agg(F.sum("rental_count").alias("rental_count"))
        .orderBy(F.col("rental_count").desc_nulls_first(), "actor_name")
    )


RENTALS_PER_ACTOR_NAME_SQL = f"""
with {CURRENT_RENTALS_CTE}
select concat(coalesce(a.first_name, ''), ' ', coalesce(a.last_name, '')) as actor_name,
       count(*) as rental_count
from cur r
join inventory i on i.inventory_id = r.inventory_id
join films f on f.film_id = i.film_id
join (select distinct actor_id, film_id from film_actors) fa on fa.film_id = f.film_id
join actors a on a.actor_id = fa.actor_id
group by 1
order by rental_count desc, actor_name
"""


def _revenue_per_category_name(t: RentalTables) -> DataFrame:
    categories = t.categories.select("category_id", F.col("name").alias("category_name"))
    return (
        payments_per_film(t)
        .join(t.category_links, "film_id")
        .join(categories, "category_id")
        .groupBy("category_name")
        .agg(
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("payment_count").alias("payment_count"),
        )
    )


@on_tables
def top_revenue_category(t: RentalTables) -> DataFrame:
    """The category name whose films earned the most payments (one row).

    A film in two categories adds its payments to both; refunds subtract.
    Ties go to the smallest name.
    """
    return top_one(
        _revenue_per_category_name(t).select("category_name", "revenue"),
        "revenue",
        ["category_name"],
    )


TOP_REVENUE_CATEGORY_SQL = f"""
with {CURRENT_RENTALS_CTE},
pay as (select * from payments qualify row_number() over (partition by payment_id) = 1)
select c.name as category_name, cast(sum(p.amount) as decimal(18,2)) as revenue
from pay p
join cur r on r.rental_id = p.rental_id
join inventory i on i.inventory_id = r.inventory_id
join (select distinct film_id, category_id from film_categories) fc on fc.film_id = i.film_id
join categories c on c.category_id = fc.category_id
group by c.name
order by revenue desc, category_name
limit 1
"""


@on_tables
def revenue_per_category(t: RentalTables) -> DataFrame:
    """Payment revenue and (payment, category) pair count per category name."""
    return _revenue_per_category_name(t)


REVENUE_PER_CATEGORY_SQL = f"""
with {CURRENT_RENTALS_CTE},
pay as (select * from payments qualify row_number() over (partition by payment_id) = 1)
select c.name as category_name, cast(sum(p.amount) as decimal(18,2)) as revenue,
       count(*) as payment_count
from pay p
join cur r on r.rental_id = p.rental_id
join inventory i on i.inventory_id = r.inventory_id
join (select distinct film_id, category_id from film_categories) fc on fc.film_id = i.film_id
join categories c on c.category_id = fc.category_id
group by c.name
"""


@on_tables
def category_revenue_share(t: RentalTables) -> DataFrame:
    """Each category name's revenue and its share of all category revenue.

    The total is one scalar aggregate over the (small) per-name result; the
    share is NULL when the total is 0.
    """
    per_name = _revenue_per_category_name(t).select("category_name", "revenue")
    total = per_name.agg(F.sum("revenue")).scalar()
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return per_name.select("category_name", "revenue", share.alias("share"))


CATEGORY_REVENUE_SHARE_SQL = f"""
with {CURRENT_RENTALS_CTE},
pay as (select * from payments qualify row_number() over (partition by payment_id) = 1),
per_name as (
    select c.name as category_name, cast(sum(p.amount) as decimal(18,2)) as revenue
    from pay p
    join cur r on r.rental_id = p.rental_id
    join inventory i on i.inventory_id = r.inventory_id
    join (select distinct film_id, category_id from film_categories) fc on fc.film_id = i.film_id
    join categories c on c.category_id = fc.category_id
    group by c.name
)
select category_name, revenue,
       case when sum(revenue) over () <> 0
            then cast(revenue as double) / cast(sum(revenue) over () as double) end as share
from per_name
"""


@on_tables
def films_without_copies(t: RentalTables) -> DataFrame:
    """Films with no copy in any store's inventory."""
    return unmatched(t.films.select("film_id", "title"), t.inventory, "film_id")


FILMS_WITHOUT_COPIES_SQL = """
select f.film_id, f.title
from films f
where not exists (select 1 from inventory i where i.film_id = f.film_id)
"""


@on_tables
def children_top3_first_names(t: RentalTables, category: str = "Children", n: int = 3) -> DataFrame:
    """Top actor first names by appearances in films of one category, ties kept.

    The category name must match exactly (case and blanks matter).  Each
    distinct (actor, film) link counts once; name_count skips NULL first
    names, so the NULL group counts 0.  Ranking is SQL ``rank``: counts
    9,8,8,8,8 keep five rows.
    """
    films_in_category = (
        t.category_links.join(
            t.categories.where(F.col("name") == F.lit(category)).select("category_id"),
            "category_id",
            "left_semi",
        )
        .select("film_id")
    )
    pairs = t.cast_links.join(films_in_category, "film_id", "left_semi")
    counted = (
        pairs.join(t.actors.select("actor_id", "first_name"), "actor_id")
        .groupBy("first_name")
        .agg(F.count("first_name").alias("name_count"))
        .select("first_name", F.lit(category).alias("category_name"), "name_count")
    )
    return top_n_with_ties(counted, "name_count", n)


CHILDREN_TOP3_FIRST_NAMES_SQL = """
with pairs as (
    select distinct fa.actor_id, fa.film_id
    from film_actors fa
    where fa.film_id in (
        select fc.film_id from film_categories fc
        join categories c on c.category_id = fc.category_id
        where c.name = 'Children')
),
counted as (
    select a.first_name, 'Children' as category_name, count(a.first_name) as name_count
    from pairs p join actors a on a.actor_id = p.actor_id
    group by a.first_name
)
select * from counted
qualify rank() over (order by name_count desc nulls first) <= 3
"""


@on_tables
def renters_active_inactive_per_city(t: RentalTables) -> DataFrame:
    """Active and inactive renters per city, 0 where none.

    Both counts come from one pass of conditional counts (renters are first
    counted per address, then per city), then every city is kept by a left
    join.  Renters with a NULL flag or an unknown address are in neither.
    """
    per_address = t.renters.groupBy("address_id").agg(
        F.count_if(F.col("active") == 1).alias("a"),
        F.count_if(F.col("active") == 0).alias("i"),
    )
    per_city = (
        per_address.join(t.addresses.select("address_id", "city_id"), "address_id")
        .groupBy("city_id")
        .agg(F.sum("a").alias("a"), F.sum("i").alias("i"))
    )
    return (
        t.cities.select("city_id", "city")
        .join(per_city, "city_id", "left")
        .select(
            "city_id",
            "city",
            F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("active_count"),
            F.coalesce(F.col("i"), F.lit(0)).cast("bigint").alias("inactive_count"),
        )
    )


def _renters_in_a_or_dash_cities(t: RentalTables) -> DataFrame:
    """customer_id, city for renters whose city qualifies (a few cities)."""
    cities = t.cities.where(starts_with_a_or_has_dash("city")).select("city_id", "city")
    addresses = t.addresses.select("address_id", "city_id").join(cities, "city_id")
    return t.renters.select("customer_id", "address_id").join(addresses, "address_id").select(
        "customer_id", "city"
    )


def _hours_by_city_category(t: RentalTables) -> DataFrame:
    micros = returned_micros_per_film(t, renters=_renters_in_a_or_dash_cities(t)).join(
        t.films.select("film_id"), "film_id", "left_semi"
    )
    categories = t.categories.select("category_id", F.col("name").alias("category_name"))
    return (
        micros.join(t.category_links, "film_id")
        .join(categories, "category_id")
        .groupBy("city", "category_name")
        .agg(F.sum("micros").alias("micros"))
    )


@on_tables
def rented_hours_by_city_category(t: RentalTables) -> DataFrame:
    """Rented hours per (city name, category name) for renters in cities
    starting with A (after upper-casing) or containing '-'.

    Open rentals add nothing; the hours are NULL when every rental of the
    group is open.  Cities sharing a name merge.
    """
    return _hours_by_city_category(t).select(
        "city", "category_name", micros_to_hours("micros").alias("rented_hours")
    )


_KEPT_PAIRS_SQL = f"""
with {CURRENT_RENTALS_CTE},
pairs as (
    select ci.city, c.name as category_name,
           epoch_us(r.return_date) - epoch_us(r.rental_date) as us
    from cur r
    join renters cu on cu.customer_id = r.customer_id
    join addresses ad on ad.address_id = cu.address_id
    join cities ci on ci.city_id = ad.city_id
    join inventory i on i.inventory_id = r.inventory_id
    join films f on f.film_id = i.film_id
    join (select distinct film_id, category_id from film_categories) fc on fc.film_id = f.film_id
    join categories c on c.category_id = fc.category_id
    where upper(ci.city) like 'A%' or ci.city like '%-%'
)"""

RENTED_HOURS_BY_CITY_CATEGORY_SQL = f"""
{_KEPT_PAIRS_SQL}
select city, category_name, cast(sum(us) as double) / 3600000000.0 as rented_hours
from pairs
group by city, category_name
"""


@on_tables
def top_category_rented_hours(t: RentalTables) -> DataFrame:
    """The category with the most rented hours among renters of cities
    starting with A or containing '-' (one row; ties to the smallest name).

    The film-to-category join uses the film id on both sides.
    """
    per_category = (
        _hours_by_city_category(t)
        .groupBy("category_name")
        .agg(F.sum("micros").alias("micros"))
        .select(
            "category_name",
            F.coalesce(micros_to_hours("micros"), F.lit(0.0)).alias("rented_hours"),
        )
    )
    return top_one(per_category, "rented_hours", ["category_name"])


TOP_CATEGORY_RENTED_HOURS_SQL = f"""
{_KEPT_PAIRS_SQL}
select category_name, coalesce(cast(sum(us) as double) / 3600000000.0, 0) as rented_hours
from pairs
group by category_name
order by rented_hours desc nulls first, category_name
limit 1
"""
