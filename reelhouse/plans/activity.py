"""Reports on rental activity: time out, days, copies, films, renters, staff.

All of them start from the current rentals (the latest version of each
rental_id).  Rentals are first counted or summed per copy - a small key set
that collapses a renter or film holding a large share of all rentals in the
map-side partial aggregate - and only then joined to inventory and films.
Elapsed time is kept in exact microseconds until one final division.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import (
    MICROS_PER_DAY,
    elapsed_hours,
    elapsed_micros,
    micros_to_hours,
    sum_micros,
    whole_days,
)
from reelhouse.operators.ranking import top_n_with_ties
from reelhouse.plans.reports import CURRENT_RENTALS_CTE
from reelhouse.plans.rollups import rentals_per_film
from reelhouse.sources.tables import RentalTables, on_tables


def _returned_per_copy(t: RentalTables) -> DataFrame:
    """inventory_id, micros, rentals over returned current rentals."""
    return (
        t.current_rentals.where(F.col("return_date").isNotNull())
        .groupBy("inventory_id")
        .agg(
            sum_micros(elapsed_micros("rental_date", "return_date")).alias("micros"),
            F.count(F.lit(1)).alias("rentals"),
        )
    )


def _returned_per_film(t: RentalTables) -> DataFrame:
    """film_id, micros, rentals over returned current rentals of known copies."""
    return (
        _returned_per_copy(t)
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("micros").alias("micros"), F.sum("rentals").alias("rentals"))
    )


@on_tables
def rental_hours(t: RentalTables) -> DataFrame:
    """Hours each current rental was out, NULL while open."""
    return t.current_rentals.select(
        "rental_id", elapsed_hours("rental_date", "return_date").alias("hours")
    )


RENTAL_HOURS_SQL = f"""
with {CURRENT_RENTALS_CTE}
select rental_id, (epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0 as hours
from cur
"""


@on_tables
def rentals_per_day(t: RentalTables) -> DataFrame:
    """Current rentals started per calendar day and store of the copy, with
    how many of them are still open."""
    per_copy_day = (
        t.current_rentals.groupBy("inventory_id", F.to_date("rental_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("return_date").isNull()).alias("open"),
        )
    )
    return (
        per_copy_day.join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("day", "store_id")
        .agg(
            F.sum("n").alias("rental_count"),
            F.sum("open").alias("open_count"),
        )
    )


RENTALS_PER_DAY_SQL = f"""
with {CURRENT_RENTALS_CTE}
select cast(r.rental_date as date) as day, i.store_id, count(*) as rental_count,
       count(*) filter (where r.return_date is null) as open_count
from cur r join inventory i on i.inventory_id = r.inventory_id
group by 1, 2
"""


@on_tables
def top_films_by_rentals(t: RentalTables, n: int = 10) -> DataFrame:
    """The ``n`` most rented films, all films tied at the n-th place kept."""
    counted = rentals_per_film(t).join(t.films.select("film_id", "title"), "film_id").select(
        "film_id", "title", "rental_count"
    )
    return top_n_with_ties(counted, "rental_count", n, rank_col="rank")


TOP_FILMS_BY_RENTALS_SQL = f"""
with {CURRENT_RENTALS_CTE},
c as (
    select f.film_id, f.title, count(*) as rental_count
    from cur r join inventory i on i.inventory_id = r.inventory_id
    join films f on f.film_id = i.film_id
    group by f.film_id, f.title
)
select film_id, title, rental_count, rank
from (select *, cast(rank() over (order by rental_count desc) as integer) as rank from c)
where rank <= 10
"""


@on_tables
def films_never_rented(t: RentalTables) -> DataFrame:
    """Films with copies none of which appears in any rentals row."""
    rented_copies = t.rentals.select("inventory_id").distinct()
    rented_films = t.inventory.join(rented_copies, "inventory_id", "left_semi").select("film_id")
    copies = t.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copy_count"))
    return (
        t.films.select("film_id", "title")
        .join(copies, "film_id")
        .join(rented_films.distinct(), "film_id", "left_anti")
    )


FILMS_NEVER_RENTED_SQL = """
select f.film_id, f.title, count(*) as copy_count
from films f join inventory i on i.film_id = f.film_id
group by f.film_id, f.title
having count(*) filter (where exists (
    select 1 from rentals r where r.inventory_id = i.inventory_id)) = 0
"""


@on_tables
def overdue_open_rentals(
    t: RentalTables, as_of: str = "2026-01-01 00:00:00", max_days: int = 30
) -> DataFrame:
    """Open rentals started at or before ``as_of`` and out for more than
    ``max_days`` days at that time, with renter and film details.

    Renter, copy and film are looked up with left joins: a missing one gives
    NULL details and the rental stays.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    out = elapsed_micros("rental_date", at)
    overdue = t.current_rentals.where(
        F.col("return_date").isNull()
        & (F.col("rental_date") <= at)
        & (out > F.lit(max_days * MICROS_PER_DAY))
    ).select(
        "rental_id", "customer_id", "inventory_id", "rental_date",
        whole_days("rental_date", at).alias("days_out"),
    )
    return (
        overdue.join(t.renters.select("customer_id", "email"), "customer_id", "left")
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id", "left")
        .join(t.films.select("film_id", "title"), "film_id", "left")
        .select("rental_id", "customer_id", "email", "film_id", "title", "rental_date", "days_out")
    )


OVERDUE_OPEN_RENTALS_SQL = f"""
with {CURRENT_RENTALS_CTE}
select r.rental_id, r.customer_id, c.email, i.film_id, f.title, r.rental_date,
       cast(floor((epoch_us(timestamp '2026-01-01 00:00:00') - epoch_us(r.rental_date))
                  / 86400000000.0) as bigint) as days_out
from cur r
left join renters c on c.customer_id = r.customer_id
left join inventory i on i.inventory_id = r.inventory_id
left join films f on f.film_id = i.film_id
where r.return_date is null and r.rental_date <= timestamp '2026-01-01 00:00:00'
  and epoch_us(timestamp '2026-01-01 00:00:00') - epoch_us(r.rental_date) > 30 * 86400000000
"""


@on_tables
def unpaid_rentals(t: RentalTables) -> DataFrame:
    """Returned current rentals that no payment refers to."""
    paid = t.payments.where(F.col("rental_id").isNotNull()).select("rental_id").distinct()
    return (
        t.current_rentals.where(F.col("return_date").isNotNull())
        .join(paid, "rental_id", "left_anti")
        .select("rental_id", "customer_id", "rental_date", "return_date")
    )


UNPAID_RENTALS_SQL = f"""
with {CURRENT_RENTALS_CTE}
select rental_id, customer_id, rental_date, return_date from cur r
where return_date is not null
  and not exists (select 1 from payments p where p.rental_id = r.rental_id)
"""


@on_tables
def late_arriving_rentals(t: RentalTables, min_days: int = 30) -> DataFrame:
    """Current rentals whose last update came more than ``min_days`` days
    after the return, with the whole days of delay."""
    return t.current_rentals.where(
        F.col("return_date").isNotNull()
        & (elapsed_micros("return_date", "last_update") > F.lit(min_days * MICROS_PER_DAY))
    ).select(
        "rental_id", "return_date", "last_update",
        whole_days("return_date", "last_update").alias("lag_days"),
    )


LATE_ARRIVING_RENTALS_SQL = f"""
with {CURRENT_RENTALS_CTE}
select rental_id, return_date, last_update,
       cast(floor((epoch_us(last_update) - epoch_us(return_date)) / 86400000000.0) as bigint)
         as lag_days
from cur
where return_date is not null
  and epoch_us(last_update) - epoch_us(return_date) > 30 * 86400000000
"""


@on_tables
def rental_hours_by_rating(t: RentalTables) -> DataFrame:
    """Count, total and average hours of returned current rentals per film
    rating (NULL rating is one group)."""
    return (
        _returned_per_film(t)
        .join(t.films.select("film_id", "rating"), "film_id")
        .groupBy("rating")
        .agg(F.sum("rentals").alias("rental_count"), F.sum("micros").alias("micros"))
        .select(
            "rating",
            F.col("rental_count").cast("bigint").alias("rental_count"),
            micros_to_hours("micros").alias("total_hours"),
            (micros_to_hours("micros") / F.col("rental_count")).alias("avg_hours"),
        )
    )


RENTAL_HOURS_BY_RATING_SQL = f"""
with {CURRENT_RENTALS_CTE}
select f.rating, count(*) as rental_count,
       cast(sum(epoch_us(r.return_date) - epoch_us(r.rental_date)) as double) / 3600000000.0
         as total_hours,
       cast(sum(epoch_us(r.return_date) - epoch_us(r.rental_date)) as double) / 3600000000.0
         / count(*) as avg_hours
from cur r join inventory i on i.inventory_id = r.inventory_id
join films f on f.film_id = i.film_id
where r.return_date is not null
group by f.rating
"""


@on_tables
def copy_utilization(t: RentalTables) -> DataFrame:
    """Per inventory copy: current rentals, hours out (returned ones) and
    whether one of them is open now.  Copies never rented show 0."""
    per_copy = t.current_rentals.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("n"),
        sum_micros(elapsed_micros("rental_date", "return_date")).alias("micros"),
        F.bool_or(F.col("return_date").isNull()).alias("open"),
    )
    return t.inventory.select("inventory_id", "film_id", "store_id").join(
        per_copy, "inventory_id", "left"
    ).select(
        "inventory_id", "film_id", "store_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rental_count"),
        F.coalesce(micros_to_hours("micros"), F.lit(0.0)).alias("hours_out"),
        F.coalesce(F.col("open"), F.lit(False)).alias("open_now"),
    )


COPY_UTILIZATION_SQL = f"""
with {CURRENT_RENTALS_CTE},
pc as (
    select inventory_id, count(*) as n,
           sum(epoch_us(return_date) - epoch_us(rental_date)) as us,
           bool_or(return_date is null) as open
    from cur group by inventory_id
)
select i.inventory_id, i.film_id, i.store_id, coalesce(n, 0) as rental_count,
       coalesce(cast(us as double) / 3600000000.0, 0) as hours_out,
       coalesce(open, false) as open_now
from inventory i left join pc using (inventory_id)
"""


@on_tables
def copies_per_film_store(t: RentalTables) -> DataFrame:
    """Copies per (film, store), how many are out on an open rental now and
    how many are on the shelf."""
    out = (
        t.current_rentals.where(F.col("return_date").isNull())
        .select("inventory_id")
        .distinct()
        .withColumn("out", F.lit(1))
    )
    return (
        t.inventory.select("inventory_id", "film_id", "store_id")
        .join(out, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count("out").alias("out_now"))
        .withColumn("on_shelf", F.col("copies") - F.col("out_now"))
    )


COPIES_PER_FILM_STORE_SQL = f"""
with {CURRENT_RENTALS_CTE},
o as (select distinct inventory_id from cur where return_date is null)
select i.film_id, i.store_id, count(*) as copies, count(o.inventory_id) as out_now,
       count(*) - count(o.inventory_id) as on_shelf
from inventory i left join o using (inventory_id)
group by i.film_id, i.store_id
"""


@on_tables
def renter_cohort_retention(t: RentalTables) -> DataFrame:
    """Per cohort month (month of a renter's first rental) and n months
    later, how many of the cohort's renters rented in that month.

    Rentals are reduced to distinct (renter, month) pairs first; a renter
    with a large share of all rentals becomes a handful of rows.
    """
    months = t.current_rentals.select(
        "customer_id", F.trunc("rental_date", "month").alias("month")
    ).distinct()
    cohort = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))

    def index(c: str) -> F.Column:
        return F.year(c) * 12 + F.month(c)

    activity = months.join(cohort, "customer_id").select(
        "cohort_month", (index("month") - index("cohort_month")).cast("int").alias("months_after")
    )
    counts = activity.groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("active_renters")
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "active_renters"
    )


RENTER_COHORT_RETENTION_SQL = f"""
with {CURRENT_RENTALS_CTE},
m as (select distinct customer_id, cast(date_trunc('month', rental_date) as date) as month from cur),
c as (select customer_id, min(month) as cohort_month from m group by customer_id),
a as (
    select c.cohort_month,
           cast((year(m.month) * 12 + month(m.month))
                - (year(c.cohort_month) * 12 + month(c.cohort_month)) as integer) as months_after,
           m.customer_id
    from m join c using (customer_id)
)
select cohort_month, months_after,
       (select count(*) from c c2 where c2.cohort_month = a.cohort_month) as cohort_size,
       count(*) as active_renters
from a group by cohort_month, months_after
"""


@on_tables
def top3_films_per_category(t: RentalTables, n: int = 3) -> DataFrame:
    """Per category name, the ``n`` most rented films with ties kept.

    The ranking window is partitioned by category name; Catalyst puts a
    partial rank limit in every map task, so only each task's top films per
    category are shuffled.
    """
    categories = t.categories.select("category_id", F.col("name").alias("category_name"))
    counted = (
        rentals_per_film(t)
        .join(t.films.select("film_id", "title"), "film_id")
        .join(t.category_links, "film_id")
        .join(categories, "category_id")
        .groupBy("category_name", "film_id", "title")
        .agg(F.sum("rental_count").alias("rental_count"))
    )
    return top_n_with_ties(counted, "rental_count", n, partition_by=["category_name"], rank_col="rank")


TOP3_FILMS_PER_CATEGORY_SQL = f"""
with {CURRENT_RENTALS_CTE},
c as (
    select cat.name as category_name, f.film_id, f.title, count(*) as rental_count
    from cur r join inventory i on i.inventory_id = r.inventory_id
    join films f on f.film_id = i.film_id
    join (select distinct film_id, category_id from film_categories) fc on fc.film_id = f.film_id
    join categories cat on cat.category_id = fc.category_id
    group by 1, 2, 3
)
select category_name, film_id, title, rental_count, rank from (
    select *, cast(rank() over (partition by category_name order by rental_count desc)
                   as integer) as rank
    from c) where rank <= 3
"""


@on_tables
def actor_rented_hours(t: RentalTables) -> DataFrame:
    """Returned current rentals and their hours per actor (known actors)."""
    return (
        _returned_per_film(t)
        .join(t.cast_links, "film_id")
        .join(t.actors.select("actor_id"), "actor_id", "left_semi")
        .groupBy("actor_id")
        .agg(F.sum("rentals").cast("bigint").alias("rentals"), F.sum("micros").alias("micros"))
        .select("actor_id", "rentals", micros_to_hours("micros").alias("hours"))
    )


ACTOR_RENTED_HOURS_SQL = f"""
with {CURRENT_RENTALS_CTE}
select fa.actor_id, count(*) as rentals,
       cast(sum(epoch_us(r.return_date) - epoch_us(r.rental_date)) as double) / 3600000000.0
         as hours
from cur r join inventory i on i.inventory_id = r.inventory_id
join (select distinct actor_id, film_id from film_actors) fa on fa.film_id = i.film_id
where r.return_date is not null and fa.actor_id in (select actor_id from actors)
group by fa.actor_id
"""


@on_tables
def staff_workload(t: RentalTables) -> DataFrame:
    """Per staff member: current rentals handled, payments taken and their
    total.  Each side is aggregated alone, then the two tiny results are
    joined fully."""
    rentals = t.current_rentals.groupBy("staff_id").agg(F.count(F.lit(1)).alias("rentals"))
    payments = t.payments_once.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )
    return rentals.join(payments, "staff_id", "full").select(
        "staff_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )


STAFF_WORKLOAD_SQL = f"""
with {CURRENT_RENTALS_CTE},
pay as (select * from payments qualify row_number() over (partition by payment_id) = 1),
r as (select staff_id, count(*) as n from cur group by staff_id),
p as (select staff_id, count(*) as n, sum(amount) as s from pay group by staff_id)
select coalesce(r.staff_id, p.staff_id) as staff_id, coalesce(r.n, 0) as rentals,
       coalesce(p.n, 0) as payments, cast(coalesce(p.s, 0) as decimal(18,2)) as amount
from r full join p on r.staff_id = p.staff_id
"""


@on_tables
def store_summary(t: RentalTables) -> DataFrame:
    """Per store: renters, active renters, copies, current rentals of its
    copies and payments by its renters.  Every measure is aggregated on its
    own key first; the store-level results are small."""
    renters = t.renters.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("renters"), F.count_if(F.col("active") == 1).alias("active_renters")
    )
    copies = t.inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    per_copy = t.current_rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    rentals = (
        per_copy.join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(F.sum("n").alias("rentals"))
    )
    per_renter = t.payments_once.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    revenue = (
        per_renter.join(t.renters.select("customer_id", "store_id"), "customer_id")
        .groupBy("store_id")
        .agg(F.sum("paid").alias("revenue"))
    )
    stores = renters.join(copies, "store_id", "full")
    return (
        stores.join(rentals, "store_id", "left")
        .join(revenue, "store_id", "left")
        .select(
            "store_id",
            *[
                F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                for c in ("renters", "active_renters", "copies", "rentals")
            ],
            F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        )
    )


STORE_SUMMARY_SQL = f"""
with {CURRENT_RENTALS_CTE},
pay as (select * from payments qualify row_number() over (partition by payment_id) = 1),
s as (select store_id from renters union select store_id from inventory)
select s.store_id,
  (select count(*) from renters c where c.store_id = s.store_id) as renters,
  (select count(*) from renters c where c.store_id = s.store_id and c.active = 1) as active_renters,
  (select count(*) from inventory i where i.store_id = s.store_id) as copies,
  (select count(*) from cur r join inventory i on i.inventory_id = r.inventory_id
    where i.store_id = s.store_id) as rentals,
  (select cast(coalesce(sum(p.amount), 0) as decimal(18,2)) from pay p
    join renters c on c.customer_id = p.customer_id where c.store_id = s.store_id) as revenue
from s
"""


def split_rental_quality(t: RentalTables) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) split of the current rentals.

    A rental is quarantined with the first rule it breaks: 'unknown_copy'
    (copy not in inventory), 'unknown_renter' (renter not in renters),
    'return_before_start'.  The lookups are left joins on the distinct keys
    of the dimension tables.
    """
    copies = t.inventory.select("inventory_id").distinct().withColumn("_copy", F.lit(True))
    renters = t.renters.select("customer_id").distinct().withColumn("_renter", F.lit(True))
    checked = (
        t.current_rentals.join(copies, "inventory_id", "left")
        .join(renters, "customer_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_copy").isNull(), F.lit("unknown_copy"))
            .when(F.col("_renter").isNull(), F.lit("unknown_renter"))
            .when(F.col("return_date") < F.col("rental_date"), F.lit("return_before_start")),
        )
        .drop("_copy", "_renter")
    )
    columns = t.rentals.columns
    clean = checked.where(F.col("reason").isNull()).select(*columns)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "rental_id", "customer_id", "inventory_id", "rental_date", "return_date", "reason"
    )
    return clean, quarantine


@on_tables
def rental_quality_quarantine(t: RentalTables, out_root: str) -> DataFrame:
    """Write the clean current rentals and the quarantine under ``out_root``
    (``clean_rentals`` and ``rental_quarantine``) and return the quarantine
    as read back.  Both are replaced on every run."""
    clean, quarantine = split_rental_quality(t)
    root = out_root.rstrip("/")
    clean.write.mode("overwrite").parquet(f"{root}/clean_rentals")
    quarantine.write.mode("overwrite").parquet(f"{root}/rental_quarantine")
    return t.spark.read.parquet(f"{root}/rental_quarantine")


RENTAL_QUALITY_QUARANTINE_SQL = f"""
with {CURRENT_RENTALS_CTE}
select * from (
    select rental_id, customer_id, inventory_id, rental_date, return_date,
        case when inventory_id not in (select inventory_id from inventory) then 'unknown_copy'
             when customer_id not in (select customer_id from renters) then 'unknown_renter'
             when return_date < rental_date then 'return_before_start' end as reason
    from cur) where reason is not null
"""


@on_tables
def category_monthly_rentals(t: RentalTables) -> DataFrame:
    """Per calendar month of rental start and category name: current
    rentals, how many are returned, and their returned hours.

    Rentals are summed per (copy, month), then per (film, month), before
    the fan-out to the film's distinct categories.
    """
    per_copy = t.current_rentals.groupBy(
        "inventory_id", F.trunc("rental_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("return_date").alias("returned"),
        sum_micros(elapsed_micros("rental_date", "return_date")).alias("micros"),
    )
    per_film = (
        per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", "month")
        .agg(F.sum("n").alias("n"), F.sum("returned").alias("returned"), F.sum("micros").alias("micros"))
    )
    categories = t.categories.select("category_id", F.col("name").alias("category_name"))
    return (
        per_film.join(t.category_links, "film_id")
        .join(categories, "category_id")
        .groupBy("month", "category_name")
        .agg(
            F.sum("n").cast("bigint").alias("rental_count"),
            F.sum("returned").cast("bigint").alias("returned_count"),
            F.sum("micros").alias("micros"),
        )
        .select(
            "month", "category_name", "rental_count", "returned_count",
            micros_to_hours("micros").alias("returned_hours"),
        )
    )


CATEGORY_MONTHLY_RENTALS_SQL = f"""
with {CURRENT_RENTALS_CTE}
select cast(date_trunc('month', r.rental_date) as date) as month, c.name as category_name,
       count(*) as rental_count, count(r.return_date) as returned_count,
       cast(sum(epoch_us(r.return_date) - epoch_us(r.rental_date)) as double) / 3600000000.0
         as returned_hours
from cur r join inventory i on i.inventory_id = r.inventory_id
join (select distinct film_id, category_id from film_categories) fc on fc.film_id = i.film_id
join categories c on c.category_id = fc.category_id
group by 1, 2
"""


def _copies_out(t: RentalTables, horizon: str | None, group: str) -> DataFrame:
    """Spans of days with the same number of copies ``out`` per ``group`` (a
    column of inventory), from ``first_day`` to ``last_day``.

    A copy is out on every calendar day from its rental's start day to its
    return day, both included; an open rental is out until ``horizon``
    (default: the day of the latest rental start in the data).  Rentals
    returned before they start are left out.

    Overlapping rentals of a copy are first made one span.  Each span then adds
    one copy on its first day and takes it away after its last, and a running
    sum over these changes gives the copies out, so long rentals cost no more
    than short ones.
    """
    rentals = t.current_rentals
    end_day = (
        F.lit(horizon).cast("date")
        if horizon is not None
        else rentals.agg(F.max(F.to_date("rental_date"))).scalar()
    )
    spans = rentals.select(
        "inventory_id",
        F.to_date("rental_date").alias("start"),
        F.coalesce(F.to_date("return_date"), end_day).alias("end"),
    ).where(F.col("end") >= F.col("start"))
    by_start = Window.partitionBy("inventory_id").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= F.col("before"), 0).otherwise(1)
    merged = (
        spans.withColumn("before", before)
        .withColumn("nth", F.sum(apart).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("inventory_id", "nth")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    changes = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change")),
    )
    by_day = Window.partitionBy(group).orderBy("day")
    return (
        merged.join(t.inventory.select("inventory_id", group), "inventory_id")
        .select(group, F.inline(changes))
        .groupBy(group, "day")
        .agg(F.sum("change").alias("change"))
        .select(
            group,
            F.col("day").alias("first_day"),
            F.date_sub(F.lead("day").over(by_day), 1).alias("last_day"),
            F.sum("change").over(by_day).alias("out"),
        )
        .where("out > 0")
    )


@on_tables
def film_availability_gaps(t: RentalTables, horizon: str | None = None) -> DataFrame:
    """Calendar days on which every copy of a film was out on a rental.

    A copy is out from its rental's start day to its return day, both
    included; an open rental until ``horizon`` (default: the day of the
    latest rental start).  Copies out per (film, day) are compared with the
    film's copies.
    """
    copies = t.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    none_left = _copies_out(t, horizon, "film_id").join(copies, "film_id").where(F.col("out") == F.col("copies"))
    return none_left.select("film_id", F.explode(F.sequence("first_day", "last_day")).alias("day"), "copies")


FILM_AVAILABILITY_GAPS_SQL = f"""
with {CURRENT_RENTALS_CTE},
h as (select max(cast(rental_date as date)) as d from cur),
spans as (
    select inventory_id, cast(rental_date as date) as s,
           coalesce(cast(return_date as date), (select d from h)) as e
    from cur
),
days as (
    select distinct inventory_id, cast(unnest(generate_series(s, e, interval 1 day)) as date) as day
    from spans where e >= s
),
copies as (select film_id, count(*) as copies from inventory group by film_id),
o as (
    select i.film_id, d.day, count(*) as n
    from days d join inventory i on i.inventory_id = d.inventory_id
    group by 1, 2
)
select o.film_id, o.day, c.copies from o join copies c using (film_id) where o.n = c.copies
"""


@on_tables
def store_daily_occupancy(t: RentalTables, horizon: str | None = None) -> DataFrame:
    """Per store and calendar day with a copy out: copies out, the store's
    copies, and the share out.  Days out are counted as in
    ``film_availability_gaps``."""
    copies = t.inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    days = F.explode(F.sequence("first_day", "last_day")).alias("day")
    return _copies_out(t, horizon, "store_id").join(copies, "store_id").select(
        "store_id", days, F.col("out").alias("copies_out"), "copies", (F.col("out") / F.col("copies")).alias("occupancy"),
    )


STORE_DAILY_OCCUPANCY_SQL = f"""
with {CURRENT_RENTALS_CTE},
h as (select max(cast(rental_date as date)) as d from cur),
spans as (
    select inventory_id, cast(rental_date as date) as s,
           coalesce(cast(return_date as date), (select d from h)) as e
    from cur
),
days as (
    select distinct inventory_id, cast(unnest(generate_series(s, e, interval 1 day)) as date) as day
    from spans where e >= s
),
copies as (select store_id, count(*) as copies from inventory group by store_id),
o as (
    select i.store_id, d.day, count(*) as n
    from days d join inventory i on i.inventory_id = d.inventory_id
    group by 1, 2
)
select o.store_id, o.day, o.n as copies_out, c.copies, o.n / c.copies as occupancy
from o join copies c using (store_id)
"""


@on_tables
def renter_rental_gaps(t: RentalTables) -> DataFrame:
    """Per renter with a rental: distinct days with a rental start and the
    longest stretch of days between two consecutive such days (NULL with
    one day only).

    Rentals are reduced to distinct (renter, day) pairs before the window,
    so a renter's window holds at most one row per calendar day however
    many rentals the renter has.
    """
    days = t.current_rentals.select("customer_id", F.to_date("rental_date").alias("day")).distinct()
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rental_days"),
        F.max("gap").cast("int").alias("longest_gap_days"),
    )


RENTER_RENTAL_GAPS_SQL = f"""
with {CURRENT_RENTALS_CTE},
d as (select distinct customer_id, cast(rental_date as date) as day from cur),
g as (select customer_id, day - lag(day) over (partition by customer_id order by day) as gap from d)
select customer_id, count(*) as rental_days, cast(max(gap) as integer) as longest_gap_days
from g group by customer_id
"""


@on_tables
def category_rating_mix(t: RentalTables) -> DataFrame:
    """Current rentals per category name and film rating, and each rating's
    share of the category's rentals.

    Rentals are counted per film before the fan-out to the film's distinct
    categories, so one row per film meets the bridge table.  The share is
    taken over the (category, rating) rows left after the aggregate, a set
    bounded by categories times ratings.  A NULL rating is a group of its
    own.
    """
    per_film = rentals_per_film(t).join(t.films.select("film_id", "rating"), "film_id")
    categories = t.categories.select("category_id", F.col("name").alias("category_name"))
    counts = (
        per_film.join(t.category_links, "film_id")
        .join(categories, "category_id")
        .groupBy("category_name", "rating")
        .agg(F.sum("rental_count").cast("bigint").alias("rental_count"))
    )
    in_category = Window.partitionBy("category_name")
    return counts.select(
        "category_name", "rating", "rental_count",
        (F.col("rental_count") / F.sum("rental_count").over(in_category)).alias("share"),
    )


CATEGORY_RATING_MIX_SQL = f"""
with {CURRENT_RENTALS_CTE},
n as (
    select c.name as category_name, f.rating, count(*) as rental_count
    from cur r join inventory i on i.inventory_id = r.inventory_id
    join films f on f.film_id = i.film_id
    join (select distinct film_id, category_id from film_categories) fc on fc.film_id = i.film_id
    join categories c on c.category_id = fc.category_id
    group by 1, 2
)
select category_name, rating, rental_count,
       rental_count / sum(rental_count) over (partition by category_name) as share
from n
"""


@on_tables
def cross_store_rentals(t: RentalTables) -> DataFrame:
    """Rentals per month of copies that another store than the renter's own
    holds.  Rentals are counted per renter, month and copy's store before the
    renters' stores are looked up."""
    per_renter = (
        t.current_rentals.join(t.inventory.select("inventory_id", F.col("store_id").alias("copy_store_id")), "inventory_id")
        .groupBy("customer_id", "copy_store_id", F.trunc("rental_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_renter.join(t.renters.select("customer_id", F.col("store_id").alias("renter_store_id")), "customer_id")
        .where(F.col("renter_store_id") != F.col("copy_store_id"))
        .groupBy("month", "renter_store_id", "copy_store_id")
        .agg(F.sum("n").alias("rental_count"))
    )


CROSS_STORE_RENTALS_SQL = f"""
with {CURRENT_RENTALS_CTE}
select cast(date_trunc('month', c.rental_date) as date) as month, r.store_id as renter_store_id,
       i.store_id as copy_store_id, count(*) as rental_count
from cur c join inventory i using (inventory_id) join renters r using (customer_id)
where i.store_id <> r.store_id
group by all
"""
