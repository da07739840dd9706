"""Reports on payments: per renter, month, store, film and country, and the
payments that do not fit (paid twice, or pointing nowhere).

Payments are taken once per payment_id.  Each report sums per renter or per
rental first, so the rows that meet the renter and address tables are one
per renter, not one per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.asof import join_as_of
from reelhouse.plans.reports import CURRENT_RENTALS_CTE
from reelhouse.plans.rollups import payments_per_film
from reelhouse.sources.tables import RentalTables, on_tables

PAYMENTS_ONCE_CTE = """pay as (
    select * from payments qualify row_number() over (partition by payment_id) = 1
)"""


def _money(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)")


@on_tables
def revenue_per_renter(t: RentalTables) -> DataFrame:
    """Payment count, total and first and last payment time per renter;
    renters without payments get 0 and NULL times."""
    per_renter = t.payments_once.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )
    return t.renters.select("customer_id").join(per_renter, "customer_id", "left").select(
        "customer_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("payment_count"),
        _money("total").alias("total_paid"),
        "first_payment",
        "last_payment",
    )


REVENUE_PER_RENTER_SQL = f"""
with {PAYMENTS_ONCE_CTE}
select c.customer_id, count(p.payment_id) as payment_count,
       cast(coalesce(sum(p.amount), 0) as decimal(18,2)) as total_paid,
       min(p.payment_date) as first_payment, max(p.payment_date) as last_payment
from renters c left join pay p on p.customer_id = c.customer_id
group by c.customer_id
"""


@on_tables
def monthly_revenue_by_store(t: RentalTables) -> DataFrame:
    """Revenue, refunds (sum of negative amounts) and payment count per
    calendar month and store of the paying renter."""
    per_renter_month = t.payments_once.groupBy(
        "customer_id", F.trunc("payment_date", "month").alias("month")
    ).agg(
        F.sum("amount").alias("revenue"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount")).otherwise(F.lit(0))).alias("refunds"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        per_renter_month.join(t.renters.select("customer_id", "store_id"), "customer_id")
        .groupBy("month", "store_id")
        .agg(
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("refunds").cast("decimal(18,2)").alias("refunds"),
            F.sum("n").alias("payment_count"),
        )
    )


MONTHLY_REVENUE_BY_STORE_SQL = f"""
with {PAYMENTS_ONCE_CTE}
select cast(date_trunc('month', p.payment_date) as date) as month, c.store_id,
       cast(sum(p.amount) as decimal(18,2)) as revenue,
       cast(coalesce(sum(p.amount) filter (where p.amount < 0), 0) as decimal(18,2)) as refunds,
       count(*) as payment_count
from pay p join renters c on c.customer_id = p.customer_id
group by 1, 2
"""


@on_tables
def rentals_paid_more_than_once(t: RentalTables) -> DataFrame:
    """Rentals with two or more distinct payments, their total and whether
    the total nets to zero."""
    return (
        t.payments_once.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("total"))
        .where(F.col("payment_count") >= 2)
        .select(
            "rental_id",
            "payment_count",
            F.col("total").cast("decimal(18,2)").alias("total_paid"),
            (F.col("total") == 0).alias("net_zero"),
        )
    )


RENTALS_PAID_MORE_THAN_ONCE_SQL = f"""
with {PAYMENTS_ONCE_CTE}
select rental_id, count(*) as payment_count, cast(sum(amount) as decimal(18,2)) as total_paid,
       sum(amount) = 0 as net_zero
from pay where rental_id is not null
group by rental_id having count(*) >= 2
"""


@on_tables
def orphan_payments(t: RentalTables) -> DataFrame:
    """Payments with no rental ('no_rental'), an unknown rental
    ('unknown_rental') or an unknown renter ('unknown_renter'), first
    reason first.  The lookups use the distinct keys of rentals and renters,
    so a rental id present in many versions is one row."""
    rentals = t.rentals.select("rental_id").distinct().withColumn("_rental", F.lit(True))
    renters = t.renters.select("customer_id").distinct().withColumn("_renter", F.lit(True))
    checked = (
        t.payments_once.join(rentals, "rental_id", "left")
        .join(renters, "customer_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("rental_id").isNull(), F.lit("no_rental"))
            .when(F.col("_rental").isNull(), F.lit("unknown_rental"))
            .when(F.col("_renter").isNull(), F.lit("unknown_renter")),
        )
    )
    return checked.where(F.col("reason").isNotNull()).select(
        "payment_id", "customer_id", "rental_id", "amount", "reason"
    )


ORPHAN_PAYMENTS_SQL = f"""
with {PAYMENTS_ONCE_CTE}
select * from (
    select payment_id, customer_id, rental_id, amount,
        case when rental_id is null then 'no_rental'
             when rental_id not in (select rental_id from rentals) then 'unknown_rental'
             when customer_id not in (select customer_id from renters) then 'unknown_renter'
        end as reason
    from pay) where reason is not null
"""


@on_tables
def revenue_per_film(t: RentalTables) -> DataFrame:
    """Revenue, payment count and paid rentals per film."""
    return payments_per_film(t).join(t.films.select("film_id", "title"), "film_id").select(
        "film_id", "title", "revenue", "payment_count", "rental_count"
    )


REVENUE_PER_FILM_SQL = f"""
with {CURRENT_RENTALS_CTE}, {PAYMENTS_ONCE_CTE}
select f.film_id, f.title, cast(sum(p.amount) as decimal(18,2)) as revenue,
       count(*) as payment_count, count(distinct r.rental_id) as rental_count
from pay p join cur r on r.rental_id = p.rental_id
join inventory i on i.inventory_id = r.inventory_id
join films f on f.film_id = i.film_id
group by f.film_id, f.title
"""


@on_tables
def revenue_by_country(t: RentalTables) -> DataFrame:
    """Revenue and paying renters per country of the renter's address."""
    per_renter = t.payments_once.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    located = (
        t.renters.select("customer_id", "address_id")
        .join(t.addresses.select("address_id", "city_id"), "address_id")
        .join(t.cities.select("city_id", "country"), "city_id")
    )
    return (
        per_renter.join(located, "customer_id")
        .groupBy("country")
        .agg(
            F.sum("paid").cast("decimal(18,2)").alias("revenue"),
            F.count(F.lit(1)).alias("paying_renters"),
        )
    )


REVENUE_BY_COUNTRY_SQL = f"""
with {PAYMENTS_ONCE_CTE}
select ci.country, cast(sum(p.amount) as decimal(18,2)) as revenue,
       count(distinct p.customer_id) as paying_renters
from pay p join renters c on c.customer_id = p.customer_id
join addresses a on a.address_id = c.address_id
join cities ci on ci.city_id = a.city_id
group by ci.country
"""


@on_tables
def actor_revenue(t: RentalTables) -> DataFrame:
    """Payment revenue of the films each actor appears in, per actor id
    (known actors only).  A payment counts once for every distinct actor of
    its film; payments are summed per film before meeting the cast."""
    return (
        payments_per_film(t)
        .join(t.cast_links, "film_id")
        .join(t.actors.select("actor_id"), "actor_id", "left_semi")
        .groupBy("actor_id")
        .agg(
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.sum("payment_count").cast("bigint").alias("payment_count"),
            F.count(F.lit(1)).alias("films"),
        )
    )


ACTOR_REVENUE_SQL = f"""
with {CURRENT_RENTALS_CTE}, {PAYMENTS_ONCE_CTE},
per_film as (
    select i.film_id, sum(p.amount) as revenue, count(*) as payments
    from pay p join cur r on r.rental_id = p.rental_id
    join inventory i on i.inventory_id = r.inventory_id
    group by i.film_id
)
select fa.actor_id, cast(sum(pf.revenue) as decimal(18,2)) as revenue,
       sum(pf.payments) as payment_count, count(*) as films
from per_film pf
join (select distinct actor_id, film_id from film_actors) fa on fa.film_id = pf.film_id
where fa.actor_id in (select actor_id from actors)
group by fa.actor_id
"""


@on_tables
def staff_store_revenue(t: RentalTables) -> DataFrame:
    """Payments taken per calendar month, staff member and store of the
    paying renter: count and revenue.

    Payments count once per payment_id and are summed per (renter, staff,
    month) before the join with renters, so a staff member or renter
    holding a large share of all payments is collapsed map-side.  Payments
    by renters missing from the renters table drop out; a NULL staff_id is
    a group of its own.
    """
    per_renter = t.payments_once.groupBy(
        "customer_id", "staff_id", F.trunc("payment_date", "month").alias("month")
    ).agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n"))
    return (
        per_renter.join(t.renters.select("customer_id", "store_id"), "customer_id")
        .groupBy("month", "staff_id", "store_id")
        .agg(
            F.sum("n").cast("bigint").alias("payment_count"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        )
    )


STAFF_STORE_REVENUE_SQL = f"""
with {PAYMENTS_ONCE_CTE}
select cast(date_trunc('month', p.payment_date) as date) as month, p.staff_id, c.store_id,
       count(*) as payment_count, cast(sum(p.amount) as decimal(18,2)) as revenue
from pay p join renters c on c.customer_id = p.customer_id
group by 1, 2, 3
"""


@on_tables
def renter_lifetime_value(t: RentalTables, accuracy: int = 10_000) -> DataFrame:
    """Per renter: rentals, amount paid, months with a rental, first and
    last rental, and the percentile (0-99) of the amount paid among the
    renters of the same store.

    Percentiles come from 99 cut points per store found by
    ``percentile_approx`` (quantile summaries merged across tasks, rank
    error at most 1/``accuracy`` of the store's renters); the cut table has
    99 values per store and is joined back, so a store holding a large share
    of all renters is never sorted in one task.  A renter's percentile is
    the number of cut points at or below its amount.
    """
    rentals = t.current_rentals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct(F.trunc("rental_date", "month")).alias("active_months"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    paid = t.payments_once.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    renters = (
        t.renters.select("customer_id", "store_id")
        .join(rentals, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id", "store_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            _money("paid").alias("total_paid"),
            F.coalesce("active_months", F.lit(0)).cast("bigint").alias("active_months"),
            "first_rental", "last_rental",
        )
    )
    levels = [i / 100 for i in range(1, 100)]
    cuts = renters.groupBy("store_id").agg(
        F.percentile_approx(F.col("total_paid").cast("double"), levels, accuracy).alias("cuts")
    )
    value = F.col("total_paid").cast("double")
    return renters.join(cuts, "store_id").select(
        "customer_id", "store_id", "rentals", "total_paid", "active_months",
        "first_rental", "last_rental",
        F.size(F.filter("cuts", lambda c: c <= value)).cast("int").alias("store_percentile"),
    )


@on_tables
def film_rate_vs_paid(t: RentalTables) -> DataFrame:
    """Per film, its rental rate times its paid rentals against what was paid.

    A rental counts once however often it was paid; what all its payments fall
    short of the rate is a discount, what they exceed it by an overcharge.
    """
    per_rental = t.payments_once.groupBy("rental_id").agg(F.sum("amount").alias("amount"))
    rate, amount = F.col("rental_rate"), F.col("amount")
    above = F.greatest(amount - rate, F.lit(0)).cast("decimal(18,2)")
    below = F.greatest(rate - amount, F.lit(0)).cast("decimal(18,2)")
    return (
        per_rental.join(t.current_rentals.select("rental_id", "inventory_id"), "rental_id")
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(t.films.select("film_id", "title", "rental_rate"), "film_id")
        .groupBy("film_id", "title", "rental_rate")
        .agg(
            F.count(F.lit(1)).alias("paid_rentals"),
            F.sum(rate).cast("decimal(18,2)").alias("expected"),
            F.sum(amount).cast("decimal(18,2)").alias("paid"),
            F.sum(below).cast("decimal(18,2)").alias("discounts"),
            F.sum(above).cast("decimal(18,2)").alias("overcharges"),
        )
    )


FILM_RATE_VS_PAID_SQL = f"""
with {CURRENT_RENTALS_CTE}, {PAYMENTS_ONCE_CTE},
paid as (
    select f.film_id, f.title, f.rental_rate, c.rental_id, sum(p.amount) as amount
    from pay p join cur c using (rental_id) join inventory i using (inventory_id) join films f using (film_id)
    group by all
)
select film_id, title, rental_rate, count(*) as paid_rentals,
       cast(rental_rate * count(*) as decimal(18,2)) as expected, cast(sum(amount) as decimal(18,2)) as paid,
       cast(coalesce(sum(rental_rate - amount) filter (amount < rental_rate), 0) as decimal(18,2)) as discounts,
       cast(coalesce(sum(amount - rental_rate) filter (amount > rental_rate), 0) as decimal(18,2)) as overcharges
from paid group by film_id, title, rental_rate
"""


@on_tables
def payments_against_rental_state(t: RentalTables) -> DataFrame:
    """Every payment with what was on record about its rental at that moment.

    ``state`` is 'open' or 'returned', or tells why there is none: 'no_rental'
    (the payment names none), 'unknown_rental', or 'not_yet_recorded' if the
    rental's first state came later.  States recorded after a payment never
    change its row.
    """
    met = join_as_of(
        t.payments_once.select("payment_id", "rental_id", "payment_date", "customer_id"),
        t.rentals.select("rental_id", "last_update", "inventory_id", "return_date", "customer_id"),
        "rental_id", "payment_date", "last_update",
    )
    state = (
        F.when(F.col("rental_id").isNull(), "no_rental")
        .when(~F.col("key_known"), "unknown_rental")
        .when(F.col("state").isNull(), "not_yet_recorded")
        .when(F.col("state.return_date").isNull(), "open")
        .otherwise("returned")
    )
    return met.select(
        "payment_id", "rental_id", "payment_date", state.alias("state"),
        F.col("state.last_update").alias("state_since"), "state.inventory_id", "state.return_date",
        (F.col("state.customer_id") == F.col("customer_id")).alias("same_renter"),
    )


PAYMENTS_AGAINST_RENTAL_STATE_SQL = """
with paid as (select distinct on (payment_id) * from payments),
states as (select distinct on (rental_id, last_update) * from rentals)
select p.payment_id, p.rental_id, p.payment_date,
       case when p.rental_id is null then 'no_rental'
            when p.rental_id not in (select rental_id from rentals) then 'unknown_rental'
            when s.rental_id is null then 'not_yet_recorded'
            when s.return_date is null then 'open' else 'returned' end,
       s.last_update, s.inventory_id, s.return_date, s.customer_id = p.customer_id
from paid p
left join states s on s.rental_id = p.rental_id
    and s.last_update = (select max(last_update) from rentals r where r.rental_id = p.rental_id and r.last_update <= p.payment_date)
"""
