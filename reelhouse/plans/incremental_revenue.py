"""Monthly revenue per category, kept up to date as tables arrive in pieces.

Payments, rentals, copies, category links and categories arrive in any order
and split.  Each delivery is merged into stored tables first.  Then the months
that it can have changed are found by following its keys to the payments, and
the totals of just these months are worked out again from the stored tables.
Nothing is added to or taken from a stored total, so repeating a delivery, or
running it again after it was cut off, gives the same totals.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.merge import PART_COLUMN, read_merged, upsert_latest
from reelhouse.sources.layers import path_exists

# How each table is merged: columns kept, key, what tells the latest row.
TABLES = {
    "payments": ("payment_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz", "payment_date"),
    "rentals": ("rental_id bigint, inventory_id bigint, last_update timestamp_ntz", "last_update"),
    "inventory": ("inventory_id bigint, film_id bigint, last_update timestamp_ntz", "last_update"),
    "film_categories": ("film_id bigint, category_id bigint", "category_id"),
    "categories": ("category_id bigint, name string, last_update timestamp_ntz", "last_update"),
}


def _month(day: str) -> Column:
    """Months are numbered, so that they can name the parts of a table."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("bigint")


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[table][0])


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    path = f"{root}/tables/{table}"
    return read_merged(spark, path) if path_exists(spark, path) else _empty(spark, table)


def _changed_months(spark: SparkSession, root: str, delivery: Mapping[str, DataFrame]) -> list[int]:
    """Months of the payments that the delivery's rows have a part in.  There
    are as many as months on record at most."""

    def reached(table: str, key: str, by: str, changed: DataFrame | None) -> DataFrame | None:
        """``key`` of the delivered rows of ``table`` and of its stored rows that
        refer to ``changed`` values of ``by``."""
        found = delivery[table].select(key) if table in delivery else None
        if changed is not None:
            stored = _stored(spark, root, table).join(changed, by, "left_semi").select(key)
            found = stored if found is None else found.union(stored)
        return None if found is None else found.distinct()

    categories = delivery["categories"].select("category_id").distinct() if "categories" in delivery else None
    films = reached("film_categories", "film_id", "category_id", categories)
    copies = reached("inventory", "inventory_id", "film_id", films)
    rentals = reached("rentals", "rental_id", "inventory_id", copies)
    months = []
    if "payments" in delivery:
        months.append(delivery["payments"].select(_month("payment_date").alias("month")))
    if rentals is not None and path_exists(spark, f"{root}/tables/payments"):
        payments = spark.read.parquet(f"{root}/tables/payments")
        months.append(payments.join(rentals, "rental_id", "left_semi").select(F.col(PART_COLUMN).alias("month")))
    return sorted({row.month for found in months for row in found.distinct().collect()})


def _totals(spark: SparkSession, root: str, months: list[int]) -> DataFrame:
    """Revenue and payments per month and category name of ``months``.

    Payments are summed per rental and then per copy before they meet the
    categories.  A copy's payments without a category have a NULL name."""
    paid = (
        spark.read.parquet(f"{root}/tables/payments")
        .where(F.col(PART_COLUMN).isin(months))
        .groupBy(PART_COLUMN, "rental_id")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    )
    per_copy = (
        paid.join(_stored(spark, root, "rentals").select("rental_id", "inventory_id"), "rental_id", "left")
        .groupBy(PART_COLUMN, "inventory_id")
        .agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    )
    names = (
        _stored(spark, root, "inventory")
        .join(_stored(spark, root, "film_categories"), "film_id")
        .join(_stored(spark, root, "categories"), "category_id")
        .select("inventory_id", "name")
    )
    first_day = F.make_date(F.floor(F.col(PART_COLUMN) / 12).cast("int"), (F.col(PART_COLUMN) % 12 + 1).cast("int"), F.lit(1))
    return (
        per_copy.join(names, "inventory_id", "left")
        .groupBy(PART_COLUMN, F.col("name").alias("category_name"))
        .agg(F.sum("amount").cast("decimal(18,2)").alias("revenue"), F.sum("n").alias("payment_count"))
        .withColumn("month", first_day)
    )


def apply_delivery(
    spark: SparkSession, root: str, delivery: Mapping[str, DataFrame], part_width: int = 50_000_000
) -> None:
    """Bring the totals under ``root`` up to date with a delivery: rows of any
    of the tables payments, rentals, inventory, film_categories, categories."""
    root = root.rstrip("/")
    for table, rows in delivery.items():
        schema, latest = TABLES[table]
        columns = _empty(spark, table).columns
        upsert_latest(
            spark, f"{root}/tables/{table}", rows.select(*columns), columns[0], [latest], part_width,
            keep_versions=table == "film_categories",  # a film's links all count
            part=_month("payment_date") if table == "payments" else None,
        )
    months = _changed_months(spark, root, delivery)
    if months:
        (
            _totals(spark, root, months)
            .repartition(PART_COLUMN)  # a month has one row per category
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART_COLUMN)
            .parquet(f"{root}/totals")
        )


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per month and category name with ``revenue`` and
    ``payment_count``.  A film in two categories counts in both; payments that
    reach no category are in their month's row without a name."""
    schema = "month date, category_name string, revenue decimal(18,2), payment_count bigint"
    path = f"{root.rstrip('/')}/totals"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select("month", "category_name", "revenue", "payment_count")


REVENUE_PER_CATEGORY_INCREMENTAL_SQL = """
with paid as (select distinct on (payment_id) * from payments),
current_rentals as (
    select * from rentals qualify row_number() over (partition by rental_id order by last_update desc) = 1
),
names as (
    select i.inventory_id, c.name
    from inventory i join (select distinct film_id, category_id from film_categories) using (film_id)
    join categories c using (category_id)
)
select date_trunc('month', p.payment_date)::date as month, n.name, sum(p.amount)::decimal(18,2), count(*)
from paid p left join current_rentals r on r.rental_id = p.rental_id left join names n on n.inventory_id = r.inventory_id
group by all
"""
