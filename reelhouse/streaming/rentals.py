"""Rental streams: the current-state table by upsert and per-day counts.

``start_current_rentals`` upserts every micro-batch into the current-state
table (latest last_update per rental_id).  ``start_rentals_per_day`` does
the same and also keeps a per-day table of rentals started and returned.
Days are counted per range of rental ids, the parts that the current-state
table is kept in: a micro-batch recounts the ranges that it touched, so a newer
version moves its rental, a repeat adds nothing, and a micro-batch that is
replayed after a failure leaves the same counts.  The day table, one row per
day, is the sum over the ranges and is rewritten whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.operators.merge import PART_COLUMN, key_range, touched_rows
from reelhouse.plans.current_rentals import merge_rentals
from reelhouse.sources.layers import path_exists
from reelhouse.streaming.sources import read_parquet_stream, run

DAY_COLUMNS = ["day", "rental_count", "returned_count"]
COUNT_SCHEMA = "day date, rental_count bigint, returned_count bigint"


def start_current_rentals(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger_once: bool = True,
    part_width: int = 50_000_000,
):
    """Upsert the rental stream into ``target`` by rental_id."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_rentals(batch.sparkSession, target, batch, part_width)

    stream = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return run(writer, trigger_once)


def start_rentals_per_day(
    spark: SparkSession, source: str, schema: StructType, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger_once: bool = True,
    part_width: int = 50_000_000,
):
    """Keep ``<root>/day_counts`` (and ``<root>/current`` and
    ``<root>/range_counts`` that it is derived from) up to date from the rental
    stream."""
    current, by_range, counts = (f"{root.rstrip('/')}/{name}" for name in ("current", "range_counts", "day_counts"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge_rentals(session, current, batch, part_width)
        part = key_range("rental_id", part_width)
        if path_exists(session, by_range) and path_exists(session, f"{counts}/_SUCCESS"):
            changed = touched_rows(session, current, batch, part)
        else:  # the first micro-batch, or counts that were lost or left half-written
            changed = session.read.schema(batch.withColumn(PART_COLUMN, part).schema).parquet(current)
        (
            day_counts_of(changed, PART_COLUMN)
            .repartition(PART_COLUMN)  # a range has one row per day
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART_COLUMN)
            .parquet(by_range)
        )
        table = session.read.schema(COUNT_SCHEMA).parquet(by_range).groupBy("day").agg(
            F.sum("rental_count").alias("rental_count"), F.sum("returned_count").alias("returned_count")
        )
        table.repartition(1).write.mode("overwrite").parquet(counts)

    stream = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return run(writer, trigger_once)


def day_counts_of(current_rentals: DataFrame, *by: str) -> DataFrame:
    """The per-day table computed from a current-state rentals table, for each
    value of the columns ``by``."""
    return current_rentals.groupBy(*by, F.to_date("rental_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rental_count"),
        F.count("return_date").alias("returned_count"),
    )


def read_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/day_counts").select(*DAY_COLUMNS)


RENTALS_PER_DAY_STREAM_SQL = """
with cur as (
    select * from rentals
    qualify row_number() over (partition by rental_id order by last_update desc) = 1
)
select cast(rental_date as date) as day, count(*) as rental_count,
       count(return_date) as returned_count
from cur group by 1
"""
