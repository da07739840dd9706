"""Daily payment revenue kept up to date from the payment stream.

A streaming ``dropDuplicates`` on payment_id (its state lives in the state
store under the checkpoint, so a payment delivered twice, even across
restarts, counts once) feeds a streaming aggregate per calendar day.  The
complete per-day table - one row per day - is written out after every
micro-batch.  The de-duplication state holds every payment id seen, so the
stream keeps it in RocksDB on local disk, whatever the session's setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.streaming.sources import read_parquet_stream, run, state_on_disk


def start_revenue_per_day(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger_once: bool = True,
):
    stream = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    per_day = (
        stream.dropDuplicates(["payment_id"])
        .groupBy(F.to_date("payment_date").alias("day"))
        .agg(
            F.sum("amount").cast("decimal(18,2)").alias("revenue"),
            F.count(F.lit(1)).alias("payment_count"),
        )
    )

    def write_table(table: DataFrame, batch_id: int) -> None:
        # one file, but not one task for all of the state
        table.repartition(1).write.mode("overwrite").parquet(target)

    writer = (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(write_table)
        .option("checkpointLocation", checkpoint)
    )
    with state_on_disk(spark):
        return run(writer, trigger_once)


def read_revenue_per_day(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("day", "revenue", "payment_count")


REVENUE_PER_DAY_STREAM_SQL = """
with pay as (select * from payments qualify row_number() over (partition by payment_id) = 1)
select cast(payment_date as date) as day, cast(sum(amount) as decimal(18,2)) as revenue,
       count(*) as payment_count
from pay group by 1
"""
