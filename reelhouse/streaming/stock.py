"""The out-of-stock feed as a stream of fetched responses.

Every micro-batch lands its fetches (a fetch older than the one already
landed for its warehouse and date is ignored) and reloads the load dates
it touched from the landing zone, which replaces those dates' items in
bronze, silver and warehouse.  Both steps are idempotent, so a replayed
micro-batch leaves the same content.  Only the distinct load dates of a
micro-batch reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.plans.stock_feed import land_drops, store_items
from reelhouse.streaming.sources import read_parquet_stream, run


def start_stock_items(
    spark: SparkSession, source: str, schema: StructType, root: str, warehouse, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger_once: bool = True,
):
    raw = f"{root.rstrip('/')}/raw"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        dates = [r.load_date.isoformat() for r in batch.select("load_date").distinct().collect()]
        if dates:
            land_drops(batch, raw)
            store_items(session, raw, root, warehouse, dates=dates)
        batch.unpersist()

    stream = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return run(writer, trigger_once)
