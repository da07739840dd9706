"""Stream readers over folders of parquet files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.session import STATE_CONF


def read_parquet_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New parquet files of ``source`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run(writer, trigger_once: bool = True):
    """Start a stream writer.  With ``trigger_once`` it processes all files
    present now (in as many micro-batches as the file limit asks) and stops;
    otherwise it keeps running.  Returns the started query."""
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB.  A stream copies the
    session's settings when it starts, so they are put back at the end."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
