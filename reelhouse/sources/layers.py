"""Layer folders: one parquet folder per table and layer under a root.

``<root>/<layer>/<table>`` is the only contract between the steps of the
layered loads.  Whole-table snapshots are replaced on every write; dated
data is partitioned by ``load_date`` and written with dynamic partition
overwrite, so a rerun for one date replaces that date and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from reelhouse.session import work_dir

BRONZE = "bronze"
SILVER = "silver"


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the whole folder with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_dated(df: DataFrame, path: str, date_col: str = "load_date", dates: DataFrame | None = None) -> None:
    """Replace only the dates present in ``df``; other dates stay untouched.

    ``dates`` holds the dates that were loaded.  Those without rows in ``df`` are
    emptied if the folder has them: their files give way to one without rows.

    Rows are range-partitioned on the date and a hash of the row before the
    write.  The range bounds come from a sample, so a date holding a large
    share of all rows is split over several write tasks, while small dates
    share one task and get few files instead of one small file per task.
    The hash is of the row's values, so a retried task gets the same rows.
    The number of write tasks is given explicitly (the shuffle partition
    setting):
    adaptive execution would otherwise merge a small input into one task
    that writes every date's file in turn.  A folder that
    does not exist yet is written with a plain overwrite, which skips the
    per-date staging and renaming of dynamic overwrite.
    """
    mode = "dynamic" if path_exists(df.sparkSession, path) else "static"
    emptied = _emptied(df, path, date_col, dates) if dates is not None and mode == "dynamic" else []
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(tasks, date_col, _row_hash(df, date_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(date_col)
        .parquet(path)
    )
    for folder in emptied:
        df.drop(date_col).limit(0).write.mode("overwrite").parquet(folder)


def _emptied(df: DataFrame, path: str, date_col: str, dates: DataFrame) -> list[str]:
    """Folders of the ``dates`` that ``df`` has no rows of.  Only calendar days
    reach the Spark driver."""
    without_rows = dates.select(date_col).distinct().join(df.select(date_col).distinct(), date_col, "left_anti")
    folders = [f"{path.rstrip('/')}/{date_col}={row[0]}" for row in without_rows.collect()]
    return [folder for folder in folders if path_exists(df.sparkSession, folder)]


def _row_hash(df: DataFrame, date_col: str):
    """A deterministic hash of the row's plain-typed columns (maps and
    variants cannot be hashed; nested values are left out too)."""
    unhashable = (MapType, VariantType, ArrayType, StructType)
    cols = [
        f.name for f in df.schema.fields
        if f.name != date_col and not isinstance(f.dataType, unhashable)
    ]
    return F.xxhash64(*cols) if cols else F.lit(0)


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A layer's rows; with ``schema`` also of a layer that never had any."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """``path`` and its own Hadoop file system (local, HDFS or an object store
    alike)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it is missing."""
    hadoop_path, fs = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def rewrite(df: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Call ``write`` with the rows of ``df``, which may come from the very
    files that it replaces.

    The rows are first stored under a new folder of the session's shared work
    folder, and that copy is removed afterwards.  If the run is cut off while
    ``write`` replaces the files, the copy stays."""
    spark = df.sparkSession
    staged = work_dir(spark, "rewrite")
    df.write.parquet(staged)
    write(spark.read.schema(df.schema).parquet(staged))
    hadoop_path, fs = _file_system(spark, staged)
    fs.delete(hadoop_path, True)
