"""Layer tables whose columns change from delivery to delivery.

Each delivery is kept in a folder of its own, in the types it came with.  The
table's schema is stored beside them and only ever grows: new columns are
added, numbers get wider, nothing is dropped.  A read gives that schema to the
Parquet reader, which fills missing columns with NULL and widens numbers while
it scans, so earlier files are never rewritten.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from reelhouse.sources.layers import path_exists

DELIVERY = "stored_delivery"
CHANGES = "column string, change string, old_type string, new_type string"

# Types from narrow to wide; a value of one fits in those after it.
FAMILIES = ([ByteType(), ShortType(), IntegerType(), LongType()], [FloatType(), DoubleType()])


def _common(a: DataType, b: DataType) -> DataType | None:
    """The narrowest type that holds the values of both; None if there is none
    of the same kind."""
    if a == b:
        return a
    for family in FAMILIES:
        if a in family and b in family:
            return max(a, b, key=family.index)
    if isinstance(a, DecimalType) and isinstance(b, DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale)
        return DecimalType(digits + scale, scale) if digits + scale <= 38 else None
    return None


def _merged(table: StructType, delivery: StructType) -> tuple[StructType, list[tuple]]:
    """The table's schema after the delivery, and what the delivery changes."""
    fields = {f.name: f.dataType for f in table.fields}
    new = {f.name: f.dataType for f in delivery.fields}
    changes: list[tuple] = []
    for name, type_ in new.items():
        old = fields.get(name)
        common = type_ if old is None else _common(old, type_)
        if common is None:
            raise ValueError(f"column {name} is {type_.simpleString()}, but the table has {old.simpleString()}")
        if common != old:
            known = old and old.simpleString()
            changes.append((name, "widened" if old else "added", known, common.simpleString()))
        fields[name] = common
    changes += [(name, "dropped", type_.simpleString(), None) for name, type_ in fields.items() if name not in new]
    return StructType([StructField(name, type_) for name, type_ in fields.items()]), changes


def _stored_schema(spark: SparkSession, path: str) -> StructType | None:
    if not path_exists(spark, f"{path}/_schema"):
        return None
    return StructType.fromJson(json.loads(spark.read.text(f"{path}/_schema", wholetext=True).first()[0]))


def store_delivery(df: DataFrame, path: str, delivery: str) -> DataFrame:
    """Add ``df`` to the table at ``path`` as the delivery of that name, or put
    it in the place of the earlier delivery of that name.

    Returns what it changes against the table so far, one row per column that
    is 'added', 'dropped' (missing here, kept in the table) or 'widened'; the
    first delivery changes nothing.  A type narrower than the table's is no
    change.  A column of another kind than the table's (text for a number, or
    another nested type) raises ``ValueError`` before anything is written.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    table = _stored_schema(spark, path)
    schema, changes = _merged(table or df.schema, df.schema)
    # The schema first: a run cut off after it leaves a table that reads well.
    if schema != table:
        spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/_schema")
    df.write.mode("overwrite").parquet(f"{path}/{DELIVERY}={delivery}")
    return spark.createDataFrame(changes, CHANGES)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """All rows of all deliveries in the table's widest types; a column that a
    row's delivery lacked is NULL."""
    schema = _stored_schema(spark, path.rstrip("/"))
    return spark.read.schema(schema).parquet(path).select(*schema.names)
