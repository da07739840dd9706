"""The daily out-of-stock feed: raw responses -> landing zone -> items in
bronze, silver and warehouse, with a gate for no-data days and a quarantine
for responses that are neither data nor the no-data message.

Per warehouse and load date only the *counted* fetch matters: the one
received last (on a tie, the larger drop_id).  The landing zone keeps that
fetch's body byte for byte, one file per warehouse and date; items are read
from the landing zone, so the load can be rerun for any date without asking
the service again.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from reelhouse.functions.stock_json import (
    NO_DATA_MESSAGE,
    date_field,
    elements,
    integer_field,
    is_object,
    json_kind,
    parsed,
    with_repeated_fields,
)
from reelhouse.operators.dedupe import distinct_rows, latest_per_key
from reelhouse.sources.layers import BRONZE, SILVER, layer_path, path_exists, read_layer, write_dated

FETCH_KEY = ["warehouse_id", "load_date"]
FETCH_COLUMNS = ["warehouse_id", "load_date", "drop_id", "received_at", "http_status", "body"]
ITEM_COLUMNS = ["load_date", "warehouse_id", "product_id", "item_date"]
ITEM_SCHEMA = StructType(
    [
        StructField("load_date", DateType()),
        StructField("warehouse_id", LongType()),
        StructField("product_id", LongType()),
        StructField("item_date", DateType()),
    ]
)


def counted_fetches(drops: DataFrame) -> DataFrame:
    """The fetch that counts per (warehouse_id, load_date)."""
    return latest_per_key(with_repeated_fields(drops).select(*FETCH_COLUMNS), FETCH_KEY, ["received_at", "drop_id"])


def has_no_data_message(body: Column | str) -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return b.contains(NO_DATA_MESSAGE)


def reject_reason(status: Column, body: Column) -> Column:
    """'http_error' for a status other than 200; 'malformed' for a body that
    is not complete JSON, or JSON that is neither an array nor an object
    holding the no-data message; NULL for an acceptable response."""
    # Every mention of the kind parses the body again, so only one is reached.
    kind = json_kind(parsed(body))
    accepted = F.when(has_no_data_message(body), kind.isin("array", "object")).otherwise(kind == "array")
    return F.when(status != 200, F.lit("http_error")).when(~F.coalesce(accepted, F.lit(False)), F.lit("malformed"))


def _valid_item(e: Column) -> Column:
    return (
        is_object(e)
        & integer_field(e, "product_id", digit_strings=True).isNotNull()
        & date_field(e, "date").isNotNull()
    )


# ---------------------------------------------------------------- landing


def land_drops(drops: DataFrame, raw_root: str) -> None:
    """Land the counted fetch of each (warehouse, date) under the raw zone.

    ``<raw>/bodies/load_date=D/warehouse_id=W/`` holds one text file with the
    body byte for byte, followed by the one line end Spark's text writer
    adds to every row (``read_landed`` removes it), and ``<raw>/fetches`` the
    id, time and status of each date's fetches.  Only the (date, warehouse)
    folders of the given fetches are replaced, and a fetch older than the one
    already landed for its pair is ignored, so landing deliveries in any order
    leaves the latest fetch in place.
    """
    spark = drops.sparkSession
    log_columns = ["warehouse_id", "drop_id", "received_at", "http_status", "load_date"]
    log_path = f"{raw_root.rstrip('/')}/fetches"
    counted = counted_fetches(drops)
    log = counted.select(*log_columns)
    mode = "dynamic" if path_exists(spark, log_path) else "static"
    if mode == "dynamic":
        # Only the log of the delivered dates is read.
        dates = [row.load_date for row in drops.select("load_date").distinct().collect()]
        landed = spark.read.option("basePath", log_path).parquet(*_date_folders(spark, log_path, dates))
        landed = landed.where(F.col("load_date").isin(dates)).select(*log_columns)
        # The log is fixed before it is replaced; the bodies are only checked against it.
        log = latest_per_key(landed.unionByName(log), FETCH_KEY, ["received_at", "drop_id"]).checkpoint()
        counted = counted.join(log.select(*FETCH_KEY, "drop_id"), [*FETCH_KEY, "drop_id"], "left_semi")
    # An explicit task count keeps adaptive execution from merging the
    # small input into one task that writes every folder in turn.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = counted.repartition(tasks, *FETCH_KEY).persist(StorageLevel.MEMORY_AND_DISK)
    (
        counted.select("body", *FETCH_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("load_date", "warehouse_id")
        .text(f"{raw_root.rstrip('/')}/bodies")
    )
    log = log if mode == "dynamic" else counted.select(*log_columns)
    (
        log.repartition(tasks, "load_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("load_date")
        .parquet(log_path)
    )
    counted.unpersist()


def _date_folders(spark: SparkSession, path: str, dates: Sequence | None) -> list[str]:
    """The folders of ``dates`` under ``path``; ``path`` itself if there are none."""
    found = [f"{path}/load_date={d}" for d in dates or ()]
    return [folder for folder in found if path_exists(spark, folder)] or [path]


def read_landed(
    spark: SparkSession, raw_root: str, dates: Sequence[str] | None = None
) -> DataFrame:
    """The landed fetches, one row per (warehouse, date), body unchanged.

    With ``dates`` (yyyy-mm-dd) only those load-date folders are listed and
    read; dates that never landed give no rows.
    """
    root = raw_root.rstrip("/")
    # One row per file, the file's whole text (``wholetext`` must be given
    # to ``text`` itself, which otherwise sets it to false).
    bodies = spark.read.option("basePath", f"{root}/bodies").text(
        _date_folders(spark, f"{root}/bodies", dates), wholetext=True
    )
    log = spark.read.option("basePath", f"{root}/fetches").parquet(
        *_date_folders(spark, f"{root}/fetches", dates)
    )
    if dates is not None:
        wanted = [F.lit(d).cast("date") for d in dates]
        bodies = bodies.where(F.col("load_date").isin(*wanted))
        log = log.where(F.col("load_date").isin(*wanted))
    bodies = bodies.select(
        F.col("warehouse_id").cast("bigint").alias("warehouse_id"),
        F.col("load_date").cast("date").alias("load_date"),
        # the file is the body plus the writer's line end
        F.expr("substr(value, 1, length(value) - 1)").alias("body"),
    )
    log = log.select(
        F.col("warehouse_id").cast("bigint").alias("warehouse_id"),
        F.col("load_date").cast("date").alias("load_date"),
        "drop_id", "received_at", "http_status",
    )
    return bodies.join(log, FETCH_KEY).select(*FETCH_COLUMNS)


# ------------------------------------------------------------ parsing


def body_items(drops: DataFrame) -> DataFrame:
    """Every array body's elements, one row each with its position.

    product_id is an integer for a JSON integer or a digit string, item_date
    a valid yyyy-mm-dd string, qty_left a JSON integer; anything else NULL.
    A non-object element gives a row of NULLs.  Bodies that are not a
    complete JSON array give no rows.
    """
    exploded = with_repeated_fields(drops).select(
        "drop_id", F.posexplode(elements(parsed("body"))).alias("position", "e")
    )
    obj = is_object(F.col("e"))
    return exploded.select(
        "drop_id",
        F.col("position").cast("int").alias("position"),
        F.when(obj, integer_field(F.col("e"), "product_id", digit_strings=True)).alias("product_id"),
        F.when(obj, date_field(F.col("e"), "date")).alias("item_date"),
        F.when(obj, integer_field(F.col("e"), "qty_left", digit_strings=False)).alias("qty_left"),
    )


def response_elements(fetches: DataFrame) -> DataFrame:
    """The elements of status-200 array bodies, one row each, parsed once.

    A valid element has its ``product_id`` and ``item_date``; of any other at least
    one is NULL, and ``element`` is its JSON text.
    """
    answered = with_repeated_fields(fetches).where(F.coalesce(F.col("http_status") == 200, F.lit(True)))
    exploded = answered.select("drop_id", *FETCH_KEY, F.posexplode(elements(parsed("body"))).alias("position", "e"))
    product_id = integer_field(F.col("e"), "product_id", digit_strings=True)
    item_date = date_field(F.col("e"), "date")
    return exploded.select(
        "drop_id", *FETCH_KEY, "position", product_id.alias("product_id"), item_date.alias("item_date"),
        F.when(product_id.isNull() | item_date.isNull(), F.to_json(F.col("e"))).alias("element"),
    )


def split_items(fetches: DataFrame, found: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(items, element_rejects, response_rejects) of counted fetches.

    items are the valid elements of status-200 array bodies, repeats kept;
    element_rejects the other elements of those bodies (as JSON text);
    response_rejects the fetches with a reject reason, raw body kept.
    ``found`` are the fetches' ``response_elements`` if the caller keeps them.
    """
    found = response_elements(fetches) if found is None else found
    checked = with_repeated_fields(fetches).withColumn("reason", reject_reason(F.col("http_status"), F.col("body")))
    valid = F.col("product_id").isNotNull() & F.col("item_date").isNotNull()
    return (
        found.where(valid).select(*ITEM_COLUMNS),
        found.where(~valid).select("drop_id", *FETCH_KEY, "position", "element"),
        checked.where(F.col("reason").isNotNull()),
    )


def stock_drop_rejects(drops: DataFrame) -> DataFrame:
    """Counted fetches rejected as 'http_error' or 'malformed'."""
    _, _, rejects = split_items(counted_fetches(drops))
    return rejects.select("drop_id", "warehouse_id", "load_date", "http_status", "reason")


def stock_no_data_days(drops: DataFrame) -> DataFrame:
    """Counted fetches whose body holds the no-data message, any status."""
    return counted_fetches(drops).where(has_no_data_message("body")).select(
        "warehouse_id", "load_date", "drop_id"
    )


# --------------------------------------------------------- daily load


def load_stock_items(
    spark: SparkSession,
    raw_root: str,
    root: str,
    warehouse,
    dates: Sequence[str] | None = None,
    table: str = "stock_items",
) -> DataFrame:
    """Load items of the landed fetches into bronze, silver and warehouse.

    * bronze ``<root>/bronze/<table>``: parsed items, repeats kept;
    * silver ``<root>/silver/<table>``: distinct items within each load date;
    * warehouse table ``<table>`` with a load_date column;
    * ``<root>/rejects/stock_responses`` and ``<root>/rejects/stock_elements``.

    Every output is partitioned by load_date and written with dynamic
    partition overwrite: loading a date again replaces that date only.  A date
    without items (no-data message, '[]', rejects) is not written, and emptied
    if an earlier load had items; rejects that a later fetch mended go too.
    With ``dates`` only those dates' landed files are read.  Returns the
    silver items of all dates.
    """
    store_items(spark, raw_root, root, warehouse, dates, table)
    return read_layer(spark, layer_path(root, SILVER, table), ITEM_SCHEMA).select(*ITEM_COLUMNS)


def store_items(
    spark: SparkSession,
    raw_root: str,
    root: str,
    warehouse,
    dates: Sequence[str] | None = None,
    table: str = "stock_items",
) -> None:
    """The writes of ``load_stock_items``, without listing all dates afterwards."""
    # The landed files are read once and the bodies parsed once; every
    # output below is written from these kept frames.
    landed = read_landed(spark, raw_root, dates).persist(StorageLevel.MEMORY_AND_DISK)
    found = response_elements(landed).persist(StorageLevel.MEMORY_AND_DISK)
    items, element_rejects, response_rejects = split_items(landed, found)
    response_rejects = response_rejects.persist(StorageLevel.MEMORY_AND_DISK)
    # Silver: the bronze rows of the loaded dates (exactly ``items``), each
    # distinct row once within its date.
    silver = distinct_rows(items.select(*ITEM_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    loaded = landed.select("load_date").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    # Made before the writes, which would each start to make them.
    loaded.count()
    silver.count()
    rejects = f"{root.rstrip('/')}/rejects"
    # Most of the time goes into one folder per date, not into rows, so the
    # outputs are written side by side.
    with ThreadPoolExecutor(max_workers=5) as pool:
        writes = [
            pool.submit(write_dated, items, layer_path(root, BRONZE, table), dates=loaded),
            pool.submit(write_dated, response_rejects, f"{rejects}/stock_responses", dates=loaded),
            pool.submit(write_dated, element_rejects, f"{rejects}/stock_elements", dates=loaded),
            pool.submit(write_dated, silver, layer_path(root, SILVER, table), dates=loaded),
            pool.submit(warehouse.replace_dates, silver, table, dates=loaded),
        ]
    for kept in (loaded, silver, response_rejects, found, landed):
        kept.unpersist()
    for write in writes:
        write.result()


def stock_items_for_date(spark: SparkSession, root: str, load_date: str, table: str = "stock_items") -> DataFrame:
    """The silver items of one load date (only that date's folder is read)."""
    return (
        read_layer(spark, layer_path(root, SILVER, table), ITEM_SCHEMA)
        .where(F.col("load_date") == F.lit(load_date).cast("date"))
        .select(*ITEM_COLUMNS)
    )


# ------------------------------------------------------------ reports


def stock_outs_per_product(items: DataFrame) -> DataFrame:
    """Per product: distinct days and warehouses listing it, first and last
    date.  Items are first reduced to distinct (product, warehouse, date)."""
    days = items.select("product_id", "warehouse_id", "load_date").distinct()
    return days.groupBy("product_id").agg(
        F.count_distinct("load_date").alias("stockout_days"),
        F.count_distinct("warehouse_id").alias("warehouses"),
        F.min("load_date").alias("first_date"),
        F.max("load_date").alias("last_date"),
    )


def stock_out_streaks(items: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days a product was listed at a warehouse.

    Gaps and islands: within each (warehouse, product) the date minus the
    row number is constant along a run.  A (warehouse, product) group holds
    at most one row per day.
    """
    days = items.select("warehouse_id", "product_id", "load_date").distinct()
    w = Window.partitionBy("warehouse_id", "product_id").orderBy("load_date")
    runs = days.withColumn("_run", F.date_sub("load_date", F.row_number().over(w)))
    return (
        runs.groupBy("warehouse_id", "product_id", "_run")
        .agg(F.min("load_date").alias("start_date"), F.max("load_date").alias("end_date"))
        .select(
            "warehouse_id", "product_id", "start_date", "end_date",
            (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
        )
    )


def stock_feed_health(drops: DataFrame) -> DataFrame:
    """Per warehouse: days fetched and how the counted responses turned out."""
    fetches = drops.groupBy(*FETCH_KEY).agg(F.count(F.lit(1)).alias("fetches"))
    counted = counted_fetches(drops).join(fetches, FETCH_KEY)
    v = parsed("body")
    reason = reject_reason(F.col("http_status"), F.col("body"))
    has_items = (F.col("http_status") == 200) & F.coalesce(
        F.exists(elements(v), _valid_item), F.lit(False)
    )
    empty = (json_kind(v) == "array") & (F.size(elements(v)) == 0)
    return counted.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(reason.isNull() & has_items).alias("data_days"),
        F.count_if(has_no_data_message("body")).alias("no_data_days"),
        F.count_if(reason.isNull() & empty).alias("empty_days"),
        F.count_if(reason.isNotNull()).alias("rejected_days"),
        F.count_if(F.col("fetches") > 1).alias("refetched_days"),
    )


# SQL statements of the same results over the raw ``stock_drops`` table.

COUNTED_FETCHES_CTE = """counted as (
    select * from stock_drops
    qualify row_number() over (
        partition by warehouse_id, load_date order by received_at desc, drop_id desc) = 1
)"""

STOCK_NO_DATA_DAYS_SQL = f"""
with {COUNTED_FETCHES_CTE}
select warehouse_id, load_date, drop_id from counted
where contains(body, 'No out_of_stock items for this date')
"""

STOCK_DROP_REJECTS_SQL = f"""
with {COUNTED_FETCHES_CTE}
select * from (
    select drop_id, warehouse_id, load_date, http_status,
        case when http_status <> 200 then 'http_error'
             when not json_valid(body) then 'malformed'
             when json_type(body) = 'ARRAY' then null
             when json_type(body) = 'OBJECT'
                  and contains(body, 'No out_of_stock items for this date') then null
             else 'malformed' end as reason
    from counted) where reason is not null
"""

_ELEMENTS_SQL = """
    select {cols}, pos,
        json_extract(body, '$[' || pos || ']') as e
    from (select *, unnest(range(cast(json_array_length(body) as bigint))) as pos
          from {source} where json_valid(body) and json_type(body) = 'ARRAY')
"""

_FIELDS_SQL = """
    case when json_type(e) = 'OBJECT' then
        case when json_type(e, '$.product_id') in ('BIGINT', 'UBIGINT')
                 then cast(json_extract(e, '$.product_id') as bigint)
             when json_type(e, '$.product_id') = 'VARCHAR'
                  and regexp_full_match(json_extract_string(e, '$.product_id'), '[0-9]+')
                 then try_cast(json_extract_string(e, '$.product_id') as bigint) end
    end as product_id,
    case when json_type(e) = 'OBJECT' and json_type(e, '$.date') = 'VARCHAR'
              and regexp_full_match(json_extract_string(e, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         then cast(try_strptime(json_extract_string(e, '$.date'), '%Y-%m-%d') as date) end
      as item_date
"""

STOCK_BODY_ITEMS_SQL = f"""
with el as ({_ELEMENTS_SQL.format(cols="drop_id", source="stock_drops")})
select drop_id, cast(pos as integer) as position, {_FIELDS_SQL},
    case when json_type(e) = 'OBJECT' and json_type(e, '$.qty_left') in ('BIGINT', 'UBIGINT')
         then cast(json_extract(e, '$.qty_left') as bigint) end as qty_left
from el
"""

STOCK_ITEMS_SQL = f"""
with {COUNTED_FETCHES_CTE},
ok as (select * from counted where http_status = 200),
el as ({_ELEMENTS_SQL.format(cols="load_date, warehouse_id", source="ok")}),
f as (select load_date, warehouse_id, {_FIELDS_SQL} from el)
select distinct load_date, warehouse_id, product_id, item_date from f
where product_id is not null and item_date is not null
"""

STOCK_OUTS_PER_PRODUCT_SQL = f"""
with items as ({STOCK_ITEMS_SQL})
select product_id, count(distinct load_date) as stockout_days,
       count(distinct warehouse_id) as warehouses,
       min(load_date) as first_date, max(load_date) as last_date
from items group by product_id
"""

STOCK_OUT_STREAKS_SQL = f"""
with items as ({STOCK_ITEMS_SQL}),
d as (select distinct warehouse_id, product_id, load_date from items),
r as (select *, load_date - cast(row_number() over (
          partition by warehouse_id, product_id order by load_date) as integer) as grp from d)
select warehouse_id, product_id, min(load_date) as start_date, max(load_date) as end_date,
       cast(max(load_date) - min(load_date) + 1 as integer) as days
from r group by warehouse_id, product_id, grp
"""


def stock_items_for_all_dates(spark: SparkSession, root: str, table: str = "stock_items") -> DataFrame:
    """The silver items of every loaded date."""
    return spark.read.schema(ITEM_SCHEMA).parquet(layer_path(root, SILVER, table)).select(
        *ITEM_COLUMNS
    )


def stock_out_lost_sales(drops: DataFrame, sales: DataFrame) -> DataFrame:
    """Per product that was ever out of stock, what was sold on those days and
    what its other days lead one to expect.

    ``sales`` has ``product_id``, ``day``, ``units`` and ``amount``.  Only days on which
    some warehouse's counted fetch was accepted are looked at.  A product is
    out on a day if any warehouse lists it.  Expected sales are the average of
    the days in stock, times the days out; NULL if it never was in stock.
    """
    fetches = counted_fetches(drops)
    accepted = fetches.where(reject_reason(F.col("http_status"), F.col("body")).isNull())
    observed = accepted.select(F.col("load_date").alias("day")).distinct().checkpoint()  # calendar days
    items, _, _ = split_items(fetches)
    out = items.select("product_id", F.col("load_date").alias("day")).distinct().checkpoint()
    sold = (
        sales.groupBy("product_id", "day")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("units", "amount")])
        .join(observed, "day")
        .join(out.withColumn("out", F.lit(True)), ["product_id", "day"], "left")
    )

    def total(column: str, is_out: bool) -> Column:
        return F.sum(F.when(F.col("out").isNotNull() == is_out, F.col(column)))

    sums = sold.groupBy("product_id").agg(
        *[total(c, is_out).alias(f"{c}_{'out' if is_out else 'in'}") for c in ("units", "amount") for is_out in (True, False)]
    )
    days = out.groupBy("product_id").agg(F.count(F.lit(1)).alias("out_days"))
    in_days = F.lit(observed.count()) - F.col("out_days")

    def expected(column: str) -> Column:
        average = F.coalesce(column, F.lit(0.0)) / F.nullif(F.col("in_days"), F.lit(0))
        return average * F.col("out_days")

    return days.withColumn("in_days", in_days).join(sums, "product_id", "left").select(
        "product_id", "out_days", "in_days",
        F.coalesce("units_out", F.lit(0.0)).alias("sold_units"), expected("units_in").alias("expected_units"),
        F.coalesce("amount_out", F.lit(0.0)).alias("sold_amount"), expected("amount_in").alias("expected_amount"),
    )
