"""Sharding a corpus through fixed virtual slots.

A record's slot depends on its text alone, so it never changes, and copies of a
text are never in different shards.  Which shard a slot belongs to is kept in a
small versioned map; rebalancing edits the map and moves whole slots, so most
records stay where they are.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import shared_root

VIRTUAL_SLOTS = 8192
SLOT_PARTS = 32  # a slot's rows are numbered by this many tasks


@dataclass(frozen=True)
class SlotMap:
    """Version and shard of every virtual slot (position = slot)."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    @classmethod
    def initial(cls, shards: int, slots: int = VIRTUAL_SLOTS) -> SlotMap:
        return cls(0, shards, tuple(slot % shards for slot in range(slots)))

    def rebalanced(self, slot_bytes: dict[int, int], shards: int | None = None) -> SlotMap:
        """The next version, for the same or another number of shards.

        Shards above the mean give up their smallest slots until they are not;
        given-up slots go, largest first, to the lightest shard.  Slots of
        shards that no longer exist move as well.
        """
        shards = shards or self.shards
        mean = sum(slot_bytes.values()) / shards
        held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
        loose: list[tuple[int, int]] = []
        for slot, shard in enumerate(self.shard_of):
            item = (slot_bytes.get(slot, 0), slot)
            (held[shard] if shard < shards else loose).append(item)
        loads = []
        for shard, items in enumerate(held):
            load = sum(size for size, _ in items)
            for item in sorted(items):
                if load <= mean:
                    break
                if item[0]:
                    loose.append(item)
                    load -= item[0]
            loads.append((load, shard))
        heapq.heapify(loads)
        shard_of = list(self.shard_of)
        for size, slot in sorted(loose, key=lambda item: (-item[0], item[1])):
            load, shard = heapq.heappop(loads)
            shard_of[slot] = shard
            heapq.heappush(loads, (load + size, shard))
        return SlotMap(self.version + 1, shards, tuple(shard_of))

    def column(self, slot: Column) -> Column:
        """The shard of a slot column, as an expression."""
        listed = F.split(F.lit(",".join(map(str, self.shard_of))), ",").cast("array<int>")
        return F.element_at(listed, slot + 1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the map table at ``path``."""
        slots = spark.range(len(self.shard_of), numPartitions=1)
        slots.select(
            F.lit(self.version).alias("version"),
            F.lit(self.shards).alias("shards"),
            F.col("id").cast("int").alias("slot"),
            self.column(F.col("id").cast("int")).alias("shard"),
        ).write.mode("append").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """A stored version, by default the latest."""
        table = spark.read.parquet(path)
        if version is None:
            version = table.agg(F.max("version")).first()[0]
        rows = table.where(F.col("version") == version).select("slot", "shard", "shards").collect()
        return cls(version, rows[0]["shards"], tuple(r["shard"] for r in sorted(rows)))


def slot_of(text: Column, slots: int = VIRTUAL_SLOTS) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(slots)).cast("int")


def shard_documents(
    docs: DataFrame,
    shards: int,
    map_path: str,
    stored: SlotMap | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    slots: int = VIRTUAL_SLOTS,
) -> DataFrame:
    """Place every row in one of ``shards`` shards of nearly equal bytes, rows
    with equal texts in the same one.

    Bytes are added up per virtual slot (one row per slot, however many
    records); the ``stored`` map, or a new one where none is given, is
    rebalanced for the bytes found and added at ``map_path`` as the next
    version.

    Returns one row per input row: the id column, ``size`` (UTF-8 bytes of
    the text, NULL as none, plus 8 for the id), ``text_crc32``,
    ``virtual_slot``, ``shard`` and ``place``, the row's number inside its
    shard from 0 without gaps.  Shards can only be equal as far as no text's copies
    fill more than one.  Repeated rows and rows without an id have places of
    their own.  An empty table gives an empty result and a stored map.
    """
    spark = docs.sparkSession
    slots = len(stored.shard_of) if stored else slots
    data = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(data) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        slot_of(data, slots).alias("virtual_slot"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(SLOT_PARTS)).alias("part"),
    )
    shared_root(spark)
    parts = (
        rows.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).checkpoint()
    )
    sums = parts.groupBy("virtual_slot").agg(F.sum("bytes")).collect()  # one row per virtual slot
    before = stored or SlotMap.initial(shards, slots)
    current = before.rebalanced(dict(map(tuple, sums)), shards)
    current.save(spark, map_path)
    parts = parts.withColumn("shard", current.column(F.col("virtual_slot")))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    first_places = parts.select(
        "virtual_slot", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_place")
    )
    in_part = F.row_number().over(Window.partitionBy("virtual_slot", "part").orderBy("id", "text_crc32", "size"))
    return rows.withColumn("nth", in_part - 1).join(first_places, ["virtual_slot", "part"]).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        (F.col("first_place") + F.col("nth")).alias("place"),
    )
