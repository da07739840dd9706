"""People who are registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.edits import lookup_keys, piece_keys
from reelhouse.operators.components import connected_components

MAX_EDITS = 2


def identity_groups(registrations: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Registrations that are likely of one person, grouped.

    ``registrations`` has ``customer_id``, ``copy`` (tells apart registrations
    under one id), ``first_name``, ``last_name``, ``address`` and ``city_id``.  Two
    are linked if they are in the same city and their full names and their
    address lines each differ by at most ``max_edits`` characters, ignoring case;
    a group is everything linked directly or through others.  Without a city
    or address a registration is linked to none.

    Returns ``customer_id``, ``copy``, ``group_id`` (smallest customer_id of the
    group) and ``group_size``.

    Equal texts stand for each other first.  The others are joined on a piece
    of the name and a piece of the address together, which no linked pair can
    miss (see ``functions.edits``), so neither a large city nor a common
    street or name makes all its people be compared.
    """
    name = F.lower(F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit(""))))
    rows = registrations.select(
        F.struct("customer_id", "copy").alias("row"), "city_id", name.alias("name"), F.lower("address").alias("address")
    ).checkpoint()
    located = rows.where("city_id is not null and address is not null")
    texts = located.groupBy("city_id", "name", "address").agg(F.min("row").alias("id")).checkpoint()

    by_name, by_address = search_keys(texts, max_edits)
    pairs = by_name.join(by_address.withColumnRenamed("id", "other"), "key").where("id <> other").select("id", "other").distinct()

    others = texts.select(*[F.col(c).alias(f"other_{c}") for c in texts.columns])
    close = [F.levenshtein(c, f"other_{c}", max_edits) >= 0 for c in ("name", "address")]
    links = (
        pairs.join(texts, "id")
        .join(others, F.col("other") == F.col("other_id"))
        .where((F.col("city_id") == F.col("other_city_id")) & close[0] & close[1])
        .select("id", "other")
    )
    same_text = located.join(texts, ["city_id", "name", "address"]).select("id", F.col("row").alias("other"))
    groups = connected_components(links.union(same_text), "id", "other")
    grouped = rows.join(groups, rows["row"] == groups["node"], "left").select(
        "row.*", F.coalesce("component", "row").alias("group")
    )
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group").select("customer_id", "copy", F.col("group.customer_id").alias("group_id"), "group_size")


def search_keys(texts: DataFrame, max_edits: int) -> tuple[DataFrame, DataFrame]:
    """Two tables of ``id`` and ``key``; joined on the key they hold every pair of
    ``texts`` (``id``, ``city_id``, ``name``, ``address``) that may be close.

    Each table looks up one of the two texts and is found by the other, so a
    row has as many keys as both lookups add up to.  With both lookups on one
    side they would multiply.
    """

    def keyed(names: Column, addresses: Column) -> DataFrame:
        # Both lists are made before either is exploded, so once per row.
        keys = texts.select("id", "city_id", names.alias("n"), addresses.alias("a"))
        return keys.withColumn("a", F.explode("a")).withColumn("n", F.explode("n")).select(
            "id", F.xxhash64("city_id", "a", "n").alias("key")
        )

    name, address = F.col("name"), F.col("address")
    return (
        keyed(piece_keys(name, max_edits), lookup_keys(address, max_edits, range(max_edits + 1))),
        keyed(lookup_keys(name, max_edits), piece_keys(address, max_edits)),
    )
