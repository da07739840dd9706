"""A tamper-evident manifest of a dataset: Merkle trees with a proof per row.

Every row is hashed to a leaf.  The leaves of a group (a language, say), in
order of their ids, are the leaves of a binary tree of hashes; the tops of the
groups' trees are the leaves of one more tree, whose top stands for the whole
dataset.  A row's proof holds the hashes next to its path to that top: with
them, anyone who has the row and the top can tell whether the row is unchanged.

Nodes are labelled with the interval of leaf places that they cover.  A node
lies above a leaf if its interval contains the leaf's place, and next to a
node lies what the parent's interval has beyond the node's own.  Both are
joins.  So that no join meets a whole tree, levels are handled six at a time
in buckets of 64 neighbouring nodes, each with one node on top.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import work_dir

LEVELS = 6
BUCKET = 2**LEVELS
NO_STEPS = "array<struct<left: string, right: string>>"


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Hash of a row's values: each as its UTF-8 length, a colon and itself,
    or ``-`` for NULL, so different rows never read the same."""
    texts = [v.cast("string") for v in values]
    return _digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The top that follows from a leaf and a proof.  It equals the manifest's
    root only if the leaf is the one that the proof was made for."""
    return F.aggregate(proof, leaf, lambda node, step: _digest(step["left"], node, step["right"]))


def _placed(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """``rows`` with their ``place`` (from 0) and the ``size`` of their ``tree``.

    Rows are dealt to tasks by range, so a tree that holds most of them is
    numbered by many tasks; only row counts per task are summed up."""
    spark = rows.sparkSession
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        stored.groupBy("tree", "part")
        .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(
            "tree",
            "part",
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(tree).alias("size"),
        )
    )
    return stored.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "part", "row", "shift"
    )


def _pairs_hashed(nodes: Column) -> Column:
    """The level above: every two neighbours hashed into one, the last one
    alone if there is no other."""
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")),
        lambda i: _digest(F.get(nodes, i * 2), F.coalesce(F.get(nodes, i * 2 + 1), F.lit(""))),
    )


def _nodes(items: DataFrame) -> DataFrame:
    """All nodes of six levels over ``items`` (``tree``, ``place``, ``size``,
    ``hash``), each with the interval from ``low`` to ``high`` (exclusive) of
    the items' places that it covers, and whether it is on ``top``."""
    buckets = items.groupBy("tree", "size", F.shiftright("place", LEVELS).alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"].alias("level0")
    )
    for level in range(1, LEVELS + 1):
        grows = F.col("size") > 2 ** (level - 1)
        buckets = buckets.withColumn(f"level{level}", F.when(grows, _pairs_hashed(F.col(f"level{level - 1}"))))
    levels = F.array_compact(F.array(*[f"level{level}" for level in range(LEVELS + 1)]))
    width = F.pow(F.lit(2), F.col("level")).cast("long")
    low = F.col("bucket") * BUCKET + F.col("nth") * width
    return (
        buckets.select("tree", "size", "bucket", F.size(levels).alias("height"), F.posexplode(levels).alias("level", "hashes"))
        .select("*", F.posexplode("hashes").alias("nth", "hash"))
        .select(
            "tree",
            "size",
            "bucket",
            "level",
            low.alias("low"),
            F.least(low + width, "size").alias("high"),
            "hash",
            (F.col("level") == F.col("height") - 1).alias("top"),
        )
    )


def _grown(items: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The stored nodes of all trees, six levels per table, lowest first, and
    the one hash on top of each tree."""
    tables: list[DataFrame] = []
    items = items.select("tree", "place", "size", "hash")
    while (items.agg(F.max("size")).first()[0] or 0) > 1:
        path = f"{folder}/levels_from_{len(tables) * LEVELS}"
        _nodes(items).write.parquet(path)
        tables.append(items.sparkSession.read.parquet(path))
        items = tables[-1].where("top").select(
            "tree", F.col("bucket").alias("place"), F.ceil(F.col("size") / BUCKET).alias("size"), "hash"
        )
    return tables, items.select("tree", "hash")


def _steps(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """``items`` with ``bucket`` and, per level of their bucket, the hashes left
    and right of their path."""
    width = F.pow(F.lit(2), F.col("level") + 1).cast("long")
    parent_low = F.col("low") - F.col("low") % width
    rest_low = F.when(F.col("low") == parent_low, F.col("high")).otherwise(parent_low)
    below = nodes.where("not top").select("tree", "bucket", "level", "low", "high", rest_low.alias("rest_low"))
    beside = nodes.select("tree", "level", F.col("low").alias("rest_low"), "hash")
    side = [F.when(c, F.col("hash")) for c in (F.col("rest_low") < F.col("low"), F.col("rest_low") > F.col("low"))]
    paths = (
        below.join(beside, ["tree", "level", "rest_low"], "left")
        .select(
            "tree",
            "bucket",
            "low",
            "high",
            F.struct("level", *[F.coalesce(s, F.lit("")).alias(n) for s, n in zip(side, ("left", "right"))]).alias("step"),
        )
    )
    placed = items.withColumn("bucket", F.shiftright("place", LEVELS))
    above = (
        (placed["tree"] == paths["tree"])
        & (placed["bucket"] == paths["bucket"])
        & (paths["low"] <= placed["place"])
        & (placed["place"] < paths["high"])
    )
    joined = placed.join(paths, above, "left").select(*[placed[c] for c in placed.columns], "step")
    return joined.groupBy(*placed.columns).agg(
        F.transform(F.sort_array(F.collect_list("step")), lambda s: F.struct(s["left"], s["right"])).alias("steps")
    )


def _proven(items: DataFrame, tables: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """``items`` with the ``proof`` from each to the root.  ``tops`` has the
    proof of each tree's top, and columns that all its items get."""
    known = tops.withColumn("place", F.lit(0).cast("long"))
    for depth in reversed(range(len(tables))):
        here = items if depth == 0 else tables[depth].where("level = 0").select("tree", F.col("low").alias("place"))
        above = known.withColumnRenamed("place", "bucket")
        known = (
            _steps(here, tables[depth])
            .join(above, ["tree", "bucket"])
            .withColumn("proof", F.concat("steps", "proof"))
            .drop("steps", "bucket")
        )
    return known if tables else items.join(known.drop("place"), "tree")


def merkle_manifest(
    docs: DataFrame, leaf: Column, group_col: str = "lang", id_col: str = "doc_id", keep: Sequence[str] = ()
) -> DataFrame:
    """The manifest of ``docs``: one row per row, with the id, ``leaf``,
    ``subroot`` (top of its group's tree), ``root``, ``proof`` (hashes left and
    right of the path, from the leaf up) and the columns in ``keep``.

    ``leaf`` is the row's hash, usually of :func:`leaf_digest`.  Rows are placed
    by id, then leaf, missing ids first, so repeated rows and ids get places of
    their own.  Groups are ordered by their UTF-8 bytes, NULL first, and a
    group of NULL is a group like any other.  A group of one row has its leaf as
    top.  An empty table gives an empty result.  ``keep`` columns come last and
    must be of types that can be grouped by.

    Nodes are stored under a new folder of the session's shared work folder.
    """
    folder = work_dir(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit("-"))
    kept = [F.struct(*keep).alias("kept")] if keep else []
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("hash"), *kept)
    leaves = _placed(rows, ["id", "hash"], f"{folder}/leaves")
    tables, subroots = _grown(leaves, f"{folder}/groups")
    groups = _placed(
        subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash"), ["group"], f"{folder}/subroots"
    )
    top_tables, root = _grown(groups, f"{folder}/root")
    no_steps = F.array().cast(NO_STEPS)
    to_root = _proven(groups, top_tables, root.select("tree", F.col("hash").alias("root"), no_steps.alias("proof")))
    tops = to_root.select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")
    return _proven(leaves, tables, tops).select(
        F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "proof", *["kept.*" for _ in kept]
    )
