"""Packing documents into fixed-length training sequences.

Best fit with conflicts: a sequence never holds two documents of one source
or two of one duplicate cluster, so a model does not see near copies or one
site's boilerplate side by side.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQUENCES_PER_GROUP = 4096


def best_fit(
    lengths: list[int], sources: list[int], clusters: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece.  ``sources`` and ``clusters`` are small
    whole numbers, -1 for none.

    Longest pieces go first.  Open bins are kept in order of the room left;
    the search starts at the first bin with enough room and moves on to the
    next larger one until neither bitmap of the bin has the piece's bit, so
    the bin found is the tightest compatible one.
    """
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    room: list[tuple[int, int]] = []
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[piece]
        source = 1 << sources[piece] if sources[piece] >= 0 else 0
        cluster = 1 << clusters[piece] if clusters[piece] >= 0 else 0
        for at in range(bisect_left(room, (length, -1)), len(room)):
            left, chosen = room[at]
            if not (source_bits[chosen] & source or cluster_bits[chosen] & cluster):
                del room[at]
                break
        else:
            left, chosen = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        bins[piece], offsets[piece] = chosen, capacity - left
        source_bits[chosen] |= source
        cluster_bits[chosen] |= cluster
        if left > length:
            insort(room, (left - length, chosen))
    return bins, offsets


def _bits(values: pd.Series, shared_only: bool) -> list[int]:
    """Numbers from 0 for the values, -1 for NULL and, where asked, for
    values that occur once and so conflict with nothing."""
    if shared_only:
        values = values.where(values.duplicated(keep=False))
    return pd.factorize(values)[0].tolist()


def pack_documents(
    docs: DataFrame,
    capacity: int,
    length: Column,
    source: Column,
    cluster: Column,
    id_col: str = "doc_id",
) -> DataFrame:
    """Place every document into sequences of ``capacity`` tokens.

    ``length`` gives a document's tokens.  Documents longer than a sequence
    are cut into pieces; every token is placed exactly once.

    Documents are dealt by a hash of their id (without one, of their length,
    source and cluster) into groups that fill about
    ``SEQUENCES_PER_GROUP`` sequences each, and every group is packed by one
    task from ids and lengths alone.  The number of groups grows with the
    corpus; a group's size does not.

    Returns one row per piece: the id column, ``piece`` (from 0),
    ``piece_start`` and ``n_tokens`` (its tokens in the document),
    ``sequence`` (unique over all groups) and ``sequence_start`` (its place
    there).  A NULL or non-positive length counts as one token.  A NULL source
    or cluster conflicts with nothing.  Repeated rows are packed as often as
    they occur.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)).cast("long").alias("length"),
        F.xxhash64(source).alias("source_hash"),
        source.isNull().alias("no_source"),
        F.xxhash64(cluster).alias("cluster_hash"),
        cluster.isNull().alias("no_cluster"),
    )
    total = rows.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * SEQUENCES_PER_GROUP)))
    dealt = F.when(F.col("id").isNotNull(), F.xxhash64("id"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(capacity).cast("long"))
    pieces = rows.select(
        "id",
        "length",
        F.when(~F.col("no_source"), F.col("source_hash")).alias("source"),
        F.when(~F.col("no_cluster"), F.col("cluster_hash")).alias("cluster"),
        F.pmod(F.coalesce(dealt, F.xxhash64("length", "source_hash", "cluster_hash")), F.lit(groups)).cast("long").alias("group"),
        F.posexplode(starts).alias("piece", "piece_start"),
    ).withColumn("n_tokens", F.least(F.lit(capacity), F.col("length") - F.col("piece_start")))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "piece"], kind="stable").reset_index(drop=True)
        bins, offsets = best_fit(
            group["n_tokens"].tolist(),
            _bits(group["source"], shared_only=False),
            _bits(group["cluster"], shared_only=True),
            capacity,
        )
        return group[["id", "piece", "piece_start", "n_tokens"]].assign(
            sequence=np.array(bins, np.int64) + (int(key[0]) << 32), sequence_start=offsets
        )

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        pieces.groupBy("group")
        .applyInPandas(
            pack,
            f"id {id_type}, piece int, piece_start long, n_tokens long, sequence long, sequence_start long",
        )
        .withColumnRenamed("id", id_col)
    )
