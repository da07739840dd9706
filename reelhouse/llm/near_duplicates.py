"""Near duplicates: documents whose SimHash fingerprints differ in few bits.

Fingerprints meet at *anchors*, the words of a covering code.  The 64 bits
are cut into three blocks; of up to four differing bits, at least one block
gets no more than its share (1, 1 and 0).  In each block the anchors are a
Hamming (15, 11) code on the first fifteen bits with the rest free: every
value lies within one bit of an anchor (the covering radius), so two values
within the block's share of each other both lie within radius plus share of
one common anchor.  A fingerprint is copied to all anchors that near, and
only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components
from reelhouse.session import shared_root

BLOCK_BITS = (24, 24, 16)
CODE_BITS = 15
RADIUS = 1
SPLIT_ABOVE = 4096


def simhash(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if more than half of the
    word shingles' XXH64 hashes (seed 42) have it.  No words: 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[i:j], 42) for i, j in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())),
        np.uint64,
        len(words) - k + 1,
    )
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        block = hashes[part : part + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``id, fingerprint`` (as a signed long) of every row, and a struct
    ``kept`` of the columns ``keep``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(
            np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)
        )

    kept = [F.struct(*keep).alias("kept")] if keep else []
    return docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint"), *kept)


def shares(max_bits: int) -> tuple[int, ...]:
    """Differing bits allowed per block: whatever way up to ``max_bits``
    bits fall, one block stays within its share."""
    return tuple((max_bits - 2 + i) // 3 for i in (2, 1, 0)) if max_bits >= 2 else (max_bits, -1, -1)


@functools.cache
def _patterns(bits: int, reach: int) -> tuple[np.ndarray, ...]:
    """By syndrome, the changes of at most ``reach`` bits that lead from a
    value with that syndrome to an anchor."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for n in range(reach + 1):
        for places in itertools.combinations(range(bits), n):
            syndrome = 0
            for p in places:
                syndrome ^= p + 1 if p < CODE_BITS else 0
            found[syndrome].append(sum(1 << p for p in places))
    return tuple(np.array(x, np.uint64) for x in found)


def _syndromes(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.uint64)
    for p in range(CODE_BITS):
        out ^= (values >> np.uint64(p) & np.uint64(1)) * np.uint64(p + 1)
    return out


def anchors_of(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers into ``prints`` (uint64) and the anchors each row goes to."""
    rows, keys, shift = [], [], 0
    for block, (bits, share) in enumerate(zip(BLOCK_BITS, shares(max_bits))):
        values = prints >> np.uint64(shift) & np.uint64((1 << bits) - 1)
        shift += bits
        if share < 0:
            continue
        syndromes = _syndromes(values)
        for s, changes in enumerate(_patterns(bits, RADIUS + share)):
            at = np.flatnonzero(syndromes == s)
            rows.append(np.repeat(at, len(changes)))
            keys.append((values[at, None] ^ changes).ravel() | np.uint64(block << 32))
    return np.concatenate(rows), np.concatenate(keys)


def linked_rows(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by key, the first row of each row's linked group:
    rows of one key link when at most ``max_bits`` bits differ."""
    n = len(keys)
    label = np.arange(n)
    pairs = []
    alive = np.arange(n)
    for step in range(1, n):
        alive = alive[alive < n - step]
        alive = alive[keys[alive] == keys[alive + step]]
        if not len(alive):
            break
        near = alive[np.bitwise_count(prints[alive] ^ prints[alive + step]) <= max_bits]
        if len(near):
            pairs.append(np.stack((near, near + step)))
    if pairs:
        a, b = np.concatenate(pairs, axis=1)
        while True:
            low = np.minimum(label[a], label[b])
            new = label.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            new = new[new]
            if (new == label).all():
                break
            label = new
    return label


def simhash_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every row with its fingerprint and its group of near duplicates.

    Words are runs of non-blank characters with A-Z lower-cased; shingles of
    ``shingle_words`` words count as often as they occur.  Documents are
    linked when their fingerprints differ in at most ``max_bits`` bits
    (0 to 6), directly or through others.

    Returns one row per input row: the id column, ``fingerprint`` (16
    lower-case hex digits) and ``component_id``, the smallest id reachable,
    then the row's columns ``keep``.
    NULL and empty texts have the zero fingerprint and link like any other.
    Rows without an id get a fingerprint and the group of their fingerprint
    if a row with an id shares it, else NULL.  Repeated rows are answered
    alike; an empty table gives an empty result.

    Equal fingerprints are one node from the start, so exact copies never
    meet in a task.  An anchor with more than ``SPLIT_ABOVE`` fingerprints is
    compared in pairs of slices by several tasks.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be 0 to 6")
    spark = docs.sparkSession
    shared_root(spark)
    prints = fingerprints(docs, id_col, text_col, shingle_words, keep).checkpoint()
    nodes = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    first_type = nodes.schema["first_id"].dataType.simpleString()

    def to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at : at + 4096]
                values = part["fingerprint"].to_numpy().view(np.uint64)
                rows, keys = anchors_of(values, max_bits)
                yield pd.DataFrame({
                    "anchor": keys.view(np.int64),
                    "fingerprint": values[rows].view(np.int64),
                    "first_id": part["first_id"].to_numpy()[rows],
                })

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_keys(batches, ["anchor", "slice"]):
            key = part.groupby(["anchor", "slice"], sort=False).ngroup().to_numpy()
            label = linked_rows(key, part["fingerprint"].to_numpy().view(np.uint64), max_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            ids = part["first_id"].to_numpy()
            yield pd.DataFrame({"left": ids[moved], "right": ids[label[moved]]})

    at_anchors = nodes.mapInPandas(to_anchors, f"anchor long, fingerprint long, first_id {first_type}")
    crowded = (
        at_anchors.groupBy("anchor").count()
        .where(F.col("count") > SPLIT_ABOVE)
        .select("anchor", F.ceil(F.col("count") / (SPLIT_ABOVE // 2)).cast("int").alias("slices"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    sliced = at_anchors.join(crowded, "anchor", "left").withColumn(
        "slice",
        F.explode(
            F.when(F.col("slices").isNull(), F.array(F.lit(0))).otherwise(
                F.transform(
                    F.sequence(F.lit(0), F.col("slices") - 1),
                    lambda other: F.least(own, other) * F.col("slices") + F.greatest(own, other),
                )
            )
        ),
    )
    links = (
        sliced.select("anchor", "slice", "fingerprint", "first_id")
        .repartition("anchor", "slice")
        .sortWithinPartitions("anchor", "slice")
        .mapInPandas(compare, f"left {first_type}, right {first_type}")
    )
    groups = connected_components(links)
    named = nodes.join(groups, nodes["first_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        *[F.col("kept")[name].alias(name) for name in keep],
    )


def whole_keys(
    batches: Iterator[pd.DataFrame], keys: list[str], least_rows: int = 50_000
) -> Iterator[pd.DataFrame]:
    """Re-cut sorted batches so that rows of one key are never apart."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        if sum(map(len, held)) < least_rows:
            continue
        rows = pd.concat(held, ignore_index=True)
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(rows) - int(last[::-1].cumprod().sum())
        if cut:
            yield rows.iloc[:cut].reset_index(drop=True)
        held = [rows.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def without_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all its columns
    unchanged: the one with the smallest id, or the first in the table where ids
    are missing or repeated.  ``docs`` must read the same each time, as a stored
    table does."""
    rows = docs.select("*", F.monotonically_increasing_id().alias("table_row"))
    texts = rows.select("table_row", F.col(text_col).alias("text"), F.col(id_col).alias("id_in_table"))
    found = simhash_near_duplicates(texts, "table_row", "text", shingle_words, max_bits, keep=("id_in_table",))
    order = F.struct(F.col("id_in_table").isNull(), "id_in_table", F.col("table_row").alias("row"))
    first = found.groupBy("component_id").agg(F.min(order)["row"].alias("stays"))
    dropped = found.join(first, "component_id").where(F.col("table_row") != F.col("stays")).select("table_row")
    return rows.join(dropped, "table_row", "left_anti").select(*docs.columns)
