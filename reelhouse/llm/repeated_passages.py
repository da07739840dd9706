"""Removing passages that already stand in an earlier document.

Every string of ``PASSAGE`` bytes that also starts in a document with a
smaller id is removed, wherever it lies in the text.  A suffix array of the
whole corpus answers that with one entry per byte; here only the suffixes
that need it are sorted.

1. Each text is cut into *runs*: neighbouring passages whose smallest hashed
   ``SEED``-gram, their anchor, is the same.  Equal passages have equal
   anchors.  Runs that an earlier document holds as a whole are one entry, and
   runs whose anchor stands in one document only are settled.
2. The suffixes of the other runs are sorted.  Sampled splitters
   range-partition the runs by the bytes that lead from their anchor; each
   bucket sorts its suffixes by multikey quicksort and marks those that a
   smaller id has too.
3. Suffixes at the ends of a bucket are compared across the boundaries, so an
   anchor may fill any number of buckets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import work_dir

PASSAGE = 50
SEED = 20
PIECE = 1 << 16
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
PLACE = np.uint64((1 << 21) - 1)
BASE = 0x9E3779B97F4A7C15
GOLDEN_RATIO = (5**0.5 - 1) / 2
COMMON = 16  # runs of one anchor in a slice of text, from which it is a common one


@functools.cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, and a number for
    each byte value."""
    with np.errstate(over="ignore"):
        up = np.cumprod(np.r_[np.uint64(1), np.full(count - 1, BASE, np.uint64)])
        down = np.cumprod(np.r_[np.uint64(1), np.full(count - 1, pow(BASE, -1, 2**64), np.uint64)])
    return up, down, np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def runs_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first passage and shape of every run of a
    text given as bytes.  The shape is the anchor's distance from the first
    passage times 64, plus the number of passages."""
    parts = [_piece_runs(data[at : at + PIECE + PASSAGE - 1], at) for at in range(0, len(data), PIECE)]
    parts = [p for p in parts if p is not None]
    if not parts:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    return tuple(np.concatenate(x) for x in zip(*parts))


def _piece_runs(data: np.ndarray, offset: int) -> tuple[np.ndarray, ...] | None:
    n = len(data)
    if n < PASSAGE:
        return None
    up, down, of_byte = _powers(PIECE + PASSAGE)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(of_byte[data] * up[:n], out=sums[1:])
    seeds = _mixed((sums[SEED:] - sums[:-SEED]) * down[: n - SEED + 1])
    # smallest seed of each passage, the leftmost of equals
    least = (seeds & ~PLACE) | np.arange(len(seeds), dtype=np.uint64)
    width, reach = PASSAGE - SEED + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    place = (least & PLACE).astype(np.int64)
    first = np.r_[0, np.flatnonzero(place[1:] != place[:-1]) + 1]
    count = np.diff(np.r_[first, len(place)])
    end = first + count - 1 + PASSAGE
    inside = (place[first] - first) * 64 + count
    content = _mixed((sums[end] - sums[first]) * down[first] + inside.astype(np.uint64))
    return seeds[place[first]], content, first + offset, inside


RUN = np.dtype([("seed", "u4"), ("content", "u8"), ("id", "i8"), ("text", "i8"), ("first", "u4"), ("shape", "u2")])


def _packed(rows: np.ndarray) -> bytes:
    """Column by column: equal ids and high bytes compress in the shuffle."""
    return b"".join(np.ascontiguousarray(rows[name]).tobytes() for name in RUN.names)


def _unpacked(blob: bytes) -> np.ndarray:
    rows = np.empty(len(blob) // RUN.itemsize, RUN)
    at = 0
    for name in RUN.names:
        rows[name] = np.frombuffer(blob, RUN[name], len(rows), at)
        at += RUN[name].itemsize * len(rows)
    return rows


def settle(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the runs that a smaller id holds as a whole, and of those
    whose passages have to be compared one by one."""
    order = np.argsort(rows["content"])
    content, ids = rows["content"][order], rows["id"][order]
    start = np.flatnonzero(np.r_[True, content[1:] != content[:-1]])
    size = np.diff(np.r_[start, len(rows)])
    earliest, latest = np.minimum.reduceat(ids, start), np.maximum.reduceat(ids, start)
    repeated = np.empty(len(rows), bool)
    repeated[order] = ids > np.repeat(earliest, size)
    seeds = rows["seed"][order][start]
    by_seed = np.argsort(seeds)
    seed_start = np.flatnonzero(np.r_[True, seeds[by_seed][1:] != seeds[by_seed][:-1]])
    contents = np.diff(np.r_[seed_start, len(seeds)])
    apart = np.minimum.reduceat(earliest[by_seed], seed_start) < np.maximum.reduceat(latest[by_seed], seed_start)
    mixed = np.empty(len(seeds), bool)
    mixed[by_seed] = np.repeat((contents > 1) & apart, contents)
    unsettled = np.empty(len(rows), bool)
    unsettled[order] = np.repeat(mixed, size)
    return repeated, unsettled & ~repeated


def _surplus(rows: np.ndarray, unsettled: np.ndarray) -> np.ndarray:
    """Mask of unsettled runs that their anchor's bucket can do without.

    A line that many documents have, each with other neighbours, gives them all
    different runs with one anchor.  They have to be compared whatever else the
    bucket holds.  The runs of the smallest and the largest id go there and tell
    it that the anchor's runs differ.
    """
    at = np.flatnonzero(unsettled)
    at = at[np.lexsort((rows["id"][at], rows["seed"][at]))]
    seeds, ids = rows["seed"][at], rows["id"][at]
    start = np.flatnonzero(np.r_[True, seeds[1:] != seeds[:-1]])[: len(at)]
    size = np.diff(np.r_[start, len(at)])
    last = start + size - 1
    common = np.repeat((size >= COMMON) & (ids[start] < ids[last]), size)
    common[start] = common[last] = False
    surplus = np.zeros(len(rows), bool)
    surplus[at[common]] = True
    return surplus


def _bucket_blobs(texts: pd.DataFrame, buckets: int, turn: int) -> Iterator[tuple[int, bytes]]:
    """The runs of some documents, packed per bucket of anchors.

    Runs that a smaller id among these documents holds as well are settled
    here and only pass through; so a passage in a third of all documents
    reaches its bucket once per batch.  So do most runs of a common anchor, to be
    compared later.  Both have negative numbers in place of a bucket, one of
    ``buckets`` for either, chosen by ``turn``.
    """
    found = [runs_of(np.frombuffer(t, np.uint8)) for t in texts["data"]]
    length = [len(f[0]) for f in found]
    if not sum(length):
        return
    seeds, content, first, shape = (np.concatenate(x) for x in zip(*found))
    rows = np.empty(len(seeds), RUN)
    rows["seed"], rows["content"], rows["first"], rows["shape"] = seeds.astype(np.uint32), content, first, shape
    rows["id"] = np.repeat(texts["id"].to_numpy(), length)
    rows["text"] = np.repeat(texts["text_hash"].to_numpy(), length)
    # mixed once more: anchors are the smallest hashes of their passages
    bucket = ((_mixed(seeds) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    repeated, unsettled = settle(rows)
    bucket[repeated] = -1 - turn % buckets
    bucket[_surplus(rows, unsettled)] = -1 - buckets - turn % buckets
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    for a, b in zip(start, np.r_[start[1:], len(rows)]):
        yield int(bucket[a]), _packed(rows[a:b])


def bucketed_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """``bucket, blob`` of all runs.  Those that need no company are dealt out
    slice by slice, whatever their text: each task starts at its own place, and
    the golden ratio spaces these places evenly."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = int(TaskContext.get().partitionId() * GOLDEN_RATIO % 1 * buckets)
        for batch in batches:
            number = batch["data"].map(len).cumsum() // SLICE_BYTES
            for _, part in batch.groupby(number):
                blobs = _bucket_blobs(part, buckets, turn)
                yield pd.DataFrame(list(blobs), columns=["bucket", "blob"])
                turn += 1

    return docs.mapInPandas(cut, "bucket int, blob binary")


def settled_runs(docs: DataFrame, bucket_bytes: int) -> DataFrame:
    """``id, text_hash, first, shape, unsettled`` of the runs that are repeated
    as a whole or have to be compared.  ``docs``: id, text_hash, data."""
    total = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = max(1, round(total / bucket_bytes))

    def gather(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([_unpacked(b) for b in group["blob"]])
        if key[0] < 0:
            unsettled = np.full(len(rows), key[0] < -buckets)
        else:
            repeated, unsettled = settle(rows)
            rows, unsettled = rows[repeated | unsettled], unsettled[repeated | unsettled]
        return pd.DataFrame({
            "id": rows["id"],
            "text_hash": rows["text"],
            "first": rows["first"].astype(np.int64),
            "shape": rows["shape"].astype(np.int32),
            "unsettled": unsettled,
        })

    return (
        bucketed_runs(docs, buckets)
        .groupBy("bucket")
        .applyInPandas(gather, "id long, text_hash long, first long, shape int, unsettled boolean")
    )


def multikey_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of suffixes given as rows of numbers, and where a new value
    starts in it.  Each further number only orders the suffixes that the ones
    before it left tied."""
    order = np.argsort(words[:, 0])
    new = np.r_[True, np.diff(words[order, 0]) != 0]
    for column in range(1, words.shape[1]):
        tied = np.flatnonzero(~new | np.r_[~new[1:], False])
        if not len(tied):
            break
        group, key = np.cumsum(new)[tied], words[order[tied], column]
        inner = np.lexsort((key, group))
        order[tied] = order[tied][inner]
        key = key[inner]
        new[tied] |= np.r_[True, (key[1:] != key[:-1]) | (group[1:] != group[:-1])]
    return order, new


def compare_suffixes(runs: pd.DataFrame) -> pd.DataFrame:
    """Repeated stretches among runs sorted by their leading bytes.

    Passages under the first and the last lead that no smaller id here has
    are returned with their text: other buckets may hold them too.
    """
    count = runs["shape"].to_numpy() & 63
    data = np.frombuffer(b"".join(runs["run"]) + bytes(8), np.uint8)
    length = count + PASSAGE - 1
    start = np.repeat(np.cumsum(length) - length, count)
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = start + inside
    window = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)[at]
    padded = np.zeros((len(at), -(-PASSAGE // 8) * 8), np.uint8)
    padded[:, :PASSAGE] = window
    order, new = multikey_order(padded.view(">u8").astype(np.uint64))
    ids = np.repeat(runs["id"].to_numpy(), count)
    group = np.flatnonzero(new)
    earliest = np.minimum.reduceat(ids[order], group)
    repeated = np.empty(len(at), bool)
    repeated[order] = ids[order] > np.repeat(earliest, np.diff(np.r_[group, len(at)]))
    lead = runs["lead"]
    outer = np.repeat(((lead == lead.iloc[0]) | (lead == lead.iloc[-1])).to_numpy(), count)
    row = np.repeat(np.arange(len(runs)), count)
    same_run = np.r_[False, row[1:] == row[:-1]]
    begins = np.flatnonzero(repeated & ~(same_run & np.r_[False, repeated[:-1]]))
    ends = np.flatnonzero(repeated & ~np.r_[same_run[1:] & repeated[1:], False])
    open_at = np.flatnonzero(outer & ~repeated)
    picked = np.r_[begins, open_at]
    return pd.DataFrame({
        "id": ids[picked],
        "text_hash": runs["text_hash"].to_numpy()[row[picked]],
        "first": runs["first"].to_numpy()[row[picked]] + inside[picked],
        "shape": np.r_[ends - begins + 1, np.ones(len(open_at), np.int64)].astype(np.int32),
        "passage": [None] * len(begins) + [window[i].tobytes() for i in open_at],
    })


def _run_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per run with its bytes and the bytes that lead from its anchor."""
    for batch in batches:
        if batch.empty:
            continue
        runs_per_text = batch["first"].map(len)
        first, shape = np.concatenate(batch["first"]), np.concatenate(batch["shape"])
        text = np.repeat(np.arange(len(batch)), runs_per_text).tolist()
        data = batch["data"].tolist()
        anchor, end = first + (shape >> 6), first + (shape & 63) + PASSAGE - 1
        yield pd.DataFrame({
            "lead": [data[t][a : a + SEED] for t, a in zip(text, anchor.tolist())],
            "id": np.repeat(batch["id"].to_numpy(), runs_per_text),
            "text_hash": np.repeat(batch["text_hash"].to_numpy(), runs_per_text),
            "first": first,
            "shape": shape,
            "run": [data[t][a:b] for t, a, b in zip(text, first.tolist(), end.tolist())],
        })


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield compare_suffixes(batch)


def repeated_stretches(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``id, text_hash, first, count`` of stretches of ``count`` neighbouring
    passages that start at byte ``first`` and that a smaller id has too."""
    spark = docs.sparkSession
    folder = work_dir(spark, "passages")
    settled_runs(docs, bucket_bytes).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    per_text = (
        runs.where("unsettled")
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("first", "shape")).alias("runs"))
    )
    (
        docs.join(per_text, ["id", "text_hash"])
        .select("id", "text_hash", "data", "runs.first", "runs.shape")
        .mapInPandas(_run_texts, "lead binary, id long, text_hash long, first long, shape int, run binary")
        .repartitionByRange("lead", "id")
        .sortWithinPartitions("lead", "id")
        .mapInPandas(_compared, "id long, text_hash long, first long, shape int, passage binary")
        .write.parquet(f"{folder}/compared")
    )
    compared = spark.read.parquet(f"{folder}/compared")
    outer = compared.where("passage is not null")
    earliest = outer.groupBy("passage").agg(F.min("id").alias("earliest"))
    across = outer.join(earliest, "passage").where("id > earliest")
    stretch = ["id", "text_hash", "first", F.col("shape").bitwiseAND(63).alias("count")]
    return (
        runs.where("not unsettled").select(*stretch)
        .union(compared.where("passage is null").select(*stretch))
        .union(across.select(*stretch))
    )


def _without(data: pd.Series, first: pd.Series, count: pd.Series) -> pd.DataFrame:
    spans, kept = [], []
    for text, starts, counts in zip(data, first, count):
        if starts is None or not len(starts):
            spans.append([])
            kept.append(text)
            continue
        edge = np.zeros(len(text) + 1, np.int64)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + counts + PASSAGE - 1, -1)
        gone = np.cumsum(edge)[:-1] > 0
        turns = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
        spans.append([{"start": a, "end": b} for a, b in turns.tolist()])
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
    return pd.DataFrame({"spans": spans, "kept": kept})


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Every row with the bytes left after removing repeated passages.

    Removed is each byte covered by a ``PASSAGE``-byte string that also
    starts in a document with a smaller id.  Strings are judged on the input;
    they may overlap and begin inside a character, so what is left is bytes.

    Returns one row per input row: the id column (a whole number), ``n_bytes``,
    ``spans`` (the removed byte ranges) and ``kept``.  NULL texts count as
    empty; texts under ``PASSAGE`` bytes stay whole.  Rows without an id stay
    whole and remove nothing from others; rows of one id remove nothing from
    each other.  An empty table gives an empty result.

    ``bucket_bytes`` of text share one task while runs are matched.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(data).alias("text_hash"), data.alias("data"))
    stretches = (
        repeated_stretches(rows.where("id is not null"), bucket_bytes)
        .groupBy("id", "text_hash")
        .agg(F.collect_list(F.struct("first", "count")).alias("gone"))
    )
    without = F.pandas_udf(_without, "spans array<struct<start:long,end:long>>, kept binary")
    cut = without("data", "gone.first", "gone.count")
    return (
        rows.join(stretches, ["id", "text_hash"], "left")
        .select("id", F.octet_length("data").cast("long").alias("n_bytes"), cut.alias("cut"))
        .select(F.col("id").alias(id_col), "n_bytes", "cut.spans", "cut.kept")
    )
