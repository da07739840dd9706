"""Benchmark passages inside documents.

A prefix-filtered set join.  Each window of a benchmark item is a set of
words that must all occur; ordered by rarity in the corpus, its rarest word
alone is the prefix that any document with the window has to share.  Only
documents with such a word are looked at further: the word's place fixes
where the window would lie, the document's ends bound it, and its words are
then compared one by one.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import work_dir

# Digits, letters (lower-cased) and every byte of a non-ASCII character form
# words; everything else separates them.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
FOUND = "n_words long, hit array<struct<start:int,end:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def item_windows(text: str | None, window_words: int) -> set[bytes]:
    """The distinct windows of an item, words separated by blanks."""
    words = words_of(text)
    return {
        b" ".join(words[at : at + window_words])
        for at in range(max(1, len(words) - window_words + 1) if words else 0)
    }


def stored_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Each distinct ``window`` of all items with the ``items`` that hold it, cut
    in tasks and stored in the shared work folder."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(w, str(i)) for i, text in zip(batch["item_id"], batch["text"]) for w in item_windows(text, window_words)]
            yield pd.DataFrame(found, columns=["window", "item_id"])

    path = f"{work_dir(items.sparkSession, 'benchmark')}/windows"
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    (
        texts.mapInPandas(cut, "window binary, item_id string")
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
        .write.parquet(path)
    )
    return items.sparkSession.read.parquet(path)


def word_rarity(docs: DataFrame, text_col: str, vocabulary: frozenset[bytes]) -> Counter:
    """In how many documents each vocabulary word occurs, over all rows."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(shared.value.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}, columns=["word", "n"])

    counts = (
        docs.select(F.col(text_col).alias("text"))
        .mapInPandas(count, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return Counter({bytes(r["word"]): r["n"] for r in counts.collect()})  # vocabulary-sized


def find_windows(words: list[bytes], index: dict[bytes, list]) -> tuple[list[tuple[int, int]], list[str]]:
    """Merged word ranges covered by windows, and the items they come from.
    ``index``: rarest word -> (its place in the window, window, item ids)."""
    if index.keys().isdisjoint(words):
        return [], []
    spans, items = [], set()
    for at, word in enumerate(words):
        for place, window, ids in index.get(word, ()):
            start = at - place
            if start < 0 or start + len(window) > len(words):
                continue
            if tuple(words[start : start + len(window)]) == window:
                spans.append((start, start + len(window)))
                items.update(ids)
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged, sorted(items)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 13,
    block_bytes: int = 8 << 20,
    least_share: float = 0.05,
) -> DataFrame:
    """``docs`` with one more column ``overlap``: ``n_words``, ``n_hit``,
    ``items`` (ids as strings, sorted) and ``contaminated``.

    A window is ``window_words`` consecutive words of an item, or the whole
    item if it has fewer.  A document word inside any occurrence of a window
    is hit; a document is contaminated when at least ``least_share`` of its
    words are, and at least one.

    The benchmark is the query set: its windows are taken in blocks of about
    ``block_bytes``, each sent to the tasks whole, and the documents are read
    twice per block and never shuffled.  NULL and empty texts have no words and are
    never contaminated; items without words match nothing; repeated items
    count once per id.  An empty benchmark hits nothing.
    """
    windows = stored_windows(
        benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")), window_words
    )
    total = windows.agg(F.sum(F.octet_length("window") + F.octet_length(F.array_join("items", ",")))).first()[0] or 0
    blocks = math.ceil(total / block_bytes)
    found = []
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()  # about block_bytes
        index = {tuple(bytes(r["window"]).split()): r["items"] for r in rows}
        rarity = word_rarity(docs, text_col, frozenset(itertools.chain.from_iterable(index)))
        found.append(_scan(docs, _by_rarest_word(index, rarity))(F.col(text_col)))
    if not found:
        found.append(_scan(docs, {})(F.col(text_col)))
    base = docs.withColumn("overlap", F.array(*found))
    hit = F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    F.flatten(F.col("overlap.hit")),
                    lambda span: F.sequence(span["start"], span["end"] - 1),
                )
            )
        )
    ).cast("long")
    n_words = F.col("overlap")[0]["n_words"]
    return base.withColumn(
        "overlap",
        F.struct(
            n_words.alias("n_words"),
            hit.alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.col("overlap.items")))).alias("items"),
        ),
    ).withColumn(
        "overlap",
        F.col("overlap").withField(
            "contaminated",
            (F.col("overlap.n_hit") > 0)
            & (F.col("overlap.n_hit") >= F.lit(str(least_share)).cast("decimal(9,6)") * F.col("overlap.n_words")),
        ),
    )


def _by_rarest_word(windows: dict[tuple, list], rarity: Counter) -> dict[bytes, list]:
    index: dict[bytes, list] = defaultdict(list)
    for window, ids in windows.items():
        place = min(range(len(window)), key=lambda i: (rarity[window[i]], window[i], i))
        index[window[place]].append((place, window, tuple(ids)))
    return dict(index)


def _scan(docs: DataFrame, index: dict[bytes, list]):
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = words_of(text)
            spans, items = find_windows(words, shared.value)
            out.append((len(words), [{"start": a, "end": b} for a, b in spans], items))
        return pd.DataFrame(out, columns=["n_words", "hit", "items"])

    return scan
