"""Duplicates, benchmark overlap, shards and packing against plain Python
versions on small made-up rows, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.decontamination import benchmark_overlap
from reelhouse.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from reelhouse.llm.near_duplicates import simhash_near_duplicates, without_near_duplicates
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.sharding import SlotMap, shard_documents

COLUMNS = "doc_id long, text string, overlap string, fingerprint string"


def corpus(spark, texts, first_id=0):
    return spark.createDataFrame([(first_id + i, t, "clash", None) for i, t in enumerate(texts)], COLUMNS)


def made_up_texts(seed, n):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Über", "the", "the"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(n)]
    for _ in range(n):
        copy = rng.choice(texts).split(" ")
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts + [None, "", " \t", texts[0], texts[0], texts[1].upper(), "x " * 30_000]


def test_exact_duplicates(spark):
    texts = made_up_texts(1, 40)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    found = {tuple(r) for r in exact_duplicates(corpus(spark, texts), keep="largest").collect()}
    assert found == {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    }
    kept = without_exact_duplicates(corpus(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert kept.schema == corpus(spark, texts).schema
    assert exact_duplicates(corpus(spark, texts).limit(0)).count() == 0


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    texts = made_up_texts(2, 150)
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_near_duplicates(corpus(spark, texts)).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(set(prints))
    kept = without_near_duplicates(corpus(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_benchmark_overlap(spark):
    texts = made_up_texts(3, 40)
    word = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(f"i{n}", " ".join(word(t)[n % 7 : n % 7 + 5 + 4 * n])) for n, t in enumerate(texts[:12])] + [("none", None), ("dots", "..."), ("i0", "w1")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {}
    for i, text in enumerate(texts):
        words, hit, ids = word(text), set(), set()
        for item_id, item in items:
            item = word(item)
            size = min(13, len(item))
            for at in range(len(item) - size + 1 if item else 0):
                for start in range(len(words) - size + 1):
                    if words[start] == item[at] and words[start : start + size] == item[at : at + size]:
                        hit.update(range(start, start + size))
                        ids.add(item_id)
        expected[i] = (len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words))
    for block_bytes in (8 << 20, 3000):
        rows = benchmark_overlap(corpus(spark, texts), benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: tuple(r.overlap) for r in rows} == expected
    assert benchmark_overlap(corpus(spark, texts), benchmark.limit(0)).where("overlap.n_hit > 0").count() == 0


def test_shards(spark, scratch_dir):
    texts = made_up_texts(4, 400)
    rows = shard_documents(corpus(spark, texts), 4, f"{scratch_dir}/map").collect()
    assert len(rows) == len(texts)
    places, loads = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8
        places[r.shard].append(r.place)
        loads[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and set(places) == {0, 1, 2, 3}
    assert len({(texts[r.doc_id] or "", r.shard) for r in rows}) == len({t or "" for t in texts})  # copies stay together
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    usual = corpus(spark, texts[:-1])  # without the one text larger than a shard's share
    found = shard_documents(usual, 4, f"{scratch_dir}/usual").groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert max(r.n for r in found) <= 1.02 * min(r.n for r in found)
    stored = SlotMap.load(spark, f"{scratch_dir}/usual")
    again = shard_documents(usual, 5, f"{scratch_dir}/usual", stored=stored)
    sizes = [(r.size, r.shard != stored.shard_of[r.virtual_slot]) for r in again.collect()]
    assert 0 < sum(size for size, moved in sizes if moved) < 0.25 * sum(size for size, _ in sizes)
    assert SlotMap.load(spark, f"{scratch_dir}/usual").version == 2
    assert shard_documents(usual.limit(0), 4, f"{scratch_dir}/none").count() == 0
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (1, "a"), (2, None), (3, "")], "doc_id long, text string")
    rows = shard_documents(odd, 1, f"{scratch_dir}/odd").collect()
    assert sorted(r.place for r in rows) == list(range(6))


def test_packing(spark):
    texts = made_up_texts(5, 200)
    docs = corpus(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 29))
    length = F.length("text")
    rows = pack_documents(docs, 1000, length, F.col("source"), F.lower("text")).collect()
    tokens, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        tokens[r.doc_id] += r.n_tokens
        sequences[r.sequence].append(r)
    assert tokens == {i: max(1, len(t or "")) for i, t in enumerate(texts)}
    for held in sequences.values():
        held.sort(key=lambda r: r.sequence_start)
        for a, b in zip(held, held[1:]):
            assert a.sequence_start + a.n_tokens <= b.sequence_start
        assert held[-1].sequence_start + held[-1].n_tokens <= 1000
        sources = [r.doc_id % 29 for r in held if r.doc_id % 3]
        clusters = [texts[r.doc_id].lower() for r in held if texts[r.doc_id] is not None]
        assert len(set(sources)) == len(sources) and len(set(clusters)) == len(clusters)
    assert pack_documents(docs.limit(0), 1000, length, F.col("source"), F.col("text")).count() == 0


def test_near_copies_are_packed_apart(spark, scratch_dir):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(1000)]
    long = [rng.choice(words) for _ in range(400)]
    texts = [" ".join(long[:i] + ["other"] + long[i + 1 :]) for i in range(0, 400, 50)]
    prints = [fingerprint(t) for t in texts]
    assert all(min((a ^ b).bit_count() for b in prints if b != a) <= 4 for a in prints)
    texts += ["ÄÖÜ É", "äöü  é"]
    rows = [(None if i == 3 else i // 2, t, f"s{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = queries.document_packing(spark, scratch_dir).collect()
    assert len(found) == len(texts)
    near = [r.sequence for r in found if r.n_tokens > 100]
    short = [r.sequence for r in found if r.n_tokens < 100]
    assert len(set(near)) == len(near) == 8 and len(set(short)) == len(short) == 2
