"""Corpus jobs over a folder of tables, each with its production settings.

Every function takes ``(spark, folder)``, reads whole tables from it and
returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.chat_format import format_conversations, learnt_text, turns_of
from reelhouse.llm.conversation_repair import repair_conversations
from reelhouse.llm.decontamination import benchmark_overlap
from reelhouse.llm.exact_duplicates import exact_duplicates
from reelhouse.llm.licenses import with_licenses
from reelhouse.llm.manifest import folded_root, merkle_manifest
from reelhouse.llm.near_duplicates import simhash_near_duplicates
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.personal_data import KINDS, listed, personal_data
from reelhouse.llm.quality import fit_quality, with_quality
from reelhouse.llm.repeated_passages import without_repeated_passages
from reelhouse.llm.sharding import shard_documents
from reelhouse.llm.toxicity import fit_toxicity, with_toxicity
from reelhouse.operators.components import connected_components
from reelhouse.session import work_dir

SHARDS = 24
SEQUENCE_BYTES = 8192
KEEP_FROM = 0.3
TOXIC_ABOVE = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group: shingles of four words,
    at most four differing bits."""
    return simhash_near_duplicates(
        _table(spark, folder, "documents"), shingle_words=4, max_bits=4
    )


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each text: the one with the largest id."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: how many spans of each shape, a digest
    of their places, and the places of all spans, discovered ones included."""
    found = personal_data(_table(spark, folder, "documents"))
    kinds = F.col("shaped.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("shaped")), 256).alias("base_sha256"),
        listed(F.concat("shaped", "discovered")).alias("spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, with the places of their texts."""
    found = with_licenses(_table(spark, folder, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("licenses.license")).alias("names"), "licenses")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because a document with a smaller id
    holds the same 50 bytes, and a digest of what is left."""
    return without_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes; ``slot`` is the place in the shard.
    The slot map is stored under a new folder of the shared work folder."""
    placed = shard_documents(
        _table(spark, folder, "documents"), SHARDS, f"{work_dir(spark, 'shards')}/slot_map"
    )
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 13-word passages of benchmark items;
    contaminated from a twentieth of the words."""
    found = benchmark_overlap(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window_words=13
    )
    items = F.col("overlap.items")
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.  A fifth of the ids is never learnt
    from; ``predicted`` is 1 from a score of 0.3."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return with_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the chain's probabilities: low quality first, then
    toxic, the two judgements that the labels hold."""
    labels = _table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    chain = fit_toxicity(_table(spark, folder, "documents"), labels, ("low_quality", "toxic"))
    return with_toxicity(docs, chain)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each category, and whether the document is toxic."""
    return toxicity_scores(spark, _table(spark, folder, "documents"), folder).select(
        "doc_id",
        F.col("toxicity.low_quality").alias("low_quality_probability"),
        F.col("toxicity.toxic").alias("toxic_probability"),
        (F.col("toxicity.toxic") > TOXIC_ABOVE).alias("toxic"),
    )


def _folded(text: Column) -> Column:
    """The same for texts equal but for case and blanks."""
    return F.md5(F.regexp_replace(F.lower(F.trim(text)), "\\s+", " "))


def packed(docs: DataFrame) -> DataFrame:
    """Sequences of 8192 bytes for a byte-level model: a document's UTF-8
    bytes and one end mark.  Texts equal but for case and blanks are one
    duplicate cluster; near copies are taken to be gone."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return pack_documents(
        docs, SEQUENCE_BYTES, length=F.octet_length(text) + 1, source=F.col("source"), cluster=_folded(text)
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document piece with its training sequence.  Near copies
    are one duplicate cluster, with texts equal but for case and blanks."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        "source",
        "text",
        (F.octet_length(text) + 1).alias("length"),
        _folded(text).alias("folded"),
        F.monotonically_increasing_id().alias("row"),  # ids may be missing or repeated
    )
    near = simhash_near_duplicates(
        docs, id_col="row", shingle_words=4, max_bits=4, keep=("doc_id", "source", "length", "folded")
    )
    # fingerprints tell apart capitals beyond A-Z
    links = (
        near.groupBy("folded")
        .agg(F.min("component_id").alias("left"), F.collect_set("component_id").alias("all"))
        .select("left", F.explode("all").alias("right"))
    )
    clusters = connected_components(links)
    rows = near.join(clusters, near["component_id"] == clusters["node"], "left")
    return pack_documents(
        rows,
        SEQUENCE_BYTES,
        length=F.col("length"),
        source=F.col("source"),
        cluster=F.coalesce("component", "component_id"),
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text per
    conversation; ``conversations`` also names those without turns."""
    text = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, conversations).select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        "audit",
        F.sha2(F.array_join(text, "\n"), 256).alias("repaired_sha256"),
    )


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read back from its text: of all
    turns, and of what a model learns from."""
    line = F.lit("\n")
    texts = F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line))
    return (
        format_conversations(events)
        .withColumn("turns", turns_of(F.col("formatted")))
        .withColumn("learnt", learnt_text(F.col("formatted"), F.col("loss_mask")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(texts, ""), 256).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def verified_documents(docs: DataFrame, leaf: Column, claimed_leaf: Column) -> DataFrame:
    """Each document's place in the manifest made of ``leaf``, and whether the
    hash that is claimed for it now leads to the manifest's root."""
    manifest = merkle_manifest(docs.withColumn("claimed_leaf", claimed_leaf), leaf, keep=("claimed_leaf",))
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    return (
        manifest.withColumn("folded_root", folded_root(F.col("claimed_leaf"), F.col("proof")))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
