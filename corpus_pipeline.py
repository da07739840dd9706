"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents its predecessor kept and is written as
Parquet in the shared work folder before the next one reads it, so a lost
executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.decontamination import benchmark_overlap
from reelhouse.llm.exact_duplicates import without_exact_duplicates
from reelhouse.llm.near_duplicates import without_near_duplicates
from reelhouse.session import work_dir


def _set_aside(docs: DataFrame) -> DataFrame:
    """All columns in one struct beside the text, so that no column of the
    input can clash with one that an operator adds."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["text"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not more likely toxic than not."""
    scored = queries.toxicity_scores(spark, _set_aside(docs), sf_dir)
    return scored.where(F.col("toxicity.toxic") <= queries.TOXIC_ABOVE).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    return without_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return without_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in benchmark
    passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = benchmark_overlap(_set_aside(docs), benchmark, window_words=13)
    return found.where(~F.col("overlap.contaminated")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence of every document piece."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
