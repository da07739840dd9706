"""Exact duplicates: documents whose texts are byte for byte the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """For every row, the document that stands for its text.

    Texts are grouped by their 128-bit MD5 hash and, inside a hash, by their
    bytes, so texts that only share a hash stay apart.  Copies are combined
    on the map side first: a text that makes up a third of the corpus reaches
    the shuffle once per task.  The decision goes back to the rows by hash,
    without the texts.

    ``keep``: "smallest" or "largest" id of the group stays.

    Returns one row per input row: the id column, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the UTF-8
    text).  A NULL text counts as empty.  Rows without an id never stand for
    others while a row with an id exists; a group of only such rows has a
    NULL ``keep_id`` and all of them are kept.  Rows repeating both id and
    text are one document and get the same answer.  An empty table gives an
    empty result; other columns of ``docs`` are not read.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    groups = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .groupBy(F.md5("text").alias("hash"), "text")
        .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("sha"), "keep_id", "group_size")
    )
    rows = docs.select(
        F.col(id_col).alias("id"), F.md5(text).alias("hash"), F.sha2(text, 256).alias("sha")
    )
    return rows.join(groups, ["hash", "sha"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def without_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one row of each text, all its columns unchanged.

    The row with the smallest or largest id stays; among rows without an id, or
    with the same one, the first or last in the table.  ``docs`` must read the same each
    time, as a stored table does.
    """
    known = F.col(id_col).isNotNull() if keep == "largest" else F.col(id_col).isNull()
    rows = docs.select("*", F.monotonically_increasing_id().alias("table_row"))
    key = F.struct(known, F.col(id_col), F.col("table_row").alias("row"))
    found = exact_duplicates(rows.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", keep)
    dropped = found.where(~F.col("kept")).select(F.col("key.row").alias("table_row"))
    return rows.join(dropped, "table_row", "left_anti").select(*docs.columns)
