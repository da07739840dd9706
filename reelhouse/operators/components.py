"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_root


def connected_components(
    links: DataFrame, left: str = "left", right: str = "right", max_rounds: int | None = None
) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` holds one link per row between the nodes in ``left`` and
    ``right`` (any one orderable type).  Returns ``node, component``; a node
    without links to another node gets no row, NULL ends are ignored.

    Alternating star contraction: hang every node's larger neighbours, then
    its smaller ones, on the smallest neighbour.  Long chains halve each
    time, so the number of rounds grows with the logarithm of the group size
    and not with its diameter.  Each round is checkpointed in the session's
    shared checkpoint folder; a lost executor costs one round.  ``max_rounds``
    (default: no limit) raises an error rather than return unfinished groups.
    """
    shared_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    seen = None
    for done in itertools.count():
        state = edges.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))
        ).first()
        if state == seen or state[0] == 0:
            break
        if max_rounds is not None and done >= max_rounds:
            raise RuntimeError(f"groups still changing after {max_rounds} rounds")
        seen = state
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    lowest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    return (
        edges.join(lowest, edges["low"] == lowest["node"], "left")
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    joined = edges.join(lowest, edges["high"] == lowest["node"])
    others = joined.where(F.col("low") != F.col("lowest")).select(
        F.col("low").alias("high"), F.col("lowest").alias("low")
    )
    return lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low")).union(others).distinct()
