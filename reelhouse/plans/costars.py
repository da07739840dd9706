"""The costar graph: actors linked when they appear in the same film.

The graph is kept as the bipartite actor-film link table; it is never
turned into an all-pairs actor table except by ``actor_costar_pairs``,
whose result is the pairs themselves.  Components and distances are found
by iterating joins and aggregations over the links until nothing changes;
each round's result is checkpointed to the session's shared checkpoint
directory, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components
from reelhouse.session import shared_root
from reelhouse.sources.tables import RentalTables, on_tables


@on_tables
def actor_costar_pairs(t: RentalTables, min_shared: int = 2) -> DataFrame:
    """Pairs of actors (actor_a < actor_b) sharing at least ``min_shared``
    distinct films.

    A film with n actors yields its n(n-1)/2 pairs; the join is on film_id,
    and adaptive execution splits a film with an outsized cast over several
    tasks.  Pair counts are combined map-side before the shuffle.
    """
    links = t.cast_links
    a = links.select("film_id", F.col("actor_id").alias("actor_a"))
    b = links.select("film_id", F.col("actor_id").alias("actor_b"))
    return (
        a.join(b, "film_id")
        .where(F.col("actor_a") < F.col("actor_b"))
        .groupBy("actor_a", "actor_b")
        .agg(F.count(F.lit(1)).alias("shared_films"))
        .where(F.col("shared_films") >= min_shared)
    )


ACTOR_COSTAR_PAIRS_SQL = """
with l as (select distinct actor_id, film_id from film_actors)
select a.actor_id as actor_a, b.actor_id as actor_b, count(*) as shared_films
from l a join l b on a.film_id = b.film_id and a.actor_id < b.actor_id
group by 1, 2 having count(*) >= 2
"""


@on_tables
def actor_costar_components(t: RentalTables, max_rounds: int | None = None) -> DataFrame:
    """Connected groups of actors; the group id is its smallest actor_id.

    Every actor is linked to the smallest actor of each of its films, one link
    per cast entry, and the links are contracted in a number of rounds that
    grows with the logarithm of the longest chain.  ``max_rounds`` (default: no
    limit) raises an error rather than return unfinished groups.
    """
    shared_root(t.spark)
    cast = t.cast_links.checkpoint()
    first = cast.groupBy("film_id").agg(F.min("actor_id").alias("first_actor"))
    groups = connected_components(
        cast.join(first, "film_id"), "actor_id", "first_actor", max_rounds=max_rounds
    )
    named = (
        cast.select("actor_id").distinct()
        .join(groups, F.col("actor_id") == F.col("node"), "left")
        .select("actor_id", F.coalesce("component", "actor_id").alias("component_id"))
    )
    sizes = named.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "component_id").select("actor_id", "component_id", "component_size")


@on_tables
def actor_separation(
    t: RentalTables, source_actor: int | None = None, max_hops: int | None = None
) -> DataFrame:
    """Fewest shared-film steps from ``source_actor`` to every reachable
    actor (breadth-first search over the links).  Without a source the
    smallest actor_id in the links is used.  ``max_hops`` (default: no
    limit) stops the search after that many steps, leaving out actors
    further away.

    Each round expands the frontier's films not seen before, then their
    actors not seen before.  Each round's films and actors are checkpointed
    once; what was seen is all rounds' tables together, none written again.
    """
    spark = t.spark
    shared_root(spark)
    links = t.cast_links.checkpoint()
    if source_actor is None:
        source_actor = links.agg(F.min("actor_id")).first()[0]
    start = spark.range(1).select(
        F.lit(source_actor).cast("bigint").alias("actor_id"), F.lit(0).alias("hops")
    )
    visited = start.checkpoint()
    frontier = start
    seen_films = spark.createDataFrame([], "film_id bigint")
    hops = itertools.count(1) if max_hops is None else range(1, max_hops + 1)
    for hop in hops:
        films = (
            links.join(frontier.select("actor_id"), "actor_id", "left_semi")
            .select("film_id")
            .distinct()
            .join(seen_films, "film_id", "left_anti")
            .checkpoint()
        )
        if films.limit(1).count() == 0:
            break
        seen_films = seen_films.unionByName(films)
        frontier = (
            links.join(films, "film_id", "left_semi")
            .select("actor_id")
            .distinct()
            .join(visited.select("actor_id"), "actor_id", "left_anti")
            .withColumn("hops", F.lit(hop))
            .checkpoint()
        )
        if frontier.limit(1).count() == 0:
            break
        visited = visited.unionByName(frontier)
    return visited.select("actor_id", F.col("hops").cast("int").alias("hops"))
