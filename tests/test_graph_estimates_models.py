"""Costar graph against brute force, estimates against exact answers, and
the learned scores on held-out data."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import costars, estimates
from reelhouse.sources.tables import RentalTables
from tests.compare import assert_same, duck


def _links(con):
    return con.execute("select distinct actor_id, film_id from film_actors").fetchall()


def test_costar_pairs(spark, tables_dir):
    assert_same(costars.actor_costar_pairs(spark, tables_dir), duck(tables_dir),
                costars.ACTOR_COSTAR_PAIRS_SQL)


def test_components_match_union_find(spark, tables_dir):
    links = _links(duck(tables_dir))
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_film = defaultdict(list)
    for actor, film in links:
        by_film[film].append(actor)
        find(actor)
    for actors in by_film.values():
        for other in actors[1:]:
            ra, rb = find(actors[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for actor in parent:
        groups[find(actor)].append(actor)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.actor_id: (r.component_id, r.component_size)
           for r in costars.actor_costar_components(spark, tables_dir).collect()}
    assert got == want


def test_separation_matches_bfs(spark, tables_dir):
    links = _links(duck(tables_dir))
    films_of, actors_of = defaultdict(set), defaultdict(set)
    for actor, film in links:
        films_of[actor].add(film)
        actors_of[film].add(actor)
    source = max(films_of, key=lambda a: len(films_of[a]))
    hops = {source: 0}
    queue = deque([source])
    while queue:
        a = queue.popleft()
        for f in films_of[a]:
            for b in actors_of[f]:
                if b not in hops:
                    hops[b] = hops[a] + 1
                    queue.append(b)
    got = {r.actor_id: r.hops
           for r in costars.actor_separation(spark, tables_dir, source_actor=source).collect()}
    assert got == hops


def test_separation_of_unlinked_actor(spark, tables_dir):
    got = costars.actor_separation(spark, tables_dir, source_actor=-5).collect()
    assert [(r.actor_id, r.hops) for r in got] == [(-5, 0)]


def _chain(spark, actors: int) -> RentalTables:
    """Made-up cast list: film i links actor i and actor i+1, so the graph
    is one path of ``actors`` actors."""
    rows = [(a, f, dt.datetime(2020, 1, 1)) for f in range(actors - 1) for a in (f, f + 1)]
    links = spark.createDataFrame(rows, "actor_id bigint, film_id bigint, last_update timestamp")
    return RentalTables(spark, frames={"film_actors": links})


def test_components_of_a_long_path_run_to_the_end(spark):
    got = costars.actor_costar_components(_chain(spark, 14)).collect()
    assert {(r.component_id, r.component_size) for r in got} == {(0, 14)}
    assert len(got) == 14


def test_components_cut_short_raise(spark):
    with pytest.raises(RuntimeError):
        costars.actor_costar_components(_chain(spark, 14), max_rounds=3)


def test_separation_along_a_path(spark):
    got = {r.actor_id: r.hops for r in costars.actor_separation(_chain(spark, 14), source_actor=0).collect()}
    assert got == {a: a for a in range(14)}
    near = {r.actor_id: r.hops
            for r in costars.actor_separation(_chain(spark, 14), source_actor=0, max_hops=3).collect()}
    assert near == {0: 0, 1: 1, 2: 2, 3: 3}


def test_distinct_renters_within_five_percent(spark, tables_dir):
    exact = dict(duck(tables_dir).execute(estimates.APPROX_DISTINCT_RENTERS_EXACT_SQL).fetchall())
    got = {r.film_id: r.renters
           for r in estimates.approx_distinct_renters_per_film(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for film, n in exact.items():
        assert abs(got[film] - n) <= 0.05 * n, (film, got[film], n)


def test_quantile_ranks_within_one_percent(spark, tables_dir):
    rows = duck(tables_dir).execute(estimates.RENTAL_HOURS_BY_CATEGORY_SQL).fetchall()
    values = defaultdict(list)
    for name, h in rows:
        values[name].append(h)
    got = estimates.approx_rental_hours_quantiles(spark, tables_dir).collect()
    assert {r.category_name for r in got} == set(values)
    for r in got:
        hs = sorted(values[r.category_name])
        n = len(hs)
        assert r.rentals == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = sum(1 for h in hs if h < v - 1e-9)
            hi = sum(1 for h in hs if h <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.category_name, q)


def _made_up_store(spark, n_renters=400, n_films=40, seed=3):
    """Made-up store for the test: inactive renters rent rarely and long ago,
    active ones often and recently; renters in two taste groups rent films
    of their own group."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    renters, rentals, inventory, payments = [], [], [], []
    for f in range(n_films):
        inventory.append((f, f, 1, base))
    rid = pid = 0
    for c in range(n_renters):
        active = 1 if c % 2 == 0 else 0
        renters.append((c, 1, "A", "B", None, c, active, base - dt.timedelta(days=400), base))
        group = c % 4 < 2
        n = rnd.randint(15, 25) if active else rnd.randint(1, 4)
        for _ in range(n):
            days_ago = rnd.randint(0, 30) if active else rnd.randint(120, 300)
            start = base - dt.timedelta(days=days_ago)
            film = rnd.randrange(0, n_films // 2) if group else rnd.randrange(n_films // 2, n_films)
            rentals.append((rid, start, film, c, start + dt.timedelta(days=2), 1, start))
            payments.append((pid, c, 1, rid, 2, start))
            rid += 1
            pid += 1
    frames = {
        "renters": spark.createDataFrame(renters, "customer_id bigint, store_id bigint, first_name string, last_name string, email string, address_id bigint, active int, create_date timestamp_ntz, last_update timestamp_ntz"),
        "rentals": spark.createDataFrame(rentals, "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, return_date timestamp_ntz, staff_id int, last_update timestamp_ntz"),
        "inventory": spark.createDataFrame(inventory, "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz"),
        "films": spark.createDataFrame([(f, f"FILM {f}") for f in range(n_films)], "film_id bigint, title string"),
        "payments": spark.createDataFrame(payments, "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount int, payment_date timestamp_ntz").withColumn("amount", F.col("amount").cast("decimal(5,2)")),
    }
    return RentalTables(spark, frames=frames)


def test_distinct_renter_sketch_is_close(spark, tables_dir):
    exact = dict(duck(tables_dir).execute(estimates.APPROX_DISTINCT_RENTERS_EXACT_SQL).fetchall())
    got = {r.film_id: r.renters for r in estimates.approx_distinct_renters_per_film(
        spark, tables_dir, relative_sd=0.01).collect()}
    assert set(got) == set(exact)
    total_error = sum(abs(got[f] - n) for f, n in exact.items())
    assert total_error <= 0.02 * sum(exact.values())
