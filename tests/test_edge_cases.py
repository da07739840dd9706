"""Small made-up cases of the NULL, tie, distinct and round-trip rules."""

from __future__ import annotations

import datetime as dt


from reelhouse.operators.dedupe import distinct_rows
from reelhouse.operators.ranking import top_n_with_ties, top_one
from reelhouse.plans import reports
from reelhouse.sources.tables import RentalTables

TS = "timestamp_ntz"


def test_null_sum_sorts_first_in_top_one(spark):
    df = spark.createDataFrame([("a", 2), ("b", None), ("c", 1)], "k string, s bigint")
    assert [r.k for r in top_one(df, "s", ["k"]).collect()] == ["b"]


def test_all_tied_at_first_place(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([5, 5, 5, 5, 1])], "k int, c bigint")
    assert top_n_with_ties(df, "c", 3).count() == 4


def test_distinct_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    assert distinct_rows(df).count() == 1


def test_same_row_on_two_dates_stays_twice(spark):
    rows = [("2024-01-01", 5), ("2024-01-02", 5), ("2024-01-02", 5)]
    df = spark.createDataFrame(rows, "load_date string, product_id int")
    assert distinct_rows(df).count() == 2


def _store(spark):
    """Made-up store for the test: city 1 has one active renter and one
    renter with a NULL flag, city 2 nobody; one film in 'Children' whose cast
    lacks first names; one rental still open."""
    t0 = dt.datetime(2024, 1, 1)
    frames = {
        "cities": spark.createDataFrame([(1, "Aden", "X", t0), (2, "A-Z", "Y", t0)],
                                        f"city_id bigint, city string, country string, last_update {TS}"),
        "addresses": spark.createDataFrame([(1, "s", "d", 1, None, "", t0)],
                                           f"address_id bigint, address string, district string, city_id bigint, postal_code string, phone string, last_update {TS}"),
        "renters": spark.createDataFrame([(1, 1, "A", "B", None, 1, 1, t0, t0), (2, 1, "C", "D", None, 1, None, t0, t0)],
                                         f"customer_id bigint, store_id bigint, first_name string, last_name string, email string, address_id bigint, active int, create_date {TS}, last_update {TS}"),
        "films": spark.createDataFrame([(1, "F", None, None, None, None, None, None, t0)],
                                       f"film_id bigint, title string, description string, release_year int, rental_rate decimal(4,2), length_min int, rating string, special_features array<string>, last_update {TS}"),
        "categories": spark.createDataFrame([(1, "Children", t0)], f"category_id bigint, name string, last_update {TS}"),
        "film_categories": spark.createDataFrame([(1, 1, t0)], f"film_id bigint, category_id bigint, last_update {TS}"),
        "actors": spark.createDataFrame([(1, None, "X", t0), (2, None, "Y", t0)],
                                        f"actor_id bigint, first_name string, last_name string, last_update {TS}"),
        "film_actors": spark.createDataFrame([(1, 1, t0), (2, 1, t0)], f"actor_id bigint, film_id bigint, last_update {TS}"),
        "inventory": spark.createDataFrame([(1, 1, 1, t0)], f"inventory_id bigint, film_id bigint, store_id bigint, last_update {TS}"),
        "rentals": spark.createDataFrame([(1, t0, 1, 1, None, 1, t0)],
                                         f"rental_id bigint, rental_date {TS}, inventory_id bigint, customer_id bigint, return_date {TS}, staff_id int, last_update {TS}"),
    }
    return RentalTables(spark, frames=frames)


def test_zero_counts_kept(spark):
    got = {r.city_id: (r.active_count, r.inactive_count)
           for r in reports.renters_active_inactive_per_city(_store(spark)).collect()}
    assert got == {1: (1, 0), 2: (0, 0)}


def test_count_of_null_first_names_is_zero(spark):
    got = [tuple(r) for r in reports.children_top3_first_names(_store(spark)).collect()]
    assert got == [(None, "Children", 0)]


def test_open_rental_hours(spark):
    t = _store(spark)
    by_city = reports.rented_hours_by_city_category(t).collect()
    assert [(r.city, r.rented_hours) for r in by_city] == [("Aden", None)]
    top = reports.top_category_rented_hours(t).collect()
    assert [(r.category_name, r.rented_hours) for r in top] == [("Children", 0.0)]
