"""Each report equals its SQL statement of the same question, run in DuckDB."""

from __future__ import annotations

import pytest

from reelhouse.plans import reports as r
from tests.compare import assert_same, duck

CASES = [
    (r.films_per_category, r.FILMS_PER_CATEGORY_SQL),
    (r.rentals_per_actor_name, r.RENTALS_PER_ACTOR_NAME_SQL),
    (r.top_revenue_category, r.TOP_REVENUE_CATEGORY_SQL),
    (r.revenue_per_category, r.REVENUE_PER_CATEGORY_SQL),
    (r.category_revenue_share, r.CATEGORY_REVENUE_SHARE_SQL),
    (r.films_without_copies, r.FILMS_WITHOUT_COPIES_SQL),
    (r.children_top3_first_names, r.CHILDREN_TOP3_FIRST_NAMES_SQL),
    (r.rented_hours_by_city_category, r.RENTED_HOURS_BY_CITY_CATEGORY_SQL),
    (r.top_category_rented_hours, r.TOP_CATEGORY_RENTED_HOURS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, tables_dir, report, sql):
    assert_same(report(spark, tables_dir), duck(tables_dir), sql)


def test_reports_read_a_kept_current_state_table(spark, tables_dir, scratch_dir):
    from reelhouse.plans.current_rentals import merge_rentals, read_current_rentals
    from reelhouse.sources.tables import RentalTables, read_table

    merge_rentals(spark, f"{scratch_dir}/current", read_table(spark, tables_dir, "rentals"))
    names = ["films", "inventory", "film_categories", "categories", "payments", "rentals"]
    frames = {n: read_table(spark, tables_dir, n) for n in names}
    frames["current_rentals"] = read_current_rentals(spark, f"{scratch_dir}/current")
    kept = RentalTables(spark, frames=frames)
    assert_same(r.top_revenue_category(kept), duck(tables_dir), r.TOP_REVENUE_CATEGORY_SQL)
    assert_same(r.revenue_per_category(kept), duck(tables_dir), r.REVENUE_PER_CATEGORY_SQL)


def test_renters_active_inactive_per_city(spark):
    """Two cities of one name, a city without renters, an unknown address, an
    address without a city and a NULL flag; all rows are made up."""
    from reelhouse.sources.tables import RentalTables

    frames = {
        "cities": spark.createDataFrame([(1, "Alba"), (2, "Alba"), (3, "Brno")], "city_id long, city string"),
        "addresses": spark.createDataFrame([(10, 1), (11, 1), (20, 2), (40, None)], "address_id long, city_id long"),
        "renters": spark.createDataFrame(
            [(1, 10, 1), (2, 10, 0), (3, 11, 1), (4, 20, 0), (5, 20, None), (6, 99, 1), (7, None, 0), (8, 40, 1)],
            "customer_id long, address_id long, active int",
        ),
    }
    rows = r.renters_active_inactive_per_city(RentalTables(spark, frames=frames)).collect()
    assert sorted(map(tuple, rows)) == [(1, "Alba", 2, 1), (2, "Alba", 0, 1), (3, "Brno", 0, 0)]


def test_source_query_scan(spark, tables_dir):
    from reelhouse.plans.source_queries import SOURCE_QUERY_SCAN_SQL, source_query_scan

    got = source_query_scan(spark, tables_dir)
    assert got.columns == ["city_id", "city", "country", "addresses_in_use", "renters", "active_renters"]
    assert_same(got, duck(tables_dir), SOURCE_QUERY_SCAN_SQL)
