"""Catalogue, activity and revenue reports equal their SQL statements."""

from __future__ import annotations

import pytest

from reelhouse.plans import activity as a
from reelhouse.plans import catalog as c
from reelhouse.plans import revenue as v
from tests.compare import assert_same, duck

CASES = [
    (c.films_with_categories, c.FILMS_WITH_CATEGORIES_SQL),
    (c.film_cast_counts, c.FILM_CAST_COUNTS_SQL),
    (c.actor_full_names, c.ACTOR_FULL_NAMES_SQL),
    (c.cities_a_or_dash, c.CITIES_A_OR_DASH_SQL),
    (c.whole_row_distinct_links, c.WHOLE_ROW_DISTINCT_LINKS_SQL),
    (c.shared_titles, c.SHARED_TITLES_SQL),
    (c.category_name_variants, c.CATEGORY_NAME_VARIANTS_SQL),
    (c.films_per_special_feature, c.FILMS_PER_SPECIAL_FEATURE_SQL),
    (c.renters_sharing_email, c.RENTERS_SHARING_EMAIL_SQL),
    (c.renters_without_rentals, c.RENTERS_WITHOUT_RENTALS_SQL),
    (a.rental_hours, a.RENTAL_HOURS_SQL),
    (a.rentals_per_day, a.RENTALS_PER_DAY_SQL),
    (a.top_films_by_rentals, a.TOP_FILMS_BY_RENTALS_SQL),
    (a.films_never_rented, a.FILMS_NEVER_RENTED_SQL),
    (a.overdue_open_rentals, a.OVERDUE_OPEN_RENTALS_SQL),
    (a.unpaid_rentals, a.UNPAID_RENTALS_SQL),
    (a.late_arriving_rentals, a.LATE_ARRIVING_RENTALS_SQL),
    (a.rental_hours_by_rating, a.RENTAL_HOURS_BY_RATING_SQL),
    (a.copy_utilization, a.COPY_UTILIZATION_SQL),
    (a.copies_per_film_store, a.COPIES_PER_FILM_STORE_SQL),
    (a.renter_cohort_retention, a.RENTER_COHORT_RETENTION_SQL),
    (a.top3_films_per_category, a.TOP3_FILMS_PER_CATEGORY_SQL),
    (a.actor_rented_hours, a.ACTOR_RENTED_HOURS_SQL),
    (a.staff_workload, a.STAFF_WORKLOAD_SQL),
    (a.store_summary, a.STORE_SUMMARY_SQL),
    (v.revenue_per_renter, v.REVENUE_PER_RENTER_SQL),
    (v.monthly_revenue_by_store, v.MONTHLY_REVENUE_BY_STORE_SQL),
    (v.rentals_paid_more_than_once, v.RENTALS_PAID_MORE_THAN_ONCE_SQL),
    (v.orphan_payments, v.ORPHAN_PAYMENTS_SQL),
    (v.revenue_per_film, v.REVENUE_PER_FILM_SQL),
    (v.revenue_by_country, v.REVENUE_BY_COUNTRY_SQL),
    (a.category_monthly_rentals, a.CATEGORY_MONTHLY_RENTALS_SQL),
    (v.actor_revenue, v.ACTOR_REVENUE_SQL),
    (a.film_availability_gaps, a.FILM_AVAILABILITY_GAPS_SQL),
    (a.store_daily_occupancy, a.STORE_DAILY_OCCUPANCY_SQL),
    (a.renter_rental_gaps, a.RENTER_RENTAL_GAPS_SQL),
    (a.category_rating_mix, a.CATEGORY_RATING_MIX_SQL),
    (v.staff_store_revenue, v.STAFF_STORE_REVENUE_SQL),
    (v.film_rate_vs_paid, v.FILM_RATE_VS_PAID_SQL),
    (a.cross_store_rentals, a.CROSS_STORE_RENTALS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_report_matches_sql(spark, tables_dir, report, sql):
    assert_same(report(spark, tables_dir), duck(tables_dir), sql)


def test_quarantine_matches_sql(spark, tables_dir, scratch_dir):
    got = a.rental_quality_quarantine(spark, tables_dir, out_root=scratch_dir)
    assert_same(got, duck(tables_dir), a.RENTAL_QUALITY_QUARANTINE_SQL)
    clean = spark.read.parquet(f"{scratch_dir}/clean_rentals")
    current = a.rental_hours(spark, tables_dir).count()
    assert clean.count() + got.count() == current


def test_lifetime_value_percentiles_follow_exact_ranks(spark, tables_dir):
    rows = v.renter_lifetime_value(spark, tables_dir).collect()
    by_store: dict = {}
    for r in rows:
        by_store.setdefault(r.store_id, []).append(float(r.total_paid))
    assert len(rows) == duck(tables_dir).execute("select count(*) from renters").fetchone()[0]
    for r in rows:
        amounts = by_store[r.store_id]
        n = len(amounts)
        at_or_below = sum(1 for x in amounts if x <= float(r.total_paid)) / n
        below = sum(1 for x in amounts if x < float(r.total_paid)) / n
        # the percentile lies between the exact shares below and at or below
        assert below * 100 - 2 <= r.store_percentile <= at_or_below * 100 + 1
