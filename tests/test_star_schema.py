"""The star schema's facts equal their SQL statement, and every key of theirs
has its row in a dimension."""

from __future__ import annotations

from reelhouse.plans import star_schema
from tests.compare import assert_same, duck


def test_facts_and_dimensions(spark, tables_dir, scratch_dir):
    for _ in range(2):  # a second run replaces the first
        facts = star_schema.rental_star_schema(spark, tables_dir, out_root=scratch_dir)
    assert_same(facts, duck(tables_dir), star_schema.RENTAL_STAR_SCHEMA_SQL)
    films = spark.read.parquet(f"{scratch_dir}/films")
    assert films.count() == facts.select("film_id").distinct().dropna().count()
    assert {"title", "categories"} <= set(films.columns)
