"""Reports on the catalogue and the people in it: films, categories, cast,
cities and renters.

Groups that are returned as lists (ids sharing a title, an e-mail or a
folded category name) are first narrowed to the keys held at least twice,
so only the rows of those keys are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.predicates import starts_with_a_or_has_dash
from reelhouse.functions.text import folded, spaced_label
from reelhouse.operators.dedupe import distinct_rows
from reelhouse.operators.joins import unmatched
from reelhouse.sources.tables import RentalTables, on_tables


def _keys_held_twice(df: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in two or more rows.

    The counting is a map-side-combined aggregate; only the keys that repeat
    are joined back, so a key held once never travels with its row twice.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return df.join(repeated.select(key), key, "left_semi")


@on_tables
def films_with_categories(t: RentalTables) -> DataFrame:
    """Every film with each distinct category linked to it.

    A film with no link gives one row with NULL category; a link to an
    unknown category keeps its id with a NULL name.  Links of unknown films
    play no part.
    """
    categories = t.categories.select("category_id", F.col("name").alias("category_name"))
    return (
        t.films.select("film_id", "title")
        .join(t.category_links, "film_id", "left")
        .join(categories, "category_id", "left")
        .select("film_id", "title", "category_id", "category_name")
    )


FILMS_WITH_CATEGORIES_SQL = """
select f.film_id, f.title, fc.category_id, c.name as category_name
from films f
left join (select distinct film_id, category_id from film_categories) fc on fc.film_id = f.film_id
left join categories c on c.category_id = fc.category_id
"""


@on_tables
def film_cast_counts(t: RentalTables) -> DataFrame:
    """Per film, the rows of ``film left join cast left join actors`` and
    how many of them carry a first name.

    The cast is counted per film before meeting ``films``; a film without
    cast then has one joined row (cast_rows 1) and named_rows 0.
    """
    per_film = (
        t.cast_links.join(t.actors.select("actor_id", "first_name"), "actor_id", "left")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count("first_name").alias("named"))
    )
    return t.films.select("film_id").join(per_film, "film_id", "left").select(
        "film_id",
        F.coalesce(F.col("n"), F.lit(1)).cast("bigint").alias("cast_rows"),
        F.coalesce(F.col("named"), F.lit(0)).cast("bigint").alias("named_rows"),
    )


FILM_CAST_COUNTS_SQL = """
select f.film_id, count(*) as cast_rows, count(a.first_name) as named_rows
from films f
left join (select distinct actor_id, film_id from film_actors) fa on fa.film_id = f.film_id
left join actors a on a.actor_id = fa.actor_id
group by f.film_id
"""


@on_tables
def actor_full_names(t: RentalTables) -> DataFrame:
    """Every actor labelled 'FIRST LAST', a missing part as empty text."""
    return t.actors.select("actor_id", spaced_label("first_name", "last_name").alias("full_name"))


ACTOR_FULL_NAMES_SQL = """
select actor_id, concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) as full_name
from actors
"""


@on_tables
def cities_a_or_dash(t: RentalTables) -> DataFrame:
    """Cities whose upper-cased name starts with 'A' or whose name has '-'."""
    return t.cities.where(starts_with_a_or_has_dash("city")).select("city_id", "city")


CITIES_A_OR_DASH_SQL = """
select city_id, city from cities where upper(city) like 'A%' or city like '%-%'
"""


@on_tables
def whole_row_distinct_links(t: RentalTables) -> DataFrame:
    """The film-actor links with exact repeated rows removed."""
    return distinct_rows(t.film_actors.select("actor_id", "film_id", "last_update"))


WHOLE_ROW_DISTINCT_LINKS_SQL = """
select distinct actor_id, film_id, last_update from film_actors
"""


@on_tables
def shared_titles(t: RentalTables) -> DataFrame:
    """Titles (compared exactly) carried by two or more films, with their ids."""
    films = _keys_held_twice(t.films.select("title", "film_id"), "title")
    return films.groupBy("title").agg(
        F.count(F.lit(1)).alias("film_count"),
        F.array_sort(F.collect_list("film_id")).alias("film_ids"),
    )


SHARED_TITLES_SQL = """
select title, count(*) as film_count, list(film_id order by film_id) as film_ids
from films group by title having count(*) >= 2
"""


@on_tables
def category_name_variants(t: RentalTables) -> DataFrame:
    """Category names that differ only by case or surrounding blanks.

    The folded name trims Unicode white space and lower-cases.  Ids are
    listed ascending and the stored names in the same order.
    """
    cats = t.categories.select(
        folded("name").alias("folded_name"), F.struct("category_id", "name").alias("c")
    )
    grouped = _keys_held_twice(cats, "folded_name").groupBy("folded_name").agg(
        F.array_sort(F.collect_list("c")).alias("cs")
    )
    return grouped.select(
        "folded_name",
        F.transform("cs", lambda c: c["category_id"]).alias("category_ids"),
        F.transform("cs", lambda c: c["name"]).alias("names"),
    )


CATEGORY_NAME_VARIANTS_SQL = """
select lower(trim(name)) as folded_name,
       list(category_id order by category_id) as category_ids,
       list(name order by category_id) as names
from categories group by 1 having count(*) >= 2
"""


@on_tables
def films_per_special_feature(t: RentalTables) -> DataFrame:
    """Films and their copies per special feature.

    A feature listed twice by one film counts once for it; films with a
    NULL or empty list give nothing.  Copies are counted per film first.
    """
    features = t.films.select(
        "film_id", F.explode(F.array_distinct("special_features")).alias("feature")
    )
    copies = t.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        features.join(copies, "film_id", "left")
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("film_count"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("copy_count"),
        )
    )


FILMS_PER_SPECIAL_FEATURE_SQL = """
with feats as (
    select distinct film_id, unnest(special_features) as feature from films
),
copies as (select film_id, count(*) as copies from inventory group by film_id)
select feature, count(*) as film_count, coalesce(sum(copies), 0)::bigint as copy_count
from feats left join copies using (film_id)
group by feature
"""


@on_tables
def renters_sharing_email(t: RentalTables) -> DataFrame:
    """E-mail addresses held by two or more renters, compared after trimming
    surrounding white space and lower-casing; NULL and empty are ignored."""
    emails = t.renters.select(folded("email").alias("email"), "customer_id").where(
        F.col("email").isNotNull() & (F.col("email") != "")
    )
    return _keys_held_twice(emails, "email").groupBy("email").agg(
        F.count(F.lit(1)).alias("renter_count"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
    )


RENTERS_SHARING_EMAIL_SQL = """
with e as (
    select lower(trim(email)) as email, customer_id from renters
    where email is not null and trim(email) <> ''
)
select email, count(*) as renter_count, list(customer_id order by customer_id) as customer_ids
from e group by email having count(*) >= 2
"""


@on_tables
def renters_without_rentals(t: RentalTables) -> DataFrame:
    """Renters whose customer_id appears in no rentals row."""
    return unmatched(
        t.renters.select("customer_id", "store_id", "first_name", "last_name", "active"),
        t.rentals,
        "customer_id",
    )


RENTERS_WITHOUT_RENTALS_SQL = """
select customer_id, store_id, first_name, last_name, active
from renters c
where not exists (select 1 from rentals r where r.customer_id = c.customer_id)
"""
