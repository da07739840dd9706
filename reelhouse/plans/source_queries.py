"""SQL statements run where the source tables live, read back with the
statement's own column names.

Over JDBC the statement runs inside the database
(``sources.warehouse.read_jdbc_query``): the join and grouping happen
there and only the result crosses the network.  For tables kept as files
the same statement runs in Spark SQL, with the tables bound as DataFrame
parameters of ``spark.sql`` - no session-wide views are created, and
Catalyst plans the statement like any DataFrame query (column pruning and
filters reach the scans).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.tables import RentalTables, on_tables
from reelhouse.sources.warehouse import read_jdbc_query

# Renters, active renters and addresses in use per city: a grouped join of
# cities, addresses and renters.  Table names are placeholders in braces.
RENTERS_PER_CITY_QUERY = """
select ci.city_id, ci.city, ci.country,
       count(distinct a.address_id) as addresses_in_use,
       count(*) as renters,
       count(case when r.active = 1 then 1 end) as active_renters
from {cities} ci
join {addresses} a on a.city_id = ci.city_id
join {renters} r on r.address_id = a.address_id
group by ci.city_id, ci.city, ci.country
"""


def run_on_frames(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``query`` in Spark SQL with ``{name}`` bound to ``tables[name]``."""
    return spark.sql(query, **dict(tables))


def run_in_database(
    spark: SparkSession, query: str, table_names: Mapping[str, str], url: str,
    properties: Mapping[str, str],
) -> DataFrame:
    """Run ``query`` inside the database at ``url``, ``{name}`` replaced by
    the database's table name."""
    return read_jdbc_query(spark, url, query.format(**table_names), properties)


@on_tables
def source_query_scan(t: RentalTables, query: str = RENTERS_PER_CITY_QUERY) -> DataFrame:
    """The grouped join of cities, addresses and renters, run where the
    store's tables are."""
    return run_on_frames(
        t.spark, query, {"cities": t.cities, "addresses": t.addresses, "renters": t.renters}
    )


SOURCE_QUERY_SCAN_SQL = RENTERS_PER_CITY_QUERY.format(
    cities="cities", addresses="addresses", renters="renters"
)
