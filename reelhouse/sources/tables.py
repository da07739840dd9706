"""The store's tables, read from one folder of parquet files or given as frames.

``RentalTables`` is what every report takes.  Besides the raw tables it
offers the cleaned views most reports share:

* ``current_rentals`` - one row per rental_id, the version with the latest
  ``last_update`` (older versions and repeated deliveries removed);
* ``payments_once``  - one row per payment_id (a payment delivered twice
  counts once);
* ``category_links`` / ``cast_links`` - the film-category and film-actor
  bridge tables with repeated links removed.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.dedupe import latest_per_key, one_per_key

# The eleven tables of the rental store, in load order.
STORE_TABLES = (
    "categories",
    "cities",
    "films",
    "film_categories",
    "actors",
    "film_actors",
    "addresses",
    "renters",
    "inventory",
    "rentals",
    "payments",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class RentalTables:
    """Access to the store tables, from a folder or from ready frames."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        if root is None and frames is None:
            raise ValueError("give a root folder or a mapping of frames")
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})
        self._read: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The named table.  A table read from the folder is read once and
        the same frame is handed out again, so its files are listed and its
        schema is resolved once per report."""
        if name in self._frames:
            return self._frames[name]
        if self.root is None:
            raise KeyError(f"no frame given for table {name!r}")
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

    def replaced(self, frames: Mapping[str, DataFrame]) -> RentalTables:
        """The same tables with some frames in place of others."""
        return RentalTables(self.spark, self.root, {**self._frames, **frames})

    # raw tables
    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def cities(self) -> DataFrame:
        return self.table("cities")

    @property
    def films(self) -> DataFrame:
        return self.table("films")

    @property
    def film_categories(self) -> DataFrame:
        return self.table("film_categories")

    @property
    def actors(self) -> DataFrame:
        return self.table("actors")

    @property
    def film_actors(self) -> DataFrame:
        return self.table("film_actors")

    @property
    def addresses(self) -> DataFrame:
        return self.table("addresses")

    @property
    def renters(self) -> DataFrame:
        return self.table("renters")

    @property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @property
    def rentals(self) -> DataFrame:
        return self.table("rentals")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def stock_drops(self) -> DataFrame:
        return self.table("stock_drops")

    # cleaned views
    @property
    def current_rentals(self) -> DataFrame:
        """Latest version of each rental (rows equal in rental_id and
        last_update are copies, so any one of them is the row).

        Deriving it shuffles all rental rows by rental_id.  A caller that
        keeps the current-state table up to date (see
        ``plans.current_rentals.merge_rentals``) passes it as the frame
        ``current_rentals`` and every report reads it directly.
        """
        if "current_rentals" in self._frames:
            return self._frames["current_rentals"]
        return latest_per_key(self.rentals, ["rental_id"], ["last_update"])

    @property
    def payments_once(self) -> DataFrame:
        """Each payment once (rows equal in payment_id are copies)."""
        return one_per_key(self.payments, ["payment_id"])

    @property
    def category_links(self) -> DataFrame:
        """Distinct (film_id, category_id) links."""
        return self.film_categories.select("film_id", "category_id").distinct()

    @property
    def cast_links(self) -> DataFrame:
        """Distinct (actor_id, film_id) links."""
        return self.film_actors.select("actor_id", "film_id").distinct()


def on_tables(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a report written over ``RentalTables`` also run as ``fn(spark, root)``.

    ``report(tables)`` and ``report(spark, "/data/store")`` are then the same.
    Keyword parameters pass through.
    """

    @functools.wraps(fn)
    def run(source, root: str | None = None, **params) -> DataFrame:
        tables = source if isinstance(source, RentalTables) else RentalTables(source, root)
        return fn(tables, **params)

    return run
