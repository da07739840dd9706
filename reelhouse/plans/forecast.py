"""Forecasting each store's daily rentals.

The model of a store is a regression of its daily counts on the weekday, the
time of year and a trend, with recent days weighing more.  How fast old days
lose weight and how strongly the effects are held back is chosen per store by
forecasting past four-week spans from the days before them, so a store without
seasons gets its average and one with seasons gets them.

Counting rentals per store and day is Spark's part; a store's series has one
number per calendar day and is fitted in one task, stores side by side.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.tables import RentalTables, on_tables

HORIZON = 28
PAST_SPANS = 4  # four-week spans that the settings are chosen by
LEAST_HISTORY = 2 * HORIZON
HALF_LIVES = (90.0, 365.0, 3650.0)  # days until a day weighs half
PENALTIES = (0.01, 0.1, 1.0, 100.0)  # relative to the number of days


def _effects(days: np.ndarray) -> np.ndarray:
    """One row per day (days since 0001-01-01): weekday, time of year, trend."""
    weekday = np.eye(7)[days % 7]
    turn = 2 * np.pi * days[:, None] / 365.25 * np.array([1, 2])
    return np.hstack([weekday, np.sin(turn), np.cos(turn), days[:, None] / 365.25])


def _projected(counts: np.ndarray, first_day: int, half_life: float, penalty: float) -> np.ndarray:
    """The HORIZON days after ``counts``, which start on ``first_day``."""
    days = first_day + np.arange(len(counts) + HORIZON)
    effects = _effects(days)
    known, ahead = effects[: len(counts)], effects[len(counts) :]
    weights = 0.5 ** (np.arange(len(counts))[::-1] / half_life)
    weights /= weights.sum()
    middle, level = weights @ known, weights @ counts
    known = known - middle
    held = known.T @ (known * weights[:, None]) + penalty * np.eye(known.shape[1])
    found = np.linalg.solve(held, known.T @ (weights * (counts - level)))
    return np.maximum(level + (ahead - middle) @ found, 0.0)


def forecast_counts(counts: np.ndarray, first_day: int) -> np.ndarray:
    """The expected counts of the HORIZON days after ``counts``."""
    ends = [len(counts) - HORIZON * k for k in range(1, PAST_SPANS + 1)]
    ends = [end for end in ends if end >= LEAST_HISTORY]

    def past_error(settings: tuple[float, float]) -> float:
        return sum(
            np.abs(_projected(counts[:end], first_day, *settings) - counts[end : end + HORIZON]).sum() for end in ends
        )

    settings = itertools.product(HALF_LIVES, PENALTIES)
    best = min(settings, key=past_error) if ends else (HALF_LIVES[-1], PENALTIES[-1])
    return _projected(counts, first_day, *best)


def _daily_counts(t: RentalTables) -> tuple[DataFrame, dt.date | None, dt.date | None]:
    """Rentals per store and day, and the first and last day of any store."""
    counts = (
        t.current_rentals.select("inventory_id", F.to_date("rental_date").alias("day"))
        .join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "day")
        .agg(F.count(F.lit(1)).alias("rentals"))
        .where("day is not null")
        .checkpoint()
    )
    return counts, *counts.agg(F.min("day"), F.max("day")).first()


def _series(rows: pd.DataFrame, first: dt.date, last: dt.date) -> np.ndarray:
    """A store's counts of every day from ``first`` to ``last``."""
    counts = np.zeros((last - first).days + 1)
    counts[[(day - first).days for day in rows["day"]]] = rows["rentals"]
    return counts


@on_tables
def rental_demand_forecast(t: RentalTables) -> DataFrame:
    """Expected rentals per store on each of the 28 days after the last day on
    record; never negative.  Days without rentals count as 0."""
    schema = "store_id bigint, day date, forecast double"
    counts, first, last = _daily_counts(t)
    if first is None:
        return t.spark.createDataFrame([], schema)

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "store_id": rows["store_id"].iloc[0],
            "day": [last + dt.timedelta(days=ahead + 1) for ahead in range(HORIZON)],
            "forecast": forecast_counts(_series(rows, first, last), first.toordinal()),
        })

    return counts.groupBy("store_id").applyInPandas(forecast, schema)


@on_tables
def rental_demand_backtest(t: RentalTables) -> DataFrame:
    """How well the last 28 days on record are forecast from the days before
    them: per store, the rentals of those days and the summed absolute errors
    of the model and of repeating the last known week.  Histories of less than
    five weeks give no rows."""
    schema = "store_id bigint, rentals bigint, model_error double, repeated_week_error double"
    counts, first, last = _daily_counts(t)
    if first is None or (last - first).days + 1 < HORIZON + 7:
        return t.spark.createDataFrame([], schema)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        series = _series(rows, first, last)
        known, held_out = series[:-HORIZON], series[-HORIZON:]
        week = np.resize(known[-7:], HORIZON)
        model = forecast_counts(known, first.toordinal())
        errors = [np.abs(guess - held_out).sum() for guess in (model, week)]
        return pd.DataFrame([[rows["store_id"].iloc[0], int(held_out.sum()), *errors]])

    return counts.groupBy("store_id").applyInPandas(compare, schema)
