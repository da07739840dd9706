"""Demand forecasts: better than last week's numbers, and seasons are learnt."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from reelhouse.plans.forecast import HORIZON, forecast_counts, rental_demand_backtest, rental_demand_forecast
from reelhouse.sources.tables import RentalTables


def test_beats_the_repeated_week_on_held_out_days(spark, tables_dir):
    row = rental_demand_backtest(spark, tables_dir).agg(F.sum("model_error"), F.sum("repeated_week_error")).first()
    assert row[0] < row[1]


def test_one_row_per_store_and_day_after_the_history(spark, tables_dir):
    t = RentalTables(spark, tables_dir)
    rows = rental_demand_forecast(t).collect()
    last = t.rentals.agg(F.to_date(F.max("rental_date"))).first()[0]
    days = {last + dt.timedelta(days=d) for d in range(1, HORIZON + 1)}
    for store in {r.store_id for r in t.inventory.collect()}:
        assert {r.day for r in rows if r.store_id == store} == days
    assert all(r.forecast >= 0 for r in rows)


def test_weekly_yearly_and_growing_demand_is_followed():
    days = dt.date(2023, 1, 1).toordinal() + np.arange(800)
    weekend, summer = 30 * (days % 7 >= 5), 20 * np.sin(2 * np.pi * days / 365.25)
    truth = 60 + weekend + summer + 0.05 * np.arange(800)
    noisy = np.random.default_rng(0).poisson(truth)
    error = np.abs(forecast_counts(noisy[:-HORIZON], days[0]) - truth[-HORIZON:]).mean()
    repeated = np.abs(np.resize(noisy[-HORIZON - 7 : -HORIZON], HORIZON) - truth[-HORIZON:]).mean()
    assert error < repeated / 2


def test_short_and_empty_histories(spark):
    assert np.allclose(forecast_counts(np.array([4.0, 6.0]), 1), 5, atol=0.2)
    rentals = "rental_id bigint, inventory_id bigint, rental_date timestamp_ntz, last_update timestamp_ntz"
    empty = RentalTables(spark, frames={
        "rentals": spark.createDataFrame([], rentals),
        "inventory": spark.createDataFrame([(1, 1)], "inventory_id bigint, store_id bigint"),
    })
    assert rental_demand_forecast(empty).count() == rental_demand_backtest(empty).count() == 0
