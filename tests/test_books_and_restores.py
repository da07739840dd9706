"""Matching payments, restoring backups, and lost sales against plain versions."""

from __future__ import annotations

import datetime as dt
import os
from reelhouse.plans.bookkeeping import unassigned_payments_matched
from reelhouse.plans.stock_feed import stock_out_lost_sales
from tests.compare import duck


def _matched(con, days: int) -> list[tuple]:
    payments = con.execute(
        "select distinct on (payment_id) payment_date, payment_id, customer_id, amount from payments"
        " where rental_id is null and amount >= 0"
    ).fetchall()
    free: dict[int, list] = {}
    for renter, start, rental in con.execute(
        "select customer_id, rental_date, rental_id from (select * from rentals qualify row_number() over"
        " (partition by rental_id order by last_update desc) = 1)"
        " where rental_id not in (select rental_id from payments where rental_id is not null)"
    ).fetchall():
        free.setdefault(renter, []).append((start, rental))
    every = {renter: list(rentals) for renter, rentals in free.items()}
    rows = []
    for at, payment, renter, amount in sorted(payments):
        def fits(rental, at=at):
            return dt.timedelta(0) <= at - rental[0] < dt.timedelta(days=days)

        left = sorted(filter(fits, free.get(renter, [])))
        if left:
            free[renter].remove(left[0])
        rows.append((payment, renter, at, amount, left[0][1] if left else None, sum(map(fits, every.get(renter, [])))))
    return sorted(rows)


def test_payments_take_the_earliest_rental_left(spark, tables_dir):
    for days in (1, 3, 20):
        got = sorted(tuple(r) for r in unassigned_payments_matched(spark, tables_dir, days=days).collect())
        assert got == _matched(duck(tables_dir), days)


def test_lost_sales_of_a_product(spark):
    # made-up responses and sales: product 1 is out on days 1 and 2 of four observed days
    def body(*products):
        return str([{"product_id": p, "date": "2025-05-01"} for p in products]).replace("'", '"')

    day = [dt.date(2025, 5, d) for d in range(1, 8)]
    drops = [(1, day[0], body(1)), (2, day[0], body()), (1, day[1], body(1, 2)), (1, day[2], body(2)), (1, day[3], body(2)), (1, day[4], "<html>")]
    rows = [(i, w, d, dt.datetime(2025, 6, 1), 200, b) for i, (w, d, b) in enumerate(drops)]
    fetches = spark.createDataFrame(rows, "drop_id long, warehouse_id long, load_date date, received_at timestamp, http_status int, body string")
    sales = [(1, day[0], 1.0, 10.0), (1, day[2], 4.0, 40.0), (1, day[3], None, 2.0), (1, day[4], 99.0, 99.0), (3, day[0], 5.0, 5.0)]
    sold = spark.createDataFrame(sales, "product_id long, day date, units double, amount double")
    got = {r.product_id: tuple(r)[1:] for r in stock_out_lost_sales(fetches, sold).collect()}
    assert got == {1: (2, 2, 1.0, 4.0, 10.0, 42.0), 2: (3, 1, 0.0, 0.0, 0.0, 0.0)}
    always = stock_out_lost_sales(fetches.where("drop_id = 0"), sold).first()
    assert (always.in_days, always.sold_units, always.expected_units) == (0, 1.0, None)
