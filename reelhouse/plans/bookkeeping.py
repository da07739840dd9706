"""Matching payments that name no rental with rentals that nobody paid."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import unmatched
from reelhouse.sources.tables import RentalTables, on_tables

MICROSECONDS_A_DAY = 86_400_000_000


@on_tables
def unassigned_payments_matched(t: RentalTables, days: int = 3) -> DataFrame:
    """Each payment without a rental (refunds aside), with the unpaid rental that
    it most likely belongs to.

    A payment fits an unpaid rental of the same renter that began before it,
    less than ``days`` days ago.  Payments choose by time, each the earliest
    fitting rental that is left; no other assignment matches more of them.
    ``candidates`` counts the rentals that fit, taken or not.

    Payments and rentals of a renter pass a task in order of time, and only the
    rentals of the last ``days`` days are held.
    """
    def micros(c: str) -> F.Column:
        return F.unix_micros(F.col(c).cast("timestamp"))

    payments = t.payments_once.where("rental_id is null and amount >= 0").select(
        "customer_id", micros("payment_date").alias("at"), F.lit(1).alias("is_payment"), F.col("payment_id").alias("id"),
        "payment_date", "amount",
    )
    paid = t.payments.where("rental_id is not null")
    rentals = unmatched(t.current_rentals, paid, "rental_id").select(
        "customer_id", micros("rental_date").alias("at"), F.lit(0).alias("is_payment"), F.col("rental_id").alias("id")
    )
    span = days * MICROSECONDS_A_DAY

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        renter, fitting, free = None, deque(), deque()
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.customer_id != renter:
                    renter, fitting, free = row.customer_id, deque(), deque()
                for rentals_held in (fitting, free):
                    while rentals_held and row.at - rentals_held[0][0] >= span:
                        rentals_held.popleft()
                if row.is_payment:
                    taken = free.popleft()[1] if free else None
                    found.append((row.id, renter, row.payment_date, row.amount, taken, len(fitting)))
                else:
                    fitting.append((row.at, row.id))
                    free.append((row.at, row.id))
            out = pd.DataFrame(
                found, columns=["payment_id", "customer_id", "payment_date", "amount", "matched_rental_id", "candidates"]
            )
            yield out.astype({"matched_rental_id": "Int64"})

    return (
        payments.unionByName(rentals, allowMissingColumns=True)
        .repartition("customer_id")
        .sortWithinPartitions("customer_id", "at", "is_payment", "id")
        .mapInPandas(
            match,
            "payment_id bigint, customer_id bigint, payment_date timestamp_ntz, amount decimal(5,2),"
            " matched_rental_id bigint, candidates bigint",
        )
    )
