"""Row predicates used by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def starts_with_a_or_has_dash(city: Column | str) -> Column:
    """``upper(city) like 'A%' or city like '%-%'``.

    Only the Latin capital A counts ('Å...' does not); NULL is never kept.
    Catalyst turns both ``like`` forms into ``StartsWith`` / ``Contains``.
    """
    c = F.col(city) if isinstance(city, str) else city
    return F.upper(c).startswith("A") | c.contains("-")
