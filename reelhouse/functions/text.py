"""Text expressions with PostgreSQL's treatment of NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spaced_label(*parts: Column | str) -> Column:
    """Parts joined by one blank, a NULL part counting as empty text.

    This is PostgreSQL's ``concat(a, ' ', b)``: ('A', NULL) gives 'A ',
    (NULL, 'B') gives ' B' and both NULL give ' '.  Spark's ``concat`` would
    return NULL and ``concat_ws`` would drop the separator, so each part is
    coalesced to '' first.  Parts are used as stored: no trimming.
    """
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")) for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(c)
    return F.concat(*pieces)


def folded(col: Column | str) -> Column:
    """Text with surrounding white space removed, then lower-cased.

    White space is Unicode white space (the ``(?U)`` flag makes ``\\s``
    match it), and lower-casing follows Unicode rules.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
