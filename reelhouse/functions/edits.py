"""Keys that texts within a few edits of each other have in common.

Cut a text into one piece more than there may be edits: edits cannot touch
every piece, so a text within that distance holds at least one piece unchanged,
moved by no more places than there are edits.  An equi-join of ``piece_keys``
with ``lookup_keys`` therefore finds every such pair without comparing all
texts.  It also finds others, so the distance has to be checked afterwards.
Keys are hashes: short to keep and to compare, whatever the length of the texts.

Edits insert, delete or replace one character (code point).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _piece(length: Column, nth: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a piece of a text of that length."""
    start, end = (F.floor(length * n / pieces).cast("int") for n in (nth, nth + 1))
    return start + 1, end - start


def _key(length: Column, nth: int, text: Column) -> Column:
    return F.xxhash64(length, F.lit(nth), text)


def piece_keys(text: Column, max_edits: int) -> Column:
    """Array of the keys that a text is found by."""
    length, pieces = F.length(text), max_edits + 1
    return F.array(*[_key(length, n, F.substring(text, *_piece(length, n, pieces))) for n in range(pieces)])


def lookup_keys(text: Column, max_edits: int, longer: Iterable[int] | None = None) -> Column:
    """Array of the keys to look for texts within ``max_edits`` of ``text``.

    ``longer``: by how much ``text`` may be longer than the texts looked for, all
    differences by default.  If every text is looked up, 0 and more will do.

    If piece n is the first unchanged one, the n pieces before it had an edit
    each, so it has moved by at most n places; the same holds from the end.
    """
    keys = []
    for more in range(-max_edits, max_edits + 1) if longer is None else longer:
        length = F.length(text) - more
        for n in range(max_edits + 1):
            start, size = _piece(length, n, max_edits + 1)
            after = max_edits - n
            for shift in range(max(-n, more - after), min(n, more + after) + 1):
                inside = (length >= 0) & (start + shift >= 1) & (start + shift + size <= F.length(text) + 1)
                keys.append(F.when(inside, _key(length, n, F.substring(text, start + shift, size))))
    return F.array_compact(F.array(*keys))
