"""Every piece goes to the tightest sequence that may hold it."""

from __future__ import annotations

import random

import pytest

from reelhouse.llm.packing import best_fit


def _scanned(lengths, sources, clusters, capacity):
    """Bin of each piece, longest first, from looking at all open bins."""
    bins, chosen = [], {}
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = []
        for number, held in enumerate(bins):
            left = capacity - sum(lengths[i] for i in held)
            apart = all(
                (sources[i] != sources[piece] or sources[i] < 0) and (clusters[i] != clusters[piece] or clusters[i] < 0)
                for i in held
            )
            if left >= lengths[piece] and apart:
                fitting.append((left, number))
        if not fitting:
            bins.append([])
            fitting = [(capacity, len(bins) - 1)]
        number = min(fitting)[1]
        bins[number].append(piece)
        chosen[piece] = number
    return [chosen[i] for i in range(len(lengths))]


@pytest.mark.parametrize("seed", range(8))
def test_the_tightest_compatible_sequence_is_found(seed):
    dice = random.Random(seed)
    n = 150
    lengths = [dice.choice([1, 7, 40, 100, dice.randint(1, 100)]) for _ in range(n)]
    sources = [dice.choice([-1, 0, 0, dice.randint(1, 40)]) for _ in range(n)]  # one source holds many
    clusters = [dice.choice([-1, -1, dice.randint(0, 10)]) for _ in range(n)]
    bins, offsets = best_fit(lengths, sources, clusters, 100)
    assert bins == _scanned(lengths, sources, clusters, 100)
    taken = sorted((b, start, start + length) for b, start, length in zip(bins, offsets, lengths))
    assert all(a[0] != b[0] or a[2] == b[1] for a, b in zip(taken, taken[1:]))
    assert best_fit([], [], [], 100) == ([], [])
