"""Cutting stock by column generation: fill bins of one capacity from counts of integer sizes."""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = dict[int, int]


def patterns(demand: dict[int, int], capacity: int, gap: float = 1e-2) -> list[tuple[Pattern, int]]:
    """Bins that hold exactly ``demand`` (size: count), as patterns (size: count in a bin) and repeats.

    A linear program chooses how often each pattern is cut. It starts with patterns
    of one size; the dual prices then say what a piece of each size is worth, and a
    knapsack over the capacity finds the pattern worth most, which enters the basis.
    It ends when no pattern is worth more than a bin, or once the bins used are within
    ``gap`` of the lower bound that the prices prove. The whole repeats are kept and
    the few pieces left over are packed best-fit, largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0))
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes], float)
    per_bin = capacity // sizes
    columns: list[dict[int, int]] = [{i: int(k)} for i, k in enumerate(per_bin)]
    inverse = np.diag(1 / per_bin)
    repeats = need / per_bin
    while True:
        prices = inverse.sum(0)
        column, worth = _knapsack(sizes, prices, capacity)
        if worth <= 1 + gap:
            break
        step = sum(inverse[:, i] * k for i, k in column.items())
        ratio = np.where(step > 1e-9, repeats / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        repeats = np.maximum(repeats - ratio[out] * step, 0)
        repeats[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        columns[out] = column
    bins, left = [], Counter({int(s): demand[s] for s in sizes})
    for column, times in zip(columns, repeats):
        pattern = {int(sizes[i]): k for i, k in column.items()}
        times = min([int(times + 1e-6), *(left[s] // k for s, k in pattern.items())])
        if times > 0:
            bins.append((pattern, times))
            left.subtract({s: k * times for s, k in pattern.items()})
    return bins + [(b, 1) for b in _best_fit(left, capacity)]


def _knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[dict[int, int], float]:
    """The pattern worth most at these prices, and its worth."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        worth = best[room - sizes[: fitting[room]]] + prices[: fitting[room]]
        i = worth.argmax()
        if worth[i] > best[room - 1]:
            best[room], choice[room] = worth[i], i
        else:
            best[room] = best[room - 1]
    pattern: Counter = Counter()
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[int(choice[room])] += 1
            room -= sizes[choice[room]]
    return dict(pattern), float(best[capacity])


def _best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack each piece, largest first, into the fullest bin that has room."""
    by_room: dict[int, list[Pattern]] = {}
    for size in sorted(left, reverse=True):
        for _ in range(left[size]):
            room = min((r for r in by_room if r >= size and by_room[r]), default=None)
            pattern = by_room[room].pop() if room is not None else {}
            pattern[size] = pattern.get(size, 0) + 1
            by_room.setdefault((capacity if room is None else room) - size, []).append(pattern)
    return [b for bins in by_room.values() for b in bins]
