"""The cutting-stock problem: cover pieces of many lengths with few full sequences.

Only the histogram of lengths matters, so the problem is as small for a
billion documents as for a thousand. Lengths are put into classes, and the
linear program over all patterns (ways to fill one sequence with classes) is
solved by column generation after Gilmore and Gomory (1961): an unbounded
knapsack finds the pattern that the current prices value most, until none is
worth more than the sequence it takes.
"""

from __future__ import annotations

import numpy as np

#: Lengths in a class. A piece takes the room of the longest of its class, half of this more on average.
CLASS_WIDTH = 8

#: Column generation ends within this share of the lower bound on the number of
#: sequences, or once so many exchanges together save less than this share.
GAP, EXCHANGES = 0.001, 100


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Value and item counts of the most valuable pattern that fits into ``capacity``; ``sizes`` ascend."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := fits[room]:
            worth = value[room - sizes[:n]] + prices[:n]
            if worth[k := worth.argmax()] > value[room] + 1e-12:
                value[room], last[room] = worth[k], k
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return value[capacity], counts


def relaxed_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, as the linear program has it (revised simplex method)."""
    m = len(sizes)
    demand = demand + demand.mean() * 1e-6 * np.arange(1, m + 1) / m  # without ties no step is empty
    columns = np.diag(capacity // sizes).astype(float)
    inverse, uses, cost, bound = np.diag(1 / np.diag(columns)), demand / (capacity // sizes), np.ones(m), 0.0
    reached: list[float] = []
    while True:
        prices = (cost[:, None] * inverse).sum(axis=0)
        reached.append(float((cost * uses).sum()))
        if (low := prices.argmin()) < -1e-9:  # more places for one class than pieces: let some stay empty
            entering, price = -np.eye(m)[low], 0.0
        else:
            worth, entering = best_pattern(prices, sizes, capacity)
            price, bound = 1.0, max(bound, float((prices * demand).sum()) / max(worth, 1.0))
            stalled = len(reached) > EXCHANGES and reached[-EXCHANGES - 1] <= reached[-1] * (1 + GAP)
            if worth <= 1 + 1e-9 or reached[-1] <= bound * (1 + GAP) or stalled:
                return [(columns[:, i], uses[i]) for i in range(m) if cost[i]]
        change = (inverse * entering).sum(axis=1)
        ratio = np.full(m, np.inf)
        np.divide(uses, change, out=ratio, where=change > 1e-9)
        out = ratio.argmin()
        uses, step = np.maximum(uses - ratio[out] * change, 0), ratio[out]
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out], uses[out], columns[:, out], cost[out] = row, step, entering, price


def cut_patterns(histogram: dict[int, int], capacity: int, width: int = CLASS_WIDTH) -> list[tuple[list[int], int]]:
    """Whole patterns that hold every piece exactly once.

    ``histogram``: number of pieces of each length up to ``capacity``, which is
    a multiple of ``width``. Returns (lengths of the pieces in a sequence,
    number of such sequences). The program's shares are rounded down; what is
    left, less than a sequence for each class, is packed first-fit by
    decreasing size.
    """
    stock: dict[int, list[list[int]]] = {}  # class: [length, pieces left]
    for length, pieces in sorted(histogram.items()):
        if pieces:
            stock.setdefault(-(-length // width), []).append([length, int(pieces)])
    left = {size: sum(n for _, n in lengths) for size, lengths in stock.items()}
    out: list[tuple[list[int], int]] = []

    def draw(size: int, times: int) -> int:
        head = stock[size][-1]
        head[1] -= times
        left[size] -= times
        return head[0] if head[1] else stock[size].pop()[0]

    def use(pattern: dict[int, int], times: int) -> None:
        while times:  # as many alike sequences at once as the longest lengths of all its classes last
            alike = max(1, min(times, *(stock[size][-1][1] // n for size, n in pattern.items())))
            out.append(([draw(size, alike) for size, n in pattern.items() for _ in range(n)], alike))
            times -= alike

    full = capacity // width  # pieces of this size are alone in their sequence
    if shared := {size: n for size, n in left.items() if size < full}:
        sizes = np.array(list(shared))
        for counts, share in relaxed_patterns(sizes, np.array(list(shared.values()), dtype=float), full):
            pattern = {int(size): int(n) for size, n in zip(sizes, counts) if n}
            use(pattern, min(int(share), *(left[size] // n for size, n in pattern.items())))
    while rest := [size for size in sorted(left, reverse=True) if left[size]]:
        pattern, room = {}, full
        for size in rest:
            if n := min(left[size], room // size):
                pattern[size], room = n, room - n * size
        use(pattern, min(left[size] // n for size, n in pattern.items()))
    return out
