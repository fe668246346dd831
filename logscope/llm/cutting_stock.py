"""The cutting-stock problem by column generation.

Sequences of one capacity are filled with pieces of given lengths. A pattern
says how many pieces of each length one sequence takes. A linear program over a
few patterns gives each length a price, a knapsack over these prices finds the
pattern that saves most, and the two alternate until no pattern saves anything.

The problem's size is the number of different lengths, at most the capacity,
however many pieces there are.
"""

from __future__ import annotations

import numpy as np

#: Patterns tried at most; stopping earlier leaves a valid, slightly looser packing.
MAX_ROUNDS = 1000

#: A pattern must save at least this share of a sequence to be worth another round.
SAVING = 0.001


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price that fits the capacity, by dynamic programming."""
    order = np.argsort(lengths)
    sizes, values = lengths[order], prices[order]
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        best[room], taken[room] = best[room - 1], -1
        if fitting:
            totals = best[room - sizes[:fitting]] + values[:fitting]
            choice = int(totals.argmax())
            if totals[choice] > best[room] + 1e-12:
                best[room], taken[room] = totals[choice], choice
    pattern = np.zeros(len(lengths), dtype=np.int64)
    room = capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[order[taken[room]]] += 1
            room -= sizes[taken[room]]
    return float(best[capacity]), pattern


def _relaxed(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and fractional uses that meet the demand with the fewest sequences."""
    fits = capacity // lengths
    patterns = np.diag(fits)
    inverse = np.diag(1.0 / fits)
    uses = demand / fits
    for _ in range(MAX_ROUNDS):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(lengths, prices, capacity)
        if value <= 1 + SAVING:
            break
        change = inverse @ pattern
        rising = change > 1e-9
        ratios = np.where(rising, uses / np.where(rising, change, 1), np.inf)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        uses -= step * change
        uses[leaving] = step
        np.maximum(uses, 0, out=uses)
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        patterns[:, leaving] = pattern
    return patterns, uses


def cut(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """``(pattern, times)`` pairs that hold every piece exactly once.

    The fractional solution is rounded down; the few pieces left over are
    placed, longest first, into the fullest sequence that has room.
    """
    patterns, uses = _relaxed(lengths, demand.astype(float), capacity)
    left = demand.astype(np.int64).copy()
    plan = []
    for column in np.argsort(-uses):
        pattern = patterns[:, column]
        used = pattern > 0
        times = int(min(np.floor(uses[column] + 1e-9), (left[used] // pattern[used]).min()))
        if times > 0:
            plan.append((pattern.copy(), times))
            left -= times * pattern
    rooms: list[int] = []
    fills: list[np.ndarray] = []
    for kind in np.argsort(-lengths):
        for _ in range(left[kind]):
            open_ones = [(room, i) for i, room in enumerate(rooms) if room >= lengths[kind]]
            if open_ones:
                i = min(open_ones)[1]
            else:
                i = len(rooms)
                rooms.append(capacity)
                fills.append(np.zeros(len(lengths), dtype=np.int64))
            rooms[i] -= lengths[kind]
            fills[i][kind] += 1
    return plan + [(fill, 1) for fill in fills]
