"""Signatures that estimate the weighted Jaccard similarity of multisets.

Every element of a multiset owns a Poisson process of points for each unit of its weight. A
point falls at a time on one of the signature's registers, and a register keeps its earliest
point. Two multisets share the earliest point of a register with the probability of their
weighted Jaccard similarity, because the points of shared weight are the same in both.

The units are taken in ranges that double: 1, 2, 3-4, 5-8 and so on. A range has one process
at the rate of its width, and each of its points is assigned to a unit; it counts if the
element has that much weight. So an element costs the logarithm of its weight. Points are
made in order of time and only up to the time by which all registers are likely to be full.
"""

from __future__ import annotations

import math

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` 64-bit values for each multiset.

    ``elements`` are 64-bit hashes, distinct within their multiset, with whole ``weights`` of 1
    or more; ``owners`` numbers the multisets from 0, each of which has an element.
    """
    low, width, rank, own = 0, 1, 1, np.arange(len(elements))
    ranges = []
    while len(own):
        seed = mix(elements[own] + np.uint64(rank * int(_STEP) & 0xFFFFFFFFFFFFFFFF))
        ranges.append((seed, np.full(len(own), low), np.full(len(own), width), weights[own], owners[own]))
        low, width, rank = low + width, low + width, rank + 1
        own = own[weights[own] > low]
    processes = [np.concatenate(column) for column in zip(*ranges)]
    total = np.bincount(owners, weights)
    until = size * (math.log(size) + 3) / total
    earliest = np.full((len(total), size), np.inf)
    while len(processes[0]):
        _add_points(earliest, until, *processes)
        until *= 2
        open_rows = np.isinf(earliest).any(axis=1)
        processes = [column[open_rows[processes[-1]]] for column in processes]
    return earliest.view(np.uint64)


def _add_points(earliest, until, seed, low, width, weight, owner) -> None:
    """Put each process's points on the registers, as far as they are not after ``until``."""
    rows, size = earliest.reshape(-1), earliest.shape[1]
    time, until = np.zeros(len(seed)), until[owner]
    while len(seed):
        seed = mix(seed + _STEP)
        time = time - np.log(_unit(seed)) / width
        on = np.flatnonzero(time <= until)
        seed, low, width, weight, owner, time, until = (
            column[on] for column in (seed, low, width, weight, owner, time, until))
        place = mix(seed ^ _A)
        counts = low + (_unit(mix(place)) * width).astype(np.int64) < weight
        register = owner * size + (place % np.uint64(size)).astype(np.int64)
        np.minimum.at(rows, register[counts], time[counts])
