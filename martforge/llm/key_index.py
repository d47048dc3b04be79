"""A minimal perfect hash over 64-bit keys: n keys fill exactly n slots, found in constant time.

Keys are dealt to small groups. For each group, largest first, a seed is searched
that sends its keys to free slots; the groups of one key come last and store their
slot itself. Each slot keeps a 32-bit fingerprint, which tells keys outside the set
(all but about one in four thousand million).
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash(keys: np.ndarray, seed) -> np.ndarray:
    return _mix(np.asarray(keys).astype(np.int64).view(np.uint64) + _mix(np.atleast_1d(np.asarray(seed, np.uint64)) + np.uint64(1)))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(seeds, slots) for distinct keys: a seed for each group, and the slot of each key."""
    n = len(keys)
    count = max(1, -(-n // GROUP_SIZE))
    groups = (_hash(keys, 0) % np.uint64(count)).astype(np.int64)
    seeds = np.zeros(count, np.int64)
    slots, free = np.zeros(n, np.int64), np.ones(n, bool)
    order, sizes = np.argsort(groups, kind="stable"), np.bincount(groups, minlength=count)
    starts = np.cumsum(sizes) - sizes
    for size in range(int(sizes.max()), 1, -1):
        left = order[starts[sizes == size][:, None] + np.arange(size)]  # the keys of each group still to be placed
        seed = 0
        while len(left):
            seed += 1
            found = (_hash(keys[left], seed) % np.uint64(n)).astype(np.int64)
            fits = np.flatnonzero(free[found].all(axis=1))
            _, first = np.unique(found[fits], return_index=True)
            # a group is placed if no slot of it was asked for before, by an earlier group or by itself
            placed = fits[np.bincount(first // size, minlength=len(fits)) == size]
            members = left[placed]
            seeds[groups[members[:, 0]]], slots[members], free[found[placed]] = seed, found[placed], False
            left = np.delete(left, placed, axis=0)
    alone = order[starts[sizes == 1]]
    slots[alone] = np.flatnonzero(free)
    seeds[groups[alone]] = -1 - slots[alone]
    return seeds, slots


def find(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """Slot of each key; a key outside the set gets some slot, which its fingerprint gives away."""
    seed = seeds[(_hash(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    hashed = (_hash(keys, np.maximum(seed, 0)) % np.uint64(max(n, 1))).astype(np.int64)
    return np.where(seed < 0, -1 - seed, hashed)
