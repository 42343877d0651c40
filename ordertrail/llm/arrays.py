"""Hashing and index arithmetic on numpy arrays, for work inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """A hash of each pair of a hash and an integer."""
    return mix64(hashes + (salts.astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of these sizes starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its count, one range after another."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The group of each member of consecutive groups of these sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the end of the last."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in at least one of the half-open spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def get_first_indices_and_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, the index of its first occurrence and the number of its occurrences."""
    order = np.argsort(keys)
    bounds = find_run_bounds(keys[order])
    sizes = np.diff(bounds)
    first = np.empty_like(order)
    count = np.empty_like(order)
    first[order] = np.repeat(np.minimum.reduceat(order, bounds[:-1]), sizes)
    count[order] = np.repeat(sizes, sizes)
    return first, count


class HashIndex:
    """Finds well-mixed 64-bit keys, which may repeat. A table of their top bits turns most misses away at once."""

    def __init__(self, keys: np.ndarray):
        self._entries = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._entries]
        bits = min(len(keys).bit_length() + 7, 23)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[keys >> self._shift] = True

    def may_hold(self, queries: np.ndarray) -> np.ndarray:
        """True for every query that is among the keys, and for a few others."""
        return self._occupied[(queries >> self._shift).view(np.int64)]

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places among the queries, ascending, and among the keys, of every equal pair."""
        likely = np.flatnonzero(self.may_hold(queries))
        low = np.searchsorted(self._keys, queries[likely])
        counts = np.searchsorted(self._keys, queries[likely], "right") - low
        return np.repeat(likely, counts), self._entries[concat_ranges(low, counts)]
