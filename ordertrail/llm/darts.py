"""DartMinHash (Christiani, 2020): weighted MinHash with cost additive in set size and signature length.

Each element has a weight-by-rank plane divided into regions of unit area. The number and positions of the darts
(random points) in a region are derived from hashes, so they are identical for all sets. A dart hits a set if it lies
below the set's weight for that element. Each dart is hashed to one signature bucket, and each bucket keeps its
lowest-ranked hit. Two sets match in a bucket with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from ordertrail.llm.arrays import mix64, counts_to_group_ids, concat_ranges, salt_hashes

_NO_DART = np.uint64(2**64 - 1)
_RANK_FRACTION_BITS = np.uint64(40)
_HALF_WORD_BITS = np.uint64(32)

# Inverse CDF lookup table for Poisson(1): maps 16 bits of a region's hash to its dart count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DARTS_IN_REGION = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.int8)


def compute_dart_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    set_ids: np.ndarray,
    num_sets: int,
    length: int,
) -> np.ndarray:
    """Return one signature of `length` buckets per set. `set_ids` maps each element hash to its set.

    Hashes must be distinct within a set, and its weights must sum to 0 or at least 0.01. All empty sets share the
    same signature.
    """
    strips_per_element = np.ceil(weights).astype(np.int64)
    element_ids = counts_to_group_ids(strips_per_element)
    floors = concat_ranges(0, strips_per_element)
    strip_hashes = salt_hashes(elements[element_ids], floors)
    strip_set_ids = set_ids[element_ids]
    strip_heights = weights[element_ids] - floors

    # This many hits fill every bucket for most sets. The rest continue with higher ranks in the next iteration.
    target_hits = length * (math.log(length) + 2)
    total_weights = np.bincount(set_ids, weights, num_sets)
    ranks_per_iteration = np.ceil(
        target_hits / np.where(total_weights > 0, total_weights, 1)
    ).astype(np.int64)
    signatures = np.full((num_sets, length), _NO_DART)
    active_strips = np.arange(len(element_ids))
    iteration = 0
    while len(active_strips):
        rank_counts = ranks_per_iteration[strip_set_ids[active_strips]]
        strip_ids = np.repeat(active_strips, rank_counts)
        ranks = concat_ranges(iteration * rank_counts, rank_counts)
        region_hashes = salt_hashes(strip_hashes[strip_ids], ranks)
        dart_counts = _DARTS_IN_REGION[(region_hashes >> np.uint64(48)).view(np.int64)]
        region_ids = counts_to_group_ids(dart_counts)
        dart_hashes = salt_hashes(
            region_hashes[region_ids], concat_ranges(0, dart_counts)
        )
        strip_ids = strip_ids[region_ids]
        mixed_hashes = mix64(dart_hashes)
        buckets = (
            (mixed_hashes >> _HALF_WORD_BITS) * np.uint64(length) >> _HALF_WORD_BITS
        ).view(np.int64)
        dart_ranks = ranks[region_ids].view(
            np.uint64
        ) << _RANK_FRACTION_BITS | dart_hashes >> (np.uint64(64) - _RANK_FRACTION_BITS)
        dart_ranks[
            mixed_hashes.astype(np.uint32) >= strip_heights[strip_ids] * 2**32
        ] = _NO_DART
        np.minimum.at(
            signatures.ravel(), strip_set_ids[strip_ids] * length + buckets, dart_ranks
        )
        active_strips = active_strips[
            (signatures == _NO_DART).any(axis=1)[strip_set_ids[active_strips]]
        ]
        iteration = iteration + 1
    return signatures
