"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current word, then stays or advances based on a hash of the word and the step. Two walks misaligned by an edit
realign by chance and then stay aligned, so a small edit distance gives a small Hamming distance. Sampling a few steps
of the walk is a locality-sensitive hash for that distance, and repeating the walk and the sampling improves recall.
"""

from __future__ import annotations

import numpy as np

from ordertrail.llm.arrays import GOLDEN_GAMMA, mix64

_KEYS_PER_WALK = 4
_STEPS_PER_KEY = 5
_TRIALS = 300
_MAX_WALKS = 512


class EditHasher:
    """Computes LSH keys for windows of `size` words using independent random walks."""

    def __init__(self, size: int, num_walks: int):
        self.size = size
        self.walks = num_walks
        rng = np.random.default_rng(size)
        # A walk takes two steps per word on average. Later steps would mostly sample the padding.
        self._coins = _random_word_hashes(rng, (num_walks, 2 * size)) | np.uint64(1)
        strata = np.array_split(np.arange(2 * size), min(_STEPS_PER_KEY, 2 * size))
        self._keys_at_step: list[list[int]] = [[] for _ in range(2 * size)]
        for stratum in strata:
            for key, step in enumerate(
                np.resize(
                    np.random.default_rng(stratum).permutation(stratum), _KEYS_PER_WALK
                )
            ):
                self._keys_at_step[step].append(key)

    def keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a matrix of LSH keys with one column per window start."""
        # Pad each window with a zero sentinel, which the walk never advances past.
        padded = np.zeros((len(starts), self.size + 1), np.uint64)
        padded[:, :-1] = word_hashes[starts[:, None] + np.arange(self.size)]
        positions = np.tile(np.arange(len(starts)) * (self.size + 1), (self.walks, 1))
        keys = np.empty((_KEYS_PER_WALK, self.walks, len(starts)), np.uint64)
        keys[:] = np.arange(_KEYS_PER_WALK * self.walks).reshape(
            _KEYS_PER_WALK, self.walks, 1
        )
        for step, keys_to_update in enumerate(self._keys_at_step):
            current = padded.take(positions)
            for key in keys_to_update:
                keys[key] *= GOLDEN_GAMMA
                keys[key] += current
            current *= self._coins[:, step, None]
            current >>= np.uint64(63)
            positions += current.view(np.int64)
        return mix64(keys.reshape(_KEYS_PER_WALK * self.walks, len(starts)))


def calibrate_hasher(size: int, edits: int, target_recall: float) -> EditHasher:
    """Return a hasher with enough walks to reach `target_recall` on simulated copies with `edits` random edits."""
    rng = np.random.default_rng([size, edits])
    originals = _random_word_hashes(rng, (_TRIALS, size))
    edited_texts = _random_word_hashes(rng, (_TRIALS, size + 2 * edits))
    for words, text in zip(originals.tolist(), edited_texts, strict=True):
        for word in _random_word_hashes(rng, edits).tolist():
            position, (num_removed, num_added) = (
                rng.integers(len(words)),
                ((0, 1), (1, 0), (1, 1))[rng.integers(3)],
            )
            words[position : position + num_removed] = [word] * num_added
        text[edits : edits + len(words)] = np.array(words, np.uint64)

    shifts = np.arange(2 * edits + 1)
    missed = np.arange(_TRIALS)
    num_walks = 2
    while num_walks <= _MAX_WALKS:
        hasher = EditHasher(size, num_walks)
        original_keys = hasher.keys(originals.ravel(), missed * size)
        edited_keys = hasher.keys(
            edited_texts.ravel(),
            (missed[:, None] * edited_texts.shape[1] + shifts).ravel(),
        )
        # Adding walks leaves the existing ones unchanged, so only missed trials need to be rechecked.
        missed = missed[
            ~(
                edited_keys.reshape(*original_keys.shape, -1)
                == original_keys[:, :, None]
            ).any(axis=(0, 2))
        ]
        if 1 - len(missed) / _TRIALS >= target_recall:
            return hasher
        num_walks += num_walks // 2
    raise ValueError(
        f"a recall of {target_recall} is out of reach with {edits} edits in {size} words"
    )


def find_best_substring_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the first such match's end.

    One column of the distance matrix is stored as bit vectors of its positive and negative deltas (Myers, 1999).
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, word in enumerate(text, 1):
        eq_mask = match_masks.get(word, 0) | v_neg
        diag_zero = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best_match[0]:
            best_match = (distance, end)
    return best_match


def _random_word_hashes(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1, 2**64, shape, np.uint64)
