"""Licence text and notice detection anywhere in a document, using the Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertrail.llm.arrays import (
    HashIndex,
    get_first_indices_and_counts,
    counts_to_group_ids,
    salt_hashes,
    find_true_runs,
)
from ordertrail.llm.batches import map_column
from ordertrail.llm.license_templates import STANDARD_TEMPLATES, Template
from ordertrail.llm.words import Words

# British spellings are normalised to their US equivalents before matching.
_BRITISH_TO_US_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "recognise": "recognize",
}
_LICENSES_SCHEMA = "licenses array<struct<license:string,family:string,score:double,start:long,end:long>>"
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_score: float = 0.8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan the full `text` of each row and return its `licenses`, ordered by position. Requires no shuffle.

    Matching ignores case, punctuation, whitespace and British spelling variants. A passage matches a template if the
    Dice coefficient of their word bigram sets is at least `min_score`. Among overlapping matches, the one with the
    highest count of shared minus unshared bigrams is selected, with ties broken by template order. Each match has the
    template's `license` and `family`, a `score`, and `start` and `end` offsets in code points.

    Null or empty text yields an empty list. Returns one row per input row, including duplicates and rows with a null
    id. Only the columns in `keep` are passed through, and an output column replaces one with the same name.
    """
    if not 0 < min_score <= 1:
        raise ValueError("the score must be above 0 and at most 1")
    matcher = LicenseMatcher(templates, min_score)
    return map_column(
        docs, "text", lambda texts: [matcher.scan(texts)], _LICENSES_SCHEMA, keep
    )


class _Match(NamedTuple):
    """A template match over the word range [`start`, `end`). Fields are ordered so that the best match sorts first."""

    shortfall: int
    template: int
    start: int
    end: int
    score: float


class LicenseMatcher:
    """Matches passages to licence templates, pruning candidates with per-template bounds on size and overlap."""

    def __init__(self, templates: Sequence[Template], min_score: float):
        self._templates = list(templates)
        self._min_score = min_score
        self._spellings = Words.normalised(
            pa.array(map(" ".join, _BRITISH_TO_US_SPELLINGS.items()))
        ).hashes.reshape(-1, 2)
        bigrams = [
            np.unique(self._words(pa.array([template.text])).grams(2)[:-1])
            for template in templates
        ]
        sizes = np.array([len(template_bigrams) for template_bigrams in bigrams])
        if not len(sizes) or not sizes.all():
            raise ValueError("there must be a template, and each needs two words")
        self._bigrams = bigrams
        self._marks = [
            [
                self._words(pa.array([marker])).hashes.tobytes()
                for marker in template.marks
            ]
            for template in templates
        ]
        self._index = HashIndex(np.concatenate(bigrams))
        self._template_of = counts_to_group_ids(sizes)
        self._least = np.ceil(sizes * min_score / (2 - min_score) - _EPSILON).astype(
            np.int64
        )
        self._most = np.floor(sizes * (2 - min_score) / min_score + _EPSILON).astype(
            np.int64
        )

    def _words(self, texts: pa.Array) -> Words:
        words = Words.normalised(texts)
        for variant, canonical in self._spellings:
            words.hashes[words.hashes == variant] = canonical
        return words

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        words = self._words(texts)
        bigrams = words.grams(2)
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        is_candidate = self._overlaps(words, bigrams) >= self._least
        for text_idx in np.flatnonzero(is_candidate.any(axis=1)):
            start, end = words.first[text_idx : text_idx + 2]
            matches = [
                match
                for template_idx in np.flatnonzero(is_candidate[text_idx])
                for match in self._matches(
                    template_idx, words.hashes[start:end], bigrams[start : end - 1]
                )
            ]
            selected = _remove_overlaps(matches, end - start)
            byte_spans = [
                (words.starts[start + match.start], words.ends[start + match.end - 1])
                for match in selected
            ]
            for match, span in zip(
                selected,
                words.code_points(text_idx, np.array(byte_spans, np.int64)),
                strict=True,
            ):
                template = self._templates[match.template]
                results[text_idx].append(
                    (template.license, template.family, match.score, *span)
                )
        return results

    def _overlaps(self, words: Words, bigrams: np.ndarray) -> np.ndarray:
        """Count the distinct bigrams that each full text shares with each template."""
        positions = np.flatnonzero(
            self._index.may_hold(bigrams) & (words.remaining() > 1)
        )
        positions = positions[
            np.unique(
                get_first_indices_and_counts(
                    salt_hashes(bigrams[positions], words.owner[positions])
                )[0]
            )
        ]
        query_indices, entry_indices = self._index.find(bigrams[positions])
        shape = (len(words.counts), len(self._templates))
        pair_indices = (
            words.owner[positions[query_indices]] * shape[1]
            + self._template_of[entry_indices]
        )
        return np.bincount(pair_indices, minlength=shape[0] * shape[1]).reshape(shape)

    def _matches(
        self, template_idx: int, word_hashes: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best match, if any, from the start of each run of bigrams shared with the template."""
        template_size = len(self._bigrams[template_idx])
        max_size = self._most[template_idx]
        is_shared = np.isin(bigrams, self._bigrams[template_idx])
        # Bigrams may repeat, so a passage can be longer than its distinct bigram count.
        starts = find_true_runs(is_shared)[0]
        shared_positions = np.flatnonzero(is_shared)
        shared_in_window = np.searchsorted(
            shared_positions, starts + 2 * max_size
        ) - np.searchsorted(shared_positions, starts)
        for start in starts[shared_in_window >= self._least[template_idx]].tolist():
            passage = bigrams[start : start + 2 * max_size]
            is_first = get_first_indices_and_counts(passage)[0] == np.arange(
                len(passage)
            )
            sizes = np.cumsum(is_first)
            overlaps = np.cumsum(is_first & is_shared[start : start + len(passage)])
            scores = 2 * overlaps / (sizes + template_size)
            best_idx = int(np.argmax(scores[sizes <= max_size]))
            end = start + best_idx + 2
            has_markers = all(
                marker in word_hashes[start:end].tobytes()
                for marker in self._marks[template_idx]
            )
            if has_markers and scores[best_idx] >= self._min_score - _EPSILON:
                yield _Match(
                    sizes[best_idx] + template_size - 3 * overlaps[best_idx],
                    template_idx,
                    start,
                    end,
                    float(scores[best_idx]),
                )


def _remove_overlaps(matches: list[_Match], n_words: int) -> list[_Match]:
    is_covered, selected = np.zeros(n_words, bool), []
    for match in sorted(matches):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
