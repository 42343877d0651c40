"""Detect benchmark contamination in documents, including copies with word-level edits.

The benchmark is indexed in blocks of bounded size, and the corpus is scanned once per block and never shuffled.
Windows of roughly an item's length are hashed with `cgk`, and every collision is verified by exact edit distance.
Because `cgk` handles many deletions poorly, a text shorter than an item is also a candidate if they share a segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
    md5,
    min_by,
    pmod,
    split,
    struct,
    xxhash64,
)

from ordertrail.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    mix64,
    counts_to_group_ids,
    concat_ranges,
)
from ordertrail.llm.batches import map_column
from ordertrail.llm.cgk import EditHasher, find_best_substring_match, calibrate_hasher
from ordertrail.llm.words import Words
from ordertrail.operators.joins import lookup_join
from ordertrail.workspace import materialize

_PREFILTER_NGRAM_SIZES = (2, 3)
_WINDOW_BATCH_SIZE = 1024
_HITS_SCHEMA = (
    "hits array<struct<passage:string,n_words:int,distance:int,start:long,end:long>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    target_recall: float = 0.99,
    min_words: int = 8,
    block_passages: int = 10_000,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair where the document's `text` contains the benchmark item.

    Words are case-insensitive runs of letters and digits. An item matches if inserting, deleting or replacing at most
    `max_edit_ratio` of its words yields a substring of the text. A single line of an item also counts, unless another
    item shares that line. Items and lines shorter than `min_words` words are skipped, as they could match by chance.
    Exact copies are always found, as are copies in a text shorter than the item. For other copies, `target_recall` is
    the recall at the maximum number of edits, assuming random edit types and positions.

    Each row describes the longest match: its `n_words`, its edit `distance`, and its `start` and `end` offsets in code
    points. Null and empty texts in either input never match. Rows with the same id, including a null id, are reported
    as one. Other columns are ignored.
    """
    if not 0 <= max_edit_ratio < 0.5 or min_words < 1:
        raise ValueError(
            "edits must stay below half of the words, and a passage needs a word"
        )
    item_passages = materialize(_extract_benchmark_passages(benchmark))
    passages = item_passages.select("passage", "text").distinct()
    # In the index, 1,000 characters use about as much memory as the hash keys of one passage.
    estimated_size = passages.agg(F.sum(1 + F.length("text") / 1000)).first()[0] or 1
    n_blocks = math.ceil(estimated_size / block_passages)
    block_hits = []
    for block in range(n_blocks):
        table = passages.filter(
            pmod(xxhash64("passage"), lit(n_blocks)) == block
        ).toArrow()
        index = _PassageIndex(table, max_edit_ratio, target_recall, min_words)
        search_results = map_column(
            docs, "text", index.search, _HITS_SCHEMA, ["doc_id"]
        )
        # Materializing a block's hits releases its index, so no plan or task holds more than one index.
        block_hits.append(materialize(search_results.select("doc_id", inline("hits"))))
    hits = reduce(DataFrame.union, block_hits)
    match = struct("n_words", "distance", "start", "end")
    return (
        lookup_join(
            hits,
            item_passages.select("passage", "item_id"),
            ["passage"],
            spread_by=["doc_id"],
        )
        .groupBy("doc_id", "item_id")
        .agg(
            min_by(match, struct(-col("n_words"), "distance", "start", "end")).alias(
                "match"
            )
        )
        .select("doc_id", "item_id", "match.*")
    )


def _extract_benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """Return each `text` to search for, with its digest as `passage`, once per `item_id` it identifies."""
    items = benchmark.select("item_id", make_valid_utf8("text").alias("text")).filter(
        col("text") != ""
    )
    lines = items.select(
        "item_id",
        xxhash64("text").alias("item"),
        explode(split("text", "\n")).alias("text"),
    )
    unique_lines = (
        lines.groupBy("text")
        .agg((F.min("item") == F.max("item")).alias("telling"))
        .filter("telling")
    )
    item_lines = lookup_join(
        lines, unique_lines, ["text"], "left_semi", spread_by=["item_id"]
    ).select("item_id", "text")
    return items.union(item_lines).distinct().withColumn("passage", md5("text"))


def _window_size(n_words: int) -> int:
    """Round a length down by less than 20%, so that passages of similar length share a window size."""
    size = 1
    while (next_size := max(size + 1, size * 5 // 4)) <= n_words:
        size = next_size
    return size


class _PaddedTexts:
    """Word `hashes` for a batch of texts, with `padding` tokens around each so windows can extend past its ends.

    Text `t` has `counts[t]` words starting at `first[t]`, which is offset by `shift[t]` from its unpadded position.
    """

    def __init__(self, words: Words, padding: int):
        self.counts = words.counts
        self.shift = (np.arange(len(self.counts)) + 1) * padding
        self.first = words.first[:-1] + self.shift
        # The CGK walk advances past this padding value like any unrelated word, but would get stuck on a zero.
        self.hashes = np.full(
            len(words) + (len(self.counts) + 1) * padding, GOLDEN_GAMMA
        )
        self.hashes[concat_ranges(self.first, self.counts)] = words.hashes


class _PigeonholeFilter:
    """Index of `max_edits + 1` segments per passage, so every copy contains at least one segment unchanged."""

    def __init__(self, words: Words, passage_ids: np.ndarray, max_edits: np.ndarray):
        self._size = int((words.counts[passage_ids] // (max_edits + 1)).min())
        self._passage = np.repeat(passage_ids, max_edits + 1)
        self._lengths = words.counts[self._passage]
        self._edits = np.repeat(max_edits, max_edits + 1)
        self._keys = HashIndex(
            self._hash(
                words.hashes,
                words.first[self._passage]
                + concat_ranges(0, max_edits + 1) * self._size,
            )
        )

    def in_shorter_texts(
        self, words: Words, text_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield stacked passage ids, text ids and text start offsets for texts that may be shortened copies."""
        text_ids = np.unique(text_ids[words.counts[text_ids] < self._lengths.max()])
        positions = concat_ranges(
            words.first[text_ids],
            np.maximum(words.counts[text_ids] - self._size + 1, 0),
        )
        for batch_start in range(0, len(positions), _WINDOW_BATCH_SIZE):
            starts = positions[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            query_ids, segment_ids = self._keys.find(self._hash(words.hashes, starts))
            matched_text_ids = words.owner[starts[query_ids]]
            length_diff = self._lengths[segment_ids] - words.counts[matched_text_ids]
            candidates = np.stack(
                [
                    self._passage[segment_ids],
                    matched_text_ids,
                    words.first[matched_text_ids],
                ]
            )
            yield candidates[
                :, (length_diff > 0) & (length_diff <= self._edits[segment_ids])
            ]

    def _hash(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, offset: mix64(acc + word_hashes[starts + offset]),
            range(self._size),
            GOLDEN_GAMMA,
        )


class _WindowTable(NamedTuple):
    """Index of same-size windows, storing each one's `passage` and its word offset in that passage (`skipped`)."""

    hasher: EditHasher
    edits: int
    grams: dict[int, HashIndex]
    keys: HashIndex
    passage: np.ndarray
    skipped: np.ndarray
    pieces: _PigeonholeFilter

    def worth_hashing(
        self, texts: _PaddedTexts, ngrams: dict[int, tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return stacked text ids and start offsets of the windows that pass the n-gram count and length filters.

        Each edit changes at most n of a passage's n-grams and shortens the copy by at most one word.
        """
        is_candidate = np.ones(len(texts.hashes), bool)
        for size, (positions, hashes) in ngrams.items():
            ngram_count = self.hasher.size - size + 1
            min_matches = ngram_count - size * self.edits
            if min_matches > 0:
                matched = positions[self.grams[size].may_hold(hashes)]
                last = matched[min_matches - 1 :]
                earliest = (
                    np.maximum(last - ngram_count, np.append(-1, matched)[: len(last)])
                    + 1
                )
                meets_threshold = np.zeros(len(is_candidate), bool)
                meets_threshold[
                    concat_ranges(
                        earliest, np.maximum(matched[: len(last)] + 1 - earliest, 0)
                    )
                ] = True
                is_candidate &= meets_threshold
        starts = np.flatnonzero(is_candidate)
        min_length = self.hasher.size - self.edits
        low = np.searchsorted(starts, texts.first - self.edits)
        high = np.searchsorted(starts, texts.first + texts.counts - min_length, "right")
        counts = np.where(texts.counts >= min_length, high - low, 0)
        return np.stack(
            [counts_to_group_ids(counts), starts[concat_ranges(low, counts)]]
        )


class _PassageIndex:
    """Search index for one block of passages. Each is keyed by its first and last windows, which together cover it."""

    def __init__(
        self,
        passages: pa.Table,
        max_edit_ratio: float,
        target_recall: float,
        min_words: int,
    ):
        words = Words.normalised(passages["text"].combine_chunks())
        self._names = passages["passage"].to_pylist()
        self._hashes = words.hashes
        self._first = words.first
        self._lengths = words.counts
        self._edits = (words.counts * max_edit_ratio + 1e-9).astype(np.int64)
        ngrams = {
            size: (words.grams(size), words.remaining() >= size)
            for size in _PREFILTER_NGRAM_SIZES
        }

        def build_ngram_indexes(mask: np.ndarray | bool) -> dict[int, HashIndex]:
            return {
                size: HashIndex(np.unique(hashes[complete & mask]))
                for size, (hashes, complete) in ngrams.items()
            }

        self._grams = build_ngram_indexes(True)
        self._tables = []
        sizes = np.array(
            [
                _window_size(count) if count >= min_words else 0
                for count in words.counts.tolist()
            ]
        )
        for size in np.unique(sizes[sizes > 0]).tolist():
            passage_ids = np.repeat(np.flatnonzero(sizes == size), 2)
            offsets = (words.counts[passage_ids] - size) * (
                np.arange(len(passage_ids)) % 2
            )
            max_edits = int(self._edits[passage_ids].max())
            hasher = calibrate_hasher(size, max_edits, target_recall)
            keys = hasher.keys(words.hashes, words.first[passage_ids] + offsets)
            prefilter = build_ngram_indexes(sizes[words.owner] == size)
            segments = _PigeonholeFilter(
                words, passage_ids[::2], self._edits[passage_ids[::2]]
            )
            self._tables.append(
                _WindowTable(
                    hasher,
                    max_edits,
                    prefilter,
                    HashIndex(keys.ravel()),
                    passage_ids,
                    offsets,
                    segments,
                )
            )

    def search(self, texts: pa.Array) -> list:
        """Return a single column listing, for each text, the best match of every passage it contains."""
        words = Words.normalised(texts)
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for passage_id, text_id, start, end in self._suspect_regions(words):
            max_distance = (
                best[text_id][passage_id][2] - 1
                if passage_id in best[text_id]
                else self._edits[passage_id]
            )
            pattern = self._hashes[
                self._first[passage_id] : self._first[passage_id + 1]
            ].tolist()
            region = words.hashes[start:end].tolist()
            distance, stop = find_best_substring_match(pattern, region)
            if distance <= max_distance:
                length = find_best_substring_match(
                    pattern[::-1], region[stop - 1 :: -1]
                )[1]
                span = np.array(
                    [words.starts[start + stop - length], words.ends[start + stop - 1]]
                )
                best[text_id][passage_id] = (
                    self._names[passage_id],
                    len(pattern),
                    distance,
                    *words.code_points(text_id, span),
                )
        return [[list(hits.values()) for hits in best]]

    def _suspect_regions(self, words: Words) -> list[list[int]]:
        """Merge overlapping collisions into candidate regions of [passage id, text id, start word, end word]."""
        collisions = np.concatenate(
            [np.empty((3, 0), np.int64), *self._collisions(words)], axis=1
        )
        passage_ids, text_ids, estimated_starts = collisions[
            :, np.lexsort(collisions[::-1])
        ]
        margin = 2 * self._edits[passage_ids] + 1
        starts = np.maximum(estimated_starts - margin, words.first[text_ids])
        ends = np.minimum(
            estimated_starts + self._lengths[passage_ids] + margin,
            words.first[text_ids + 1],
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (passage_ids[1:] != passage_ids[:-1]) | (
            starts[1:] >= ends[:-1]
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return np.column_stack(
            [passage_ids[is_first], text_ids[is_first], starts[is_first], ends[is_last]]
        ).tolist()

    def _collisions(self, words: Words) -> Iterator[np.ndarray]:
        """Yield hash collisions as stacked passage ids, text ids and estimated passage start offsets in words."""
        padded = _PaddedTexts(
            words, max((table.edits for table in self._tables), default=0)
        )
        remaining, ngrams = words.remaining(), {}
        for size, ngram_index in self._grams.items():
            hashes = words.grams(size)
            positions = np.flatnonzero(
                ngram_index.may_hold(hashes) & (remaining >= size)
            )
            ngrams[size] = (
                positions + padded.shift[words.owner[positions]],
                hashes[positions],
            )
        for table in self._tables:
            windows = table.worth_hashing(padded, ngrams)
            n_entries = len(table.passage)
            yield from table.pieces.in_shorter_texts(words, windows[0])
            for batch_start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE):
                batch_text_ids, starts = windows[
                    :, batch_start : batch_start + _WINDOW_BATCH_SIZE
                ]
                query_ids, entry_ids = table.keys.find(
                    table.hasher.keys(padded.hashes, starts).ravel()
                )
                window_ids, entry_ids = np.divmod(
                    np.unique(
                        query_ids % len(starts) * n_entries + entry_ids % n_entries
                    ),
                    n_entries,
                )
                text_ids = batch_text_ids[window_ids]
                yield np.stack(
                    [
                        table.passage[entry_ids],
                        text_ids,
                        starts[window_ids]
                        - padded.shift[text_ids]
                        - table.skipped[entry_ids],
                    ]
                )
