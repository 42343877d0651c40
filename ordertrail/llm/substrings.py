"""Substring deduplication: remove passages that occur in an earlier document, using seed-and-extend matching.

1. Winnowing selects an anchor for each window of `min_words` words: its `anchor_words`-gram with the lowest hash.
   Equal windows have equal anchors, so no match is missed. Neighbouring windows share anchors, so few are shuffled.
2. Occurrences of an anchor found in multiple documents are seeds. The earliest is the leader; the rest are followers.
3. Each follower is joined only to its leader, and the match is extended in both directions over the anchor's windows.
4. A follower window that differs from the leader can still match another follower. These few windows are matched by
   content hash, which makes the result exact without comparing followers pairwise.
5. Overlapping or adjacent matches are merged into maximal repeats and removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    md5,
    row_number,
    struct,
    unhex,
)

from ordertrail.llm.arrays import (
    spans_to_mask,
    get_first_indices_and_counts,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_run_bounds,
    salt_hashes,
)
from ordertrail.llm.batches import (
    from_bytes_and_offsets,
    limit_batch_bytes,
    list_sizes,
    build_list_array,
    slice_batches,
)
from ordertrail.llm.words import Words

# Task-local state of an anchor occurrence, based only on the documents in that task.
_ALONE, _FOLLOWED, _FOLLOWS = range(3)
_NUM_STATES = 3
_ANCHOR_CACHE_SIZE = 200_000

_Batches = Iterable[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 5
) -> DataFrame:
    """Remove from each `text` every passage of at least `min_words` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim, and passages are matched against the original input.
    Returns `doc_id`, `n_words`, `n_removed`, the maximal `repeats` as half-open word index ranges, and the remaining
    `text` with its whitespace preserved. Longer anchors increase shuffle volume but produce fewer spurious matches.

    Null text is treated as empty. Rows sharing a `doc_id` are deduplicated by keeping the maximum text. Rows with a
    null id cannot be ordered and are dropped. Other columns are ignored.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor has at least one word, and no more than a repeat")
    limit_batch_bytes(docs.sparkSession)
    winnowing = _Winnowing(min_words, anchor_words)
    # The texts are shuffled once here, and all later steps reuse that shuffle.
    texts = (
        docs.select(col("doc_id").cast("long"), "text")
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    # An exact duplicate of an earlier text is a single repeat with no first occurrences, so it needs no seeds.
    originals = (
        texts.groupBy(unhex(md5("text")))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    seeded = texts.join(
        _find_shared_anchors(texts.join(originals, "doc_id", "left_semi"), winnowing),
        "doc_id",
    )

    def extract_contexts(leading: bool) -> DataFrame:
        schema = "anchor long, doc_id long, start long, before int, passage string"
        return seeded.mapInArrow(
            partial(_extract_anchor_contexts, winnowing, leading), schema
        )

    leaders = (
        extract_contexts(True)
        .drop("start")
        .toDF("anchor", "leader_id", "leader_before", "leader_passage")
    )
    # Neither side is an aggregate, so AQE can split the followers of a skewed anchor across tasks. The sort keeps
    # batch slices deterministic, so a retried task sends each row to the same shuffle partition.
    matches = (
        extract_contexts(False)
        .join(leaders.hint("merge"), "anchor", "left")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(
            partial(_extend_matches, winnowing),
            "doc_id long, start long, length long, anchor long, content long",
        )
    )
    repeats = _find_repeats_of_earlier_docs(matches)
    spans = repeats.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias("spans")
    )
    annotated = texts.join(spans, "doc_id", "left").join(
        originals.withColumn("original", lit(True)), "doc_id", "left"
    )
    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start:long,end:long>>, text string"
    return annotated.mapInArrow(partial(_remove_spans, min_words), schema)


class _Anchors(NamedTuple):
    """Anchors in text order: each one's hash, first word index, and the word range covered by its windows."""

    hashes: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray


class _Winnowing(NamedTuple):
    window_words: int
    anchor_words: int

    def anchors(self, words: Words) -> _Anchors:
        ngrams = words.grams(self.anchor_words)
        ngrams_per_window = self.window_words - self.anchor_words + 1
        # Pack the window offset into the low bits, so the minimum carries its position and ties pick the leftmost.
        offset_mask = np.uint64((1 << ngrams_per_window.bit_length()) - 1)
        ranks = ngrams & ~offset_mask
        min_ranks = ranks.copy()
        for offset in range(1, ngrams_per_window):
            np.minimum(
                min_ranks[:-offset],
                ranks[offset:] | np.uint64(offset),
                out=min_ranks[:-offset],
            )
        windows = np.flatnonzero(words.remaining() >= self.window_words)
        selected = windows + (min_ranks[windows] & offset_mask).view(np.int64)
        bounds = find_run_bounds(selected)
        positions = selected[bounds[:-1]]
        return _Anchors(
            ngrams[positions],
            positions,
            windows[bounds[:-1]],
            windows[bounds[1:] - 1] + self.window_words,
        )


def _find_shared_anchors(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return the anchors each document shares with another, encoded as `2 * anchor_index + is_leader`."""
    occurrences = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_emit_anchor_occurrences, winnowing), "key long, doc_id long, code long"
    )
    key_window = Window.partitionBy("key").orderBy("doc_id", "code")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = col("code") % _NUM_STATES
    is_shared = (F.max(state).over(full_window) != _ALONE) | (
        F.min("doc_id").over(full_window) < F.max("doc_id").over(full_window)
    )
    is_leader = (row_number().over(key_window) == 1) & (state != _FOLLOWS)
    seed = 2 * expr(f"code div {_NUM_STATES}") + is_leader.cast("int")
    return (
        occurrences.withColumns({"is_shared": is_shared, "seed": seed})
        .filter("is_shared")
        .groupBy("doc_id")
        .agg(collect_list("seed").alias("seeds"))
    )


def _emit_anchor_occurrences(
    winnowing: _Winnowing, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor, packing its index in the document and its state into `code`. Expects sorted documents.

    When documents in the same task share an anchor, only its first occurrence has to be grouped with those from other
    tasks, so the rest are salted by `doc_id`. This limits skew to about one row per task for a hot anchor.
    """
    anchor_cache = np.empty(0, np.uint64)
    for batch in slice_batches(batches, "text"):
        words = Words.verbatim(batch["text"])
        anchors = winnowing.anchors(words)
        row_idx = words.owner[anchors.at]
        doc_ids = batch["doc_id"].to_numpy()[row_idx]
        first_idx = get_first_indices_and_counts(anchors.hashes)[0]
        is_cached = np.searchsorted(anchor_cache, anchors.hashes) < np.searchsorted(
            anchor_cache, anchors.hashes, "right"
        )
        is_shared = (
            np.bincount(
                first_idx[row_idx[first_idx] < row_idx], minlength=len(first_idx)
            )
            > 0
        )[first_idx]
        is_follower = is_cached | (is_shared & (first_idx < np.arange(len(first_idx))))
        is_local_leader = is_shared & ~is_follower
        retained = (
            anchor_cache if len(anchor_cache) < _ANCHOR_CACHE_SIZE else anchor_cache[:0]
        )
        anchor_cache = np.sort(
            np.concatenate([retained, anchors.hashes[is_local_leader]])
        )
        keys = np.where(
            is_follower, salt_hashes(anchors.hashes, doc_ids), anchors.hashes
        )
        codes = concat_ranges(0, np.bincount(row_idx)) * _NUM_STATES + np.select(
            [is_follower, is_local_leader], [_FOLLOWS, _FOLLOWED], _ALONE
        )
        yield pa.record_batch(
            {"key": keys.view(np.int64), "doc_id": doc_ids, "code": codes}
        )


def _extract_anchor_contexts(
    winnowing: _Winnowing, leading: bool, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the `passage` covered by each leader's (or follower's) windows, and its word count `before` the anchor.

    The join key already guarantees that anchors match, so the passage includes only the anchor's first word.
    """
    for batch in slice_batches(batches, "text"):
        words = Words.verbatim(batch["text"])
        anchors = winnowing.anchors(words)
        anchor_idx, is_leader = np.divmod(batch["seeds"].flatten().to_numpy(), 2)
        row_idx = counts_to_group_ids(list_sizes(batch["seeds"]))[is_leader == leading]
        selected = (
            np.searchsorted(anchors.at, words.first)[row_idx]
            + anchor_idx[is_leader == leading]
        )
        hashes, positions, start, end = (values[selected] for values in anchors)
        segment_starts = np.column_stack(
            [words.starts[start], words.ends[positions + winnowing.anchor_words - 1]]
        ).ravel()
        sizes = (
            np.column_stack([words.ends[positions], words.ends[end - 1]]).ravel()
            - segment_starts
        )
        yield pa.record_batch(
            {
                "anchor": hashes.view(np.int64),
                "doc_id": batch["doc_id"].take(row_idx),
                "start": start - words.first[row_idx],
                "before": (positions - start).astype(np.int32),
                "passage": from_bytes_and_offsets(
                    words.data[concat_ranges(segment_starts, sizes)],
                    counts_to_offsets(sizes)[::2],
                    pa.string(),
                ),
            }
        )


def _extend_matches(
    winnowing: _Winnowing, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed repeats with a null `content`, and candidate windows with their `content` hash."""
    omitted_words = winnowing.anchor_words - 1
    window_size = winnowing.window_words - omitted_words
    for batch in slice_batches(batches, "passage", row_bytes=64):
        follower = Words.verbatim(batch["passage"])
        doc_ids = batch["doc_id"].to_numpy()
        passage_starts = batch["start"].to_numpy()
        left, right = _find_common_span(follower, batch)
        is_after_leader = doc_ids > batch["leader_id"].fill_null(0).to_numpy()
        repeats = np.flatnonzero(is_after_leader & (right - left >= window_size))
        null_keys = pa.nulls(len(repeats), pa.int64())
        yield _build_span_batch(
            doc_ids[repeats],
            (passage_starts + left)[repeats],
            (right - left + omitted_words)[repeats],
            null_keys,
            null_keys,
        )

        word_idx = concat_ranges(0, follower.counts)
        is_mismatch = (word_idx < left[follower.owner]) | (
            word_idx + window_size > right[follower.owner]
        )
        windows = np.flatnonzero(is_mismatch & (follower.remaining() >= window_size))
        row_idx = follower.owner[windows]
        anchors = batch["anchor"].to_numpy()[row_idx]
        anchor_offsets = batch["before"].to_numpy()[row_idx] - word_idx[windows]
        content_hashes = salt_hashes(
            salt_hashes(follower.grams(window_size)[windows], anchor_offsets), anchors
        ).view(np.int64)
        # Rows arrive in document order, so a window seen in an earlier document of this slice is a confirmed repeat.
        is_confirmed = (
            doc_ids[row_idx]
            > doc_ids[row_idx][get_first_indices_and_counts(content_hashes)[0]]
        )
        keys = (
            pa.array(values, mask=is_confirmed) for values in (anchors, content_hashes)
        )
        yield _build_span_batch(
            doc_ids[row_idx],
            passage_starts[row_idx] + word_idx[windows],
            np.full(len(row_idx), winnowing.window_words),
            *keys,
        )


def _build_span_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["doc_id", "start", "length", "anchor", "content"]
    )


def _find_common_span(
    follower: Words, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right bounds of the span around the anchor where each follower matches its leader."""
    leader = Words.verbatim(batch["leader_passage"])
    row_idx = follower.owner
    word_idx = concat_ranges(0, follower.counts)
    relative_idx = word_idx - batch["before"].to_numpy()[row_idx]
    leader_idx = relative_idx + batch["leader_before"].fill_null(0).to_numpy()[row_idx]
    is_match = (leader_idx >= 0) & (leader_idx < leader.counts[row_idx])
    is_match[is_match] = (
        follower.hashes[is_match]
        == leader.hashes[(leader.first[row_idx] + leader_idx)[is_match]]
    )
    left = np.maximum.reduceat(
        np.where(~is_match & (relative_idx < 0), word_idx + 1, 0), follower.first[:-1]
    )
    right = np.minimum.reduceat(
        np.where(~is_match & (relative_idx >= 0), word_idx, follower.counts[row_idx]),
        follower.first[:-1],
    )
    return left, right


def _find_repeats_of_earlier_docs(matches: DataFrame) -> DataFrame:
    """Keep confirmed repeats (partitioned by document to avoid skew) and candidates seen under a smaller `doc_id`."""
    content_window = Window.partitionBy("anchor", coalesce("content", "doc_id"))
    with_earliest = matches.withColumn("earliest", F.min("doc_id").over(content_window))
    return with_earliest.filter(
        col("content").isNull() | (col("doc_id") > col("earliest"))
    )


def _remove_spans(min_words: int, batches: _Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = Words.verbatim(batch["text"])
        spans = batch["spans"].flatten()
        span_starts = (
            words.first[counts_to_group_ids(list_sizes(batch["spans"]))]
            + spans.field("start").to_numpy()
        )
        remove_mask = spans_to_mask(
            span_starts, span_starts + spans.field("length").to_numpy(), len(words)
        )
        is_duplicate = batch["original"].is_null().to_numpy(zero_copy_only=False) & (
            words.counts >= min_words
        )
        remove_mask |= is_duplicate[words.owner]
        bounds = find_run_bounds(np.where(remove_mask, words.owner, -1))
        is_repeat = remove_mask[bounds[:-1]]
        start = bounds[:-1][is_repeat]
        end = bounds[1:][is_repeat]
        row_idx = words.owner[start]
        repeats = pa.StructArray.from_arrays(
            [start - words.first[row_idx], end - words.first[row_idx]], ["start", "end"]
        )

        removed_sizes = words.ends[end - 1] - words.starts[start]
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(words.starts[start], removed_sizes)] = False
        keep_mask[words.text_starts[1:] - 1] = False
        sizes = (
            np.diff(words.text_starts)
            - 1
            - np.bincount(row_idx, removed_sizes, len(batch)).astype(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(row_idx, end - start, len(batch)).astype(
                    np.int64
                ),
                "repeats": build_list_array(
                    repeats, np.searchsorted(start, words.first)
                ),
                "text": from_bytes_and_offsets(
                    words.data[keep_mask], counts_to_offsets(sizes), pa.string()
                ),
            }
        )
