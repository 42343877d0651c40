"""Document quality filtering based on heuristic rules and the fraction of words in content lines.

A conditional random field (CRF) labels each line as content or boilerplate, using its surface features and the labels
of adjacent lines. This module also trains the CRF on documents with quality labels.
"""

from __future__ import annotations

import string
import warnings
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, col, xxhash64

from ordertrail.llm.arrays import (
    spans_to_mask,
    get_first_indices_and_counts,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    salt_hashes,
)
from ordertrail.llm.batches import list_sizes, build_list_array, map_column
from ordertrail.llm.crf import LinearChainCRF, fit_crf
from ordertrail.llm.words import (
    Words,
    byte_class,
    in_byte_class,
    hash_spans,
    is_code_point_start,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPEAT_NGRAM_SIZE = 3
_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
_SENTENCE_ENDS = byte_class(b".!?\"'")
_NUM_FEATURES = 18

# Fallback model that labels every line as content.
UNTRAINED_MODEL = LinearChainCRF(np.zeros(_NUM_FEATURES), np.zeros((2, 2)))

# In training, a line shared by this many sampled documents is boilerplate even in a high-quality one. It is taken from
# at most this many documents, so that neither a common footer nor a large group of duplicates dominates the data.
_SHARED_BY = 4
_LINES_PER_PASSAGE = 3
_LINES_PER_TRAINING_CHAIN = 32

_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, content_share double, boilerplate_lines array<int>"""


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    min_content_share: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute quality metrics and a `kept` flag from the full `text` of each row. Requires no shuffle.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the characters `#*$%&|<>`,
    `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in repeated
    trigrams. `base_failed` flags texts with fewer than 50 words, or with over half of them repeated. Other texts are
    kept if `content_share`, the fraction of words in content lines, is at least `min_content_share`.
    `boilerplate_lines` lists the zero-based numbers of the lines labelled as boilerplate.

    Null text is treated as empty, has a `content_share` of 0 and fails. Returns one row per input row, including
    duplicates and rows with a null id. Only the columns in `keep` are passed through, and an output column replaces
    one with the same name.
    """
    return map_column(
        docs,
        "text",
        partial(_compute_verdicts, model, min_content_share),
        _VERDICT_SCHEMA,
        keep,
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 2000,
    max_doc_lines: int = 200,
) -> LinearChainCRF:
    """Train the line classifier from `labels`, which maps some `doc_id` values to a `quality` of 0 or 1.

    Samples `sample_docs` labelled documents by hash, then drops those with more than `max_doc_lines` lines. Lines from
    low-quality documents and lines shared by several documents are the boilerplate examples. Null labels are skipped,
    and duplicate labels resolve to the minimum. If the sample lacks either class, warns and returns a model that
    labels every line as content.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_docs)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = sample.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    feature_schema = "lines array<long>, features array<double>"
    with_features = map_column(
        sample, "text", _extract_line_features, feature_schema, ["doc_id", "quality"]
    )
    table = (
        with_features.filter(array_size("lines").between(1, max_doc_lines))
        .toArrow()
        .sort_by("doc_id")
    )
    is_high_quality = table["quality"].to_numpy() == 1
    if is_high_quality.all() or not is_high_quality.any():
        warnings.warn(
            "the labels lack good or poor documents, so only the fixed rules apply",
            stacklevel=2,
        )
        return UNTRAINED_MODEL

    lines = table["lines"].combine_chunks()
    line_counts = list_sizes(lines)
    line_hashes = lines.flatten().to_pylist()
    docs_by_line: defaultdict[int, dict[int, int]] = defaultdict(dict)
    line_doc_pairs = zip(
        line_hashes, counts_to_group_ids(line_counts).tolist(), strict=True
    )
    is_included = np.array(
        [
            docs_by_line[line].setdefault(doc, len(docs_by_line[line])) < _SHARED_BY
            for line, doc in line_doc_pairs
        ]
    )
    is_content = np.repeat(is_high_quality, line_counts) & [
        len(docs_by_line[line]) < _SHARED_BY for line in line_hashes
    ]
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )

    # Most documents are all content or all boilerplate, so the model would learn never to transition between labels.
    # To avoid this, split them into short passages and shuffle those into mixed training chains.
    passage_ids = np.cumsum(
        concat_ranges(0, line_counts) % _LINES_PER_PASSAGE == 0
    ).astype(np.uint64)
    shuffled_indices = np.flatnonzero(is_included)[
        np.argsort(mix64(passage_ids[is_included]), kind="stable")
    ]
    chain_positions = np.arange(len(shuffled_indices)) % _LINES_PER_TRAINING_CHAIN
    return fit_crf(
        features[shuffled_indices],
        is_content[shuffled_indices].astype(np.int64),
        chain_positions,
    )


def _count_between(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


class _Lines:
    """The non-blank lines of a batch of texts, indexed consecutively across the batch as in `Words`."""

    def __init__(self, words: Words):
        self._words = words
        bounds = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
        word_offsets = np.searchsorted(words.starts, bounds)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        self._byte_bounds = np.append(bounds[non_blank], len(words.data))
        self._word_bounds = np.append(word_offsets[non_blank], len(words))
        self.n_words = np.diff(self._word_bounds)
        self.owner = words.owner[word_offsets[non_blank]]
        self.first = np.searchsorted(word_offsets[non_blank], words.first)
        self.places = concat_ranges(0, np.diff(self.first))
        self.numbers = (
            non_blank - np.searchsorted(bounds, words.text_starts)[self.owner]
        )
        self.hashes = hash_spans(
            words.data, bounds[non_blank], bounds[non_blank + 1] - 1
        )
        self.is_duplicate = get_first_indices_and_counts(
            salt_hashes(self.hashes, self.owner)
        )[0] < np.arange(len(non_blank))

        ngram_starts = np.flatnonzero(words.remaining() >= _REPEAT_NGRAM_SIZE)
        repeat_starts = ngram_starts[
            get_first_indices_and_counts(
                salt_hashes(words.grams(_REPEAT_NGRAM_SIZE), words.owner)[ngram_starts]
            )[1]
            > 1
        ]
        self.word_is_repeated = spans_to_mask(
            repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE, len(words)
        )

    def features(self) -> np.ndarray:
        """Return language-independent surface features for each line, plus a copy scaled by its log word count."""
        words = self._words
        word_bytes = np.add.reduceat(words.ends - words.starts, self._word_bounds[:-1])
        symbols, capitals, digits, punctuation = (
            _count_between(in_byte_class(words.data, char_class), self._byte_bounds)
            for char_class in (_SYMBOLS, _CAPITALS, _DIGITS, _PUNCTUATION)
        )
        base_features = np.column_stack(
            [
                np.ones(len(self.owner)),
                np.minimum(word_bytes / self.n_words / 12, 1),
                np.minimum(2 * symbols / self.n_words, 1),
                capitals / word_bytes,
                digits / word_bytes,
                punctuation / word_bytes,
                in_byte_class(
                    words.data[words.ends[self._word_bounds[1:] - 1] - 1],
                    _SENTENCE_ENDS,
                ),
                _count_between(self.word_is_repeated, self._word_bounds) / self.n_words,
                self.is_duplicate,
            ]
        )
        return np.hstack(
            [base_features, base_features * np.log(self.n_words)[:, None] / 2]
        )


def _extract_line_features(texts: pa.Array) -> list[pa.Array]:
    lines = _Lines(Words.verbatim(texts))
    return [
        build_list_array(lines.hashes.view(np.int64), lines.first),
        build_list_array(lines.features().ravel(), lines.first * _NUM_FEATURES),
    ]


def _compute_verdicts(
    model: LinearChainCRF, min_content_share: float, texts: pa.Array
) -> list:
    words = Words.verbatim(texts)
    lines = _Lines(words)
    word_bytes = np.bincount(words.owner, words.ends - words.starts, len(texts)).astype(
        np.int64
    )
    n_repeat_words = _count_between(lines.word_is_repeated, words.first)
    base_failed = (words.counts < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    )

    is_content = model.viterbi(lines.features(), lines.places)
    content_share = np.bincount(
        lines.owner, lines.n_words * is_content, len(texts)
    ) / np.maximum(words.counts, 1)
    boilerplate = np.flatnonzero(~is_content)
    return [
        words.counts,
        word_bytes
        - _count_between(~is_code_point_start(words.data), words.text_starts),
        _count_between(in_byte_class(words.data, _SYMBOLS), words.text_starts),
        _count_between(lines.is_duplicate, lines.first),
        n_repeat_words,
        base_failed,
        ~base_failed & (content_share >= min_content_share),
        content_share,
        build_list_array(
            lines.numbers[boilerplate].astype(np.int32),
            np.searchsorted(boilerplate, lines.first),
        ),
    ]
