from __future__ import annotations

import random
from itertools import groupby

import pytest

from ordertrail.llm import jobs
from ordertrail.llm.substrings import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    apply_random_edits,
    random_words,
    read_sample_rows,
    sha256,
    split_words,
)


def find_removed_positions_brute_force(texts, min_words=13):
    seen_ngrams = set()
    for text in texts:
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        yield {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(min_words)
        }
        seen_ngrams.update(ngrams)


def assert_matches_brute_force(result_df, texts, min_words=13):
    for row, text, removed in zip(
        collect_sorted(result_df),
        texts,
        find_removed_positions_brute_force(texts, min_words),
        strict=True,
    ):
        words = split_words(text)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [tuple(span) for span in row.repeats] == [
            (run[0], run[-1] + 1) for run in removed_runs
        ]
        assert split_words(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(1)
    base_doc = random_words(rng, 300)
    passage = random_words(rng, 60)
    long_doc = random_words(rng, 200_000)
    texts = [
        base_doc,
        base_doc,
        long_doc,
        long_doc[50_000:150_000],
        base_doc[:12],
        base_doc[:13],
        ["same"] * 40,
        ["same"] * 14,
    ]
    texts += [apply_random_edits(rng, base_doc, 12) for _ in range(30)]
    texts += [
        random_words(rng, 20) + passage[: rng.randint(8, 60)] + random_words(rng, 9)
        for _ in range(40)
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    assert_matches_brute_force(remove_repeats(create_documents_df(spark, texts)), texts)


@pytest.mark.parametrize(("min_words", "anchor_words"), [(13, 5), (6, 1), (9, 9)])
def test_matches_brute_force_when_every_anchor_is_a_hot_key(
    spark, min_words, anchor_words
):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(200)]
    assert_matches_brute_force(
        remove_repeats(create_documents_df(spark, texts), min_words, anchor_words),
        texts,
        min_words,
    )


def test_preserves_whitespace_and_duplicates_within_a_document(spark):
    texts = ["a b c x a b c", "one\ta b\nc  two"]
    assert [
        row.text
        for row in collect_sorted(
            remove_repeats(create_documents_df(spark, texts), 3, 2)
        )
    ] == [texts[0], "one\t  two"]


def test_handles_duplicate_and_null_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (2, "z a b c"), (None, "a b c")]
    result_df = remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), 3, 2
    )
    assert [(row.doc_id, row.text) for row in collect_sorted(result_df)] == [
        (1, "a b c"),
        (2, "z "),
    ]


def test_job_matches_brute_force_on_sample_corpus(spark, data_root):
    texts = [row["text"] for row in read_sample_rows(data_root / "sf0.01")]
    result = collect_sorted(jobs.substring_dedup(spark, str(data_root / "sf0.01")))
    for row, text, removed in zip(
        result, texts, find_removed_positions_brute_force(texts), strict=True
    ):
        retained_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed
        ]
        assert (row.n_removed, row.kept_sha256) == (
            len(removed),
            sha256(" ".join(retained_words)),
        )
