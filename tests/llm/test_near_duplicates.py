from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ordertrail.llm import jobs, near_duplicates
from ordertrail.llm.arrays import mix64
from ordertrail.llm.darts import compute_dart_signatures
from ordertrail.llm.near_duplicates import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    apply_random_edits,
    random_words,
    read_sample_rows,
    split_words,
)


def cluster_duplicates_brute_force(texts):
    shingle_counts = []
    inverted_index = defaultdict(list)
    for doc_id, words in enumerate(
        split_words(text and text.lower()) for text in texts
    ):
        shingle_counts.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
        )
        for shingle in shingle_counts[-1]:
            inverted_index[shingle].append(doc_id)
    labels = list(range(len(texts)))
    for left, right in {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }:
        if (
            5 * (shingle_counts[left] & shingle_counts[right]).total()
            >= 4 * (shingle_counts[left] | shingle_counts[right]).total()
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(label, labels.count(label)) for label in labels]


@pytest.mark.parametrize(("size", "scale"), [(3, 0.2), (40, 6.0), (30_000, 1.0)])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(size, scale):
    weights = np.random.default_rng(size).exponential(scale, (2, size))
    elements = np.tile(mix64(np.arange(1, size + 1, dtype=np.uint64)), 2)
    left, right = compute_dart_signatures(
        elements, weights.ravel(), np.repeat([0, 1], size), 2, 4096
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert len(set(left)) == 4096


def test_splitting_candidates_into_blocks_preserves_clusters(spark):
    rng = random.Random(1)
    base = random_words(rng, 200)
    passage = random_words(rng, 100)
    long_doc = random_words(rng, 150_000)
    texts = [base] * 30 + [
        apply_random_edits(rng, base, rng.randint(1, 8)) for _ in range(60)
    ]
    texts += [passage + random_words(rng, rng.randint(5, 40)) for _ in range(40)]
    texts.append(random_words(rng, 200))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    unique_words = [f"w{i}" for i in range(104)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        unique_words,
        unique_words[:84],
        unique_words[21:],
        ["la"] * 10,
        ["la"] * 30,
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, "a b", "b a", "A  b"]
    rng.shuffle(texts)
    result = near_duplicate_classes(create_documents_df(spark, texts), block_load=3000)
    assert [
        (row.class_id, row.class_size) for row in collect_sorted(result)
    ] == cluster_duplicates_brute_force(texts)


def test_pages_sharing_only_a_template_are_not_compared_with_every_block(
    spark, monkeypatch
):
    template = [f"w{i}" for i in range(104)]
    pages = [
        template + [f"p{page}x{i}" for i in range(14 + page % 5)] for page in range(240)
    ]
    texts = [
        " ".join(words) for words in [*pages, [*pages[0], "more"], [*pages[4], "more"]]
    ]
    block_assignments = []
    original_fn = near_duplicates._meetings

    def capture_assignments(*args):
        block_assignments.append(original_fn(*args))
        return block_assignments[-1]

    monkeypatch.setattr(near_duplicates, "_meetings", capture_assignments)
    result = near_duplicate_classes(create_documents_df(spark, texts), block_load=3000)
    assert [row.class_id for row in collect_sorted(result)] == [*range(240), 0, 4]
    assert block_assignments[0].count() < 2 * len(texts)


def test_near_dedup_job_on_sample_corpus(spark, data_root):
    expected = cluster_duplicates_brute_force(
        [row["text"] for row in read_sample_rows(data_root / "sf0.01")]
    )
    result = collect_sorted(jobs.near_dedup(spark, str(data_root / "sf0.01")))
    assert [(row.class_id, row.class_size) for row in result] == expected
    assert sum(row.kept for row in result) == len(set(expected))
