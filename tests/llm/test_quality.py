from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from ordertrail.llm import jobs
from ordertrail.llm.crf import LinearChainCRF, fit_crf
from ordertrail.llm.quality import fit_line_model, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_sentence,
    random_words,
    read_sample_rows,
    split_words,
)


def measured_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * repeated_count > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        base_failed,
    )


@pytest.fixture(scope="module")
def model(spark, data_root) -> LinearChainCRF:
    """Train the line model on documents with even IDs, holding out the rest."""
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    return fit_line_model(docs_df, labels_df.filter(col("doc_id") % 2 == 0))


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(1)
    for _ in range(50):
        crf, features = LinearChainCRF(
            rng.normal(size=3), rng.normal(size=(2, 2)) * 2
        ), rng.normal(size=(7, 3))
        scores = {
            labels: np.dot(labels, features @ crf.weights)
            + sum(crf.transitions[pair] for pair in pairwise(labels))
            for labels in product((0, 1), repeat=7)
        }
        decoded = crf.viterbi(np.vstack([features, features]), np.arange(14) % 7)
        assert tuple(decoded) == max(scores, key=scores.get) * 2


def test_fit_crf_recovers_true_parameters():
    rng = np.random.default_rng(2)
    true_crf = LinearChainCRF(
        np.array([1.5, -0.7]), np.array([[0.8, -0.8], [-0.8, 0.8]])
    )
    features = rng.normal(size=(3000, 4, 2))
    label_sequences = np.array(list(product((0, 1), repeat=4)))
    scores = features @ true_crf.weights @ label_sequences.T
    scores += true_crf.transitions[label_sequences[:, :-1], label_sequences[:, 1:]].sum(
        axis=1
    )
    labels = label_sequences[np.argmax(scores + rng.gumbel(size=scores.shape), axis=1)]
    fitted_crf = fit_crf(features.reshape(-1, 2), labels.ravel(), np.arange(12_000) % 4)
    assert fitted_crf.weights == pytest.approx(true_crf.weights, abs=0.1)
    assert fitted_crf.transitions - fitted_crf.transitions.mean() == pytest.approx(
        true_crf.transitions, abs=0.1
    )


def test_metrics_match_brute_force_on_edge_case_borderline_and_long_texts(spark, model):
    unique_words = [f"w{i}" for i in range(60)]
    half_repeated = unique_words[:15] * 2 + unique_words[15:45]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(
            " ".join,
            (unique_words[:49], unique_words[:50], half_repeated, half_repeated[:-1]),
        ),
    ]
    texts += [
        "a <b>\n \n \na <b>\na <b> \r\na <b>",
        "a a a a",
        "a b",
        "c a b",
        "c",
        random_sentence(random.Random(1), 200_000),
    ]
    result = collect_sorted(evaluate_quality(create_documents_df(spark, texts), model))
    assert [row[1:7] for row in result] == [
        measured_by_brute_force(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in result)


def test_filters_documents_by_content_share(spark, model):
    rng = random.Random(3)
    menus = [" | ".join(random_words(rng, 15)) for _ in range(6)]
    article = "\n".join(
        [menus[0], "", random_sentence(rng, 90), random_sentence(rng, 90), menus[1]]
    )
    stub = "\n".join([*menus, random_sentence(rng, 30)])
    article, stub = collect_sorted(
        evaluate_quality(create_documents_df(spark, [article, stub]), model)
    )
    assert (article.kept, article.boilerplate_lines, article.content_share) == (
        True,
        [0, 4],
        180 / 238,
    )
    assert (stub.kept, stub.base_failed) == (False, False)


def test_held_out_predictions_match_labels(spark, data_root, model):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(data_root / "sf0.01", "labels")
    }
    result = collect_sorted(
        evaluate_quality(
            jobs.read_corpus_table(spark, str(data_root / "sf0.01")), model
        )
    )
    texts = [row["text"] for row in read_sample_rows(data_root / "sf0.01")]
    assert [row[1:7] for row in result] == list(map(measured_by_brute_force, texts))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in result
        if row.doc_id % 2 and not row.base_failed
    )
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(9 * confusion_matrix[0, True], 5)


def test_falls_back_to_fixed_rules_when_a_label_class_is_missing(spark):
    docs_df = create_documents_df(
        spark, ["short", " | ".join(f"w{i}" for i in range(60))]
    )
    labels_df = spark.createDataFrame(
        [(0, 1), (1, None), (None, 0)], "doc_id long, quality int"
    )
    with pytest.warns(UserWarning, match="only the fixed rules"):
        fallback_model = fit_line_model(docs_df, labels_df)
    assert [
        row.kept for row in collect_sorted(evaluate_quality(docs_df, fallback_model))
    ] == [False, True]
