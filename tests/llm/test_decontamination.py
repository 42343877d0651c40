from __future__ import annotations

import random
import re

from ordertrail.llm import jobs
from ordertrail.llm.cgk import find_best_substring_match
from ordertrail.llm.decontamination import find_leaks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    apply_random_edits,
    random_sentence,
    random_words,
    read_sample_rows,
)


def compute_substring_edit_distances(pattern, text):
    """For each position in `text`, return the minimum edit distance from `pattern` to a substring ending there."""
    row = [0] * (len(text) + 1)
    for prefix_length, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [prefix_length]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = (rng.choices(range(4), k=rng.randint(1, 80)) for _ in range(2))
        distances = compute_substring_edit_distances(pattern, text)
        assert find_best_substring_match(pattern, text) == (
            min(distances),
            distances.index(min(distances)),
        )


def test_high_recall_and_exact_distances_at_edit_limit(spark):
    rng = random.Random(2)
    items = [
        random_words(rng, length)
        for length in (8, 10, 15, 20, 30, 40, 60, 100)
        for _ in range(5)
    ]
    cases = [
        (
            item_id,
            random_words(rng, 20)
            + apply_random_edits(rng, item, len(item) * fifths // 5)
            + random_words(rng, 20),
        )
        for item_id, item in enumerate(items)
        for fifths in [1] * 10 + [2, 3]
    ]
    distances = {
        (doc_id, item_id): min(compute_substring_edit_distances(items[item_id], text))
        for doc_id, (item_id, text) in enumerate(cases)
    }
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) // 5
    }
    docs = create_documents_df(spark, (" ".join(text) for _, text in cases))
    leaks = find_leaks(
        docs, create_benchmark_df(spark, map(" ".join, items)), block_passages=30
    )
    actual = {(row.doc_id, row.item_id): row.distance for row in leaks.collect()}
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.98 * len(expected)


def test_detects_document_consisting_of_item_with_deleted_words(spark):
    rng = random.Random(4)
    items = [
        random_words(rng, length)
        for length in (8, 10, 15, 22, 33, 51, 55, 97)
        for _ in range(5)
    ]
    cases = [
        (
            item_id,
            [
                item[i]
                for i in sorted(rng.sample(range(len(item)), len(item) - num_deleted))
            ],
        )
        for item_id, item in enumerate(items)
        for num_deleted in [1, *[len(item) // 5] * 5]
    ]
    for item_id, item in enumerate(items):
        cases += [
            (item_id, text)
            for num_trimmed in (1, len(item) // 5)
            for text in (item[num_trimmed:], item[:-num_trimmed])
        ]
    expected = {
        (doc_id, item_id): len(items[item_id]) - len(text)
        for doc_id, (item_id, text) in enumerate(cases)
    }
    # An item split across adjacent documents must not match.
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    docs = create_documents_df(
        spark, map(" ".join, [text for _, text in cases] + halves), partitions=1
    )
    leaks = find_leaks(docs, create_benchmark_df(spark, map(" ".join, items)))
    assert {
        (row.doc_id, row.item_id): row.distance for row in leaks.collect()
    } == expected


def test_handles_reformatted_partial_duplicate_and_edge_case_items(spark):
    rng = random.Random(3)
    question = "Straße " + random_sentence(rng, 20)
    answer = random_sentence(rng, 25)
    instruction = random_sentence(rng, 9)
    items = [
        f"{instruction}\n{question}\n{answer}",
        f"{instruction}\n{random_sentence(rng, 30)}",
        "too short",
        None,
        "",
    ]
    items.append(items[0])
    reformatted = "🙂 “" + question.upper().replace(" ", " — ") + "”"
    texts = [
        reformatted,
        random_sentence(rng, 300_000) + " " + items[0],
        instruction,
        "too short",
        answer[:60],
        answer[60:],
    ]
    leaks = find_leaks(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS),
        create_benchmark_df(spark, items),
    ).collect()
    actual = sorted((row.doc_id, row.item_id, row.distance) for row in leaks)
    assert actual == [(0, 0, 0), (0, 5, 0), (1, 0, 0), (1, 5, 0)]
    assert {texts[row.doc_id][row.start : row.end] for row in leaks} == {
        reformatted[3:-2],
        items[0][:-1],
    }


def test_benchmark_leaks_job_on_sample_corpus(spark, data_root):
    def normalize_text(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    data_dir = data_root / "sf0.01"
    items = {
        item["item_id"]: normalize_text(item["text"])
        for item in read_sample_rows(data_dir, "benchmark")
    }
    texts = [normalize_text(row["text"]) for row in read_sample_rows(data_dir)]
    expected = [
        [item_id for item_id, item in items.items() if item in text] for text in texts
    ]
    result = collect_sorted(jobs.benchmark_leaks(spark, str(data_dir)))
    assert [(row.contaminated, row.item_ids) for row in result] == [
        (bool(item_ids), item_ids) for item_ids in expected
    ]
    assert any(expected)
