"""Tests for personal data detection. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re

from ordertrail.llm import jobs
from ordertrail.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    read_sample_rows,
    sha256,
)


def extract_digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def spans_by_plain_rules(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_spans_match_reference_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"a@.-+ (_)0é🙂\n",
        "1.2.3",
        ".256",
        ".007",
        "@b.c",
        "4111 1111-1111",
        "1111",
        "+44 20",
        "79460000",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "a@b" + ".c" * 100_000,
        "🙂 a@b.co 1.2.3.4, " * 3_000,
    ]
    # The reference regexes take quadratic time on a long run of digits, so that text's expected span is hardcoded.
    result = collect_sorted(
        find_personal_data(
            create_documents_df(spark, [*texts, "1" * 200_000 + "@x.y"]), iterations=1
        )
    )
    expected = [*map(spans_by_plain_rules, texts), [("email", 0, 200_004)]]
    assert [
        [span[:3] for span in row.spans if span.by_rule] for row in result
    ] == expected
    assert {span[0] for spans in expected[:1500] for span in spans} == set(
        REFERENCE_RULES
    )


def test_bootstrapped_patterns_find_new_matches_in_next_iteration(spark):
    texts = [f"Please ring me on +1 555 010 {i:04}" for i in range(300)]
    texts += [
        f"Please ring me on (555) 020-{i:04}, mobile: (555) 020-{i:04}"
        for i in range(30)
    ]
    texts += [f"staff badge XB-{i:05}" for i in range(20)]
    texts += [f"order number {900000 + i}" for i in range(30)] + [
        "order number +1 555 010 0001"
    ] * 40
    test_texts = [
        "Desk mobile: 555.030.0001",
        "é staff badge QQ-77777",
        "lost XB-00003",
        "order number 999999",
        None,
    ]
    seeds = spark.createDataFrame(
        [("badge", f"XB-{i:05}") for i in range(20)], "kind string, value string"
    )
    result = collect_sorted(
        find_personal_data(create_documents_df(spark, test_texts + texts), seeds)
    )
    assert [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(result, test_texts)
    ] == [
        [("phone", "555.030.0001")],
        [("badge", "QQ-77777")],
        [("badge", "XB-00003")],
        [],
        [],
    ]


def test_learns_context_from_a_few_short_random_keys(spark):
    rng = random.Random(1)
    texts = [f"api key {rng.getrandbits(128):032x}" for _ in range(12)]
    result = collect_sorted(
        find_personal_data(
            create_documents_df(spark, ["api key hunter22", "build 20250101", *texts]),
            iterations=1,
        )
    )
    expected = [[("secret", 8, 16)], [], *[[("secret", 8, 40)]] * len(texts)]
    assert [[span[:3] for span in row.spans] for row in result] == expected


def test_detects_high_entropy_keys_without_trusted_context(spark):
    rare_key, repeated_key, seed_key = (
        sha256(word)[:40] for word in ("rare", "copied", "listed")
    )
    texts = [
        rare_key,
        f"badge {seed_key}",
        "filler " + "a1" * 20,
        *[f"log in with {repeated_key} today"] * 30,
    ]
    seeds = spark.createDataFrame([("badge", seed_key)], "kind string, value string")
    result = collect_sorted(
        find_personal_data(create_documents_df(spark, texts), seeds, iterations=1)
    )
    expected = [
        [("secret", 0, 40, False)],
        [("badge", 6, 46, False)],
        [],
        *[[("secret", 12, 52, False)]] * 30,
    ]
    assert [[span[:4] for span in row.spans] for row in result] == expected


def test_personal_data_spans_job_on_sample_corpus(spark, data_root):
    result = collect_sorted(jobs.personal_data_spans(spark, str(data_root / "sf0.1")))
    for row, document in zip(
        result, read_sample_rows(data_root / "sf0.1"), strict=True
    ):
        rule_spans = [
            ":".join(map(str, span)) for span in spans_by_plain_rules(document["text"])
        ]
        secret_spans = [
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer(r"(?i)\b[0-9a-f]{40}\b", document["text"])
        ]
        counts = [
            sum(span.startswith(kind) for span in rule_spans)
            for kind in REFERENCE_RULES
        ]
        assert row[1:6] == (*counts, sha256(",".join(rule_spans)))
        assert set(filter(None, row.spans.split(","))) == {*rule_spans, *secret_spans}
    assert any(row.n_discovered for row in result)
