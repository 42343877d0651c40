from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ordertrail.llm.boilerplate import remove_boilerplate
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted

SCHEMA = "doc_id long, source string, text string"
WHITESPACE_CHARS = " \t\v\f\r"


def remove_boilerplate_brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, source, text in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE_CHARS)].add(source)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= min_sites
    }

    def clean_text(text):
        return text and "\n".join(
            line
            for line in text.split("\n")
            if line.strip(WHITESPACE_CHARS) not in boilerplate
        )

    return [clean_text(text) for *_, text in rows]


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    rows = [
        (1, "a", "menu\nfirst\n\nhome\ntwo sites"),
        (2, "b", "  menu\r\nsecond\ntwo sites\nmenu"),
        (3, "c", "menu"),
        (4, "a", "home\nhome\nhome"),
        (5, None, "two sites\nmenu"),
        (6, "c", None),
        (7, "c", ""),
    ]
    assert [
        tuple(row)
        for row in collect_sorted(
            remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=3)
        )
    ] == [
        (1, "first\n\nhome\ntwo sites", 5, 1),
        (2, "second\ntwo sites", 4, 2),
        (3, "", 1, 1),
        (4, "home\nhome\nhome", 3, 0),
        (5, "two sites", 2, 1),
        (6, None, 0, 0),
        (7, "", 0, 0),
    ]


@pytest.mark.parametrize("sketch_bits", [6, 9])
def test_results_near_threshold_are_exact_regardless_of_sketch_precision(
    spark, as_if_large, sketch_bits
):
    rng = random.Random(sketch_bits)
    lines_by_site = defaultdict(list)
    for num_sites in [3, 20, *range(90, 111), 250, 400]:
        for site in rng.sample(range(400), num_sites):
            lines_by_site[site].append(f"on {num_sites} sites")
    rows = [
        (site, f"site{site}", "\n".join(lines_by_site[site])) for site in range(400)
    ]
    result = remove_boilerplate(
        spark.createDataFrame(rows, SCHEMA), min_sites=100, sketch_bits=sketch_bits
    )
    assert [
        row.text for row in collect_sorted(result)
    ] == remove_boilerplate_brute_force(rows, 100)


@pytest.mark.parametrize("spare_copies", [False, True])
def test_spare_copies_preserves_duplicate_article_body_but_not_footer(
    spark, spare_copies
):
    body = "the first line of an agency report\nand the second"
    rows = [
        (doc_id, site, f"news of {site} alone\nfooter")
        for doc_id, site in enumerate("abc")
    ] * 3
    rows += [
        (3, "a", body),
        (4, "b", f"{body}\nfooter"),
        (5, "c", f"by c\n{body}"),
        (6, "d", "footer"),
    ]
    result = remove_boilerplate(
        spark.createDataFrame(rows, SCHEMA), min_sites=3, spare_copies=spare_copies
    )
    expected_copies = (
        [body, body, f"by c\n{body}"] if spare_copies else ["", "", "by c"]
    )
    assert [row.text for row in collect_sorted(result.distinct())] == [
        *map("news of {} alone".format, "abc"),
        *expected_copies,
        "",
    ]


def test_preserves_frequent_lines_only_in_duplicate_articles(spark, as_if_large):
    article = "\n\n".join(f"  paragraph {i} of an agency report\r" for i in range(100))
    rows = [
        (doc_id, site, f"by {site}\n{article}") for doc_id, site in enumerate("abc")
    ]
    rows += [
        (
            3,
            "d",
            "a comment of its own, which is longer than its quote\nparagraph 7 of an agency report",
        )
    ]
    result = remove_boilerplate(
        spark.createDataFrame(rows, SCHEMA), min_sites=3, spare_copies=True
    )
    assert [row.text for row in collect_sorted(result)] == [
        text for *_, text in rows[:3]
    ] + remove_boilerplate_brute_force(rows, 3)[3:]


def test_preserves_original_article_when_other_copies_are_edited(spark):
    article = "\n".join(f"paragraph {i} of an agency report" for i in range(5))
    rows = [
        (i, f"site{i}", article.replace(f"paragraph {i}", f"part {i}"))
        for i in range(6)
    ]
    result = remove_boilerplate(
        spark.createDataFrame(rows, SCHEMA), min_sites=3, spare_copies=True
    )
    assert [row.text for row in collect_sorted(result)] == [
        *remove_boilerplate_brute_force(rows, 3)[:5],
        article,
    ]


def test_handles_edge_case_and_long_texts(spark):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[: len(long_text) // 2],
    ]
    rows = [(doc_id, f"site{doc_id}", text) for doc_id, text in enumerate(texts)]
    result = remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=2)
    assert [
        row.text for row in collect_sorted(result)
    ] == remove_boilerplate_brute_force(rows, 2)


def test_downstream_filter_does_not_resplit_long_text_per_line(spark):
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    docs = spark.createDataFrame(
        [(1, "a", f"menu\n{long_text}"), (2, "b", "menu")], SCHEMA
    )
    result = remove_boilerplate(docs, min_sites=2).filter("text != ''")
    assert [tuple(row) for row in result.collect()] == [(1, long_text, 100_001, 1)]


def test_rows_with_duplicate_or_null_ids_are_processed_independently(spark):
    rows = [
        (0, "a", "menu\nx"),
        (0, "a", "menu\nx"),
        (0, "b", "y\nmenu"),
        (None, "c", "z\nw\nmenu"),
    ]
    result = remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=3)
    assert sorted((row.text, row.doc_id) for row in result.collect()) == [
        ("x", 0),
        ("x", 0),
        ("y", 0),
        ("z\nw", None),
    ]
