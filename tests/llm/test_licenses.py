from __future__ import annotations

import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest

from ordertrail.llm import jobs
from ordertrail.llm import license_templates as wording
from ordertrail.llm.license_templates import STANDARD_TEMPLATES, Template
from ordertrail.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    apply_random_edits,
    random_sentence,
    random_words,
    read_sample_rows,
)


def scan(*texts, templates=STANDARD_TEMPLATES):
    return LicenseMatcher(templates, 0.8).scan(pa.array(texts))


def test_uniquely_identifies_each_template_embedded_in_text():
    rng = random.Random(1)
    result = scan(
        *(
            f"{random_sentence(rng, 40)} {template.text} {random_sentence(rng, 40)}"
            for template in STANDARD_TEMPLATES
        )
    )
    expected = [
        [(template.license, template.family, 1.0)] for template in STANDARD_TEMPLATES
    ]
    assert [[match[:3] for match in matches] for matches in result] == expected


def test_matching_tolerates_comment_markers_case_spelling_and_holder_names():
    header = " * " + wording.APACHE_HEADER.upper().replace(
        "LICENSE", "Licence"
    ).replace("\n", "\n * ")
    customized_bsd = wording.BSD_3_CLAUSE.replace(
        "the copyright holder", "“Example Co”"
    ).replace("COPYRIGHT HOLDER", "FIRM")
    assert [
        [match[0] for match in matches] for matches in scan(header, customized_bsd)
    ] == [["Apache-2.0"], ["BSD-3-Clause"]]


def test_similar_phrases_do_not_produce_false_positives():
    texts = [
        "Licensed under the Apache License, Version 1.1",
        "under the GNU General Public License, version 7",
    ]
    assert (
        scan(*texts, "under the driving license", "all rights and duties are reserved")
        == [[]] * 4
    )


def test_size_bound_pruning_matches_brute_force_search():
    rng = random.Random(2)
    template = re.findall(r"\w+", wording.MOZILLA_HEADER.lower())
    template_bigrams = set(pairwise(template))
    outcomes = set()
    for num_edits in list(range(12)) * 4:
        words = (
            random_words(rng, 8)
            + apply_random_edits(rng, template, num_edits)
            + random_words(rng, 8)
        )
        passages = (
            set(pairwise(words[start:end]))
            for end in range(len(words) + 1)
            for start in range(end)
        )
        best_score = max(
            2 * len(passage & template_bigrams) / (len(passage) + len(template_bigrams))
            for passage in passages
        )
        (matches,) = scan(
            " ".join(words), templates=[Template("x", "y", " ".join(template))]
        )
        assert [match[2] for match in matches] == (
            [pytest.approx(best_score, abs=0.01)] if best_score >= 0.8 else []
        )
        outcomes.add(bool(matches))
    assert outcomes == {False, True}


def test_handles_edge_case_texts_and_offsets_at_end_of_long_text(spark):
    long_text = (
        "İ🙂 "
        + random_sentence(random.Random(3), 300_000)
        + " © All Rights Reserved; under CC BY-NC-SA 4.0"
    )
    *edge_case_rows, long_text_row = collect_sorted(
        scan_licenses(
            create_documents_df(
                spark, [*EDGE_CASE_TEXTS, "all rights", "reserved", long_text]
            )
        )
    )
    assert [row.licenses for row in edge_case_rows] == [[]] * len(edge_case_rows)
    passages = [long_text[match.start : match.end] for match in long_text_row.licenses]
    assert passages == ["All Rights Reserved", "under CC BY-NC-SA 4.0"]


def test_license_scan_job_on_sample_corpus(spark, data_root):
    phrases = {
        "the mit license": "MIT",
        "apache license version 2 0": "Apache-2.0",
        "gnu general public license version 3": "GPL-3.0",
        "cc by nc 4 0": "CC-BY-NC-4.0",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    result = collect_sorted(jobs.license_scan(spark, str(data_root / "sf0.01")))
    for row, document in zip(
        result, read_sample_rows(data_root / "sf0.01"), strict=True
    ):
        text = " ".join(re.findall(r"\w+", document["text"].lower()))
        assert {match.license for match in row.licenses} == {
            name for phrase, name in phrases.items() if phrase in text
        }
    assert {row.license for row in result} == {None, *phrases.values()}
