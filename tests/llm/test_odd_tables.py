"""Test every operator against empty tables, duplicate rows, nulls and conflicting column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ordertrail.llm import bpe
from ordertrail.llm.boilerplate import remove_boilerplate
from ordertrail.llm.decontamination import find_leaks
from ordertrail.llm.html_text import extract_text
from ordertrail.llm.licenses import scan_licenses
from ordertrail.llm.near_duplicates import near_duplicate_classes
from ordertrail.llm.personal_data import find_personal_data
from ordertrail.llm.quality import UNTRAINED_MODEL, evaluate_quality
from ordertrail.llm.sharding import assign_shards
from ordertrail.llm.substrings import remove_repeats
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, random_sentence

TEXT = random_sentence(random.Random(1), 60) + " made.up@example.com"
ROWS = [(1, TEXT, "en", "a", 5)] * 2 + [
    (2, None, None, None, None),
    (3, "", "en", "a", 0),
    (None, TEXT, "en", None, 5),
]
EVERY_ROW = [1, 1, 2, 3, None]
EVERY_ID = [1, 2, 3]
PASSTHROUGH_COLUMNS = ["doc_id", *CONFLICTING_COLUMN_NAMES]

OPERATORS = {
    "personal data": (find_personal_data, EVERY_ROW),
    "html": (
        lambda docs: extract_text(
            docs.withColumn("html", docs.text), keep=[*PASSTHROUGH_COLUMNS, "text"]
        ),
        EVERY_ROW,
    ),
    "substrings": (remove_repeats, EVERY_ID),
    "shards": (lambda docs: assign_shards(docs, shards=2), EVERY_ROW),
    "quality": (
        lambda docs: evaluate_quality(docs, UNTRAINED_MODEL, keep=PASSTHROUGH_COLUMNS),
        EVERY_ROW,
    ),
    "leaks": (
        lambda docs: find_leaks(
            docs, docs.withColumn("item_id", lit(None).cast("long"))
        ),
        [1, None],
    ),
    "near duplicates": (near_duplicate_classes, EVERY_ID),
    "licenses": (lambda docs: scan_licenses(docs, keep=PASSTHROUGH_COLUMNS), EVERY_ROW),
    "tokens": (lambda docs: bpe.round_trip(docs, keep=PASSTHROUGH_COLUMNS), EVERY_ROW),
    "lines": (
        lambda docs: remove_boilerplate(docs, keep=PASSTHROUGH_COLUMNS),
        EVERY_ROW,
    ),
}


@pytest.mark.parametrize(("operator", "ids"), OPERATORS.values(), ids=OPERATORS)
def test_handles_edge_case_rows_and_empty_input(spark, operator, ids):
    docs = spark.createDataFrame(
        ROWS, "doc_id long, text string, lang string, source string, n_chars long"
    ).coalesce(2)
    docs = docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    result = operator(docs)
    empty_result = operator(docs.limit(0))
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert all(row.asDict().get("a.b`c", "extra") == "extra" for row in rows)
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])
