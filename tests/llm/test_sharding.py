from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from ordertrail.llm import jobs
from ordertrail.llm.sharding import assign_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, read_sample_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars double"


def collect_shards(assignments):
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_bisects_each_node_along_widest_dimension(spark):
    grid = [(i, f"{i:02}", i // 8, i % 8) for i in range(64)]
    docs_df = spark.createDataFrame(grid, "doc_id long, text string, x int, y int")
    result = collect_sorted(
        assign_shards(docs_df, target_bytes=48, dimensions=["x", "y"])
    )
    assert [row.shard for row in result] == [
        2 * (x // 4) + y // 4 for _, _, x, y in grid
    ]


def test_splits_hot_key_and_assigns_slots_to_edge_case_rows(spark, as_if_large):
    rows = [
        (i, "hot text" if i % 3 == 0 else f"t{i:07}", "en", "one", 8.0)
        for i in range(3000)
    ]
    rows += [
        (3000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(4000, "twice", "de", "two", float("nan"))] * 2 + [
        (None, "no id", "de", "two", float("inf"))
    ]
    result = collect_sorted(
        assign_shards(spark.createDataFrame(rows, SCHEMA), shards=5)
    )
    encoded = [(row[1] or "").encode() for row in rows]
    assert [(row["size"], row.text_crc32) for row in result] == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded
    ]
    shard_sizes = [
        sum(row["size"] for row in shard_rows)
        for shard_rows in collect_shards(result).values()
    ]
    assert (
        shard_sizes
        == [pytest.approx(sum(shard_sizes) / 5, abs=max(map(len, encoded)))] * 5
    )


def test_handles_very_long_text_with_fewer_rows_than_shards(spark):
    rows = [(1, "é" * 3_000_000, "fr", "a", 3e6), (2, "short", "en", "b", 5.0)]
    long_row, short_row = collect_sorted(
        assign_shards(spark.createDataFrame(rows, SCHEMA), shards=3)
    )
    assert (long_row["size"], short_row["size"]) == (6_000_001, 6)
    assert collect_shards([long_row, short_row]).keys() <= {0, 1, 2}


def test_job_balances_bytes_and_splits_only_large_duplicate_groups(spark, data_root):
    result = collect_sorted(jobs.shard_assignment(spark, str(data_root / "sf0.1")))
    shards = collect_shards(result)
    rows_by_text = defaultdict(list)
    target_bytes = sum(row["size"] for row in result) / 16
    assert [sum(row["size"] for row in shards[shard]) for shard in range(16)] == [
        pytest.approx(target_bytes, rel=0.05)
    ] * 16
    for row, document in zip(
        result, read_sample_rows(data_root / "sf0.1"), strict=True
    ):
        rows_by_text[document["text"]].append(row)
    split_groups = [
        rows for rows in rows_by_text.values() if len({row.shard for row in rows}) > 1
    ]
    assert all(
        len(rows) > 3 and len(rows) * rows[0]["size"] > 0.02 * target_bytes
        for rows in split_groups
    )
