"""Test skew-resistant operators against their standard Spark equivalents or brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lead, spark_partition_id, when

from ordertrail.operators import columns, dedup, sequences
from ordertrail.operators.graphs import find_connected_components
from ordertrail.operators.itemsets import frequent_sets
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.overlap import find_top_overlaps
from ordertrail.operators.similar_names import fuzzy_match_names
from ordertrail.schemas import MissingColumnsError
from ordertrail.session import session_settings
from tests.compare import assert_same_rows, collect_rows


def table(spark, column_names: str, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names.split(), row)) for row in rows])
    )


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 4 + [f"k{n}" for n in range(16)]
    rows = [
        (seq, rng.choice(keys), rng.randrange(-300, 300), rng.choice([None, 1, 2, 5]))
        for seq in range(900)
    ]
    return table(spark, "seq key second value", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, as_if_large, skewed, how):
    lookup_df = table(
        spark,
        "key label",
        [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("absent", "e")],
    )
    assert_same_rows(
        collect_rows(lookup_join(skewed, lookup_df, ["key"], how)),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, skewed, hot_key
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
        partition_ids = {
            partition_id
            for key, partition_id in collect_rows(
                joined_df.select("key", spark_partition_id())
            )
            if key == hot_key
        }
    assert len(partition_ids) >= 3


def test_lag_lead_matches_standard_window(skewed):
    offsets = {"back_3": -3, "back_1": -1, "ahead_2": 2}
    lag_lead_specs = {name: ("value", offset) for name, offset in offsets.items()}
    actual_df = sequences.with_lag_lead(
        skewed, ["key"], ["second", "seq"], floor(col("second") / 25), lag_lead_specs
    )
    window = Window.partitionBy("key").orderBy("second", "seq")
    expected_df = skewed.withColumns(
        {name: lead("value", offset).over(window) for name, offset in offsets.items()}
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_next_row_within_gap_matches_standard_window(skewed):
    window = Window.partitionBy("key").orderBy("second", "seq")
    gap = lead("second").over(window) - col("second")
    expected_df = skewed.withColumns(
        {"next": when(gap <= 7, lead("value").over(window)), "gap": when(gap <= 7, gap)}
    )
    assert_same_rows(
        collect_rows(sequences.with_next_within(skewed, ["key"], "value", 7)),
        collect_rows(expected_df),
    )


def test_running_total_matches_standard_window(skewed):
    df = skewed.dropna()
    block = floor(col("second") / 25)
    actual_df = sequences.with_running_total(
        df, ["key"], ["second", "seq"], block, "value", "sum"
    )
    expected_df = df.withColumn(
        "sum", F.sum("value").over(Window.partitionBy("key").orderBy("second", "seq"))
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = collect_rows(
            sequences.with_row_numbers(skewed, ["second", "seq"], "n").select(
                "second", "seq", "n"
            )
        )
    assert [row_number for *_, row_number in sorted(numbered_rows)] == list(
        range(1, 901)
    )


def test_keep_first_preserves_entire_row_and_groups_null_keys(spark):
    df = table(
        spark,
        "seq key value",
        [(3, "a", 1), (1, "a", None), (5, None, 2), (4, None, 3)],
    )
    assert_same_rows(
        collect_rows(dedup.keep_first(df, ["key"])), [(1, "a", None), (4, None, 3)]
    )
    assert_same_rows(
        collect_rows(dedup.keep_first_per_non_null_key(df, "key")),
        [(1, "a", None), (5, None, 2), (4, None, 3)],
    )


def test_repeat_rows_supports_zero_and_large_counts(spark):
    repeat_counts = [0, 1, 3, 100_000, 100_001, 250_000]
    repeated_df = columns.repeat_rows(
        table(spark, "label copies", zip(repeat_counts, repeat_counts)), "copies"
    )
    assert dict(collect_rows(repeated_df.groupBy("label").count())) == {
        count: count for count in repeat_counts[1:]
    }


def test_columns_are_trimmed_renamed_and_required(spark):
    df = columns.trim_headers(
        table(spark, "a b", [(1, 2)]).toDF("﻿ Shop.ID ", "Name  ")
    )
    assert columns.select_renamed(
        df, {"Name": "name", "Shop.ID": "id"}
    ).first().asDict() == {"name": 2, "id": 1}
    with pytest.raises(MissingColumnsError, match="Action"):
        columns.select_renamed(df, {"Action": "action"})


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = [f"c{n:03}" for n in range(200)]
    memberships = [
        (member, f"link {src}") for src, dst in pairwise(chain) for member in (src, dst)
    ]
    memberships += [(f"s{n:03}", "star") for n in range(300)] + [
        ("alone", None),
        ("apart", None),
        ("own", "own"),
    ] * 2
    expected = [(member, "c000", 200) for member in chain] + [
        (f"s{n:03}", "s000", 300) for n in range(300)
    ]
    expected += [(member, member, 1) for member in ("alone", "apart", "own")]
    assert_same_rows(
        collect_rows(
            find_connected_components(table(spark, "member link", memberships))
        ),
        expected,
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_fuzzy_match_finds_all_names_within_edit_distance(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("ab é😀", k=rng.randrange(15))) for _ in range(120)}

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "a", "😀"])
                + name[position + rng.randrange(2) :]
            )
        return name

    queries = {add_typos(name) for name in sorted(names) * 3}
    expected = [
        (*pair, distance)
        for pair in product(queries, names)
        if (distance := edit_distance(*pair)) <= 2
    ]
    matches_df = fuzzy_match_names(
        table(spark, "query", zip(queries)), table(spark, "name", zip(names)), 2
    )
    assert_same_rows(collect_rows(matches_df), expected)


@pytest.mark.parametrize("wide_from", [2, 9, 64])
def test_frequent_itemsets_are_exact_for_any_wide_basket_threshold(spark, wide_from):
    rng = random.Random(7)
    items = list("abcdefghijklmn")
    baskets = [
        sorted(rng.sample(items, size))
        for size in [14, 12, 9, *rng.choices(range(1, 6), k=50)]
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    basket_items_df = table(
        spark,
        "basket item",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    actual = {
        tuple(itemset): count
        for itemset, count, _ in collect_rows(
            frequent_sets(basket_items_df, 4, 4, wide_from)
        )
    }
    assert actual == {itemset: count for itemset, count in counts.items() if count >= 4}


@pytest.mark.parametrize("roaming_from", [2, 12, 256])
def test_top_overlaps_are_exact_for_any_high_degree_threshold(spark, roaming_from):
    rng = random.Random(11)
    groups = {f"g{n:02}": set() for n in range(40)}
    for member, degree in enumerate([36, 20, 12, *rng.choices([1, 1, 1, 2, 3], k=45)]):
        for group in rng.sample(sorted(groups), degree):
            groups[group].add(member)
    expected = []
    for group, members in groups.items():
        overlapping = {
            other_group: other_members
            for other_group, other_members in groups.items()
            if members & other_members
        }
        candidates = [
            (
                -len(members & other_members) / len(members | other_members),
                other_group,
                len(members & other_members),
            )
            for other_group, other_members in overlapping.items()
        ]
        top_overlaps = sorted(
            candidate for candidate in candidates if candidate[1] != group
        )[:3]
        expected += [
            (group, rank, other_group, shared_count, -neg_jaccard)
            for rank, (neg_jaccard, other_group, shared_count) in enumerate(
                top_overlaps, 1
            )
        ]
    memberships_df = table(
        spark,
        "member group",
        [(member, group) for group, members in groups.items() for member in members]
        * 2,
    )
    assert_same_rows(
        collect_rows(find_top_overlaps(memberships_df, 3, roaming_from)), expected
    )
