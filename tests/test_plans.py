"""Test query plan properties required at scale: pushdown, size-checked broadcasts and skew handling."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id

from ordertrail.catalog import BATCH_JOBS
from ordertrail.functions.times import DAY, HOUR, slot
from ordertrail.operators import sequences
from ordertrail.operators.graphs import label_components
from ordertrail.operators.joins import fits_broadcast
from ordertrail.plans.funnel import build_funnel
from ordertrail.plans.presets import BILL_FUNNEL
from ordertrail.session import session_settings
from ordertrail.sinks.layouts import DatePartitionLayout
from tests.compare import collect_rows
from tests.rows import make_bill, make_event, create_raw_df, make_shop

FUNNELS = ["funnel_by_bill", "funnel_by_item", "funnel_by_order"]
ORDERED_REPORTS = [
    "action_transitions",
    "burst_customers",
    "cart_abandonment",
    "coupon_performance",
    "double_orders",
    "order_attribution_nearest",
    "paths_to_order",
    "stage_order_probability",
    "top_items_per_area",
]


@pytest.fixture
def plan_of(spark, data_root):
    def explain(job: str) -> str:
        with redirect_stdout(io.StringIO()) as output:
            BATCH_JOBS[job](spark, str(data_root / "sf0.01")).explain("formatted")
        return output.getvalue()

    return explain


@pytest.mark.parametrize("job", [*FUNNELS, *ORDERED_REPORTS])
def test_plan_avoids_python_udfs_cartesian_joins_and_single_partition(plan_of, job):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(job)
    )


@pytest.mark.parametrize("job", FUNNELS)
def test_small_lookup_tables_use_broadcast_joins(plan_of, job):
    plan = plan_of(job)
    assert "BroadcastHashJoin" in plan
    assert not re.search("SortMergeJoin|ShuffledHashJoin|_salt", plan)


@pytest.mark.parametrize("job", FUNNELS)
def test_only_hot_keys_are_broadcast_above_size_threshold(plan_of, as_if_large, job):
    broadcast_keys = re.findall(
        r"\) BroadcastHashJoin.*\nLeft keys \[\d+]: \[(\w+)", plan_of(job)
    )
    assert set(broadcast_keys) == {"_key_hash"}


def test_join_fanout_for_customer_with_many_bills_is_split_across_tasks(
    spark, as_if_large
):
    events_df = create_raw_df(
        spark, "funnel_events", [make_event("PLP", "2026-02-01 10:00:00")] * 18
    )
    bills_df = create_raw_df(spark, "bills", [make_bill(f"SWYO{i}") for i in range(50)])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = count_rows_per_task(
            build_funnel(
                events_df,
                create_raw_df(spark, "shops", [make_shop("S1", "Alpha")]),
                bills_df,
                BILL_FUNNEL,
            )
        )
    assert sum(partition_sizes) == 18 * 50
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_large_lookup_with_small_file_size_is_not_broadcast(spark, tmp_path):
    df = spark.range(3_000_000).selectExpr("id div 2000 AS key", "id % 2000 AS value")
    df.write.parquet(str(tmp_path / "lookup"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "lookup").iterdir()) < 5_000_000
    )
    lookup_df = spark.read.parquet(str(tmp_path / "lookup"))
    assert not fits_broadcast(lookup_df)
    assert fits_broadcast(lookup_df.where("key < 10"))


@pytest.mark.parametrize("job", FUNNELS)
def test_funnel_scans_events_at_most_twice_above_size_threshold(
    plan_of, as_if_large, job
):
    assert 1 <= len(re.findall(r"Location: .*funnel_events", plan_of(job))) <= 2


def test_load_replicates_rows_after_final_shuffle(spark):
    events_df = create_raw_df(
        spark, "funnel_events", [make_event("PLP", "2026-02-01 10:00:00")]
    )
    bills_df = create_raw_df(
        spark, "bills", [make_bill(f"SWYO{i}") for i in range(600)]
    )
    counted_df = build_funnel(
        events_df,
        create_raw_df(spark, "shops", [make_shop("S1", "Alpha")]),
        bills_df,
        BILL_FUNNEL,
        counted=True,
    )
    with redirect_stdout(io.StringIO()) as plan:
        DatePartitionLayout().arrange(counted_df).explain()
    assert plan.getvalue().index("_copy") < plan.getvalue().index("Exchange")
    assert (counted_df.count(), DatePartitionLayout().arrange(counted_df).count()) == (
        3,
        600,
    )


def test_star_graph_labelling_is_split_across_tasks(spark, as_if_large):
    edges_df = spark.range(1, 2000).selectExpr("0L AS hub", "id AS leaf")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        labels = collect_rows(
            label_components(edges_df, "hub", "leaf").select("label", input_file_name())
        )
    assert (len(labels), len({label for label, _ in labels})) == (2000, 1)
    assert max(Counter(file for _, file in labels).values()) < 2000 / 3


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("funnel_by_order")
    assert "In(action, [CHECKOUT,ORDER,PDP,PLP,VIEW_CART])" in plan
    assert "StringStartsWith(pos_order_id,SWYO)" in plan
    assert not re.search("ReadSchema:.*(file_name|landed_at|item_name)", plan)


@pytest.mark.parametrize("job", ["distinct_rows", "keep_first_by_key", "bill_amount"])
def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of, job):
    plan = plan_of(job)
    assert "partial_min" in plan
    assert "Window" not in plan


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: sequences.with_next_within(df, ["key"], "seq", HOUR),
        lambda df: sequences.with_lag_lead(
            df, ["key"], ["seq"], slot("second", DAY), {"next": ("seq", 1)}
        ),
        lambda df: sequences.with_running_total(
            df, ["key"], ["seq"], slot("second", DAY), "seq", "total"
        ),
    ],
    ids=["next", "neighbours", "running total"],
)
def test_window_operators_split_single_key_across_tasks(spark, operator):
    row_count = 20_000
    single_key_df = spark.range(row_count).selectExpr(
        "id AS seq", "'guest' AS key", "id * 400 AS second"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max(count_rows_per_task(operator(single_key_df))) < row_count / 4


def test_rows_with_same_key_and_timestamp_are_split_into_balanced_blocks(spark):
    row_count = 20_000
    same_timestamp_df = spark.range(row_count).selectExpr(
        "id AS seq", "'guest' AS key", "0 AS second"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        blocked_df = sequences.assign_balanced_blocks(
            same_timestamp_df, ["key", "second", "seq"]
        )
    block_ids = [block_id for *_, block_id in sorted(collect_rows(blocked_df))]
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) < row_count / 4


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = [
        partition_id
        for *_, partition_id in collect_rows(
            df.withColumn("task", spark_partition_id())
        )
    ]
    return list(Counter(partition_ids).values())
