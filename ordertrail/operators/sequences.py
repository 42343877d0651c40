"""Skew-resistant window operations that avoid processing an entire key in one task.

A window partitioned by customer sends the shared guest number, which accounts for a large share of events, to
a single task. These operators split each key into blocks and return exactly the same result as that window.

Time-based blocks need no extra pass and suit rows already aggregated per second. Any number of events or
orders can share a timestamp, so those are split with `assign_balanced_blocks`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from ordertrail.functions.times import HOUR, slot
from ordertrail.operators.joins import lookup_join
from ordertrail.workspace import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33


def assign_balanced_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a `block` number that increases with `order_by`. Blocks are roughly equal in size regardless of skew.

    Spark samples the range boundaries, so the result is materialized to keep blocks stable across later passes.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def assign_overlapping_blocks(
    df: DataFrame,
    time_seconds: Column,
    block_seconds: int,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Assign each row to a time `block` and replicate it to every block whose look-back or look-ahead covers it.

    A window partitioned by key and `block` then has the full frame for each of the block's own rows.
    Filter on `in_own_block` afterwards to drop the replicas.
    """
    blocks = sequence(
        slot(time_seconds - look_ahead, block_seconds),
        slot(time_seconds + look_back, block_seconds),
    )
    replicated = df.withColumn("block", explode(blocks))
    return replicated.withColumn(
        "in_own_block", col("block") == slot(time_seconds, block_seconds)
    )


def with_next_within(
    df: DataFrame, keys: Sequence[str], column: str, max_gap: int
) -> DataFrame:
    """Add `next_<column>` and `gap` from the next row with the same key, ordered by `second`, then `seq`.

    Both are null if no row follows within `max_gap` seconds.
    """
    blocks = assign_balanced_blocks(df, [*keys, "second", "seq"])
    # Subdivide the blocks by time so that hash partitioning distributes them more evenly across tasks.
    block = struct("block", slot("second", 6 * HOUR))
    with_next = with_lag_lead(
        blocks,
        keys,
        ["second", "seq"],
        block,
        {"_next": (column, 1), "_then": ("second", 1)},
    )
    gap = col("_then") - col("second")
    return with_next.select(
        *df.columns,
        when(gap <= max_gap, col("_next")).alias(f"next_{column}"),
        when(gap <= max_gap, gap).alias("gap"),
    )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    neighbours: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add lag and lead columns within each key, regardless of the time gap between rows.

    `neighbours` maps each new column to a source column and an offset: -1 is the previous row, 1 the next.
    `block` must be non-decreasing in `order_by` order. Interior rows are resolved within their block; only the
    few boundary rows go through the window over the whole key.
    """
    max_offset = max(abs(offset) for _, offset in neighbours.values())
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    full_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_window = Window.partitionBy(*keys).orderBy(*order_by)

    def build_leads(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(source, offset).over(window)
            for name, (source, offset) in neighbours.items()
        }

    numbered = df.withColumn("_block", block).withColumns(
        {
            "_place": row_number().over(block_window),
            "_size": count("*").over(full_frame),
            **build_leads(block_window),
        }
    )

    def is_within_block(offset: int) -> Column:
        return (col("_place") + offset).between(1, col("_size"))

    is_interior = is_within_block(-max_offset) & is_within_block(max_offset)
    boundary_rows = numbered.filter(~is_interior).withColumns(
        {
            name: when(is_within_block(neighbours[name][1]), col(name)).otherwise(value)
            for name, value in build_leads(key_window).items()
        }
    )
    return (
        numbered.filter(is_interior)
        .unionByName(boundary_rows)
        .drop("_block", "_place", "_size")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of `value` per key, including the current row.

    `keys` and `block` must not be null, and `block` must be non-decreasing in `order_by` order. Only one
    subtotal per block goes through the window over the whole key.
    """
    with_blocks = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        with_blocks.groupBy(*block_keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *block_keys,
            coalesce(F.sum("_subtotal").over(prior_blocks), lit(0)).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_blocks.withColumn("_in_block", F.sum(value).over(running_window))
        .join(block_offsets, block_keys)
        .select(*df.columns, (col("_carried") + col("_in_block")).alias(name))
    )


def row_in_partition(row_id: Column) -> Column:
    """Extract the row index within its partition from a `monotonically_increasing_id` value."""
    return row_id.bitwiseAND((1 << ROW_BITS) - 1)


def with_row_numbers(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add consecutive global row numbers starting at 1. `order_by` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes are
    collected to the driver, to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    indexed = indexed.withColumn("_range", shiftright("_id", ROW_BITS))
    partition_sizes = indexed.groupBy("_range").count().toArrow().sort_by("_range")
    offsets = list(accumulate(partition_sizes["count"].to_pylist(), initial=1))[:-1]
    lookup = pa.table(
        {"_range": partition_sizes["_range"], "_start": pa.array(offsets, pa.int64())}
    )
    with_offsets = lookup_join(
        indexed, df.sparkSession.createDataFrame(lookup), ["_range"], spread_by=["_id"]
    )
    return with_offsets.select(
        *df.columns, (col("_start") + row_in_partition(col("_id"))).alias(name)
    )
