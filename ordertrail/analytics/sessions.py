"""Customer activity analytics: sessionization, burst detection and rolling active counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from ordertrail.functions.stages import stage_number
from ordertrail.functions.times import MINUTE, date_of, from_epoch_seconds, slot
from ordertrail.operators.cleaning import EVENT_DEDUP_KEYS, customer_events
from ordertrail.operators.sequences import assign_overlapping_blocks
from ordertrail.workspace import materialize

SESSION_GAP = 30 * MINUTE


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return customer_events(events).select(*EVENT_DEDUP_KEYS).distinct()


def sessionize(events: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Group each customer's events into numbered sessions, splitting on gaps longer than `max_gap` seconds.

    Events in the same time slot of `max_gap` seconds always share a session, so the window sorts slots instead
    of events. This bounds the window partition size by the time range, even for the most active customer.
    """
    shop_slot_stats = materialize(
        _deduplicate_events(events)
        .groupBy("customer", slot("second", max_gap).alias("slot"), "shop_id")
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("events"),
            F.max(stage_number()).alias("stage"),
        )
    )
    slots = shop_slot_stats.groupBy("customer", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    customer_window = Window.partitionBy("customer").orderBy("slot")
    starts_session = coalesce(
        col("first") - lag("last").over(customer_window) > max_gap, lit(True)
    )
    slot_sessions = slots.withColumn("starts_session", starts_session).select(
        "customer",
        "slot",
        count_if("starts_session").over(customer_window).alias("session_no"),
    )
    return (
        shop_slot_stats.join(slot_sessions, ["customer", "slot"])
        .groupBy("customer", "session_no")
        .agg(
            from_epoch_seconds(F.min("first")).alias("start_time"),
            from_epoch_seconds(F.max("last")).alias("end_time"),
            F.sum("events").alias("event_count"),
            count_distinct("shop_id").alias("shop_count"),
            F.max("stage").alias("deepest_stage"),
        )
    )


def detect_bursts(
    events: DataFrame, window_seconds: int = MINUTE, min_events: int = 8
) -> DataFrame:
    """Return customers with at least `min_events` distinct events within `window_seconds`, and their peak."""
    block_window = Window.partitionBy("customer", "block").orderBy("second")

    def cumulative_count(offset: int) -> Column:
        """Return a running event count, which unlike a sliding window is not recomputed for every row."""
        return zeroifnull(
            F.sum("count").over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    # Pre-aggregate to one row per second so that block size is bounded even for the most active customer.
    counts_per_second = (
        _deduplicate_events(events).groupBy("customer", "second").count()
    )
    return (
        assign_overlapping_blocks(
            counts_per_second,
            col("second"),
            30 * window_seconds,
            look_back=window_seconds - 1,
        )
        .withColumn("burst", cumulative_count(0) - cumulative_count(-window_seconds))
        .filter("in_own_block")
        .groupBy("customer")
        .agg(
            F.max("burst").alias("peak_events"),
            from_epoch_seconds(min_by("second", struct(-col("burst"), "second"))).alias(
                "peak_time"
            ),
            F.sum("count").alias("event_count"),
        )
        .filter(col("peak_events") >= min_events)
    )


def count_rolling_active_customers(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each date with events, return exact counts of new customers and of those active in each trailing window.

    A customer is counted once per window, on the active day whose previous active day falls before the window.
    Only the counts per date and inactivity gap therefore need to be exploded across later dates.
    """
    max_days = max(window_days)
    active_days = (
        customer_events(events)
        .select("customer", date_of("second").alias("date"))
        .distinct()
    )
    gap_days = datediff(
        "date", lag("date").over(Window.partitionBy("customer").orderBy("date"))
    )
    counts_by_gap = (
        active_days.withColumn("pause", gap_days)
        .groupBy(
            "date",
            col("pause").isNull().alias("is_new"),
            least("pause", lit(max_days)).alias("pause"),
        )
        .agg(count("*").alias("customers"))
    )
    days_ago = col("days_ago")

    def count_customers_if(condition: Column) -> Column:
        return F.sum(when(condition, col("customers")).otherwise(0))

    def is_first_in_window(days: int) -> Column:
        return (days_ago < days) & (days_ago + col("pause") >= days)

    return (
        counts_by_gap.withColumn(
            "days_ago", explode(sequence(lit(0), lit(max_days - 1)))
        )
        .groupBy(date_add("date", days_ago).alias("date"))
        .agg(
            *[
                count_customers_if(is_first_in_window(days)).alias(f"active_{days}d")
                for days in window_days
            ],
            count_customers_if((days_ago == 0) & col("is_new")).alias("new_customers"),
            bool_or(days_ago == 0).alias("has_events"),
        )
        .filter("has_events")
        .drop("has_events")
    )
