"""Streaming jobs for shop visits and abandoned checkouts. Results are emitted once the watermark finalizes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    session_window,
    unix_seconds,
    when,
    window,
)

from ordertrail.analytics.sessions import SESSION_GAP
from ordertrail.functions.stages import CHECKOUT, ORDER, is_action
from ordertrail.functions.times import MINUTE, interval_seconds
from ordertrail.streaming.job import AppendStreamJob

CHECKOUT_TIMEOUT = 30 * MINUTE


def _has_customer_and_shop() -> Column:
    return col("customer").isNotNull() & col("shop_id").isNotNull()


class ShopVisits(AppendStreamJob):
    """Sessionizes events per customer and shop by inactivity gap. A late-arriving event can merge two sessions."""

    name = "shop_visits"

    def rows(self) -> DataFrame:
        return (
            self.lateness.on_time_events(self.feed(), _has_customer_and_shop())
            .groupBy(
                "customer", "shop_id", session_window("clock", f"{SESSION_GAP} seconds")
            )
            .agg(
                F.min("event_time").alias("start_time"),
                F.max("event_time").alias("end_time"),
                count("*").alias("event_rows"),
                bool_or(is_action(ORDER)).alias("ordered"),
            )
            .drop("session_window")
        )


class AbandonedCheckouts(AppendStreamJob):
    """Detects checkouts that are not followed by an order or another checkout within 30 minutes.

    Only the last checkout in a fixed 30-minute bucket can be abandoned, and the outcome depends on that bucket's
    last order and the next bucket's first event. A sliding window over both buckets therefore keeps only three
    timestamps in state, regardless of how many events a customer sends.
    """

    name = "abandoned_checkouts"

    def rows(self) -> DataFrame:
        predicate = _has_customer_and_shop() & col("action").isin(CHECKOUT, ORDER)
        events_df = self.lateness.on_time_events(self.feed(), predicate)
        sliding_window = window(
            "clock", f"{2 * CHECKOUT_TIMEOUT} seconds", f"{CHECKOUT_TIMEOUT} seconds"
        )
        epoch_seconds = unix_seconds("clock").alias("second")
        windowed_df = events_df.select(
            "customer", "shop_id", "action", "event_time", epoch_seconds, sliding_window
        )
        event_time = col("event_time")
        in_first_half = col("second") < unix_seconds("window.start") + CHECKOUT_TIMEOUT
        aggregated_df = windowed_df.groupBy("customer", "shop_id", "window").agg(
            F.max(when(in_first_half & is_action(CHECKOUT), event_time)).alias(
                "checkout_time"
            ),
            F.max(when(in_first_half & is_action(ORDER), event_time)).alias(
                "last_order"
            ),
            F.min(when(~in_first_half, event_time)).alias("next_event"),
        )
        checkout_time = col("checkout_time")
        has_follow_up = (col("last_order") >= checkout_time) | (
            col("next_event") <= checkout_time + interval_seconds(CHECKOUT_TIMEOUT)
        )
        abandoned_df = aggregated_df.filter(
            checkout_time.isNotNull() & ~has_follow_up.eqNullSafe(True)
        )
        return abandoned_df.select("customer", "shop_id", "checkout_time")
