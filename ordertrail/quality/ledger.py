"""Row count reconciliation between the event exports and the standard load's funnel table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ordertrail.functions.stages import ORDER, is_action
from ordertrail.functions.text import clean_phone
from ordertrail.functions.times import event_time
from ordertrail.operators.columns import with_computed_once
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.shops import listed_shops
from ordertrail.workspace import materialize


def build_row_count_ledger(
    events: DataFrame, shops: DataFrame, bills: DataFrame
) -> DataFrame:
    """Return one row per load step with its change in row count and the running total.

    The final total equals the funnel table's row count. All figures are derived from per-customer counts,
    so a load with extreme join fan-out can be sized without running it.
    """
    event_counts = materialize(_count_events_per_customer(events, shops))
    bills = bills.select(
        "seq", "order_id", clean_phone("customer_contact").alias("customer")
    )
    bill_counts = bills.groupBy("customer").agg(
        count("*").alias("bills"),
        count_if(col("order_id").isNull()).alias("bills_without_id"),
    )
    matched_bills = lookup_join(
        bills, event_counts.filter(col("order_pairs") > 0), ["customer"], "left_semi"
    )

    valid_event_count = col("events") - col("untimed") - col("unlisted")
    order_pairs = col("order_pairs")
    other_pairs = col("other_pairs")
    row_deltas = {
        "exported": col("events"),
        "bad_time": -col("untimed"),
        "unlisted_shop": -col("unlisted"),
        "shop_listed_again": order_pairs + other_pairs - valid_event_count,
        "repeated_per_bill": other_pairs * (col("bills") - 1),
        "order_event_replaced": when(col("bills") > 0, -order_pairs),
        "bill_without_id": order_pairs * col("bills_without_id"),
    }
    totals = (
        event_counts.join(bill_counts, "customer", "left")
        .agg(*[_sum_or_zero(delta).alias(step) for step, delta in row_deltas.items()])
        .withColumn(
            "order_attached", matched_bills.agg(count_distinct("order_id")).scalar()
        )
    )
    running_totals = accumulate(map(col, totals.columns))
    entries = [
        struct(
            lit(step_no),
            lit(step),
            col(step).alias("change"),
            running_total.alias("left"),
        )
        for step_no, (step, running_total) in enumerate(
            zip(totals.columns, running_totals), 1
        )
    ]
    return totals.select(inline(array(*entries))).toDF(
        "step_no", "step", "row_change", "rows_after"
    )


def _count_events_per_customer(events: DataFrame, shops: DataFrame) -> DataFrame:
    """Count each customer's total events, dropped events, and rows produced by joining the rest to the shop list."""
    shop_counts = (
        listed_shops(shops).groupBy("shop_id").agg(count("*").alias("entries"))
    )
    has_valid_time = col("timed")
    shop_matches = col("entries")
    return (
        lookup_join(
            with_computed_once(events, "timed", event_time().isNotNull()),
            shop_counts,
            ["shop_id"],
            "left",
        )
        .groupBy(clean_phone("customer_number").alias("customer"))
        .agg(
            count("*").alias("events"),
            count_if(~has_valid_time).alias("untimed"),
            count_if(has_valid_time & shop_matches.isNull()).alias("unlisted"),
            _sum_or_zero(when(has_valid_time & is_action(ORDER), shop_matches)).alias(
                "order_pairs"
            ),
            _sum_or_zero(when(has_valid_time & ~is_action(ORDER), shop_matches)).alias(
                "other_pairs"
            ),
        )
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
