"""Approximate aggregations using bounded-size sketches, for when an exact result is not worth the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from ordertrail.analytics.orders import AMOUNT_PAID_COLUMN
from ordertrail.functions.stages import is_stage
from ordertrail.functions.text import clean_phone
from ordertrail.functions.times import date_of
from ordertrail.operators.cleaning import (
    customer_events,
    first_bills,
    get_customer_shop_events,
)

# HyperLogLog sketches with 2^14 buckets: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _customer_sketch() -> Column:
    return hll_sketch_agg(xxhash64("customer"), SKETCH_BITS)


def estimate_stage_reach(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct customers per date and funnel stage."""
    return (
        customer_events(events.filter(is_stage()))
        .groupBy(date_of("second").alias("date"), "action")
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_estimate(_customer_sketch()).alias("customers_estimate"),
        )
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customers for each shop and date."""
    return (
        get_customer_shop_events(events)
        .groupBy("shop_id", date_of("second").alias("date"))
        .agg(count("*").alias("event_rows"), _customer_sketch().alias("customers"))
    )


def estimate_reach_rollup(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per shop and month, per shop, per month and overall."""
    level = get(lit(["shop_month", "shop", "month", "all"]), grouping_id().cast("int"))
    return (
        sketches.groupBy("shop_id", trunc("date", "month").alias("month_start"))
        .agg(
            F.sum("event_rows").alias("event_rows"),
            hll_union_agg("customers").alias("customers"),
        )
        .cube("shop_id", "month_start")
        .agg(
            level.alias("level"),
            F.sum("event_rows").alias("event_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
        .select("level", "shop_id", "month_start", "event_rows", "customers_estimate")
    )


def estimate_order_value_quantiles(bills: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per shop."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        AMOUNT_PAID_COLUMN, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    orders = first_bills(bills, "shop_id", AMOUNT_PAID_COLUMN).dropna(
        subset=[AMOUNT_PAID_COLUMN]
    )
    return orders.groupBy("shop_id").agg(
        count("*").alias("order_count"),
        *[quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)],
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the customers and shops that each account for more than `min_share` of events with a non-null key.

    Each task builds a frequency sketch in a single pass, and only the sketches are shuffled. Counts are never
    underestimated, and are overestimated by less than `min_share / 4` of those events.
    """
    keys = events.select(
        clean_phone("customer_number").alias("customer"), col("shop_id").alias("shop")
    )
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(12 / min_share)
    summaries = [
        struct(
            expr(f"approx_top_k({key}, {k}, {max_tracked})").alias("top"),
            count(key).alias("all_rows"),
        )
        for key in keys.columns
    ]
    return (
        keys.agg(*summaries)
        .toDF(*keys.columns)
        .unpivot([], keys.columns, "key_kind", "summary")
        .select(
            "key_kind",
            "summary.all_rows",
            inline("summary.top").alias("key_value", "rows_estimate"),
        )
        .filter(
            col("key_value").isNotNull()
            & (col("rows_estimate") > min_share * col("all_rows"))
        )
        .drop("all_rows")
    )
