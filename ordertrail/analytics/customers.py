"""Customer analytics: profiles, RFM scores, retention cohorts and household resolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    datediff,
    floor,
    lit,
    signum,
    sqrt,
    struct,
    trunc,
    unix_date,
    when,
)

from ordertrail.analytics.orders import AMOUNT_PAID_COLUMN
from ordertrail.functions.money import total
from ordertrail.functions.text import clean_phone
from ordertrail.operators.cleaning import (
    customer_events,
    get_customer_orders,
    first_bills,
)
from ordertrail.operators.graphs import find_connected_components
from ordertrail.operators.sequences import with_running_total
from ordertrail.workspace import materialize


def build_customer_profiles(events: DataFrame, bills: DataFrame) -> DataFrame:
    """Build one profile row per customer, aggregating events and bills separately before joining them."""
    browsing = (
        customer_events(events)
        .groupBy("customer")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count_distinct(col("event_time").cast("date")).alias("active_days"),
        )
    )
    name_by_seq = when(col("customer_name").isNotNull(), struct("seq", "customer_name"))
    shop_sort_key = when(col("shop_id").isNotNull(), struct(-col("orders"), "shop_id"))
    billing = (
        first_bills(bills, "customer", "customer_name", "shop_id", AMOUNT_PAID_COLUMN)
        .dropna(subset=["customer"])
        .groupBy("customer", "shop_id")
        .agg(
            count("*").alias("orders"),
            F.sum(AMOUNT_PAID_COLUMN).alias("paid"),
            F.max(name_by_seq).alias("last_named"),
        )
        .groupBy("customer")
        .agg(
            F.sum("orders").alias("order_count"),
            total("paid").alias("paid"),
            F.max("last_named")["customer_name"].alias("customer_name"),
            F.min(shop_sort_key)["shop_id"].alias("main_shop"),
        )
    )
    return browsing.join(billing, "customer", "full").fillna(
        {"active_days": 0, "order_count": 0, "paid": 0}
    )


def compute_retention_cohorts(bills: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by first order week. Weeks start on Monday."""
    weeks = get_customer_orders(bills).select(
        "customer", trunc(col("created").cast("date"), "week").alias("week")
    )
    counts = (
        weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(count("*").alias("customers"))
    )
    cohorts = counts.withColumn(
        "cohort_size", F.max("customers").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("retention", col("customers") / col("cohort_size"))


def compute_rfm_scores(bills: DataFrame) -> DataFrame:
    """Compute each buyer's recency, frequency and spend, with a quintile score for each metric."""
    orders = get_customer_orders(bills, AMOUNT_PAID_COLUMN)
    buyers = orders.groupBy("customer").agg(
        F.max("created").cast("date").alias("last_order"),
        count("*").alias("order_count"),
        total(AMOUNT_PAID_COLUMN).alias("paid"),
    )
    measures = {
        "recency_score": unix_date("last_order"),
        "frequency_score": col("order_count"),
        "spend_score": col("paid") * 100,
    }
    return _with_quantile_scores(
        materialize(buyers),
        {name: value.cast("bigint") for name, value in measures.items()},
    )


def _with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_bins: int = 5
) -> DataFrame:
    """Score integer measures from 1 to `num_bins` by the exact fraction of rows with a smaller value.

    To avoid sorting the input, score thresholds are computed from a histogram and each row is compared
    against them.
    """
    row_count = df.count()
    values = df.select(*[value.alias(name) for name, value in measures.items()])
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    # Splitting at perfect squares keeps both block size and block count near the square root of the value range.
    block = floor(signum("value") * sqrt(F.abs("value")))
    cumulative = with_running_total(
        histogram, ["measure"], ["value"], block, "count", "up_to_here"
    )
    rows_below = col("up_to_here") - col("count")
    threshold_exprs = [
        F.min(when(rows_below * num_bins >= i * row_count, col("value")))
        for i in range(1, num_bins)
    ]
    thresholds = dict(
        cumulative.groupBy("measure")
        .agg(array_compact(array(*threshold_exprs)))
        .collect()
    )
    return df.withColumns(
        {
            name: sum(
                [
                    (value >= threshold).cast("int")
                    for threshold in thresholds.get(name, [])
                ],
                lit(1),
            )
            for name, value in measures.items()
        }
    )


def resolve_households(pos_lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Group phone numbers into households: connected components of numbers that appear on the same order."""
    contacts = pos_lines.select("pos_order_id", "customer_contact").union(
        bills.select("order_id", "customer_contact")
    )
    edges = contacts.filter(col("customer_contact").isNotNull()).select(
        clean_phone("customer_contact").alias("member"),
        col("pos_order_id").alias("link"),
    )
    return find_connected_components(edges).withColumnRenamed("member", "customer")
