"""Analytics jobs over the raw tables in `data_dir`. Jobs that persist tables write them to `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.analytics import (
    customers,
    estimates,
    items,
    journeys,
    orders,
    paths,
    sessions,
    shops,
)
from ordertrail.sinks.files import publish
from ordertrail.sources.tables import read_table, read_tables


def funnel_stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer counts and conversion rates per shop and funnel stage."""
    return journeys.compute_stage_conversion(
        *read_tables(spark, data_dir, "funnel_events", "shops")
    )


def funnel_ordered_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the journeys per day that reach each of the five funnel stages in order."""
    return journeys.compute_ordered_funnel(read_table(spark, data_dir, "funnel_events"))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shop's carts that are ordered, recovered later, lost to another shop or abandoned."""
    return journeys.count_cart_outcomes(read_table(spark, data_dir, "funnel_events"))


def time_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's exact median and 90th percentile of the time from first event to order."""
    return journeys.compute_time_to_order(read_table(spark, data_dir, "funnel_events"))


def shop_conversion_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a shop's checkout-to-order conversion rate drops sharply."""
    return journeys.detect_conversion_drops(
        read_table(spark, data_dir, "funnel_events")
    )


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies, mean transition times and drop-offs for each action."""
    return paths.action_transitions(read_table(spark, data_dir, "funnel_events"))


def paths_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sequences of steps that lead up to an order."""
    return paths.paths_to_order(read_table(spark, data_dir, "funnel_events"))


def stage_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of eventually ordering from each funnel stage, per shop."""
    return paths.compute_order_probabilities(
        read_table(spark, data_dir, "funnel_events")
    )


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events and record the deepest funnel stage reached in each session."""
    return sessions.sessionize(read_table(spark, data_dir, "funnel_events"))


def burst_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect automated or shared phone numbers by their peak events per minute."""
    return sessions.detect_bursts(read_table(spark, data_dir, "funnel_events"))


def active_customers_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, 7-day and 28-day active customers, and of new customers."""
    return sessions.count_rolling_active_customers(
        read_table(spark, data_dir, "funnel_events")
    )


def order_attribution_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each bill to the customer's nearest order event at that shop, rather than their first."""
    return orders.join_nearest_order_events(
        *read_tables(spark, data_dir, "funnel_events", "bills")
    )


def shop_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily revenue, cancellations and rolling 7-day revenue."""
    return orders.compute_daily_revenue(read_table(spark, data_dir, "bills"))


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coupon's cost, first-time orders and reorders."""
    return orders.coupon_performance(read_table(spark, data_dir, "bills"))


def delivery_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, charges and cancellations by delivery type and distance band."""
    return orders.aggregate_by_distance_band(read_table(spark, data_dir, "bills"))


def double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were probably submitted twice under different ids."""
    return orders.double_orders(read_table(spark, data_dir, "bills"))


def bill_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each bill's item list into rows, so that item reports do not depend on the POS export."""
    return items.explode_bill_items(read_table(spark, data_dir, "bills"))


def top_items_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most ordered items in each postal code."""
    return items.top_items_per_area(read_table(spark, data_dir, "pos_lines"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four items that are often ordered together, as candidates for combo offers."""
    return items.find_frequent_itemsets(read_table(spark, data_dir, "pos_lines"))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each cohort of first-time buyers."""
    return customers.compute_retention_cohorts(read_table(spark, data_dir, "bills"))


def customer_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one profile per customer, combining browsing and billing metrics."""
    return publish(
        customers.build_customer_profiles(
            *read_tables(spark, data_dir, "funnel_events", "bills")
        ),
        output_dir,
        "customers",
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 for recency, frequency and spend."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, "bills"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phone numbers into households based on shared orders."""
    return customers.resolve_households(
        *read_tables(spark, data_dir, "pos_lines", "bills")
    )


def shop_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shop's top five competitors by audience overlap."""
    return shops.find_competitors(read_table(spark, data_dir, "funnel_events"))


def shop_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops by PageRank over customers' shop-to-shop browsing transitions."""
    return shops.compute_shop_pagerank(read_table(spark, data_dir, "funnel_events"))


def store_brand_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shop ids into brands based on shared store names."""
    return shops.resolve_brands(
        *read_tables(spark, data_dir, "funnel_events", "shops", "store_aliases")
    )


def store_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new store aliases by fuzzy matching unknown names against known ones."""
    return shops.suggest_aliases(
        *read_tables(spark, data_dir, "funnel_events", "shops", "store_aliases")
    )


def approx_stage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day and funnel stage."""
    return estimates.estimate_stage_reach(read_table(spark, data_dir, "funnel_events"))


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per shop and day, then merge the sketches to estimate reach over longer periods."""
    sketches = estimates.build_daily_sketches(
        read_table(spark, data_dir, "funnel_events")
    )
    return estimates.estimate_reach_rollup(
        publish(sketches, output_dir, "daily_customer_sketches")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each shop's order values."""
    return estimates.estimate_order_value_quantiles(
        read_table(spark, data_dir, "bills")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter phone numbers and shops in the clickstream without counting every key."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "funnel_events"))
