"""Point-in-time buyer features for the churn and coupon models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
)

from ordertrail.analytics.orders import AMOUNT_PAID_COLUMN
from ordertrail.functions.times import date_literal, date_of
from ordertrail.operators.cleaning import (
    CANCELLED,
    customer_events,
    get_customer_orders,
)
from ordertrail.workspace import materialize

SNAPSHOT_FEATURES = (
    "recent_orders",
    "lasting_orders",
    "order_recency",
    "typical_spend",
    "coupon_share",
    "cancelled_share",
    "recent_visits",
    "lasting_visits",
)

# Counts decay exponentially with these half-lives, so snapshots with different history lengths stay comparable.
_SHORT_TERM_DAYS = 7
_LONG_TERM_DAYS = 28


def materialize_order_history(bills: DataFrame) -> DataFrame:
    """Materialize customer orders once, since the models make several passes over them."""
    orders = get_customer_orders(
        bills, AMOUNT_PAID_COLUMN, "coupons_applied", "order_status"
    ).select(
        "customer",
        "seq",
        "created",
        col("created").cast("date").alias("date"),
        greatest(AMOUNT_PAID_COLUMN, lit(0)).alias("paid"),
        col("coupons_applied").isNotNull().alias("with_coupon"),
        col("order_status").eqNullSafe(CANCELLED).alias("cancelled"),
    )
    return materialize(orders)


def explode_dates(dates: Sequence[date]) -> Column:
    """Return a generator expression that repeats a row once for each distinct date."""
    return explode(array(*map(date_literal, sorted(set(dates)))))


def build_buyer_snapshots(
    orders: DataFrame, events: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build one row per `as_of` date and existing buyer, using only orders and events before that date."""

    def group_by_snapshot(df: DataFrame) -> GroupedData:
        exploded_df = df.withColumn("as_of", explode_dates(as_of_dates))
        return exploded_df.filter(col("date") < col("as_of")).groupBy(
            "customer", "as_of"
        )

    def decay_weight(half_life: int) -> Column:
        return F.pow(0.5, datediff("as_of", "date") / half_life)

    order_features = group_by_snapshot(orders).agg(
        count("*").alias("past_orders"),
        log1p(F.sum(decay_weight(_SHORT_TERM_DAYS))).alias("recent_orders"),
        log1p(F.sum(decay_weight(_LONG_TERM_DAYS))).alias("lasting_orders"),
        F.max(decay_weight(_SHORT_TERM_DAYS)).alias("order_recency"),
        log1p(avg("paid")).alias("typical_spend"),
        avg(col("with_coupon").cast("int")).alias("coupon_share"),
        avg(col("cancelled").cast("int")).alias("cancelled_share"),
    )
    visits = (
        customer_events(events)
        .select("customer", date_of("second").alias("date"))
        .distinct()
    )
    visit_features = group_by_snapshot(visits).agg(
        log1p(F.sum(decay_weight(_SHORT_TERM_DAYS))).alias("recent_visits"),
        log1p(F.sum(decay_weight(_LONG_TERM_DAYS))).alias("lasting_visits"),
    )
    return order_features.join(visit_features, ["customer", "as_of"], "left").fillna(
        0.0
    )
