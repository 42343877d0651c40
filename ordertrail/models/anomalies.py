"""Per-shop anomaly detection for bills, such as test orders and coupon abuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    signum,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from ordertrail.analytics.items import ITEM_SEPARATOR
from ordertrail.analytics.orders import AMOUNT_PAID_COLUMN
from ordertrail.operators.cleaning import first_bills
from ordertrail.operators.joins import lookup_join
from ordertrail.quality.bills import AMOUNT_COLUMNS, amount_due
from ordertrail.workspace import materialize

# The scored features and the minimum scale of each. Without this floor, a near-constant feature
# would make the slightest deviation look extreme.
_MIN_SCALE = {
    "amount_paid": 0.25,
    "item_count": 0.25,
    "menu_discount_share": 0.08,
    "coupon_share": 0.08,
    "coupon_reuse": 0.5,
    "unexplained_share": 0.03,
    "distance": 0.25,
}

# Order count at which a shop's own profile gets the same weight as the global profile.
_SHRINKAGE_PRIOR_ORDERS = 20

# The distance between the 10th and 90th percentile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def score_bills(bills: DataFrame, review_threshold: float = 5.0) -> DataFrame:
    """Return each order's `anomaly_score`, its most anomalous feature and a review flag.

    Each feature is converted to a robust z-score around the shop's median. Medians and deciles are used because
    outliers would distort a mean, and small shops are shrunk toward the global profile. The score is the
    Euclidean norm of the z-scores; a null feature contributes zero.
    """
    orders = materialize(_build_order_features(bills))
    profiles = materialize(_build_shop_profiles(orders))
    z_scores = lookup_join(orders, profiles, ["shop"]).withColumns(
        {
            name: coalesce(
                (col(name) - col(f"usual_{name}")) / col(f"spread_{name}"), lit(0.0)
            )
            for name in _MIN_SCALE
        }
    )
    score = sqrt(sum(col(name) ** 2 for name in _MIN_SCALE))
    top_deviation = greatest(
        *[
            struct(F.abs(name).alias("size"), _anomaly_reason(name))
            for name in _MIN_SCALE
        ]
    )
    return z_scores.select(
        "order_id",
        "shop.shop_id",
        "customer",
        AMOUNT_PAID_COLUMN,
        score.alias("anomaly_score"),
        top_deviation["reason"].alias("main_reason"),
        (score >= review_threshold).alias("needs_review"),
    )


def _anomaly_reason(feature: str) -> Column:
    return (
        when(col(feature) < 0, f"low_{feature}")
        .otherwise(f"high_{feature}")
        .alias("reason")
    )


def _build_order_features(bills: DataFrame) -> DataFrame:
    attribute_columns = (
        "customer",
        "shop_id",
        "coupons_applied",
        "item_names",
        "delivery_distance",
    )
    orders = materialize(first_bills(bills, *attribute_columns, *AMOUNT_COLUMNS))
    coupon_keys = ["customer", "coupons_applied"]
    coupon_uses = (
        orders.dropna(subset=coupon_keys)
        .groupBy(*coupon_keys)
        .agg(count("*").alias("coupon_uses"))
    )

    def signed_log1p(value: Column) -> Column:
        finite = when(F.abs(value) < float("inf"), value)
        return signum(finite) * log1p(F.abs(finite))

    def share_of_price(amount: Column) -> Column:
        return try_divide(amount.cast("double"), col("total_item_cost_price"))

    features = {
        "amount_paid": signed_log1p(col(AMOUNT_PAID_COLUMN)),
        "item_count": log(array_size(split("item_names", ITEM_SEPARATOR))),
        "menu_discount_share": share_of_price(col("total_menu_discount")),
        "coupon_share": share_of_price(greatest("coupon_value", "total_cart_discount")),
        "coupon_reuse": log("coupon_uses"),
        "unexplained_share": share_of_price(col(AMOUNT_PAID_COLUMN) - amount_due()),
        "distance": signed_log1p(col("delivery_distance")),
    }
    # Wrap the shop id in a struct to make the join key null-safe, so a null id also gets a profile.
    return lookup_join(orders, coupon_uses, coupon_keys, "left").select(
        "seq",
        "order_id",
        struct("shop_id").alias("shop"),
        "customer",
        AMOUNT_PAID_COLUMN,
        *[value.alias(name) for name, value in features.items()],
    )


def _build_shop_profiles(orders: DataFrame) -> DataFrame:
    deciles = [
        percentile_approx(name, [0.1, 0.5, 0.9], 1000).alias(name)
        for name in _MIN_SCALE
    ]
    global_deciles = orders.agg(*deciles).first()
    counts = [count(name).alias(f"orders_{name}") for name in _MIN_SCALE]
    profile = {}
    for name, min_scale in _MIN_SCALE.items():
        shop_weight = col(f"orders_{name}") / (
            col(f"orders_{name}") + _SHRINKAGE_PRIOR_ORDERS
        )
        p10, median, p90 = (
            coalesce(shop_weight * col(name)[i] + (1 - shop_weight) * prior, lit(prior))
            for i, prior in enumerate(global_deciles[name] or [0.0] * 3)
        )
        profile[f"usual_{name}"] = median
        profile[f"spread_{name}"] = greatest(
            (p90 - p10) / _NORMAL_INTERDECILE_RANGE, lit(min_scale)
        )
    return (
        orders.groupBy("shop")
        .agg(*deciles, *counts)
        .withColumns(profile)
        .select("shop", *profile)
    )
