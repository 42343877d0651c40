"""Buyer segmentation by purchasing behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from ordertrail.analytics.orders import AMOUNT_PAID_COLUMN
from ordertrail.operators.cleaning import first_bills
from ordertrail.workspace import materialize


def build_buyer_features(bills: DataFrame) -> DataFrame:
    """Compute each customer's order count, mean amount paid, and shares of coupon and pickup orders."""
    orders = first_bills(
        bills, "customer", AMOUNT_PAID_COLUMN, "coupons_applied", "delivery_type"
    ).dropna(subset=["customer"])
    order_count = count("*")
    return orders.groupBy("customer").agg(
        order_count.alias("order_count"),
        (
            F.sum(greatest(AMOUNT_PAID_COLUMN, lit(0))).cast("double") / order_count
        ).alias("mean_paid"),
        (count("coupons_applied") / order_count).alias("coupon_share"),
        (count_if(F.col("delivery_type") == "pickup") / order_count).alias(
            "pickup_share"
        ),
    )


def segment_buyers(bills: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each buyer's features and k-means `segment`. Counts and amounts are clustered on a log scale."""
    features_df = materialize(build_buyer_features(bills))
    if features_df.isEmpty():
        return features_df.withColumn("segment", lit(0))
    features = [
        log("order_count"),
        log1p("mean_paid"),
        F.col("coupon_share"),
        F.col("pickup_share"),
    ]
    standardised = {
        f"axis_{i}": feature
        for i, feature in enumerate(_standardise(features_df, features))
    }
    assembler = VectorAssembler(inputCols=list(standardised), outputCol="features")
    assembled_df = assembler.transform(features_df.withColumns(standardised))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(assembled_df)
    return model.transform(assembled_df).select(*features_df.columns, "segment")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and its centroid in the original feature units."""
    return segmented.groupBy("segment").agg(
        count("*").alias("customers"),
        exp(avg(log("order_count"))).alias("order_count"),
        expm1(avg(log1p("mean_paid"))).alias("mean_paid"),
        *[avg(share).alias(share) for share in ("coupon_share", "pickup_share")],
    )


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    ).first()
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(features, stats)
    ]
