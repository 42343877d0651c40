"""Estimation of delivery pricing from billed charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from ordertrail.operators.cleaning import first_bills


def fit_delivery_charges(bills: DataFrame, max_distance_km: float = 50) -> DataFrame:
    """Regress charge on distance per delivery type, using charged orders within `max_distance_km`.

    The least-squares fit needs only a few aggregates, so a skewed delivery type does not overload any task.
    """
    charge = col("total_delivery_charge").cast("double")
    distance = col("delivery_distance")
    orders = first_bills(
        bills, "delivery_type", "total_delivery_charge", "delivery_distance"
    )
    covariance = covar_pop(charge, distance)
    can_fit = (count("*") >= 3) & (F.min(distance) < F.max(distance))
    slope = when(can_fit, try_divide(covariance, var_pop(distance)))
    return (
        orders.filter((charge > 0) & distance.between(0, max_distance_km))
        .groupBy("delivery_type")
        .agg(
            count("*").alias("order_count"),
            (avg(charge) - slope * avg(distance)).alias("base_fee"),
            slope.alias("per_km"),
            when(
                can_fit, sqrt(greatest(var_pop(charge) - slope * covariance, lit(0.0)))
            ).alias("rmse"),
        )
    )
