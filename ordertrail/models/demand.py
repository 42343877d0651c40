"""Forecasts of each shop's daily orders."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    get,
    lit,
    posexplode,
    try_divide,
)

from ordertrail.operators.cleaning import first_bills
from ordertrail.workspace import materialize

_LEVEL_HALF_LIFE_DAYS = 28

# Fraction of the previous day's growth that each forecast day retains.
_TREND_DAMPING = 0.9


def forecast_demand(
    bills: DataFrame, cutoff: date, training_weeks: int = 8, horizon_days: int = 14
) -> DataFrame:
    """Return each shop's daily `forecast` and actual orders from `cutoff`, training on the preceding weeks.

    Most shops have too few orders to estimate weekly seasonality or a trend. Both are therefore fitted on the
    platform's daily totals, and a shop contributes only its level: its recency-weighted share of those totals.
    """
    training_days = 7 * training_weeks
    day = col("day")
    daily_orders = materialize(
        first_bills(bills, "shop_id", "created")
        .dropna()
        .withColumn(
            "day",
            datediff(
                col("created").cast("date"), lit(cutoff - timedelta(training_days))
            ),
        )
        .filter(day.between(0, training_days + horizon_days - 1))
        .groupBy("shop_id", "day")
        .agg(count("*").alias("orders"))
    )
    train_df = daily_orders.filter(day < training_days)
    totals_by_day = dict(train_df.groupBy("day").agg(F.sum("orders")).collect())
    totals = np.array(
        [totals_by_day.get(i, 0) for i in range(training_days)], dtype=float
    )

    decay = 0.5 ** (np.arange(training_days)[::-1] / _LEVEL_HALF_LIFE_DAYS)
    weighted_orders = F.sum(col("orders") * get(lit(decay.tolist()), day))
    shares = train_df.groupBy("shop_id").agg(
        try_divide(weighted_orders, lit(float(decay @ totals))).alias("share")
    )
    forecast = posexplode(lit(_forecast_totals(totals, horizon_days).tolist())).alias(
        "ahead", "platform_orders"
    )
    return (
        shares.select("*", forecast)
        .withColumn("day", col("ahead") + training_days)
        .join(daily_orders, ["shop_id", "day"], "left")
        .select(
            "shop_id",
            date_add(lit(cutoff), col("ahead")).alias("date"),
            coalesce("orders", lit(0)).alias("actual_orders"),
            (col("share") * col("platform_orders")).alias("forecast"),
        )
    )


def _forecast_totals(daily_totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast daily totals as a damped linear trend of the weekly means, scaled by day-of-week seasonality."""
    weeks = daily_totals.reshape(-1, 7)
    if not weeks.any():
        return np.zeros(horizon_days)
    midweek_offsets = np.arange(len(weeks)) * 7 + 3 - (len(daily_totals) - 1)
    slope, level = (
        np.polyfit(midweek_offsets, weeks.mean(axis=1), 1)
        if len(weeks) > 1
        else (0.0, weeks.mean())
    )
    steps = np.arange(horizon_days)
    trend = level + slope * np.cumsum(_TREND_DAMPING ** (steps + 1))
    return np.maximum(trend, 0) * (weeks.mean(axis=0) / weeks.mean())[steps % 7]
