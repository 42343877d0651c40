"""Same-day conversion prediction from a customer's first three funnel steps."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    row_number,
    struct,
    weekday,
    when,
)

from ordertrail.functions.stages import ORDER, STAGE_LABELS, STAGES, is_stage
from ordertrail.functions.times import date_of
from ordertrail.models.logistic import fit_logistic
from ordertrail.operators.cleaning import customer_events, deduplicate_events
from ordertrail.workspace import materialize

_STEPS = (1, 2, 3)


def predict_conversion(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on customer-days before `cutoff`, and return the `probability` and label for the remaining ones."""
    features = _feature_expressions()
    feature_columns = [
        value.cast("double").alias(name) for name, value in features.items()
    ]
    labeled_df = materialize(
        _extract_first_steps(events).select(
            "customer", "date", "ordered", *feature_columns
        )
    )
    model = fit_logistic(
        labeled_df.filter(col("date") < cutoff), list(features), "ordered"
    )
    holdout_df = labeled_df.filter(col("date") >= cutoff)
    return holdout_df.select(
        "customer", "date", "ordered", model.probability().alias("probability")
    )


def _extract_first_steps(events: DataFrame) -> DataFrame:
    """Return customer-days that start with three non-order steps, with counts of prior visit and order days.

    Spark applies the limit on `step_no` in every task before the shuffle, so a day need not be shuffled in full.
    """
    day_keys = ["customer", "date"]
    stage_events = customer_events(events.filter(is_stage())).withColumn(
        "date", date_of("second")
    )
    order_days = (
        stage_events.filter(col("action") == ORDER)
        .select(*day_keys)
        .distinct()
        .withColumn("ordered", lit(True))
    )
    step = struct("second", "action", "shop_id")
    customer_days = (
        deduplicate_events(stage_events)
        .withColumn("date", date_of("second"))
        .withColumn(
            "step_no",
            row_number().over(Window.partitionBy(*day_keys).orderBy("second", "seq")),
        )
        .filter(col("step_no") <= len(_STEPS))
        .groupBy(*day_keys)
        .agg(
            *[F.min(when(col("step_no") == n, step)).alias(f"step_{n}") for n in _STEPS]
        )
        .join(order_days, day_keys, "left")
        .fillna({"ordered": False})
    )
    window = (
        Window.partitionBy("customer")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = {
        "earlier_days": count("*").over(window),
        "earlier_order_days": count_if("ordered").over(window),
    }
    starts_without_order = reduce(
        and_, [col(f"step_{n}.action") != ORDER for n in _STEPS]
    )
    return customer_days.withColumns(history).filter(starts_without_order)


def _feature_expressions() -> dict[str, Column]:
    features = {
        f"step_{n}_is_{STAGE_LABELS[stage]}": col(f"step_{n}.action") == stage
        for n in _STEPS
        for stage in STAGES[1:-1]
    }
    for n in _STEPS[1:]:
        features[f"pause_before_{n}"] = log1p(
            col(f"step_{n}.second") - col(f"step_{n - 1}.second")
        )
        features[f"same_shop_at_{n}"] = col(f"step_{n}.shop_id").eqNullSafe(
            col(f"step_{n - 1}.shop_id")
        )
    order_days = col("earlier_order_days")
    non_order_days = col("earlier_days") - col("earlier_order_days")
    return {
        **features,
        "earlier_log_odds": log((order_days + 1) / (non_order_days + 2)),
        "familiarity": log1p("earlier_days"),
        "is_weekend": weekday("date") >= 5,
    }
