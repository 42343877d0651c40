"""Uplift models for the effect of a coupon on a customer's reorder probability.

Training data comes from a randomised trial or from coupons on past orders, which were not randomly assigned.
In both cases, observations are reweighted with inverse propensity weighting. This corrects only for
confounding that the features capture.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    get,
    greatest,
    hypot,
    lit,
    min_by,
    sort_array,
    try_divide,
    when,
)

from ordertrail.functions.text import clean_phone
from ordertrail.models.logistic import fit_logistic, probability_standard_error
from ordertrail.models.snapshots import (
    SNAPSHOT_FEATURES,
    build_buyer_snapshots,
    explode_dates,
    materialize_order_history,
)
from ordertrail.operators.dedup import keep_first
from ordertrail.workspace import materialize

# Propensity scores are clipped this far from 0 and 1, so that no single observation gets an extreme weight.
_PROPENSITY_MARGIN = 0.05

# For propensity scores closer than this to 0 or 1, one of the two outcome models would be extrapolating.
_MIN_OVERLAP = 0.1

# Standard errors by which an estimate must exceed the minimum uplift: one-sided 95% confidence.
_CONFIDENCE_Z_SCORE = 1.645


@dataclass(frozen=True)
class UpliftResult:
    """Per-buyer coupon decisions (`customers`) and their evaluation on holdout data (`validation`)."""

    customers: DataFrame
    validation: DataFrame


def estimate_uplift(
    bills: DataFrame,
    events: DataFrame,
    cutoff: date,
    period_days: int = 14,
    min_uplift: float = 0.03,
) -> UpliftResult:
    """Estimate how a coupon on an order affects reorder probability, training on periods completed by `cutoff`.

    Buyers are scored as of the day after the last bill landed.
    """
    orders = materialize_order_history(bills)
    # An observation's outcome is only known at the end of the following period.
    period_offset = ceil(datediff(lit(cutoff), "date") / period_days)
    offsets = (
        orders.filter(period_offset >= 2).select(period_offset).distinct().collect()
    )
    train_dates = [
        date.fromordinal(max(cutoff.toordinal() - offset * period_days, 1))
        for (offset,) in offsets
    ]
    scoring_date = (
        bills.agg(date_add(F.max("landed_at").cast("date"), 1)).first()[0] or cutoff
    )
    snapshots = materialize(
        build_buyer_snapshots(orders, events, [*train_dates, cutoff, scoring_date])
    )
    labeled_df = snapshots.join(
        _build_observations(orders, [*train_dates, cutoff], period_days),
        ["customer", "as_of"],
    )
    return _learn(
        materialize(labeled_df),
        snapshots.filter(col("as_of") == scoring_date),
        cutoff,
        min_uplift,
    )


def estimate_trial_uplift(
    offers: DataFrame,
    bills: DataFrame,
    events: DataFrame,
    period_days: int = 14,
    min_uplift: float = 0.03,
) -> UpliftResult:
    """Estimate how a trial coupon affects the probability of ordering within a period, holding out the last wave.

    Participants without a coupon form the control group. Buyers are scored as of the end of the last wave.
    """
    assignments = (
        offers.groupBy(
            clean_phone("customer_number").alias("customer"),
            col("offered_on").alias("as_of"),
        )
        .agg((count("coupon") > 0).alias("with_coupon"))
        .dropna()
    )
    wave_dates = sorted(
        day for (day,) in assignments.select("as_of").distinct().collect()
    ) or [date.today()]
    orders = materialize_order_history(bills)
    scoring_date = wave_dates[-1] + timedelta(period_days)
    reorders = (
        orders.withColumn("as_of", explode_dates(wave_dates))
        .filter(datediff("date", "as_of").between(0, period_days - 1))
        .select("customer", "as_of", lit(True).alias("reordered"))
        .distinct()
    )
    snapshots = materialize(
        build_buyer_snapshots(orders, events, [*wave_dates, scoring_date])
    )
    join_keys = ["customer", "as_of"]
    labeled_df = (
        snapshots.join(assignments, join_keys)
        .join(reorders, join_keys, "left")
        .fillna({"reordered": False})
    )
    return _learn(
        materialize(labeled_df),
        snapshots.filter(col("as_of") == scoring_date),
        wave_dates[-1],
        min_uplift,
    )


def _learn(
    labeled_df: DataFrame, buyers: DataFrame, cutoff: date, min_uplift: float
) -> UpliftResult:
    """Fit separate treatment and control reorder models (a T-learner) on observations before `cutoff`.

    The difference of two models is noisy. A buyer gets a coupon only if the lower confidence bound of their
    uplift is at least `min_uplift` and their propensity score is in the range where the two groups overlap.
    """
    train_df = labeled_df.filter(col("as_of") < cutoff)
    is_treated = col("with_coupon")
    propensity = fit_logistic(train_df, SNAPSHOT_FEATURES, "with_coupon").probability()
    weight = 1 / greatest(
        when(is_treated, propensity).otherwise(1 - propensity), lit(_PROPENSITY_MARGIN)
    )
    probabilities, std_errors = {}, []
    for name, in_group in {
        "chance_with_coupon": is_treated,
        "chance_without": ~is_treated,
    }.items():
        model = fit_logistic(
            train_df.filter(in_group), SNAPSHOT_FEATURES, "reordered", weight
        )
        probabilities[name] = model.probability()
        std_errors.append(
            probability_standard_error(model, train_df.filter(in_group), weight)
        )

    def score_uplift(df: DataFrame) -> DataFrame:
        has_overlap = propensity.between(_MIN_OVERLAP, 1 - _MIN_OVERLAP)
        is_significant = (
            col("uplift") - _CONFIDENCE_Z_SCORE * col("uplift_error") >= min_uplift
        )
        return (
            df.withColumns(
                {
                    **probabilities,
                    "uplift_error": hypot(*std_errors),
                    "comparable": has_overlap,
                }
            )
            .withColumn("uplift", col("chance_with_coupon") - col("chance_without"))
            .withColumn("send_coupon", col("comparable") & is_significant)
        )

    scored = score_uplift(buyers)
    return UpliftResult(
        scored.select(
            "customer",
            "past_orders",
            *probabilities,
            "uplift",
            "uplift_error",
            "comparable",
            "send_coupon",
        ),
        _summarise_validation(
            score_uplift(labeled_df.filter(col("as_of") == cutoff)).withColumn(
                "weight", weight
            )
        ),
    )


def _build_observations(
    orders: DataFrame, period_starts: list[date], period_days: int
) -> DataFrame:
    """Label each customer's first order in a period with its coupon use and whether they reordered within a period."""
    first_daily_orders = keep_first(
        orders.drop("paid", "cancelled"), ["customer", "date"], ["created", "seq"]
    )
    offset = datediff("date", "as_of")
    periods = (
        first_daily_orders.withColumn("as_of", explode_dates(period_starts))
        .filter(offset.between(0, 2 * period_days - 1))
        .groupBy("customer", "as_of")
        .agg(
            min_by("with_coupon", "date").alias("with_coupon"),
            sort_array(collect_list(offset)).alias("days"),
        )
    )
    first, second = get("days", 0), get("days", 1)
    reordered = coalesce(second - first <= period_days, lit(False))
    return periods.filter(first < period_days).select(
        "customer", "as_of", "with_coupon", reordered.alias("reordered")
    )


def _summarise_validation(holdout_df: DataFrame) -> DataFrame:
    def weighted_reorder_rate(in_group: Column) -> Column:
        weight = when(in_group, col("weight"))
        return try_divide(F.sum(weight * col("reordered").cast("int")), F.sum(weight))

    is_treated = col("with_coupon")
    return holdout_df.groupBy("send_coupon").agg(
        count("*").alias("trials"),
        count_if(is_treated).alias("trials_with_coupon"),
        avg("uplift").alias("predicted_uplift"),
        (weighted_reorder_rate(is_treated) - weighted_reorder_rate(~is_treated)).alias(
            "observed_uplift"
        ),
    )
