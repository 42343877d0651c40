"""Churn prediction: which buyers will place no order in the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, lit

from ordertrail.models.logistic import fit_logistic
from ordertrail.models.snapshots import (
    SNAPSHOT_FEATURES,
    build_buyer_snapshots,
    materialize_order_history,
)
from ordertrail.workspace import materialize


def predict_churn(
    bills: DataFrame, events: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return each existing buyer's `probability` of not ordering in the `horizon_days` from `cutoff`, and the label.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known by the cutoff.
    """
    train_cutoff = cutoff - timedelta(horizon_days)
    orders = materialize_order_history(bills)
    retained = (
        orders.withColumn("as_of", explode(lit([train_cutoff, cutoff])))
        .filter(datediff("date", "as_of").between(0, horizon_days - 1))
        .select("customer", "as_of", lit(False).alias("churned"))
        .distinct()
    )
    snapshots = build_buyer_snapshots(orders, events, [train_cutoff, cutoff])
    labeled_df = materialize(
        snapshots.join(retained, ["customer", "as_of"], "left").fillna(
            {"churned": True}
        )
    )
    model = fit_logistic(
        labeled_df.filter(col("as_of") == train_cutoff), SNAPSHOT_FEATURES, "churned"
    )
    holdout_df = labeled_df.filter(col("as_of") == cutoff)
    return holdout_df.select(
        "customer", "past_orders", "churned", model.probability().alias("probability")
    )
