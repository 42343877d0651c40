"""Model jobs that read the raw tables in `data_dir` and write results and quality reports to `output_dir`."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordertrail.models import (
    anomalies,
    charges,
    churn,
    demand,
    recommendations,
    segments,
    uplift,
    visits,
)
from ordertrail.models.logistic import evaluate_predictions
from ordertrail.sinks.files import publish
from ordertrail.sources.tables import DEFAULT_CUTOFF, read_table, read_tables

log = logging.getLogger(__name__)


def _write_summary(summary: DataFrame, output_dir: str | None, name: str) -> None:
    """Publish and log a summary that is small enough to collect to the driver."""
    for row in publish(summary, output_dir, name).collect():
        log.info("%s: %s", name, row.asDict())


def visit_conversion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict from a customer's first three funnel steps of the day whether they will order that day."""
    predictions = visits.predict_conversion(
        read_table(spark, data_dir, "funnel_events"), cutoff
    )
    _write_summary(
        evaluate_predictions(predictions, "ordered"),
        output_dir,
        "visit_conversion_quality",
    )
    return predictions


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict which buyers will place no order in the four weeks from the cutoff."""
    predictions = churn.predict_churn(
        *read_tables(spark, data_dir, "bills", "funnel_events"), cutoff
    )
    _write_summary(
        evaluate_predictions(predictions, "churned"), output_dir, "churn_quality"
    )
    return predictions


def coupon_uplift_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate how much a coupon raises each buyer's reorder probability, and decide who gets one."""
    result = uplift.estimate_uplift(
        *read_tables(spark, data_dir, "bills", "funnel_events"), cutoff
    )
    _write_summary(result.validation, output_dir, "coupon_uplift_quality")
    return result.customers


def coupon_trial_uplift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each buyer's uplift from a randomised coupon trial, and validate on its last wave."""
    tables = read_tables(
        spark, data_dir, "coupon_offers", "bills", "campaign_bills", "funnel_events"
    )
    offers, historical_bills, trial_bills, events = tables
    result = uplift.estimate_trial_uplift(
        offers, historical_bills.union(trial_bills), events
    )
    _write_summary(result.validation, output_dir, "coupon_trial_quality")
    return result.customers


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments by frequency, spend, coupon use and pickup."""
    segmented = segments.segment_buyers(read_table(spark, data_dir, "bills"))
    _write_summary(segments.segment_centres(segmented), output_dir, "segment_centres")
    return segmented


def shop_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend five unvisited listed shops per customer from all browsing history, and publish the result."""
    top_shops = recommendations.recommend_shops(
        *read_tables(spark, data_dir, "funnel_events", "shops"), cutoff
    )
    return publish(top_shops, output_dir, "shop_recommendations")


def shop_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each shop's daily orders for the two weeks from the cutoff."""
    return demand.forecast_demand(read_table(spark, data_dir, "bills"), cutoff)


def delivery_charge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fee and price per kilometre actually charged for each delivery type."""
    return charges.fit_delivery_charges(read_table(spark, data_dir, "bills"))


def bill_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order relative to its shop's typical bills."""
    return anomalies.score_bills(read_table(spark, data_dir, "bills"))
