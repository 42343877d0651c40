"""Incremental summary table per date, shop and action that handles late-arriving and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, trunc

from ordertrail.functions.times import date_literal
from ordertrail.maintenance.events import EventStore
from ordertrail.sinks.restated import RestatedTable
from ordertrail.storage import join


def summarize(events: DataFrame) -> DataFrame:
    """Count events and distinct customers per date, shop and action. Expects deduplicated events."""
    return events.groupBy("date", "shop_id", "action").agg(
        count("*").alias("event_count"), count_distinct("customer").alias("customers")
    )


class DailySummary:
    """Daily summary table. Also stores the deduplicated events by date, since distinct counts are not additive."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._events = EventStore(spark, join(output_dir, "daily_summary_events"))
        self._summary = RestatedTable(
            spark, join(output_dir, "daily_summary"), trunc("date", "month")
        )

    def read(self) -> DataFrame:
        return self._summary.read()

    def refresh(self, raw_events: DataFrame, batch_id: int) -> None:
        """Merge newly landed events and recompute only the dates that have previously unseen events.

        Idempotent: a completed or interrupted refresh can be rerun with the same `batch_id`.
        """
        new_events = self._events.merge(raw_events, batch_id)
        affected_dates = [
            day for (day,) in new_events.select("date").distinct().collect()
        ]
        is_affected = col("date").isin([date_literal(day) for day in affected_dates])
        affected_months = {str(day.replace(day=1)) for day in affected_dates}
        updated_summary = summarize(self._events.read().filter(is_affected))
        if self._summary.exists():
            updated_summary = updated_summary.unionByName(
                self._summary.read(affected_months).filter(~is_affected)
            )
        self._summary.replace(updated_summary, affected_months, f"refresh-{batch_id}")
