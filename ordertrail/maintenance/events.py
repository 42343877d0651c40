"""Load events incrementally by natural key instead of by event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from ordertrail.functions.times import date_literal
from ordertrail.operators.cleaning import timed_events
from ordertrail.operators.columns import create_empty_dataframe, union_by_name
from ordertrail.schemas import TEXT, TIMESTAMP
from ordertrail.sinks.appended import AppendOnlyTable

_EVENT_KEY_TYPES = {
    "event_time": TIMESTAMP,
    "customer": TEXT,
    "shop_id": TEXT,
    "action": TEXT,
}
_COLUMN_TYPES = {
    "first_seq": "bigint",
    **_EVENT_KEY_TYPES,
    "run_no": "int",
    "date": "date",
}


class EventStore:
    """A deduplicated event table. Unlike a watermark-based load, it accepts late events and ignores replays."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendOnlyTable(spark, path)

    def read(self) -> DataFrame:
        return (
            self._table.read()
            if self._table.exists()
            else create_empty_dataframe(self._table.spark, _COLUMN_TYPES)
        )

    def merge(self, raw_events: DataFrame, run_no: int) -> DataFrame:
        """Insert the events that are not already stored, and return them.

        Incoming events are grouped with stored events from the same dates, which removes duplicates and replays
        in a single shuffle. The insert is atomic and idempotent per `run_no`, so each batch needs a unique
        run number.
        """
        keys = [*_EVENT_KEY_TYPES, "date"]
        events = timed_events(raw_events).withColumn(
            "date", col("event_time").cast("date")
        )
        events = events.select(*keys, "seq", lit(False).alias("is_stored"))
        if self._table.exists():
            dates = [
                date_literal(day)
                for (day,) in events.select("date").distinct().collect()
            ]
            stored_events = self._table.read(col("date").isin(dates)).select(
                *keys, lit(True).alias("is_stored")
            )
            events = union_by_name([events, stored_events])
        new_events = (
            events.groupBy(*keys)
            .agg(
                F.min("seq").alias("first_seq"), bool_or("is_stored").alias("is_stored")
            )
            .filter(~col("is_stored"))
            .withColumn("run_no", lit(run_no))
        )
        return self._table.append(new_events.select(*_COLUMN_TYPES), f"run-{run_no}")
