"""High-water mark helpers that incremental loads use to separate new rows from those already loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ordertrail.functions.times import date_literal, is_clock_time


def high_water_mark(df: DataFrame) -> datetime | None:
    """Return the latest combined `date` and `time`, or None if no row has both."""
    timestamps = df.filter(col("date").isNotNull() & is_clock_time("time")).select(
        "date", "time"
    )
    latest = timestamps.orderBy(desc("date"), desc("time")).first()
    return datetime.fromisoformat(f"{latest.date} {latest.time}") if latest else None


def filter_after_watermark(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Keep rows strictly after the watermark. If it is None, keep all rows, including those without a timestamp."""
    if watermark is None:
        return df
    watermark_date = date_literal(watermark.date())
    watermark_time = watermark.time().isoformat("seconds")
    return df.filter(
        (col("date") > watermark_date)
        | ((col("date") == watermark_date) & (col("time") > watermark_time))
    )
