"""Readers for the raw tables, which store all records exported to date as Parquet in a single folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertrail.functions.times import time_literal
from ordertrail.operators.columns import conform_to_schema
from ordertrail.schemas import RAW_TABLES, require_columns
from ordertrail.storage import join

# Default cutoff for jobs that split data by time: backfill vs. incremental load,
# and training vs. holdout data.
DEFAULT_CUTOFF = date(2026, 3, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` and conform it to its declared schema."""
    df = spark.read.parquet(join(data_dir, f"{name}.parquet"))
    require_columns(f"table {name}", df.columns, RAW_TABLES[name])
    return conform_to_schema(df, RAW_TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def split_by_landing_time(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows into `len(cutoffs) + 1` batches by `landed_at`. Rows exactly on a cutoff go to the later batch."""
    batches = []
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch_df = df.filter(col("landed_at") >= time_literal(start)) if start else df
        batches.append(
            batch_df.filter(col("landed_at") < time_literal(end)) if end else batch_df
        )
    return batches
