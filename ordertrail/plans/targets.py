"""Load targets: a directory of Parquet tables or a relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators.columns import repeat_rows
from ordertrail.plans.incremental import high_water_mark
from ordertrail.schemas import PUBLISHED_TYPES, TEXT_WIDTHS
from ordertrail.sinks.appended import AppendOnlyTable
from ordertrail.sinks.database import append_to_database, split_by_width
from ordertrail.sinks.layouts import (
    DEFAULT_ORDER_BUCKETS,
    DatePartitionLayout,
    OrderBucketLayout,
)
from ordertrail.sources.database import Database
from ordertrail.storage import join
from ordertrail.workspace import materialize


@dataclass(frozen=True)
class AppendResult:
    """The rows written to a target and, if the target validates rows, the rows it rejected."""

    stored: DataFrame
    rejected: DataFrame | None = None


class ParquetTarget:
    """A directory with one Parquet table per name. Tables bucketed by order ID use `order_buckets` buckets."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order_buckets: int = DEFAULT_ORDER_BUCKETS,
    ):
        self.spark = spark
        self.folder = folder
        self.order_buckets = order_buckets

    def table(self, name: str, order_key: str | None = None) -> AppendOnlyTable:
        layout = (
            OrderBucketLayout(order_key, self.order_buckets)
            if order_key
            else DatePartitionLayout()
        )
        return AppendOnlyTable(self.spark, join(self.folder, name), layout)

    def read(self, name: str) -> DataFrame | None:
        table = self.table(name)
        return table.read() if table.exists() else None

    def high_water_mark(self, name: str) -> datetime | None:
        """Return the table's high-water mark.

        For a date-partitioned table, only the latest partition is scanned unless it has no valid timestamp.
        """
        table = self.table(name)
        if not table.exists():
            return None
        partition_max = (
            high_water_mark(table.read_last_date())
            if table.stored_layout() == DatePartitionLayout()
            else None
        )
        return partition_max or high_water_mark(table.read())

    def append(
        self, name: str, df: DataFrame, load_id: str, order_key: str | None = None
    ) -> AppendResult:
        """Append idempotently per `load_id`. Bucket by `order_key` if given, otherwise partition by date."""
        return AppendResult(self.table(name, order_key).append(df, load_id))


class DatabaseTarget:
    """A relational database target whose text columns are created with the given `widths`."""

    def __init__(self, database: Database, widths: Mapping[str, int] = TEXT_WIDTHS):
        self.database = database
        self.widths = widths

    def read(self, name: str) -> DataFrame | None:
        """Read a table and cast it to the published types, even if it stores dates as text and money as floats."""
        if not self.database.has_table(name):
            return None
        columns = self.database.read(name).columns
        df = self.database.read(name, split_on="date" if "date" in columns else None)
        casts = {
            column: df[column].try_cast(dtype)
            for column, dtype in PUBLISHED_TYPES.items()
            if column in columns
        }
        return df.withColumns(casts)

    def high_water_mark(self, name: str) -> datetime | None:
        return self.database.high_water_mark(name)

    def append(
        self, name: str, df: DataFrame, load_id: str, order_key: str | None = None
    ) -> AppendResult:
        """Append idempotently per `load_id`, indexing on `order_key`. Oversized rows are rejected, not truncated."""
        valid_df, oversized_df = split_by_width(
            repeat_rows(materialize(df)), self.widths
        )
        append_to_database(
            valid_df, self.database, name, load_id, self.widths, index_on=order_key
        )
        return AppendResult(valid_df, oversized_df)


Target = ParquetTarget | DatabaseTarget


def as_target(spark: SparkSession, target: str | Target) -> Target:
    return target if isinstance(target, Target) else ParquetTarget(spark, target)
