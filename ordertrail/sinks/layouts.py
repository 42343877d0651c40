"""Partitioning and sort layouts for Parquet tables.

Writes are rebalanced, so skewed partitions are split across many tasks while small partitions still produce
few files. Rows with a `copies` count are expanded only after that shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from ordertrail.operators.columns import COPIES, repeat_rows, split_by_null
from ordertrail.session import session_settings

DEFAULT_ORDER_BUCKETS = 16
_NULL_ORDER_BUCKET = -1

# Creating a file has a fixed overhead, so avoid coalescing all small partitions into a single task.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}

# With a single writer, a task must first sort all its expanded rows. Above this limit, it falls back to sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# A row group is the smallest unit a task can read, so small row groups let readers limit task size.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 1024 * 1024}

# This sort order keeps adjacent funnel rows similar, regardless of how many customers browse concurrently.
_VISIT_SORT_COLUMNS = ("store_name", "customer_number", "date", "time")


def _has_visit_columns(df: DataFrame) -> bool:
    return set(_VISIT_SORT_COLUMNS) <= set(df.columns)


@dataclass(frozen=True)
class DatePartitionLayout:
    """Partition by date for date-range queries. Funnel rows are sorted by store and customer within partitions."""

    partition_column: str = "date"

    def arrange(self, df: DataFrame) -> DataFrame:
        rebalanced_df = df.hint("rebalance", self.partition_column)
        if _has_visit_columns(df):
            rebalanced_df = rebalanced_df.sortWithinPartitions(
                self.partition_column, *_VISIT_SORT_COLUMNS
            )
        return repeat_rows(rebalanced_df)


@dataclass(frozen=True)
class OrderBucketLayout:
    """Partition by hash bucket of the order ID and sort by that ID, to support index-like point lookups.

    A lookup reads one bucket, where Parquet statistics narrow the scan to one page per file. Set `buckets` so
    that a load writes a few files to each. Rows with a null order ID, which make up most of a funnel table, go to
    a dedicated partition. Any task can write to it, so those funnel rows are sorted locally by store and customer
    without a shuffle, unless their `copies` still need to be expanded.
    """

    key: str
    buckets: int = DEFAULT_ORDER_BUCKETS
    partition_column: str = "order_bucket"

    def arrange(self, df: DataFrame) -> DataFrame:
        key = col(self.key)
        bucket = self._bucket_of(key)
        if _has_visit_columns(df) and COPIES not in df.columns:
            orders_df, null_key_df = split_by_null(
                df.withColumn(self.partition_column, bucket), self.key
            )
            orders_df = orders_df.hint(
                "rebalance", self.partition_column
            ).sortWithinPartitions(self.partition_column, key)
            return orders_df.union(
                null_key_df.sortWithinPartitions(*_VISIT_SORT_COLUMNS)
            )
        date_cols = [when(key.isNull(), col("date"))] if "date" in df.columns else []
        bucketed_df = df.withColumns(
            {self.partition_column: bucket, "_together": F.hash(bucket, *date_cols)}
        )
        rebalanced_df = bucketed_df.hint("rebalance", "_together").drop("_together")
        return repeat_rows(rebalanced_df).sortWithinPartitions(
            self.partition_column, key, *date_cols
        )

    def holding(self, order_id: str) -> Column:
        """Return a predicate that matches one order and prunes all other buckets."""
        return (col(self.partition_column) == self._bucket_of(lit(order_id))) & (
            col(self.key) == order_id
        )

    def holding_orders(self) -> Column:
        """Return a predicate that prunes the bucket of rows with a null order ID."""
        return col(self.partition_column) != _NULL_ORDER_BUCKET

    def _bucket_of(self, order_id: Column) -> Column:
        return when(order_id.isNull(), _NULL_ORDER_BUCKET).otherwise(
            pmod(F.hash(order_id), self.buckets)
        )


Layout = DatePartitionLayout | OrderBucketLayout


def layout_from_dict(settings: dict) -> Layout:
    """Deserialize a layout from the output of `dataclasses.asdict`."""
    return (
        OrderBucketLayout(**settings)
        if "key" in settings
        else DatePartitionLayout(**settings)
    )


def write_partitioned(
    rebalanced_df: DataFrame, partition_column: str, path: str
) -> None:
    """Write a rebalanced DataFrame to a new folder as Parquet, partitioned by `partition_column`."""
    with session_settings(
        rebalanced_df.sparkSession,
        {**_SMALL_PARTITION_SETTINGS, **_CONCURRENT_WRITER_SETTINGS},
    ):
        rebalanced_df.write.options(**PARQUET_WRITE_OPTIONS).partitionBy(
            partition_column
        ).parquet(path)
