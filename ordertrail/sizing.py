"""Spark settings that scale the task count with input size to keep task size bounded.

Spark splits input by compressed size. A record that takes 10 bytes in Parquet takes 200 in a hash table, so with
default settings a high-cardinality aggregation needs gigabytes of memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TASK_BYTES_SETTING = "spark.ordertrail.fileBytesPerTask"

_DEFAULT_TASK_BYTES = 4 * 1024 * 1024
# Approximate ratio of a row's shuffle size to its size in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 4


def get_task_size_settings(df: DataFrame) -> dict[str, str]:
    """Return SQL settings that cap the input bytes per task for `df`, preserving any stricter existing values."""
    spark = df.sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.openCostInBytes": bytes_per_task // 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task
        * _SHUFFLE_EXPANSION_FACTOR,
    }
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        _estimate_input_bytes(df) // bytes_per_task + 1,
    )
    size_settings = {
        key: str(min(limit, _get_conf_bytes(spark, key)))
        for key, limit in byte_limits.items()
    }
    return {**size_settings, SHUFFLE_PARTITIONS: str(num_partitions)}


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of `df` from query plan statistics. Sources of unknown size count as zero."""
    unknown_size = _get_conf_bytes(df.sparkSession, "spark.sql.defaultSizeInBytes")
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size != unknown_size)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))
