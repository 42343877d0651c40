"""Deduplication operators that keep one row per key.

These use aggregations instead of windows: partial aggregation runs before the shuffle, so even a key with
a billion duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, xxhash64

from ordertrail.operators.columns import split_by_null
from ordertrail.operators.joins import lookup_join
from ordertrail.schemas import PROVENANCE_TYPES
from ordertrail.sizing import SHUFFLE_PARTITIONS, get_task_size_settings
from ordertrail.workspace import materialize


def group_by_with_hash_prefix(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by a leading `_key_hash` column and `keys` to speed up sort-based aggregation.

    Spark sorts by key to aggregate strings, structs or arrays. IDs and phone numbers tend to share a prefix,
    so sorting on the hash first avoids comparing them in full.
    """
    return df.groupBy(xxhash64(*keys).alias("_key_hash"), *keys)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row per key. Null keys form one group; `order_by` must be unique within a key."""
    value_cols = [name for name in df.columns if name not in keys]
    if len(value_cols) == 1 and value_cols == list(order_by):
        return (
            df.groupBy(*keys)
            .agg(F.min(value_cols[0]).alias(value_cols[0]))
            .select(*df.columns)
        )
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    first_rows = group_by_with_hash_prefix(df, keys).agg(
        min_by(struct(*value_cols), sort_key).alias("_first")
    )
    return first_rows.selectExpr(
        *[f"`{name}`" if name in keys else f"_first.`{name}`" for name in df.columns]
    )


def record_columns(df: DataFrame) -> list[str]:
    """Return the export's source columns, excluding the provenance columns added by the file reader."""
    return [name for name in df.columns if name not in PROVENANCE_TYPES]


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate raw export records across files, keeping the first occurrence of each.

    File names are temporarily replaced by hashes so that all aggregated values are numeric, which avoids a sort.
    The aggregate holds nearly every record, so rows are first split into bounded partitions and deduplicated locally.
    """
    hashed = df.withColumn("file_hash", xxhash64("file_name"))
    provenance_aggs = [
        min_by(name, "seq").alias(name) for name in ("seq", "landed_at", "file_hash")
    ]
    record_cols = record_columns(df)
    num_partitions = int(get_task_size_settings(df)[SHUFFLE_PARTITIONS])
    deduplicated = (
        hashed.repartition(num_partitions, "seq")
        .groupBy(*record_cols)
        .agg(*provenance_aggs)
    )
    file_lookup = materialize(hashed.select("file_hash", "file_name").distinct())
    return lookup_join(deduplicated, file_lookup, ["file_hash"]).select(*df.columns)


def keep_first_per_non_null_key(
    df: DataFrame, key: str, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row per non-null key, plus all null-key rows, which bypass the shuffle."""
    non_null_rows, null_rows = split_by_null(df, key)
    return keep_first(non_null_rows, [key], order_by).unionByName(null_rows)
