"""Deduplicate export records and count the duplicates in each source file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, xxhash64

from ordertrail.operators.dedup import record_columns
from ordertrail.operators.joins import (
    lookup_join,
    get_rows_per_salt,
    estimate_key_counts,
)
from ordertrail.workspace import materialize


def list_files(df: DataFrame) -> DataFrame:
    """Return each source file of a raw table with its `total_rows` and its minimum `seq` as `file_no`."""
    return materialize(
        df.groupBy("file_name").agg(
            count("*").alias("total_rows"), F.min("seq").alias("file_no")
        )
    )


def deduplicate_with_copy_counts(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the first occurrence of each record, with its count within that file as `copies_in_file`.

    Files are identified by number so that the aggregation buffers stay numeric and neither aggregation needs a sort.
    Both share one shuffle. Only hot records, with enough duplicates to overload a task, are pre-aggregated before it.
    """
    dedup_keys = record_columns(df)

    def first_by_seq(*columns: str) -> list[Column]:
        return [
            min_by(name, "seq").alias(name) for name in ("seq", "landed_at", *columns)
        ]

    def deduplicate_per_file(records: DataFrame) -> DataFrame:
        return records.groupBy(*dedup_keys, "file_no").agg(
            *first_by_seq(), F.sum("copies_in_file").alias("copies_in_file")
        )

    hashed = df.withColumn("record_hash", xxhash64(*dedup_keys))
    records = lookup_join(hashed, files, ["file_name"]).withColumn(
        "copies_in_file", lit(1)
    )
    hash_counts = estimate_key_counts(hashed.select("record_hash"))
    hot_hashes = materialize(
        hash_counts.filter(col("count") > get_rows_per_salt(df.sparkSession)).drop(
            "count"
        )
    )
    if not hot_hashes.isEmpty():
        hot_df = deduplicate_per_file(
            lookup_join(records, hot_hashes, ["record_hash"], "left_semi")
        )
        records = hot_df.union(
            lookup_join(records, hot_hashes, ["record_hash"], "left_anti").select(
                *hot_df.columns
            )
        )
    per_file = deduplicate_per_file(records.repartition(*dedup_keys))
    deduplicated = per_file.groupBy(*dedup_keys).agg(
        *first_by_seq("file_no", "copies_in_file")
    )
    return lookup_join(deduplicated, files, ["file_no"]).select(
        *df.columns, "copies_in_file"
    )


def count_duplicates_per_file(files: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Split each file's row count into first occurrences, same-file duplicates and cross-file duplicates."""
    counts = deduplicated.groupBy("file_name").agg(
        count("*").alias("originals"), F.sum("copies_in_file").alias("own")
    )
    return (
        files.join(counts, "file_name", "left")
        .fillna(0)
        .withColumn("repeats_same_file", col("own") - col("originals"))
        .withColumn("repeats_other_file", col("total_rows") - col("own"))
        .drop("own", "file_no")
    )
