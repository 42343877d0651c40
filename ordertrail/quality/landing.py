"""Audit and profile the files in the landing directory from their raw lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    md5,
    min_by,
    posexplode,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)

from ordertrail.functions.csv_fields import parse_field
from ordertrail.functions.text import matches
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.sequences import with_row_numbers
from ordertrail.schemas import DELIVERED_KINDS, ExportKind
from ordertrail.sources.records import (
    extract_headers,
    file_keys,
    drop_empty_lines,
    split_records,
)
from ordertrail.sources.scans import is_file_of
from ordertrail.workspace import materialize

# Ordered from narrowest to widest. A column takes the widest type of any of its values.
_INFERRED_TYPES = ("empty", "integer", "number", "text")


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's export kind and its counts of records, rejected records and missing required columns.

    For a duplicate file, `copy_of` names the original.
    """

    def count_missing(kind: ExportKind) -> Column:
        return size(
            array_except(lit([field.header for field in kind.required]), "header")
        )

    headers = extract_headers(lines)
    missing_count = coalesce(
        *[when(is_file_of(kind), count_missing(kind)) for kind in DELIVERED_KINDS],
        lit(0),
    )
    header_stats = headers.groupBy("file_name").agg(
        F.min("header_seq").alias("header_seq"),
        F.max(missing_count).alias("missing_columns"),
    )
    record_stats = (
        split_records(lines, headers)
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            count_if("rejected").alias("rejected"),
            bit_xor(xxhash64("line_text")).alias("checksum"),
        )
    )
    file_stats = materialize(
        header_stats.join(record_stats, "file_name", "left").fillna(0)
    )
    kind = coalesce(
        *[when(is_file_of(kind), kind.name) for kind in DELIVERED_KINDS], lit("other")
    )
    return file_stats.join(
        _find_duplicate_files(lines, file_stats), "file_name", "left"
    ).select(
        "file_name",
        kind.alias("kind"),
        "records",
        "rejected",
        "missing_columns",
        "copy_of",
    )


def _find_duplicate_files(lines: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return `copy_of` for each file that has the same lines, in the same order, as an earlier file.

    A file's digest is the sum of 128-bit hashes of each line and its line number, so no file is collected in one
    place. Numbering lines requires a sort, so it is limited to files that match on an order-independent checksum.
    """
    checksum_keys = ["records", "checksum"]
    shared_checksums = (
        file_stats.groupBy(*checksum_keys).count().filter(col("count") > 1)
    )
    candidates = file_stats.join(shared_checksums, checksum_keys, "left_semi").select(
        "file_name", "header_seq"
    )
    hashed = lookup_join(drop_empty_lines(lines), candidates, ["file_name"]).select(
        "file_name", "header_seq", "seq", unhex(md5("line_text")).alias("line_hash")
    )
    numbered = with_row_numbers(hashed, ["header_seq", "seq"], "row_no")
    file_offsets = numbered.groupBy("header_seq").agg(F.min("row_no").alias("start"))
    line_no = col("row_no") - col("start")
    digest_parts = [
        F.sum(xxhash64(lit(seed), line_no, "line_hash").cast("decimal(20,0)"))
        for seed in (1, 2)
    ]
    digests = (
        lookup_join(numbered, file_offsets, ["header_seq"])
        .groupBy("file_name", "header_seq")
        .agg(array(*digest_parts).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        min_by("file_name", "header_seq").alias("copy_of")
    )
    duplicates = digests.join(originals, "digest").filter(
        col("copy_of") != col("file_name")
    )
    return duplicates.select("file_name", "copy_of")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each CSV file, and count its non-null and null values."""
    lines = lines.filter(col("file_name").endswith(".csv"))
    headers = extract_headers(lines)
    keys = file_keys(lines)
    value = col("value")
    type_index = (
        when(matches(value, r"-?[0-9]+"), 1)
        .when(matches(value, r"-?[0-9]+\.[0-9]+"), 2)
        .otherwise(3)
    )
    field_values = (
        split_records(lines, headers)
        .filter(~col("rejected"))
        .withColumn("position", explode(sequence(lit(0), col("width") - 1)))
        .select(
            *keys, "position", parse_field(get("fields", "position")).alias("value")
        )
    )
    profiles = field_values.groupBy(*keys, "position").agg(
        F.max(when(value.isNotNull(), type_index)).alias("type_no"),
        count(value).alias("filled"),
        count_if(value.isNull()).alias("nulls"),
    )
    return (
        headers.select(*keys, posexplode("header").alias("position", "column_name"))
        .join(profiles, [*keys, "position"], "left")
        .fillna(0)
        .groupBy("file_name", (col("position") + 1).alias("column_no"), "column_name")
        .agg(
            get(lit(list(_INFERRED_TYPES)), F.max("type_no")).alias("inferred_type"),
            F.sum("filled").alias("filled"),
            F.sum("nulls").alias("nulls"),
        )
    )
