"""Parse CSV lines into records, mapping columns by each file's header.

Spark's CSV reader maps columns by position across all files in a scan, so it would silently swap the columns of
an export with a reordered header. This module supports any number of different headers in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bool_or,
    col,
    count,
    lit,
    min_by,
    size,
    transform,
)

from ordertrail.functions.csv_fields import (
    NULL_TOKENS,
    ends_inside_quotes,
    parse_field,
    parse_header,
    split_fields,
)
from ordertrail.functions.money import parse_amount
from ordertrail.functions.times import ISO_FORMAT, parse_time
from ordertrail.operators.joins import lookup_join
from ordertrail.schemas import (
    MONEY,
    PROVENANCE_TYPES,
    TEXT,
    TIMESTAMP,
    Field,
    require_columns,
)
from ordertrail.workspace import materialize


def file_keys(lines: DataFrame) -> list[str]:
    """Return the key columns that identify a physical file. Each part of an export has its own header."""
    return [name for name in ("file_name", "part_no") if name in lines.columns]


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_text") != "")


def extract_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per non-empty file, with its `header` (an array of column names) and `header_seq`.

    `extra_aggs` are additional per-file aggregations to compute in the same pass.
    """
    header = parse_header(min_by("line_text", "seq")).alias("header")
    lines_by_file = drop_empty_lines(lines).groupBy(*file_keys(lines))
    return materialize(
        lines_by_file.agg(F.min("seq").alias("header_seq"), header, *extra_aggs)
    )


def require_headers(source: str, headers: DataFrame, required: Sequence[str]) -> None:
    """Raise unless each required column appears in at least one header. Files missing a column yield nulls."""
    if not required:
        return
    stats = headers.agg(
        count("*"), *[bool_or(array_contains("header", name)) for name in required]
    ).first()
    if stats[0]:
        require_columns(
            source,
            [name for name, present in zip(required, stats[1:]) if present],
            required,
        )


def split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split the data lines of each file into a `fields` array.

    A record is flagged as `rejected` if it has more fields than its header or an unclosed quote. Any extra
    columns in `headers` are joined onto the file's records.
    """
    widths_df = headers.withColumn("width", size("header")).drop("header")
    split_df = drop_empty_lines(lines).withColumn(
        "fields", split_fields(col("line_text"))
    )
    records_df = lookup_join(split_df, widths_df, file_keys(lines)).filter(
        col("seq") != col("header_seq")
    )
    return records_df.withColumn(
        "rejected",
        (size("fields") > col("width")) | ends_inside_quotes(col("line_text")),
    )


def align_records(
    lines: DataFrame,
    headers: DataFrame,
    fields: Sequence[Field],
    null_tokens: Sequence[str] = NULL_TOKENS,
    time_patterns: Sequence[str] = (ISO_FORMAT,),
) -> DataFrame:
    """Parse lines into one typed column per field, plus `rejected_line` (the raw text if rejected, else null)."""
    expected_headers = lit([field.header for field in fields])
    positions = transform(
        expected_headers, lambda name: array_position("header", name).cast("int") - 1
    )
    field_exprs = [
        f"get(fields, positions[{index}]) AS {field.name}"
        for index, field in enumerate(fields)
    ]
    typed_columns = {
        field.name: _cast_field(
            parse_field(col(field.name), null_tokens), field.type, time_patterns
        )
        for field in fields
    }
    return (
        split_records(lines, headers.withColumn("positions", positions))
        .selectExpr(
            *PROVENANCE_TYPES,
            "if(rejected, line_text, NULL) AS rejected_line",
            *field_exprs,
        )
        .withColumns(typed_columns)
    )


def _cast_field(text: Column, column_type: str, time_patterns: Sequence[str]) -> Column:
    if column_type == MONEY:
        return parse_amount(text)
    if column_type == TIMESTAMP:
        return parse_time(text, *time_patterns)
    return text if column_type == TEXT else text.try_cast(column_type)
