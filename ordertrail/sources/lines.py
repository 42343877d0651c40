"""Read text exports into a single DataFrame of lines, tracking source file and read order."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
)

from ordertrail.functions.csv_fields import (
    closes_quoted_field,
    ends_inside_quotes,
    has_unescaped_quote,
)
from ordertrail.operators.columns import create_empty_dataframe, union_by_name
from ordertrail.operators.joins import lookup_join, get_rows_per_salt
from ordertrail.operators.sequences import (
    ROW_BITS,
    row_in_partition,
    with_lag_lead,
    with_running_total,
)
from ordertrail.schemas import RAW_TABLES, TEXT, TIMESTAMP
from ordertrail.sources.landing import Export
from ordertrail.storage import FileEntry, Storage, literal_path
from ordertrail.workspace import materialize

LINE_TYPES = {
    **RAW_TABLES["landing_lines"],
    "part_no": "bigint",
    "line_end": TEXT,
    "in_first_split": "boolean",
    "opens_quote": "boolean",
}

_SPLIT_BITS = 29


def read_lines(
    spark: SparkSession,
    exports: Sequence[Export],
    cr_terminated_parts: Collection[int] = (),
) -> DataFrame:
    """Return a materialized DataFrame with one row per line of the exports.

    `seq` increases in input order and `part_no` identifies the physical file. The text is read once, and large files
    are split across tasks. Lines end in LF or CRLF, except in files listed in `cr_terminated_parts`, which use CR.
    """
    parts = list_physical_files(spark, exports)
    if not parts:
        return create_empty_dataframe(spark, LINE_TYPES)
    paths_by_sep: dict[str, list[str]] = {}
    for part_no, (_, entry) in enumerate(parts):
        paths_by_sep.setdefault(
            "\r" if part_no in cr_terminated_parts else "\n", []
        ).append(literal_path(entry.path))
    scans = [
        _scan_lines(spark, paths, separator)
        for separator, paths in paths_by_sep.items()
    ]
    lines = lookup_join(
        union_by_name(scans),
        build_file_listing(spark, parts),
        ["uri"],
        spread_by=["split_start"],
    )

    # Identify each split by its byte offset, scaled down to fit in the bits above the row number.
    offset_scale = (sum(entry.size for _, entry in parts) >> _SPLIT_BITS) + 1
    split_no = floor((col("start") + col("split_start")) / offset_scale) + col(
        "part_no"
    )
    derived_columns = {
        "seq": shiftleft(split_no, ROW_BITS) + row_in_partition(col("row_id")),
        "in_first_split": col("split_start") == 0,
        "opens_quote": ends_inside_quotes(col("line_text")),
    }
    return materialize(lines.withColumns(derived_columns).select(*LINE_TYPES))


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record that has line breaks inside quoted fields into a single row.

    A quoted field extends to the next unescaped quote, provided that quote validly closes it. Otherwise the opening
    quote is unmatched: its line is left unterminated and rejected later, and the following lines stay separate records.
    """
    lines = renumber_after(lines, 0)[0]
    # Line number minus the running total of embedded line breaks gives an ID shared by all fields of a record.
    spans_df = _find_multiline_fields(lines).withColumn(
        "breaks", col("seq") - col("opened_at")
    )
    spans_df = with_running_total(
        spans_df, ["part_no"], ["seq"], col("block"), "breaks", "all_breaks"
    )
    record_ids_df = spans_df.select(
        explode(sequence("opened_at", "seq")).alias("line"),
        (col("seq") - col("all_breaks")).alias("record"),
    )
    tagged_df = lookup_join(
        lines,
        materialize(record_ids_df.toDF("seq", "record").distinct()),
        ["seq"],
        "left",
    )
    sorted_lines = sort_array(
        collect_list(struct("seq", concat("line_text", "line_end").alias("piece")))
    )["piece"]
    merged_df = (
        tagged_df.filter(col("record").isNotNull())
        .groupBy("part_no", "file_name", "landed_at", "record")
        .agg(
            F.min("seq").alias("seq"),
            regexp_replace(array_join(sorted_lines, ""), r"(\r\n|\r|\n)\z", "").alias(
                "line_text"
            ),
            bool_or("in_first_split").alias("in_first_split"),
        )
    )
    return merged_df.unionByName(
        tagged_df.filter(col("record").isNull()).select(*merged_df.columns)
    ).drop("record")


def _find_multiline_fields(lines: DataFrame) -> DataFrame:
    """Return each line that closes a multiline quoted field, with the opening line's `seq` as `opened_at`.

    For most lines, the quote state at the end does not depend on the state at the start. These lines reset the state,
    so it only has to be propagated through the few remaining lines and no task has to scan a whole file.
    """
    text = col("line_text")
    opens_quote = col("opens_quote")
    resets_state = ~closes_quoted_field(text) | (
        opens_quote == ends_inside_quotes(concat(lit('"'), text))
    )
    quoted_df = lines.filter(has_unescaped_quote(text)).select(
        "part_no",
        "seq",
        "opens_quote",
        floor(col("seq") / get_rows_per_salt(lines.sparkSession)).alias("block"),
        closes_quoted_field(text).alias("closes"),
        resets_state.cast("int").alias("settles"),
    )
    runs_df = with_running_total(
        quoted_df, ["part_no"], ["seq"], col("block"), "settles", "run"
    )
    is_quote_open = (
        count_if(opens_quote).over(Window.partitionBy("part_no", "run").orderBy("seq"))
        % 2
        == 1
    )
    states_df = runs_df.withColumn("open", when(is_quote_open, col("seq")))
    lagged_df = with_lag_lead(
        states_df, ["part_no"], ["seq"], col("block"), {"opened_at": ("open", -1)}
    )
    return materialize(
        lagged_df.filter("closes")
        .select("part_no", "block", "opened_at", "seq")
        .dropna()
    )


def renumber_after(df: DataFrame, last_seq: int) -> tuple[DataFrame, int]:
    """Renumber `seq` to continue from `last_seq`, preserving order. Return the rows and the new last `seq`.

    The reader leaves large gaps between file splits. Removing them shifts each split by a constant offset, so the
    rows need no sorting and the window processes only one row per split.
    """
    split = shiftright("seq", ROW_BITS).alias("split")
    spans_df = df.groupBy(split).agg(
        F.min("seq").alias("first"), F.max("seq").alias("last")
    )
    new_last_seq = (
        F.sum(col("last") - col("first") + 1).over(Window.orderBy("split")) + last_seq
    )
    spans_df = materialize(spans_df.withColumn("new_last", new_last_seq))
    shifted_df = lookup_join(df.select("*", split), spans_df, ["split"])
    shifted_df = shifted_df.withColumn(
        "seq", col("seq") - col("last") + col("new_last")
    )
    return (
        shifted_df.select(*df.columns),
        spans_df.agg(coalesce(F.max("new_last"), lit(last_seq))).first()[0],
    )


def list_physical_files(
    spark: SparkSession, exports: Sequence[Export]
) -> list[tuple[Export, FileEntry]]:
    """List the non-empty files of the exports, in read order."""
    storage = Storage(spark)
    return [
        (export, entry)
        for export in exports
        for entry in storage.entries(export.path)
        if entry.size
    ]


def build_file_listing(
    spark: SparkSession, parts: Sequence[tuple[Export, FileEntry]]
) -> DataFrame:
    """Return one row per physical file, where `start` is its byte offset if all files were concatenated."""
    storage = Storage(spark)
    listing = pa.table(
        {
            "uri": [storage.uri(entry.path) for _, entry in parts],
            "part_no": range(len(parts)),
            "start": list(
                accumulate((entry.size for _, entry in parts[:-1]), initial=0)
            ),
            "file_name": [export.name for export, _ in parts],
            "landed_at": pa.array(
                [export.landed_ms for export, _ in parts], pa.timestamp("ms")
            ).cast(pa.string()),
        }
    )
    return spark.createDataFrame(listing).withColumn(
        "landed_at", col("landed_at").cast(TIMESTAMP)
    )


def _scan_lines(spark: SparkSession, paths: list[str], separator: str) -> DataFrame:
    value = col("value")
    ends_with_cr = value.endswith("\r")
    return spark.read.text(paths, lineSep=separator).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        when(ends_with_cr, left(value, length(value) - 1))
        .otherwise(value)
        .alias("line_text"),
        when(ends_with_cr, "\r" + separator).otherwise(separator).alias("line_end"),
    )
