"""Supported file formats for landed exports. Each reads a list of exports with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    lit,
    min_by,
    regexp_replace,
    when,
)

from ordertrail.functions.csv_fields import NULL_TOKENS
from ordertrail.functions.times import ISO_FORMAT
from ordertrail.operators.columns import (
    conform_to_schema,
    create_empty_dataframe,
    trim_headers,
)
from ordertrail.operators.joins import lookup_join
from ordertrail.schemas import (
    PROVENANCE_TYPES,
    STORE_ALIASES,
    TEXT,
    ExportKind,
    Field,
    require_columns,
)
from ordertrail.session import CODEGEN_SETTINGS, session_settings
from ordertrail.sources.landing import Export, list_exports
from ordertrail.sources.lines import (
    build_file_listing,
    merge_multiline_records,
    list_physical_files,
    read_lines,
)
from ordertrail.sources.records import align_records, extract_headers, require_headers
from ordertrail.storage import join, literal_path
from ordertrail.workspace import materialize


@dataclass(frozen=True)
class ScanResult:
    """The valid `records` read from exports, plus the `rejected` lines for formats that can reject input."""

    records: DataFrame
    rejected: DataFrame | None = None


@dataclass(frozen=True)
class CsvFormat:
    """Reader for CSV files with the platform's headers, regardless of column order or header padding.

    Records are ordered by file and line, unless `order_header` names a sequence number column.
    Timestamp columns, such as a bill's `Created`, are parsed using `time_patterns`.
    """

    null_tokens: tuple[str, ...] = NULL_TOKENS
    time_patterns: tuple[str, ...] = (ISO_FORMAT,)
    order_header: str | None = None
    extension: ClassVar[str] = "csv"

    def read(
        self, spark: SparkSession, exports: Sequence[Export], fields: Sequence[Field]
    ) -> ScanResult:
        if not exports:
            return ScanResult(create_empty_dataframe(spark, _record_types(fields)))
        seq_fields = (
            [Field("_number", self.order_header, "bigint", required=True)]
            if self.order_header
            else []
        )
        all_fields = [*fields, *seq_fields]
        with session_settings(spark, CODEGEN_SETTINGS):
            lines, headers_df = self._lines_and_headers(spark, exports)
            require_headers(
                _describe_exports(exports),
                headers_df,
                [field.header for field in all_fields if field.required],
            )
            aligned_df = align_records(
                lines, headers_df, all_fields, self.null_tokens, self.time_patterns
            )
            if seq_fields:
                aligned_df = aligned_df.drop("seq").withColumnRenamed("_number", "seq")
            # Materialize so the text is parsed only once, however many times a load scans the records.
            parsed_df = materialize(aligned_df)
        rejected_line = col("rejected_line")
        return ScanResult(
            parsed_df.filter(rejected_line.isNull()).select(*_record_types(fields)),
            parsed_df.filter(rejected_line.isNotNull()).select(
                *PROVENANCE_TYPES, rejected_line.alias("line_text")
            ),
        )

    def read_unparsed(
        self, spark: SparkSession, exports: Sequence[Export]
    ) -> DataFrame:
        """Return the raw text of every header and record, for validating files with an unknown schema."""
        return self._lines_and_headers(spark, exports)[0].select(
            *PROVENANCE_TYPES, "line_text", "part_no"
        )

    def _lines_and_headers(
        self, spark: SparkSession, exports: Sequence[Export]
    ) -> tuple[DataFrame, DataFrame]:
        """Read lines and headers. The header scan also detects multiline records and files with CR line endings."""
        lines = read_lines(spark, exports)
        headers_df, has_open_quotes, cr_terminated_parts = _inspect_csv_lines(lines)
        if cr_terminated_parts:
            lines = read_lines(spark, exports, set(cr_terminated_parts))
            headers_df, has_open_quotes, _ = _inspect_csv_lines(lines)
        if has_open_quotes:
            lines = materialize(merge_multiline_records(lines))
            headers_df = extract_headers(lines.filter("in_first_split"))
        return lines, headers_df


def _inspect_csv_lines(lines: DataFrame) -> tuple[DataFrame, bool | None, list[int]]:
    unquoted_header = regexp_replace(min_by("line_text", "seq"), '"[^"]*+"?', "")
    headers_df = extract_headers(
        lines.filter("in_first_split OR opens_quote"),
        bool_or("opens_quote").alias("has_open_quotes"),
        when(unquoted_header.contains("\r"), col("part_no")).alias("ended_by_returns"),
    )
    return (
        headers_df,
        *headers_df.agg(
            bool_or("has_open_quotes"), collect_list("ended_by_returns")
        ).first(),
    )


@dataclass(frozen=True)
class ParquetFormat:
    """Reader for Parquet files with the raw table schemas. Records are ordered by `seq`, except in the alias list.

    If exports contain duplicate `seq` values, they are treated as independently numbered and ordered by file first.
    """

    extension: ClassVar[str] = "parquet"

    def read(
        self, spark: SparkSession, exports: Sequence[Export], fields: Sequence[Field]
    ) -> ScanResult:
        if not exports:
            return ScanResult(create_empty_dataframe(spark, _record_types(fields)))
        raw_df = spark.read.parquet(
            *[literal_path(e.path) for e in exports], mergeSchema=True
        )
        df = trim_headers(raw_df.withColumn("uri", col("_metadata.file_path")))
        seq_columns = [] if fields == STORE_ALIASES.fields else ["seq"]
        require_columns(
            _describe_exports(exports),
            df.columns,
            [*seq_columns, *(field.name for field in fields if field.required)],
        )
        df = conform_to_schema(df, {**_record_types(fields), "uri": TEXT})
        if (
            seq_columns
            and exports[1:]
            and not df.groupBy("seq").count().filter(col("count") > 1).isEmpty()
        ):
            min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
            files_df = build_file_listing(
                spark, list_physical_files(spark, exports)
            ).select("uri", "part_no")
            df = lookup_join(df, files_df, ["uri"])
            df = df.withColumn(
                "seq", col("part_no") * (lit(max_seq) - min_seq + 1) + col("seq")
            )
        return ScanResult(df.select(*_record_types(fields)))


FileFormat = CsvFormat | ParquetFormat
FORMATS: dict[str, FileFormat] = {"csv": CsvFormat(), "parquet": ParquetFormat()}


def read_reference_table(
    spark: SparkSession, landing: str, kind: ExportKind, optional: bool = False
) -> ScanResult:
    """Read the store or alias reference table kept in the landing folder, in any supported format."""
    for extension, file_format in FORMATS.items():
        if files := list_exports(spark, join(landing, kind.pattern(extension))):
            return file_format.read(
                spark, sorted(files, key=lambda file: file.name), kind.fields
            )
    if not optional:
        raise FileNotFoundError(f"no {kind.pattern()} in {landing}")
    return ScanResult(create_empty_dataframe(spark, _record_types(kind.fields)))


def _record_types(fields: Sequence[Field]) -> dict[str, str]:
    return {**PROVENANCE_TYPES, **{field.name: field.type for field in fields}}


def _describe_exports(exports: Sequence[Export]) -> str:
    return exports[0].name + (
        f" and the {len(exports) - 1} other exports read with it" if exports[1:] else ""
    )
