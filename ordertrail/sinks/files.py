"""File outputs that are overwritten on each run: CSV exports, report tables and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertrail.storage import Storage, join, literal_path
from ordertrail.workspace import resolve_output_folder

# RFC 4180 quoting. By default, Spark escapes with a backslash and trims values on write.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so read parallelism is limited by the number of files.
_ROWS_PER_CSV_FILE = 1_000_000

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def export_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a folder of UTF-8 CSV files with headers, optionally gzipped, overwriting any previous export."""
    _require_replaceable(df.sparkSession, path)
    writer = df.write.options(
        **CSV_DIALECT, emptyValue="", maxRecordsPerFile=_ROWS_PER_CSV_FILE
    )
    if gzip:
        writer.options(**_FAST_GZIP_OPTIONS)
    writer.mode("overwrite").csv(path)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files that have the same header, inferring the schema if none is given."""
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(literal_path(path), schema=schema, inferSchema=schema is None)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    _require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def publish(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a table under `output_dir` with `write_table`, using a new folder if none is given."""
    return write_table(
        df, join(resolve_output_folder(df.sparkSession, output_dir), name)
    )


def quarantine(rejected_df: DataFrame | None, path: str) -> int:
    """Write any rejected rows to `path` for inspection and return their count."""
    count = 0 if rejected_df is None else rejected_df.count()
    if count:
        write_table(rejected_df, path)
    return count


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything other than part files, to avoid overwriting the wrong folder."""
    unexpected_names = [
        name for name in Storage(spark).names(path) if not name.startswith("part-")
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which no earlier run wrote; choose another folder"
        )
