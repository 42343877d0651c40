"""Read the exports in a landing folder as DataFrames, without ingesting or archiving them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertrail.operators.sequences import with_row_numbers
from ordertrail.schemas import BILLS, EVENTS, MONEY, POS, TIMESTAMP, ExportKind, Field
from ordertrail.sinks.files import quarantine
from ordertrail.sources.formats import CsvFormat, FileFormat
from ordertrail.sources.landing import list_exports, filter_exports_by_pattern
from ordertrail.storage import join

# Combined schema for bills and POS lines. `Created` is the only header they share.
ORDER_FIELDS = (
    Field("created", "Created", TIMESTAMP),
    Field("order_id", "Order ID"),
    Field("bill_contact", "Customer Contact"),
    Field("amount_paid", "Amount Paid by Customer", MONEY),
    Field("item_names", "Item Names"),
    Field("pos_order_id", "Pos_Order_ID"),
    Field("pos_contact", "customer_contact"),
    Field("total_order_value", "Total_Order_Value", MONEY),
    Field("item_name", "Item_Name"),
)


def is_file_of(kind: ExportKind, extension: str = "csv") -> Column:
    """Return whether the `file_name` column matches the export kind's file name pattern."""
    return col("file_name").like(
        kind.pattern(extension).replace("_", r"\_").replace("*", "%")
    )


def scan_folder(
    spark: SparkSession,
    folder: str,
    kinds: Sequence[ExportKind],
    fields: Sequence[Field],
    quarantine_dir: str,
    file_format: FileFormat = CsvFormat(),
    newest_only: bool = False,
) -> DataFrame:
    """Read the valid records from all exports of `kinds`, or from the latest one if `newest_only` is set.

    The result is empty if no export matches. Rejected lines are written under `quarantine_dir` with their file name.
    """
    exports = filter_exports_by_pattern(
        list_exports(spark, folder),
        *[kind.pattern(file_format.extension) for kind in kinds],
    )
    scan = file_format.read(
        spark, sorted(exports)[-1:] if newest_only else exports, fields
    )
    quarantine(
        scan.rejected,
        join(quarantine_dir, "_".join(["rejected", *(kind.name for kind in kinds)])),
    )
    return scan.records


def scan_events(
    spark: SparkSession,
    folder: str,
    quarantine_dir: str,
    file_format: FileFormat = CsvFormat(),
) -> DataFrame:
    """Read all event exports into one DataFrame with string fields. Columns missing from a file are null."""
    fields = [replace(field, required=False) for field in EVENTS.fields]
    return scan_folder(
        spark, folder, [EVENTS], fields, quarantine_dir, file_format
    ).drop("landed_at")


def scan_orders(
    spark: SparkSession,
    folder: str,
    quarantine_dir: str,
    file_format: FileFormat = CsvFormat(),
) -> DataFrame:
    """Read all bill and POS exports into one typed DataFrame, numbered by source (bills first), file name and line."""
    records_df = scan_folder(
        spark, folder, [BILLS, POS], ORDER_FIELDS, quarantine_dir, file_format
    )
    flagged_df = records_df.withColumn(
        "from_till", is_file_of(POS, file_format.extension)
    )
    numbered_df = with_row_numbers(
        flagged_df, ["from_till", "file_name", "seq"], "row_no"
    )
    return numbered_df.select(
        "seq", "row_no", "file_name", *[field.name for field in ORDER_FIELDS]
    )
