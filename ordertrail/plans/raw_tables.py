"""Ingest landed exports into the raw tables that all reports read."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ordertrail.schemas import (
    DELIVERED_KINDS,
    RAW_TABLES,
    SHOPS,
    STORE_ALIASES,
    ExportKind,
)
from ordertrail.sinks.appended import AppendOnlyTable
from ordertrail.sinks.files import quarantine, write_table
from ordertrail.sinks.layouts import DatePartitionLayout
from ordertrail.sources.formats import CsvFormat, read_reference_table
from ordertrail.sources.landing import (
    Export,
    archive_exports,
    list_exports,
    filter_exports_by_pattern,
)
from ordertrail.sources.lines import renumber_after
from ordertrail.storage import Storage, join
from ordertrail.workspace import scratch_scope


def import_exports(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    csv_format: CsvFormat = CsvFormat(),
    archive: str | None = None,
) -> dict[str, int]:
    """Ingest new CSV exports, refresh the shop and alias reference tables, and return the new row count per table.

    Without `archive` the exports are left in place, so this can run before the load that archives them.
    """
    with scratch_scope():
        for kind in (SHOPS, STORE_ALIASES):
            records = read_reference_table(
                spark, landing_dir, kind, optional=kind is STORE_ALIASES
            ).records
            write_table(
                records.select(*RAW_TABLES[kind.table]),
                join(data_dir, f"{kind.table}.parquet"),
            )
    return {
        kind.table: import_export_kind(
            spark, landing_dir, data_dir, kind, csv_format, archive
        )
        for kind in DELIVERED_KINDS
    }


def get_raw_table(
    spark: SparkSession, data_dir: str, kind: ExportKind
) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark,
        join(data_dir, f"{kind.table}.parquet"),
        DatePartitionLayout("landed_date"),
    )


def import_export_kind(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    kind: ExportKind,
    csv_format: CsvFormat = CsvFormat(),
    archive: str | None = None,
) -> int:
    """Append each pending export of one kind to its raw table exactly once, even if it reuses an earlier file name.

    Each import writes a manifest of its exports and their record counts, so the table itself is never scanned.
    The manifest is written first and takes effect only once the import's rows are committed. Imported exports are
    moved to one folder per import in `archive`, including any left behind by an interrupted run.
    """
    storage = Storage(spark)
    manifest_dir = join(data_dir, "imports", kind.table)
    table = get_raw_table(spark, data_dir, kind)
    manifests = [
        storage.read_json(join(manifest_dir, name))
        for name in storage.names(manifest_dir)
    ]
    landed_exports = set(
        filter_exports_by_pattern(list_exports(spark, landing_dir), kind.pattern())
    )
    imported_by_load = {}
    for manifest in manifests:
        unarchived = landed_exports.intersection(
            Export(**export) for export in manifest["exports"]
        )
        if unarchived and (
            not any(manifest["records"].values()) or table.has_load(manifest["load_id"])
        ):
            imported_by_load[manifest["load_id"]] = unarchived

    counts = {}
    if new_exports := sorted(landed_exports.difference(*imported_by_load.values())):
        load_id = f"import-{len(manifests) + 1:08d}"
        last_seq = manifests[-1]["last_seq"] if manifests else 0
        with scratch_scope():
            scan = csv_format.read(spark, new_exports, kind.fields)
            counts = {export.name: 0 for export in new_exports} | dict(
                scan.records.groupBy("file_name").count().collect()
            )
            rejected_count = quarantine(
                scan.rejected, join(data_dir, "quarantine", kind.table, load_id)
            )
            records = scan.records
            if not csv_format.order_header:
                records, last_seq = renumber_after(records, last_seq)
            manifest = {
                "exports": list(map(asdict, new_exports)),
                "records": counts,
                "rejected": rejected_count,
                "last_seq": last_seq,
            }
            storage.write_json(
                join(manifest_dir, f"{load_id}.json"), {"load_id": load_id, **manifest}
            )
            table.store(
                records.withColumn("landed_date", col("landed_at").cast("date")),
                load_id,
            )
        imported_by_load[load_id] = new_exports
    if archive:
        for load_id, exports in imported_by_load.items():
            archive_exports(spark, exports, join(archive, kind.table, load_id))
    return sum(counts.values())
