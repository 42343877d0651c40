"""Data quality jobs over the raw tables in `data_dir`. Jobs that persist tables write them to `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordertrail.operators.columns import union_by_name
from ordertrail.quality import (
    bills,
    events,
    landing,
    ledger,
    loads,
    repairs,
    repeats,
    revenue,
)
from ordertrail.session import session_settings
from ordertrail.sinks.files import publish
from ordertrail.sizing import get_task_size_settings
from ordertrail.sources.tables import read_table, read_tables
from ordertrail.workspace import resolve_output_folder


def events_validate_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every raw event and quarantine the invalid ones for replay."""
    output_dir = resolve_output_folder(spark, output_dir)
    validated = events.validate_events(
        *read_tables(spark, data_dir, "funnel_events", "shops")
    )
    is_valid = col("verdict") == events.OK
    clean = publish(
        validated.filter(is_valid).drop("event_ts", "customer_number"),
        output_dir,
        "clean_events",
    )
    quarantined = publish(validated.filter(~is_valid), output_dir, "quarantined_events")
    return union_by_name([clean, quarantined]).select(
        "seq", "event_time", "customer", "verdict"
    )


def events_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the timestamps and shop IDs of events that the standard load drops, and write them out for replay."""
    repaired = repairs.repair_events(
        *read_tables(spark, data_dir, "funnel_events", "shops", "store_aliases")
    )
    return publish(repaired, output_dir, "repaired_events")


def event_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats found in each event file."""
    return events.count_time_formats_per_file(
        read_table(spark, data_dir, "funnel_events")
    )


def event_time_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form event timestamps and flag those that the standard load would drop."""
    return events.recover_timestamps(read_table(spark, data_dir, "funnel_events"))


def partner_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event timestamps from partner apps, which use no fixed format."""
    return events.recover_timestamps(read_table(spark, data_dir, "partner_events"))


def funnel_bill_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile billed and published revenue for each order, and aggregate the totals by outcome."""
    output_dir = resolve_output_folder(spark, output_dir)
    orders = revenue.reconcile_revenue(
        *read_tables(spark, data_dir, "funnel_events", "shops", "bills")
    )
    orders = publish(orders, output_dir, "published_against_billed")
    publish(revenue.summarise_by_outcome(orders), output_dir, "revenue_per_outcome")
    return orders


def unmapped_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shop IDs and store names missing from the shop list, with the number of events affected."""
    return events.find_unmatched_shop_keys(
        *read_tables(spark, data_dir, "funnel_events", "shops", "store_aliases")
    )


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shop IDs, store names and phone numbers that cause join fan-out in a load."""
    return loads.multiplying_keys(
        *read_tables(spark, data_dir, "funnel_events", "shops", "bills")
    )


def load_row_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each step of the standard load adds or drops, without running the load."""
    return ledger.build_row_count_ledger(
        *read_tables(spark, data_dir, "funnel_events", "shops", "bills")
    )


def export_repeats_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of each export, and report files that overlap or were delivered twice."""
    output_dir = resolve_output_folder(spark, output_dir)
    reports = []
    for source in ("funnel_events", "pos_lines", "bills"):
        df = read_table(spark, data_dir, source)
        files = repeats.list_files(df)
        with session_settings(spark, get_task_size_settings(df)):
            deduplicated = publish(
                repeats.deduplicate_with_copy_counts(df, files),
                output_dir,
                f"{source}_originals",
            )
        reports.append(
            repeats.count_duplicates_per_file(files, deduplicated).select(
                lit(source).alias("source"), "*"
            )
        )
    return union_by_name(reports)


def run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily ingestion metrics: counts of files, rows, invalid timestamps and unmatched shops."""
    metrics = loads.daily_run_metrics(
        *read_tables(spark, data_dir, "funnel_events", "pos_lines", "bills", "shops")
    )
    return publish(metrics, output_dir, "run_metrics")


def incremental_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that a daily load with a strict high-water mark drops, and how many are permanently lost."""
    return loads.losses_to_the_mark(read_table(spark, data_dir, "funnel_events"))


def landing_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays for each export, to help choose the watermark delay for the streaming jobs."""
    return loads.landing_delays(
        *read_tables(spark, data_dir, "funnel_events", "pos_lines", "bills")
    )


def bill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bills with inconsistent amounts."""
    return bills.find_bill_rule_violations(read_table(spark, data_dir, "bills"))


def pos_bill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile POS orders with bills, flagging orders missing from either side and mismatched totals."""
    return bills.reconcile_pos_with_bills(
        *read_tables(spark, data_dir, "pos_lines", "bills")
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landing files for unknown names, missing columns, rejected records and duplicate deliveries."""
    return landing.audit_files(read_table(spark, data_dir, "landing_lines"))


def landing_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landing CSV file to detect schema drift."""
    return landing.infer_column_types(read_table(spark, data_dir, "landing_lines"))
