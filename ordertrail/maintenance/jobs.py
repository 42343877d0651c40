"""Maintenance jobs that read raw tables from `data_dir` and write the maintained tables to `output_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertrail.maintenance import history, new_shops, shop_names
from ordertrail.maintenance.bills import CurrentOrders
from ordertrail.maintenance.events import EventStore
from ordertrail.maintenance.intake import require_same_input, take_in_new_rows
from ordertrail.plans.funnel import build_funnel
from ordertrail.plans.presets import BILL_FUNNEL
from ordertrail.session import session_settings
from ordertrail.sinks.files import publish
from ordertrail.sinks.restated import RestatedTable
from ordertrail.sizing import get_task_size_settings
from ordertrail.sources.tables import DEFAULT_CUTOFF, read_table, read_tables
from ordertrail.storage import join
from ordertrail.workspace import resolve_output_folder


def events_merge_late(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge newly landed events into a stored table by natural key, loading late events and skipping replays.

    On the initial load, events that landed before `cutoff` form run 1 and the rest form run 2.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    store = EventStore(spark, join(output_dir, "events"))
    events = read_table(spark, data_dir, "funnel_events")
    take_in_new_rows(
        events, join(output_dir, "progress", "events"), cutoff, store.merge
    )
    return store.read().drop("date")


def bills_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert newly landed bills, so that later cancellations and corrections replace the stored records.

    On the initial load, bills that landed before `cutoff` are written first and the rest are upserted on top.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    orders = CurrentOrders(spark, join(output_dir, "current_orders"))
    take_in_new_rows(
        read_table(spark, data_dir, "bills"),
        join(output_dir, "progress", "current_orders"),
        cutoff,
        lambda bills, run_no: orders.upsert(bills, f"run-{run_no}"),
    )
    return orders.table.read()


def history_to_order_grain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy item-level funnel table to a new table with one row per order."""
    return publish(
        history.to_order_grain(read_table(spark, data_dir, "funnel_history")),
        output_dir,
        "funnel_by_order",
    )


def history_restate_aliases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the store-name corrections to the stored funnel table, which starts as a copy of the history.

    The alias list may change between runs. The job fails if the source history has changed since it was copied.
    """
    source = read_table(spark, data_dir, "funnel_history")
    if output_dir:
        require_same_input(join(output_dir, "progress", "funnel_history.json"), source)
    table = RestatedTable(
        spark,
        join(resolve_output_folder(spark, output_dir), "funnel_history"),
        col("date"),
    )
    table.replace(source.withColumn("name_as_loaded", col("store_name")), (), "copy")
    history.restate_store_names(table, read_table(spark, data_dir, "store_aliases"))
    return table.read().drop("name_as_loaded")


def funnel_restate_new_shops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add missing shops from the bills to the shop list, and backfill their events into the stored funnel table.

    The table starts as the standard load of all raw tables. A rerun is a no-op, or fails if the inputs have changed.
    """
    events, shops, bills, aliases = read_tables(
        spark, data_dir, "funnel_events", "shops", "bills", "store_aliases"
    )
    if output_dir:
        require_same_input(
            join(output_dir, "progress", "restated_funnel.json"),
            events,
            shops,
            bills,
            aliases,
        )
    output_dir = resolve_output_folder(spark, output_dir)
    table = RestatedTable(
        spark, join(output_dir, "restated_funnel"), new_shops.funnel_partition()
    )
    if not table.exists():
        funnel = build_funnel(events, shops, bills, BILL_FUNNEL, counted=True)
        with session_settings(spark, get_task_size_settings(funnel)):
            table.replace(funnel, (), "load", counted=True)
    all_shops = publish(
        new_shops.add_missing_shops(shops, bills, aliases),
        output_dir,
        "completed_shops",
    )
    publish(
        new_shops.restate_funnel(table, events, all_shops, bills),
        output_dir,
        "new_shops_report",
    )
    return table.read()


def shop_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 dimension table of each shop's names and their validity periods."""
    return publish(
        shop_names.build_name_history(read_table(spark, data_dir, "bills")),
        output_dir,
        "shop_name_history",
    )
