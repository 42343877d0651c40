"""Jobs that build the published tables from the full raw tables in `data_dir` instead of from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.maintenance.intake import require_same_input
from ordertrail.plans import presets
from ordertrail.plans.funnel import build_funnel
from ordertrail.plans.order_detail import get_order_details
from ordertrail.plans.side_tables import build_bill_amounts, build_order_items
from ordertrail.plans.targets import ParquetTarget
from ordertrail.sinks.layouts import DEFAULT_ORDER_BUCKETS
from ordertrail.sources.tables import read_table, read_tables
from ordertrail.storage import join
from ordertrail.workspace import resolve_output_folder


def funnel_by_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard load's funnel table: all events with a valid timestamp, with orders sourced from bills."""
    return build_funnel(
        *read_tables(spark, data_dir, "funnel_events", "shops", "bills"),
        presets.BILL_FUNNEL,
    )


def funnel_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel table with one row per order event and item that its customer has ordered."""
    return build_funnel(
        *read_tables(spark, data_dir, "funnel_events", "shops", "pos_lines"),
        presets.ITEM_FUNNEL,
    )


def funnel_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel table with one row per POS order and corrected store names."""
    *inputs, aliases = read_tables(
        spark, data_dir, "funnel_events", "shops", "pos_lines", "store_aliases"
    )
    return build_funnel(*inputs, presets.ORDER_FUNNEL_BY_ID, aliases)


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of distinct items per app order."""
    return build_order_items(read_table(spark, data_dir, "pos_lines"))


def bill_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the billing table from the first exported bill of each order."""
    return build_bill_amounts(read_table(spark, data_dir, "bills"))


def order_detail_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order_buckets: int = DEFAULT_ORDER_BUCKETS,
) -> DataFrame:
    """Write the funnel, item and billing tables bucketed by order id, and return one joined record per order.

    This is a backfill: tables already backfilled in `output_dir` are kept, and three-table loads append to them.
    A rerun fails if the raw tables have changed.
    """
    if output_dir:
        inputs = read_tables(
            spark,
            data_dir,
            "funnel_events",
            "shops",
            "store_aliases",
            "pos_lines",
            "bills",
        )
        require_same_input(join(output_dir, "progress", "backfill.json"), *inputs)
    target = ParquetTarget(
        spark, resolve_output_folder(spark, output_dir), order_buckets
    )
    builders = {
        presets.FUNNEL: funnel_by_order,
        presets.ORDER_ITEMS: order_items,
        presets.BILL_AMOUNT: bill_amount,
    }
    for table, build in builders.items():
        target.append(
            table, build(spark, data_dir), "backfill", presets.ORDER_KEYS[table]
        )
    return get_order_details(target)
