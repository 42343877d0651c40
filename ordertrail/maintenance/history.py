"""Repair historical data in the funnel table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from ordertrail.functions.text import drop_float_suffix
from ordertrail.operators.columns import split_by_null
from ordertrail.operators.dedup import keep_first
from ordertrail.operators.shops import correct_store_names
from ordertrail.sinks.restated import RestatedTable


def to_order_grain(history: DataFrame) -> DataFrame:
    """Convert an item-level funnel table to one row per order, removing duplicate loads and float artefacts."""
    cleaned = history.drop("item_name").withColumns(
        {
            "customer_number": nullif("customer_number", lit("nan")),
            "delivery_address": drop_float_suffix("delivery_address"),
        }
    )
    orders, non_orders = split_by_null(cleaned, "pos_order_id")
    dedup_columns = [name for name in cleaned.columns if name != "id"]
    return keep_first(orders, ["pos_order_id"], ["id"]).unionByName(
        keep_first(non_orders, dedup_columns, ["id"])
    )


def restate_store_names(table: RestatedTable, aliases: DataFrame) -> set[str]:
    """Correct store names in a stored funnel table, rewriting only the partitions where a name changes.

    A corrected name can itself be an alias, so corrections always start from the table's `name_as_loaded` column.
    This lets the alias list be reapplied or edited without any name being replaced twice.
    """

    def apply_aliases(df: DataFrame) -> DataFrame:
        as_loaded = df.withColumns(
            {"stored_name": col("store_name"), "store_name": col("name_as_loaded")}
        )
        return correct_store_names(as_loaded, aliases, spread_by=["id"])

    partitions = table.partitions_of(
        apply_aliases(table.read()).filter("store_name IS DISTINCT FROM stored_name")
    )
    if partitions:
        table.replace(
            apply_aliases(table.read(partitions)).drop("stored_name"),
            partitions,
            f"aliases-{uuid.uuid4().hex}",
        )
    return partitions
