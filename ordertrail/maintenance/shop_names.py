"""Derive an SCD Type 2 history of shop names from the bills, since the shop list does not track name changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ordertrail.operators.cleaning import first_bills
from ordertrail.operators.sequences import (
    assign_balanced_blocks,
    with_lag_lead,
    with_running_total,
)


def build_name_history(bills: DataFrame) -> DataFrame:
    """Return one row per run of a shop's consecutive orders with the same name, valid until the next run starts."""
    orders = (
        first_bills(bills, "shop_id", "restaurant_name", "created")
        .drop("order_id")
        .dropna()
    )
    orders = assign_balanced_blocks(orders, ["shop_id", "created", "seq"])
    window_args = {
        "keys": ["shop_id"],
        "order_by": ["created", "seq"],
        "block": col("block"),
    }
    neighbours = {
        "name_before": ("restaurant_name", -1),
        "name_after": ("restaurant_name", 1),
        "next": ("created", 1),
    }
    name = col("restaurant_name")
    flagged = with_lag_lead(orders, **window_args, neighbours=neighbours).select(
        *orders.columns,
        (~name.eqNullSafe(col("name_before"))).cast("int").alias("starts_version"),
        when(name != col("name_after"), col("next")).alias("renamed_at"),
    )
    versioned = with_running_total(
        flagged, **window_args, value="starts_version", name="version_no"
    )
    return versioned.groupBy("shop_id", "version_no", "restaurant_name").agg(
        F.min("created").alias("valid_from"),
        F.max("renamed_at").alias("valid_to"),
        count("*").alias("order_count"),
    )
