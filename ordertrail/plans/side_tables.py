"""Build the tables published alongside the funnel: order items and bill amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordertrail.functions.times import ISO_FORMAT, date_and_time, parse_time
from ordertrail.operators.cleaning import APP_ORDER_PREFIX, filter_app_orders
from ordertrail.operators.dedup import keep_first
from ordertrail.plans.presets import BILLING_COLUMNS, ORDER_ITEM_COLUMNS


def build_order_items(
    pos_lines: DataFrame,
    order_prefix: str = APP_ORDER_PREFIX,
    created_patterns: Sequence[str] = (ISO_FORMAT,),
) -> DataFrame:
    """Return the distinct items of each app order, with the order's date, time and postal code."""
    parsed = filter_app_orders(pos_lines, prefix=order_prefix).withColumn(
        "created", parse_time("created", *created_patterns)
    )
    return (
        parsed.withColumns(
            {**date_and_time("created"), "delivery_address": col("delivery_pincode")}
        )
        .select(*ORDER_ITEM_COLUMNS)
        .distinct()
    )


def build_bill_amounts(bills: DataFrame) -> DataFrame:
    """Return the amounts from each order's first exported bill. Bills with a null order id are treated as one order."""
    return keep_first(bills.select("seq", *BILLING_COLUMNS), ["order_id"]).drop("seq")
