"""Cleaned views of the raw exports, shared by all reports to keep their counts consistent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordertrail.functions.text import clean_phone
from ordertrail.functions.times import event_time, to_epoch_seconds
from ordertrail.operators.columns import with_computed_once
from ordertrail.operators.dedup import keep_first

# Id prefix of orders placed through the app; the POS also records other channels.
APP_ORDER_PREFIX = "SWYO"
CANCELLED = "Cancelled"

EVENT_DEDUP_KEYS = ("customer", "second", "shop_id", "action")


def timed_events(events: DataFrame) -> DataFrame:
    """Return events with a parseable timestamp, adding `event_time`, its epoch `second` and a cleaned `customer`."""
    parsed_df = with_computed_once(events, "event_time", event_time())
    return parsed_df.filter(col("event_time").isNotNull()).withColumns(
        {
            "second": to_epoch_seconds("event_time"),
            "customer": clean_phone("customer_number"),
        }
    )


def customer_events(events: DataFrame) -> DataFrame:
    """Return timestamped events that have a customer."""
    return timed_events(events.filter(col("customer_number").isNotNull()))


def get_customer_shop_events(events: DataFrame) -> DataFrame:
    """Return timestamped events that have both a customer and a shop id."""
    return customer_events(events.filter(col("shop_id").isNotNull()))


def deduplicate_events(
    events: DataFrame, dedup_keys: Sequence[str] = EVENT_DEDUP_KEYS
) -> DataFrame:
    """Deduplicate timestamped events on `dedup_keys`, returning the keys and their lowest `seq`."""
    return keep_first(events.select(*dedup_keys, "seq"), dedup_keys)


def first_bills(bills: DataFrame, *columns: str) -> DataFrame:
    """Return `order_id`, `seq` and the requested columns from the first exported bill of each order.

    Besides the bill's own columns, `columns` may include `customer`, the cleaned phone number.
    """
    valid_bills = bills.filter(col("order_id").isNotNull()).withColumn(
        "customer", clean_phone("customer_contact")
    )
    return keep_first(valid_bills.select("order_id", "seq", *columns), ["order_id"])


def get_customer_orders(bills: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated bills that have a `customer` and a `created` timestamp."""
    return first_bills(bills, "customer", "created", *columns).dropna(
        subset=["customer", "created"]
    )


def filter_app_orders(
    df: DataFrame, order_id_column: str = "pos_order_id", prefix: str = APP_ORDER_PREFIX
) -> DataFrame:
    """Keep only rows for orders placed through the app."""
    return df.filter(col(order_id_column).startswith(prefix))
