"""Item analytics: bill line items, top items and frequent itemsets."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    count,
    count_distinct,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    split,
    transform,
    trim,
)

from ordertrail.operators.cleaning import filter_app_orders, first_bills
from ordertrail.operators.itemsets import frequent_sets
from ordertrail.workspace import materialize

ITEM_SEPARATOR = ", "


def explode_bill_items(bills: DataFrame) -> DataFrame:
    """Explode each bill's item list into one row per order and item, with its quantity and first position (1-based)."""
    item_names = transform(split("item_names", ITEM_SEPARATOR), lambda name: trim(name))
    return (
        first_bills(bills, "item_names")
        .select(
            "order_id",
            posexplode(array_remove(item_names, "")).alias("position", "item_name"),
        )
        .groupBy("order_id", "item_name")
        .agg(
            count("*").alias("quantity"),
            (F.min("position") + 1).alias("first_position"),
        )
    )


def top_items_per_area(pos_lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` items per postal code by app order count. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy("delivery_pincode").orderBy(
        desc("order_count"), "item_name"
    )
    return (
        filter_app_orders(pos_lines)
        .filter(col("item_name").isNotNull())
        .groupBy("delivery_pincode", "item_name")
        .agg(count_distinct("pos_order_id").alias("order_count"))
        .select(
            "delivery_pincode",
            row_number().over(rank_window).alias("item_rank"),
            "item_name",
            "order_count",
        )
        .filter(col("item_rank") <= top_n)
    )


def find_frequent_itemsets(
    pos_lines: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Find frequent itemsets in app orders, with their lift (observed count over the count expected if independent)."""
    basket_items = filter_app_orders(pos_lines).select(
        col("pos_order_id").alias("basket"), col("item_name").alias("item")
    )
    basket_items = materialize(basket_items.dropna().distinct())
    basket_count = basket_items.select("basket").distinct().count()
    itemsets = frequent_sets(
        basket_items, max(min_baskets, ceil(min_support * basket_count)), max_size
    )
    expected_count = aggregate(
        "item_baskets", lit(float(basket_count)), lambda acc, n: acc * n / basket_count
    )
    return itemsets.select(
        *[
            get("items", position).alias(f"item_{position + 1}")
            for position in range(max_size)
        ],
        "baskets",
        (col("baskets") / expected_count).alias("lift"),
    )
