"""Validate bill amounts and reconcile them with point-of-sale (POS) data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, struct, when

from ordertrail.operators.cleaning import filter_app_orders, first_bills
from ordertrail.schemas import BILLS, MONEY, MONEY_TOTAL

AMOUNT_COLUMNS = [name for name, dtype in BILLS.types.items() if dtype == MONEY]


def amount_due() -> Column:
    """Compute the bill total from its components, or null if any component is null."""
    charges = (
        "total_packing_charge",
        "total_delivery_charge",
        "total_convinience_charge",
        "total_tax",
    )
    return sum(
        map(col, charges),
        col("total_item_price_after_discount") - col("total_cart_discount"),
    )


def find_bill_rule_violations(bills: DataFrame) -> DataFrame:
    """Return one row per order and rule where the stated and expected amounts differ or either is null."""
    discounted_price = col("total_item_cost_price") - col("total_menu_discount")
    rules = {
        "item_price": (col("total_item_price_after_discount"), discounted_price),
        "coupon": (col("coupon_value"), col("total_cart_discount")),
        "amount_paid": (col("amount_paid_by_customer"), amount_due()),
    }
    checks = [
        struct(
            lit(name).alias("rule_name"),
            stated.alias("stated"),
            expected.cast(MONEY_TOTAL).alias("expected"),
        )
        for name, (stated, expected) in rules.items()
    ]
    return (
        first_bills(bills, *AMOUNT_COLUMNS)
        .select("order_id", inline(array(*checks)))
        .withColumn("difference", (col("stated") - col("expected")).cast(MONEY_TOTAL))
        .filter(~col("difference").eqNullSafe(0))
    )


def reconcile_pos_with_bills(pos_lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Compare each app order's value on its first bill with the value on its first POS line."""
    billed_orders = first_bills(
        filter_app_orders(bills, "order_id"), "amount_paid_by_customer"
    ).select(
        "order_id",
        col("amount_paid_by_customer").alias("bill_value"),
        lit(True).alias("billed"),
    )
    order_value = col("total_order_value")
    pos_orders = (
        filter_app_orders(pos_lines)
        .groupBy(col("pos_order_id").alias("order_id"))
        .agg(
            min_by(order_value, "seq").alias("pos_value"),
            (F.min(order_value) < F.max(order_value)).alias("lines_disagree"),
            lit(True).alias("rung_up"),
        )
    )
    outcome = (
        when(col("rung_up").isNull(), "bill_only")
        .when(col("billed").isNull(), "pos_only")
        .when(col("lines_disagree"), "lines_disagree")
        .when(col("bill_value") == col("pos_value"), "equal")
        .when(col("bill_value") != col("pos_value"), "different")
        .otherwise("value_missing")
    )
    joined = billed_orders.join(pos_orders, "order_id", "full")
    return joined.select(
        "order_id", "bill_value", "pos_value", outcome.alias("outcome")
    )
