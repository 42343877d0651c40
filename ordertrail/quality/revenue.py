"""Reconcile revenue in the funnel table with billed revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, min_by, struct, when

from ordertrail.functions.money import total
from ordertrail.functions.stages import ORDER
from ordertrail.functions.text import clean_phone
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.shops import join_shops
from ordertrail.plans.funnel import attach_orders, clean_events, orders_from_bills
from ordertrail.plans.presets import BILL_FUNNEL

_MISMATCH_OUTCOMES = {
    "shop_id": "other_shop",
    "date": "other_date",
    "value": "other_value",
}


def reconcile_revenue(
    events: DataFrame, shops: DataFrame, bills: DataFrame
) -> DataFrame:
    """Compare the shop, date and value on each order's first bill with those that the standard load publishes.

    For an unpublished order, `outcome` is `no_contact`, `event_dropped` (the load drops all ORDER events for its
    contacts) or `no_order_event`. Otherwise it names the first mismatch, or is `equal` if there is none.
    """
    shop_events = join_shops(clean_events(events, BILL_FUNNEL), shops)
    published = attach_orders(shop_events, orders_from_bills(bills)).select(
        col("pos_order_id").alias("order_id"),
        struct("shop_id", "date", col("total_order_value").alias("value")).alias(
            "funnel"
        ),
    )
    order_contacts = (
        events.filter(col("action") == ORDER)
        .select(clean_phone("customer_number").alias("contact"))
        .distinct()
    )
    bills_with_id = bills.filter(col("order_id").isNotNull()).withColumn(
        "contact", clean_phone("customer_contact")
    )
    billed_fields = struct(
        "shop_id",
        col("created").cast("date").alias("date"),
        col("amount_paid_by_customer").alias("value"),
    )
    billed = (
        lookup_join(
            bills_with_id,
            order_contacts.withColumn("has_event", lit(True)),
            ["contact"],
            "left",
        )
        .groupBy("order_id")
        .agg(
            min_by(billed_fields, "seq").alias("billed"),
            count("contact").alias("contacts"),
            bool_or("has_event").alias("has_event"),
        )
    )
    is_unpublished = col("funnel").isNull()
    outcome = (
        when(is_unpublished & (col("contacts") == 0), "no_contact")
        .when(is_unpublished & col("has_event"), "event_dropped")
        .when(is_unpublished, "no_order_event")
    )
    for name, mismatch_outcome in _MISMATCH_OUTCOMES.items():
        outcome = outcome.when(
            ~col("billed")[name].eqNullSafe(col("funnel")[name]), mismatch_outcome
        )
    columns = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("billed", "funnel")
        for name in _MISMATCH_OUTCOMES
    ]
    joined = billed.join(published, "order_id", "left")
    return joined.select(
        "order_id", *columns, outcome.otherwise("equal").alias("outcome")
    )


def summarise_by_outcome(orders: DataFrame) -> DataFrame:
    return orders.groupBy("outcome").agg(
        count("*").alias("orders"),
        total("billed_value").alias("billed_value"),
        total("funnel_value").alias("published_value"),
    )
