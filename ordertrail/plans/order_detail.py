"""Order lookups that combine the three tables bucketed by order id into one record per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ordertrail.operators.columns import (
    conform_to_schema,
    create_empty_dataframe,
    union_by_name,
)
from ordertrail.operators.dedup import group_by_with_hash_prefix
from ordertrail.plans.presets import BILL_AMOUNT, FUNNEL, ORDER_ITEMS, ORDER_KEYS
from ordertrail.plans.targets import ParquetTarget
from ordertrail.schemas import MONEY, TEXT
from ordertrail.sinks.appended import AppendOnlyTable
from ordertrail.sinks.layouts import OrderBucketLayout

_SERVED_COLUMNS = {
    FUNNEL: {"date": "date", "shop_id": TEXT, "total_order_value": MONEY},
    BILL_AMOUNT: {"amount_paid_by_customer": MONEY, "delivery_type": TEXT},
    ORDER_ITEMS: {},
}


def get_order_details(target: ParquetTarget, order_id: str | None = None) -> DataFrame:
    """Return the combined funnel, item and billing data for one order, or for all orders.

    A single-order lookup reads one bucket per table. For all orders, funnel rows without an order id are
    pruned, and the tables are unioned and aggregated: one shuffle instead of two full outer joins.
    If several loads wrote the same order, the funnel row with the earliest date is used.
    """

    def read_order_structs(name: str) -> DataFrame:
        key = ORDER_KEYS[name]
        table = target.table(name)
        schema = {key: TEXT, **_SERVED_COLUMNS[name]}
        df = (
            conform_to_schema(_read_orders(table, order_id), schema)
            if table.exists()
            else create_empty_dataframe(target.spark, schema)
        )
        return df.select(col(key).alias("order_id"), struct(*schema).alias(name))

    unioned = union_by_name([read_order_structs(name) for name in _SERVED_COLUMNS])
    per_order = group_by_with_hash_prefix(unioned, ["order_id"]).agg(
        F.min(FUNNEL).alias(FUNNEL),
        F.min(BILL_AMOUNT).alias(BILL_AMOUNT),
        count(ORDER_ITEMS).alias("item_rows"),
    )
    return per_order.select(
        "order_id",
        col(FUNNEL).isNotNull().alias("in_funnel"),
        col(BILL_AMOUNT).isNotNull().alias("in_bills"),
        *[
            f"{name}.{column}"
            for name, columns in _SERVED_COLUMNS.items()
            for column in columns
        ],
        "item_rows",
    )


def _read_orders(table: AppendOnlyTable, order_id: str | None) -> DataFrame:
    layout = table.stored_layout()
    if not isinstance(layout, OrderBucketLayout):
        raise ValueError(
            f"{table.path} is stored by date; lookups need a plan that stores it by order"
        )
    return table.read(
        layout.holding_orders() if order_id is None else layout.holding(order_id)
    )
