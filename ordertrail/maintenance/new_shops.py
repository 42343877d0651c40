"""Add shops found in the bills but missing from the manually maintained list, and backfill their funnel rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, min_by, struct, when

from ordertrail.functions.stages import ORDER
from ordertrail.operators.cleaning import first_bills
from ordertrail.operators.columns import COPIES, split_by_null
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.sequences import with_row_numbers
from ordertrail.operators.shops import (
    correct_store_names,
    listed_shops,
    join_shops,
    unlisted_events,
)
from ordertrail.plans.funnel import (
    attach_orders,
    build_funnel,
    clean_events,
    orders_from_bills,
)
from ordertrail.plans.presets import BILL_FUNNEL
from ordertrail.sinks.restated import RestatedTable
from ordertrail.workspace import materialize

_CHANGE_ID = "new-shops"


def add_missing_shops(
    shops: DataFrame, bills: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Append each missing shop to the shop list, flagged as `added`, using the most frequent name on its orders."""
    unmatched_bills = unlisted_events(
        first_bills(bills, "shop_id", "restaurant_name").dropna(), shops
    )
    shop_names = (
        unmatched_bills.groupBy(col("shop_id").alias("gfid"), "restaurant_name")
        .count()
        .groupBy("gfid")
        .agg(
            min_by("restaurant_name", struct(-col("count"), "restaurant_name")).alias(
                "store_name"
            )
        )
    )
    added_shops = with_row_numbers(
        correct_store_names(shop_names, aliases, spread_by=["gfid"]), ["gfid"], "seq"
    )
    last_seq = shops.agg(F.max("seq")).first()[0] or 0
    return shops.withColumn("added", lit(False)).unionByName(
        added_shops.withColumns({"seq": col("seq") + last_seq, "added": lit(True)})
    )


def funnel_partition() -> Column:
    """Partition by date, keeping rows without an order id separate so that restatements never rewrite them."""
    day = col("date").cast("string")
    return when(col("pos_order_id").isNull(), concat(day, lit("-events"))).otherwise(
        day
    )


def restate_funnel(
    table: RestatedTable, events: DataFrame, all_shops: DataFrame, bills: DataFrame
) -> DataFrame:
    """Idempotently backfill added shops' events into a stored standard funnel, and return shop and event counts.

    Rows without an order id are appended. Orders are reattached only for customers with a recovered ORDER event,
    since that event may now be their first.
    """
    added_shops = all_shops.filter("added")
    added_ids = listed_shops(added_shops).select("shop_id")
    added_shop_events = materialize(
        lookup_join(events, added_ids, ["shop_id"], "left_semi")
    )
    recovered_events = join_shops(
        clean_events(added_shop_events, BILL_FUNNEL), added_shops
    )
    if table.touched_by(_CHANGE_ID) is None:
        orders = orders_from_bills(bills).dropna(subset=["pos_order_id"])
        buyers = (
            recovered_events.filter(col("action") == ORDER)
            .select("customer_number")
            .distinct()
        )
        buyer_orders = lookup_join(
            orders, buyers, ["customer_number"], "left_semi", ["order_seq"]
        )
        affected_ids = materialize(buyer_orders.select("pos_order_id").distinct())

        def join_affected_ids(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return lookup_join(
                df, affected_ids, ["pos_order_id"], how, spread_by=df.columns
            )

        def with_unit_count(df: DataFrame) -> DataFrame:
            return df.withColumn(COPIES, lit(1))

        recovered_rows = build_funnel(
            added_shop_events, added_shops, bills, BILL_FUNNEL, counted=True
        )
        _, non_order_rows = split_by_null(recovered_rows, "pos_order_id")
        order_rows = attach_orders(
            join_shops(clean_events(events, BILL_FUNNEL), all_shops),
            join_affected_ids(orders),
        )
        new_rows = materialize(
            non_order_rows.unionByName(
                with_unit_count(order_rows).select(*non_order_rows.columns)
            )
        )
        stale_rows = join_affected_ids(split_by_null(table.read(), "pos_order_id")[0])
        partitions = table.partitions_of(
            split_by_null(new_rows, "pos_order_id")[0].unionByName(
                with_unit_count(stale_rows)
            )
        )
        stored_orders, stored_non_orders = split_by_null(
            table.read(partitions), "pos_order_id"
        )
        restated = new_rows.unionByName(
            with_unit_count(
                stored_non_orders.unionByName(
                    join_affected_ids(stored_orders, "left_anti")
                )
            )
        )
        table.replace(restated, partitions, _CHANGE_ID, counted=True, extend=True)
    return recovered_events.agg(
        lit(added_shops.count()).alias("new_shops"),
        count("*").alias("recovered_events"),
    )
