"""Order analytics, based on the first exported version of each bill."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    isnan,
    last,
    least,
    struct,
    try_divide,
    unix_date,
    when,
)

from ordertrail.functions.money import total
from ordertrail.functions.stages import ORDER
from ordertrail.functions.times import (
    DAY,
    MINUTE,
    from_epoch_seconds,
    interval_seconds,
    to_epoch_seconds,
)
from ordertrail.operators.cleaning import (
    CANCELLED,
    first_bills,
    get_customer_shop_events,
)
from ordertrail.operators.columns import union_by_name
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.sequences import (
    assign_balanced_blocks,
    assign_overlapping_blocks,
    with_lag_lead,
)
from ordertrail.schemas import MONEY_TOTAL
from ordertrail.workspace import materialize

AMOUNT_PAID_COLUMN = "amount_paid_by_customer"
ORDER_SORT_KEYS = ("created", "seq")
DISTANCE_BAND_LIMITS_KM = (0, 1, 3, 5, 10)

# Maximum allowed clock skew between the app and the billing system for the same order.
BILLING_TOLERANCE = 10 * MINUTE


def _is_cancelled() -> Column:
    return col("order_status") == CANCELLED


def compute_daily_revenue(bills: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, cancellations and discounts per shop and date, with rolling 7-day revenue."""
    amount_cols = (AMOUNT_PAID_COLUMN, "total_menu_discount", "total_cart_discount")
    orders = first_bills(bills, "shop_id", "created", "order_status", *amount_cols)
    daily = (
        orders.dropna(subset=["created"])
        .groupBy("shop_id", col("created").cast("date").alias("date"))
        .agg(
            count("*").alias("order_count"),
            count_if(_is_cancelled()).alias("cancelled_orders"),
            total(AMOUNT_PAID_COLUMN).alias("paid"),
            total(when(_is_cancelled(), col(AMOUNT_PAID_COLUMN))).alias(
                "cancelled_paid"
            ),
            (total("total_menu_discount") + total("total_cart_discount"))
            .cast(MONEY_TOTAL)
            .alias("discounts"),
        )
    )
    rolling_window = (
        Window.partitionBy("shop_id").orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    return daily.withColumn(
        "paid_7d", F.sum("paid").over(rolling_window).cast(MONEY_TOTAL)
    )


def coupon_performance(bills: DataFrame, reorder_within: int = 30 * DAY) -> DataFrame:
    """Compute each coupon's order count, cost, revenue, first-time orders and orders followed by a reorder."""
    orders = first_bills(
        bills,
        "customer",
        "created",
        "coupons_applied",
        "coupon_value",
        AMOUNT_PAID_COLUMN,
    ).drop("order_id")
    sequenced = with_lag_lead(
        assign_balanced_blocks(
            orders.dropna(subset=["created"]), ["customer", *ORDER_SORT_KEYS]
        ),
        keys=["customer"],
        order_by=ORDER_SORT_KEYS,
        block=col("block"),
        neighbours={"previous": ("created", -1), "next": ("created", 1)},
    )
    has_customer = col("customer").isNotNull()
    return sequenced.groupBy("coupons_applied").agg(
        count("*").alias("order_count"),
        total("coupon_value").alias("coupon_total"),
        total(AMOUNT_PAID_COLUMN).alias("paid"),
        count_if(has_customer & col("previous").isNull()).alias("first_orders"),
        count_if(
            has_customer
            & (col("next") <= col("created") + interval_seconds(reorder_within))
        ).alias("reordered"),
    )


def aggregate_by_distance_band(bills: DataFrame) -> DataFrame:
    """Aggregate orders, cancellations, delivery type changes and mean charge per delivery type and distance band."""
    distance = col("delivery_distance")
    charge = col("total_delivery_charge")
    band = when(distance.isNull() | isnan(distance) | (distance < 0), "unknown")
    for low, high in pairwise(DISTANCE_BAND_LIMITS_KM):
        band = band.when(distance < high, f"{low}-{high}")
    band = band.otherwise(f"{DISTANCE_BAND_LIMITS_KM[-1]}+")
    columns = (
        "delivery_type",
        "user_selected_delivery_type",
        "delivery_distance",
        "total_delivery_charge",
    )
    orders = first_bills(bills, "order_status", *columns)
    return orders.groupBy("delivery_type", band.alias("band")).agg(
        count("*").alias("order_count"),
        count_if(_is_cancelled()).alias("cancelled_orders"),
        count_if(col("delivery_type") != col("user_selected_delivery_type")).alias(
            "switched_orders"
        ),
        try_divide(F.sum(charge).cast("double"), count(charge)).alias("mean_charge"),
    )


def double_orders(bills: DataFrame, max_gap: int = 2 * MINUTE) -> DataFrame:
    """Find orders placed within `max_gap` seconds of a previous one with the same customer, shop, items and amount."""
    match_keys = ("customer", "shop_id", "item_names", AMOUNT_PAID_COLUMN)
    orders = first_bills(bills, *match_keys, "created").dropna()
    sequenced = with_lag_lead(
        assign_balanced_blocks(orders, [*match_keys, *ORDER_SORT_KEYS]),
        keys=match_keys,
        order_by=ORDER_SORT_KEYS,
        block=col("block"),
        neighbours={
            "previous_order_id": ("order_id", -1),
            "previous_created": ("created", -1),
        },
    )
    duplicates = sequenced.filter(
        col("created") <= col("previous_created") + interval_seconds(max_gap)
    )
    return duplicates.select(
        "order_id", "previous_order_id", "customer", AMOUNT_PAID_COLUMN
    )


def join_nearest_order_events(
    events: DataFrame, bills: DataFrame, tolerance: int = BILLING_TOLERANCE
) -> DataFrame:
    """Left join each order to the nearest ORDER event for the same customer and shop within `tolerance` seconds.

    This is a bidirectional as-of join. Distinct order and event timestamps are sorted into one timeline,
    and each order is matched to the closer of the preceding and following events. The work is linear, and
    each time block stays small regardless of how many orders and events a customer has.
    """
    join_keys = ["customer", "shop_id", "second"]
    orders = first_bills(bills, "customer", "shop_id", "created").withColumn(
        "second", to_epoch_seconds("created")
    )
    orders = materialize(orders.select("order_id", *join_keys))
    order_events = get_customer_shop_events(
        events.filter(col("action") == ORDER)
    ).select(*join_keys, "seq")
    timeline = (
        union_by_name([orders.dropna(), order_events])
        .groupBy(*join_keys)
        .agg(F.min("seq").alias("seq"), count("order_id").alias("orders"))
        .withColumn("event", when(col("seq").isNotNull(), struct("second", "seq")))
    )

    def find_nearest_event(sort_order: Column) -> Column:
        window = Window.partitionBy("customer", "shop_id", "block").orderBy(sort_order)
        event = last("event", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        distance = F.abs(col("second") - event["second"])
        candidate = struct(
            distance.alias("distance"),
            event["seq"].alias("seq"),
            event["second"].alias("second"),
        )
        return when(distance <= tolerance, candidate)

    matched = (
        assign_overlapping_blocks(
            timeline,
            col("second"),
            12 * tolerance,
            look_back=tolerance,
            look_ahead=tolerance,
        )
        .withColumn(
            "nearest",
            least(
                find_nearest_event(asc("second")), find_nearest_event(desc("second"))
            ),
        )
        .filter(col("in_own_block") & (col("orders") > 0))
    )
    return lookup_join(
        orders,
        matched.select(*join_keys, "nearest"),
        join_keys,
        "left",
        spread_by=["order_id"],
    ).select(
        "order_id",
        col("nearest.seq").alias("event_seq"),
        from_epoch_seconds("nearest.second").alias("event_time"),
        (col("second") - col("nearest.second")).alias("gap_seconds"),
    )
