"""Build the funnel table: events enriched with their shop and their customer's orders.

Logically, the table joins every event to every order with the same phone number, nulls the order columns
on non-ORDER events, and then drops most of the joined rows. That is quadratic for a hot phone number, so the
orders are pre-aggregated first and no join produces a row that is not in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, lit, shiftleft

from ordertrail.functions.free_form_times import parse_free_form
from ordertrail.functions.stages import ORDER, is_action
from ordertrail.functions.text import clean_phone, cut_at_comma
from ordertrail.functions.times import date_and_time, parse_time
from ordertrail.operators.cleaning import APP_ORDER_PREFIX, filter_app_orders
from ordertrail.operators.columns import (
    split_large_copy_counts,
    mask_unless,
    repeat_rows,
    select_renamed,
    with_computed_once,
)
from ordertrail.operators.dedup import keep_first
from ordertrail.operators.joins import (
    fits_broadcast,
    lookup_join,
    get_rows_per_salt,
    estimate_key_counts,
)
from ordertrail.operators.shops import correct_store_names, join_shops
from ordertrail.plans.presets import FunnelRules, Grain
from ordertrail.session import session_settings
from ordertrail.sizing import get_task_size_settings
from ordertrail.workspace import materialize

_BILL_COLUMN_MAPPING = {
    "seq": "order_seq",
    "order_id": "pos_order_id",
    "customer_contact": "customer_number",
    "delivery_pincode": "delivery_address",
    "amount_paid_by_customer": "total_order_value",
    "customer_name": "customer_name",
}
_POS_COLUMN_MAPPING = {
    "seq": "order_seq",
    "pos_order_id": "pos_order_id",
    "customer_contact": "customer_number",
    "delivery_pincode": "delivery_address",
    "total_order_value": "total_order_value",
    "item_name": "item_name",
    "customer_name": "customer_name",
}
_DETAIL_JOIN_KEYS = ["customer_number", "for_order_event"]


def build_funnel(
    events: DataFrame,
    shops: DataFrame,
    orders: DataFrame,
    rules: FunnelRules,
    aliases: DataFrame | None = None,
    order_prefix: str = APP_ORDER_PREFIX,
    counted: bool = False,
) -> DataFrame:
    """Build funnel rows from raw events. `orders` holds raw bills or POS lines, depending on `rules.order_source`.

    With `counted`, a table with repeated rows gets a `copies` count column instead, for the target to expand.
    """
    if rules.missing_number is not None:
        events = events.fillna({"customer_number": rules.missing_number})
        orders = orders.fillna({"customer_contact": rules.missing_number})
    enriched_events = enrich_events_with_shops(
        clean_events(events, rules), shops, rules, aliases
    )
    if rules.grain is Grain.BILL:
        orders = orders_from_bills(orders)
        details = _materialize_bounded(_build_bill_details(orders, rules))
        if fits_broadcast(details):
            joined = _join_details(enriched_events, details, events)
        else:
            # Only ORDER events are reused below. Materializing them avoids a third scan of all events.
            non_order_events = enriched_events.filter(~is_action(ORDER))
            enriched_events = _materialize_bounded(
                enriched_events.filter(is_action(ORDER))
            )
            joined = _join_large_bill_details(
                enriched_events, non_order_events, details, events
            )
    else:
        # Both sides are deduplicated before the join, so its output needs no deduplication.
        orders = orders_from_pos_lines(orders, order_prefix)
        projected_events = enriched_events.select(*rules.event_columns)
        details = _materialize_bounded(_build_pos_details(orders, rules))
        if _has_hot_event(events, rules):
            joined = _join_details(projected_events.distinct(), details, events)
        else:
            joined = _join_details(projected_events, details, events, distinct=True)
        joined = joined.filter(col("copies") > 0)
    columns = [*rules.event_columns, *rules.order_columns]
    if rules.grain is Grain.ITEM:
        return joined.select(*columns)
    attributed_orders = attach_orders(
        enriched_events,
        orders.select("order_seq", "customer_number", *rules.order_columns),
    )
    if rules.grain is Grain.ORDER:
        # Only attributed orders have an order id. An explicit null lets a filter on orders prune the other events' join.
        joined = mask_unless(joined, lit(False), ["pos_order_id"])
        return joined.select(*columns).unionByName(attributed_orders.select(*columns))
    all_rows = joined.select(*columns, "copies").union(
        attributed_orders.select(*columns, lit(1))
    )
    return (
        split_large_copy_counts(_sort_by_shop_and_customer(all_rows))
        if counted
        else repeat_rows(all_rows)
    )


def clean_events(events: DataFrame, rules: FunnelRules) -> DataFrame:
    """Filter to the configured actions, parse `event_ts` into `date` and `time`, and normalize the phone number."""
    if rules.actions is not None:
        events = events.filter(col("action").isin(*rules.actions))
    time_text = cut_at_comma("event_ts") if rules.cut_time_at_comma else col("event_ts")
    patterns = rules.time_patterns
    event_time = (
        parse_time(time_text, *patterns)
        if patterns
        else parse_free_form(time_text, near="landed_at")
    )
    parsed = with_computed_once(events, "event_time", event_time)
    if rules.drop_untimed:
        parsed = parsed.dropna(subset=["event_time"])
    cleaned = parsed.withColumns(
        {
            **date_and_time("event_time"),
            "customer_number": clean_phone("customer_number"),
        }
    )
    return cleaned.select(
        "seq", "action", "date", "time", "customer_number", "store_name", "shop_id"
    )


def enrich_events_with_shops(
    events: DataFrame, shops: DataFrame, rules: FunnelRules, aliases: DataFrame | None
) -> DataFrame:
    """Join events to shops. Store aliases are applied before a join by name, or after a join by id."""
    if not rules.correct_store_names or aliases is None:
        return join_shops(events, shops, rules.shop_key)
    if rules.shop_key == "store_name":
        return join_shops(correct_store_names(events, aliases), shops, "store_name")
    return correct_store_names(join_shops(events, shops, "shop_id"), aliases)


def orders_from_bills(bills: DataFrame) -> DataFrame:
    """Map all bills to the funnel's column names, regardless of order id or status."""
    return select_renamed(bills, _BILL_COLUMN_MAPPING).withColumn(
        "customer_number", clean_phone("customer_number")
    )


def orders_from_pos_lines(
    pos_lines: DataFrame, order_prefix: str = APP_ORDER_PREFIX
) -> DataFrame:
    """Filter POS lines to app orders and map them to the funnel's column names."""
    renamed = select_renamed(
        filter_app_orders(pos_lines, prefix=order_prefix), _POS_COLUMN_MAPPING
    )
    return renamed.withColumn("customer_number", clean_phone("customer_number"))


def attach_orders(enriched_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute each order id to the first ORDER event, in ingestion order, of any phone number on that order."""
    order_events = enriched_events.filter(
        (col("action") == ORDER) & col("customer_number").isNotNull()
    )
    first_events = keep_first(order_events, ["customer_number"], ["seq", "shop_seq"])
    keyed_orders = orders.dropna(subset=["pos_order_id", "customer_number"])
    # Both sides grow with the data, so Spark picks the join strategy. Each has its own shuffle, which Spark can split on skew.
    joined = keyed_orders.join(first_events, "customer_number")
    return keep_first(joined, ["pos_order_id"], ["seq", "shop_seq", "order_seq"])


def _explode_by_event_type(orders: DataFrame) -> DataFrame:
    """Emit each order row that has a phone number twice: once to join to ORDER events, once to all other events."""
    keyed_orders = orders.filter(col("customer_number").isNotNull())
    return keyed_orders.withColumn("for_order_event", explode(lit([True, False])))


def _build_bill_details(bills: DataFrame, rules: FunnelRules) -> DataFrame:
    """Build the per-customer lookup of bill details, without order ids. Duplicate details are counted in `copies`."""
    for_order_event = col("for_order_event")
    has_order_id = col("pos_order_id").isNotNull()
    exploded = _explode_by_event_type(bills).withColumn(
        "stays", ~(for_order_event & has_order_id)
    )
    return (
        mask_unless(exploded, for_order_event & ~has_order_id, rules.order_columns)
        .groupBy(*_DETAIL_JOIN_KEYS, *rules.order_columns)
        .agg(count_if("stays").alias("copies"))
    )


def _build_pos_details(pos_lines: DataFrame, rules: FunnelRules) -> DataFrame:
    """Build the per-customer lookup of distinct POS line details.

    At order grain, ORDER events of customers with POS lines get zero `copies`: rows from `attach_orders` replace them.
    """
    for_order_event = col("for_order_event")
    is_retained = lit(True) if rules.grain is Grain.ITEM else ~for_order_event
    exploded = mask_unless(
        _explode_by_event_type(pos_lines), is_retained, rules.order_columns
    )
    masked = mask_unless(
        exploded,
        for_order_event,
        [name for name in rules.order_columns if name != "customer_name"],
    )
    return masked.select(
        *_DETAIL_JOIN_KEYS,
        *rules.order_columns,
        is_retained.cast("bigint").alias("copies"),
    ).distinct()


def _has_hot_event(events: DataFrame, rules: FunnelRules) -> bool:
    """Estimate from a sample whether any event has more duplicates than one task should process."""
    event_keys = ["action", "date", "time", "customer_number"]
    counts = estimate_key_counts(
        events, lambda sample: clean_events(sample, rules).select(*event_keys)
    )
    return not counts.filter(
        col("count") > get_rows_per_salt(events.sparkSession)
    ).isEmpty()


def _materialize_bounded(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a bounded task size."""
    with session_settings(df.sparkSession, get_task_size_settings(df)):
        return materialize(df)


def _sort_by_shop_and_customer(df: DataFrame) -> DataFrame:
    """Cluster rows by shop and customer within each partition to improve shuffle compression.

    Both hashes are packed into one bigint sort key, which Spark can sort without comparing full rows.
    """
    shop_hash, customer_hash = (
        F.hash(name).cast("bigint") for name in ("store_name", "customer_number")
    )
    return df.sortWithinPartitions(
        shiftleft(shop_hash, 32).bitwiseOR(customer_hash.bitwiseAND(0xFFFFFFFF))
    )


def _join_large_bill_details(
    order_events: DataFrame,
    non_order_events: DataFrame,
    details: DataFrame,
    raw_events: DataFrame,
) -> DataFrame:
    """Run `_join_details` separately for ORDER and non-ORDER events when bill details are too large to broadcast.

    Non-ORDER events, the majority, need only the customer's bill count, and yield one row for either zero or one bill.
    Counts for repeat customers make a much smaller lookup, so these events avoid a shuffle as long as it can be broadcast.
    """
    for_order_event = col("for_order_event")
    is_order = is_action(ORDER)
    repeat_customers = details.filter(~for_order_event & (col("copies") > 1)).select(
        "customer_number", "copies"
    )
    with_details = _join_details(
        order_events, details.filter(for_order_event), raw_events.filter(is_order)
    )
    with_counts = _join_details(
        non_order_events,
        _materialize_bounded(repeat_customers),
        raw_events.filter(~is_order),
    )
    return with_details.unionByName(with_counts, allowMissingColumns=True)


def _join_details(
    events: DataFrame, details: DataFrame, raw_events: DataFrame, distinct: bool = False
) -> DataFrame:
    """Left join events to their customer's details and `copies` count. Unmatched events get one copy.

    Skewed customers are salted by expected output rows, not just by event count. The estimate comes
    from a sample of `raw_events`, which avoids parsing timestamps twice.

    If `details` has `for_order_event`, it is part of the join key. With `distinct`, events are deduplicated.
    """
    join_keys = [name for name in _DETAIL_JOIN_KEYS if name in details.columns]
    for_order_event = is_action(ORDER).alias("for_order_event")

    def estimate_rows_per_key() -> DataFrame:
        return (
            estimate_key_counts(
                raw_events.select(
                    clean_phone("customer_number").alias("customer_number"),
                    for_order_event,
                )
            )
            .join(
                details.groupBy(*join_keys).agg(F.sum("copies").alias("copies")),
                join_keys,
                "left",
            )
            .withColumn("count", col("count") * greatest("copies", lit(1)))
        )

    keyed_events = events.select("*", for_order_event)
    joined = lookup_join(
        keyed_events,
        details,
        join_keys,
        "left",
        events.columns,
        estimate_rows_per_key,
        distinct,
    )
    return joined.fillna({"copies": 1})
