"""Individual load transformations, each run in isolation on the raw tables in `data_dir`.

Use these to find which step causes a missing or duplicate row in a published table.
Rows keep their `seq` or `id` so they can be traced back to the source export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode

from ordertrail.functions import text, times
from ordertrail.functions.stages import ORDER, is_action, is_stage
from ordertrail.operators import cleaning, columns, dedup, shops
from ordertrail.plans import funnel, incremental
from ordertrail.plans.presets import BILL_FUNNEL, ITEM_FUNNEL, ORDER_FUNNEL_BY_NAME
from ordertrail.schemas import BILLS, TEXT
from ordertrail.sources.records import extract_headers
from ordertrail.sources.tables import read_table, read_tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funnel_events")


def _read_funnel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funnel_history")


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trimmed column names of each pending file, as the loads read them."""
    headers = extract_headers(read_table(spark, data_dir, "landing_lines")).select(
        "file_name", posexplode("header")
    )
    return headers.select(
        "file_name",
        (col("pos") + 1).alias("column_no"),
        col("col").alias("column_name"),
    )


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the columns that the funnel uses from the POS lines of app orders."""
    return funnel.orders_from_pos_lines(read_table(spark, data_dir, "pos_lines"))


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the columns that the funnel uses from the bills."""
    return funnel.orders_from_bills(read_table(spark, data_dir, "bills"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the order rows from bills and POS lines. Only POS lines have an item name."""
    sources = {
        "bills": order_lookup(spark, data_dir),
        "pos_lines": select_rename(spark, data_dir),
    }
    return columns.union_by_name(
        [df.select(lit(name).alias("source"), "*") for name, df in sources.items()]
    )


def filter_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the events whose action is one of the five funnel stages."""
    return _events(spark, data_dir).filter(is_stage())


def filter_order_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the POS lines of orders placed through the app."""
    return cleaning.filter_app_orders(read_table(spark, data_dir, "pos_lines"))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the events as the standard load does, dropping those without a parseable timestamp."""
    return funnel.clean_events(_events(spark, data_dir), BILL_FUNNEL)


def mask_non_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the order columns and customer name to null on all loaded rows except ORDER events."""
    return columns.mask_unless(
        _read_funnel_history(spark, data_dir),
        is_action(ORDER),
        ITEM_FUNNEL.order_columns,
    )


def split_by_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded rows with and without an order id for each action."""
    with_order, without_order = columns.split_by_null(
        _read_funnel_history(spark, data_dir), "pos_order_id"
    )
    flagged_dfs = [
        with_order.withColumn("has_order", lit(True)),
        without_order.withColumn("has_order", lit(False)),
    ]
    return (
        columns.union_by_name(flagged_dfs)
        .groupBy("action", "has_order")
        .agg(count("*").alias("row_count"))
    )


def join_shops_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to shops on shop id."""
    joined = shops.join_shops(*read_tables(spark, data_dir, "funnel_events", "shops"))
    return joined.select("seq", "shop_seq", "shop_id", "store_name")


def join_shops_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to shops on the corrected store name."""
    events, shop_lookup, aliases = read_tables(
        spark, data_dir, "funnel_events", "shops", "store_aliases"
    )
    joined = funnel.enrich_events_with_shops(
        events, shop_lookup, ORDER_FUNNEL_BY_NAME, aliases
    )
    return joined.select("seq", "shop_seq", "shop_id", "store_name")


def unmapped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that are dropped because their shop id has no match in the shops table."""
    events, shop_lookup = read_tables(spark, data_dir, "funnel_events", "shops")
    return shops.unlisted_events(events, shop_lookup).select(*events.columns)


def join_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the event, shop record and bill that the standard load selects for each order."""
    events, shop_lookup, bills = read_tables(
        spark, data_dir, "funnel_events", "shops", "bills"
    )
    enriched_events = shops.join_shops(
        funnel.clean_events(events, BILL_FUNNEL), shop_lookup
    )
    attributed_orders = funnel.attach_orders(
        enriched_events, funnel.orders_from_bills(bills)
    )
    return attributed_orders.select(
        "pos_order_id", "customer_number", "seq", "shop_seq", "order_seq"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate event records, keeping the first occurrence."""
    return dedup.deduplicate_records(_events(spark, data_dir))


def keep_first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bills by order id, keeping all columns of the first exported bill."""
    return dedup.keep_first(read_table(spark, data_dir, "bills"), ["order_id"])


def dedup_non_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first loaded row per order id, and all rows with a null order id."""
    return dedup.keep_first_per_non_null_key(
        _read_funnel_history(spark, data_dir), "pos_order_id", ["id"]
    )


def cast_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all bill values to strings. Whole-number floats get no `.0` suffix, which would prevent ids from matching."""
    return columns.conform_to_schema(
        read_table(spark, data_dir, "bills"),
        {"seq": "bigint", **dict.fromkeys(BILLS.types, TEXT)},
    )


def cut_at_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the part of each event's timestamp string that the standard load parses."""
    return _events(spark, data_dir).select(
        "seq", "event_ts", text.cut_at_comma("event_ts").alias("time_text")
    )


def clean_customer_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the normalized phone number used to join each event to orders."""
    normalized_phone = text.clean_phone("customer_number")
    return _events(spark, data_dir).select(
        "seq", "customer_number", normalized_phone.alias("customer")
    )


def alias_store_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each event's original and corrected store name."""
    events, aliases = read_tables(spark, data_dir, "funnel_events", "store_aliases")
    store_names = events.select(
        "seq", col("store_name").alias("name_as_sent"), "store_name"
    )
    return shops.correct_store_names(store_names, aliases)


def parse_ts_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's timestamp using only the plain format."""
    event_time = times.parse_time("event_ts", times.PLAIN_FORMAT)
    return _events(spark, data_dir).select(
        "seq", "event_ts", event_time.alias("event_time")
    )


def parse_ts_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's timestamp using any of the known formats."""
    event_time = times.parse_time("event_ts", *times.KNOWN_FORMATS.values())
    return _events(spark, data_dir).select(
        "seq", "event_ts", event_time.alias("event_time")
    )


def split_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bill's creation timestamp into the date and second-precision time used in published tables."""
    return (
        read_table(spark, data_dir, "bills")
        .select("seq", "created")
        .withColumns(times.date_and_time("created"))
    )


def combine_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each loaded row's date and time into a timestamp."""
    return _read_funnel_history(spark, data_dir).select(
        "id", "date", "time", times.combine_date_time().alias("event_time")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp in the loaded table, which is the watermark for the next load."""
    watermark = incremental.high_water_mark(_read_funnel_history(spark, data_dir))
    return spark.range(1).select(times.time_literal(watermark).alias("mark"))


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the cleaned events after the watermark, or all of them if nothing has been loaded yet."""
    watermark = incremental.high_water_mark(_read_funnel_history(spark, data_dir))
    return incremental.filter_after_watermark(
        funnel.clean_events(_events(spark, data_dir), BILL_FUNNEL), watermark
    )
