"""Row-level validation of event timestamps, shops, actions and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, stack, when

from ordertrail.functions.free_form_times import parse_free_form
from ordertrail.functions.stages import ORDER, is_action, is_stage, stage_number
from ordertrail.functions.text import clean_phone
from ordertrail.functions.times import (
    KNOWN_FORMATS,
    event_time,
    matches_format,
    parse_time,
)
from ordertrail.operators.columns import with_computed_once
from ordertrail.operators.shops import correct_store_names, with_listed_flag
from ordertrail.schemas import PROVENANCE_TYPES

OK = "ok"


def validate_events(events: DataFrame, shops: DataFrame) -> DataFrame:
    """Add the cleaned `event_time` and `customer` to each raw event, and its first failed check as `verdict`."""
    flagged = with_listed_flag(
        with_computed_once(events, "event_time", event_time()), shops
    )
    verdict = (
        when(col("event_time").isNull(), "bad_time")
        .when(~col("listed"), "unmapped_shop")
        .when(stage_number() == 0, "other_action")
        .when(col("customer_number").isNull(), "no_customer")
        .otherwise(OK)
    )
    customer = clean_phone("customer_number")
    return flagged.select(
        *events.columns,
        "event_time",
        customer.alias("customer"),
        verdict.alias("verdict"),
    )


def count_time_formats_per_file(events: DataFrame) -> DataFrame:
    """Return the event count and time range for each file and timestamp format."""
    parsed = events.withColumn(
        "event_time", parse_time("event_ts", *KNOWN_FORMATS.values())
    )
    time_format = when(col("event_ts").isNull(), "missing").when(
        col("event_time").isNull(), "unreadable"
    )
    for name, pattern in KNOWN_FORMATS.items():
        time_format = time_format.when(matches_format("event_ts", pattern), name)
    return parsed.groupBy("file_name", time_format.alias("form")).agg(
        count("*").alias("event_rows"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def recover_timestamps(events: DataFrame, day_first: bool = False) -> DataFrame:
    """Parse each event's timestamp as free-form text, without a fixed list of formats.

    The standard load drops the `recovered` timestamps and misparses the `corrected` ones by truncating at a comma.
    """
    outcome = (
        when(col("event_ts").isNull(), "missing")
        .when(col("standard") == col("event_time"), "standard")
        .when(col("standard").isNotNull(), "corrected")
        .when(col("event_time").isNotNull(), "recovered")
        .otherwise("unreadable")
    )
    return (
        events.withColumn("standard", event_time())
        .withColumn(
            "event_time",
            coalesce(parse_free_form("event_ts", day_first, "landed_at"), "standard"),
        )
        .select("seq", "file_name", "event_ts", "event_time", outcome.alias("outcome"))
    )


def find_unmatched_shop_keys(
    events: DataFrame, shops: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Count the distinct events for each shop ID or corrected store name missing from the shop list.

    Both lookups run before deduplication, so only unmatched events are shuffled.
    """
    stage_events = events.filter(is_stage()).withColumn(
        "name_as_sent", col("store_name")
    )
    flagged = with_listed_flag(
        correct_store_names(stage_events, aliases), shops, "shop_id", "id_listed"
    )
    flagged = with_listed_flag(flagged, shops, "store_name", "name_listed")
    unmatched = (
        flagged.filter(~(col("id_listed") & col("name_listed")))
        .drop(*PROVENANCE_TYPES)
        .distinct()
    )
    lookups = stack(
        lit(2),
        lit("id"),
        "shop_id",
        "id_listed",
        lit("name"),
        "store_name",
        "name_listed",
    )
    return (
        unmatched.select("action", lookups.alias("match_by", "lookup_value", "listed"))
        .filter(~col("listed"))
        .groupBy("match_by", "lookup_value")
        .agg(
            count("*").alias("event_rows"),
            count_if(is_action(ORDER)).alias("order_rows"),
        )
    )
