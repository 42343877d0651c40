"""Repair the events that the standard load drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim, when

from ordertrail.functions.text import ascii_lower
from ordertrail.functions.times import KNOWN_FORMATS, event_time, parse_time
from ordertrail.operators.columns import with_computed_once
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.shops import (
    correct_store_names,
    listed_shops,
    with_listed_flag,
)

NOT_NEEDED = "not_needed"
IMPOSSIBLE = "impossible"


def repair_events(events: DataFrame, shops: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the raw events with an unparseable timestamp or unmatched shop, repaired where the fix is unambiguous.

    Timestamps in another known format are converted to the standard one. Shops are matched on the trimmed,
    lowercased ID. Only events without an ID fall back to the corrected store name, since an unmatched ID may belong
    to a real shop. Either lookup must resolve to exactly one listed ID. `time_repair` and `shop_repair` record the
    repair applied, `replayable` whether a load would now accept the event, and `*_as_sent` the original values.
    """
    flagged = with_listed_flag(
        with_computed_once(events, "timed", event_time().isNotNull()), shops
    )
    has_valid_time = col("timed")
    is_listed = col("listed")
    original_columns = {
        f"{name}_as_sent": col(name) for name in ("event_ts", "shop_id", "store_name")
    }
    invalid_events = flagged.filter(~(has_valid_time & is_listed)).withColumns(
        original_columns
    )
    invalid_events = correct_store_names(invalid_events, aliases).withColumn(
        "loose_id", _normalised_shop_id()
    )

    valid_shops = listed_shops(shops).withColumn("loose_id", _normalised_shop_id())
    for key in ("loose_id", "store_name"):
        invalid_events = lookup_join(
            invalid_events, _build_unique_shop_lookup(valid_shops, key), [key], "left"
        )
    id_match = col("shop_by_loose_id")
    name_match = when(coalesce("loose_id", lit("")) == "", col("shop_by_store_name"))
    normalised_ts = when(
        ~has_valid_time, parse_time("event_ts", *KNOWN_FORMATS.values()).cast("string")
    )

    repaired = invalid_events.withColumns(
        {
            "event_ts": coalesce(normalised_ts, "event_ts"),
            "shop_id": coalesce(
                when(~is_listed, coalesce(id_match, name_match)), "shop_id"
            ),
            "store_name": col("store_name_as_sent"),
            "time_repair": _repair_status(has_valid_time, other_format=normalised_ts),
            "shop_repair": _repair_status(
                is_listed, tidied_id=id_match, store_name=name_match
            ),
        }
    )
    is_replayable = (col("time_repair") != IMPOSSIBLE) & (
        col("shop_repair") != IMPOSSIBLE
    )
    return repaired.withColumn("replayable", is_replayable).select(
        *events.columns,
        "time_repair",
        "shop_repair",
        "replayable",
        "event_ts_as_sent",
        "shop_id_as_sent",
    )


def _normalised_shop_id() -> Column:
    return trim(ascii_lower("shop_id"))


def _build_unique_shop_lookup(shops: DataFrame, key: str) -> DataFrame:
    """Map each value of `key` to its shop ID, or to null if several IDs share the value."""
    unique_id = when(F.min("shop_id") == F.max("shop_id"), F.min("shop_id"))
    return shops.groupBy(key).agg(unique_id.alias(f"shop_by_{key}"))


def _repair_status(is_valid: Column, **attempts: Column) -> Column:
    status = when(is_valid, NOT_NEEDED)
    for name, result in attempts.items():
        status = status.when(result.isNotNull(), name)
    return status.otherwise(IMPOSSIBLE)
