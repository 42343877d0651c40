"""Joins between events and the manually maintained shop list, by shop ID or store name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordertrail.operators.joins import lookup_join


def listed_shops(shops: DataFrame) -> DataFrame:
    """Return the shop list entries that have both an ID and a name. Neither column is unique."""
    entries = shops.select(
        col("seq").alias("shop_seq"), col("gfid").alias("shop_id"), "store_name"
    )
    return entries.dropna(subset=["shop_id", "store_name"])


def join_shops(
    events: DataFrame, shops: DataFrame, join_key: str = "shop_id"
) -> DataFrame:
    """Inner join events to the shop list on `join_key`, which is `shop_id` or `store_name`.

    Returns one row per event and matching entry. The entry supplies the other key column and `shop_seq`.
    """
    lookup_col = {"shop_id": "store_name", "store_name": "shop_id"}[join_key]
    return lookup_join(events.drop(lookup_col), listed_shops(shops), [join_key])


def unlisted_events(
    events: DataFrame, shops: DataFrame, join_key: str = "shop_id"
) -> DataFrame:
    """Return the events with no matching shop, which `join_shops` drops."""
    return lookup_join(
        events, listed_shops(shops).select(join_key), [join_key], "left_anti"
    )


def with_listed_flag(
    events: DataFrame, shops: DataFrame, join_key: str = "shop_id", name: str = "listed"
) -> DataFrame:
    """Flag whether each event's `join_key` is in the shop list, without duplicating rows."""
    listed_keys = (
        listed_shops(shops).select(join_key).distinct().withColumn(name, lit(True))
    )
    return lookup_join(events, listed_keys, [join_key], "left").withColumn(
        name, col(name).isNotNull()
    )


def correct_store_names(
    df: DataFrame, aliases: DataFrame, spread_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Replace each `store_name` that matches a `spelling` in `aliases`. Aliases are not resolved recursively."""
    corrections = aliases.select(
        col("spelling").alias("store_name"), col("store_name").alias("_corrected")
    )
    corrected = lookup_join(df, corrections, ["store_name"], "left", spread_by)
    return corrected.withColumn(
        "store_name", coalesce("_corrected", "store_name")
    ).select(*df.columns)
