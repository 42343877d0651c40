"""Relationships between shops, based on name matching, customer overlap and shop-to-shop transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, lit, nullif, trim

from ordertrail.analytics.sessions import SESSION_GAP
from ordertrail.functions.text import ascii_lower, clean_phone
from ordertrail.operators.cleaning import deduplicate_events, get_customer_shop_events
from ordertrail.operators.dedup import keep_first
from ordertrail.operators.graphs import find_connected_components, page_rank
from ordertrail.operators.overlap import find_top_overlaps
from ordertrail.operators.sequences import with_next_within
from ordertrail.operators.shops import correct_store_names, listed_shops
from ordertrail.operators.similar_names import fuzzy_match_names
from ordertrail.workspace import materialize


def find_competitors(events: DataFrame, top_n: int = 5) -> DataFrame:
    """For each shop, return the `top_n` shops with the most similar customer base by Jaccard similarity."""
    visits = events.select(
        clean_phone("customer_number").alias("member"), col("shop_id").alias("group")
    ).dropna()
    return find_top_overlaps(visits, top_n).toDF(
        "shop_id", "rival_rank", "other_shop_id", "shared_customers", "jaccard"
    )


def compute_shop_pagerank(events: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Compute each shop's PageRank, weighting edges by the number of customer transitions between shops."""
    visits = deduplicate_events(
        get_customer_shop_events(events), ["customer", "second", "shop_id"]
    )
    target_shop_id = nullif("next_shop_id", "shop_id")
    transitions = materialize(
        with_next_within(visits, ["customer"], "shop_id", max_gap)
        .groupBy(col("shop_id").alias("source"), target_shop_id.alias("target"))
        .agg(count("*").alias("weight"))
    )
    edges = transitions.filter(col("target").isNotNull())
    incoming_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("switches_in")
    )
    return (
        page_rank(transitions.select(col("source").alias("node")).distinct(), edges)
        .join(incoming_weights, "node", "left")
        .fillna({"switches_in": 0})
        .select(col("node").alias("shop_id"), "switches_in", "score")
    )


def resolve_brands(
    events: DataFrame, shops: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Group shop ids into brands, linking shops that share a normalized name in the shop list or app events."""
    names = (
        events.select("shop_id", "store_name")
        .union(shops.select("gfid", "store_name"))
        .dropna()
        .distinct()
    )
    normalized_names = correct_store_names(
        names, aliases, spread_by=["shop_id"]
    ).select(
        col("shop_id").alias("member"),
        btrim(ascii_lower("store_name"), lit(" .")).alias("link"),
    )
    return find_connected_components(normalized_names.filter(col("link") != "")).toDF(
        "shop_id", "brand_id", "brand_size"
    )


def suggest_aliases(
    events: DataFrame, shops: DataFrame, aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return store names with no shop list entry or alias, each with its best match within `max_distance`, if any."""

    def normalize_name(column: str) -> Column:
        return trim(ascii_lower(column))

    known_names = listed_shops(shops).select("store_name")
    name_counts = (
        events.dropna(subset=["store_name"])
        .groupBy("store_name")
        .agg(count("*").alias("event_rows"))
    )
    unknown_names = materialize(
        name_counts.join(
            known_names.union(aliases.select("spelling")), "store_name", "left_anti"
        )
        .withColumn("query", normalize_name("store_name"))
        .withColumnRenamed("store_name", "unknown_name")
    )
    candidates = known_names.groupBy(normalize_name("store_name").alias("name")).agg(
        F.min("store_name").alias("suggested_name")
    )
    fuzzy_matches = fuzzy_match_names(unknown_names, candidates, max_distance).join(
        candidates, "name"
    )
    best_matches = keep_first(fuzzy_matches, ["query"], ["distance", "suggested_name"])
    return unknown_names.join(best_matches, "query", "left").select(
        "unknown_name", "event_rows", "suggested_name", "distance"
    )
