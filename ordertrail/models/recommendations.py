"""Recommendations of unvisited shops, based on co-occurrence and popularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    stack,
    struct,
)

from ordertrail.functions.times import time_literal
from ordertrail.operators.cleaning import get_customer_shop_events
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.sequences import with_row_numbers
from ordertrail.operators.shops import listed_shops
from ordertrail.workspace import materialize


def recommend_shops(
    events: DataFrame, shops: DataFrame, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Recommend `top_k` unvisited listed shops per customer from events before `cutoff`, and flag later visits.

    Shops are ranked by co-occurrence with the customer's favourite shop, then by popularity. Pairing visits
    only with the favourite, rather than with each other, keeps training linear in the number of visits.
    No customer-shop cross join is needed either: for a customer who has visited `n` shops, the best candidates
    are within the first `n + top_k` of their favourite's ranking or of the popularity ranking.
    """
    listed_events = lookup_join(
        get_customer_shop_events(events),
        listed_shops(shops).select("shop_id"),
        ["shop_id"],
        "left_semi",
    )
    before_cutoff = col("event_time") < time_literal(cutoff)
    visits = materialize(
        listed_events.groupBy("customer", "shop_id").agg(
            count_if(before_cutoff).alias("past_events"),
            bool_or(~before_cutoff).alias("visited_later"),
        )
    )
    history = visits.filter(col("past_events") > 0)
    favourite = min_by("shop_id", struct(-col("past_events"), "shop_id"))
    customers = materialize(
        history.groupBy("customer").agg(
            favourite.alias("favourite"), count("*").alias("shops")
        )
    )

    popularity = _rank_by_popularity(history)
    candidate_ranks = customers.withColumn(
        "place", explode(sequence(lit(1), col("shops") + top_k))
    )
    rankings = [
        (popularity, ["place"]),
        (_rank_by_cooccurrence(history, customers, popularity), ["favourite", "place"]),
    ]
    popularity_candidates, cooccurrence_candidates = (
        lookup_join(candidate_ranks, ranking, join_keys, spread_by=["customer"]).select(
            "customer", "shop_id", "score"
        )
        for ranking, join_keys in rankings
    )

    rank_window = Window.partitionBy("customer").orderBy(desc("score"), "shop_id")
    return (
        popularity_candidates.unionByName(cooccurrence_candidates)
        .groupBy("customer", "shop_id")
        .agg(F.max("score").alias("score"))
        .join(visits, ["customer", "shop_id"], "left")
        .fillna({"past_events": 0, "visited_later": False})
        .filter(col("past_events") == 0)
        .select(
            "customer",
            row_number().over(rank_window).alias("pick_rank"),
            "shop_id",
            "score",
            "visited_later",
        )
        .filter(col("pick_rank") <= top_k)
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Rank shops by customer count, returning the rank as `place` and a `score` below 1."""
    inverse_counts = history.groupBy("shop_id").agg(
        (1 / (count("*") + 1)).alias("rarity")
    )
    ranked = with_row_numbers(inverse_counts, ["rarity", "shop_id"], "place")
    return ranked.select("place", "shop_id", (1 - col("rarity")).alias("score"))


def _rank_by_cooccurrence(
    history: DataFrame, customers: DataFrame, popularity: DataFrame
) -> DataFrame:
    """For each `favourite`, rank other shops by how many customers visited both and have either as their favourite."""
    pairs = lookup_join(history, customers, ["customer"], spread_by=["shop_id"]).filter(
        "shop_id != favourite"
    )
    symmetric_pairs = stack(
        lit(2), "favourite", "shop_id", "shop_id", "favourite"
    ).alias("favourite", "shop_id")
    pair_counts = pairs.select(symmetric_pairs).groupBy("favourite", "shop_id").count()
    scored = lookup_join(
        pair_counts, popularity.drop("place"), ["shop_id"], spread_by=["favourite"]
    ).select("favourite", "shop_id", (col("count") + col("score")).alias("score"))
    rank = row_number().over(
        Window.partitionBy("favourite").orderBy(desc("score"), "shop_id")
    )
    return materialize(scored.withColumn("place", rank.cast("bigint")))
