"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large baskets with thirty items in common would produce a
billion itemsets. This module uses a level-wise (Apriori) search instead, extending only frequent itemsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ordertrail.operators.columns import union_by_name
from ordertrail.operators.joins import lookup_join, self_join_within_groups
from ordertrail.workspace import materialize


def frequent_sets(
    basket_items: DataFrame, min_baskets: int, max_size: int, wide_threshold: int = 64
) -> DataFrame:
    """Return the itemsets of 2 to `max_size` items that occur in at least `min_baskets` baskets.

    `basket_items` must have distinct (`basket`, `item`) rows and is scanned several times. The result has the
    sorted `items`, their support count in `baskets`, and each item's own support count in `item_baskets`.

    Up to `min_baskets - 1` of the widest baskets with at least `wide_threshold` items are excluded from
    candidate generation. Every frequent itemset must therefore also occur in a remaining basket. Candidates
    are then matched against the excluded baskets, so the counts are exact.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("item_baskets"))
    frequent_items = item_counts.filter(col("item_baskets") >= min_baskets)
    item_codes = materialize(
        frequent_items.withColumn("code", monotonically_increasing_id())
    )
    encoded = lookup_join(
        basket_items, item_codes, ["item"], spread_by=["basket"]
    ).select("basket", "code")

    exploded = _count_itemsets_by_level(
        encoded, min_baskets, max_size, wide_threshold
    ).withColumn("code", explode("codes"))
    return (
        lookup_join(exploded, item_codes, ["code"], spread_by=["codes"])
        .groupBy("codes", "baskets")
        .agg(sort_array(collect_list(struct("item", "item_baskets"))).alias("members"))
        .select(col("members.item").alias("items"), "baskets", "members.item_baskets")
    )


def _count_itemsets_by_level(
    encoded: DataFrame, min_baskets: int, max_size: int, wide_threshold: int
) -> DataFrame:
    """Return the item `codes` and support count (`baskets`) of each frequent itemset."""
    basket_sizes = (
        encoded.groupBy("basket").count().filter(col("count") >= wide_threshold)
    )
    wide_baskets = materialize(
        basket_sizes.orderBy(desc("count"), "basket")
        .limit(min_baskets - 1)
        .select("basket")
    )
    num_wide_baskets = wide_baskets.count()
    narrow_items = lookup_join(
        encoded, wide_baskets, ["basket"], "left_anti", spread_by=["code"]
    )
    wide_items = lookup_join(
        encoded, wide_baskets, ["basket"], "left_semi", spread_by=["code"]
    )

    narrow_sets = materialize(
        narrow_items.select("basket", array("code").alias("codes"))
    )
    wide_sets = wide_items.select("basket", array("code").alias("codes"))
    levels = []
    for size in range(2, max_size + 1):
        narrow_sets = _generate_candidates(narrow_sets, size)
        counts = narrow_sets.groupBy("codes").agg(count("*").alias("baskets"))
        if num_wide_baskets:
            candidates = materialize(
                counts.filter(col("baskets") >= min_baskets - num_wide_baskets)
            )
            wide_sets = _match_candidates_to_baskets(
                wide_items, wide_sets, candidates, size
            )
            partial_counts = candidates.unionByName(
                wide_sets.select("codes", lit(1).alias("baskets"))
            )
            counts = partial_counts.groupBy("codes").agg(
                F.sum("baskets").alias("baskets")
            )
        frequent = materialize(counts.filter(col("baskets") >= min_baskets))
        levels.append(frequent)
        if size < max_size:
            narrow_sets = materialize(
                lookup_join(
                    narrow_sets, frequent, ["codes"], "left_semi", spread_by=["basket"]
                )
            )
    return union_by_name(levels)


def _generate_candidates(occurrences: DataFrame, size: int) -> DataFrame:
    """Generate candidates of `size` items by joining a basket's frequent itemsets that differ only in the last item."""
    prefix = F.slice("codes", 1, size - 2).alias("stem")
    suffix = element_at("codes", -1).alias("first")
    pairs = self_join_within_groups(
        occurrences.select("basket", prefix, suffix),
        ["basket", "stem"],
        "first",
        "second",
    )
    return pairs.filter("first < second").select(
        "basket", concat("stem", array("first", "second")).alias("codes")
    )


def _match_candidates_to_baskets(
    baskets: DataFrame, prev_level: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    """Match each candidate to the baskets that contain its last item and have its prefix in `prev_level`."""
    split = candidates.withColumns(
        {"stem": F.slice("codes", 1, size - 1), "code": element_at("codes", -1)}
    )
    prefix_matches = lookup_join(
        split,
        prev_level.withColumnRenamed("codes", "stem"),
        ["stem"],
        spread_by=["code"],
    )
    full_matches = lookup_join(
        prefix_matches, baskets, ["basket", "code"], "left_semi", spread_by=["codes"]
    )
    return materialize(full_matches.select("basket", "codes"))
