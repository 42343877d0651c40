"""Exact top-k similarity search between groups, using the Jaccard index of their members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
    xxhash64,
)

from ordertrail.operators.joins import lookup_join, self_join_within_groups
from ordertrail.workspace import materialize


def find_top_overlaps(
    memberships: DataFrame, top_k: int, degree_threshold: int = 256
) -> DataFrame:
    """Return the `top_k` overlapping `other` groups for each `group`, with `rank`, `shared` and `jaccard`.

    A low-degree `member` is in fewer than `degree_threshold` groups, which bounds the pairs it generates. A
    high-degree member, such as the guest number, would effectively cross join all groups. To avoid this, groups
    with the same high-degree members form an equivalence class, and those members are counted per class pair.
    Among a class's groups that share no other members with a given group, the smallest score highest, so only
    they can be in its top k.
    """
    members = materialize(memberships.select("member", "group").distinct())
    high_degree_members = materialize(
        members.groupBy("member").count().filter(col("count") >= degree_threshold)
    )
    members = lookup_join(
        members, high_degree_members, ["member"], "left", spread_by=["group"]
    ).select("member", "group", col("count").isNotNull().alias("roams"))
    groups = _assign_group_classes(members)
    smallest_groups = _smallest_groups_per_class(groups, top_k + 1)
    class_overlaps = _count_shared_high_degree_members(
        members, smallest_groups.filter(col("place") == 1)
    )

    other_groups = smallest_groups.select(
        col("group").alias("other"), col("class").alias("other_class")
    )
    high_degree_pairs = lookup_join(
        groups, class_overlaps, ["class"], spread_by=["group"]
    )
    high_degree_pairs = lookup_join(
        high_degree_pairs, other_groups, ["other_class"], spread_by=["group"]
    )
    candidates = (
        _build_low_degree_pairs(members)
        .unionByName(
            high_degree_pairs.select("group", "other", lit(0).alias("ordinary"))
        )
        .filter(col("group") != col("other"))
        .groupBy("group", "other")
        .agg(F.sum("ordinary").alias("ordinary"))
    )
    return _select_top_candidates(
        materialize(candidates), groups, class_overlaps, top_k
    )


def _assign_group_classes(members: DataFrame) -> DataFrame:
    """Compute each group's `size` and `class`, a 128-bit digest of its set of high-degree members."""
    hashes = [
        bit_xor(when(col("roams"), xxhash64(lit(seed), "member")).otherwise(0))
        for seed in (1, 2)
    ]
    return materialize(
        members.groupBy("group").agg(
            count("*").alias("size"), array(*hashes).alias("class")
        )
    )


def _smallest_groups_per_class(groups: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` smallest groups per class, ranked in `place`. Tasks shuffle only their local top rows."""
    size_rank = row_number().over(Window.partitionBy("class").orderBy("size", "group"))
    return materialize(
        groups.withColumn("place", size_rank).filter(col("place") <= limit)
    )


def _count_shared_high_degree_members(
    members: DataFrame, class_representatives: DataFrame
) -> DataFrame:
    """Count the high-degree members shared by each pair of classes, as `roamers`."""
    class_members = (
        members.filter("roams")
        .join(class_representatives, "group")
        .select("member", "class")
    )
    pairs = self_join_within_groups(
        materialize(class_members), ["member"], "class", "other_class"
    )
    return materialize(
        pairs.groupBy("class", "other_class").agg(count("*").alias("roamers"))
    )


def _build_low_degree_pairs(members: DataFrame) -> DataFrame:
    groups_by_member = (
        members.filter(~col("roams"))
        .groupBy("member")
        .agg(collect_list("group").alias("groups"))
    )
    exploded = groups_by_member.select("groups", explode("groups").alias("group"))
    return exploded.select(
        "group", explode("groups").alias("other"), lit(1).alias("ordinary")
    )


def _select_top_candidates(
    candidates: DataFrame, groups: DataFrame, class_overlaps: DataFrame, top_k: int
) -> DataFrame:
    pairs = lookup_join(candidates, groups, ["group"], spread_by=["other"])
    pairs = lookup_join(
        pairs,
        groups.toDF("other", "other_size", "other_class"),
        ["other"],
        spread_by=["group"],
    )
    overlap = col("ordinary") + coalesce("roamers", lit(0))
    rank_window = Window.partitionBy("group").orderBy(desc("jaccard"), "other")
    return (
        lookup_join(
            pairs,
            class_overlaps,
            ["class", "other_class"],
            "left",
            spread_by=["group", "other"],
        )
        .withColumns(
            {
                "shared": overlap,
                "jaccard": overlap / (col("size") + col("other_size") - overlap),
            }
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_k)
        .select("group", "rank", "other", "shared", "jaccard")
    )
