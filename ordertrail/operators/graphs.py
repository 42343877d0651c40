"""Connected components and PageRank, implemented with iterative joins and aggregations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from ordertrail.operators.joins import lookup_join
from ordertrail.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 10


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Group members that are connected by shared links, directly or transitively.

    `memberships` has `member` and `link` columns; null links create no edges. Returns each `member` with
    `group_id` (the smallest member of its component) and `group_size`.
    """
    memberships = materialize(memberships.select("member", "link").distinct())
    # Model a link with n members as a star (n - 1 edges to its smallest member) to avoid generating all pairs.
    linked = memberships.filter(col("link").isNotNull())
    centres = linked.groupBy("link").agg(
        F.min("member").alias("centre"), F.count("*").alias("members")
    )
    star_edges = lookup_join(
        linked, centres.filter(col("members") > 1), ["link"], spread_by=["member"]
    )
    labels = label_components(star_edges, "member", "centre")

    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = lookup_join(
        labels, components, ["label"], spread_by=["node"]
    ).withColumnRenamed("node", "member")
    return (
        memberships.select("member")
        .distinct()
        .join(assignments, "member", "left")
        .withColumn("group_id", coalesce("group_id", "member"))
        .fillna({"group_size": 1})
        .select("member", "group_id", "group_size")
    )


def _build_undirected_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct undirected edges between two columns, normalised so that `a` < `b`."""
    edges = pairs.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return materialize(edges.filter(col("a") != col("b")).distinct())


def label_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Assign each `node` that has a neighbour a `label` that uniquely identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the
    lowest hash among itself and its neighbours. Each iteration shrinks the graph by a constant factor
    regardless of topology, so even long chains converge in a logarithmic number of iterations.
    """
    edges = _build_undirected_edges(pairs, src_col, dst_col)
    label_maps = []
    for seed in count():
        label_maps.append(materialize(_min_neighbour_labels(edges, seed)))
        for endpoint in ("a", "b"):
            labelled = lookup_join(
                edges,
                label_maps[-1].toDF(endpoint, "label"),
                [endpoint],
                spread_by=["a", "b"],
            )
            edges = labelled.withColumn(endpoint, col("label")).select("a", "b")
        edges = _build_undirected_edges(edges, "a", "b")
        if edges.isEmpty():
            break
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        relabelled = lookup_join(
            label_map,
            labels.toDF("label", "later_label"),
            ["label"],
            "left",
            spread_by=["node"],
        )
        labels = materialize(
            relabelled.select("node", coalesce("later_label", "label").alias("label"))
        )
    return labels


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("draw"), col(node_col).alias("label")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(priority("a"), priority("b")).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["label"].alias("label"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from `edges` with `source`, `target` and `weight`.

    Uniformly distributed rank, from teleportation and dangling nodes, is held by a virtual node with a null ID
    whose rank is added to every real node. Each iteration is then a single join and sum, with no global
    total to collect between iterations.
    """
    nodes = materialize(nodes.select("node"))
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = materialize(_build_transitions(nodes, edges, damping, uniform_prob))

    virtual_node = array(lit(None).cast(nodes.schema["node"].dataType))
    ranks = nodes.sparkSession.range(1).select(
        virtual_node.alias("source"), lit(uniform_prob).alias("amount")
    )
    incoming_rank = F.sum(col("amount") * col("share"))
    for iteration in range(1, iterations + 1):
        ranks = (
            transitions.join(ranks, "source")
            .groupBy("target")
            .agg(incoming_rank)
            .toDF("source", "amount")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = materialize(ranks)

    ranks = ranks.select(get("source", 0).alias("node"), "amount")
    uniform_rank = ranks.filter(col("node").isNull()).agg(F.sum("amount")).scalar()
    score = coalesce("amount", lit(0.0)) + uniform_rank
    return nodes.join(ranks, "node", "left").select("node", score.alias("score"))


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the transition matrix: the `share` of its rank that each `source` sends to each `target` per iteration."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = lookup_join(
        edges, out_weights, ["source"], spread_by=["target"]
    ).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    teleport_prob = when(col("outgoing").isNull(), uniform_prob).otherwise(
        (1 - damping) * uniform_prob
    )
    teleports = (
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select("source", teleport_prob.alias("share"))
    )
    # The virtual node's transitions are the sum over all nodes. Wrapping IDs in arrays makes the join null-safe.
    return (
        edge_transitions.unionByName(teleports, allowMissingColumns=True)
        .groupingSets([["source", "target"], ["target"]], "source", "target")
        .agg(F.sum("share").alias("share"))
        .select(
            array("source").alias("source"), array("target").alias("target"), "share"
        )
    )
