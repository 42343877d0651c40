"""Split a corpus into shards of near-equal byte size and similar metadata using a k-d tree.

All nodes at the same depth are split together, each along its widest dimension at its exact weighted median. Medians
are found by iteratively refining histograms over a table of sizes and coordinates, which avoids sorting rows and
reads the texts only once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from ordertrail.llm.arrays import find_run_bounds
from ordertrail.llm.batches import named
from ordertrail.operators.joins import lookup_join, get_rows_per_salt
from ordertrail.workspace import materialize

# An axis position is packed into one long: the coordinate in the high bits and a tiebreaker hash in the low bits.
_COORDINATE_RANGE = 1 << 19
_TIEBREAKER_BITS = 43
_HISTOGRAM_BINS = 1 << 14
# Duplicates of a text can be split across shards only if they exceed both this row count and this fraction of a shard.
_FEW_COPIES = 3
_SMALL_SHARE = 0.02


def assign_shards(
    docs: DataFrame,
    target_bytes: int | None = None,
    shards: int | None = None,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (its contiguous index within the shard).

    Pass either `target_bytes` per shard or the number of `shards`. `size` is the text's UTF-8 byte length plus one
    for a separator. A dimension's width is its range if numeric and its distinct count otherwise, both relative to
    the whole corpus. Identical texts get the same coordinates and share a shard, unless a median falls within a
    duplicate group large enough to be split. Slots are ordered by a hash of the id, which shuffles each shard
    deterministically.

    Null text is treated as empty, and a null in a dimension as a distinct value. Every row gets a slot, including
    duplicates and rows with a null id. Some shards are empty if there are too few rows. Other columns are ignored.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give a dimension, and either a positive target size or a positive number of shards"
        )
    is_numeric = [
        isinstance(docs.select(named(name)).schema[0].dataType, NumericType)
        for name in dimensions
    ]
    doc_stats = materialize(_compute_doc_stats(docs, dimensions, is_numeric))
    values = [col("values")[axis] for axis in range(len(dimensions))]
    row_count, total_bytes, mins, maxes = doc_stats.agg(
        count("*"),
        coalesce(F.sum("size"), lit(1)),
        array(*map(F.min, values)),
        array(*map(F.max, values)),
    ).first()
    shards = shards or math.ceil(total_bytes / target_bytes)

    points = materialize(
        _with_coordinates(doc_stats, mins, maxes, total_bytes / shards)
    )
    tree = _build_partition_tree(points, shards, is_numeric)
    sharded = points.select(
        "doc_id", "size", "text_crc32", tree.shard().cast("int").alias("shard")
    )
    spark = docs.sparkSession
    num_blocks = max(
        row_count / get_rows_per_salt(spark),
        8 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return _with_slots(sharded, math.ceil(num_blocks / shards))


def _compute_doc_stats(
    docs: DataFrame, dimensions: Sequence[str], is_numeric: Sequence[bool]
) -> DataFrame:
    def encode_dimension(name: str, numeric: bool) -> Column:
        value = (named(name) if numeric else xxhash64(named(name))).cast("double")
        return when(F.abs(value) < 1e300, value)

    text = coalesce("text", lit("")).cast("binary")
    return docs.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("digest"),
        array(*map(encode_dimension, dimensions, is_numeric)).alias("values"),
    )


def _with_coordinates(
    df: DataFrame, mins: Sequence[float], maxes: Sequence[float], shard_bytes: float
) -> DataFrame:
    """Add integer `coordinates` and a tiebreaker, `tie`. Duplicate texts get equal or adjacent positions."""
    text_stats = df.groupBy("digest").agg(
        F.min("values").alias("shared_values"),
        count("*").alias("copies"),
        F.sum("size").alias("bytes"),
    )
    df = lookup_join(
        df,
        materialize(text_stats.filter(col("copies") > 1)),
        ["digest"],
        "left",
        spread_by=["doc_id"],
    )

    def quantize(axis: int, low: float | None, high: float | None) -> Column:
        scaled = (coalesce("shared_values", "values")[axis] - low) / (
            high - low if high != low else 1
        )
        return coalesce(floor(scaled * (_COORDINATE_RANGE - 2)) + 1, lit(0))

    is_splittable = (col("copies") > _FEW_COPIES) & (
        col("bytes") > _SMALL_SHARE * shard_bytes
    )
    duplicate_salt = when(
        is_splittable, pmod(xxhash64("doc_id"), lit(1 << 24))
    ).otherwise(0)
    return df.select(
        "doc_id",
        "size",
        "text_crc32",
        array(*map(quantize, range(len(mins)), mins, maxes)).alias("coordinates"),
        (shiftrightunsigned("digest", 65 - _TIEBREAKER_BITS) + duplicate_salt).alias(
            "tie"
        ),
    )


def _lookup_node_value(values: Mapping[int, int], node: Column) -> Column:
    """Look up each row's node in `values`, returning null if it is missing."""
    literals = ", ".join(
        f"{values[key]}L" if key in values else "NULL"
        for key in range(1, max(values, default=1) + 1)
    )
    return try_element_at(expr(f"array({literals})").cast("array<long>"), node)


@dataclass
class _PartitionTree:
    """A k-d tree rooted at node 1, where `n` has children `2 * n` and `2 * n + 1`. Unsplit nodes route rows left."""

    shards: dict[int, range]
    depth: int = 0
    axes: dict[int, int] = field(default_factory=dict)
    cuts: dict[int, int] = field(default_factory=dict)

    def position(self, node: Column) -> Column:
        return shiftleft(
            get("coordinates", _lookup_node_value(self.axes, node).cast("int")),
            _TIEBREAKER_BITS,
        ) + col("tie")

    def node(self) -> Column:
        def select_child(node: Column, _: Column) -> Column:
            return 2 * node + when(
                self.position(node) > _lookup_node_value(self.cuts, node), 1
            ).otherwise(0)

        return aggregate(array_repeat(lit(0), self.depth), lit(1), select_child)

    def shard(self) -> Column:
        return _lookup_node_value(
            {node: shards.start for node, shards in self.shards.items()}, self.node()
        )

    def halves(self, node: int) -> tuple[range, range]:
        middle = math.ceil(len(self.shards[node]) / 2)
        return self.shards[node][:middle], self.shards[node][middle:]


def _build_partition_tree(
    points: DataFrame, shards: int, is_numeric: Sequence[bool]
) -> _PartitionTree:
    def compute_width(axis: int, numeric: bool) -> Column:
        coordinate = col("coordinates")[axis]
        return (
            F.max(coordinate) - F.min(coordinate)
            if numeric
            else approx_count_distinct(coordinate, 0.1) - 1
        )

    widths = array(*map(compute_width, range(len(is_numeric)), is_numeric))
    tree = _PartitionTree({1: range(shards)})
    root_widths = None
    while len(tree.shards) < shards:
        node_points = points.withColumn("node", tree.node())
        left_bytes = {}
        for node, size, node_widths in (
            node_points.groupBy("node").agg(F.sum("size"), widths).collect()
        ):
            root_widths = root_widths or node_widths
            left, right = tree.halves(node)
            if right:
                tree.axes[node] = int(
                    np.argmax(np.divide(node_widths, np.maximum(root_widths, 1)))
                )
                left_bytes[node] = size * len(left) / (len(left) + len(right))
        positions = node_points.select(
            "node", "size", tree.position(col("node")).alias("position")
        )
        tree.cuts.update(_find_weighted_splits(positions, left_bytes))
        children = (
            (2 * node + side, half)
            for node in tree.shards
            for side, half in enumerate(tree.halves(node))
        )
        tree.shards, tree.depth = {
            child: half for child, half in children if half
        }, tree.depth + 1
    return tree


def _find_weighted_splits(
    positions: DataFrame, left_bytes: Mapping[int, float]
) -> dict[int, int]:
    """Find each node's split position, where the cumulative size is closest to its `left_bytes` target.

    Each pass sums sizes into equal-width bins over the remaining range, then narrows to the bin containing the split.
    """
    node, position = col("node"), col("position")
    searches = {
        key: (0, _COORDINATE_RANGE << _TIEBREAKER_BITS, target)
        for key, target in left_bytes.items()
    }
    splits = {}
    while searches:
        low, high = (
            _lookup_node_value(
                {key: search[end] for key, search in searches.items()}, node
            )
            for end in (0, 1)
        )
        bin_id = floor(
            (position - low) / (high - low) * max(_HISTOGRAM_BINS // len(searches), 16)
        )
        bins = positions.filter(position.between(low, high)).groupBy(
            node, bin_id.alias("cell")
        )
        histogram = bins.agg(F.min(position), F.max(position), F.sum("size")).toArrow()
        keys, _, mins, maxes, sizes = map(
            np.asarray,
            histogram.sort_by([("node", "ascending"), ("cell", "ascending")]),
        )
        for start, end in pairwise(find_run_bounds(keys)):
            key, cumulative_bytes = int(keys[start]), np.cumsum(sizes[start:end])
            target = searches.pop(key)[2]
            split_bin = start + np.searchsorted(cumulative_bytes, target)
            target -= cumulative_bytes[split_bin - start] - sizes[split_bin]
            if mins[split_bin] < maxes[split_bin]:
                searches[key] = (int(mins[split_bin]), int(maxes[split_bin]), target)
            else:
                splits[key] = int(mins[split_bin]) - int(2 * target < sizes[split_bin])
    return splits


def _with_slots(sharded: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Number each shard's rows block by block, so that no task holds a whole shard."""
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text_crc32"), 32)
    with_block = sharded.withColumn(
        "block", shiftright(row_hash * blocks_per_shard, 32)
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - col(
        "count"
    )
    offsets = materialize(
        with_block.groupBy("shard", "block")
        .count()
        .select("shard", "block", offset.alias("before"))
    )
    row_in_block = row_number().over(
        Window.partitionBy("shard", "block").orderBy(row_hash, "doc_id", "text_crc32")
    )
    return lookup_join(
        with_block, offsets, ["shard", "block"], spread_by=["doc_id"]
    ).select(*sharded.columns, (col("before") + row_in_block - 1).alias("slot"))
