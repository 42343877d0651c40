"""Near-duplicate document clustering by the weighted Jaccard similarity of word shingles.

1. Exact duplicates are reduced to one representative, whose DartMinHash signature is split into LSH bands.
2. Each representative is linked to the smallest id in each of its LSH buckets, which avoids an all-pairs join. The
   connected components of that graph are the candidate groups, and near duplicates fall in the same group.
3. A task computes exact similarities to find the matches within a candidate group.
4. A group that is too large for one task is partitioned into blocks, and its most central text (the pivot) is
   replicated to each. Texts not connected to the pivot within their block are then compared with all texts within
   their weight bound, so no match is lost. Pages that only share a template have no such candidates and are pruned.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from ordertrail.llm.arrays import (
    get_first_indices_and_counts,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    salt_hashes,
)
from ordertrail.llm.batches import (
    list_sizes,
    build_list_array,
    map_column,
    slice_batches,
)
from ordertrail.llm.darts import compute_dart_signatures
from ordertrail.llm.words import Words
from ordertrail.operators.graphs import label_components
from ordertrail.operators.joins import lookup_join
from ordertrail.workspace import materialize

# Every text counts as at least this many shingles, which also bounds the number of texts per block.
_MIN_DOC_LOAD = 250
_EPSILON = 1e-9


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle size and LSH banding parameters.

    A shingle is a word n-gram, or the entire text if it is shorter, weighted by its frequency in the text. A pair
    with similarity `s` shares no band with probability `(1 - s ** band_rows) ** bands`: by default 0.00006 at 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6


def near_duplicate_classes(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_load: int = 500_000,
) -> DataFrame:
    """Return each `doc_id` with its `class_id` (the smallest id in its connected component) and `class_size`.

    Two texts are connected if the weighted Jaccard similarity of their shingles is at least the threshold. Text is
    lowercased and split on ASCII whitespace. Each task compares about `block_load` shingles, or up to twice that.

    Null, empty and whitespace-only texts form one class. Rows are deduplicated by `doc_id`, keeping the text with the
    greatest digest, and rows with a null id are dropped. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    texts = texts.filter(col("doc_id").isNotNull())
    with_digest = texts.withColumn("digest", _digest())
    signature_schema = "weight long, bands array<long>"
    signatures = map_column(
        with_digest,
        "text",
        partial(_compute_lsh_bands, likeness),
        signature_schema,
        ["doc_id", "digest"],
    )
    fingerprints = signatures.groupBy("doc_id").agg(
        F.max(struct("digest", "weight", "bands")).alias("print")
    )
    fingerprints = materialize(fingerprints.select("doc_id", "print.*"))
    representatives = fingerprints.groupBy("digest").agg(
        F.min(struct("doc_id", "weight", "bands")).alias("original"),
        count("*").alias("copies"),
    )
    representatives = materialize(
        representatives.select("digest", "copies", "original.*")
    )

    neighbours = lookup_join(
        texts,
        _build_candidate_groups(representatives, block_load),
        ["doc_id"],
        spread_by=["text"],
    )
    neighbours = materialize(
        neighbours.filter(col("digest") == _digest()).dropDuplicates(["doc_id"])
    )
    roots = _find_component_roots(neighbours, likeness, block_load)

    members = representatives.join(roots, "doc_id", "left").filter(
        col("root").isNotNull() | (col("copies") > 1)
    )
    members = materialize(
        members.select(
            "digest", "doc_id", "copies", coalesce("root", "doc_id").alias("root")
        )
    )
    classes = members.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    class_by_digest = lookup_join(
        members, materialize(classes), ["root"], spread_by=["doc_id"]
    )
    class_by_digest = materialize(
        class_by_digest.select("digest", "class_id", "class_size")
    )
    return lookup_join(
        fingerprints.select("doc_id", "digest"),
        class_by_digest,
        ["digest"],
        "left",
        spread_by=["doc_id"],
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def _digest() -> Column:
    return unhex(md5("text"))


def _doc_load() -> Column:
    return greatest("weight", lit(_MIN_DOC_LOAD))


def _blocks_needed(block_load: int) -> Column:
    return ceil(F.sum(_doc_load()) / block_load)


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), block_count_col)


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _build_candidate_groups(representatives: DataFrame, block_load: int) -> DataFrame:
    """Return the representatives that share an LSH bucket, with their group's `label`, `pivot` and `blocks` count."""
    doc_bands = representatives.select("doc_id", explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("first"), count("*").alias("company")
    )
    edges = lookup_join(
        doc_bands,
        materialize(buckets.filter(col("company") > 1)),
        ["band"],
        spread_by=["doc_id"],
    )
    edges = materialize(
        edges.groupBy("doc_id", "first").agg(F.sum("company").alias("company"))
    )
    labelled = materialize(
        edges.groupBy("doc_id")
        .agg(F.sum("company").alias("company"))
        .join(
            label_components(edges, "doc_id", "first").toDF("doc_id", "label"), "doc_id"
        )
        .join(representatives.select("doc_id", "digest", "weight"), "doc_id")
    )
    block_plans = labelled.groupBy("label").agg(
        max_by("doc_id", struct("company", "doc_id")).alias("pivot"),
        _blocks_needed(block_load).alias("blocks"),
    )
    return materialize(
        lookup_join(
            labelled.drop("company"),
            materialize(block_plans),
            ["label"],
            spread_by=["doc_id"],
        )
    )


def _find_component_roots(
    neighbours: DataFrame, likeness: SimilarityConfig, block_load: int
) -> DataFrame:
    """Map each `doc_id` to a `root`, the member that identifies its connected component."""

    def find_group_roots(df: DataFrame, *keys: str) -> DataFrame:
        grouped = df.select("node", "pivot", "text", "label", *keys).groupBy(
            "label", *keys
        )
        return grouped.applyInArrow(
            lambda group: _assign_group_roots(likeness, group), "node long, root long"
        )

    block_ids = when(col("doc_id") == col("pivot"), _all_block_ids("blocks")).otherwise(
        array(_block_id("blocks"))
    )
    partitioned = neighbours.select(
        "*", col("doc_id").alias("node"), explode(block_ids).alias("block")
    )
    roots = materialize(
        find_group_roots(partitioned, "block").toDF("doc_id", "root").distinct()
    )

    multi_block = neighbours.filter(col("blocks") > 1)
    if multi_block.isEmpty():
        return roots
    multi_block = materialize(
        _prune_by_weight_bound(multi_block, likeness).join(
            roots.toDF("doc_id", "node"), "doc_id"
        )
    )
    merged = label_components(
        find_group_roots(_meetings(multi_block, block_load), "block", "stray_block"),
        "node",
        "root",
    )
    return lookup_join(
        roots, merged.toDF("root", "merged"), ["root"], "left", spread_by=["doc_id"]
    ).select("doc_id", coalesce("merged", "root").alias("root"))


def _meetings(texts: DataFrame, block_load: int) -> DataFrame:
    """Replicate texts across (`block`, `stray_block`) groups for cross-block comparison.

    Each text not connected to the pivot is co-located with all texts whose weight is at most its `reach`. Blocks are
    range-partitioned by weight, so such a text probes only the first few, and usually none.
    """
    loads = texts.select("label", "weight", _doc_load().alias("load")).union(
        texts.select("label", "reach", lit(0))
    )
    histogram = loads.groupBy("label", "weight").agg(F.sum("load").alias("load"))
    weight_window = Window.partitionBy("label").orderBy("weight")
    histogram = materialize(
        histogram.withColumn("last", F.sum("load").over(weight_window) - 1)
    )

    targets = lookup_join(texts, histogram, ["label", "weight"], spread_by=["doc_id"])
    load_offset = col("last") - pmod(xxhash64("doc_id", "weight"), "load")
    targets = targets.withColumn("block", floor(load_offset / block_load))
    probe_bounds = histogram.filter(col("last") >= 0).withColumnRenamed(
        "weight", "reach"
    )
    unmatched = lookup_join(
        texts.filter("node != pivot"),
        probe_bounds,
        ["label", "reach"],
        spread_by=["doc_id"],
    )
    probes = unmatched.withColumn(
        "block", explode(sequence(lit(0), floor(col("last") / block_load)))
    )

    block_plans = materialize(
        probes.groupBy("label", "block").agg(
            _blocks_needed(block_load).alias("stray_blocks")
        )
    )
    targets, probes = (
        lookup_join(side, block_plans, ["label", "block"], spread_by=["doc_id"])
        for side in (targets, probes)
    )
    return probes.withColumn("stray_block", _block_id("stray_blocks")).unionByName(
        targets.withColumn("stray_block", explode(_all_block_ids("stray_blocks")))
    )


def _max_partner_weight(
    weight: Column | np.ndarray, shared: Column | np.ndarray, threshold: float
) -> Column | np.ndarray:
    """Return the maximum weight of a matching text, given that at most `shared` of `weight` occurs in other texts."""
    return shared / threshold + shared - weight


def _prune_by_weight_bound(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Drop texts with too many unshared shingles to match any other, and add `reach`, the maximum weight of a match."""
    shingled = map_column(
        texts,
        "text",
        lambda batch: [_hash_shingle_occurrences(likeness, batch)],
        "units array<long>",
        ["doc_id"],
    )
    unshared_counts = (
        shingled.select("doc_id", explode("units").alias("unit"))
        .groupBy("unit")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    shared = col("weight") - coalesce("unshared", lit(0))
    return (
        texts.join(unshared_counts, "doc_id", "left")
        .filter(shared >= likeness.threshold * col("weight") - _EPSILON)
        .withColumn(
            "reach",
            F.round(
                _max_partner_weight(col("weight"), shared, likeness.threshold)
            ).cast("long"),
        )
    )


def _compute_shingles(
    likeness: SimilarityConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, weights and text indices of each text's distinct shingles, ordered by text."""
    words = Words.verbatim(pc.utf8_lower(texts))
    hashes = words.grams(likeness.shingle_words)
    is_shingle = words.remaining() >= likeness.shingle_words
    short_indices = np.flatnonzero(
        (words.counts > 0) & (words.counts < likeness.shingle_words)
    )
    starts = words.first[short_indices]
    counts = words.counts[short_indices]
    positional_hashes = salt_hashes(
        words.hashes[concat_ranges(starts, counts)], concat_ranges(0, counts)
    )
    hashes[starts], is_shingle[starts] = (
        np.add.reduceat(positional_hashes, counts_to_offsets(counts)[:-1]),
        True,
    )
    hashes = hashes[is_shingle]
    text_indices = words.owner[is_shingle]
    first_indices, weights = get_first_indices_and_counts(
        salt_hashes(hashes, text_indices)
    )
    is_first = first_indices == np.arange(len(hashes))
    return hashes[is_first], weights[is_first], text_indices[is_first]


def _compute_lsh_bands(likeness: SimilarityConfig, texts: pa.Array) -> list:
    hashes, weights, text_indices = _compute_shingles(likeness, texts)
    n_hashes = likeness.bands * likeness.band_rows
    signatures = salt_hashes(
        compute_dart_signatures(hashes, weights, text_indices, len(texts), n_hashes),
        np.arange(n_hashes),
    )
    bands = signatures.reshape(-1, likeness.band_rows).sum(axis=1).view(np.int64)
    total_weights = np.bincount(text_indices, weights, len(texts)).astype(np.int64)
    return [
        total_weights,
        build_list_array(bands, np.arange(len(texts) + 1) * likeness.bands),
    ]


def _hash_shingle_occurrences(
    likeness: SimilarityConfig, texts: pa.Array
) -> pa.ListArray:
    """Hash each shingle occurrence separately, so the sets' Jaccard similarity equals the texts' weighted Jaccard."""
    hashes, weights, text_indices = _compute_shingles(likeness, texts)
    occurrences = salt_hashes(np.repeat(hashes, weights), concat_ranges(0, weights))
    return build_list_array(
        occurrences.view(np.int64),
        counts_to_offsets(
            np.bincount(text_indices, weights, len(texts)).astype(np.int64)
        ),
    )


def _assign_group_roots(likeness: SimilarityConfig, group: pa.Table) -> pa.Table:
    """Assign each node in a group the `root` of its component. The pivot is always the root of its own component."""
    batches = slice_batches(group.select(["text"]).to_batches(), "text")
    shingle_sets = pa.concat_arrays(
        [_hash_shingle_occurrences(likeness, batch["text"]) for batch in batches]
    )
    nodes = group["node"].to_numpy()
    pivot_first = np.argsort(nodes != group["pivot"].to_numpy(), kind="stable")
    return pa.table(
        {
            "node": nodes,
            "root": nodes[
                _find_connected_components(
                    shingle_sets, likeness.threshold, pivot_first
                )
            ],
        }
    )


def _find_connected_components(
    sets: pa.ListArray, threshold: float, order: np.ndarray
) -> np.ndarray:
    """Return each set's root: the index of the member of its connected component that comes first in `order`.

    Each new member is compared only with unvisited sets, so sets already in the same component are not compared
    again. Sets that overlap too little with the union of all the others are pruned before any comparison.
    """
    sizes = list_sizes(sets)
    set_ids = counts_to_group_ids(sizes)
    element_ids, frequencies = get_first_indices_and_counts(sets.flatten().to_numpy())
    shared = np.bincount(set_ids[frequencies > 1], minlength=len(sets))
    unvisited = shared >= threshold * sizes - _EPSILON
    unvisited &= np.round(_max_partner_weight(sizes, shared, threshold)) >= sizes.min(
        where=unvisited, initial=sizes.max()
    )
    is_relevant = (frequencies > 1) & unvisited[set_ids]
    in_member = np.zeros(len(element_ids), bool)
    set_ids = set_ids[is_relevant]
    element_ids = element_ids[is_relevant]
    offsets = np.searchsorted(set_ids, np.arange(len(sets) + 1))
    active_set_ids = set_ids
    active_element_ids = element_ids
    roots = np.arange(len(sets))
    for root in order:
        stack = [root] if unvisited[root] else []
        unvisited[root] = False
        while stack and unvisited.any():
            member = stack.pop()
            is_active = unvisited[active_set_ids]
            active_set_ids = active_set_ids[is_active]
            active_element_ids = active_element_ids[is_active]
            member_elements = element_ids[offsets[member] : offsets[member + 1]]
            in_member[member_elements] = True
            overlaps = np.bincount(
                active_set_ids[in_member[active_element_ids]], minlength=len(sets)
            )
            in_member[member_elements] = False
            matches = np.flatnonzero(
                unvisited
                & (
                    overlaps
                    >= threshold * (sizes + sizes[member] - overlaps) - _EPSILON
                )
            )
            roots[matches], unvisited[matches] = root, False
            stack.extend(matches)
    return roots
