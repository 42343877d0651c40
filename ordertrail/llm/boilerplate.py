"""Remove boilerplate lines shared across many sites, using only built-in DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ordertrail.llm.batches import named
from ordertrail.operators.joins import lookup_join
from ordertrail.workspace import materialize

_WHITESPACE = " \t\v\f\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STANDARD_ERRORS = 6
# A reprint is frequent lines plus at most a byline, limited to this character count and this fraction of its text.
_BYLINE_CHARACTERS = 60
_BYLINE_SHARE = 0.1


def remove_boilerplate(
    docs_df: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    sketch_bits: int = 9,
    keep: Sequence[str] = ("doc_id",),
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites from each `text`.

    Lines are split on line feeds and trimmed for comparison. Blank lines are preserved, as are lines repeated only
    within one site. Returns the `keep` columns, the cleaned `text`, `n_lines` and `n_removed`.

    By default, an article reprinted by enough sites is removed from all of them. With `spare_copies`, a document is a
    reprint if cleaning would leave no more than a byline: at most 60 characters and 10% of its text. Reprints keep
    their body, so near-duplicate removal can retain one copy, and lose only footers found on mostly original pages of
    at least `min_sites` sites. The option does not affect other documents.

    Every input row produces an output row, including duplicates and rows with a null `doc_id`. Null text stays null
    and, like empty text, has zero lines. A null site does not count toward `min_sites`, but its documents are still
    cleaned. Other columns are ignored, and a result column replaces a `keep` column of the same name.
    """
    passthrough_cols = [
        name for name in keep if name.lower() not in ("text", "n_lines", "n_removed")
    ]
    # Rows with the same id and text have the same lines removed, so they can share a join key.
    join_keys = [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64("text").alias("version"),
    ]
    lines_df = materialize(
        _hash_lines(docs_df.select(*join_keys, named(site_col).alias("site"), "text"))
    )

    occurrences_df = _find_line_occurrences(
        lines_df, find_frequent_lines(lines_df, min_sites, sketch_bits)
    )
    if spare_copies:
        occurrences_df = _exclude_reprinted_bodies(
            materialize(occurrences_df), min_sites, sketch_bits
        )
    removals_df = materialize(
        occurrences_df.groupBy("id", "version").agg(
            collect_set("number").alias("dropped")
        )
    )
    keyed_df = docs_df.select(
        *join_keys,
        "text",
        struct(*map(named, passthrough_cols)).alias("kept"),
        named(site_col).alias("site"),
    )
    n_lines = when(col("text") != "", array_size(split("text", "\n"))).otherwise(0)
    return lookup_join(
        keyed_df, removals_df, ["id", "version"], "left", spread_by=["site"]
    ).select(
        "kept.*",
        when(col("dropped").isNull(), col("text"))
        .otherwise(_remove_lines("text", "dropped"))
        .alias("text"),
        n_lines.cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_removed"),
    )


def find_frequent_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the `line` hashes with at least `min_sites` distinct `site` values.

    Each task builds one HyperLogLog sketch of sites per line, with at most 2 ** `sketch_bits` registers, and the
    aggregation merges the sketches. Only lines whose estimate is near the threshold are then counted exactly.
    """
    margin = max(
        1,
        math.ceil(
            min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
        ),
    )
    sketches_df = lines_df.groupBy("line").agg(
        hll_sketch_agg(col("site").cast("string"), sketch_bits).alias("sites")
    )
    estimates_df = sketches_df.withColumn("sites", hll_sketch_estimate("sites"))
    candidates_df = materialize(estimates_df.filter(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") > min_sites + margin
    verified_df = (
        _find_line_occurrences(
            lines_df, candidates_df.filter(~is_above_margin).select("line")
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return materialize(
        candidates_df.filter(is_above_margin).unionByName(verified_df).select("line")
    )


def _hash_lines(docs_df: DataFrame) -> DataFrame:
    """Return each non-blank line's `number`, hash (`line`) and `size`, plus the document total as `text_size`."""
    line_sizes = transform(
        split("text", "\n"), lambda line: length(btrim(line, lit(_WHITESPACE)))
    )
    # Expressions selected alongside an explode are re-evaluated for every line, so compute the text size first.
    sized_df = docs_df.withColumn(
        "text_size", aggregate(line_sizes, lit(0), lambda total, size: total + size)
    )
    exploded_df = sized_df.select(
        "*", posexplode(split("text", "\n")).alias("number", "line")
    ).drop("text")
    trimmed_df = exploded_df.withColumn("line", btrim("line", lit(_WHITESPACE))).filter(
        col("line") != ""
    )
    return trimmed_df.withColumns({"size": length("line"), "line": unhex(md5("line"))})


def _remove_lines(text_col: str, line_numbers_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), line_numbers_col
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    # As a separate column, the split would be inlined into a downstream filter and re-evaluated for every line.
    return transform(array(split(text_col, "\n")), join_remaining_lines)[0]


def _find_line_occurrences(lines_df: DataFrame, line_hashes_df: DataFrame) -> DataFrame:
    return lookup_join(
        lines_df, line_hashes_df, ["line"], "left_semi", spread_by=["id", "number"]
    )


def _exclude_reprinted_bodies(
    occurrences_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return all frequent line occurrences in non-reprints, and only footer occurrences in reprints."""
    page_keys = ["id", "version"]
    page_sizes_df = materialize(
        occurrences_df.select(*page_keys, "text_size", "number", "size")
        .distinct()
        .groupBy(*page_keys, "text_size")
        .agg((col("text_size") - F.sum("size")).alias("own"))
    )

    def filter_by_page(condition: Column) -> DataFrame:
        pages_df = materialize(page_sizes_df.filter(condition).select(*page_keys))
        return lookup_join(
            occurrences_df,
            pages_df,
            page_keys,
            "left_semi",
            spread_by=["site", "number"],
        )

    is_reprint = col("own") <= least(
        lit(_BYLINE_CHARACTERS), _BYLINE_SHARE * col("text_size")
    )
    # Edited copies must not cause an article's body to be classified as a footer, or no complete copy would remain.
    footers_df = find_frequent_lines(
        filter_by_page(col("own") >= col("text_size") / 2), min_sites, sketch_bits
    )
    return filter_by_page(~is_reprint).unionByName(
        _find_line_occurrences(filter_by_page(is_reprint), footers_df)
    )
