"""Jobs that run the corpus operators on a directory of tables, each returning one summary row per document.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `labels` (doc_id, quality), each stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
)

from ordertrail.llm import bpe
from ordertrail.llm.boilerplate import remove_boilerplate
from ordertrail.llm.decontamination import find_leaks
from ordertrail.llm.html_text import extract_text
from ordertrail.llm.licenses import scan_licenses
from ordertrail.llm.near_duplicates import near_duplicate_classes
from ordertrail.llm.personal_data import RULE_KINDS, find_personal_data
from ordertrail.llm.quality import fit_line_model, evaluate_quality
from ordertrail.llm.sharding import assign_shards
from ordertrail.llm.substrings import remove_repeats
from ordertrail.storage import join


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in each document, and count and digest the part that rules find."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            array_size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, RULE_KINDS),
        _sha256(format_spans(rule_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (array_size("spans") - array_size(rule_spans))
        .cast("long")
        .alias("n_discovered"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each web page as plain text."""
    return extract_text(
        read_corpus_table(spark, data_dir, "pages"), keep=["page_id", "url"]
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and hash the remaining words."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(normalized_text).alias("kept_sha256"),
        array_size("repeats").alias("n_repeats"),
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and a slot within it, balancing the shards by size in bytes."""
    return assign_shards(read_corpus_table(spark, data_dir), shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line-level content classifier on the labelled documents and use it to decide which documents to keep."""
    docs = read_corpus_table(spark, data_dir)
    return evaluate_quality(
        docs, fit_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and minimum edit distance."""
    docs = read_corpus_table(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).groupBy(
        col("doc_id").alias("leaking")
    )
    item_ids = sort_array(collect_list("item_id")).alias("item_ids")
    leaks = leaks.agg(item_ids, F.min("distance").alias("min_distance"))
    return (
        docs.select("doc_id")
        .join(leaks, col("doc_id").eqNullSafe(col("leaking")), "left")
        .select(
            "doc_id",
            col("min_distance").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            "min_distance",
        )
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put each document into its class of near duplicates, of which the first is kept."""
    clusters = near_duplicate_classes(read_corpus_table(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best-matching license for each document, along with all detected licenses."""
    best_match = array_max(
        transform("licenses", lambda match: struct(match.score, match.alias("found")))
    )["found"]
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "family", "score")),
        "licenses",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash the token ids and decoded bytes."""
    return bpe.round_trip(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256("bytes").alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0)).alias("end_offset"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by ten or more sources, and return each document's remaining text."""
    return remove_boilerplate(read_corpus_table(spark, data_dir))


JOBS = {
    job.__name__: job
    for job in (
        personal_data_spans,
        page_texts,
        substring_dedup,
        shard_assignment,
        quality_verdicts,
        benchmark_leaks,
        near_dedup,
        license_scan,
        bpe_round_trip,
        line_dedup,
    )
}
