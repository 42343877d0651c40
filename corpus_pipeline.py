"""Corpus preprocessing pipeline: quality filtering, line dedup, near dedup, decontamination and tokenization.

Each stage reads the previous stage's output from a Parquet table in the shared checkpoint directory, so losing an
executor never recomputes an earlier stage. Every stage except the last preserves its input columns, regardless of
their names. Empty input produces empty output in every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    length,
    lit,
    max_by,
    md5,
    struct,
)

from ordertrail.llm import bpe
from ordertrail.llm.batches import named
from ordertrail.llm.boilerplate import remove_boilerplate
from ordertrail.llm.decontamination import find_leaks
from ordertrail.llm.jobs import read_corpus_table
from ordertrail.llm.near_duplicates import near_duplicate_classes
from ordertrail.llm.quality import fit_line_model, evaluate_quality
from ordertrail.operators.joins import lookup_join
from ordertrail.storage import join
from ordertrail.workspace import materialize, resolve_output_folder, scratch_scope


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules, evaluated per row. Null and empty texts are dropped.

    The line model is trained on the `documents` and `labels` tables in `sf_dir`.
    """
    model = fit_line_model(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return _unpack_columns(
        evaluate_quality(_pack_columns(docs), model, keep=["text", "others"]).filter(
            "kept"
        ),
        docs,
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate, drop rows left blank, and recompute `n_chars` if present.

    A document republished on many sites is not treated as boilerplate. The next stage deduplicates its copies.
    """
    cleaned = remove_boilerplate(
        _pack_columns(docs, "doc_id", "source"), keep=["others"], spare_copies=True
    )
    non_blank = _unpack_columns(cleaned.filter(col("text").rlike(r"\S")), docs)
    return (
        non_blank.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else non_blank
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` of each class of near duplicates. Null and empty texts are one class.

    Rows without an id go, and of rows that share one, one stays.
    """
    near_duplicates = near_duplicate_classes(docs).filter(
        col("doc_id") != col("class_id")
    )
    retained = _filter_by_doc_id(
        docs.filter(col("doc_id").isNotNull()), near_duplicates
    )
    # Shuffle the text only for rows with duplicate ids.
    duplicate_ids = materialize(docs.groupBy("doc_id").count().filter(col("count") > 1))
    if duplicate_ids.isEmpty():
        return retained
    versions = _pack_columns(
        _filter_by_doc_id(retained, duplicate_ids, how="left_semi"), "doc_id"
    ).groupBy("doc_id")
    deduped = versions.agg(
        max_by(struct("text", "others"), md5(coalesce("text", lit("")))).alias("row")
    )
    return _filter_by_doc_id(retained, duplicate_ids).union(
        _unpack_columns(deduped.select("row.*"), docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts never match.

    Rows with the same id, including a null id, are kept or dropped as a group.
    """
    return _filter_by_doc_id(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, token `ids` and round-trip check. Null text is treated as empty."""
    text = coalesce("text", lit(""))
    encoded = bpe.round_trip(
        docs.select("doc_id", "text", md5(text).alias("digest")),
        keep=["doc_id", "digest"],
    )
    return encoded.select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        "ids",
        (md5("bytes") == col("digest")).alias("round_trip_ok"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to `output_dir/<stage name>`."""
    docs = read_corpus_table(spark, sf_dir)
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(join(output_root, name))
        docs = spark.read.parquet(join(output_root, name))
    return docs


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `text` and `required_cols`, and pack every column but `text` into a struct to avoid name collisions."""
    return docs.select(
        "text",
        *required_cols,
        struct(*map(named, docs.drop("text").columns)).alias("others"),
    )


def _unpack_columns(packed_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(
        *map(named, reference_df.columns)
    )


def _filter_by_doc_id(
    docs: DataFrame, doc_ids: DataFrame, how: str = "left_anti"
) -> DataFrame:
    """Anti join (default) or semi join `docs` to `doc_ids`. Wrapping the join key in a struct makes it null-safe."""
    key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    keyed = _pack_columns(docs, "doc_id").select("text", "others", key)
    return _unpack_columns(
        lookup_join(
            keyed, materialize(doc_ids.select(key)), ["key"], how, spread_by=["text"]
        ),
        docs,
    )
