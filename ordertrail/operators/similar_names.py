"""An edit-distance join that compares only names sharing a rare substring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    row_number,
    sequence,
    substring,
    when,
)

from ordertrail.operators.joins import lookup_join
from ordertrail.workspace import materialize

_MAX_CHUNK_SIZE = 3


def fuzzy_match_names(
    queries: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return all (`query`, `name`) pairs whose Levenshtein `distance` is at most `max_distance`.

    An edit affects at most one of a name's non-overlapping chunks, so one of any `max_distance + 1` chunks must
    also appear in a matching query at a nearby offset (Qin et al., 2011). Joining on each name's rarest chunks
    therefore misses no matches and avoids generating candidates from common words such as "Kitchen".
    """
    chunks = _select_rarest_chunks(names.select("name").distinct(), max_distance)
    ngrams = _grams(queries.select("query").distinct(), max_distance)
    position_filter = F.abs(col("at") - col("query_at")) <= max_distance
    length_filter = F.abs(F.length("name") - F.length("query")) <= max_distance
    return (
        lookup_join(ngrams, chunks, ["chunk"], spread_by=["query"])
        .filter(position_filter & length_filter)
        .select("query", "name")
        .distinct()
        .withColumn("distance", levenshtein("query", "name", max_distance))
        .filter(col("distance") >= 0)
    )


def _chunk_size(length: Column, max_distance: int) -> Column:
    """Return the chunk size for a name length. The shortest names get an empty chunk, which matches any short query."""
    return greatest(
        least(floor(length / (max_distance + 1)), lit(_MAX_CHUNK_SIZE)), lit(0)
    ).cast("int")


def _explode_chunk_offsets(text_col: str, step: Column) -> Column:
    last_offset = when(col("size") == 0, 1).otherwise(
        F.length(text_col) - col("size") + 1
    )
    return explode(when(last_offset >= 1, sequence(lit(1), last_offset, step)))


def _select_rarest_chunks(names: DataFrame, max_distance: int) -> DataFrame:
    chunks = (
        names.withColumn("size", _chunk_size(F.length("name"), max_distance))
        .withColumn("at", _explode_chunk_offsets("name", greatest("size", lit(1))))
        .select("name", "at", substring("name", col("at"), col("size")).alias("chunk"))
    )
    with_counts = lookup_join(
        chunks, chunks.groupBy("chunk").count(), ["chunk"], spread_by=["name"]
    )
    rarity_rank = row_number().over(Window.partitionBy("name").orderBy("count", "at"))
    rarest_chunks = with_counts.withColumn("rarity", rarity_rank).filter(
        col("rarity") <= max_distance + 1
    )
    return materialize(rarest_chunks.select("name", "at", "chunk"))


def _grams(queries: DataFrame, max_distance: int) -> DataFrame:
    """Generate each query's n-grams for every chunk size used by names within `max_distance` of its length."""
    min_length = F.length("query") - max_distance
    max_length = F.length("query") + max_distance
    chunk_sizes = sequence(
        _chunk_size(min_length, max_distance), _chunk_size(max_length, max_distance)
    )
    return (
        queries.withColumn("size", explode(chunk_sizes))
        .withColumn("query_at", _explode_chunk_offsets("query", lit(1)))
        .select(
            "query",
            "query_at",
            substring("query", col("query_at"), col("size")).alias("chunk"),
        )
    )
