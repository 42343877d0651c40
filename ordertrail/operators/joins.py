"""Skew-aware joins between a large table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from ordertrail.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.ordertrail.join.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.ordertrail.join.rowsPerSalt"

_DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024
_DEFAULT_ROWS_PER_SALT = 250_000
_MAX_SALTED_KEYS = 100_000
_SAMPLE_ROWS_PER_SALT = 2_500


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the target maximum number of rows per task for a single key."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size of `df` is within the broadcast threshold.

    If the plan's file size estimate exceeds the threshold, the data is not scanned. Otherwise the rows are
    measured, because millions of rows can compress to a few megabytes on disk.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    plan_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return plan_bytes <= threshold and _estimate_memory_bytes(df) <= threshold


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate size as eight bytes per row and per value, plus the length of string, binary and nested values."""
    col_names = [f"_{index}" for index in range(len(df.columns))]
    size_exprs = [f"{8 * (len(col_names) + 1)}L"] + [
        f"coalesce(octet_length(cast({name} AS string)), 0)"
        for name, field in zip(col_names, df.schema, strict=True)
        if isinstance(field.dataType, (StringType, BinaryType))
        or not isinstance(field.dataType, AtomicType)
    ]
    return (
        df.toDF(*col_names).selectExpr(f"sum({' + '.join(size_exprs)})").collect()[0][0]
        or 0
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("seq",),
    rows_per_key: Callable[[], DataFrame] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Perform a skew-aware `df.join(lookup, keys, how)`. Supports inner, left, semi and anti joins.

    `lookup` is broadcast if it fits the threshold. If only `df` fits, it is too small for skew to matter.
    Otherwise, hot keys are detected by sampling `df` and salted in proportion to their row counts, and only
    their lookup rows are replicated. For joins that fan out, pass `rows_per_key`, which returns the keys with
    an estimated output row `count`. It affects only load balancing, never the result.

    Adaptive query execution is not sufficient here: it does not split a skewed join whose other side is an
    aggregate on the join key, as most lookups are.

    The salt is a hash of the `spread_by` columns, which should vary within a key, so retries are deterministic.

    With `distinct`, `df` is deduplicated in the join's own shuffle. This avoids a second shuffle but sends all
    duplicates of a row to one task. If a row can be heavily duplicated, call `distinct()` beforehand instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    keys = list(keys)
    unsalted = df.distinct() if distinct else df
    if fits_broadcast(lookup):
        return unsalted.join(broadcast(lookup), keys, how)
    if rows_per_key is None and fits_broadcast(df):
        return unsalted.join(lookup, keys, how)

    key_hash = xxhash64(*keys).alias("_key_hash")
    key_counts = (
        rows_per_key() if rows_per_key else estimate_key_counts(df.select(*keys))
    )
    # Materialize the hot keys so that both sides of the join use the same sample.
    hot_keys = broadcast(
        materialize(_salts_per_hot_key(key_counts.select(key_hash, "count")))
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt_counts(side: DataFrame) -> DataFrame:
        return side.select("*", key_hash).join(hot_keys, "_key_hash", "left")

    salted = with_salt_counts(df).select(
        *df.columns, pmod(xxhash64(*spread_by), num_salts).alias("_salt")
    )
    if distinct:
        salted = salted.repartition(*keys, "_salt").distinct()
    replicated = with_salt_counts(lookup).select(
        *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def self_join_within_groups(
    df: DataFrame, keys: Sequence[str], member_col: str, other_col: str
) -> DataFrame:
    """Return all (`member_col`, `other_col`) pairs per group, including self-pairs. Groups are salted by pair count."""

    def count_pairs_per_group() -> DataFrame:
        return df.groupBy(*keys).agg((count("*") ** 2).alias("count"))

    right = df.select(*keys, col(member_col).alias(other_col))
    return lookup_join(
        df, right, keys, spread_by=[member_col], rows_per_key=count_pairs_per_group
    )


def estimate_key_counts(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda sample: sample
) -> DataFrame:
    """Estimate the `count` of each distinct row of `df` from a sample large enough to detect every hot key.

    Derive expensive keys in `transform`, which is applied only to the sample.
    """
    fraction = min(1.0, _SAMPLE_ROWS_PER_SALT / get_rows_per_salt(df.sparkSession))
    sample = transform(df.sample(fraction, seed=0))
    return sample.groupBy(*sample.columns).agg((count("*") / fraction).alias("count"))


def _salts_per_hot_key(key_counts: DataFrame) -> DataFrame:
    """Return the hash and salt count of the hottest keys (a few megabytes at most). Other keys join unsalted."""
    rows_per_salt = get_rows_per_salt(key_counts.sparkSession)
    return (
        key_counts.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
        .select("_key_hash", ceil(col("count") / rows_per_salt).alias("_salts"))
    )
