"""Column and row transformations that need no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, least, lit, sequence, when

from ordertrail.functions.text import float_as_text
from ordertrail.schemas import TEXT, require_columns

# Column holding the number of identical rows that a row represents.
COPIES = "copies"
_MAX_COPIES_PER_ROW = 256


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace and a byte-order mark from the column names."""
    return df.toDF(*[name.removeprefix("\ufeff").strip() for name in df.columns])


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, in mapping order."""
    require_columns("the input", df.columns, column_mapping)
    return df.select(
        *[_quoted_col(old).alias(new) for old, new in column_mapping.items()]
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast columns to match `schema` exactly. Missing columns are filled with null."""
    source_types = dict(df.dtypes)

    def conform_column(name: str, target_type: str) -> Column | str:
        if source_types.get(name) == target_type:
            return name
        if name not in source_types:
            return lit(None).cast(target_type).alias(name)
        if target_type == TEXT and source_types[name] in ("float", "double"):
            return float_as_text(name).alias(name)
        return col(name).cast(target_type).alias(name)

    return df.select(
        *[conform_column(name, target_type) for name, target_type in schema.items()]
    )


def create_empty_dataframe(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(dtype).alias(name) for name, dtype in schema.items()])
        .limit(0)
    )


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression. Exploding it stops the optimizer inlining it into later filters."""
    return df.withColumn(name, explode(array(expr)))


def mask_unless(df: DataFrame, condition: Column, columns: Iterable[str]) -> DataFrame:
    """Set `columns` to null on every row for which `condition` is not true."""
    return df.withColumns({name: when(condition, col(name)) for name in columns})


def split_by_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows where `column` is not null and rows where it is null."""
    return df.filter(col(column).isNotNull()), df.filter(col(column).isNull())


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def split_large_copy_counts(df: DataFrame) -> DataFrame:
    """Split rows with a large `copies` count into several, so that shuffle size reflects the expanded row count."""
    count = col(COPIES)
    remaining = explode(
        when(count > 0, sequence(count, lit(1), lit(-_MAX_COPIES_PER_ROW)))
    )
    return (
        df.withColumn("_left", remaining)
        .withColumn(COPIES, least("_left", lit(_MAX_COPIES_PER_ROW)))
        .drop("_left")
    )


def repeat_rows(df: DataFrame, count_column: str = COPIES) -> DataFrame:
    """Repeat each row by the count in `count_column`. Return `df` unchanged if that column is missing."""
    if count_column not in df.columns:
        return df
    chunked_df = split_large_copy_counts(df.withColumnRenamed(count_column, COPIES))
    return chunked_df.withColumn("_copy", explode(sequence(lit(1), COPIES))).drop(
        COPIES, "_copy"
    )
