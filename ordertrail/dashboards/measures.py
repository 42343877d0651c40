"""Dashboard measures over a funnel table. Values are aggregated as stored, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collate,
    count,
    count_distinct,
    grouping_id,
    struct,
    year,
)

from ordertrail.functions.times import clock_hour
from ordertrail.operators.joins import lookup_join
from ordertrail.schemas import MONEY_TOTAL

CUBE_DIMENSIONS = ("store_name", "action", "date")

# Unicode root collation at primary strength: ignores case and accents, but not spaces or punctuation.
NAME_COLLATION = "UNICODE_CI_AI"


def compute_summary_counts(funnel: DataFrame) -> DataFrame:
    """Return a single row with exact counts of rows, distinct customers and distinct stores."""
    return funnel.agg(
        count("*").alias("total_rows"),
        count_distinct("customer_number").alias("unique_customers"),
        count_distinct("store_name").alias("unique_stores"),
    )


def build_measures_cube(
    funnel: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute the measures for every subset of the dimensions. `level` is a bitmask of the rolled-up dimensions.

    A cube replicates its input once per grouping set, so rows are pre-aggregated to one per cell and order.
    """
    count_columns = {
        "row_count": "*",
        "customer_rows": "customer_number",
        "order_rows": "pos_order_id",
    }
    if "item_name" in funnel.columns:
        count_columns["item_rows"] = "item_name"
    order_totals = funnel.groupBy(*dimensions, "pos_order_id").agg(
        *[count(column).alias(name) for name, column in count_columns.items()],
        F.sum("total_order_value").alias("total_value"),
    )
    cube = order_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        *[F.sum(name).alias(name) for name in count_columns],
        count_distinct("pos_order_id").alias("order_count"),
        F.sum("total_value").cast(MONEY_TOTAL).alias("total_value"),
    )
    return cube.select(
        "level", *dimensions, *count_columns, "order_count", "total_value"
    )


def aggregate_by_year_and_hour(funnel: DataFrame) -> DataFrame:
    """Compute the measures by year and hour of the day. A null year or hour forms its own group."""
    return funnel.groupBy(
        year("date").alias("event_year"), clock_hour("time").alias("event_hour")
    ).agg(
        count("*").alias("row_count"),
        count("pos_order_id").alias("order_rows"),
        count_distinct("customer_number").alias("customers"),
        F.sum("total_order_value").alias("total_value"),
    )


def aggregate_by_collated_name(
    funnel: DataFrame, dimension: str = "store_name"
) -> DataFrame:
    """Compute the measures by name, ignoring case and accents. The spelling that sorts first labels each group.

    Collated comparisons are slow, so they run on the distinct spellings instead of on every row.
    """
    # Wrap the name in a struct to make the join null-safe.
    join_key = struct(dimension).alias("spelling")
    name_window = Window.partitionBy(collate(dimension, NAME_COLLATION))
    names = funnel.select(dimension).distinct()
    labels = names.select(
        join_key,
        F.min(dimension).over(name_window).alias(dimension),
        count(dimension).over(name_window).alias("spellings"),
    )
    order_totals = (
        funnel.groupBy(dimension, "pos_order_id")
        .agg(count("*").alias("rows"), F.sum("total_order_value").alias("value"))
        .select(join_key, "pos_order_id", "rows", "value")
    )
    labelled_totals = lookup_join(
        order_totals, labels, ["spelling"], spread_by=["pos_order_id"]
    )
    return labelled_totals.groupBy(dimension, "spellings").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("pos_order_id").alias("order_count"),
        F.sum("value").cast(MONEY_TOTAL).alias("total_value"),
    )
