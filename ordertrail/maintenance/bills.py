"""Maintain the latest version of each order as bills are re-exported with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from ordertrail.operators.dedup import group_by_with_hash_prefix
from ordertrail.sinks.restated import RestatedTable
from ordertrail.workspace import materialize, scratch_scope

VERSION_COLUMNS = (
    "seq",
    "shop_id",
    "created",
    "order_status",
    "amount_paid_by_customer",
)


def get_latest_versions(bills: DataFrame) -> DataFrame:
    """Return the latest record per order, by `landed_at` then `seq`, with its first and last arrival times."""
    landed_at = col("landed_at")
    valid_bills = bills.filter(col("order_id").isNotNull())
    return _merge_versions(
        valid_bills.withColumns(
            {"first_landed_at": landed_at, "last_landed_at": landed_at}
        )
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions per order. Independent of ordering and batching, so replayed or out-of-order bills are safe."""
    merged = group_by_with_hash_prefix(versions, ["order_id"]).agg(
        max_by(struct(*VERSION_COLUMNS), struct("last_landed_at", "seq")).alias(
            "newest"
        ),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return merged.select("order_id", "newest.*", "first_landed_at", "last_landed_at")


class CurrentOrders:
    """One row per order, partitioned by order date so that an upsert rewrites only a few recent partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = RestatedTable(spark, path, col("created").cast("date"))

    def upsert(self, bills: DataFrame, change_id: str) -> set[str]:
        """Upsert raw bills, once per `change_id`, and return the affected orders' old and new date partitions."""
        with scratch_scope():
            latest = materialize(get_latest_versions(bills))
            return self.table.upsert(
                latest,
                ["order_id"],
                change_id,
                combine=_merge_versions,
                keys_can_move=True,
            )
