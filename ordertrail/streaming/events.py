"""Streaming jobs over the event stream: deduplication, hourly counts and each customer's latest funnel state."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from ordertrail.functions.stages import STAGE_LABELS, is_action, is_stage, stage_number
from ordertrail.functions.times import from_epoch_seconds
from ordertrail.operators.cleaning import customer_events, timed_events
from ordertrail.operators.columns import create_empty_dataframe
from ordertrail.operators.dedup import keep_first
from ordertrail.schemas import EVENTS, TEXT, TIMESTAMP
from ordertrail.session import ROCKSDB_STATE_SETTINGS
from ordertrail.sinks.appended import AppendOnlyTable
from ordertrail.sinks.restated import RestatedTable
from ordertrail.sizing import get_task_size_settings
from ordertrail.streaming.feeds import landed_so_far
from ordertrail.streaming.job import StreamJob
from ordertrail.workspace import materialize

# Tracking the state row count costs an extra lookup per write and is only used in progress reports.
_EVENT_STATE_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class DistinctEvents(StreamJob):
    """Deduplicates on-time events, emitting each on first arrival. Other timestamped events go to a side table.

    `dropDuplicates` would shuffle all duplicates of an event to one task. Partial aggregation lets each task
    deduplicate locally first; an event is new if it has appeared in only one batch. The watermark evicts the state.
    """

    name = "distinct_events"
    side_table = "untimely_events"
    _identity = {
        "event_time": TIMESTAMP,
        "customer": TEXT,
        "shop_id": TEXT,
        "action": TEXT,
    }

    def settings(self) -> dict[str, str]:
        """Use RocksDB unless the session configures another state store, since the state holds one row per event.

        The partition count is sized to the event backlog. The checkpoint fixes both settings at the first start.
        """
        state_settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _EVENT_STATE_SETTINGS.items()
        }
        return {
            **super().settings(),
            **state_settings,
            **get_task_size_settings(landed_so_far(self.spark, self.landing, EVENTS)),
        }

    def writers(self) -> dict[str, DataStreamWriter]:
        deduplicated_df = (
            self.lateness.on_time_events(self.feed(), lit(True))
            # A Parquet row group cannot be split, and can hold more events than one task should aggregate.
            .repartition("seq")
            .withColumn("batch_time", current_timestamp())
            .groupBy("clock", *self._identity)
            .agg(
                F.min("batch_time").alias("first_batch"),
                F.max("batch_time").alias("last_batch"),
            )
            .filter(col("first_batch") == col("last_batch"))
            .select(*self._identity, col("event_time").cast("date").alias("date"))
        )
        source_df = self.feed()
        untimely_df = (
            timed_events(source_df)
            .filter(~self.lateness.is_on_time("event_time"))
            .select(*source_df.columns)
        )
        return {
            self.name: self.per_batch(deduplicated_df, self._append).outputMode(
                "update"
            ),
            self.side_table: untimely_df.writeStream.format("parquet").option(
                "path", self.path(self.side_table)
            ),
        }

    def read(self) -> DataFrame:
        table = AppendOnlyTable(self.spark, self.path())
        return (
            table.read().drop("date")
            if table.exists()
            else create_empty_dataframe(self.spark, self._identity)
        )

    def _append(self, events_df: DataFrame, load_id: str) -> None:
        table = AppendOnlyTable(self.spark, self.path())
        if table.has_load(load_id):
            # This retried batch was already written, but must still be evaluated so that its state is committed.
            events_df.write.format("noop").mode("append").save()
        else:
            table.store(events_df, load_id)


class HourlyStageCounts(StreamJob):
    """Maintains on-time event counts per hour, shop and funnel stage. Each micro-batch upserts the affected hours."""

    name = "hourly_stage_counts"

    @cached_property
    def _table(self) -> RestatedTable:
        return RestatedTable(self.spark, self.path(), col("hour_start").cast("date"))

    def writers(self) -> dict[str, DataStreamWriter]:
        counts_df = (
            self.lateness.on_time_events(self.feed(), is_stage())
            .groupBy(window("clock", "1 hour"), "shop_id")
            .agg(
                *[
                    count_if(is_action(stage)).alias(f"{label}_events")
                    for stage, label in STAGE_LABELS.items()
                ]
            )
            .select(
                from_epoch_seconds(unix_seconds("window.start")).alias("hour_start"),
                "*",
            )
            .drop("window")
        )
        return {self.name: self.per_batch(counts_df, self._upsert).outputMode("update")}

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, updates_df: DataFrame, load_id: str) -> None:
        self._table.upsert(materialize(updates_df), ["hour_start", "shop_id"], load_id)


class CustomerState(StreamJob):
    """Tracks each customer's first and latest funnel event, regardless of arrival order.

    There is no watermark, so the state never expires. Spark holds the state, and each micro-batch writes only the
    updated customers to a new table partition. Reads select the latest row per customer, and the table is
    compacted to those rows once it reaches `most_partitions` partitions.
    """

    name = "customer_state"
    most_partitions = 32

    @cached_property
    def _table(self) -> RestatedTable:
        return RestatedTable(self.spark, self.path(), col("batch"))

    def writers(self) -> dict[str, DataStreamWriter]:
        states_df = (
            customer_events(self.feed().filter(is_stage()))
            .groupBy("customer")
            .agg(
                F.min("event_time").alias("first_time"),
                F.max(struct("event_time", "seq", "action", "shop_id")).alias("last"),
                F.max(stage_number()).alias("deepest_stage"),
                count("*").alias("event_rows"),
            )
        )
        return {self.name: self.per_batch(states_df, self._upsert).outputMode("update")}

    def read(self) -> DataFrame:
        last_event_exprs = [
            "last.event_time AS last_time",
            "last.action AS last_action",
            "last.shop_id AS last_shop_id",
        ]
        return _get_latest_states(self._table.read()).selectExpr(
            "customer", "first_time", *last_event_exprs, "deepest_stage", "event_rows"
        )

    def _upsert(self, updates_df: DataFrame, load_id: str) -> None:
        states_df = materialize(updates_df)
        replaced_partitions = set()
        if len(existing_partitions := self._table.partitions()) >= self.most_partitions:
            states_df = _get_latest_states(
                states_df.unionByName(self._table.read().drop("batch"))
            )
            replaced_partitions = existing_partitions
        self._table.replace(
            states_df.withColumn("batch", lit(load_id)), replaced_partitions, load_id
        )


def _get_latest_states(states_df: DataFrame) -> DataFrame:
    """Return the latest state per customer, ordered by `event_rows`, which increases with every update."""
    return keep_first(
        states_df.withColumn("age", -col("event_rows")), ["customer"], ["age"]
    ).drop("age")
