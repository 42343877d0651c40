"""Base classes for streaming jobs, covering output paths, query startup and sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertrail.schemas import EVENTS, ExportKind
from ordertrail.session import session_settings
from ordertrail.storage import Storage, join
from ordertrail.streaming.feeds import (
    Lateness,
    files_per_batch,
    landed_so_far,
    read_feed,
)
from ordertrail.workspace import scratch_scope

# Merge sessions within each partition before the shuffle, so that a hot key is reduced to a few session rows.
_STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class StreamJob(ABC):
    """Streams exports or raw tables from `landing`, writing its tables and checkpoints to `output_dir`.

    Jobs that evict old state process only rows that are on time according to `lateness`. Others process all rows.
    """

    name: ClassVar[str]
    kinds: ClassVar[tuple[ExportKind, ...]] = (EVENTS,)

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output_dir: str,
        lateness: Lateness = Lateness(),
    ):
        self.spark = spark
        self.landing = landing
        self.output_dir = output_dir
        self.lateness = lateness
        self._is_catching_up = False

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by query name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def settings(self) -> dict[str, str]:
        """Return the Spark SQL settings to apply when starting the job's queries."""
        return _STREAM_SETTINGS

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger `interval` such as "5 minutes". If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_settings(self.spark, self.settings()):
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", self._checkpoint(name))
                .start()
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> None:
        """Process the backlog since the last run in micro-batches of a few days' data, then stop."""
        queries, self._is_catching_up = [], True
        try:
            queries = self.start()
            for query in queries:
                query.awaitTermination()
        finally:
            self._is_catching_up = False
            for query in queries:
                query.stop()

    def feed(self, kind: ExportKind = EVENTS) -> DataFrame:
        """Return the source stream for `kind`. Batch size is limited only during catch-up, when all files are known."""
        if not self._is_catching_up:
            return read_feed(self.spark, self.landing, kind)
        max_files = files_per_batch(
            landed_so_far(self.spark, self.landing, kind), self.lateness.allowed
        )
        return read_feed(self.spark, self.landing, kind, max_files)

    def path(self, table: str | None = None) -> str:
        """Return the output path for `table`, defaulting to the job's main table."""
        return join(self.output_dir, table or self.name)

    def per_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, str], object]
    ) -> DataStreamWriter:
        """Pass each micro-batch of the main query to `handler`, with a load ID that is stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = Storage(self.spark).read_json(
                join(self._checkpoint(self.name), "metadata")
            )["id"]
            # Streaming disables adaptive query execution, but the batch write needs it to split skewed partitions.
            with session_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ), scratch_scope():
                handler(batch_df, f"stream-{query_id[:8]}-{batch_id:08d}")

        return stream_df.writeStream.foreachBatch(process_batch)

    def _checkpoint(self, query_name: str) -> str:
        return join(self.output_dir, "checkpoints", query_name)


class AppendStreamJob(StreamJob):
    """An append-mode job whose rows are final once emitted. Spark's file sink writes each row exactly once."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame of results."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            self.name: self.rows()
            .writeStream.format("parquet")
            .option("path", self.path())
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.rows().schema).parquet(self.path())
