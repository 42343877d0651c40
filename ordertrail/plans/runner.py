"""Run a load: read the landed exports, publish each table exactly once, and archive the exports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ordertrail.dashboards.measures import compute_summary_counts
from ordertrail.operators.columns import create_empty_dataframe
from ordertrail.plans.delivery import Delivery, select_exports
from ordertrail.plans.incremental import filter_after_watermark
from ordertrail.plans.journal import FINISHED, STARTED, Journal
from ordertrail.plans.presets import BILL_AMOUNT, FUNNEL, LoadPlan
from ordertrail.plans.targets import Target, as_target
from ordertrail.schemas import BILLS, PUBLISHED_TYPES
from ordertrail.session import session_settings
from ordertrail.sinks.files import export_csv, quarantine
from ordertrail.sizing import get_task_size_settings
from ordertrail.sources.formats import CsvFormat, FileFormat
from ordertrail.sources.landing import Export, archive_exports, list_exports
from ordertrail.storage import join
from ordertrail.workspace import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Input and output locations for a load.

    Each load gets a folder in `archive` for its processed exports, journal and quarantined rows. `export`
    holds the rows of the latest load as CSV. `target` is a folder of Parquet tables or a `DatabaseTarget`.
    """

    landing: str
    archive: str
    export: str
    target: str | Target


@dataclass(frozen=True)
class LoadReport:
    """A load's starting watermark and its counts of files, new rows and rejected rows.

    Events dropped because of an unparseable timestamp are counted as `untimed_events`.
    """

    load_id: str
    mark: datetime | None
    counts: dict[str, int]


def run_load(
    spark: SparkSession,
    plan: LoadPlan,
    locations: Locations,
    file_format: FileFormat = CsvFormat(),
    on_step: Callable[[str], None] | None = None,
) -> LoadReport | None:
    """Load the landed exports, or resume the last load if it was interrupted. Return None if there is nothing to load.

    `on_step` is called with the name of each step once that step is committed to the journal.
    """
    journal = Journal.unfinished_or_new(spark, locations.archive)
    return Load(spark, plan, locations, journal, file_format).run(
        list_exports(spark, locations.landing), on_step
    )


def read_target_table(
    spark: SparkSession, plan: LoadPlan, target: str | Target, table: str | None = None
) -> DataFrame:
    """Read a table from the target, by default the plan's first. Return an empty DataFrame if it does not exist yet."""
    table = table or plan.tables[0]
    df = as_target(spark, target).read(table)
    return (
        create_empty_dataframe(
            spark, {name: PUBLISHED_TYPES[name] for name in plan.columns(table)}
        )
        if df is None
        else df
    )


class Load:
    """A single load. Its input files and watermark are fixed at the start, so every retry builds the same rows."""

    def __init__(
        self,
        spark: SparkSession,
        plan: LoadPlan,
        locations: Locations,
        journal: Journal,
        file_format: FileFormat,
    ):
        self.spark = spark
        self.plan = plan
        self.locations = locations
        self.journal = journal
        self.file_format = file_format
        self.target = as_target(spark, locations.target)

    def run(
        self,
        landed_exports: Sequence[Export],
        on_step: Callable[[str], None] | None = None,
    ) -> LoadReport | None:
        delivery = Delivery(
            self.spark,
            self.plan,
            self.locations.landing,
            self._exports(landed_exports),
            self.file_format,
        )
        required_source = self.plan.sources[0]
        requires_records = (
            self.plan.wait_for_records and self.journal.result(STARTED) is None
        )
        if not delivery.exports_of(required_source) or (
            requires_records and not delivery.has_records(required_source)
        ):
            message = f"no {required_source.pattern(self.file_format.extension)} to load in {self.locations.landing}"
            if self.plan.fail_without_input:
                raise FileNotFoundError(message)
            log.info(message)
            return None

        def run_step(name: str, step_fn: Callable[[], dict]) -> dict:
            result = self.journal.once(name, step_fn)
            log.info("load %s: %s", self.journal.load_id, name)
            if on_step:
                on_step(name)
            return result

        with scratch_scope():
            start_state = run_step(STARTED, partial(self._start, delivery))
            watermark = (
                datetime.fromisoformat(start_state["mark"])
                if start_state["mark"]
                else None
            )
            counts = dict(start_state["counts"])
            for table in self.plan.tables:
                counts.update(
                    run_step(table, partial(self._publish, delivery, table, watermark))
                )
            counts.update(run_step(FINISHED, partial(self._archive, delivery)))
        return LoadReport(self.journal.load_id, watermark, counts)

    def _exports(self, landed_exports: Sequence[Export]) -> list[Export]:
        start_state = self.journal.result(STARTED)
        if start_state is None:
            return select_exports(self.plan, landed_exports, self.file_format.extension)
        if start_state["plan"] != self.plan.name:
            raise ValueError(
                f"load {self.journal.load_id} was started with plan {start_state['plan']}; finish it with that"
            )
        return [Export(**export) for export in start_state["exports"]]

    def _start(self, delivery: Delivery) -> dict:
        """Validate the inputs before anything is written to the journal, so invalid files can still be replaced."""
        counts = {
            f"{kind.name}_files": len(delivery.exports_of(kind))
            for kind in self.plan.sources
        }
        for kind, scan in delivery.scans.items():
            counts[f"{kind.name}_rejected"] = quarantine(
                scan.rejected, self._quarantine_path(kind.name)
            )
        watermark = (
            self.target.high_water_mark(FUNNEL) if self.plan.incremental else None
        )
        return {
            "plan": self.plan.name,
            "exports": [asdict(export) for export in delivery.exports],
            "mark": watermark and watermark.isoformat(),
            "counts": counts,
        }

    def _publish(
        self, delivery: Delivery, table: str, watermark: datetime | None
    ) -> dict:
        if table == BILL_AMOUNT and not delivery.has_records(BILLS):
            return {}
        df = filter_after_watermark(
            delivery.build(table), watermark if table == FUNNEL else None
        )
        # Dropped events are counted from the input, so the count can run concurrently with the write.
        with session_settings(
            self.spark, get_task_size_settings(df)
        ), ThreadPoolExecutor(1) as pool:
            dropped_counts_future = pool.submit(
                inheritable_thread_target(self.spark)(self._count_lost),
                delivery,
                table,
                watermark,
            )
            appended = self.target.append(
                table, df, self.journal.load_id, self.plan.order_key(table)
            )
            row_count = appended.stored.count()
            export_csv(
                appended.stored,
                join(self.locations.export, table),
                self.plan.compresses_export(row_count),
            )
        counts = {
            f"{table}_rows": row_count,
            f"{table}_rejected": quarantine(
                appended.rejected, self._quarantine_path(table)
            ),
            **dropped_counts_future.result(),
        }
        if counts.get("untimed_events", 0) > counts[f"{table}_rows"]:
            log.warning(
                "%d events were left out for their time; check its format",
                counts["untimed_events"],
            )
        if table == FUNNEL and self.plan.report_reach:
            counts.update(compute_summary_counts(appended.stored).first().asDict())
        return counts

    def _count_lost(
        self, delivery: Delivery, table: str, watermark: datetime | None
    ) -> dict[str, int]:
        counts = {}
        if table == FUNNEL and (self.plan.funnel.drop_untimed or watermark):
            counts["untimed_events"] = delivery.count_untimed_events()
        if table == FUNNEL and self.plan.report_unlisted:
            counts["unlisted_events"] = delivery.count_unlisted_events()
        return counts

    def _archive(self, delivery: Delivery) -> dict:
        exports_to_archive = delivery.exports if self.plan.archive else []
        archive_exports(self.spark, exports_to_archive, self.journal.folder)
        return {"archived_files": len(exports_to_archive)}

    def _quarantine_path(self, name: str) -> str:
        return join(self.journal.folder, "quarantine", name)
