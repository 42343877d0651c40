"""Read the inputs of a single load and build the tables defined by its plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ordertrail.operators.dedup import record_columns
from ordertrail.operators.shops import correct_store_names, unlisted_events
from ordertrail.plans.funnel import build_funnel, clean_events
from ordertrail.plans.presets import BILL_AMOUNT, ORDER_ITEMS, LoadPlan
from ordertrail.plans.side_tables import build_bill_amounts, build_order_items
from ordertrail.schemas import (
    BILLS,
    EVENTS,
    POS,
    SHOPS,
    STORE_ALIASES,
    ExportKind,
    Field,
)
from ordertrail.sources.formats import FileFormat, ScanResult, read_reference_table
from ordertrail.sources.landing import Export, filter_exports_by_pattern


def select_exports(
    plan: LoadPlan, landed_exports: Sequence[Export], extension: str
) -> list[Export]:
    """Return the landed exports that the plan consumes."""
    selected = []
    for kind in plan.sources:
        exports = filter_exports_by_pattern(
            landed_exports, *plan.patterns(kind, extension)
        )
        selected += (
            exports[-1:] if kind is EVENTS and plan.newest_events_only else exports
        )
    return selected


class Delivery:
    """The inputs of a single load, read lazily because a resumed load may no longer need or have its files."""

    def __init__(
        self,
        spark: SparkSession,
        plan: LoadPlan,
        landing: str,
        exports: Sequence[Export],
        file_format: FileFormat,
    ):
        self.spark = spark
        self.plan = plan
        self.landing = landing
        self.exports = list(exports)
        self.file_format = file_format

    def exports_of(self, kind: ExportKind) -> list[Export]:
        return filter_exports_by_pattern(
            self.exports, *self.plan.patterns(kind, self.file_format.extension)
        )

    @cached_property
    def scans(self) -> dict[ExportKind, ScanResult]:
        """Scan results for all plan inputs. Raises if a required column or the shop list is missing."""
        scans = {
            kind: self.file_format.read(
                self.spark, self.exports_of(kind), self._fields_of(kind)
            )
            for kind in self.plan.sources
        }
        if self.plan.funnel:
            scans[SHOPS] = read_reference_table(self.spark, self.landing, SHOPS)
        if self.plan.funnel and self.plan.funnel.correct_store_names:
            scans[STORE_ALIASES] = read_reference_table(
                self.spark, self.landing, STORE_ALIASES, optional=True
            )
        return scans

    def build(self, table: str) -> DataFrame:
        if table == ORDER_ITEMS:
            return build_order_items(
                self._records(POS), self.plan.order_prefix, self.plan.created_patterns
            )
        if table == BILL_AMOUNT:
            return build_bill_amounts(self._records(BILLS))
        rules = self.plan.funnel
        events, shops, orders, aliases = map(
            self._records, (EVENTS, SHOPS, rules.order_source, STORE_ALIASES)
        )
        return build_funnel(
            events, shops, orders, rules, aliases, self.plan.order_prefix, counted=True
        )

    def has_records(self, kind: ExportKind) -> bool:
        return not self._records(kind).isEmpty()

    def count_untimed_events(self) -> int:
        """Count events that pass the action filter but have no timestamp the plan can parse."""
        cleaned = clean_events(
            self._records(EVENTS), replace(self.plan.funnel, drop_untimed=False)
        )
        return cleaned.filter(col("date").isNull()).count()

    def count_unlisted_events(self) -> int:
        """Count distinct events that pass the action filter but are dropped because their shop is not listed."""
        rules = self.plan.funnel
        events = self._records(EVENTS)
        if rules.actions is not None:
            events = events.filter(col("action").isin(*rules.actions))
        events = events.withColumn("as_exported", struct(*record_columns(events)))
        if rules.shop_key == "store_name" and STORE_ALIASES in self.scans:
            events = correct_store_names(events, self._records(STORE_ALIASES))
        return (
            unlisted_events(events, self._records(SHOPS), rules.shop_key)
            .select("as_exported.*")
            .distinct()
            .count()
        )

    def _records(self, kind: ExportKind) -> DataFrame | None:
        return self.scans[kind].records if kind in self.scans else None

    def _fields_of(self, kind: ExportKind) -> Sequence[Field]:
        """Return the schema fields for `kind`. Of `shop_id` and `store_name`, events require only the join key."""
        if kind is not EVENTS:
            return kind.fields
        required_overrides = {
            "shop_id": False,
            "store_name": False,
            self.plan.funnel.shop_key: True,
        }
        return [
            replace(field, required=required_overrides.get(field.name, field.required))
            for field in kind.fields
        ]
