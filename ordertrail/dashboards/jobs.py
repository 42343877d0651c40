"""Jobs that build dashboard tables from the raw tables in `data_dir`. Persisted tables go to `output_dir`.

Measures are computed from the funnel table in the load `target` if given, otherwise from the funnel history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordertrail.dashboards import measures
from ordertrail.dashboards.daily_summary import DailySummary
from ordertrail.maintenance.intake import take_in_new_rows
from ordertrail.plans.presets import FUNNEL
from ordertrail.plans.targets import Target
from ordertrail.sinks.files import publish
from ordertrail.sources.tables import DEFAULT_CUTOFF, read_table
from ordertrail.storage import join
from ordertrail.workspace import resolve_output_folder


def _read_funnel(
    spark: SparkSession, data_dir: str, target: Target | None
) -> DataFrame:
    if target is None:
        return read_table(spark, data_dir, "funnel_history")
    funnel = target.read(FUNNEL)
    if funnel is None:
        raise FileNotFoundError(f"no load has created {FUNNEL} in the target yet")
    return funnel


def dashboard_summary_counts(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Count the rows, customers and stores in the loaded funnel table."""
    return measures.compute_summary_counts(_read_funnel(spark, data_dir, target))


def dashboard_measures_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Publish the measures for every combination of store, action and date, with subtotals."""
    return publish(
        measures.build_measures_cube(_read_funnel(spark, data_dir, target)),
        output_dir,
        "measures_cube",
    )


def dashboard_year_hour(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Compute the measures by year and hour of the day."""
    return measures.aggregate_by_year_and_hour(_read_funnel(spark, data_dir, target))


def dashboard_collated_stores(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Aggregate by store name, ignoring case and accents to match dashboard grouping."""
    return measures.aggregate_by_collated_name(_read_funnel(spark, data_dir, target))


def dashboard_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the daily summary with newly landed events, recomputing only the affected dates.

    The first run builds the summary from events landed before `cutoff`, then refreshes it with the rest.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    summary = DailySummary(spark, output_dir)
    events = read_table(spark, data_dir, "funnel_events")
    take_in_new_rows(
        events, join(output_dir, "progress", "daily_summary"), cutoff, summary.refresh
    )
    return summary.read()
