"""Registry of batch and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordertrail.analytics import jobs as analytics
from ordertrail.dashboards import jobs as dashboards
from ordertrail.maintenance import jobs as maintenance
from ordertrail.models import jobs as models
from ordertrail.plans import jobs as tables
from ordertrail.plans import steps
from ordertrail.quality import jobs as quality
from ordertrail.sinks import jobs as exports
from ordertrail.streaming.bills import DailyRevenue, OrderBillMatches
from ordertrail.streaming.events import CustomerState, DistinctEvents, HourlyStageCounts
from ordertrail.streaming.ingest import ContinuousLoad, EventIngest, RecordIngest
from ordertrail.streaming.job import StreamJob
from ordertrail.streaming.visits import AbandonedCheckouts, ShopVisits

# Every public function in these modules is a job that takes a SparkSession and the raw table directory.
BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        tables,
        exports,
        quality,
        dashboards,
        maintenance,
        analytics,
        models,
        steps,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        ContinuousLoad,
        EventIngest,
        RecordIngest,
        DistinctEvents,
        HourlyStageCounts,
        CustomerState,
        ShopVisits,
        AbandonedCheckouts,
        OrderBillMatches,
        DailyRevenue,
    )
}
