"""Streaming jobs restarted between input batches match a brute-force computation over all rows."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pytest

from ordertrail.functions.stages import STAGES
from ordertrail.functions.times import DAY
from ordertrail.schemas import EVENTS
from ordertrail.streaming.events import CustomerState, HourlyStageCounts
from ordertrail.streaming.visits import AbandonedCheckouts
from tests.awkward import generate_edge_case_tables
from tests.by_hand import group_events, add_sequence_numbers, timed_events
from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, make_event, write_landing_parquet

TABLES = {
    name: add_sequence_numbers(rows)
    for name, rows in generate_edge_case_tables(seed=2).items()
}
PARSED_EVENTS = timed_events(TABLES["funnel_events"])
CUTOFFS = [
    datetime.min,
    at("2026-02-02 01:00"),
    at("2026-03-02"),
    at("2026-03-04"),
    datetime.max,
]
HALF_HOUR = timedelta(minutes=30)


def is_on_time(landed_at: datetime, event_time: datetime) -> bool:
    return timedelta(0) <= landed_at - event_time <= timedelta(hours=72)


ON_TIME_EVENTS = [e for e in PARSED_EVENTS if is_on_time(e.landed_at, e.time)]
EVENTS_BY_VISITOR = group_events(
    [e for e in ON_TIME_EVENTS if None not in (e.customer, e.shop_id)],
    "customer",
    "shop_id",
)


def remove_last_checkpoint_commit(output_dir) -> None:
    """Delete each checkpoint's last commit so the batch is replayed, simulating a crash after the sink writes."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def test_abandoned_checkout_alert_waits_for_late_orders(spark, tmp_path):
    job = AbandonedCheckouts(spark, str(tmp_path / "landing"), str(tmp_path / "output"))
    batches = [
        (
            "2026-02-02 02:00:00",
            [
                make_event("CHECKOUT", "2026-02-01 10:00:00", name)
                for name in ("buys", "leaves")
            ],
            [],
        ),
        (
            "2026-02-04 10:30:00",
            [make_event("CHECKOUT", "2026-02-04 10:30:00", "other")],
            [],
        ),
        (
            "2026-02-04 10:30:00",
            [make_event("ORDER", "2026-02-01 10:30:00", "buys")],
            [],
        ),
        (
            "2026-02-05 02:00:00",
            [make_event("ORDER", "2026-02-05 01:00:00", "other")],
            [("leaves",)],
        ),
    ]
    for i, (landed_at, events, expected_alerts) in enumerate(batches):
        write_landing_parquet(
            tmp_path / "landing",
            EVENTS,
            i,
            [{**row, "landed_at": at(landed_at)} for row in events],
        )
        job.catch_up()
        assert collect_rows(job.read().select("customer")) == expected_alerts


@pytest.mark.parametrize("in_landing_order", [True, False])
def test_backlog_is_split_into_micro_batches_only_when_no_rows_would_be_dropped(
    spark, tmp_path, in_landing_order
):
    days = [at("2026-01-05") + timedelta(i) for i in range(20)]
    for i, day in enumerate(days):
        write_landing_parquet(
            tmp_path / "landing",
            EVENTS,
            i,
            [make_event("PLP", day, landed_at=day + timedelta(1))],
        )
        mtime = DAY + (i if in_landing_order else -i)
        os.utime(tmp_path / "landing" / f"funnelanalysis{i}.parquet", (mtime, mtime))
    job = HourlyStageCounts(spark, str(tmp_path / "landing"), str(tmp_path / "output"))
    job.catch_up()
    assert_same_rows(
        collect_rows(job.read().select("hour_start")), [(day,) for day in days]
    )
    assert len(list(tmp_path.glob("output/checkpoints/*/sources/0/[0-9]*"))) == (
        3 if in_landing_order else 1
    )


def test_small_batch_writes_only_updated_customers_and_compaction_is_lossless(
    spark, tmp_path
):
    job = CustomerState(spark, str(tmp_path / "landing"), str(tmp_path / "output"))
    job.most_partitions, stored_row_counts = 2, []
    for i, customers in enumerate([range(50), [7], [7]]):
        events = [
            make_event("PLP", "2026-02-01 10:00:00", str(customer))
            for customer in customers
        ]
        write_landing_parquet(tmp_path / "landing", EVENTS, i, events)
        job.catch_up()
        stored_row_counts.append(spark.read.parquet(*job.read().inputFiles()).count())
    assert stored_row_counts == [50, 51, 50]
    assert dict(collect_rows(job.read().select("customer", "event_rows"))) == {
        str(n): 3 if n == 7 else 1 for n in range(50)
    }
