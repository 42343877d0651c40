"""Incremental jobs process rows added to the raw tables since their last run exactly once."""

from __future__ import annotations

import pytest

from ordertrail.dashboards.jobs import dashboard_incremental_refresh
from ordertrail.expected import get_expected_sql
from ordertrail.maintenance.jobs import (
    bills_upsert_latest,
    events_merge_late,
    funnel_restate_new_shops,
    history_restate_aliases,
)
from ordertrail.plans.jobs import order_detail_by_key
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import at, make_bill, make_event, make_shop, write_tables
from tests.stops import InjectedFailure, fail_before_publish

TABLES = generate_edge_case_tables(seed=3)


@pytest.mark.parametrize("job", [bills_upsert_latest, dashboard_incremental_refresh])
def test_incremental_runs_match_full_refresh(spark, tmp_path, job):
    first_half = {name: rows[: len(rows) // 2] for name, rows in TABLES.items()}
    job(
        spark,
        write_tables(tmp_path / "earlier", **first_half),
        str(tmp_path / "output"),
    )
    data_dir = write_tables(tmp_path / "later", **TABLES)
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path / "output")), data_dir, get_expected_sql(job)
    )


def test_rows_arriving_after_failed_merge_get_separate_run(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    events = [
        make_event("PLP", "2026-02-01 10:00:00"),
        make_event("PDP", "2026-02-01 10:00:00", landed_at=at("2026-03-05")),
    ]
    with fail_before_publish("finished"), pytest.raises(InjectedFailure):
        events_merge_late(
            spark, write_tables(tmp_path / "earlier", funnel_events=events), output_dir
        )
    data_dir = write_tables(
        tmp_path / "later",
        funnel_events=[*events, *events, make_event("ORDER", "2026-01-01 09:00:00")],
    )
    for _ in range(2):
        merged_df = events_merge_late(spark, data_dir, output_dir)
        assert_same_rows(
            collect_rows(merged_df.select("action", "run_no")),
            [("PLP", 1), ("PDP", 2), ("ORDER", 3)],
        )


def test_restatement_retry_reassigns_order_to_recovered_earlier_event(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        funnel_events=[
            make_event("ORDER", "2026-02-01 10:00:00", shop="NEW"),
            make_event("ORDER", "2026-02-02 10:00:00"),
        ],
        bills=[
            make_bill("A", shop_id="NEW", restaurant_name="Wok."),
            make_bill("B", shop_id="NEW", restaurant_name="Zest"),
        ],
        shops=[make_shop("S1", "Alpha"), make_shop("NEW", None)],
        store_aliases=[{"spelling": "Wok.", "store_name": "Wok"}],
    )
    with fail_before_publish("new-shops"), pytest.raises(InjectedFailure):
        funnel_restate_new_shops(spark, data_dir, str(tmp_path))
    for _ in range(2):
        funnel_df = funnel_restate_new_shops(spark, data_dir, str(tmp_path))
        assert_same_rows(
            collect_rows(funnel_df.select("pos_order_id", "store_name")),
            [("A", "Wok"), ("B", "Wok")],
        )
        assert collect_rows(spark.read.parquet(str(tmp_path / "new_shops_report"))) == [
            (1, 1)
        ]
