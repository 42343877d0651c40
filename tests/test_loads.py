"""End-to-end load tests using CSV files in a landing directory. Names and phone numbers are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from ordertrail.cli import main
from ordertrail.dashboards.jobs import dashboard_summary_counts
from ordertrail.plans import presets
from ordertrail.plans.funnel import build_funnel
from ordertrail.plans.order_detail import get_order_details
from ordertrail.plans.runner import Locations, read_target_table, run_load
from ordertrail.plans.targets import DatabaseTarget, ParquetTarget
from ordertrail.schemas import (
    BILLS,
    EVENTS,
    POS,
    SHOPS,
    STORE_ALIASES,
    MissingColumnsError,
)
from ordertrail.sinks.files import read_csv_export
from ordertrail.sources.database import throwaway_database
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    make_bill,
    make_event,
    create_raw_df,
    write_landing_csv,
    make_shop,
    make_pos_line,
)
from tests.stops import InjectedFailure, fail_before_publish

INITIAL_EVENTS = [
    make_event(
        "PLP", "2026-02-01 10:00:00", "5550001.0", "S1", store_name="Alpha Deli."
    ),
    make_event(
        "ORDER", "2026-02-01 10:05:00", "5550001", "S1", store_name="Alpha Deli"
    ),
    make_event("ORDER", "2026-02-02 12:00:00", "5550001", "S2"),
    make_event("PDP", "2026-02-02 13:00:00", "5550002", "S2"),
    make_event("ORDER", "2026-02-02 13:05:00", "5550002", "S1"),
    make_event("PLP", "bad-ts", "5550003", "S1"),
    make_event("CHECKOUT", "2026-02-03 09:00:00", "5550003", "S9"),
    make_event("OTHER", "2026-02-03 09:30:00,120", "5550003", "S1"),
]


class Deployment:
    """Directories for a test deployment, with an initial batch of landing files."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.landing = root / "landing"
        self.locations = Locations(
            *[str(root / name) for name in ("landing", "archive", "export", "target")]
        )
        write_landing_csv(
            self.landing,
            SHOPS,
            "",
            [
                make_shop("S1", "Alpha Deli"),
                make_shop("S2", "Beta Wok"),
                make_shop("S2", "Beta Wok"),
            ],
        )
        write_landing_csv(self.landing, EVENTS, 1, INITIAL_EVENTS)
        bills = [
            make_bill("SWYO1", paid="100"),
            make_bill("SWYO2", paid="250.5"),
            make_bill("SWYO3", "5550009"),
        ]
        write_landing_csv(self.landing, BILLS, 1, bills)
        items = [
            ("SWYO1", "Tea"),
            ("SWYO1", "Bun"),
            ("SWYO1", "Bun"),
            ("SWYO2", "Pie"),
            ("EXT4", "Tea"),
        ]
        write_landing_csv(
            self.landing,
            POS,
            1,
            [make_pos_line(*item, customer_name="Ann\nback door") for item in items],
        )

    def load(self, plan):
        return run_load(self.spark, plan, self.locations)

    def rows(self, plan, *columns: str, table: str | None = None) -> list[tuple]:
        return collect_rows(
            read_target_table(self.spark, plan, self.locations.target, table).select(
                *columns or "*"
            )
        )

    def exported(self, table: str = presets.FUNNEL) -> int:
        return read_csv_export(self.spark, str(self.root / "export" / table)).count()

    def waiting(self) -> set[str]:
        return {path.name for path in self.landing.iterdir()}


@pytest.fixture
def site(spark, tmp_path):
    return Deployment(spark, tmp_path)


def test_full_load_attributes_all_orders_to_first_order_event(site):
    (site.landing / "notes.txt").write_text("not an export")
    report = site.load(presets.FULL)
    assert_same_rows(
        site.rows(presets.FULL, "action", "time", "pos_order_id", "total_order_value"),
        [
            *[("PLP", "10:00:00", None, None)] * 2,
            ("ORDER", "10:05:00", "SWYO1", Decimal("100")),
            ("ORDER", "10:05:00", "SWYO2", Decimal("250.5")),
            *[("PDP", "13:00:00", None, None)] * 2,
            ("ORDER", "13:05:00", None, None),
            ("OTHER", "09:30:00", None, None),
        ],
    )
    assert report.counts["funnel_data_rows"] == site.exported() == 8
    assert report.counts["untimed_events"] == 1
    assert site.waiting() == {"shops.csv", "notes.txt"}
    assert len(list((site.root / "archive" / report.load_id).glob("*.csv"))) == 3
    assert site.load(presets.FULL) is None


def test_incremental_load_appends_only_rows_after_watermark(site):
    site.load(presets.INCREMENTAL)
    second_batch = [
        make_event("PLP", f"2026-02-03 {time}", "5550004")
        for time in ("09:29:59", "09:30:00", "09:30:01")
    ]
    for expected_new_rows in (1, 0):
        write_landing_csv(site.landing, EVENTS, 2, second_batch)
        assert (
            site.load(presets.INCREMENTAL).counts["funnel_data_rows"]
            == site.exported()
            == expected_new_rows
        )
    assert len(site.rows(presets.INCREMENTAL)) == 9


def test_empty_load_exports_header_and_creates_no_table(site):
    write_landing_csv(site.landing, EVENTS, 1, [])
    site.load(presets.INCREMENTAL)
    assert not (site.root / "target" / presets.FUNNEL).exists()
    (part_file,) = (site.root / "export" / presets.FUNNEL).glob("part-*")
    assert part_file.read_text().strip().split(",") == presets.INCREMENTAL.columns(
        presets.FUNNEL
    )


def test_item_load_uses_latest_export_and_raises_if_missing(site):
    older_export = write_landing_csv(
        site.landing,
        EVENTS,
        2,
        [make_event("PLP", "2026-01-01 00:00:00")],
        landed="2026-01-02",
    )
    counts = site.load(presets.NEWEST_EXPORT).counts
    assert (
        counts["funnel_data_rows"],
        counts["unique_customers"],
        counts["unique_stores"],
    ) == (10, 3, 2)
    items = [item for (item,) in site.rows(presets.NEWEST_EXPORT, "item_name") if item]
    assert sorted(items) == sorted(["Bun", "Pie", "Tea"] * 2)
    assert older_export.exists()
    with pytest.raises(FileNotFoundError, match="funnelanalysis"):
        run_load(
            site.spark,
            presets.NEWEST_EXPORT,
            replace(site.locations, landing=str(site.root / "elsewhere")),
        )


def test_watermark_does_not_filter_side_tables(site):
    site.load(presets.FUNNEL_AND_ITEMS)
    write_landing_csv(
        site.landing,
        POS,
        2,
        [make_pos_line("SWYO7", "Rice", created="2026-01-01T08:00:00")],
    )
    assert site.load(presets.FUNNEL_AND_ITEMS) is None
    write_landing_csv(site.landing, EVENTS, 2, INITIAL_EVENTS)
    counts = site.load(presets.FUNNEL_AND_ITEMS).counts
    assert (counts["funnel_data_rows"], counts["order_items_rows"]) == (0, 1)
    assert site.waiting() == {"shops.csv", "response_1.csv"}


def test_shop_lookup_by_name_resolves_aliases(site):
    write_landing_csv(
        site.landing,
        STORE_ALIASES,
        "",
        [{"spelling": "Alpha Deli.", "store_name": "Alpha Deli"}],
    )
    assert site.load(presets.THREE_TABLES_BY_NAME).counts["unlisted_events"] == 5
    assert (
        site.rows(presets.THREE_TABLES_BY_NAME, "store_name", "shop_id")
        == [("Alpha Deli", "S1")] * 3
    )


@pytest.mark.parametrize("buckets", [16, 1000])
def test_order_lookup_reads_only_matching_bucket(site, buckets):
    bucketed_target = ParquetTarget(site.spark, site.locations.target, buckets)
    run_load(
        site.spark,
        presets.THREE_TABLES_BY_ID,
        replace(site.locations, target=bucketed_target),
    )
    for file in (site.root / "target" / presets.FUNNEL).glob(
        "*/order_bucket=-1/*.parquet"
    ):
        file.write_bytes(b"spoilt on purpose, so that reading this file would fail")
    target = ParquetTarget(site.spark, site.locations.target)
    assert collect_rows(get_order_details(target, "SWYO1")) == [
        (
            "SWYO1",
            True,
            True,
            date(2026, 2, 1),
            "S1",
            Decimal(10),
            Decimal(100),
            None,
            2,
        )
    ]
    assert collect_rows(
        get_order_details(target, "SWYO3").select("in_funnel", "in_bills", "item_rows")
    ) == [(False, True, 0)]


def test_load_raises_on_missing_columns_and_succeeds_with_corrected_file(site):
    (site.landing / "funnelanalysis1.csv").write_text(
        "Action,Timestamp\nPLP,2026-02-01 10:00:00\n"
    )
    with pytest.raises(
        MissingColumnsError, match="funnelanalysis1.csv: Customer Number, Shop ID"
    ):
        site.load(presets.FULL)
    write_landing_csv(site.landing, EVENTS, 1, INITIAL_EVENTS)
    assert site.load(presets.FULL).counts["funnel_data_rows"] == 8


def test_load_resumed_after_failure_at_each_step_matches_uninterrupted_load(
    spark, site, tmp_path
):
    plan = replace(presets.THREE_TABLES_BY_ID, incremental=True)
    baseline = Deployment(spark, tmp_path / "unbroken")
    expected_counts = baseline.load(plan).counts
    destinations = (
        "funnel_data/load_id",
        "funnel_data.json",
        "bill_amount.json",
        "response_1.csv",
        "finished.json",
    )
    for destination in destinations:
        with fail_before_publish(destination), pytest.raises(InjectedFailure):
            site.load(plan)
        write_landing_csv(
            site.landing,
            EVENTS,
            "_meanwhile",
            [make_event("PLP", "2026-02-09 10:00:00")],
        )
    with pytest.raises(ValueError, match="three_tables_by_id"):
        site.load(presets.FULL)
    assert site.load(plan).counts == expected_counts
    for table, row_count in zip(plan.tables, (6, 3, 3)):
        assert_same_rows(site.rows(plan, table=table), baseline.rows(plan, table=table))
        assert site.exported(table) == row_count
    assert site.waiting() == {"shops.csv", "funnelanalysis_meanwhile.csv"}


def test_load_supports_database_target(spark, site):
    plan = replace(presets.THREE_TABLES_BY_ID, incremental=True)
    with throwaway_database(spark) as database:
        site.locations = replace(site.locations, target=DatabaseTarget(database))
        with fail_before_publish("funnel_data.json"), pytest.raises(InjectedFailure):
            site.load(plan)
        site.load(plan)
        new_events = [
            make_event("PLP", "2026-02-09 10:00:00", phone_number)
            for phone_number in ("5550004", "5" * 21)
        ]
        write_landing_csv(site.landing, EVENTS, 2, INITIAL_EVENTS + new_events)
        write_landing_csv(site.landing, BILLS, "header_only", [])
        counts = site.load(plan).counts
        assert (counts["funnel_data_rows"], counts["funnel_data_rejected"]) == (1, 1)
        assert "bill_amount_rows" not in counts
        assert site.exported(presets.BILL_AMOUNT) == 3
        assert [len(site.rows(plan, table=table)) for table in plan.tables] == [7, 3, 3]
        assert collect_rows(
            dashboard_summary_counts(spark, str(site.root), site.locations.target)
        ) == [(7, 4, 2)]


def test_cli_audit_import_run_and_load_commands(site, capsys):
    data_dir_args = ["--data-dir", str(site.root / "raw")]
    main(["audit", "--landing", str(site.landing)])
    assert "funnelanalysis1.csv" in capsys.readouterr().out
    main(["import", "--landing", str(site.landing), *data_dir_args])
    main(
        [
            "run",
            "funnel_stage_conversion",
            *data_dir_args,
            "--output-dir",
            str(site.root / "reports"),
        ]
    )
    assert "Alpha Deli" in capsys.readouterr().out
    main(["load", *[f"--{name}={path}" for name, path in vars(site.locations).items()]])
    assert json.loads(capsys.readouterr().out)["counts"]["funnel_data_rows"] == 8


@pytest.mark.parametrize(
    ("time_format", "times"),
    [("dd.MM.yyyy HH:mm", ["09:05"]), ("any", ["09:05", "17:30"])],
)
def test_load_parses_event_timestamps_with_given_format(site, time_format, times):
    write_landing_csv(
        site.landing,
        EVENTS,
        1,
        [
            make_event("PLP", text, None)
            for text in ("13.02.2026 09:05", "13 Feb 26, 5:30pm")
        ],
    )
    main(
        [
            "load",
            "--time-format",
            time_format,
            *[f"--{name}={path}" for name, path in vars(site.locations).items()],
        ]
    )
    expected = [(date(2026, 2, 13), f"{time}:00") for time in times]
    assert_same_rows(site.rows(presets.INCREMENTAL, "date", "time"), expected)


def test_load_parses_order_timestamps_with_given_format(site):
    write_landing_csv(
        site.landing,
        POS,
        1,
        [make_pos_line("SWYO7", "Rice", created="13.02.2026 09:05")],
    )
    path_args = [f"--{name}={path}" for name, path in vars(site.locations).items()]
    main(
        [
            "load",
            "--plan",
            "order_items",
            "--created-format",
            "dd.MM.yyyy HH:mm",
            *path_args,
        ]
    )
    assert site.rows(presets.ORDER_ITEMS_ONLY, "date", "time") == [
        (date(2026, 2, 13), "09:05:00")
    ]


@pytest.mark.parametrize(
    ("missing_number", "order_id"), [(None, None), ("nan", "SWYO1")]
)
def test_null_phone_numbers_join_only_with_placeholder(spark, missing_number, order_id):
    funnel_df = build_funnel(
        create_raw_df(
            spark,
            "funnel_events",
            [make_event("ORDER", "2026-02-01 10:00:00", customer=None)],
        ),
        create_raw_df(spark, "shops", [make_shop("S1", "Alpha Deli")]),
        create_raw_df(spark, "bills", [make_bill("SWYO1", customer=None)]),
        replace(presets.BILL_FUNNEL, missing_number=missing_number),
    )
    assert collect_rows(funnel_df.select("customer_number", "pos_order_id")) == [
        (missing_number, order_id)
    ]
