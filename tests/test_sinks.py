"""Writes are atomic, idempotent and lossless. Names in the test data are synthetic."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ordertrail.dashboards.daily_summary import DailySummary
from ordertrail.maintenance.bills import CurrentOrders
from ordertrail.maintenance.events import EventStore
from ordertrail.maintenance.history import restate_store_names
from ordertrail.plans.targets import ParquetTarget
from ordertrail.schemas import TEXT_WIDTHS
from ordertrail.sinks import database as database_sink
from ordertrail.sinks.appended import AppendOnlyTable
from ordertrail.sinks.database import append_to_database
from ordertrail.sinks.files import export_csv, read_csv_export
from ordertrail.sinks.restated import RestatedTable
from ordertrail.sources.database import Database, throwaway_database
from ordertrail.storage import Storage
from ordertrail.workspace import materialize, scratch_scope, resolve_shared_folder
from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, make_bill, make_event, create_raw_df
from tests.stops import InjectedFailure, fail_on_call

DAY_1, DAY_2 = date(2026, 2, 1), date(2026, 2, 2)


def create_history_df(spark, *rows: dict):
    return create_raw_df(spark, "funnel_history", rows)


@pytest.fixture
def database(spark):
    with throwaway_database(spark) as db:
        yield db


def test_csv_export_is_lossless_for_external_readers(spark, tmp_path):
    names = [
        "a\rb",
        "a\r\nb",
        "\n",
        " a ",
        '"',
        'a,"b"',
        "\\",
        'x\\"',
        "#x",
        "nan",
        "007",
        "é😀",
    ]
    df = create_history_df(
        spark,
        *[
            {"customer_name": name, "date": DAY_1, "total_order_value": Decimal(5)}
            for name in names
        ],
    )
    for _ in range(2):
        export_csv(df, str(tmp_path))
    records = []
    for part_path in tmp_path.glob("part-*"):
        with part_path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    assert sorted(record["customer_name"] for record in records) == sorted(names)
    assert {(r["date"], r["total_order_value"], r["action"]) for r in records} == {
        ("2026-02-01", "5.00", "")
    }
    assert_same_rows(
        collect_rows(read_csv_export(spark, str(tmp_path), df.schema)), collect_rows(df)
    )
    assert (
        dict(read_csv_export(spark, str(tmp_path)).dtypes)["total_order_value"]
        == "double"
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_csv(create_history_df(spark, {}), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_append_is_idempotent_and_skips_empty_loads(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "table"))
    df = create_history_df(spark, {"date": DAY_1}, {"date": None})
    table.append(df.limit(0), "empty")
    assert list(tmp_path.iterdir()) == []
    for load_id in ("first", "first", "second"):
        assert_same_rows(collect_rows(table.append(df, load_id)), collect_rows(df))
    assert_same_rows(collect_rows(table.read()), collect_rows(df) * 2)
    with pytest.raises(ValueError, match="other columns"):
        table.append(df.drop("time"), "third")


def test_parquet_high_water_mark_stops_at_latest_partition_with_valid_time(
    spark, tmp_path
):
    target = ParquetTarget(spark, str(tmp_path / "odd [name]"))
    assert target.high_water_mark("funnel") is None
    target.append("funnel", create_history_df(spark, {"time": "23:00:00"}), "undated")
    assert target.high_water_mark("funnel") is None
    target.append(
        "funnel",
        create_history_df(
            spark, {"date": DAY_1, "time": "08:15:00"}, {"date": DAY_2, "time": "x"}
        ),
        "first",
    )
    assert target.high_water_mark("funnel") == at("2026-02-01 08:15:00")

    target.append(
        "funnel",
        create_history_df(spark, {"date": DAY_2, "time": "07:00:00"}),
        "second",
    )
    (earlier_file,) = tmp_path.glob(f"*/funnel/*/date={DAY_1}/*.parquet")
    earlier_file.write_bytes(b"spoilt on purpose, so that reading this file would fail")
    assert target.high_water_mark("funnel") == at("2026-02-02 07:00:00")


def test_merge_inserts_late_events_and_ignores_replays(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "events"))
    existing_event = make_event(None, "2026-02-09 10:00:00", None, None)
    late_event = make_event("PLP", "2026-01-01 10:00:00")
    store.merge(
        create_raw_df(spark, "funnel_events", [existing_event, existing_event]), 1
    )
    second_batch_df = create_raw_df(
        spark, "funnel_events", [existing_event, late_event]
    )
    with fail_on_call(Storage, "move"), pytest.raises(InjectedFailure):
        store.merge(second_batch_df, 2)
    assert [store.merge(second_batch_df, run_no).count() for run_no in (2, 3)] == [1, 0]
    assert_same_rows(
        collect_rows(store.read().select("first_seq", "action", "run_no")),
        [(1, None, 1), (2, "PLP", 2)],
    )


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    orders = CurrentOrders(spark, str(tmp_path))
    initial_bills = [
        make_bill("A", created=at("2026-02-01")),
        make_bill("B", created=at("2026-02-05")),
    ]
    updates_df = create_raw_df(
        spark,
        "bills",
        [make_bill("A", created=at("2026-02-02"), landed_at=at("2026-02-20"))],
    )
    orders.upsert(create_raw_df(spark, "bills", initial_bills), "first")
    rows_before = collect_rows(orders.table.read())
    with fail_on_call(Storage, "write_json"), pytest.raises(InjectedFailure):
        orders.upsert(updates_df, "second")
    assert_same_rows(collect_rows(orders.table.read()), rows_before)

    assert (
        orders.upsert(updates_df, "second")
        == orders.upsert(updates_df, "second")
        == {"2026-02-01", "2026-02-02"}
    )
    orders.upsert(create_raw_df(spark, "bills", initial_bills), "first replayed")
    created_by_order = dict(
        collect_rows(orders.table.read().select("order_id", "created"))
    )
    assert created_by_order == {"A": at("2026-02-02"), "B": at("2026-02-05")}
    active_files = orders.table.read().inputFiles()
    assert orders.table.obsolete_folders()
    assert not [
        folder
        for folder in orders.table.obsolete_folders()
        if any(folder in file for file in active_files)
    ]


def test_store_name_restatement_is_idempotent(spark, tmp_path):
    table = RestatedTable(spark, str(tmp_path), col("date"))
    df = create_history_df(
        spark,
        {"store_name": "A"},
        {"store_name": "B"},
        {"store_name": "Z", "date": DAY_2},
    )
    table.replace(df.withColumn("name_as_loaded", col("store_name")), (), "copy")
    aliases = [{"spelling": old, "store_name": new} for old, new in ("AB", "BC", "ZY")]
    rewritten_partitions = [
        restate_store_names(table, create_raw_df(spark, "store_aliases", aliases[:n]))
        for n in (2, 2, 3)
    ]
    assert rewritten_partitions == [{"none"}, set(), {"2026-02-02"}]
    assert dict(collect_rows(table.read().select("id", "store_name"))) == {
        1: "B",
        2: "C",
        3: "Y",
    }


def test_table_instance_expires_only_versions_it_wrote(spark, tmp_path):
    RestatedTable(spark, str(tmp_path), col("date")).replace(
        create_history_df(spark, {}), (), "earlier run"
    )
    table = RestatedTable(spark, str(tmp_path), col("date"), kept_versions=2)
    for name in "ABCD":
        table.replace(create_history_df(spark, {"store_name": name}), ["none"], name)
    assert len(table.obsolete_folders()) == 2
    assert collect_rows(table.read().select("store_name")) == [("D",)]


def test_refresh_recovers_from_failure_between_table_writes(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    initial_events = [
        make_event("PLP", "2026-02-01 10:00:00"),
        make_event("PLP", "2026-02-02 10:00:00"),
    ]
    second_batch_df = create_raw_df(
        spark,
        "funnel_events",
        [*initial_events, make_event("PLP", "2026-02-01 11:00:00")],
    )
    summary.refresh(create_raw_df(spark, "funnel_events", initial_events), 1)
    with fail_on_call(RestatedTable, "replace"), pytest.raises(InjectedFailure):
        summary.refresh(second_batch_df, 2)
    for refresh_no in (2, 2, 3):
        summary.refresh(second_batch_df, refresh_no)
    assert_same_rows(
        collect_rows(summary.read()),
        [(DAY_1, "S1", "PLP", 2, 1), (DAY_2, "S1", "PLP", 1, 1)],
    )


def test_refresh_handles_boundary_timestamps(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    days = [date.min, date(1582, 10, 10), date.max]
    for refresh_no, times in enumerate([["00:00:00"], ["00:00:00", "23:59:59"]], 1):
        events = [make_event("PLP", f"{day} {time}") for day in days for time in times]
        summary.refresh(create_raw_df(spark, "funnel_events", events), refresh_no)
    assert_same_rows(
        collect_rows(summary.read()), [(day, "S1", "PLP", 2, 1) for day in days]
    )


def test_database_append_is_idempotent_and_preserves_nulls_and_multibyte_characters(
    spark, database
):
    df = create_history_df(
        spark,
        {"customer_name": "😀" * 255, "action": "PLP ", "date": DAY_1},
        {"date": DAY_2},
        {},
    )
    append_to_database(df.limit(0), database, "funnel", "empty", TEXT_WIDTHS)
    assert not database.has_table("funnel")
    for _ in range(2):
        append_to_database(
            df, database, "funnel", "first", TEXT_WIDTHS, index_on="pos_order_id"
        )
    assert_same_rows(
        collect_rows(database.read("funnel", split_on="date")), collect_rows(df)
    )


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    df = create_history_df(spark, {}, {})
    original_writer = database_sink._writer
    retried_tables = []

    def writer_with_one_retry(batch_df, target, table):
        if "stage" in table and not retried_tables:
            retried_tables.append(table)
            batch_df = batch_df.union(batch_df)
        return original_writer(batch_df, target, table)

    monkeypatch.setattr(database_sink, "_writer", writer_with_one_retry)
    append_to_database(df, database, "funnel", "first", TEXT_WIDTHS)
    assert_same_rows(collect_rows(database.read("funnel")), collect_rows(df))
    assert not database.has_table(retried_tables[0])


def test_database_high_water_mark_ignores_invalid_timestamps(spark, database):
    assert database.high_water_mark("funnel") is None
    invalid_rows = [
        {"date": DAY_2, "time": time}
        for time in (None, "", "24:00:00", "9:00:00", "10:00:00 ", "10:6a:00")
    ]
    append_to_database(
        create_history_df(spark, *invalid_rows, {"time": "23:00:00"}),
        database,
        "funnel",
        "first",
        TEXT_WIDTHS,
    )
    assert database.high_water_mark("funnel") is None
    append_to_database(
        create_history_df(spark, {"date": DAY_1, "time": "08:15:00"}),
        database,
        "funnel",
        "second",
        TEXT_WIDTHS,
    )
    assert database.high_water_mark("funnel") == at("2026-02-01 08:15:00")


def test_unreachable_database_is_not_treated_as_initial_load(spark, database):
    with pytest.raises(Exception, match="not found"):
        Database(spark, "jdbc:derby:memory:absent").high_water_mark("funnel")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
        assert resolve_shared_folder(spark) in file
        assert Storage(spark).exists(file)
    assert not Storage(spark).exists(file)
