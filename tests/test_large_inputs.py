"""Tests for the optimizations that limit disk usage, shuffles and task memory on large inputs. All rows are synthetic."""

from __future__ import annotations

import gzip
import io
import re
from contextlib import redirect_stdout
from dataclasses import replace
from itertools import groupby
from threading import Event

import pyarrow.parquet as pq
import pytest

from ordertrail.maintenance.jobs import funnel_restate_new_shops
from ordertrail.operators.dedup import deduplicate_records
from ordertrail.operators.joins import BROADCAST_BYTES_SETTING
from ordertrail.plans import presets
from ordertrail.plans.delivery import Delivery
from ordertrail.plans.funnel import build_funnel
from ordertrail.plans.runner import Locations, read_target_table, run_load
from ordertrail.quality import repeats
from ordertrail.schemas import BILLS, EVENTS, POS, SHOPS
from ordertrail.session import session_settings
from ordertrail.sinks.files import read_csv_export
from ordertrail.sinks.layouts import DatePartitionLayout, OrderBucketLayout
from ordertrail.sizing import (
    SHUFFLE_PARTITIONS,
    TASK_BYTES_SETTING,
    get_task_size_settings,
)
from ordertrail.sources.formats import ParquetFormat
from ordertrail.sources.tables import read_table
from ordertrail.streaming.events import DistinctEvents
from ordertrail.workspace import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    make_bill,
    make_event,
    create_raw_df,
    write_landing_parquet,
    make_shop,
    make_pos_line,
    write_tables,
)
from tests.stops import InjectedFailure, fail_before_publish


def make_view_events(count: int, day: str = "2026-02-09") -> list[dict]:
    return [
        make_event("PLP", f"{day} 10:{n // 60:02d}:{n % 60:02d}", f"555{n:04d}")
        for n in range(count)
    ]


@pytest.fixture
def locations(tmp_path) -> Locations:
    landing_dir = tmp_path / "landing"
    write_landing_parquet(landing_dir, SHOPS, "", [make_shop("S1", "Alpha Deli")])
    write_landing_parquet(
        landing_dir,
        EVENTS,
        1,
        [*make_view_events(3), make_event("ORDER", "2026-02-09 11:00:00")],
    )
    write_landing_parquet(
        landing_dir,
        BILLS,
        1,
        [make_bill(f"SWYO{n}", customer_name='Ann, "A"\nback door') for n in range(40)],
    )
    return Locations(
        *[str(tmp_path / name) for name in ("landing", "archive", "export", "target")]
    )


def assert_compressed_export(export_dir, target_df) -> None:
    part_files = list(export_dir.glob("part-*"))
    assert {part.suffix for part in part_files} == {".gz"}
    assert {
        gzip.decompress(part.read_bytes()).decode().split("\n")[0]
        for part in part_files
    } == {",".join(target_df.columns)}
    assert_same_rows(
        collect_rows(
            read_csv_export(target_df.sparkSession, str(export_dir), target_df.schema)
        ),
        collect_rows(target_df),
    )


def test_large_export_is_compressed_and_complete(spark, tmp_path, locations):
    plan = replace(presets.FULL, most_plain_rows=10)
    assert (
        run_load(spark, plan, locations, ParquetFormat()).counts["funnel_data_rows"]
        == 82
    )
    assert_compressed_export(
        tmp_path / "export" / presets.FUNNEL,
        read_target_table(spark, plan, locations.target),
    )
    assert [
        presets.FULL.compresses_export(row_count)
        for row_count in (1_000_000, 1_000_001)
    ] == [False, True]
    assert not replace(plan, most_plain_rows=None).compresses_export(10**12)


def test_partition_count_scales_with_file_size_and_preserves_finer_settings(
    spark, tmp_path
):
    events_df = read_table(
        spark,
        write_tables(tmp_path, funnel_events=make_view_events(3000)),
        "funnel_events",
    )
    with session_settings(
        spark, {TASK_BYTES_SETTING: "2000", "spark.sql.files.maxPartitionBytes": "1k"}
    ):
        settings = get_task_size_settings(events_df)
    assert (
        int(settings[SHUFFLE_PARTITIONS])
        == (tmp_path / "funnel_events.parquet").stat().st_size // 2000 + 1
    )
    assert settings["spark.sql.files.maxPartitionBytes"] == "1024"
    for df in (events_df, spark.createDataFrame([(1,)], "of_unknown_size int")):
        assert get_task_size_settings(df)[SHUFFLE_PARTITIONS] == spark.conf.get(
            SHUFFLE_PARTITIONS
        )


def test_small_incremental_load_overwrites_compressed_backfill_export(
    spark, tmp_path, locations
):
    plan = replace(presets.INCREMENTAL, most_plain_rows=10)
    export_dir = tmp_path / "export" / presets.FUNNEL
    run_load(spark, plan, locations, ParquetFormat())
    assert_compressed_export(
        export_dir, read_target_table(spark, plan, locations.target)
    )
    write_landing_parquet(
        tmp_path / "landing", EVENTS, 2, make_view_events(2, "2026-02-10")
    )
    run_load(spark, plan, locations, ParquetFormat())
    assert {part.suffix for part in export_dir.glob("part-*")} == {".csv"}
    assert read_csv_export(spark, str(export_dir)).count() == 2


def test_restatement_moves_orders_without_rewriting_non_order_rows(spark, tmp_path):
    unmapped_events = [
        make_event(action, "2026-02-09 09:00:00", shop="S2")
        for action in ("PDP", "ORDER")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        funnel_events=[
            *unmapped_events,
            *make_view_events(3),
            make_event("ORDER", "2026-02-09 11:00:00"),
        ],
        shops=[make_shop("S1", "Alpha Deli")],
        bills=[
            make_bill(f"SWYO{n}", shop_id="S2", restaurant_name="Beta Wok")
            for n in range(2)
        ],
    )
    restated_df = funnel_restate_new_shops(spark, data_dir, str(tmp_path / "out"))
    expected = [("PLP", "S1")] * 4 + [("PDP", "S2"), ("ORDER", "S2")] * 2
    assert_same_rows(collect_rows(restated_df.select("action", "shop_id")), expected)
    all_versions_df = spark.read.parquet(
        str(tmp_path / "out" / "restated_funnel" / "data"), recursiveFileLookup=True
    )
    assert all_versions_df.filter("pos_order_id IS NULL").count() == 6


def test_state_partition_count_scales_with_event_backlog(spark, tmp_path):
    write_landing_parquet(tmp_path / "landing", EVENTS, 1, make_view_events(1000) * 2)
    (export_file,) = (tmp_path / "landing").iterdir()
    job = DistinctEvents(spark, str(tmp_path / "landing"), str(tmp_path / "output"))
    with session_settings(
        spark,
        {
            TASK_BYTES_SETTING: str(export_file.stat().st_size // 4),
            SHUFFLE_PARTITIONS: "2",
        },
    ):
        job.catch_up()
    assert (
        len(
            list(
                (tmp_path / "output" / "checkpoints" / job.name / "state" / "0").glob(
                    "[0-9]*"
                )
            )
        )
        == 5
    )
    assert job.read().count() == 1000


def test_catch_up_on_empty_landing_dir_produces_no_rows(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = DistinctEvents(spark, str(tmp_path / "landing"), str(tmp_path / "output"))
    job.catch_up()
    assert job.read().count() == 0


def test_deduplication_partition_count_scales_with_input_size(spark, tmp_path, capsys):
    events_df = read_table(
        spark,
        write_tables(tmp_path, funnel_events=make_view_events(3000) * 2),
        "funnel_events",
    )
    task_bytes = (tmp_path / "funnel_events.parquet").stat().st_size // 12
    with session_settings(spark, {TASK_BYTES_SETTING: str(task_bytes)}):
        deduplicated_df = deduplicate_records(events_df)
    deduplicated_df.explain()
    assert ", 13), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(
        collect_rows(deduplicated_df), collect_rows(events_df.filter("seq <= 3000"))
    )


def count_shuffles_by(column: str, df) -> int:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return len(
        re.findall(rf"Exchange hashpartitioning\(.*\b{column}#", plan.getvalue())
    )


def assert_events_shuffle_once_unless_skewed(spark, rules, row_count: int) -> None:
    shops_df = create_raw_df(spark, "shops", [make_shop("S1", "Alpha Deli")])
    pos_lines_df = create_raw_df(
        spark,
        "pos_lines",
        [make_pos_line("SWYO1", "Tea"), make_pos_line("SWYO1", "Bun")],
    )
    guest_views = [
        {**view, "customer_number": number}
        for view in make_view_events(30)
        for number in ("5550000", "5550000.0", None)
    ]
    events = [
        {**row, "store_name": "Alpha Deli"}
        for row in (make_event("ORDER", "2026-02-09 11:00:00"), *guest_views)
    ] * 2
    baseline_df, skewed_df = (
        build_funnel(
            create_raw_df(spark, "funnel_events", rows), shops_df, pos_lines_df, rules
        )
        for rows in (events, events + events[:1] * 50)
    )
    assert (
        count_shuffles_by("time", baseline_df),
        count_shuffles_by("time", skewed_df),
    ) == (0, 1)
    assert len(rows := collect_rows(baseline_df)) == row_count
    assert_same_rows(rows, collect_rows(skewed_df))


def test_funnel_by_name_reuses_join_shuffle_for_deduplication(spark, as_if_large):
    assert_events_shuffle_once_unless_skewed(spark, presets.ORDER_FUNNEL_BY_NAME, 61)


def test_funnel_by_id_reuses_join_shuffle_for_deduplication(spark, as_if_large):
    assert_events_shuffle_once_unless_skewed(spark, presets.ORDER_FUNNEL_BY_ID, 61)


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (50, 2)])
def test_deduplication_adds_second_shuffle_only_for_hot_keys(
    spark, as_if_large, copies, shuffles
):
    duplicate = make_event(None, None)
    records = (
        [{**duplicate, "file_name": "b.csv"}] * copies
        + [{**duplicate, "file_name": "a.csv"}] * 3
        + make_view_events(2)
    )
    events_df = create_raw_df(spark, "funnel_events", records)
    deduplicated_df = repeats.deduplicate_with_copy_counts(
        events_df, repeats.list_files(events_df)
    )
    assert count_shuffles_by("event_ts", deduplicated_df) == shuffles
    expected = [
        (1, "b.csv", copies),
        (copies + 4, "export.csv", 1),
        (copies + 5, "export.csv", 1),
    ]
    assert_same_rows(
        collect_rows(deduplicated_df.select("seq", "file_name", "copies_in_file")),
        expected,
    )


def test_item_funnel_reuses_join_shuffle_for_deduplication(spark, as_if_large):
    assert_events_shuffle_once_unless_skewed(spark, presets.ITEM_FUNNEL, 62)


def test_resumed_load_leaves_one_compressed_export_per_table(
    spark, tmp_path, locations
):
    write_landing_parquet(
        tmp_path / "landing",
        POS,
        1,
        [make_pos_line(f"SWYO{n}", "Tea") for n in range(40)],
    )
    plan = replace(presets.THREE_TABLES_BY_ID, most_plain_rows=10)
    with fail_before_publish("funnel_data.json"), pytest.raises(InjectedFailure):
        run_load(spark, plan, locations, ParquetFormat())
    counts = run_load(spark, plan, locations, ParquetFormat()).counts
    assert [counts[f"{table}_rows"] for table in plan.tables] == [43, 40, 40]
    for table in plan.tables:
        assert_compressed_export(
            tmp_path / "export" / table,
            read_target_table(spark, plan, locations.target, table),
        )


def test_load_sorts_rows_by_visit_and_compresses_with_zstd(spark, tmp_path, locations):
    events = [
        {**view, "customer_number": f"555000{n % 3}"}
        for n, view in enumerate(make_view_events(30, "2026-02-10"))
    ]
    run_load(spark, presets.INCREMENTAL, locations, ParquetFormat())
    write_landing_parquet(tmp_path / "landing", EVENTS, 2, events)
    run_load(spark, presets.INCREMENTAL, locations, ParquetFormat())
    (part_file,) = map(
        pq.ParquetFile, tmp_path.glob("target/*/*/date=2026-02-10/part-*")
    )
    stored_keys = [
        (row["customer_number"], row["time"]) for row in part_file.read().to_pylist()
    ]
    assert stored_keys == sorted(
        (view["customer_number"], view["event_ts"][11:]) for view in events
    )
    assert part_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_order_bucketing_shuffles_only_order_rows(spark, as_if_large):
    events_df = create_raw_df(
        spark,
        "funnel_events",
        [*make_view_events(30), make_event("ORDER", "2026-02-09 11:00:00")],
    )
    pos_lines_df = create_raw_df(
        spark,
        "pos_lines",
        [make_pos_line("SWYO1", "Tea"), make_pos_line("SWYO2", "Bun")],
    )
    funnel_df = build_funnel(
        events_df,
        create_raw_df(spark, "shops", [make_shop("S1", "Alpha Deli")]),
        pos_lines_df,
        presets.ORDER_FUNNEL_BY_ID,
    )
    bucketed_df = OrderBucketLayout("pos_order_id").arrange(funnel_df)
    assert (
        count_shuffles_by("_together", bucketed_df),
        count_shuffles_by("order_bucket", bucketed_df),
    ) == (0, 1)
    assert (
        count_shuffles_by(
            "for_order_event", funnel_df.filter("pos_order_id IS NOT NULL")
        )
        == 0
    )
    assert count_shuffles_by("for_order_event", bucketed_df) == count_shuffles_by(
        "for_order_event", funnel_df
    )
    assert len(rows := collect_rows(bucketed_df.drop("order_bucket"))) == 32
    assert_same_rows(rows, collect_rows(funnel_df))


def test_pos_line_details_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        funnel_events=[make_event("ORDER", "2026-02-09 11:00:00")],
        shops=[make_shop("S1", "Alpha Deli")],
        pos_lines=[make_pos_line(f"SWYO{n}", "Tea") for n in range(3000)],
    )
    partition_counts = []

    def materialize_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df)

    monkeypatch.setattr("ordertrail.plans.funnel.materialize", materialize_spy)
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("funnel_events", "shops", "pos_lines")
    ]
    task_bytes = (tmp_path / "pos_lines.parquet").stat().st_size // 12
    with session_settings(
        spark,
        {TASK_BYTES_SETTING: str(task_bytes), "spark.sql.adaptive.enabled": "false"},
    ):
        assert build_funnel(*input_dfs, presets.ITEM_FUNNEL).count() == 3000
    assert partition_counts == [13]


def test_unlisted_event_count_keeps_task_size_limit_after_append(
    spark, locations, monkeypatch
):
    append_done, task_bytes = Event(), []

    def count_after_append(delivery):
        assert append_done.wait(300)
        task_bytes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return 0

    monkeypatch.setattr(Delivery, "count_unlisted_events", count_after_append)
    monkeypatch.setattr(
        "ordertrail.plans.runner.export_csv", lambda *_: append_done.set()
    )
    with session_settings(spark, {TASK_BYTES_SETTING: "50000"}):
        run_load(
            spark,
            replace(presets.THREE_TABLES_BY_ID, side_tables=()),
            locations,
            ParquetFormat(),
        )
    assert task_bytes == ["50000"]


@pytest.mark.parametrize(("broadcast_bytes", "shuffled_joins"), [(1000, 1), (0, 2)])
def test_browsing_events_shuffle_only_when_returning_customers_exceed_broadcast_limit(
    spark, tmp_path, capsys, broadcast_bytes, shuffled_joins
):
    customer_numbers = ("5550001", "5550002", "5559999", None)
    events = [
        make_event(action, "2026-02-09 11:00:00", number)
        for action in ("PLP", None, "ORDER")
        for number in customer_numbers
    ]
    data_dir = write_tables(
        tmp_path,
        funnel_events=events * 2,
        shops=[make_shop("S1", "Alpha Deli")],
        bills=[
            *(make_bill(f"SWYO{n}", f"555{n:04d}") for n in range(200)),
            *[make_bill(None, customer_name="Ann")] * 2,
        ],
    )
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("funnel_events", "shops", "bills")
    ]
    broadcast_settings = {
        BROADCAST_BYTES_SETTING: str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_settings):
        funnel_df = build_funnel(*input_dfs, presets.BILL_FUNNEL)
        funnel_df.explain()
        join_strategies = re.findall(
            r"(\w+Join) \[customer_number#.*LeftOuter", capsys.readouterr().out
        )
        assert len(rows := collect_rows(funnel_df)) == 34
    assert join_strategies == ["SortMergeJoin"] * shuffled_joins + [
        "BroadcastHashJoin"
    ] * (2 - shuffled_joins)
    assert_same_rows(rows, collect_rows(build_funnel(*input_dfs, presets.BILL_FUNNEL)))


def test_rows_are_clustered_by_visit_before_load_shuffle(spark, tmp_path, capsys):
    events = [
        {**view, "customer_number": f"555000{n % 3}", "shop_id": f"S{n % 2}"}
        for n, view in enumerate(make_view_events(60))
    ]
    data_dir = write_tables(
        tmp_path,
        funnel_events=events,
        shops=[make_shop("S0", "Alpha Deli"), make_shop("S1", "Beta Wok")],
    )
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("funnel_events", "shops", "bills")
    ]
    counted_df = build_funnel(*input_dfs, presets.BILL_FUNNEL, counted=True)
    visits = groupby(
        counted_df.collect(), lambda row: (row.store_name, row.customer_number)
    )
    assert [len(list(rows)) for _, rows in visits] == [10] * 6
    DatePartitionLayout().arrange(counted_df).explain()
    assert re.search(
        r"REBALANCE_PARTITIONS_BY_COL.* Sort \[\(shiftleft",
        capsys.readouterr().out,
        re.DOTALL,
    )
