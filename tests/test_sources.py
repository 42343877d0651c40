"""Tests for reading files from a landing folder. Names and phone numbers in the test data are synthetic."""

from __future__ import annotations

import gzip
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordertrail.plans.raw_tables import import_exports, import_export_kind
from ordertrail.schemas import BILLS, EVENTS, POS, SHOPS, MissingColumnsError
from ordertrail.session import session_settings
from ordertrail.sources import formats
from ordertrail.sources.formats import CsvFormat, ParquetFormat
from ordertrail.sources.scans import scan_events, scan_folder, scan_orders
from ordertrail.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    at,
    make_bill,
    make_event,
    write_landing_csv,
    write_landing_parquet,
    make_shop,
    make_pos_line,
)
from tests.stops import InjectedFailure, fail_before_publish


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def read_landing_events(spark, landing, *columns: str, **options) -> list[tuple]:
    events_df = scan_events(
        spark, str(landing), str(landing.parent), CsvFormat(**options)
    )
    return collect_rows(events_df.orderBy("seq").select(*columns))


def test_columns_are_resolved_from_each_file_header(spark, landing):
    files = {
        "funnelanalysis_a.csv": "Action,Shop ID,Store name\r\nPLP,S1,Alpha\r\n",
        "funnelanalysis b [1]+%.csv": '﻿"Shop ID", Build ,  Action ,Action\nS2,7,PDP,ignored\n',
        "funnelanalysis_c.csv": "\n\nAction,Shop ID\n\nORDER\n",
        "funnelanalysis_header_only.csv": "Action,Shop ID\n",
        "funnelanalysis_empty.csv": "",
        "funnelanalysis_d.csv.tmp": "Action\nHOME\n",
        "old_funnelanalysis.csv": "Action\nHOME\n",
    }
    for name, content in files.items():
        (landing / name).write_bytes(content.encode())
    assert_same_rows(
        read_landing_events(
            spark, landing, "file_name", "action", "shop_id", "store_name"
        ),
        [
            ("funnelanalysis_a.csv", "PLP", "S1", "Alpha"),
            ("funnelanalysis b [1]+%.csv", "PDP", "S2", None),
            ("funnelanalysis_c.csv", "ORDER", None, None),
        ],
    )


def test_null_tokens_become_null_and_other_values_are_preserved(spark, landing):
    (landing / "funnelanalysis.csv").write_text(
        'Action\nNA\n"N/A"\n""\nNULL\n NA\n"a, ""b"""\n007\n'
    )
    assert read_landing_events(spark, landing, "action") == [(None,)] * 3 + [
        ("NULL",),
        (" NA",),
        ('a, "b"',),
        ("007",),
    ]
    assert read_landing_events(spark, landing, "action", null_tokens=("NULL",))[:4] == [
        ("NA",),
        ("N/A",),
        ("",),
        (None,),
    ]


def test_records_with_extra_fields_are_quarantined(spark, landing):
    (landing / "funnelanalysis.csv").write_text(
        "Action,Shop ID\nPLP,S1,x\nPDP,S1,\nORDER,S1\n"
    )
    assert read_landing_events(spark, landing, "action") == [("ORDER",)]
    quarantined_df = spark.read.parquet(str(landing.parent / "rejected_events")).select(
        "file_name", "line_text"
    )
    assert_same_rows(
        collect_rows(quarantined_df),
        [("funnelanalysis.csv", "PLP,S1,x"), ("funnelanalysis.csv", "PDP,S1,")],
    )


def test_reads_multiline_records(spark, landing):
    names = ['One\n\n"two", three', None, "Plain"]
    write_landing_csv(landing, EVENTS, 1, [make_event("PLP", "t", store_name="First")])
    write_landing_csv(
        landing, EVENTS, 2, [make_event(None, "t", store_name=name) for name in names]
    )
    assert read_landing_events(spark, landing, "event_ts", "store_name") == [
        ("t", name) for name in ["First", *names]
    ]


@pytest.mark.parametrize("later_quotes", ["", '"Tea, iced"', '"two\nlines"'])
def test_unclosed_quote_quarantines_only_malformed_record(spark, landing, later_quotes):
    # The malformed quoting is synthetic test data.
    names = {9: '"never closed', 500: later_quotes}
    records = [f"PLP,{i},{names.get(i, '')}\n" for i in range(1000)]
    (landing / "funnelanalysis.csv").write_text(
        "".join(["Action,Timestamp,Store name\n", *records])
    )
    assert read_landing_events(spark, landing, "event_ts") == [
        (str(i),) for i in range(1000) if i != 9
    ]
    quarantined_df = spark.read.parquet(str(landing.parent / "rejected_events"))
    assert collect_rows(quarantined_df.select("line_text")) == [
        ('PLP,9,"never closed',)
    ]


def test_wide_multiline_csv_rejects_records_with_extra_fields(spark, landing):
    header = ",".join(["Action", *map(str, range(198)), "Shop ID"])
    delimiters = "," * 199
    (landing / "funnelanalysis.csv").write_text(
        f'{header}\n"a\nb"{delimiters}S1\nPLP{delimiters}S2,\n"c\nd"{delimiters}S3,\nPDP{delimiters}S4'
    )
    assert read_landing_events(spark, landing, "action", "shop_id") == [
        ("a\nb", "S1"),
        ("PDP", "S4"),
    ]


def test_quoted_fields_are_preserved_across_input_splits(spark, landing, as_if_large):
    rng = random.Random(1)
    values = [
        tuple(
            "".join(rng.choices('a",\n\r \\é', k=rng.randint(1, 5))) for _ in range(3)
        )
        for _ in range(600)
    ]
    write_landing_csv(
        landing,
        EVENTS,
        1,
        [make_event(action, time, store_name=name) for action, time, name in values],
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert (
            read_landing_events(spark, landing, "action", "event_ts", "store_name")
            == values
        )


def test_reads_carriage_return_line_endings(spark, landing):
    (landing / "funnelanalysis.csv").write_bytes(b'Action,Shop ID\r"a\nb",S1\rPDP,S2\r')
    assert read_landing_events(spark, landing, "action", "shop_id") == [
        ("a\nb", "S1"),
        ("PDP", "S2"),
    ]


def test_parquet_exports_with_overlapping_seq_are_renumbered_in_file_order(
    spark, landing
):
    write_landing_parquet(
        landing, EVENTS, 1, [make_event("PLP", "a"), make_event("ORDER", "b")]
    )
    write_landing_parquet(landing, EVENTS, 2, [make_event("ORDER", "c")])
    events_df = scan_events(spark, str(landing), str(landing.parent), ParquetFormat())
    assert collect_rows(events_df.orderBy("seq").select("seq", "event_ts")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_row_order_is_preserved_across_files_and_splits(spark, landing):
    write_landing_csv(
        landing,
        EVENTS,
        "z",
        [make_event("PLP", n) for n in range(1, 2000)],
        landed="2026-02-01 02:00",
    )
    write_landing_csv(
        landing,
        EVENTS,
        "a",
        [make_event("PLP", n) for n in range(2000, 4000)],
        landed="2026-02-02 02:00",
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert read_landing_events(spark, landing, "event_ts") == [
            (str(n),) for n in range(1, 4000)
        ]


def test_executor_loss_between_file_scans_does_not_change_results(
    spark, landing, monkeypatch
):
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    original_align_records = formats.align_records

    def align_with_reduced_parallelism(*args):
        spark.conf.set(parallelism_key, "1")
        return original_align_records(*args)

    monkeypatch.setattr(formats, "align_records", align_with_reduced_parallelism)
    for label in "abcd":
        write_landing_csv(landing, EVENTS, label, [make_event("PLP", label)])
    with session_settings(spark, {parallelism_key: "8"}):
        assert read_landing_events(spark, landing, "event_ts") == [
            ("a",),
            ("b",),
            ("c",),
            ("d",),
        ]


def test_reads_export_directory_of_part_files(spark, landing):
    export_dir = landing / "funnelanalysis.csv"
    export_dir.mkdir()
    (export_dir / "part-0.csv").write_text("Action,Shop ID\nPLP,S1\n")
    (export_dir / "part-1.csv.gz").write_bytes(
        gzip.compress(b"Shop ID,Action\nS2,PDP\n")
    )
    (export_dir / "_SUCCESS").touch()
    assert read_landing_events(spark, landing, "file_name", "action") == [
        (export_dir.name, "PLP"),
        (export_dir.name, "PDP"),
    ]


def test_empty_landing_folder_returns_empty_df_with_same_schema(spark, landing):
    empty_df = scan_orders(spark, str(landing), str(landing.parent))
    write_landing_csv(landing, POS, 1, [make_pos_line("SWYO1", "Tea")])
    assert empty_df.isEmpty()
    assert (
        empty_df.dtypes == scan_orders(spark, str(landing), str(landing.parent)).dtypes
    )


def test_scan_orders_casts_columns_and_numbers_bills_first(spark, landing):
    write_landing_csv(
        landing,
        POS,
        1,
        [make_pos_line("SWYO1", "Tea", value="1.234", created="soon")],
        landed="2026-02-01",
    )
    earlier_bills = [
        make_bill("B1", created=at("2026-02-01 10:00")),
        make_bill("B2", paid="-3"),
    ]
    write_landing_csv(landing, BILLS, "b", earlier_bills, landed="2026-02-02")
    write_landing_csv(landing, BILLS, "a", [make_bill("A1")], landed="2026-02-03")
    orders_df = scan_orders(spark, str(landing), str(landing.parent)).orderBy("row_no")
    columns = (
        "row_no",
        "order_id",
        "created",
        "amount_paid",
        "item_name",
        "total_order_value",
    )
    assert collect_rows(orders_df.select(*columns)) == [
        (1, "A1", None, Decimal(10), None, None),
        (2, "B1", at("2026-02-01 10:00"), Decimal(10), None, None),
        (3, "B2", None, Decimal(-3), None, None),
        (4, None, None, None, "Tea", None),
    ]


def test_latest_export_is_selected_by_landing_time_then_name(spark, landing):
    for label, landed_at in {
        "z": "2026-02-01",
        "a": "2026-02-02",
        "b": "2026-02-02",
    }.items():
        write_landing_csv(landing, EVENTS, label, [make_event("PLP", label)], landed_at)
    latest_df = scan_folder(
        spark,
        str(landing),
        [EVENTS],
        EVENTS.fields,
        str(landing.parent),
        newest_only=True,
    )
    assert collect_rows(latest_df.select("event_ts", "landed_at")) == [
        ("b", at("2026-02-02"))
    ]


def test_parquet_exports_are_conformed_to_declared_schema(spark, landing):
    columns = {
        "seq": [1],
        "action ": ["PLP"],
        "event_ts": ["t"],
        "customer_number": [55500000001.0],
        "shop_id": [7],
    }
    pq.write_table(pa.table(columns), landing / "funnelanalysis.parquet")
    events_df = scan_folder(
        spark,
        str(landing),
        [EVENTS],
        EVENTS.fields,
        str(landing.parent),
        ParquetFormat(),
    )
    assert collect_rows(events_df.select(*EVENTS.types)) == [
        ("PLP", "t", "55500000001", "7", None)
    ]


def test_read_table_raises_on_missing_column(spark, tmp_path):
    pq.write_table(pa.table({"seq": [1], "gfid": ["S1"]}), tmp_path / "shops.parquet")
    with pytest.raises(MissingColumnsError, match="table shops: store_name"):
        read_table(spark, str(tmp_path), "shops")


def test_import_loads_each_export_into_raw_tables_once(spark, landing, tmp_path):
    data_dir = str(tmp_path / "raw")
    write_landing_csv(landing, SHOPS, "", [make_shop("S1", "Alpha")])
    write_landing_csv(
        landing, EVENTS, 1, [make_event("PLP", "a"), make_event("PDP", "b")]
    )
    assert import_exports(spark, str(landing), data_dir) == {
        "funnel_events": 2,
        "bills": 0,
        "pos_lines": 0,
    }
    write_landing_csv(
        landing, EVENTS, 2, [make_event("ORDER", "c")], landed="2026-02-11 02:00"
    )
    assert import_exports(spark, str(landing), data_dir)["funnel_events"] == 1
    events_df = read_table(spark, data_dir, "funnel_events").orderBy("seq")
    assert collect_rows(events_df.select("seq", "action")) == [
        (1, "PLP"),
        (2, "PDP"),
        (3, "ORDER"),
    ]
    assert collect_rows(read_table(spark, data_dir, "shops").drop("seq")) == [
        ("S1", "Alpha")
    ]


def test_failed_import_recovers_on_next_run(spark, landing, tmp_path):
    data_dir = str(tmp_path / "raw")
    write_landing_csv(landing, SHOPS, "", [make_shop("S1", "Alpha")])
    write_landing_csv(landing, EVENTS, 1, [make_event("PLP", "a")])
    with fail_before_publish("load_id="), pytest.raises(InjectedFailure):
        import_exports(spark, str(landing), data_dir)
    assert [
        import_exports(spark, str(landing), data_dir)["funnel_events"] for _ in range(2)
    ] == [1, 0]
    assert collect_rows(
        read_table(spark, data_dir, "funnel_events").select("action")
    ) == [("PLP",)]


def test_new_export_with_reused_file_name_is_imported_and_archived_once(
    spark, landing, tmp_path
):
    def run_import() -> int:
        return import_export_kind(
            spark,
            str(landing),
            str(tmp_path / "raw"),
            POS,
            archive=str(tmp_path / "archive"),
        )

    write_landing_csv(landing, POS, "", [make_pos_line("SWYO1", "Tea")])
    with fail_before_publish("archive/pos_lines"), pytest.raises(InjectedFailure):
        run_import()
    assert run_import() == 0
    write_landing_csv(
        landing, POS, "", [make_pos_line("SWYO2", "Bun")] * 2, landed="2026-02-11 02:00"
    )
    assert [run_import(), run_import()] == [2, 0]
    assert read_table(spark, str(tmp_path / "raw"), "pos_lines").count() == 3
    assert (
        len(list(tmp_path.glob("archive/*/*/data.csv"))),
        list(landing.iterdir()),
    ) == (2, [])
    manifests = sorted(tmp_path.glob("raw/imports/pos_lines/*.json"))
    assert [json.loads(manifest.read_text())["records"] for manifest in manifests] == [
        {"data.csv": 1},
        {"data.csv": 2},
    ]
