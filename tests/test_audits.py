"""Tests that audit results are consistent with the load they describe."""

from __future__ import annotations

from ordertrail.expected import with_shared_views
from ordertrail.plans.jobs import funnel_by_bill
from ordertrail.quality import jobs
from ordertrail.quality.events import validate_events
from ordertrail.quality.repairs import repair_events
from ordertrail.schemas import RAW_TABLES
from ordertrail.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import at, make_event, create_raw_df, make_shop, write_tables


def test_final_ledger_count_matches_funnel_row_count(spark, awkward_dir):
    *_, last_step = (
        jobs.load_row_ledger(spark, awkward_dir).orderBy("step_no").collect()
    )
    assert last_step.rows_after == funnel_by_bill(spark, awkward_dir).count()


def test_replayable_flag_matches_load_validation(spark, awkward_dir):
    repaired_df = jobs.events_repair(spark, awkward_dir).select(
        *RAW_TABLES["funnel_events"], "replayable"
    )
    validated_df = validate_events(repaired_df, read_table(spark, awkward_dir, "shops"))
    outcomes_df = validated_df.selectExpr(
        "replayable", "verdict NOT IN ('bad_time', 'unmapped_shop')"
    )
    assert set(collect_rows(outcomes_df)) == {(True, True), (False, False)}


def test_repair_skips_ambiguous_shop_matches(spark):
    shops = [
        make_shop("S1", "Alpha"),
        make_shop("S2", "Chain"),
        make_shop("S3", "Chain"),
        make_shop("X1", "Big"),
        make_shop("x1", "Small"),
    ]
    raw_shop_keys = [
        (" s1", "Chain"),
        (None, "Alpha."),
        ("S9", "Alpha."),
        ("", "Chain"),
        ("X1 ", None),
    ]
    events = [
        make_event("PLP", "2026-02-01 10:00:00", shop=shop_id, store_name=name)
        for shop_id, name in raw_shop_keys
    ]
    aliases = [{"spelling": "Alpha.", "store_name": "Alpha"}]
    repaired_df = repair_events(
        create_raw_df(spark, "funnel_events", events),
        create_raw_df(spark, "shops", shops),
        create_raw_df(spark, "store_aliases", aliases),
    )
    assert_same_rows(
        collect_rows(repaired_df.select("shop_id", "shop_repair")),
        [
            ("S1", "tidied_id"),
            ("S1", "store_name"),
            ("S9", "impossible"),
            ("", "impossible"),
            ("X1 ", "impossible"),
        ],
    )
    assert_same_rows(
        collect_rows(repaired_df.select("shop_id_as_sent", "store_name")), raw_shop_keys
    )


def test_free_form_parsing_flags_timestamps_the_standard_load_would_lose(
    spark, tmp_path
):
    # The malformed timestamps are synthetic.
    cases = {
        "2026-02-01 10:00:00,250": (at("2026-02-01 10:00"), "standard"),
        "02/01/2026 10:00:00": (at("2026-02-01 10:00"), "recovered"),
        " Sunday, 1 February 2026 10:00 pm": (at("2026-02-01 22:00"), "recovered"),
        "2026-01-05 10:00:00, PM": (at("2026-01-05 22:00"), "corrected"),
        "1767607200123": (at("2026-01-05 10:00"), "recovered"),
        "2026010510": (None, "unreadable"),
        "5550000001": (None, "unreadable"),
        "2026-02-30 10:00:00": (None, "unreadable"),
        "": (None, "unreadable"),
        None: (None, "missing"),
    }
    data_dir = write_tables(
        tmp_path, funnel_events=[make_event("PLP", text) for text in cases] * 2
    )
    parsed_df = jobs.event_time_free_form(spark, data_dir).select(
        "event_ts", "event_time", "outcome"
    )
    assert_same_rows(
        collect_rows(parsed_df),
        [(text, *expected) for text, expected in cases.items()] * 2,
    )


def test_free_form_parsing_matches_known_formats_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sql = with_shared_views("SELECT seq, mixed_time AS event_time FROM parsed_events")
    assert_matches_sql(
        jobs.event_time_free_form(spark, data_dir).select("seq", "event_time"),
        data_dir,
        sql,
    )
