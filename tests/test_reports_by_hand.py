"""Test report boundary conditions and tie-breaking on small synthetic datasets with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ordertrail.catalog import BATCH_JOBS
from ordertrail.functions.times import DAY, HOUR
from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, make_bill, make_event, make_pos_line, write_tables


def timestamp_at_offset(seconds: float) -> datetime:
    return at("2026-02-01 23:00:00") + timedelta(seconds=seconds)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        assert_same_rows(
            collect_rows(BATCH_JOBS[job](spark, write_tables(tmp_path, **tables))),
            expected,
        )

    return assert_job_output


def test_session_continues_across_exact_30_minute_gap_and_midnight(check):
    event_specs = [
        ("PLP", 0, "S1"),
        ("PLP", 0, "S1"),
        ("CHECKOUT", 1800, None),
        ("PDP", 3600, "S2"),
        ("HOME", 5401, None),
    ]
    events = [
        make_event(action, timestamp_at_offset(offset), "7.0", shop)
        for action, offset, shop in event_specs
    ]
    expected = [
        ("7", 1, timestamp_at_offset(0), timestamp_at_offset(3600), 3, 2, 4),
        ("7", 2, timestamp_at_offset(5401), timestamp_at_offset(5401), 1, 0, 0),
    ]
    check("customer_sessions", expected, funnel_events=events)


def test_cart_outcome_time_bounds_are_inclusive(check):
    orders = [
        (0, "S1"),
        (HOUR, "S1"),
        (HOUR + 1, "S1"),
        (DAY, "S1"),
        (DAY, "S2"),
        (DAY + 1, "S1"),
        (-1, "S1"),
    ]
    events = []
    for customer, (order_offset, shop) in zip("abcdefg", orders, strict=True):
        events += [
            make_event("VIEW_CART", timestamp_at_offset(view_offset), customer)
            for view_offset in (-60, 0)
        ]
        events.append(
            make_event("ORDER", timestamp_at_offset(order_offset), customer, shop)
        )
    check("cart_abandonment", [("S1", 7, 2, 2, 1, 2)], funnel_events=events)


def test_path_keeps_five_collapsed_same_day_steps_and_breaks_ties_by_input_order(check):
    actions = [
        "PLP",
        "PDP",
        "PDP",
        "ORDER",
        "ORDER",
        "PLP",
        "VIEW_CART",
        "CHECKOUT",
        "ORDER",
    ]
    events = [
        make_event(action, timestamp_at_offset(0), shop=f"S{i}")
        for i, action in enumerate(actions)
    ]
    events += [
        make_event("PLP", timestamp_at_offset(HOUR - 1)),
        make_event("ORDER", timestamp_at_offset(HOUR)),
    ]
    paths = ["PLP>PDP>ORDER", "PDP>ORDER>PLP>VIEW_CART>CHECKOUT>ORDER", "ORDER"]
    check("paths_to_order", [(path, 1, 1) for path in paths], funnel_events=events)


def test_burst_detection_looks_back_59_seconds_and_deduplicates_events(check):
    events = [
        make_event("PLP", timestamp_at_offset(0), customer, f"S{i}")
        for customer in "ab"
        for i in range(7)
    ] * 2
    events += [
        make_event("PDP", timestamp_at_offset(59), "a"),
        make_event("PDP", timestamp_at_offset(60), "b"),
    ]
    events += [
        make_event("PLP", timestamp_at_offset(500), "a", f"S{i}") for i in range(8)
    ]
    check(
        "burst_customers", [("a", 8, timestamp_at_offset(59), 16)], funnel_events=events
    )


def test_attribution_uses_nearest_event_within_ten_minutes_and_breaks_ties_by_input_order(
    check,
):
    events = [
        make_event("ORDER", timestamp_at_offset(100)),
        make_event("ORDER", timestamp_at_offset(-100)),
        make_event("ORDER", timestamp_at_offset(0), shop="S2"),
    ]
    created_offsets = {"tie": 0, "cut": 700.9, "late": 701, "early": -700}
    bills = [
        make_bill(order_id, shop_id="S1", created=timestamp_at_offset(offset))
        for order_id, offset in created_offsets.items()
    ]
    expected = [
        ("tie", 1, timestamp_at_offset(100), -100),
        ("cut", 1, timestamp_at_offset(100), 600),
        ("late", None, None, None),
        ("early", 2, timestamp_at_offset(-100), -600),
    ]
    check("order_attribution_nearest", expected, funnel_events=events, bills=bills)


def test_coupon_performance_counts_reorder_at_exactly_720_hours(check):
    bills = [
        make_bill(
            "1",
            coupons_applied="HI",
            coupon_value=Decimal(2),
            created=timestamp_at_offset(0),
        ),
        make_bill("2", coupons_applied="hi", created=timestamp_at_offset(0)),
        make_bill("3", created=timestamp_at_offset(720 * HOUR)),
        make_bill("4", created=timestamp_at_offset(1440 * HOUR + 1)),
        make_bill("5", None, coupons_applied="HI", created=timestamp_at_offset(0)),
        make_bill(
            "1", coupons_applied="EXPORTED AGAIN", created=timestamp_at_offset(5)
        ),
    ]
    check(
        "coupon_performance",
        [("HI", 2, 2, 20, 1, 1), ("hi", 1, 0, 10, 0, 1), (None, 2, 0, 20, 0, 0)],
        bills=bills,
    )


def test_tied_values_get_equal_rfm_scores(check):
    orders = [
        ("a", "10", 0),
        ("b", "10", 0),
        ("c", "5", DAY),
        ("d", "6", 0),
        ("d", "6", 2 * DAY),
    ]
    bills = [
        make_bill(str(i), customer, paid, created=timestamp_at_offset(offset))
        for i, (customer, paid, offset) in enumerate(orders)
    ]
    expected = [
        ("a", date(2026, 2, 1), 1, 10, 1, 1, 2),
        ("b", date(2026, 2, 1), 1, 10, 1, 1, 2),
        ("c", date(2026, 2, 2), 1, 5, 3, 1, 1),
        ("d", date(2026, 2, 3), 2, 12, 4, 4, 4),
    ]
    check("customer_rfm_scores", expected, bills=bills)


def test_cube_distinguishes_null_values_from_subtotals(check):
    item = {
        "action": "ORDER",
        "pos_order_id": "1",
        "item_name": "Tea",
        "total_order_value": Decimal(7),
    }
    order_measures = (2, 0, 2, 2, 1, 14)
    null_action_measures = (1, 1, 0, 0, 0, None)
    total_measures = (3, 1, 2, 2, 1, 14)
    expected = [
        (grouping_id, None, None, None, *total_measures) for grouping_id in (2, 3, 6, 7)
    ]
    for grouping_id in (0, 1, 4, 5):
        expected += [
            (grouping_id, None, "ORDER", None, *order_measures),
            (grouping_id, None, None, None, *null_action_measures),
        ]
    check(
        "dashboard_measures_cube",
        expected,
        funnel_history=[item, item, {"customer_number": "5550001"}],
    )


def test_bill_reconciliation_flags_one_cent_mismatch_or_null_amount(check):
    amounts = {
        "item_cost_price": 12,
        "menu_discount": 2,
        "item_price_after_discount": 10,
        "cart_discount": 4,
    }
    amounts |= dict.fromkeys(
        ("packing_charge", "delivery_charge", "convinience_charge", "tax"), 1
    )
    valid_amounts = {
        "coupon_value": Decimal(4),
        **{f"total_{name}": Decimal(value) for name, value in amounts.items()},
    }
    bills = [
        make_bill("ok", **valid_amounts),
        make_bill("ok"),
        make_bill("cent", paid="10.01", **valid_amounts),
    ]
    bills.append(make_bill("gap", **{**valid_amounts, "total_menu_discount": None}))
    expected = [
        ("cent", "amount_paid", Decimal("10.01"), 10, Decimal("0.01")),
        ("gap", "item_price", 10, None, None),
    ]
    check("bill_reconciliation", expected, bills=bills)


def test_pos_bill_reconciliation_assigns_first_matching_outcome(check):
    bills = [make_bill(f"SWYO{order_number}") for order_number in (1, 3, 4, 5, 6)] + [
        make_bill("SWYO6", paid="99"),
        make_bill("swyo7"),
    ]
    pos_lines = [{"pos_order_id": "SWYO4"}]
    totals = [(2, "9"), (3, "10"), (3, "9"), (4, "10"), (5, "9"), (6, "10")]
    pos_lines += [
        make_pos_line(f"SWYO{order_number}", "Tea", value=value)
        for order_number, value in totals
    ]
    expected = [
        ("SWYO1", 10, None, "bill_only"),
        ("SWYO2", None, 9, "pos_only"),
        ("SWYO3", 10, 10, "lines_disagree"),
        ("SWYO4", 10, None, "value_missing"),
        ("SWYO5", 10, 9, "different"),
        ("SWYO6", 10, 10, "equal"),
    ]
    check("pos_bill_reconciliation", expected, bills=bills, pos_lines=pos_lines)
