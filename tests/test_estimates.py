"""Tests that iterative algorithms match brute-force results and approximations stay within tolerance."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from ordertrail.analytics import jobs
from ordertrail.functions.stages import STAGES
from tests.by_hand import deduplicate_events, group_events, timed_events
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def read_raw_table(data_dir: str, table: str = "funnel_events") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").sort_by("seq").to_pylist()


def read_shop_events(data_dir: str) -> list:
    return [
        event
        for event in timed_events(read_raw_table(data_dir))
        if None not in (event.customer, event.shop_id)
    ]


def test_switch_rank_matches_twenty_pagerank_iterations(spark, data_dir):
    events = deduplicate_events(
        read_shop_events(data_dir), "customer", "time", "shop_id"
    )
    shop_index = {
        shop_id: i
        for i, shop_id in enumerate(sorted({event.shop_id for event in events}))
    }
    weights = np.zeros((len(shop_index), len(shop_index)))
    for customer_events in group_events(events, "customer").values():
        for previous, current in pairwise(customer_events):
            if (
                previous.shop_id != current.shop_id
                and (current.time - previous.time).total_seconds() <= 1800
            ):
                weights[shop_index[previous.shop_id], shop_index[current.shop_id]] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(shop_index)
    )
    scores = np.full(len(shop_index), 1 / len(shop_index))
    for _ in range(20):
        scores = 0.15 / len(shop_index) + 0.85 * scores @ transition_matrix
    expected = list(
        zip(shop_index, weights.sum(axis=0).astype(int).tolist(), scores.tolist())
    )
    assert_same_rows(collect_rows(jobs.shop_switch_rank(spark, data_dir)), expected)


def test_order_probabilities_match_converged_markov_chain(spark, data_dir):
    funnel_events = [e for e in read_shop_events(data_dir) if e.action in STAGES]
    distinct_events = deduplicate_events(
        funnel_events, "customer", "time", "shop_id", "action"
    )
    order_state, exit_state = 4, 5
    transition_counts = defaultdict(lambda: np.zeros((6, 6)))
    for (_, shop_id, _), journey in group_events(
        distinct_events, "customer", "shop_id", "date"
    ).items():
        for from_state, to_state in pairwise(
            [*(STAGES.index(event.action) for event in journey), exit_state]
        ):
            transition_counts[shop_id][from_state, to_state] += (
                from_state != order_state
            )
    expected = []
    for shop_id, counts in transition_counts.items():
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_matrix[order_state, order_state] = transition_matrix[
            exit_state, exit_state
        ] = 1
        probabilities = np.linalg.matrix_power(transition_matrix, 2**16)[:, order_state]
        observed_stages = [stage for stage in range(order_state) if counts[stage].any()]
        expected += [
            (
                shop_id,
                STAGES[stage],
                int(counts[stage].sum()),
                float(probabilities[stage]),
            )
            for stage in observed_stages
        ]
    actual = collect_rows(jobs.stage_order_probability(spark, data_dir))
    assert_same_rows(actual, expected)
    assert {row for row in actual if row[3] == 0} == {
        row for row in expected if row[3] == 0
    }


def assert_reach_is_close(
    actual: list[tuple], customers_per_group: dict[tuple, list[str]]
) -> None:
    assert {row[:-2]: row[-2] for row in actual} == {
        key: len(group) for key, group in customers_per_group.items()
    }
    for *key, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(customers_per_group[tuple(key)])), rel=0.03, abs=1
        )


def test_stage_reach_is_within_tolerance(spark, data_dir):
    events = [
        e
        for e in timed_events(read_raw_table(data_dir))
        if e.action in STAGES and e.customer is not None
    ]
    customers_per_group = {
        key: [e.customer for e in group]
        for key, group in group_events(events, "date", "action").items()
    }
    assert_reach_is_close(
        collect_rows(jobs.approx_stage_reach(spark, data_dir)), customers_per_group
    )


def test_reach_rollup_is_within_tolerance(spark, data_dir):
    customers_per_group = defaultdict(list)
    for e in read_shop_events(data_dir):
        month = e.date.replace(day=1)
        shop_keys = [("shop_month", e.shop_id, month), ("shop", e.shop_id, None)]
        for key in [*shop_keys, ("month", None, month), ("all", None, None)]:
            customers_per_group[key].append(e.customer)
    assert_reach_is_close(
        collect_rows(jobs.approx_reach_rollup(spark, data_dir)), customers_per_group
    )


def test_order_value_quantiles_are_within_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for order_id, first_bill in {
        bill["order_id"]: bill for bill in reversed(read_raw_table(data_dir, "bills"))
    }.items():
        if None not in (order_id, first_bill["amount_paid_by_customer"]):
            amounts[first_bill["shop_id"]].append(first_bill["amount_paid_by_customer"])
    actual = collect_rows(jobs.approx_order_value_quantiles(spark, data_dir))
    assert {shop_id: count for shop_id, count, *_ in actual} == {
        shop_id: len(values) for shop_id, values in amounts.items()
    }
    for shop_id, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in amounts[shop_id]
            assert (
                sum(amount < value for amount in amounts[shop_id])
                <= (probability + 0.002) * count + 1
            )
            assert (
                sum(amount <= value for amount in amounts[shop_id])
                >= (probability - 0.002) * count - 1
            )


def test_heavy_keys_are_exactly_those_above_frequency_threshold(spark, data_dir):
    events, expected = read_raw_table(data_dir), []
    customers = [
        e["customer_number"].replace(".0", "")
        for e in events
        if e["customer_number"] is not None
    ]
    shops = [e["shop_id"] for e in events if e["shop_id"] is not None]
    for key_type, keys in {"customer": customers, "shop": shops}.items():
        expected += [
            (key_type, key, count)
            for key, count in Counter(keys).items()
            if count > 0.002 * len(keys)
        ]
    assert_same_rows(collect_rows(jobs.approx_heavy_keys(spark, data_dir)), expected)
