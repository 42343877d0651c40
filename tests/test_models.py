"""Test model populations and labels, holdout performance and data leakage. Injected rows are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from ordertrail.expected import with_shared_views
from ordertrail.functions.stages import STAGES
from ordertrail.models import jobs
from ordertrail.models.logistic import fit_logistic, probability_standard_error
from ordertrail.sources.tables import DEFAULT_CUTOFF as CUTOFF
from tests.awkward import generate_edge_case_tables
from tests.by_hand import (
    deduplicate_events,
    group_events,
    add_sequence_numbers,
    timed_events,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.rows import at, make_bill, make_event, write_tables

EDGE_CASE_TABLES = {
    name: add_sequence_numbers(rows)
    for name, rows in generate_edge_case_tables(seed=1).items()
}


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    ("job", "label", "report", "least_auc"),
    [
        (jobs.visit_conversion_model, "ordered", "visit_conversion_quality", 0.68),
        (jobs.customer_churn_model, "churned", "churn_quality", 0.70),
    ],
)
def test_classifier_holdout_auc_meets_minimum_and_matches_report(
    spark, sample_dir, tmp_path, job, label, report, least_auc
):
    scored_pdf = job(spark, sample_dir, str(tmp_path)).toPandas()
    auc = roc_auc(scored_pdf.probability, scored_pdf[label])
    assert scored_pdf.probability.between(0, 1).all()
    assert auc >= least_auc
    assert spark.read.parquet(str(tmp_path / report)).first().roc_auc == pytest.approx(
        auc, abs=0.002
    )


def test_conversion_model_scores_visits_starting_with_three_non_order_events(
    spark, awkward_dir
):
    events = [
        e
        for e in timed_events(EDGE_CASE_TABLES["funnel_events"])
        if e.action in STAGES and e.customer is not None
    ]
    distinct_events = deduplicate_events(
        events, "customer", "time", "shop_id", "action"
    )
    expected = []
    for (customer, day), visit_events in group_events(
        distinct_events, "customer", "date"
    ).items():
        actions = [event.action for event in visit_events]
        if day >= CUTOFF and len(actions) >= 3 and "ORDER" not in actions[:3]:
            expected.append((customer, day, "ORDER" in actions))
    assert_same_rows(
        collect_rows(
            jobs.visit_conversion_model(spark, awkward_dir).drop("probability")
        ),
        expected,
    )


def test_churn_model_scores_customers_with_orders_before_cutoff(spark, awkward_dir):
    sql = f"""
        SELECT customer, count(*) FILTER (created < '{CUTOFF}') AS past_orders,
               NOT bool_or(created >= '{CUTOFF}' AND created < '{CUTOFF + timedelta(28)}') AS churned
        FROM first_bills WHERE customer IS NOT NULL GROUP BY customer HAVING past_orders > 0"""
    customers_df = jobs.customer_churn_model(spark, awkward_dir).drop("probability")
    assert_matches_sql(customers_df, awkward_dir, with_shared_views(sql))


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (jobs.customer_churn_model, "churned"),
        (jobs.shop_recommendations, "visited_later"),
        (jobs.shop_demand_forecast, "actual_orders"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, outcome
):
    holdout_seqs = {
        e.seq
        for e in timed_events(EDGE_CASE_TABLES["funnel_events"])
        if e.date >= CUTOFF
    }
    train_only_dir = write_tables(
        tmp_path,
        funnel_events=[
            row
            for row in EDGE_CASE_TABLES["funnel_events"]
            if row["seq"] not in holdout_seqs
        ],
        bills=[
            (
                row
                if row["created"] and row["created"].date() < CUTOFF
                else {**row, "created": None}
            )
            for row in EDGE_CASE_TABLES["bills"]
        ],
        shops=EDGE_CASE_TABLES["shops"],
    )
    assert_same_rows(
        collect_rows(job(spark, train_only_dir).drop(outcome)),
        collect_rows(job(spark, awkward_dir).drop(outcome)),
    )


def test_conversion_scores_ignore_events_after_first_three(
    spark, awkward_dir, tmp_path
):
    scored_rows = collect_rows(jobs.visit_conversion_model(spark, awkward_dir))
    last_day = max(day for _, day, ordered, _ in scored_rows if not ordered)
    late_orders = [
        make_event("ORDER", f"{day} 23:59:59", customer)
        for customer, day, *_ in scored_rows
        if day == last_day
    ]
    data_dir = write_tables(
        tmp_path, funnel_events=EDGE_CASE_TABLES["funnel_events"] + late_orders
    )
    rescored_df = jobs.visit_conversion_model(spark, data_dir).where(
        col("date") <= last_day
    )
    baseline_rows = [row for row in scored_rows if row[1] <= last_day]
    expected = [
        (customer, day, ordered or day == last_day, score)
        for customer, day, ordered, score in baseline_rows
    ]
    assert_same_rows(collect_rows(rescored_df), expected)


def test_single_class_training_data_warns_and_falls_back_to_base_rate(
    spark, tmp_path, caplog
):
    bills = [make_bill(f"SWYO{i}", str(i), created=at("2026-01-05")) for i in range(8)]
    scored_df = jobs.customer_churn_model(
        spark, write_tables(tmp_path / "raw", bills=bills), str(tmp_path)
    )
    assert collect_rows(scored_df.select("probability")) == [(pytest.approx(0.9),)] * 8
    assert "cannot learn churned" in caplog.text
    assert spark.read.parquet(str(tmp_path / "churn_quality")).first().base_rate_only


def test_high_volume_forecast_beats_shop_mean_baseline_by_ten_percent(spark, tmp_path):
    rng, bills = np.random.default_rng(1), []
    for shop_index, daily_rate in enumerate(1500 * rng.dirichlet(np.ones(60))):
        for day in range(70):
            bill_fields = {
                "shop_id": f"S{shop_index}",
                "created": datetime(2026, 1, 5) + timedelta(day),
            }
            order_count = rng.poisson(daily_rate * (1.2 if day % 7 >= 5 else 0.92))
            bills += [
                {"order_id": f"{shop_index}-{day}-{i}", **bill_fields}
                for i in range(order_count)
            ]
    train_counts = Counter(
        row["shop_id"] for row in bills if row["created"].date() < CUTOFF
    )
    forecasts = collect_rows(
        jobs.shop_demand_forecast(spark, write_tables(tmp_path, bills=bills))
    )
    assert sum(actual for _, _, actual, _ in forecasts) >= 20_000
    squared_error = sum(
        (actual - forecast) ** 2 for _, _, actual, forecast in forecasts
    )
    assert squared_error <= 0.9 * sum(
        (actual - train_counts[shop_id] / 56) ** 2
        for shop_id, _, actual, _ in forecasts
    )


def test_targeted_customers_have_higher_uplift_in_trial_holdout(
    spark, sample_dir, tmp_path
):
    decisions_pdf = jobs.coupon_trial_uplift(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    quality_df = spark.read.parquet(str(tmp_path / "coupon_trial_quality"))
    holdout_uplift = dict(
        collect_rows(quality_df.select("send_coupon", "observed_uplift"))
    )
    assert decisions_pdf.comparable.all()
    assert holdout_uplift[True] > max(holdout_uplift[False], 0.03)


def test_segment_clusters_are_compact_and_converged(spark, sample_dir, tmp_path):
    customers_pdf = jobs.customer_segments(spark, sample_dir, str(tmp_path)).toPandas()
    features = [
        np.log(customers_pdf.order_count),
        np.log1p(customers_pdf.mean_paid),
        customers_pdf.coupon_share,
        customers_pdf.pickup_share,
    ]
    points = np.column_stack(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[customers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(points)), customers_pdf.segment].sum()
        <= 0.5 * (points**2).sum()
    )
    segment_sizes_df = spark.read.parquet(str(tmp_path / "segment_centres")).select(
        "segment", "customers"
    )
    assert dict(collect_rows(segment_sizes_df)) == Counter(customers_pdf.segment)


def test_segment_features_treat_null_and_negative_amounts_as_zero(spark, awkward_dir):
    sql = """
        SELECT customer, count(*) AS order_count, avg(greatest(amount_paid_by_customer, 0))::DOUBLE AS mean_paid,
               count(coupons_applied) / count(*) AS coupon_share,
               count(*) FILTER (delivery_type = 'pickup') / count(*) AS pickup_share
        FROM first_bills WHERE customer IS NOT NULL GROUP BY customer"""
    assert_matches_sql(
        jobs.customer_segments(spark, awkward_dir).drop("segment"),
        awkward_dir,
        with_shared_views(sql),
    )


def test_recommendations_exclude_visited_shops_and_beat_popularity_baseline(
    spark, sample_dir
):
    sql = f"""
        SELECT customer, list(DISTINCT shop_id) FILTER (date < '{CUTOFF}'), list(shop_id) FILTER (date >= '{CUTOFF}')
        FROM customer_events SEMI JOIN listed_shops USING (shop_id) GROUP BY customer"""
    _, visits = run_sql(sample_dir, with_shared_views(sql))
    shops_by_customer = {
        customer: (set(train_shops), set(holdout_shops or []))
        for customer, train_shops, holdout_shops in visits
        if train_shops
    }
    popularity = Counter(
        shop_id
        for train_shops, _ in shops_by_customer.values()
        for shop_id in train_shops
    )
    ranking = sorted(popularity, key=lambda shop_id: (-popularity[shop_id], shop_id))
    recommendations = group_events(
        jobs.shop_recommendations(spark, sample_dir).orderBy("pick_rank").collect(),
        "customer",
    )
    assert {customer for (customer,) in recommendations} <= shops_by_customer.keys()

    hits = baseline_hits = 0
    for customer, (train_shops, holdout_shops) in shops_by_customer.items():
        customer_recs, candidates = recommendations[(customer,)], [
            shop_id for shop_id in ranking if shop_id not in train_shops
        ]
        assert [rec.pick_rank for rec in customer_recs] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({rec.shop_id for rec in customer_recs} & set(candidates)) == len(
            customer_recs
        )
        assert [rec.score for rec in customer_recs] == sorted(
            (rec.score for rec in customer_recs), reverse=True
        )
        assert all(
            rec.visited_later == (rec.shop_id in holdout_shops) for rec in customer_recs
        )
        hits += any(rec.visited_later for rec in customer_recs)
        baseline_hits += bool(holdout_shops.intersection(candidates[:5]))
    assert hits >= 1.8 * baseline_hits


def test_forecast_beats_shop_mean_baseline(spark, sample_dir):
    sql = """
        SELECT shop_id, created::DATE, count(*)
        FROM first_bills WHERE shop_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL"""
    daily_counts = {
        (shop_id, day): count
        for shop_id, day, count in run_sql(sample_dir, with_shared_views(sql))[1]
    }
    train_counts = Counter()
    for (shop_id, day), count in daily_counts.items():
        if CUTOFF - timedelta(56) <= day < CUTOFF:
            train_counts[shop_id] += count
    expected_keys = [
        (shop_id, CUTOFF + timedelta(day_offset))
        for shop_id in train_counts
        for day_offset in range(14)
    ]
    forecasts = collect_rows(jobs.shop_demand_forecast(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(*key, daily_counts.get(key, 0)) for key in expected_keys],
    )
    squared_error = sum(
        (actual - forecast) ** 2 for _, _, actual, forecast in forecasts
    )
    assert squared_error < sum(
        (actual - train_counts[shop_id] / 56) ** 2
        for shop_id, _, actual, _ in forecasts
    )


def test_bill_anomalies_are_scored_against_per_shop_baseline(spark, tmp_path):
    rng = random.Random(1)

    def make_priced_bill(
        order_id: str, shop_id: str | None, price: int, coupon: int = 0
    ) -> dict:
        amounts = {
            "total_item_cost_price": Decimal(price),
            "coupon_value": Decimal(coupon),
        }
        return make_bill(order_id, paid=str(price - coupon), shop_id=shop_id, **amounts)

    base_prices = {"stall": 50, "banquets": 5000, None: 300}
    bills = [
        make_priced_bill(
            f"{shop_id}{i}", shop_id, int(base_price * rng.uniform(0.7, 1.4))
        )
        for shop_id, base_price in base_prices.items()
        for i in range(300)
    ]
    bills += [
        make_priced_bill("test order", "banquets", 50),
        make_priced_bill("coupon abuse", "stall", 150, coupon=100),
    ]
    bills += [{"order_id": "blank"}]
    scores_df = jobs.bill_anomaly_scores(spark, write_tables(tmp_path, bills=bills))
    flagged = dict(
        collect_rows(scores_df.where("needs_review").select("order_id", "main_reason"))
    )
    assert flagged == {
        "test order": "low_amount_paid",
        "coupon abuse": "high_coupon_share",
    }
    assert scores_df.count() == len(bills)


def test_probability_standard_error_is_binomial_for_disjoint_groups(spark):
    train_df = spark.range(5000).selectExpr(
        "int(id < 1000) AS in_small_group", "0 AS constant", "id % 4 = 0 AS happened"
    )
    model = fit_logistic(train_df, ["in_small_group", "constant"], "happened")
    standard_errors_df = train_df.select(
        "in_small_group", probability_standard_error(model, train_df, lit(3.0))
    ).distinct()
    expected = {1: np.sqrt(0.25 * 0.75 / 1000), 0: np.sqrt(0.25 * 0.75 / 4000)}
    assert dict(collect_rows(standard_errors_df)) == pytest.approx(expected, rel=0.01)


def test_uplift_model_targets_coupon_responsive_customers(spark, tmp_path):
    rng, bills = random.Random(1), []
    for customer in range(4000):
        is_responsive = customer % 2
        day = rng.randrange(14)
        while day < 84:
            has_coupon = rng.random() < (0.6 if is_responsive else 0.3)
            timestamps = {
                "created": datetime(2026, 1, 5) + timedelta(day),
                "landed_at": at("2026-03-30 04:00"),
            }
            paid = "80" if is_responsive else "600"
            coupon_code = "HI" if has_coupon else None
            bills.append(
                make_bill(
                    str(len(bills)),
                    str(customer),
                    paid,
                    coupons_applied=coupon_code,
                    **timestamps,
                )
            )
            day += (
                rng.randint(3, 14)
                if rng.random() < 0.4 + 0.35 * (has_coupon and is_responsive)
                else rng.randint(15, 30)
            )
    decisions_pdf = jobs.coupon_uplift_model(
        spark, write_tables(tmp_path / "raw", bills=bills), str(tmp_path)
    ).toPandas()
    by_responsiveness = decisions_pdf.groupby(decisions_pdf.customer.astype(int) % 2)
    assert by_responsiveness.uplift.mean().tolist() == pytest.approx(
        [0, 0.35], abs=0.08
    )
    assert by_responsiveness.send_coupon.mean()[1] > 0.95
    quality_df = spark.read.parquet(str(tmp_path / "coupon_uplift_quality"))
    holdout_uplift = dict(
        collect_rows(quality_df.select("send_coupon", "observed_uplift"))
    )
    assert holdout_uplift[True] > holdout_uplift[False] + 0.15


@pytest.mark.parametrize(
    ("job", "score"),
    [(jobs.bill_anomaly_scores, "anomaly_score"), (jobs.coupon_uplift_model, "uplift")],
)
def test_edge_case_rows_get_finite_scores(spark, awkward_dir, job, score):
    scores = job(spark, awkward_dir).toPandas()[score]
    assert len(scores) > 0
    assert np.isfinite(scores).all()
