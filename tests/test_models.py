"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stallbook.learning import demand, listings, prices, recommendations, segments
from stallbook.learning.orders import fit_delivery_hours, fit_failure_risk
from stallbook.model.tables import ITEMS, ORDERS
from stallbook.operators.filters import created_before, created_since
from stallbook.plans import models
from stallbook.sources.warehouse import read_tables
from tests.builders import category, to_dataframe, item, order, report, snapshot
from tests.comparison import collect_sorted_rows, run_sql

AFTER_LISTING_CUTOFF = datetime(2021, 1, 1)
PURCHASES_SQL = (
    "SELECT DISTINCT buyer_id, item_id FROM order_table WHERE status = 'COMPLETED'"
)


@pytest.fixture
def data_dir(sample_dir):
    return sample_dir("sf0.01")


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def test_failure_risk_meets_auc_threshold_and_reloaded_model_matches(
    spark, data_dir, tmp_path
):
    trained, reloaded = (
        models.predict_order_failure(
            spark, data_dir, train=train, warehouse_dir=str(tmp_path)
        ).toPandas()
        for train in (True, False)
    )
    labelled = trained.dropna()
    ranks = labelled.failure_risk.rank()
    failed = labelled.failed.astype(bool)
    roc_auc = (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert roc_auc > 0.7
    assert dict(zip(reloaded.order_id, reloaded.failure_risk)) == dict(
        zip(trained.order_id, trained.failure_risk)
    )


def test_delivery_time_model_beats_mean_baseline(spark, data_dir):
    scored = models.predict_delivery_hours(spark, data_dir).toPandas().dropna()
    assert (
        (scored.actual_hours - scored.predicted_hours) ** 2
    ).mean() < 0.85 * scored.actual_hours.var()


@pytest.mark.parametrize(
    ("fit", "highest"), [(fit_failure_risk, 1), (fit_delivery_hours, 1000)]
)
def test_order_models_score_edge_cases_without_data_leakage(
    spark, chaos_dir, fit, highest
):
    (orders,) = read_tables(spark, chaos_dir, ORDERS)
    train_df, holdout_df = (
        date_filter(orders, models.ORDER_CUTOFF)
        for date_filter in (created_before, created_since)
    )
    features_df = holdout_df.drop(
        "status",
        "payment_status",
        "shipping_status",
        "delivered_at",
        "updated_at",
        "updated_by",
    )
    scores_with_outcomes, scores_without_outcomes = (
        [
            value
            for _, value in collect_sorted_rows(
                fit(fit_df, models.ORDER_CUTOFF).predict(predict_df, "value"),
                "order_id",
                "value",
            )
        ]
        for fit_df, predict_df in ((orders, holdout_df), (train_df, features_df))
    )
    assert len(scores_with_outcomes) == holdout_df.count() and all(
        0 <= value <= highest for value in scores_with_outcomes
    )
    assert scores_with_outcomes == pytest.approx(scores_without_outcomes)


def test_department_suggestions_meet_accuracy_threshold(spark, sample_dir):
    suggested = models.suggest_item_department(spark, sample_dir("sf0.1")).toPandas()
    assert suggested.suggested_root_id.notna().all()
    labelled = suggested.dropna()
    assert (labelled.actual_root_id == labelled.suggested_root_id).mean() > 0.8


def test_department_suggestions_use_full_title_and_ignore_case(spark):
    categories = to_dataframe(
        spark, category(1), category(2), category(3, 2), category(4, 4)
    )
    train_examples = [
        (1, "red phone"),
        (1, "blue phone"),
        (1, "old phone"),
        (3, "red sofa"),
        (3, "old sofa"),
        (4, "lamp"),
    ]
    titles = ["Red SOFA", "red sofa", "filler " * 500 + "sofa", "", "lamp"]
    items = to_dataframe(
        spark,
        *(
            item(i, category_id=category_id, title=title)
            for i, (category_id, title) in enumerate(train_examples)
        ),
        *(
            item(10 + i, category_id=4, title=title, created_at=AFTER_LISTING_CUTOFF)
            for i, title in enumerate(titles)
        ),
    )
    suggested = collect_sorted_rows(
        listings.suggest_departments(items, categories, models.LISTING_CUTOFF)
    )
    assert suggested == [
        (10, None, 2),
        (11, None, 2),
        (12, None, 2),
        (13, None, 1),
        (14, None, 1),
    ]


def test_price_suggestions_beat_per_currency_baseline(spark, data_dir):
    suggested = (
        models.suggest_item_price(spark, data_dir)
        .where("price BETWEEN 0.01 AND 1e9")
        .toPandas()
    )
    log_prices = np.log(suggested.price.astype(float))
    baseline = log_prices.groupby(suggested.currency).transform("mean")
    assert (np.log(suggested.suggested_price) - log_prices).abs().mean() < 0.8 * (
        baseline - log_prices
    ).abs().mean()


def test_price_suggestions_cover_all_new_items_and_ignore_invalid_and_own_prices(spark):
    train_items = [item(1, price=100), item(2, price=0), item(3, price="9999999999.99")]
    new_items = [
        item(4, price=5, created_at=AFTER_LISTING_CUTOFF),
        item(
            5, price=-1, currency="EUR", category_id=9, created_at=AFTER_LISTING_CUTOFF
        ),
    ]
    for examples, expected in ((train_items, 100), (train_items[1:], 1)):
        suggested = listings.suggest_prices(
            to_dataframe(spark, *examples, *new_items), models.LISTING_CUTOFF
        )
        assert [row.suggested_price for row in suggested.collect()] == pytest.approx(
            [expected] * 2
        )


def get_eligible_listings(data_dir: str) -> dict[int, list[int]]:
    """Return the eligible item IDs for each buyer in the training period, most popular first."""
    history = sql_to_pandas(data_dir, f"{PURCHASES_SQL} AND year(created_at) < 2024")
    active_items = sql_to_pandas(
        data_dir,
        "SELECT item_id, seller_id FROM item WHERE status = 'ACTIVE' AND deleted_at IS NULL",
    )
    seller_by_item = dict(active_items.values)
    buyer_counts = history.item_id.value_counts()
    ranked_ids = sorted(
        seller_by_item.keys() & set(buyer_counts.index),
        key=lambda item_id: (-buyer_counts[item_id], item_id),
    )
    return {
        buyer_id: [
            item_id
            for item_id in ranked_ids
            if item_id not in purchased_ids and seller_by_item[item_id] != buyer_id
        ]
        for buyer_id, purchased_ids in history.groupby("buyer_id")
        .item_id.agg(set)
        .items()
    }


def assert_complete_lists(
    recommended: pd.DataFrame, eligible: dict[int, list[int]], k: int
) -> None:
    recs_by_buyer = dict(list(recommended.sort_values("ranking").groupby("buyer_id")))
    assert recs_by_buyer.keys() == {
        buyer_id for buyer_id, candidates in eligible.items() if candidates
    }
    for buyer_id, recs in recs_by_buyer.items():
        assert recs.ranking.tolist() == list(
            range(1, min(k, len(eligible[buyer_id])) + 1)
        )
        assert recs.item_id.is_unique and set(recs.item_id) <= set(eligible[buyer_id])
        assert recs.score.is_monotonic_decreasing


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, data_dir):
    recommended = models.recommend_items(spark, data_dir).toPandas()
    eligible = get_eligible_listings(data_dir)
    assert_complete_lists(recommended, eligible, 10)
    holdout = sql_to_pandas(data_dir, f"{PURCHASES_SQL} AND year(created_at) >= 2024")
    baseline_hits = {
        buyer_id
        for buyer_id, item_id in holdout.values
        if item_id in eligible.get(buyer_id, [])[:10]
    }
    assert recommended.merge(holdout).buyer_id.nunique() > 1.5 * len(baseline_hits)


@pytest.mark.usefixtures("tiny_hot_groups")
def test_recommendations_are_complete_for_buyers_with_few_eligible_items(spark, tables):
    purchases = {
        1: range(40, 60),
        2: range(57),
        3: range(60),
        4: range(1, 60),
        5: [0, 999],
        6: [999],
    }
    pairs = [
        (buyer_id, item_id)
        for buyer_id, purchased_ids in purchases.items()
        for item_id in purchased_ids
    ]
    data_dir = tables(
        *(item(item_id, seller_id=1 if item_id < 39 else 7) for item_id in range(60)),
        *(
            order(order_id, buyer_id=buyer_id, item_id=item_id)
            for order_id, (buyer_id, item_id) in enumerate(pairs)
        ),
    )
    recommended = recommendations.recommend(
        *read_tables(spark, data_dir, ORDERS, ITEMS), models.ORDER_CUTOFF, k=2
    )
    assert_complete_lists(recommended.toPandas(), get_eligible_listings(data_dir), 2)


def test_recommendations_are_independent_of_shortlist_size(spark, sample_dir):
    tables = read_tables(spark, sample_dir("sf0.001"), ORDERS, ITEMS)
    small_shortlist_df, large_shortlist_df = (
        recommendations.recommend(*tables, models.ORDER_CUTOFF, 3, size)
        for size in (1, 1000)
    )
    assert sorted(small_shortlist_df.collect()) == sorted(large_shortlist_df.collect())


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_spend(
    spark, data_dir
):
    buyers = models.segment_buyers(spark, data_dir).toPandas()
    features = np.log1p(buyers[list(segments.RFM_COLUMNS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    assert (
        centroids.index.tolist() == [0, 1, 2, 3, 4]
        and centroids.spend.is_monotonic_increasing
    )
    assert (
        (features - centroids.loc[buyers.segment].to_numpy()) ** 2
    ).to_numpy().mean() < 0.32


def test_buyers_with_identical_features_share_one_segment(spark):
    orders = to_dataframe(
        spark, order(1, buyer_id=1, taxes=None), order(2, buyer_id=2, discount=99)
    )
    assert collect_sorted_rows(
        segments.segment_buyers(orders, date(2020, 1, 16), "ARS")
    ) == [(1, 1, 1, 0, 0), (2, 1, 1, -89, 0)]


def test_forecast_beats_four_week_seasonal_naive_baseline(spark, sample_dir):
    tables = read_tables(spark, sample_dir("sf0.1"), ORDERS, ITEMS)
    forecast_df = demand.forecast_orders(*tables, models.FORECAST_CUTOFF)
    baseline_df = demand.forecast_orders(
        *tables, models.FORECAST_CUTOFF - timedelta(28)
    ).selectExpr(
        "category_id",
        "forecast_date + 28 AS forecast_date",
        "actual_orders AS repeated",
    )
    joined = (
        forecast_df.join(baseline_df, ["category_id", "forecast_date"], "left")
        .fillna(0, ["repeated"])
        .toPandas()
    )
    errors = [
        ((joined.actual_orders - predicted) ** 2).sum()
        for predicted in (joined.forecast_orders, joined.repeated)
    ]
    assert errors[0] < 0.7 * errors[1]


def test_forecast_follows_weekly_seasonality_without_data_leakage(spark):
    cutoff = datetime(2025, 7, 1)
    order_dates = [
        cutoff - timedelta(days_ago)
        for days_ago in range(1, 141)
        for _ in range(20 if days_ago % 7 == 0 else 10)
    ]
    orders = to_dataframe(
        spark,
        *(
            order(order_id, created_at=day)
            for order_id, day in enumerate([*order_dates, *[cutoff] * 500])
        ),
        order(9001, item_id=2, created_at=datetime(1975, 1, 1)),
        order(9002, item_id=3, created_at=cutoff),
    )
    items = to_dataframe(
        spark, *(item(item_id, category_id=item_id) for item_id in (1, 2, 3))
    )
    forecast = collect_sorted_rows(
        demand.forecast_orders(orders, items, cutoff.date(), days=2)
    )
    assert [(row[0], row[2]) for row in forecast] == [(1, 500), (1, 0), (2, 0), (2, 0)]
    assert [row[3] for row in forecast] == pytest.approx([20, 10, 0, 0], abs=0.1)


def test_price_anomalies_use_per_category_thresholds(spark):
    rng = random.Random(0)

    def generate_prices(volatility: float) -> list[float]:
        return [
            round(100 * math.exp(rng.uniform(-volatility, volatility)), 2)
            for _ in range(14)
        ]

    stable_category, volatile_category = 1, 2
    histories = {
        item_id: (stable_category, generate_prices(0.02)) for item_id in range(100, 160)
    }
    histories |= {
        item_id: (volatile_category, generate_prices(0.3))
        for item_id in range(200, 220)
    }
    histories |= {
        1: (stable_category, [100, 100, 150]),
        2: (volatile_category, [100, 100, 150]),
        3: (stable_category, [100, 115, 115, 100]),
        4: (stable_category, [100, 100, 88]),
        5: (volatile_category, [100, 0, 100]),
        6: (volatile_category, [100]),
        7: (stable_category, [100]),
    }
    snapshots = [
        snapshot(item_id * 100 + day, item_id, date(2025, 9, day), price=price)
        for item_id, (_, daily_prices) in histories.items()
        for day, price in enumerate(daily_prices, start=1)
    ]
    reports = [report(1, item_id=6, price=10_000)] * 2 + [
        report(2, item_id=7, price=1, currency="USD")
    ]
    items = (
        item(item_id, category_id=category_id)
        for item_id, (category_id, _) in histories.items()
    )
    anomalies_df = prices.price_anomalies(
        to_dataframe(spark, *snapshots),
        to_dataframe(spark, *reports),
        to_dataframe(spark, *items),
    )
    assert collect_sorted_rows(
        anomalies_df, "item_id", "finding", "occurrences", "price", "usual_price"
    ) == [
        (1, "price_jump", 1, 150, 100),
        (3, "fake_discount", 1, 100, 100),
        (5, "impossible_price", 1, 0, 100),
        (6, "price_jump", 1, 10_000, 100),
    ]
