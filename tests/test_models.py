"""Tests that models beat simple baselines on held-out loads and give valid output on dirty data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from quayside.datasets import FEEDBACK, ORDER_ITEMS, ORDERS, PRODUCTS, SESSIONS, USERS
from quayside.models import purchase_intent, segments
from quayside.models.delivery_days import predict_delivery_days
from quayside.models.demand import forecast, forecast_daily_orders
from quayside.models.low_scores import predict_low_score
from quayside.models.recommendations import recommend, recommend_products
from quayside.operators.normalize import normalize
from quayside.sources.feeds import read_typed
from quayside.sources.tables import LOCATION_SETTING
from tests import by_hand
from tests.dirty_data import write_dirty_data
from tests.support import assert_rows, feed, create_df, settings


@pytest.fixture(params=["sample", "large", "dirty"])
def tables(request) -> tuple[str, bool]:
    """Return a data directory and whether its data contains a learnable signal."""
    if request.param == "dirty":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir"), request.param != "dirty"


def _split_train_test(rows, data_dir, dataset):
    latest_ts = by_hand.latest_load(data_dir, dataset)
    return [r for r in rows if r["load_ts"] < latest_ts], [
        r for r in rows if r["load_ts"] == latest_ts
    ]


def _auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].mean() - (positives + 1) / 2) / (len(labels) - positives)


def _assert_good_classifier(predictions, training_labels) -> None:
    """Check log loss and AUC against baselines, given (label, probability, baseline score) rows."""
    labels, probabilities, baseline_scores = np.array(
        [row for row in predictions if row[0] is not None]
    ).T

    def log_loss(probability):
        return -np.log(np.where(labels == 1, probability, 1 - probability)).mean()

    assert log_loss(probabilities) < 0.95 * log_loss(np.mean(training_labels))
    assert _auc(labels, probabilities) > _auc(labels, baseline_scores) - 0.03


def test_predict_purchase_intent(spark, tables):
    data_dir, has_signal = tables
    train_rows, test_rows = _split_train_test(
        by_hand.feed_rows(data_dir, SESSIONS), data_dir, SESSIONS
    )
    result = purchase_intent.predict_purchase_intent(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in result], [(s["row_id"], s["revenue"]) for s in test_rows]
    )
    assert all(0 <= row.probability <= 1 for row in result)
    if has_signal:
        page_values = {
            session["row_id"]: session["page_values"] or 0 for session in test_rows
        }
        predictions = [
            (row.revenue, row.probability, page_values[row.row_id]) for row in result
        ]
        _assert_good_classifier(
            predictions, [s["revenue"] for s in train_rows if s["revenue"] is not None]
        )


@pytest.mark.parametrize("outcome", [0, 1])
def test_classifier_trained_on_single_class_predicts_that_class(
    spark, tmp_path, outcome
):
    sessions_df = normalize(
        feed(spark, SESSIONS, [(1, *["inf"] * 17, str(outcome))]), SESSIONS
    )
    assert purchase_intent.train(sessions_df, f"{tmp_path}/model")
    assert (
        purchase_intent.score(sessions_df, f"{tmp_path}/model").first().probability
        == outcome
    )


def test_classifier_trains_until_loss_converges(spark, sample_dir):
    sessions_df = read_typed(spark, sample_dir, SESSIONS)
    model = purchase_intent.FEATURES.fit_classifier(sessions_df, "revenue")
    *_, previous_loss, final_loss = losses = model.stages[-1].summary.objectiveHistory
    assert len(losses) > 16 and previous_loss - final_loss < 1e-6 * final_loss


def test_saved_model_reproduces_scores_without_label_leakage(
    spark, sample_dir, database, tmp_path
):
    sessions_df = spark.read.parquet(f"{sample_dir}/raw_sessions.parquet")
    is_latest = f"load_ts = TIMESTAMP_NTZ '{by_hand.latest_load(sample_dir, SESSIONS)}'"
    relabelled_df = sessions_df.selectExpr(
        "* EXCEPT (revenue)", f"IF({is_latest}, '1', revenue) revenue"
    )
    relabelled_df.coalesce(1).write.parquet(f"{tmp_path}/raw_sessions.parquet")
    with settings(spark, {LOCATION_SETTING: database.location}):
        original_scores, relabelled_scores = (
            purchase_intent.predict_purchase_intent(spark, data_dir)
            .drop("revenue")
            .collect()
            for data_dir in (sample_dir, str(tmp_path))
        )
    assert_rows(relabelled_scores, original_scores)
    test_df = read_typed(spark, sample_dir, SESSIONS).where(is_latest)
    rescored_df = purchase_intent.score(
        test_df, purchase_intent.get_model_dir(database)
    )
    assert_rows(rescored_df.drop("revenue"), original_scores)


def test_predict_low_score(spark, tables):
    data_dir, has_signal = tables
    orders = by_hand.staged_by_key(data_dir, ORDERS)
    feedback_rows = [
        feedback | {"low": int(feedback["feedback_score"] <= 2)}
        for feedback in by_hand.staged(data_dir, FEEDBACK)
        if feedback["feedback_score"] is not None and feedback["order_id"] in orders
    ]
    train_rows, test_rows = _split_train_test(feedback_rows, data_dir, FEEDBACK)
    result = {
        row.feedback_id: row for row in predict_low_score(spark, data_dir).collect()
    }
    expected = [(feedback["feedback_id"], feedback["low"]) for feedback in test_rows]
    assert_rows([row[:2] for row in result.values()], expected)
    assert all(0 <= row.probability <= 1 for row in result.values())

    def get_delivery_delay(feedback):
        delivered_at, due_at = by_hand.select_values(
            orders[feedback["order_id"]], ORDERS.columns[-2:]
        )
        return (delivered_at - due_at).total_seconds() if delivered_at and due_at else 0

    if has_signal:
        predictions = [
            (f["low"], result[f["feedback_id"]].probability, get_delivery_delay(f))
            for f in test_rows
        ]
        _assert_good_classifier(
            predictions, [feedback["low"] for feedback in train_rows]
        )


def test_predict_delivery_days(spark, tables):
    def get_delivery_days(order):
        delivered_at = order["delivered_date"]
        return (
            (delivered_at.date() - order["order_date"].date()).days
            if delivered_at
            else None
        )

    data_dir, has_signal = tables
    dated_orders = [
        order for order in by_hand.staged(data_dir, ORDERS) if order["order_date"]
    ]
    train_rows, test_rows = _split_train_test(dated_orders, data_dir, ORDERS)
    result = predict_delivery_days(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in result],
        [(order["order_id"], get_delivery_days(order)) for order in test_rows],
    )
    assert all(0 <= row.predicted_days < math.inf for row in result)
    if has_signal:
        actual, predicted = np.array(
            [row[1:] for row in result if row.actual_days is not None]
        ).T
        median = np.median(
            [
                get_delivery_days(order)
                for order in train_rows
                if order["delivered_date"]
            ]
        )
        assert np.abs(predicted - actual).mean() < 0.75 * np.abs(median - actual).mean()


@pytest.mark.parametrize(
    ("query", "fallback"),
    [
        (purchase_intent.predict_purchase_intent, 0.5),
        (predict_low_score, 0.5),
        (predict_delivery_days, None),
    ],
)
def test_first_load_returns_fallback_without_training_data(
    spark, tmp_path, monkeypatch, query, fallback
):
    monkeypatch.setattr("tests.dirty_data.LOADS", 1)
    assert {row[-1] for row in query(spark, write_dirty_data(tmp_path)).collect()} == {
        fallback
    }


def test_segment_sessions(spark, tables):
    data_dir, has_signal = tables
    features = {
        session["row_id"]: by_hand.select_values(session, segments.BEHAVIOUR_MEASURES)
        for session in by_hand.staged(data_dir, SESSIONS)
    }
    valid_row_ids = [
        row_id
        for row_id, values in features.items()
        if all(value is not None and 0 <= value < math.inf for value in values)
    ]
    result = segments.segment_sessions(spark, data_dir).collect()
    assert sorted(row.row_id for row in result) == sorted(valid_row_ids)

    labels = np.array([row.segment for row in result])
    assert set(labels) == set(range(6))
    points = np.log1p([features[row.row_id] for row in result])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    cost = squared_distances[np.arange(len(points)), labels].sum()
    assert squared_distances.min(axis=1).sum() > 0.995 * cost
    assert cost < (0.5 if has_signal else 1) * (points**2).sum()


@pytest.mark.parametrize("digits", ["111", "1122", "1234567777"])
def test_segment_count_is_capped_by_distinct_points(spark, digits):
    sessions_df = normalize(
        feed(spark, SESSIONS, [(1, *digit * 18) for digit in digits]), SESSIONS
    )
    assignments = {
        (digits[row.row_id - 1], row.segment)
        for row in segments.segment(sessions_df).collect()
    }
    assert len(assignments) == len(set(digits))
    assert len({segment for _, segment in assignments}) == min(len(assignments), 6)


def test_forecast_daily_orders(spark, tables):
    data_dir, has_signal = tables
    users = by_hand.staged_by_key(data_dir, USERS)
    daily_orders = Counter(
        (state, order["order_date"].date())
        for order in by_hand.staged(data_dir, ORDERS)
        if (state := users.get(order["user_name"], {}).get("customer_state"))
        and order["order_date"]
    )
    start_date = by_hand.latest_load(data_dir, ORDERS).date() - timedelta(days=28)
    states = {state for state, day in daily_orders if day < start_date}
    state_days = [
        (state, start_date + timedelta(days=n)) for state in states for n in range(28)
    ]

    result = forecast_daily_orders(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in result], [(*key, daily_orders[key]) for key in state_days]
    )
    assert all(0 <= row.forecast_orders < math.inf for row in result)
    if has_signal:
        forecast_error = sum(
            abs(actual - predicted) for _, _, actual, predicted in result
        )
        seasonal_naive_error = sum(
            abs(
                actual
                - daily_orders[
                    state, start_date + timedelta(days=(day - start_date).days % 7 - 7)
                ]
            )
            for state, day, actual, _ in result
        )
        assert forecast_error < seasonal_naive_error


@pytest.mark.parametrize("weeks", [2, 26, 150])
def test_forecast_preserves_level_and_weekly_seasonality_for_any_history_length(
    spark, weeks
):
    monday = date(2024, 1, 1)
    dates_df = spark.range(-7 * weeks, 0).selectExpr(
        f"DATE '{monday}' + int(id) AS order_date"
    )
    orders_per_day = "IF(weekday(order_date) < 5, 100, 20)"
    orders_df = dates_df.selectExpr(
        "*", "'u' AS user_name", f"explode(sequence(1, {orders_per_day})) order_id"
    )
    users_df = create_df(
        spark, "user_name string, customer_state string", [("u", "North")]
    )
    result = forecast(orders_df, users_df, monday).orderBy("order_day").collect()
    expected = ([100] * 5 + [20] * 2) * 4
    assert [row.forecast_orders for row in result] == pytest.approx(expected, rel=0.03)


def test_recommend_products(spark, tables):
    data_dir, has_signal = tables
    orders, products = (
        by_hand.staged_by_key(data_dir, dataset) for dataset in (ORDERS, PRODUCTS)
    )
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    train_rows, test_rows = _split_train_test(
        by_hand.staged(data_dir, ORDER_ITEMS), data_dir, ORDER_ITEMS
    )
    for purchases, items in (train_purchases, train_rows), (test_purchases, test_rows):
        for item in items:
            if item["product_id"] and (
                buyer := orders.get(item["order_id"], {}).get("user_name")
            ):
                purchases[buyer].add(item["product_id"])
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )

    recommendations = defaultdict(list)
    for buyer, rank_no, product in sorted(
        recommend_products(spark, data_dir).collect()
    ):
        recommendations[buyer].append(product)
        assert (
            rank_no == len(recommendations[buyer])
            and product in buyer_counts
            and product not in train_purchases[buyer]
        )
    assert all(
        len(set(recommendations[b])) == min(5, len(buyer_counts) - len(purchased))
        for b, purchased in train_purchases.items()
    )

    # Candidate pruning must yield the same top scores as exhaustively scoring every product.
    categories = {
        product_id: products.get(product_id, {}).get("product_category")
        for product_id in buyer_counts
    }
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    popularity_weight = 4 / category_counts.total()
    for buyer in islice(train_purchases, 100):
        affinity = Counter(filter(None, map(categories.get, train_purchases[buyer])))
        scores = {
            product: n
            * (
                affinity[categories[product]] / category_counts[categories[product]]
                + popularity_weight
            )
            for product, n in buyer_counts.items()
            if product not in train_purchases[buyer]
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [scores[product] for product in recommendations[buyer]] == pytest.approx(
            top_scores
        )

    if has_signal:
        popular_products = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline_hits = sum(
            not test_purchases[buyer].isdisjoint(
                islice((p for p in popular_products if p not in purchased), 5)
            )
            for buyer, purchased in train_purchases.items()
        )
        assert (
            sum(
                not test_purchases[buyer].isdisjoint(recommendations[buyer])
                for buyer in train_purchases
            )
            > 1.2 * baseline_hits
        )


def test_recommends_remaining_products_when_buyer_has_purchased_most(
    spark, monkeypatch
):
    monkeypatch.setattr("quayside.models.recommendations._CANDIDATES_PER_PIECE", 7)
    purchases = [("keen", f"p{n:02}", "tools") for n in range(40)]
    purchases += [("rare", "x", None), ("rare", "y", "toys")]
    schema = "user_name string, product_id string, product_category string"
    recommendations_df = recommend(create_df(spark, schema, purchases))
    assert_rows(
        recommendations_df.where("user_name = 'keen'"),
        [("keen", 1, "x"), ("keen", 2, "y")],
    )
