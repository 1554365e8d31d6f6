"""Check that approximate queries match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

from quayside.datasets import ORDER_ITEMS, ORDERS, USERS
from quayside.estimates import distinct, hot_keys, quantiles, screening
from quayside.plans.loads import get_latest_load_ts
from quayside.sources.feeds import read_staged
from tests import by_hand
from tests.support import iter_load_snapshots, assert_rows


def _assert_close_counts(estimates: dict, values_by_group: dict) -> None:
    """Assert that each group's row count is exact and its distinct count is within tolerance."""
    assert {group: row_count for group, (row_count, _) in estimates.items()} == {
        group: len(values) for group, values in values_by_group.items()
    }
    errors = [
        (abs(estimates[g][1] - len(set(v))), len(set(v)))
        for g, v in values_by_group.items()
    ]
    assert all(error <= max(0.05 * exact_count, 2) for error, exact_count in errors)


def test_approx_route_orders(spark, data_dir):
    orders_by_route = defaultdict(list)
    for seller, order, user in by_hand.iter_shipments(data_dir):
        states = seller["seller_state"], user["customer_state"]
        orders_by_route["→".join(states) if all(states) else None].append(
            order["order_id"]
        )
    result = distinct.approx_route_orders(spark, data_dir).collect()
    _assert_close_counts({route: counts for route, *counts in result}, orders_by_route)


def _buyers_by_period(data_dir):
    buyers = defaultdict(list)
    for order in by_hand.staged(data_dir, ORDERS):
        if order["user_name"] and order["order_date"]:
            month = order["order_date"].date().replace(day=1)
            for period in (
                ("month", month),
                ("year", month.replace(month=1)),
                ("total", None),
            ):
                buyers[period].append(order["user_name"])
    return buyers


def test_approx_monthly_buyers(spark, data_dir):
    result = distinct.approx_monthly_buyers(spark, data_dir).collect()
    _assert_close_counts(
        {row[:2]: row[2:] for row in result}, _buyers_by_period(data_dir)
    )


def test_buyer_sketches_update_incrementally(spark, sample_dir, database):
    orders_df = read_staged(spark, sample_dir, ORDERS)
    for snapshot_df in [*iter_load_snapshots(orders_df), orders_df]:
        sketches_df = distinct.update_buyer_sketches(
            database, snapshot_df, get_latest_load_ts(snapshot_df)
        )
    result = distinct.estimate_buyers_per_period(sketches_df).collect()
    _assert_close_counts(
        {row[:2]: row[2:] for row in result}, _buyers_by_period(sample_dir)
    )


def test_approx_delivery_quantiles(spark, data_dir):
    users = by_hand.staged_by_key(data_dir, USERS)
    durations = defaultdict(list)
    for order in by_hand.staged(data_dir, ORDERS):
        if (
            order["order_date"]
            and order["delivered_date"]
            and order["user_name"] in users
        ):
            duration = order["delivered_date"] - order["order_date"]
            durations[users[order["user_name"]]["customer_state"]].append(
                duration.total_seconds()
            )

    result = quantiles.approx_delivery_quantiles(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in result], [(state, len(d)) for state, d in durations.items()]
    )
    for state, count, *values in result:
        sorted_durations = sorted(durations[state])
        tolerance = 0.005 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            min_rank = bisect_left(sorted_durations, value) + 1
            max_rank = bisect_right(sorted_durations, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_hot_keys(spark, data_dir):
    items = by_hand.feed_rows(data_dir, ORDER_ITEMS)
    columns = "order_id", "product_id", "seller_id"
    exact_counts = Counter(
        (column, item[column]) for item in items for column in columns if item[column]
    )
    result = hot_keys.approx_hot_keys(spark, data_dir).collect()
    expected_hot_keys = {
        key for key, count in exact_counts.items() if count >= len(items) / 100
    }
    assert expected_hot_keys <= {row[:2] for row in result}
    for column, value, estimate, total in result:
        assert total == len(items) and exact_counts[column, value] >= total / 200
        assert abs(estimate - exact_counts[column, value]) <= total / 400


def test_screen_known_keys(spark, data_dir):
    latest_load_ts = by_hand.latest_load(data_dir, ORDER_ITEMS)
    keys = {True: set(), False: set()}
    for item in by_hand.feed_rows(data_dir, ORDER_ITEMS):
        if None not in (key := by_hand.select_values(item, ORDER_ITEMS.key)):
            keys[item["load_ts"] == latest_load_ts].add(key)
    incoming_keys = keys[True]
    stored_keys = keys[False]

    result = screening.screen_known_keys(spark, data_dir).collect()
    assert_rows([row[:2] for row in result], incoming_keys)
    flagged_keys = {row[:2] for row in result if row.maybe_stored}
    assert incoming_keys & stored_keys <= flagged_keys
    assert (
        len(flagged_keys - stored_keys) <= 0.02 * len(incoming_keys - stored_keys) + 5
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, database):
    def get_size_bytes(df):
        return sum(
            Path(path.removeprefix("file:")).stat().st_size for path in df.inputFiles()
        )

    keys_df = (
        spark.range(200_000)
        .selectExpr("left(md5(string(id)), 16)", "1")
        .toDF(*ORDER_ITEMS.key)
    )
    stored_df = database.replace("stored", keys_df.filter("order_id < '8'"))
    bloom_filter_df = screening.write_key_bloom_filter(database, ORDER_ITEMS, stored_df)
    assert get_size_bytes(bloom_filter_df) < get_size_bytes(stored_df) / 4
    unseen_df = screening.probe_key_bloom_filter(
        keys_df.filter("order_id >= '8'"), ORDER_ITEMS, bloom_filter_df
    )
    assert unseen_df.selectExpr("avg(int(maybe_stored))").first()[0] < 0.012
