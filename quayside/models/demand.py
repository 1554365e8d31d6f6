"""Forecast daily orders per buyer state.

Most states have too few daily orders to model individually, so the forecast is top-down: total
demand is forecast from its recent level and its weekly and yearly seasonality, then allocated by
each state's share. Spark aggregates orders into one total per calendar day, starting at the first
order, and the market model is fitted to that series.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDERS, USERS
from quayside.operators.frames import aggregate
from quayside.plans.loads import get_latest_load_ts
from quayside.reports.delivery import add_buyer_attribute
from quayside.runtime import materialize
from quayside.sources.feeds import read_all_staged, read_feed

# These windows are all whole weeks so that weekdays stay aligned.
HORIZON_DAYS = 28
_YEAR_DAYS = 364
_LEVEL_DAYS = 42
_NEIGHBOUR_WEEKS = 3
# Half-life of the exponential decay applied to orders when computing each state's share.
_SHARE_HALF_LIFE_DAYS = 180


def forecast_market(history: np.ndarray) -> np.ndarray:
    """Forecast the next four weeks of a daily series of any length."""
    if not len(history):
        return np.zeros(HORIZON_DAYS)
    weekday = np.arange(-len(history), 0) % 7
    clipped = np.zeros(len(history))
    for day in np.unique(weekday):
        clipped[weekday == day] = _clip_outliers(history[weekday == day])

    # Add-one smoothing keeps the weekday factors of a sparse series close to uniform.
    expected = np.bincount(weekday, minlength=7) * clipped.mean()
    weekday_factors = (np.bincount(weekday, clipped, 7) + 1) / (expected + 1)
    adjusted = clipped / weekday_factors[weekday]
    level = clipped[-_LEVEL_DAYS:].sum() / weekday_factors[weekday[-_LEVEL_DAYS:]].sum()

    log_ratios = [
        np.log((adjusted[day : day + HORIZON_DAYS].mean() + 0.1) / (baseline + 0.1))
        for day in range(len(history) - _YEAR_DAYS, _LEVEL_DAYS - 1, -_YEAR_DAYS)
        if (baseline := adjusted[day - _LEVEL_DAYS : day].mean()) >= 1
    ]
    # A few years give a noisy estimate, so shrink it toward 1 by adding a year with no change.
    yearly_factor = np.exp(sum(log_ratios) / (len(log_ratios) + 1))
    return level * yearly_factor * np.tile(weekday_factors, HORIZON_DAYS // 7)


def _clip_outliers(counts: np.ndarray) -> np.ndarray:
    """Cap a weekday's sales spikes at three Poisson standard deviations above the rolling median."""
    padded = np.pad(counts, _NEIGHBOUR_WEEKS, mode="symmetric")
    median = np.median(sliding_window_view(padded, 2 * _NEIGHBOUR_WEEKS + 1), axis=1)
    return np.minimum(counts, median + 3 * np.sqrt(median + 1))


def forecast(orders: DataFrame, users: DataFrame, start_date: date) -> DataFrame:
    """Return actual and forecast orders per state and day for four weeks from ``start_date``.

    Only states with order history are included.
    """
    state_orders = add_buyer_attribute(orders, users).selectExpr(
        "customer_state", f"datediff(order_date, DATE '{start_date}') AS day_no"
    )
    daily_orders = aggregate(
        state_orders.filter(f"customer_state IS NOT NULL AND day_no < {HORIZON_DAYS}"),
        ["customer_state", "day_no"],
        "count(*) AS orders",
        f"IF(day_no < 0, count(*) * power(2, day_no / {_SHARE_HALF_LIFE_DAYS}), 0) AS weight",
    )
    daily_orders = materialize(daily_orders, "daily-orders")
    total_weight = daily_orders.selectExpr("sum(weight)").first()[0]
    history = daily_orders.filter("day_no < 0")

    daily_totals = dict(aggregate(history, ["day_no"], "sum(orders)").collect())
    market_history = np.zeros(-min(daily_totals, default=0))
    market_history[list(daily_totals)] = list(daily_totals.values())
    forecast_sql = ", ".join(
        f"{value!r}D" for value in forecast_market(market_history).tolist()
    )

    return (
        aggregate(
            history,
            ["customer_state"],
            f"sum(weight) / {total_weight or 1!r}D AS share",
        )
        .selectExpr(
            "*", f"posexplode(array({forecast_sql})) AS (day_no, market_orders)"
        )
        .join(daily_orders, ["customer_state", "day_no"], "left")
        .selectExpr(
            "customer_state",
            f"date_add(DATE '{start_date}', day_no) AS order_day",
            "coalesce(orders, 0) AS actual_orders",
            "share * market_orders AS forecast_orders",
        )
    )


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the four weeks before the latest order load using only earlier history."""
    latest_load_ts = get_latest_load_ts(read_feed(spark, data_dir, ORDERS))
    start_date = (
        latest_load_ts.date() - timedelta(days=HORIZON_DAYS)
        if latest_load_ts
        else date.min
    )
    return forecast(*read_all_staged(spark, data_dir, ORDERS, USERS), start_date)
