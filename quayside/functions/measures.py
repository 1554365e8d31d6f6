"""Money, ratio and delivery metric expressions shared across reports."""

from __future__ import annotations


def seconds_between(start: str, end: str) -> str:
    """Compute the whole seconds between two ``TIMESTAMP_NTZ`` values."""
    # timestampdiff would convert via the session time zone and be an hour off across a DST change.
    return f"CAST({end} - {start} AS BIGINT)"


# Calendar days: the time of day is ignored.
SHIP_DAYS = "datediff(delivered_date, order_date)"
DAYS_OVER_ESTIMATE = "datediff(delivered_date, estimated_time_delivery)"

# Whole 24-hour periods, truncated toward zero: 36 hours early is -1.
DELAY_SECONDS = seconds_between("estimated_time_delivery", "delivered_date")
DELAY_DAYS = f"CAST({DELAY_SECONDS} DIV 86400 AS INT)"

# Compares full timestamps, so an order can be late by zero days.
IS_LATE = "(delivered_date > estimated_time_delivery)"

HAS_DELIVERY_DATES = "order_date IS NOT NULL AND delivered_date IS NOT NULL AND estimated_time_delivery IS NOT NULL"

ORDER_MONTH = "trunc(order_date, 'month')"

# Null if either state is null.
ROUTE = "concat(seller_state, '→', customer_state)"


def to_money(amount: str) -> str:
    """Round a double to cents, half away from zero; null if its magnitude is 10^12 or more."""
    return f"IF(abs({amount}) < 1e12, try_cast({amount} AS DECIMAL(15, 2)), NULL)"


def total(amount: str) -> str:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(24, 2))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide two integers, rounding half away from zero to two decimal places.

    Rounding uses integer arithmetic, since floating-point error can round a tie the wrong way.
    """
    decimal_numerator = f"CAST({numerator} AS DECIMAL(30, 0))"
    rounding_offset = f"IF({decimal_numerator} < 0, -({denominator}), {denominator})"
    return f"((200 * {decimal_numerator} + {rounding_offset}) DIV nullif(2 * ({denominator}), 0) / 100D)"
