"""Column, type and key definitions for the eight marketplace datasets.

Schemas, parsers, hashes and quality checks are all generated from these definitions, so a new
feed needs only a new ``Dataset``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum


class ColumnType(StrEnum):
    """The logical type that a raw string column is parsed into."""

    TEXT = "text"
    TIME = "time"
    INT = "int"
    FLOAT = "float"
    FLAG = "flag"


SQL_TYPES = {
    ColumnType.TEXT: "string",
    ColumnType.TIME: "timestamp_ntz",
    ColumnType.INT: "int",
    ColumnType.FLOAT: "double",
    ColumnType.FLAG: "int",
}

# Every source adds these columns to its records. Sorting by them gives arrival order: load
# timestamp, ID of the feed row, file or response, and position within it.
ARRIVAL_ORDER_COLUMNS = ("load_ts", "row_id", "record_no")
RECORD_ID_COLUMNS = ("row_id", "record_no")

AUDIT_COLUMNS = ("md5_hash", "dv_load_timestamp")
AUDIT_SCHEMA = "md5_hash string, dv_load_timestamp timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Dataset:
    """A feed's declared columns, in hash order, and its expected unique key."""

    name: str
    kinds: Mapping[str, ColumnType]
    key: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return self.name

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def payload(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.kinds if column not in self.key]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.kinds)

    @property
    def typed_schema(self) -> str:
        return ", ".join(
            f"{column} {SQL_TYPES[col_type]}" for column, col_type in self.kinds.items()
        )


ORDERS = Dataset(
    "orders",
    {
        "order_id": ColumnType.TEXT,
        "user_name": ColumnType.TEXT,
        "order_status": ColumnType.TEXT,
        "order_date": ColumnType.TIME,
        "order_approved_date": ColumnType.TIME,
        "pickup_date": ColumnType.TIME,
        "delivered_date": ColumnType.TIME,
        "estimated_time_delivery": ColumnType.TIME,
    },
    key=("order_id",),
)

ORDER_ITEMS = Dataset(
    "order_items",
    {
        "order_id": ColumnType.TEXT,
        "order_item_id": ColumnType.INT,
        "product_id": ColumnType.TEXT,
        "seller_id": ColumnType.TEXT,
        "pickup_limit_date": ColumnType.TIME,
        "price": ColumnType.FLOAT,
        "shipping_cost": ColumnType.FLOAT,
    },
    key=("order_id", "order_item_id"),
)

PAYMENTS = Dataset(
    "payments",
    {
        "order_id": ColumnType.TEXT,
        "payment_sequential": ColumnType.INT,
        "payment_type": ColumnType.TEXT,
        "payment_installments": ColumnType.INT,
        "payment_value": ColumnType.FLOAT,
    },
    key=("order_id", "payment_sequential"),
)

PRODUCTS = Dataset(
    "products",
    {
        "product_id": ColumnType.TEXT,
        "product_category": ColumnType.TEXT,
        "product_name_length": ColumnType.INT,
        "product_description_length": ColumnType.INT,
        "product_photos_qty": ColumnType.INT,
        "product_weight_g": ColumnType.INT,
        "product_length_cm": ColumnType.INT,
        "product_height_cm": ColumnType.INT,
        "product_width_cm": ColumnType.INT,
    },
    key=("product_id",),
)

SELLERS = Dataset(
    "sellers",
    {
        "seller_id": ColumnType.TEXT,
        "seller_zip_code": ColumnType.TEXT,
        "seller_city": ColumnType.TEXT,
        "seller_state": ColumnType.TEXT,
    },
    key=("seller_id",),
)

USERS = Dataset(
    "users",
    {
        "user_name": ColumnType.TEXT,
        "customer_zip_code": ColumnType.TEXT,
        "customer_city": ColumnType.TEXT,
        "customer_state": ColumnType.TEXT,
    },
    key=("user_name",),
)

FEEDBACK = Dataset(
    "feedback",
    {
        "feedback_id": ColumnType.TEXT,
        "order_id": ColumnType.TEXT,
        "feedback_score": ColumnType.INT,
        "feedback_form_sent_date": ColumnType.TIME,
        "feedback_answer_date": ColumnType.TIME,
    },
    key=("feedback_id",),
)

SESSIONS = Dataset(
    "sessions",
    {
        "administrative": ColumnType.INT,
        "administrative_duration": ColumnType.FLOAT,
        "informational": ColumnType.INT,
        "informational_duration": ColumnType.FLOAT,
        "product_related": ColumnType.INT,
        "product_related_duration": ColumnType.FLOAT,
        "bounce_rates": ColumnType.FLOAT,
        "exit_rates": ColumnType.FLOAT,
        "page_values": ColumnType.FLOAT,
        "special_day": ColumnType.FLOAT,
        "month": ColumnType.TEXT,
        "operating_systems": ColumnType.INT,
        "browser": ColumnType.INT,
        "region": ColumnType.INT,
        "traffic_type": ColumnType.INT,
        "visitor_type": ColumnType.TEXT,
        "weekend": ColumnType.FLAG,
        "revenue": ColumnType.FLAG,
    },
)
# Session columns split into numeric measures and descriptive visitor and time attributes.
SESSION_MEASURES = SESSIONS.columns[: SESSIONS.columns.index("month")]
SESSION_ATTRIBUTES = SESSIONS.columns[
    len(SESSION_MEASURES) : SESSIONS.columns.index("revenue")
]

KEYED_DATASETS = (ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS, SELLERS, USERS, FEEDBACK)
DATASETS = {dataset.name: dataset for dataset in (*KEYED_DATASETS, SESSIONS)}
API_ENDPOINTS = (ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS, SELLERS, USERS)
