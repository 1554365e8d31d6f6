"""Normalize raw string records by trimming, casting and hashing their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

from quayside.datasets import ARRIVAL_ORDER_COLUMNS, Dataset, ColumnType
from quayside.functions.cells import trim_to_null, parse_as_type
from quayside.functions.hashes import canonical_hash, value_hash

_KIND_OF_TYPE = {
    StringType(): ColumnType.TEXT,
    TimestampNTZType(): ColumnType.TIME,
    IntegerType(): ColumnType.INT,
    DoubleType(): ColumnType.FLOAT,
}


def typed_key_sql(dataset: Dataset) -> list[str]:
    """Return SQL expressions that cast the trimmed key columns to their declared types."""
    return [parse_as_type(column, dataset.kinds[column]) for column in dataset.key]


def trim_cells(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the arrival columns and the trimmed dataset columns, converting blanks to null."""
    return raw_df.selectExpr(
        *ARRIVAL_ORDER_COLUMNS,
        *(f"{trim_to_null(column)} AS {column}" for column in dataset.columns),
    )


def cast_and_hash_cells(
    trimmed_df: DataFrame,
    dataset: Dataset,
    hashed: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast the dataset columns and add ``md5_hash``, passing through arrival and ``keep`` columns.

    A keyed dataset is hashed before casting, over ``hashed`` (default: all declared columns), so
    ``1`` and ``1.0`` hash differently. A dataset without a key is identified by its typed values,
    so it is hashed after casting.
    """
    cast_exprs = [
        f"{parse_as_type(column, column_type)} AS {column}"
        for column, column_type in dataset.kinds.items()
    ]
    select_exprs = [*ARRIVAL_ORDER_COLUMNS, *keep, *cast_exprs]
    if not dataset.key:
        return trimmed_df.selectExpr(*select_exprs).selectExpr(
            "*", f"{value_hash(dataset)} AS md5_hash"
        )
    return trimmed_df.selectExpr(
        *select_exprs, f"{canonical_hash(hashed or dataset.columns)} AS md5_hash"
    )


def normalize(
    raw_df: DataFrame, dataset: Dataset, hashed: Sequence[str] | None = None
) -> DataFrame:
    """Trim, cast and hash raw string records."""
    return cast_and_hash_cells(trim_cells(raw_df, dataset), dataset, hashed)


def add_load_timestamp(df: DataFrame) -> DataFrame:
    """Add the audit column ``dv_load_timestamp``, the time at which the row was received."""
    return df.selectExpr("*", "load_ts AS dv_load_timestamp")


def drop_header_rows(raw_df: DataFrame) -> DataFrame:
    """Drop records without an order ID and header rows that were ingested as data."""
    return raw_df.filter("order_id != '' AND NOT startswith(order_id, 'order_')")


def align_to_schema(
    raw_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform raw string records to ``schema``, with the ``keep`` columns first.

    Columns are matched by name, then trimmed and cast. Missing columns are filled with null,
    and extra columns are dropped.
    """
    source_columns = set(raw_df.columns)
    trimmed_df = raw_df.selectExpr(
        *keep,
        *(
            f"{trim_to_null(name) if name in source_columns else 'CAST(NULL AS STRING)'} AS {name}"
            for name in schema.names
        ),
    )
    return trimmed_df.select(
        *keep,
        *(
            expr(
                parse_as_type(
                    field.name, _KIND_OF_TYPE.get(field.dataType, ColumnType.TEXT)
                )
            )
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        ),
    )
