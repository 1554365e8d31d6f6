"""Audit files and API responses before they are loaded. Neither audit needs a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import API_ENDPOINTS, DATASETS
from quayside.functions.keys import declared_columns
from quayside.sources.api_pages import parse_responses
from quayside.sources.csv_files import HAS_BOM, split_cells_sql, split_files
from quayside.sources.feeds import read_responses, read_uploads


def audit_files(uploads: DataFrame) -> DataFrame:
    """Return each CSV file's total and ragged record counts and its missing and extra columns."""
    return (
        split_files(uploads)
        .selectExpr(
            "*",
            f"{declared_columns('dataset', DATASETS.values())} AS declared",
            f"transform(lines, line -> size({split_cells_sql('line')})) AS widths",
        )
        .selectExpr(
            "upload_id",
            "dataset",
            f"coalesce({HAS_BOM}, false) AS has_bom",
            "bigint(size(widths)) AS records",
            "bigint(size(filter(widths, width -> width < size(header)))) AS short_records",
            "bigint(size(filter(widths, width -> width > size(header)))) AS long_records",
            "array_except(declared, header) AS missing_columns",
            "filter(header, name -> NOT array_contains(declared, name)) AS extra_columns",
        )
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Summarize each response's outcome, record count, and missing, null and extra fields.

    The outcome is http_error, empty (a blank body or an empty array), malformed or ok.
    """

    def count_fields(condition: str) -> str:
        count_per_record = f"size(filter(declared, name -> {condition}))"
        return (
            f"aggregate(records, 0L, (so_far, record) -> so_far + {count_per_record})"
        )

    is_present = "map_contains_key(record, name)"
    field_names = "flatten(transform(records, record -> map_keys(record)))"
    return (
        parse_responses(responses)
        .selectExpr("*", f"{declared_columns('endpoint', API_ENDPOINTS)} AS declared")
        .selectExpr(
            "response_id",
            "endpoint",
            "IF(outcome = 'blank', 'empty', outcome) AS outcome",
            "bigint(size(records)) AS record_count",
            f"{count_fields(f'NOT {is_present}')} AS absent_fields",
            f"{count_fields(f'record[name] IS NULL AND {is_present}')} AS null_fields",
            f"sort_array(array_except({field_names}, declared)) AS extra_fields",
        )
        .withColumnRenamed("record_count", "records")
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded CSV file for schema drift and ragged records."""
    return audit_files(read_uploads(spark, data_dir))


def audit_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API response and check its records for schema drift."""
    return audit_responses(read_responses(spark, data_dir))
