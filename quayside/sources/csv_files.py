"""Parse uploaded CSV files, resolving columns by header name.

Each file has its own header and column order, which Spark's CSV reader cannot handle in a single
scan. Files are instead split into lines and cells with built-in functions, in parallel across
files.

Cells are comma-separated and lines end in LF or CRLF. Quoted cells may contain commas, doubled
quotes and line breaks. A leading byte-order mark and empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.datasets import ARRIVAL_ORDER_COLUMNS, Dataset
from quayside.functions.cells import trim_to_null

HAS_BOM = "startswith(content, '\N{BYTE ORDER MARK}')"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def filter_uploads(uploads: DataFrame, dataset: Dataset) -> DataFrame:
    return uploads.filter(f"dataset = '{dataset.name}'")


def split_cells_sql(line_expr: str) -> str:
    """Build a SQL expression that splits a CSV line into unquoted cells."""
    unquote_expr = """
        IF(length(cell) > 1 AND startswith(cell, '"') AND endswith(cell, '"'),
           replace(substring(cell, 2, length(cell) - 2), '""', '"'),
           cell)
    """
    return f"""
        IF(contains({line_expr}, '"'),
           transform(regexp_extract_all(',' || {line_expr}, r',({_CELL_PATTERN})'), cell -> {unquote_expr}),
           split({line_expr}, ','))
    """


def split_files(uploads: DataFrame) -> DataFrame:
    """Add each file's ``header`` (trimmed column names) and ``lines`` (raw record text)."""
    content_expr = f"IF({HAS_BOM}, substring(content, 2), coalesce(content, ''))"
    header_expr = f"transform({split_cells_sql('get(all_lines, 0)')}, name -> coalesce({trim_to_null('name')}, ''))"
    return (
        uploads.selectExpr(
            "*",
            f"regexp_extract_all({content_expr}, r'{_LINE_PATTERN}', 0) AS all_lines",
        )
        .selectExpr(
            "*",
            f"coalesce({header_expr}, array()) AS header",
            "slice(all_lines, 2, size(all_lines)) AS lines",
        )
        .drop("all_lines")
    )


def extract_csv_records(uploads: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the arrival order columns and untrimmed declared columns from a dataset's files.

    Missing columns and cells are null, and extra ones are ignored. If a header has duplicate column
    names, the last occurrence is used.
    """
    position_exprs = (
        f"size(header) - nullif(CAST(array_position(reverse(header), '{column}') AS INT), 0) "
        f"AS {column}_position"
        for column in dataset.columns
    )
    cell_exprs = (
        f"get(cells, {column}_position) AS {column}" for column in dataset.columns
    )
    return (
        split_files(filter_uploads(uploads, dataset))
        .selectExpr("load_ts", "upload_id AS row_id", *position_exprs, "lines")
        # With an inner explode, Spark would split every file again to filter out the empty ones.
        .selectExpr("*", "posexplode_outer(lines) AS (line_no, line)")
        .filter("line_no IS NOT NULL")
        .selectExpr(
            "*", "line_no + 1 AS record_no", f"{split_cells_sql('line')} AS cells"
        )
        .selectExpr(*ARRIVAL_ORDER_COLUMNS, *cell_exprs)
    )
