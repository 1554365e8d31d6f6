"""DuckDB reference SQL for independently verifying the query results.

Each statement lives in a ``.sql`` file next to the code it verifies. It may use these CTEs,
which are generated from the dataset definitions:

``cells_<dataset>``   every raw row with its values trimmed
``typed_<dataset>``   those rows parsed, with ``md5_hash``, ``record_key`` and ``<float>_money``
``staged_<dataset>``  the first row for each non-null ``record_key``
``routed_<dataset>``  every typed row with its ``destination``
``keyed_rows``        key, hash and destination of each row in all seven keyed feeds
``every_cell``        all eight feeds unpivoted to one row per record and declared column
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from quayside.datasets import DATASETS, KEYED_DATASETS, Dataset, ColumnType

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
_TRIM_SQL = f"nullif(regexp_replace(cell, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"
_PARSE_FLOAT_SQL = (
    r"CASE WHEN regexp_full_match(cell, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)') "
    "THEN cell::DOUBLE END"
)
_NORMALIZE_TEXT_SQL = f"upper(regexp_replace(cell, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"
_PARSE_SQL_BY_TYPE = {
    ColumnType.TEXT: "cell",
    ColumnType.FLOAT: _PARSE_FLOAT_SQL,
    ColumnType.INT: f"TRY_CAST(trunc({_PARSE_FLOAT_SQL}) AS INTEGER)",
    ColumnType.FLAG: "MAP {'true': 1, '1': 1, 'false': 0, '0': 0}[lower(cell)]",
    ColumnType.TIME: rf"""
        CASE WHEN regexp_matches(cell, '^(\d\d?/\d\d?/)?\d\d\d\d\b') AND cell NOT LIKE '%0000%'
                  AND NOT regexp_matches({_NORMALIZE_TEXT_SQL}, '\D\D')
        THEN try_strptime({_NORMALIZE_TEXT_SQL}, [
            '%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M', '%m/%d/%Y', '%Y-%m-%dT%H:%M:%S'
        ]) END""",
}
_MONEY_SQL = (
    "CASE WHEN abs(cell) < 1e12 THEN round(cell::VARCHAR::DECIMAL(38, 20), 2) END"
)


def _render_template(template: str, column: str) -> str:
    return " ".join(re.sub(r"\bcell\b", lambda _: column, template).split())


def _build_dataset_relations(dataset: Dataset) -> dict[str, str]:
    name, col_types = dataset.name, dataset.kinds
    trim_exprs = (
        f"{_render_template(_TRIM_SQL, column)} AS {column}" for column in col_types
    )
    parse_exprs = (
        f"{_render_template(_PARSE_SQL_BY_TYPE[col_type], f'cells.{c}')} AS {c}"
        for c, col_type in col_types.items()
    )
    hash_input = " || '|' || ".join(
        f"coalesce(lower(cells.{column}), '')" for column in col_types
    )
    derived_exprs = [
        f"{_render_template(_MONEY_SQL, c)} AS {c}_money"
        for c in col_types
        if col_types[c] is ColumnType.FLOAT
    ]
    derived_exprs.append(
        f"""{" || '|' || ".join(dataset.key) or "NULL"} AS record_key"""
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY record_key ORDER BY load_ts, row_id)"
    )
    return {
        f"cells_{name}": f"SELECT row_id, load_ts, {', '.join(trim_exprs)} FROM raw_{name}",
        f"typed_{name}": f"""
            SELECT *, {", ".join(derived_exprs)} FROM (
                SELECT row_id, load_ts, {", ".join(parse_exprs)}, md5({hash_input}) AS md5_hash
                FROM cells_{name} cells)""",
        f"staged_{name}": f"FROM typed_{name} WHERE record_key IS NOT NULL QUALIFY {row_number_expr} = 1",
        f"routed_{name}": f"""
            SELECT *, CASE WHEN copy_no = 1 THEN 'stage'
                           WHEN copy_no = 2 AND row_number() OVER (
                               PARTITION BY copy_no, md5_hash ORDER BY load_ts, row_id) = 1
                           THEN 'archive' ELSE 'dropped' END AS destination
            FROM (SELECT *, if(record_key IS NULL, 0, {row_number_expr}) AS copy_no FROM typed_{name})""",
    }


@cache
def _build_relations() -> dict[str, str]:
    """Build all CTE definitions in dependency order."""
    relations = {}
    for dataset in DATASETS.values():
        relations |= _build_dataset_relations(dataset)
    relations["keyed_rows"] = " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, row_id, load_ts, record_key, md5_hash, destination "
        f"FROM routed_{name}"
        for name in (dataset.name for dataset in KEYED_DATASETS)
    )
    relations["every_cell"] = " UNION ALL ".join(
        map(_build_unpivot_sql, DATASETS.values())
    )
    return relations


def _build_unpivot_sql(dataset: Dataset) -> str:
    column_structs = ", ".join(
        f"{{column_name: '{c}', kind: '{col_type}', cell: r.{c}, trimmed: c.{c}, "
        f"typed: ({f't.{c} + 0.0' if col_type is ColumnType.FLOAT else f't.{c}'})::VARCHAR}}"
        for c, col_type in dataset.kinds.items()
    )
    return f"""
        SELECT '{dataset.name}' AS dataset, row_id, r.load_ts, unnest([{column_structs}], recursive := true)
        FROM raw_{dataset.name} r
        JOIN cells_{dataset.name} c USING (row_id) JOIN typed_{dataset.name} t USING (row_id)"""


def list_sql_files() -> dict[str, Path]:
    """Return the paths of the package's ``.sql`` files, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def statement(query_name: str) -> str:
    """Build a query's SQL with the CTEs it depends on, to run against views of the raw tables."""
    body = list_sql_files()[query_name].read_text(encoding="utf-8")
    ctes: list[str] = []
    for name, definition in reversed(_build_relations().items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (body, *ctes)):
            ctes.insert(0, f"{name} AS ({definition})")
    return "WITH " + ",\n".join(ctes) + f"\nFROM (\n{body})"
