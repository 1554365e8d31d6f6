"""Expressions over key columns, and literals for column lists and load timestamps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from quayside.datasets import Dataset


def all_not_null(columns: Iterable[str]) -> str:
    """Check that all columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def concat_key(key_columns: Sequence[str]) -> str:
    """Concatenate the key columns with ``|``; null if any of them is null."""
    return (
        "("
        + " || '|' || ".join(f"CAST({column} AS STRING)" for column in key_columns)
        + ")"
    )


def string_array_literal(values: Iterable[str]) -> str:
    """Build an array literal from strings that need no escaping, such as column names."""
    return "array(" + ", ".join(f"'{value}'" for value in values) + ")"


def _array_by_name(
    name_column: str, values_by_name: Mapping[str, Iterable[str]]
) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {string_array_literal(values)}"
        for name, values in values_by_name.items()
    )
    return f"CASE {name_column} {cases} ELSE array() END"


def declared_columns(name_column: str, datasets: Iterable[Dataset]) -> str:
    """Look up the column names of the dataset in ``name_column``; empty for an unknown dataset."""
    return _array_by_name(
        name_column, {dataset.name: dataset.columns for dataset in datasets}
    )


def declared_kinds(name_column: str, datasets: Iterable[Dataset]) -> str:
    """Look up the column types of the dataset in ``name_column``, in ``declared_columns`` order."""
    return _array_by_name(
        name_column, {dataset.name: dataset.kinds.values() for dataset in datasets}
    )


def time_literal(time: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would interpret it in the system time zone."""
    return f"TIMESTAMP_NTZ '{time.isoformat(' ')}'"


def timestamp_in(column: str, timestamps: Iterable[datetime]) -> str:
    """Check whether the column value is in ``timestamps``, which may be empty."""
    literals = ", ".join(map(time_literal, sorted(timestamps)))
    return f"({column} IN ({literals}))" if literals else "false"
