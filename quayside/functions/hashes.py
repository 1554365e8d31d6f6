"""Row hashes: MD5 over fields joined by ``|``.

Each loader type has its own hashing scheme. Hashes from different schemes are never comparable.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from quayside.datasets import Dataset, ColumnType
from quayside.functions.cells import to_canonical_string


def _concat_fields(fields: Iterable[str]) -> str:
    return f"concat_ws('|', {', '.join(fields)})"


def canonical_hash(trimmed_fields: Iterable[str]) -> str:
    """Hash a row's trimmed fields, ignoring padding and case and treating null as empty."""
    concatenated = _concat_fields(f"coalesce({field}, '')" for field in trimmed_fields)
    return f"md5(lower({concatenated}))"


def null_skipping_hash(fields: Iterable[str]) -> str:
    """Hash fields without normalization, skipping nulls and their separators."""
    return f"md5({_concat_fields(fields)})"


def raw_hash(fields: Iterable[str]) -> str:
    """Hash fields without normalization, encoding null as the string ``None``."""
    return null_skipping_hash(f"coalesce({field}, 'None')" for field in fields)


def salted_hash(fields: Iterable[str], load_time: str) -> str:
    """Compute the raw hash with the load time appended as a salt, so it differs between loads."""
    return raw_hash([*fields, format_timestamp(load_time)])


def labelled_hash(fields: Mapping[str, str]) -> str:
    """Hash ``name=value`` pairs, treating null as empty."""
    return null_skipping_hash(
        f"concat('{name}=', coalesce({value}, ''))" for name, value in fields.items()
    )


def value_hash(dataset: Dataset) -> str:
    """Compute a labelled hash of typed columns that matches exactly when all values are equal."""

    def serialize_column(column: str, col_type: ColumnType) -> str:
        # Escape the separator by doubling it, so a value can't be mistaken for subsequent pairs.
        return (
            f"replace({column}, '|', '||')"
            if col_type is ColumnType.TEXT
            else to_canonical_string(column, col_type)
        )

    return labelled_hash(
        {
            column: serialize_column(column, col_type)
            for column, col_type in dataset.kinds.items()
        }
    )


def format_timestamp(timestamp: str) -> str:
    """A zoneless timestamp written like ``2024-03-04 05:06:07``."""
    # date_format would convert via the session time zone and shift timestamps in a DST gap.
    return f"substring_index(CAST({timestamp} AS STRING), '.', 1)"
