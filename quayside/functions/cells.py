"""Trim raw strings and parse them as timestamps, numbers and flags.

Blank or unparseable values become null and never fail a job, with or without ANSI mode. Results
are independent of the session time zone.
"""

from __future__ import annotations

from quayside.datasets import ColumnType

# Unicode whitespace and the separators U+001C to U+001F, for use inside a character class.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_TRIMMED_CONTENT_PATTERN = rf"(?s)[^{_WHITESPACE_CHARS}](?:.*[^{_WHITESPACE_CHARS}])?"

_NUMBER_PATTERN = (
    r"(?i)^[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)\z"
)

# Supported timestamp formats: Y-M-D h:m:s, Y-M-D, M/D/Y h:m, M/D/Y and Y-M-DTh:m:s.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"\d\d?:\d\d?:\d\d?"
_CANONICAL_TIMESTAMP_PATTERN = (
    rf"^{_YEAR_PATTERN}-\d\d?-\d\d?(?:[ T]{_TIME_OF_DAY_PATTERN})?\z"
)
_YEAR_FIRST_PATTERN = rf"({_YEAR_PATTERN})-(\d\d?)-(\d\d?)(?:(?:[{_WHITESPACE_CHARS}]++|[Tt])({_TIME_OF_DAY_PATTERN}))?"
_MONTH_FIRST_PATTERN = (
    rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})(?:[{_WHITESPACE_CHARS}]++(\d\d?:\d\d?))?"
)
_TIMESTAMP_PATTERN = rf"^(?:{_YEAR_FIRST_PATTERN}|{_MONTH_FIRST_PATTERN})\z"
# Only one alternative matches; the other's capture groups expand to empty strings.
_CANONICAL_TIMESTAMP_REPLACEMENT = "$1$7-$2$5-$3$6 $4$8"


def trim_to_null(text: str) -> str:
    """Trim surrounding whitespace, returning null if the result is empty."""
    # Fast path: most values are ASCII with a visible character at both ends. Non-ASCII strings
    # have fewer characters than bytes, so the substring at octet_length is empty and fails the check.
    is_trimmed_ascii = (
        f"{text} >= '!' AND substring({text}, octet_length({text}), 1) >= '!'"
    )
    # The lambda also deliberately keeps the projection out of whole-stage codegen. Fused with type
    # parsing, a wide feed generates a method too large for the JVM to compile, doubling the cost.
    stripped = f"filter(array(regexp_extract({text}, r'{_TRIMMED_CONTENT_PATTERN}', 0)), text -> text != '')"
    return f"IF({is_trimmed_ascii}, {text}, get({stripped}, 0))"


def as_time(text: str) -> str:
    """Parse trimmed text as ``TIMESTAMP_NTZ``; null if invalid or in an unsupported format."""
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{_CANONICAL_TIMESTAMP_PATTERN}' THEN {text} "
        f"WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' "
        f"THEN regexp_replace({text}, r'{_TIMESTAMP_PATTERN}', '{_CANONICAL_TIMESTAMP_REPLACEMENT}') END AS TIMESTAMP_NTZ)"
    )


def is_float(text: str) -> str:
    """Check if trimmed text is numeric. A plain cast also accepts ``nan``, ``2f`` and ``0x1p3``."""
    return f"{text} RLIKE r'{_NUMBER_PATTERN}'"


def as_float(text: str) -> str:
    """Parse trimmed text as a double."""
    return f"IF({is_float(text)}, try_cast({text} AS DOUBLE), NULL)"


def as_int(text: str) -> str:
    """Parse trimmed text as a double and truncate toward zero; null on 32-bit overflow."""
    return f"try_cast({as_float(text)} AS INT)"


def as_flag(text: str) -> str:
    """Parse trimmed text as 1 (``true``, ``1``) or 0 (``false``, ``0``), ignoring case."""
    return (
        f"CASE WHEN lower({text}) IN ('true', '1') THEN 1 "
        f"WHEN lower({text}) IN ('false', '0') THEN 0 END"
    )


_PARSERS = {
    ColumnType.TIME: as_time,
    ColumnType.FLOAT: as_float,
    ColumnType.INT: as_int,
    ColumnType.FLAG: as_flag,
}


def parse_as_type(text: str, col_type: ColumnType) -> str:
    """Parse trimmed text as ``col_type``."""
    return text if col_type is ColumnType.TEXT else _PARSERS[col_type](text)


def typed_values_equal(left: str, right: str, type_column: str) -> str:
    """Check null-safe equality of two trimmed strings parsed as the type in ``type_column``."""
    cases = " ".join(
        f"WHEN '{col_type}' THEN {parse_as_type(left, col_type)} <=> {parse_as_type(right, col_type)}"
        for col_type in ColumnType
    )
    return f"CASE {type_column} {cases} END"


def to_canonical_string(value: str, col_type: ColumnType) -> str:
    """Cast a typed value to a string, such that strings match if and only if the values do."""
    # Adding zero normalizes -0.0 to 0.0.
    return (
        f"CAST({value} + 0D AS STRING)"
        if col_type is ColumnType.FLOAT
        else f"CAST({value} AS STRING)"
    )
