"""Parse paginated API responses, each a JSON array of flat records.

A response is valid if its status is below 400 and its body is a JSON array containing only objects.
Fields are read as text: strings yield their content, and other scalars keep their source text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.datasets import ARRIVAL_ORDER_COLUMNS, Dataset
from quayside.functions.cells import trim_to_null
from quayside.functions.hashes import raw_hash
from quayside.operators.sizing import repartition_small_input

IS_FAILED = "outcome IN ('http_error', 'blank', 'malformed')"

# from_json normalizes numbers (10.50 becomes 10.5), so quote them before parsing. Each match is
# anchored to the end of the previous one, which prevents matching inside string literals.
_NUMBER_PREFIX_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
_NUMBER_PATTERN = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:)"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def filter_responses(responses: DataFrame, dataset: Dataset) -> DataFrame:
    return responses.filter(f"endpoint = '{dataset.name}'")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``records``, an array of maps that is empty unless the outcome is ``ok``.

    Valid responses are ``ok`` or ``empty``; failures are ``http_error``, ``blank`` or ``malformed``.
    """
    quoted_body = f"""regexp_replace(body, r'{_NUMBER_PREFIX_PATTERN}{_NUMBER_PATTERN}', '$1"$2"')"""
    # from_json ignores content after the first value. Parsing an appended sentinel confirms that
    # the body is exactly one array. The sentinel is the body's hash, so the body cannot forge it.
    sentinel = "sha2(body, 256)"
    wrapped_body = (
        f"""'[' || {quoted_body} || ',[{{"end of": "' || {sentinel} || '"}}]]'"""
    )
    outcome_expr = f"""
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
             WHEN {trim_to_null("body")} IS NULL THEN 'blank'
             WHEN size(parsed) = 2 AND get(get(parsed, 1), 0)['end of'] = {sentinel}
                  AND forall(get(parsed, 0), record -> record IS NOT NULL)
             THEN IF(size(get(parsed, 0)) = 0, 'empty', 'ok')
             ELSE 'malformed' END
    """
    return (
        repartition_small_input(responses, ["response_id"])
        .selectExpr(
            "*",
            f"from_json({wrapped_body}, 'array<array<map<string, string>>>', {_STRICT_JSON_OPTIONS}) AS parsed",
        )
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr("*", "IF(outcome = 'ok', get(parsed, 0), array()) AS records")
        .drop("parsed")
    )


def explode_responses(responses: DataFrame, dataset: Dataset) -> DataFrame:
    """Explode a dataset's responses into one row per record, or one row if a response has none.

    Each record has the arrival order columns, the raw declared fields and ``md5_hash``, the raw
    hash, which treats a missing field as an empty string and a JSON null as ``None``. For responses
    without records, ``record_no`` is null and ``http_status``, ``outcome`` and ``body`` give the
    reason. This lets loading and failure reporting share a single parse.
    """
    hash_inputs = (
        f"IF(map_contains_key(record, '{column}'), record['{column}'], '')"
        for column in dataset.columns
    )
    return (
        parse_responses(filter_responses(responses, dataset))
        .withColumn("body", expr("IF(outcome = 'ok', NULL, body)"))
        .selectExpr("*", "posexplode_outer(records) AS (position, record)")
        .selectExpr(
            "load_ts",
            "response_id AS row_id",
            "position + 1 AS record_no",
            "http_status",
            "outcome",
            "body",
            *(f"record['{column}'] AS {column}" for column in dataset.columns),
            f"{raw_hash(hash_inputs)} AS md5_hash",
        )
    )


def extract_api_records(responses: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the arrival order columns and raw declared fields from a dataset's valid responses."""
    exploded_df = explode_responses(responses, dataset)
    return exploded_df.filter("record_no IS NOT NULL").selectExpr(
        *ARRIVAL_ORDER_COLUMNS, *dataset.columns
    )
