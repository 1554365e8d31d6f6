"""Helpers for keying document tables and removing spans from their text.

A document table has an integer ``doc_id`` and a ``text``. Either may be null or duplicated, so the
row key combines the ID with a hash of the text. The input row is carried in a single ``document``
struct, so its columns never collide with those added by an operator.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_set, expr, size, struct, when

ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id long, row_hash long"

# Parquet allows malformed UTF-8 in string columns, but Arrow rejects it.
VALID_TEXT = "make_valid_utf8(string(text))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select the row key, ``doc_id``, ``text`` and ``document``. Keys for null IDs sort last."""
    return docs.selectExpr(
        f"coalesce(bigint(doc_id), {2**63 - 1}) AS row_id",
        "xxhash64(doc_id, text) AS row_hash",
        "bigint(doc_id) AS doc_id",
        f"{VALID_TEXT} AS text",
        "struct(*) AS document",
    )


def with_spans(keyed_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Add a sorted ``spans`` column by merging each row's overlapping or adjacent byte intervals.

    Intervals and spans are half-open: ``start`` is inclusive and ``end`` is exclusive.
    """
    # With starts and ends sorted separately, a gap occurs wherever an end precedes the next start.
    merge_expr = """
        transform(
            arrays_zip(
                filter(starts, (at, i) -> i = 0 OR at > get(ends, i - 1)),
                filter(ends, (at, i) -> i = size(ends) - 1 OR at < get(starts, i + 1))),
            span -> CAST(span AS struct<start: int, end: int>))
    """
    spans_df = (
        intervals_df.groupBy(*ROW_KEY)
        .agg(collect_set(struct("start", "end")).alias("found"))
        .selectExpr(
            *ROW_KEY,
            "sort_array(found.start) AS starts",
            "sort_array(found.end) AS ends",
        )
        .selectExpr(*ROW_KEY, f"{merge_expr} AS spans")
    )
    return keyed_df.join(spans_df, ROW_KEY, "left").withColumn(
        "spans", expr("coalesce(spans, array())")
    )


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, row_spans in zip(
        texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True
    ):
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), None]
        yield [
            (text or b"")[start:end] for start, end in zip(starts, ends, strict=True)
        ]


def _remove_spans(func: object, result_type: str) -> Column:
    # Send only texts that have spans to remove to the Python worker.
    has_spans = size("spans") > 0
    remainder = arrow_udf(func, result_type)(when(has_spans, col("text")), "spans")
    return when(has_spans, remainder).otherwise(col("text").cast(result_type))


def bytes_without_spans() -> Column:
    """Return the UTF-8 bytes of ``text`` with ``spans`` removed, or null if ``text`` is null."""

    def join_retained_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_retained_segments(texts, spans)), pa.binary()
        )

    return _remove_spans(join_retained_bytes, "binary")


def text_without_spans() -> Column:
    """Return ``text`` with ``spans`` removed, including any characters they partially cover."""

    def join_retained_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        retained = _iter_retained_segments(texts, spans)
        joined = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in retained
        )
        return pa.array(joined, pa.string())

    return _remove_spans(join_retained_text, "string")


def remove_document_spans(df: DataFrame) -> DataFrame:
    """Return the original rows with ``spans`` removed, updating ``n_chars`` if present."""
    schema = df.schema["document"].dataType
    document = col("document").withField("text", col("kept"))
    if "n_chars" in schema.names:
        length = expr("IF(size(spans) > 0, length(kept), document.n_chars)")
        document = document.withField(
            "n_chars", length.cast(schema["n_chars"].dataType)
        )
    df = df.withColumn("kept", text_without_spans())
    return df.select(document.alias("document")).select("document.*")
