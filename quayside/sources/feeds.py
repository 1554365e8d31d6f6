"""Read the raw data: one Parquet table per feed, plus unparsed CSV uploads and API responses.

All tables are stored in one data directory and are read with their declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import KEYED_DATASETS, SESSIONS, Dataset
from quayside.operators.normalize import normalize
from quayside.operators.ranking import deduplicate_keep_first
from quayside.operators.sizing import repartition_small_input
from quayside.runtime import resolve_path

UPLOAD_SCHEMA = (
    "upload_id bigint, load_ts timestamp_ntz, dataset string, content string"
)
RESPONSE_SCHEMA = "response_id bigint, load_ts timestamp_ntz, endpoint string, http_status int, body string"


def feed_schema(dataset: Dataset) -> str:
    return f"row_id bigint, load_ts timestamp_ntz, {dataset.text_schema}"


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: str, stream: bool
) -> DataFrame:
    path = f"{data_dir}/{table}.parquet"
    if not stream:
        return spark.read.schema(schema).parquet(path)
    hadoop_path, fs = resolve_path(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return spark.readStream.schema(schema).parquet(path)
    # A file stream source needs a directory, so select a single-file table with a glob filter.
    return spark.readStream.schema(schema).parquet(
        data_dir, pathGlobFilter=f"{table}.parquet"
    )


def read_feed(
    spark: SparkSession, data_dir: str, dataset: Dataset, stream: bool = False
) -> DataFrame:
    """Read the string records of ``raw_<dataset>`` with their arrival order columns."""
    feed = _read(spark, data_dir, f"raw_{dataset.name}", feed_schema(dataset), stream)
    if dataset is SESSIONS and not stream:
        # Sessions are mostly numeric, so their files are small relative to the cost of casting.
        feed = repartition_small_input(feed, ["row_id"])
    return feed.selectExpr("*", "1 AS record_no")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV uploads, one row per file."""
    return _read(spark, data_dir, "csv_uploads", UPLOAD_SCHEMA, stream=False)


def read_responses(
    spark: SparkSession, data_dir: str, stream: bool = False
) -> DataFrame:
    """Read the API responses, one row per page."""
    return _read(spark, data_dir, "api_responses", RESPONSE_SCHEMA, stream)


def read_typed(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read all rows of a feed, cast them to the declared types and add a row hash."""
    return normalize(read_feed(spark, data_dir, dataset), dataset)


def read_staged(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a feed and deduplicate by key (row hash for sessions), keeping the first arrival.

    The result matches the staging table after all loads. Nothing is written, and column pruning
    means that Spark reads and casts only the columns that the caller uses.
    """
    return deduplicate_keep_first(
        read_typed(spark, data_dir, dataset), dataset.key or ["md5_hash"]
    )


def read_all_staged(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> list[DataFrame]:
    """Return a staged DataFrame for each dataset, in the order given."""
    return [read_staged(spark, data_dir, dataset) for dataset in datasets]


def read_keyed_feeds(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    """Read the raw string records of the seven keyed feeds."""
    return {dataset: read_feed(spark, data_dir, dataset) for dataset in KEYED_DATASETS}
