"""Write and read JSON Lines exports that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from quayside.datasets import Dataset
from quayside.runtime import escape_glob, publish

_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "false"}


def write_json(df: DataFrame, dataset: Dataset, export_dir: str) -> str:
    """Export the declared columns, including null fields, and return the output path.

    The path is always ``<export_dir>/current``. A completed export replaces the previous one.
    """
    writer = df.select(*dataset.columns).write.format("json").options(**_OPTIONS)
    return publish(df.sparkSession, export_dir, writer.save)


def read_json(spark: SparkSession, dataset: Dataset, export_dir: str) -> DataFrame:
    """Read the current export as typed columns, with the raw JSON in ``record``."""
    return (
        spark.read.text(f"{escape_glob(export_dir)}/current")
        .withColumn("fields", from_json("value", dataset.typed_schema, _OPTIONS))
        .selectExpr("fields.*", "value AS record")
    )
