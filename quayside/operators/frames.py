"""Helpers for composing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the given columns and aggregate using SQL expressions."""
    return df.groupBy(*group_by).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).drop("id").limit(0).to(target_schema)
