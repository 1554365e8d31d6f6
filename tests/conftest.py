from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quayside.runtime import create_local_session
from quayside.sources.tables import Database
from tests.dirty_data import write_dirty_data, write_empty_data
from tests.support import NO_BROADCAST, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = create_local_session(
        4, "6g", shared_folder=str(tmp_path_factory.mktemp("shared"))
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return write_dirty_data(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    """Mimic large-data plans (no broadcast joins or partition coalescing) in a DST time zone."""
    overrides = NO_BROADCAST | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["sample", "dirty"])
def data_dir(request) -> str:
    """Parametrize over sample data with default settings and dirty data with cluster-like ones."""
    if request.param == "dirty":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
