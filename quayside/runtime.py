"""Utilities for Spark sessions, the shared scratch directory and concurrent jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def create_local_session(
    cores: int, driver_memory: str = "4g", shared_folder: str | None = None
) -> SparkSession:
    """Create a local Spark session with one shuffle partition per core.

    ``shared_folder`` stores intermediate results unless a checkpoint directory is already set.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("quayside")
        .config("spark.driver.memory", driver_memory)
        .config("spark.driver.defaultJavaOptions", "-Duser.timezone=UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .getOrCreate()
    )
    if shared_folder and not _get_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(shared_folder)
    return spark


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_matching_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``base_dir``."""
    glob_path, fs = resolve_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def publish(
    spark: SparkSession, output_dir: str, write_fn: Callable[[str], object]
) -> str:
    """Publish the output of ``write_fn`` to ``<output_dir>/current`` and return that path.

    The output is written to a temporary path and renamed once complete. The previous version is
    archived in ``_replaced``, which Spark readers ignore.
    """
    output_dir = output_dir.rstrip("/")
    version = uuid.uuid4().hex[:12]
    temp_path, fs = resolve_path(spark, f"{output_dir}/_unfinished/{version}")
    current_path, _ = resolve_path(spark, f"{output_dir}/current")
    archive_path, _ = resolve_path(spark, f"{output_dir}/_replaced")
    write_fn(temp_path.toString())
    moves = [(temp_path, current_path)]
    if fs.exists(current_path) and fs.mkdirs(archive_path):
        moves.insert(0, (current_path, archive_path.suffix(f"/{version}")))
    if not all(fs.rename(*move) for move in moves):
        raise OSError(f"Cannot publish {output_dir}/current")
    return f"{output_dir}/current"


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory shared by all executors.

    The directory is configured with ``spark.checkpoint.dir``. It is optional only in local mode,
    which falls back to the Spark warehouse directory.
    """
    scratch_dir = _get_checkpoint_dir(spark)
    if not scratch_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    return f"{scratch_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory as Parquet and read them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics; estimates degrade quickly in iterative joins.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    _materialized_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created within the block."""
    created_paths: list[str] = []
    token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in created_paths:
            hadoop_path, fs = resolve_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` on all items concurrently, so a slow or failing job does not block the others.

    Errors are raised only after all jobs finish. Multiple errors raise an ``ExceptionGroup``.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    failures = {
        item: future.exception()
        for item, future in futures.items()
        if future.exception()
    }
    if len(failures) > 1:
        raise ExceptionGroup(f"Jobs failed: {list(failures)}", list(failures.values()))
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in input order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())
