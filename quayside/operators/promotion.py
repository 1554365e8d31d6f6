"""Policies for promoting staged rows to the final table or the duplicate archive.

Each policy takes the full stage table (one row per key) and the current final and archive tables,
and returns the rows to append with their target ``layer``. Keys stay unique in both tables.

The stage table may have accumulated several runs since the last promotion. Load timestamps identify
each row's run, so one call gives exactly the same result as promoting after every run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.functions.keys import time_literal
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import join_dimension

_IS_FIRST_LOAD_OF_HASH = "dv_load_timestamp = hash_first_load"


def promote_by_key(
    stage: DataFrame,
    final: DataFrame,
    archive: DataFrame,
    key: Sequence[str],
    last_run: datetime,
) -> DataFrame:
    """Route a row to final if its key is not already there, otherwise to archive.

    Each run therefore archives the rows promoted by earlier runs, which also remain in final.
    """
    return _assign_layers(
        _add_key_exists_flags(stage, final, archive, key),
        stage.columns,
        to_final="true",
        to_archive=f"key_in_final OR dv_load_timestamp < {time_literal(last_run)}",
    )


def promote_by_content(
    stage: DataFrame,
    final: DataFrame,
    archive: DataFrame,
    key: Sequence[str],
    last_run: datetime,
) -> DataFrame:
    """Route a row to archive if its hash exists in final, otherwise to final.

    Changed rows, whose key exists in final with a different hash, are skipped.
    """
    promotable_df = stage.join(final.select(*key), list(key), "left_anti")
    stage_with_history = _with_hash_history(
        stage, _get_hash_history(promotable_df, final), key
    )
    return _assign_layers(
        _add_key_exists_flags(stage_with_history, final, archive, key),
        stage.columns,
        to_final=f"NOT hash_in_final AND {_IS_FIRST_LOAD_OF_HASH}",
        to_archive=f"hash_in_final OR hash_first_load < {time_literal(last_run)}",
    )


def promote_by_hash(
    stage: DataFrame, final: DataFrame, archive: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Route a row to final if its hash was not there before its run.

    Rows that share a new hash within a run are all promoted. Previously seen content that arrives
    under a different key is archived.
    """
    is_new_content = f"NOT hash_in_final AND {_IS_FIRST_LOAD_OF_HASH}"
    stage_with_history = _with_hash_history(stage, _get_hash_history(stage, final), key)
    return _assign_layers(
        _add_key_exists_flags(stage_with_history, final, archive, key),
        stage.columns,
        to_final=is_new_content,
        to_archive=f"NOT key_in_final AND NOT ({is_new_content})",
    )


def promote_singletons(
    stage: DataFrame, final: DataFrame, archive: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Route rows whose hash is unique in stage to final, and all rows sharing a hash to archive.

    A row that was unique in its own run but is duplicated later ends up in both tables.
    """
    counts_per_load = aggregate(
        stage, ["md5_hash", "dv_load_timestamp"], "count(*) AS copies"
    )
    hash_history = aggregate(
        counts_per_load,
        ["md5_hash"],
        "min(dv_load_timestamp) AS hash_first_load",
        "min_by(copies, dv_load_timestamp) AS first_copies",
        "sum(copies) AS copies",
    )
    return _assign_layers(
        _add_key_exists_flags(
            _with_hash_history(stage, hash_history, key), final, archive, key
        ),
        stage.columns,
        to_final=f"{_IS_FIRST_LOAD_OF_HASH} AND first_copies = 1",
        to_archive="copies > 1",
    )


def assign_layer_by_content(
    batch_df: DataFrame, final: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare a batch (one row per key) against final and add each row's ``layer``.

    The layer is ``archive`` if the hash exists in final, ``dropped`` if only the key does, and
    ``final`` otherwise. The hash must include the key columns to avoid skew in the join on hash.
    """
    final_hashes = (
        final.select("md5_hash").distinct().selectExpr("*", "true AS hash_in_final")
    )
    return (
        batch_df.join(final.selectExpr(*key, "true AS key_in_final"), list(key), "left")
        .join(final_hashes, "md5_hash", "left")
        .selectExpr(
            *batch_df.columns,
            "CASE WHEN hash_in_final THEN 'archive' WHEN key_in_final THEN 'dropped' "
            "ELSE 'final' END AS layer",
        )
    )


def _get_hash_history(stage: DataFrame, final: DataFrame) -> DataFrame:
    """Return each hash with its earliest staged load timestamp and whether it exists in final."""
    hashes = union_all(
        [
            stage.selectExpr("md5_hash", "dv_load_timestamp", "false AS in_final"),
            final.selectExpr("md5_hash", "true AS in_final"),
        ]
    )
    return aggregate(
        hashes,
        ["md5_hash"],
        "bool_or(in_final) AS hash_in_final",
        "min(dv_load_timestamp) AS hash_first_load",
    )


def _with_hash_history(
    df: DataFrame, hash_history: DataFrame, key: Sequence[str]
) -> DataFrame:
    return join_dimension(df, hash_history, ["md5_hash"], "left", fact_key=key)


def _add_key_exists_flags(
    df: DataFrame, final: DataFrame, archive: DataFrame, key: Sequence[str]
) -> DataFrame:
    return (
        df.join(final.selectExpr(*key, "true AS key_in_final"), list(key), "left")
        .join(archive.selectExpr(*key, "true AS key_in_archive"), list(key), "left")
        .fillna(False, ["key_in_final", "key_in_archive"])
    )


def _assign_layers(
    df: DataFrame, columns: Sequence[str], to_final: str, to_archive: str
) -> DataFrame:
    layers_expr = (
        f"array(IF(({to_final}) AND NOT key_in_final, 'final', NULL), "
        f"IF(({to_archive}) AND NOT key_in_archive, 'archive', NULL))"
    )
    return df.selectExpr(*columns, f"explode({layers_expr}) AS layer").filter(
        "layer IS NOT NULL"
    )
