"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlore-"))
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(spark, get_checkpoint_dir(spark))
    return _scope_folder.get() or _application_folders[app_id]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when its scope or the application ends."""
    return f"{_get_scratch_folder(spark).uri}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized in this scope on exit, so long-running jobs do not accumulate scratch files.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it survives the cleanup.
    """
    materialize_result = partial(_materialize_in_folder, _get_scratch_folder(spark))
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope_folder.set(folder)
    try:
        yield materialize_result
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Partitions lost with an executor are recomputed."""
    # Spark shares a cache entry between equivalent plans. A unique literal column keeps this entry separate.
    cached_df = rows.withColumn("_cache", F.lit(uuid4().hex[:8])).persist()
    try:
        yield cached_df.drop("_cache")
    finally:
        cached_df.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    Unlike ``checkpoint()``, Parquet gives the optimizer accurate size statistics for choosing a
    join strategy, and allows column pruning in downstream reads.
    """
    return _materialize_in_folder(_get_scratch_folder(rows.sparkSession), rows)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_paths:
            folder, name = _materialized_paths.pop(df)
            folder.remove_entry(name)


def _materialize_in_folder(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    name = uuid4().hex
    rows.write.parquet(f"{folder.uri}/{name}")
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.uri}/{name}"
    )
    _materialized_paths[materialized] = folder, name
    return materialized
