"""Scale the partition count with the input size to keep task sizes bounded.

Spark sizes tasks by compressed bytes and uses a fixed number of shuffle partitions. Order lines compress so well that
64 MB of shuffle data holds millions of rows, which a join and each downstream aggregation buffer in memory separately.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cartlore.operators.lineage import materialize
from cartlore.operators.sizing import (
    get_advisory_partition_bytes,
    is_aqe_coalesce_enabled,
    get_max_partition_bytes,
    get_shuffle_partitions,
    source_bytes,
)

# Input file bytes per shuffle partition, about half a million order lines in Parquet.
_TASK_BYTES = 4 << 20

# Size limits for coalesced shuffle partitions and file scan partitions, as multiples of the bytes per task.
_MERGE_FACTOR, _SCAN_FACTOR = 2, 4

# A shuffle has one block per map/reduce task pair, so above this limit it is cheaper to let tasks grow and spill.
_MAX_TASKS = 10_000

_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Temporarily scale the session's partition settings to the size of these tables' source files.

    Yields a function that materializes a DataFrame, since a lazy result would only run after the scope exits. If the
    tables fit in a single scan task, no settings change and the function returns its input as is.

    Scopes may be nested or overlap across threads. The original settings are restored when the last one exits.
    """
    spark = tables[0].sparkSession
    size = sum(map(source_bytes, tables))
    if size <= _SCAN_FACTOR * _TASK_BYTES:
        yield lambda df: df
        return
    try:
        with _lock:
            _active_scope_counts[spark] += 1
            saved_settings = _original_settings.setdefault(spark, {})
            for name, value in _get_task_size_settings(spark, size).items():
                saved_settings.setdefault(name, spark.conf.get(name, None))
                spark.conf.set(name, value)
        yield materialize
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _restore_settings(spark)


def _get_task_size_settings(spark: SparkSession, size: int) -> dict[str, int]:
    """Return partition settings for ``size`` input bytes, keeping session values that already give smaller tasks."""
    task_bytes = max(_TASK_BYTES, ceil(size / _MAX_TASKS))
    conf_key = (
        "adaptive.coalescePartitions.initialPartitionNum"
        if is_aqe_coalesce_enabled(spark)
        else "shuffle.partitions"
    )
    return {
        f"spark.sql.{conf_key}": max(
            get_shuffle_partitions(spark), ceil(size / task_bytes)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            get_advisory_partition_bytes(spark), _MERGE_FACTOR * task_bytes
        ),
        "spark.sql.files.maxPartitionBytes": min(
            get_max_partition_bytes(spark), _SCAN_FACTOR * task_bytes
        ),
    }


def _restore_settings(spark: SparkSession) -> None:
    for name, value in _original_settings.pop(spark).items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
