"""Compare Spark results with reference SQL run by DuckDB over the same files, and inspect query plans."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout, suppress
from pathlib import Path
from typing import NamedTuple

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Disable automatic broadcast joins and AQE partition coalescing so that small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    )
    return exact_key, tuple(value for value in row if isinstance(value, float))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match: exactly for decimals, integers, dates and strings, and within tolerance for doubles."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    with connect(data_dir) as connection:
        expected = connection.execute(sql)
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(collect_tuples(result), expected.fetchall(), ordered)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


class RowMetrics(NamedTuple):
    """Counts of rows read from files, shuffled and written to files."""

    read: int
    shuffled: int
    written: int


def measure_row_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> RowMetrics:
    """Run an action and sum the row metrics of all the stages it triggers."""
    sc = spark.sparkContext._jsc.sc()
    next_stage_id = sc.dagScheduler().nextStageId
    first_stage_id = next_stage_id()
    action()
    sc.listenerBus().waitUntilEmpty()
    counts = [(0, 0, 0)]
    for stage_id in range(first_stage_id, next_stage_id()):
        # Skipped stages may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            counts.append(
                (
                    stage.inputRecords(),
                    stage.shuffleWriteRecords(),
                    stage.outputRecords(),
                )
            )
    return RowMetrics(*map(sum, zip(*counts)))


def largest_task_input(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the maximum number of shuffle records read by a single task."""
    sc = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    next_stage_id = sc.dagScheduler().nextStageId
    first_stage_id = next_stage_id()
    action()
    sc.listenerBus().waitUntilEmpty()
    quantiles = gateway.new_array(gateway.jvm.double, 1)
    quantiles[0] = 1.0
    summaries = (
        sc.statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in range(first_stage_id, next_stage_id())
    )
    return int(
        max(
            summary.get().shuffleReadMetrics().readRecords().head()
            for summary in summaries
            if summary.isDefined()
        )
    )


def count_scanned_rows(df: DataFrame) -> int:
    return measure_row_metrics(df.sparkSession, df.collect).read


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
