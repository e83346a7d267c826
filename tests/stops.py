"""Fault injection helpers: fail a job after it writes a table's data files, or simulate lost shuffle output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from cartlore.sources.tables import Table

MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(
    is_the_moment: Callable[[Table], bool], after_commit: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a commit matching the predicate, and assert that the block raises it."""
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args) -> None:
        should_fail = is_the_moment(table)
        if after_commit or not should_fail:
            original_commit(table, *args)
        if should_fail:
            raise RuntimeError(MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=MESSAGE):
        patch.setattr(Table, "_commit", commit_or_fail)
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Invalidate all shuffle output by reporting worker loss to the DAG scheduler at increasing intervals."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def simulate_worker_loss() -> None:
        interval_seconds = 0.2
        while not stop_event.wait(interval_seconds):
            jvm_context.dagScheduler().workerRemoved(
                "worker", host, "lost for the test"
            )
            interval_seconds *= 1.05

    thread = Thread(target=simulate_worker_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
