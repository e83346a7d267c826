"""Shared infrastructure for streaming jobs that apply each micro-batch to their tables exactly once."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartlore.operators.joins import null_safe_join
from cartlore.operators.lineage import materialize, new_scratch_path, scratch_scope
from cartlore.operators.messages import deduplicate_messages, near_days, filter_new_rows
from cartlore.sources.files import Folder
from cartlore.sources.tables import Table


class LostCheckpointError(RuntimeError):
    """A job's tables were written with a different checkpoint, so it is unknown which input they already contain."""


class BatchWriter:
    """Writes a micro-batch idempotently, skipping tables that have already committed it.

    On restart, Spark replays the unfinished batch. A job must therefore write a table only after
    the tables derived from it, so that the replay computes the same rows for them.
    """

    def __init__(self, stream_id: str, batch_id: int):
        self._stream_id = stream_id
        self._batch_id = batch_id
        self._marks = {"stream": stream_id, "batch": batch_id}

    def is_due(self, table: Table) -> bool:
        if table.mark("stream", self._stream_id) != self._stream_id:
            raise LostCheckpointError(
                f"restore the checkpoint that {table.path} was written with, or use a new folder"
            )
        return table.mark("batch", -1) < self._batch_id

    def append(self, table: Table, df: DataFrame) -> None:
        if self.is_due(table):
            table.append(df, self._marks)

    def upsert(self, table: Table, df: DataFrame, key: str) -> None:
        if self.is_due(table):
            table.upsert(df, [key], self._marks)

    def add_up(self, table: Table, keys: Sequence[str], *deltas: DataFrame) -> None:
        """Add deltas to a table's totals, reading and writing only the affected keys. The first key must be a date."""
        if not self.is_due(table):
            return
        target_df = table.read()
        sum_exprs = [
            F.sum(name).alias(name) for name in target_df.columns if name not in keys
        ]
        totals = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            deltas,
            target_df.limit(0),
        )
        totals = totals.groupBy(*keys).agg(*sum_exprs)
        if table.exists():
            totals = materialize(totals)
            existing = null_safe_join(
                near_days(target_df, totals, keys[0]),
                totals.select(*keys),
                keys,
                "left_semi",
            )
            totals = existing.unionByName(totals).groupBy(*keys).agg(*sum_exprs)
        table.upsert(totals, keys, self._marks)


class StreamJob(ABC):
    """Base class for streaming jobs. Tables and the checkpoint are stored under ``<output_dir>/<name>``."""

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = f"{output_dir or new_scratch_path(spark)}/{self.name}"

    def table(self, name: str, schema: StructType | str, *sort_by: str) -> Table:
        """Return a table in the job's folder. Sorting by the lookup key lets batches skip most of its data."""
        return Table(self.spark, f"{self.folder}/{name}", schema, sort_by)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return streams[0]

    @abstractmethod
    def apply(self, batch_df: DataFrame, writer: BatchWriter) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its latest batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if ``every`` is a trigger interval like "5 minutes"."""
        checkpoint_dir = f"{self.folder}/_checkpoint"

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(
                Folder(self.spark, checkpoint_dir).read_text("metadata")
            )["id"]
            with scratch_scope(self.spark):
                self.apply(batch_df, BatchWriter(stream_id, batch_id))

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(apply_batch)
            .start()
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for the query to terminate, and return the result."""
        self.start(*streams, every=every).awaitTermination()
        return self.result()


def deduplicate_batch(batch_df: DataFrame, seen_messages: DataFrame) -> DataFrame:
    """Deduplicate messages within a batch and against ``seen_messages`` from earlier batches.

    Spark's streaming ``dropDuplicates`` would shuffle every copy of a message to one task, and without a
    watermark its state on the executors would grow without bound. The ids are stored in a table instead.
    """
    return materialize(
        filter_new_rows(deduplicate_messages(batch_df), seen_messages, "message_id")
    )
