"""Parquet tables with atomic commits, for jobs that may be interrupted at any point.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode exposes
files while they are being committed. Here every write goes to a new subfolder and is then committed by
a small versioned manifest that lists the table's subfolders. Readers see either the old snapshot or the
new one, and nothing is ever deleted. A table supports only one writer at a time.

A manifest also stores commit metadata (``marks``), such as the last micro-batch applied. It is committed
atomically with the data, so a restarted job can tell exactly which of its steps took effect.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlore.operators.joins import null_safe_join
from cartlore.operators.lineage import scratch_scope
from cartlore.sources.files import Folder

logger = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]

# Compact this many subfolders with equal write counts into one. This keeps the subfolder count low
# however long a stream runs, while rewriting each row only a few times.
_COMPACTION_FAN_IN = 8

# Parquet skips data by page, so sorted tables use small pages: a point lookup reads about this many rows.
SORTED_PAGE_ROWS = 1000


@dataclass
class _Manifest:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    # Data subfolders, oldest first, each mapped to the number of writes it contains.
    parts: dict[str, int] = field(default_factory=dict)
    # Upsert subfolders, in the same format. Their rows supersede earlier rows with the same key (merge-on-read).
    upserts: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    # Maps a data subfolder to the partition values that later writes have overwritten.
    replaced: dict[str, list[str | None]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _null_safe_isin(column: str, values: Sequence) -> Column:
    """Like ``isin``, but None among the values matches null, and the result is never null."""
    in_values = F.col(column).isNotNull() & F.col(column).isin(
        [v for v in values if v is not None]
    )
    return in_values | F.isnull(column) if None in values else in_values


class Table:
    """A versioned Parquet table stored in its own folder.

    Args:
        empty_schema: if given, reads return an empty DataFrame with this schema until the first write.
        sort_by: columns to sort each written file by, so that filters on them can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        empty_schema: StructType | str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._empty_schema = empty_schema
        self.sort_by = list(sort_by)
        self._manifests = Folder(spark, f"{self.path}/_manifests")
        self._known_version = 0

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the number of commits. Manifest numbers have no gaps, so an exponential search finds the latest."""
        latest, step = self._known_version, 1
        while self._manifests.holds(_manifest_name(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._manifests.holds(_manifest_name(latest + step))
        self._known_version = latest
        return latest

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest value of a commit metadata entry, or ``default`` if it was never set."""
        return self._current().marks.get(name, default)

    def folders(self) -> list[str]:
        """Return the active subfolders. All others are obsolete and can be deleted once no job reads them."""
        manifest = self._current()
        return [
            f"{self.path}/{subfolder}"
            for subfolder in (*manifest.parts, *manifest.upserts)
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self._current()
        if manifest.schema is None:
            if self._empty_schema is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return self._spark.createDataFrame([], self._empty_schema).limit(0)
        base_df = self._read_parts(manifest, list(manifest.parts))
        if not manifest.upserts:
            return base_df
        upserts_df = self._read_upserts(manifest, list(manifest.upserts))
        unchanged_df = null_safe_join(
            base_df, upserts_df.select(*manifest.key), manifest.key, "left_anti"
        )
        return unchanged_df.unionByName(
            upserts_df.filter("NOT _removed").drop("_removed")
        )

    def replace(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        partition_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table. ``check`` validates the written data and can raise to abort the commit."""
        current = self._current()
        manifest = _Manifest(
            current.number, df.schema.jsonValue(), partition_by, marks=current.marks
        )
        manifest.parts[self._write(df, partition_by)] = 1
        if check:
            check(self._read_parts(manifest, list(manifest.parts)))
        self._commit(manifest, metadata)

    def renew(
        self,
        input_version: str,
        build_df: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> None:
        """Rebuild the table, unless it was already built from this version of its inputs."""
        if self.mark("made_from") == input_version:
            logger.info("keeping %s, which is up to date", self.path)
            return
        with scratch_scope(self._spark):
            self.replace(build_df(), {"made_from": input_version}, partition_by)

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append rows without modifying existing files."""
        manifest = self._current()
        if manifest.schema is None:
            self.replace(df, metadata)
        elif manifest.upserts:
            self.upsert(df, manifest.key, metadata)
        else:
            manifest.parts[
                self._write(self._fitted(df, manifest), manifest.partition_by)
            ] = 1
            self._merge_newest(
                manifest.parts,
                partial(self._read_parts, manifest),
                manifest.partition_by,
            )
            self._commit(manifest, metadata)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        metadata: CommitMetadata | None = None,
        remove_when: Column | None = None,
    ) -> None:
        """Update or insert one row per key, or delete the key where ``remove_when`` is true.

        Only the given rows are written. Key matching is null-safe.
        """
        manifest = self._current()
        is_deleted = (
            F.lit(False) if remove_when is None else remove_when.eqNullSafe(True)
        )
        if manifest.schema is None:
            self.replace(df.filter(~is_deleted), metadata)
            return
        if manifest.upserts and manifest.key != list(key):
            raise ValueError(
                f"{self.path} is keyed by {manifest.key}, not by {list(key)}"
            )
        manifest.key = list(key)
        manifest.upserts[
            self._write(self._fitted(df, manifest).withColumn("_removed", is_deleted))
        ] = 1
        self._merge_newest(manifest.upserts, partial(self._read_upserts, manifest))
        self._commit(manifest, metadata)

    def replace_partitions(self, df: DataFrame, values: Sequence[str | None]) -> None:
        """Overwrite the given partitions with the matching rows of ``df``. Partitions with no match become empty."""
        manifest = self._current()
        if manifest.partition_by is None:
            raise ValueError(f"no partitioned table has been written at {self.path}")
        replacement_df = self._fitted(df, manifest).filter(
            _null_safe_isin(manifest.partition_by, values)
        )
        manifest.replaced = {
            name: list({*manifest.replaced.get(name, ()), *values})
            for name in manifest.parts
        }
        manifest.parts[self._write(replacement_df, manifest.partition_by)] = 1
        self._commit(manifest, None)

    def compact(self) -> None:
        """Rewrite the table into a single subfolder to speed up reads after many small writes."""
        partition_by = self._current().partition_by
        df = self.read().hint("rebalance", *([partition_by] if partition_by else []))
        self.replace(df, partition_by=partition_by)

    def _current(self) -> _Manifest:
        version = self.version()
        return (
            _Manifest(**json.loads(self._manifests.read_text(_manifest_name(version))))
            if version
            else _Manifest()
        )

    def _commit(self, manifest: _Manifest, metadata: CommitMetadata | None) -> None:
        manifest.number += 1
        manifest.marks.update(metadata or {})
        self._manifests.publish_text(
            _manifest_name(manifest.number), json.dumps(asdict(manifest))
        )
        logger.info("published version %d of %s", manifest.number, self.path)

    def _fitted(self, df: DataFrame, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return df.select(*schema.fieldNames())

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        subfolder = f"rows-{uuid4().hex}"
        writer = df.write
        if self.sort_by:
            writer = df.sortWithinPartitions(*self.sort_by).write
            writer.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS)
        writer.parquet(f"{self.path}/{subfolder}", partitionBy=partition_by)
        return subfolder

    def _merge_newest(
        self,
        write_counts: dict[str, int],
        read: Callable[[list[str]], DataFrame],
        partition_by: str | None = None,
    ) -> None:
        """Compact recent subfolders with similar write counts. Skip the oldest, which may hold most of the table."""
        while len(write_counts) > _COMPACTION_FAN_IN:
            candidates = list(write_counts)[-_COMPACTION_FAN_IN:]
            if write_counts[candidates[0]] > write_counts[candidates[-1]]:
                return
            compacted = self._write(read(candidates), partition_by)
            write_counts[compacted] = sum(
                write_counts.pop(subfolder) for subfolder in candidates
            )

    def _scan(self, schema: StructType, *subfolders: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in subfolders)
        )

    def _read_parts(self, manifest: _Manifest, subfolders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if manifest.partition_by is None:
            return self._scan(schema, *subfolders)
        dfs = (
            self._scan(schema, name).filter(
                ~_null_safe_isin(manifest.partition_by, manifest.replaced.get(name, []))
            )
            for name in subfolders
        )
        return reduce(DataFrame.unionByName, dfs).select(*schema.fieldNames())

    def _read_upserts(self, manifest: _Manifest, subfolders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add("_removed", "boolean")
        if len(subfolders) == 1:
            return self._scan(schema, *subfolders)
        dfs = (
            self._scan(schema, name).withColumn("_write", F.lit(index))
            for index, name in enumerate(subfolders)
        )
        value_columns = [
            name for name in schema.fieldNames() if name not in manifest.key
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            .groupBy(*manifest.key)
            .agg(F.max_by(F.struct(*value_columns), "_write").alias("newest"))
            .select(*manifest.key, "newest.*")
        )
