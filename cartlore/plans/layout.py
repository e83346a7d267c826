"""Copies of the main tables clustered by their lookup keys, as a substitute for database indexes.

Each file and row group of a clustered copy covers a narrow key range, so predicate pushdown lets the
Parquet reader skip nearly all of them. The primary key is the last sort column, which spreads a skewed
value over several files; partitioning or bucketing would send all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.checksums import rows_checksum
from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.lineage import new_scratch_path
from cartlore.operators.tasks import bounded_tasks
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec
from cartlore.sources.tables import CommitMetadata, Table

# Lookup keys for each table. A clustered copy also serves lookups on any prefix of its key.
ACCESS_PATHS = {
    ORDER_ITEMS: [("order_id",), ("product_id",)],
    ORDERS: [
        ("customer_id",),
        ("order_date",),
        ("customer_id", "order_date", "order_status"),
    ],
    CUSTOMERS: [("customer_segment",)],
    PRODUCTS: [("category",)],
}


class WriteVerificationError(RuntimeError):
    """Raised when the written rows do not match their source."""


def fingerprint(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum."""
    return rows.agg(F.count("*"), rows_checksum(*rows.columns)).first()


def write_clustered(
    rows: DataFrame, table: Table, marks: CommitMetadata | None = None
) -> None:
    """Write rows range-partitioned by the table's sort key, committing only if the output matches the source."""

    def verify_write(written_df: DataFrame) -> None:
        if fingerprint(written_df) != fingerprint(rows):
            raise WriteVerificationError(
                f"the rows written to {table.path} differ from their source"
            )

    table.replace(rows.repartitionByRange(*table.sort_by), marks, check=verify_write)


def write_bucketed(
    rows: DataFrame, table_name: str, path: str, num_buckets: int
) -> DataFrame:
    """Save orders or order lines as a new catalog table bucketed by order id, and return that table.

    When both tables have the same number of buckets, the reports join them without their largest shuffle.
    One task reads a whole bucket, so this only suits data that is not heavily skewed by order id.
    """
    writer = (
        rows.repartition(num_buckets, "order_id")
        .write.bucketBy(num_buckets, "order_id")
        .sortBy("order_id")
    )
    writer.saveAsTable(table_name, format="parquet", path=str(path))
    return rows.sparkSession.table(table_name)


class ClusteredTables:
    """Writes and queries the clustered table copies under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = str(base_dir)

    def write(
        self, tables: Mapping[TableSpec, DataFrame], source_version: str | None = None
    ) -> None:
        """Overwrite all copies. If ``source_version`` is given, skip those already built from that version."""
        write_jobs = []
        for spec, access_paths in ACCESS_PATHS.items():
            for key in dict.fromkeys(
                _find_clustering_key(spec, access_path) for access_path in access_paths
            ):
                table = self._copy(spec, key)
                if source_version is None or table.mark("made_from") != source_version:
                    write_jobs.append(
                        partial(
                            write_clustered,
                            tables[spec],
                            table,
                            {"made_from": source_version},
                        )
                    )
        with bounded_tasks(*tables.values()):
            run_concurrently(self._spark, write_jobs)

    def whole_tables(self) -> dict[TableSpec, DataFrame]:
        """Read each table from the copy for its first access path, which is the best layout for the reports.

        Those copies co-locate lines by order and orders by customer, so they are aggregated before any shuffle.
        """
        return {
            spec: self._copy(spec, access_paths[0]).read()
            for spec, access_paths in ACCESS_PATHS.items()
        }

    def lookup(self, spec: TableSpec, **key_values: object) -> DataFrame:
        """Return the rows matching the key values, from the copy clustered by those columns. None matches nulls."""
        df = self._copy(spec, list(key_values)).read()
        for column, value in key_values.items():
            df = df.filter(
                F.isnull(column) if value is None else F.col(column) == value
            )
        return df

    def orders_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the orders dated from ``start_date`` to ``end_date``, inclusive."""
        return (
            self._copy(ORDERS, ["order_date"])
            .read()
            .filter(F.col("order_date").between(start_date, end_date))
        )

    def describe(self) -> DataFrame:
        """Return the row count, distinct key count and maximum rows per key for each access path."""
        summaries = (
            self._copy(spec, access_path)
            .read()
            .groupBy(*access_path)
            .count()
            .selectExpr(
                f"'{spec.name}' AS table_name",
                f"'{','.join(access_path)}' AS key_columns",
                "coalesce(sum(count), 0) AS row_count",
                "count(*) AS distinct_keys",
                "coalesce(max(count), 0) AS largest_key_rows",
            )
            for spec, access_paths in ACCESS_PATHS.items()
            for access_path in access_paths
        )
        return reduce(DataFrame.union, summaries)

    def _copy(self, spec: TableSpec, columns: Sequence[str]) -> Table:
        key = _find_clustering_key(spec, columns)
        return Table(
            self._spark,
            f"{self._folder}/clustered/{spec.name}_by_{'_'.join(key)}",
            sort_by=[*key, spec.key],
        )


def _find_clustering_key(spec: TableSpec, columns: Sequence[str]) -> tuple[str, ...]:
    """Return the longest clustering key that starts with the given columns, in any order."""
    matching_keys = [
        key
        for key in ACCESS_PATHS.get(spec, ())
        if set(key[: len(columns)]) == set(columns)
    ]
    if not matching_keys:
        raise ValueError(f"no copy of {spec.name} is sorted by {', '.join(columns)}")
    return max(matching_keys, key=len)


def write_clustered_tables_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four main tables clustered for their seven access paths, and return statistics for each path."""
    clustered_tables = ClusteredTables(spark, output_dir or new_scratch_path(spark))
    clustered_tables.write(
        dict(zip(ACCESS_PATHS, read_tables(spark, data_dir, *ACCESS_PATHS)))
    )
    return clustered_tables.describe()
