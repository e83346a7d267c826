"""Store the shop's five tables under one directory and access them by name."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cartlore.operators.concurrency import run_concurrently
from cartlore.operators.lineage import new_scratch_path
from cartlore.operators.tasks import bounded_tasks
from cartlore.plans.reports import register_reports
from cartlore.quality.keys import find_primary_key_violations
from cartlore.sources.readers import conform_schema, read_tables
from cartlore.sources.schemas import STORED_TABLES, TableSpec
from cartlore.sources.tables import Table


class PrimaryKeyError(ValueError):
    """Raised when a table has a null or duplicate primary key."""


class Store:
    """Provides access to tables under ``tables/<name>`` and their ingestion logs under ``logs/``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = str(base_dir)

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/tables/{name}")

    def log(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/logs/{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def create(self, spec: TableSpec, df: DataFrame) -> None:
        """Create a table from ``df`` unless it exists. No table is created if schema or key validation fails."""

        def validate_primary_key(written_df: DataFrame) -> None:
            with bounded_tasks(written_df):
                violation = (
                    find_primary_key_violations(written_df, spec.key)
                    .orderBy("key_value")
                    .first()
                )
            if violation:
                raise PrimaryKeyError(
                    f"{spec.name}.{spec.key} is {violation.key_value} in {violation.stored_rows} row(s)"
                )

        table = self.table(spec.name)
        if not table.exists():
            table.replace(conform_schema(df, spec), check=validate_primary_key)

    def register_views(self) -> None:
        """Register the current snapshot of each table and published report as a temp view of the same name."""
        register_reports(self.spark, self.folder)
        for spec in STORED_TABLES:
            if self.table(spec.name).exists():
                self.read(spec.name).createOrReplaceTempView(spec.name)

    def describe(self, name: str) -> DataFrame:
        """Return one row per column of a stored table, with its position, data type and null count."""
        df = self.read(name)
        column_stats_sql = ", ".join(
            f"struct('{name}' AS table_name, '{column}' AS column_name, {position} AS position,"
            f" '{dtype}' AS data_type, {position == 1} AS is_primary_key,"
            f" count(*) AS row_count, count(*) - count({column}) AS null_count)"
            for position, (column, dtype) in enumerate(df.dtypes, 1)
        )
        return df.selectExpr(f"array({column_stats_sql}) AS described").selectExpr(
            "inline(described)"
        )


def open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *specs: TableSpec
) -> Store:
    """Open a store, creating any missing tables in ``specs`` from the input files."""
    store = Store(spark, output_dir or new_scratch_path(spark))
    missing_specs = [spec for spec in specs if not store.table(spec.name).exists()]
    input_dfs = read_tables(spark, data_dir, *missing_specs)
    run_concurrently(
        spark,
        (partial(store.create, spec, df) for spec, df in zip(missing_specs, input_dfs)),
    )
    return store


def create_store_tables_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the five tables from the input files, and describe every stored column."""
    store = open_store(spark, data_dir, output_dir, *STORED_TABLES)
    return reduce(
        DataFrame.union, (store.describe(spec.name) for spec in STORED_TABLES)
    )
