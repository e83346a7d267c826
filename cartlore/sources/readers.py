"""Conform files, in-memory rows or any DataFrame to a declared schema.

Each input table is stored in the data directory as ``<name>.<format>``, either a single file or a directory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructType,
)

from cartlore.functions.checksums import rows_checksum
from cartlore.operators.concurrency import run_concurrently
from cartlore.sources.files import Folder
from cartlore.sources.formats import FORMATS, reader_options
from cartlore.sources.schemas import TableSpec

_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or cannot be safely cast to its declared type."""


def _can_safely_cast(source: DataType, target: DataType) -> bool:
    if source in _INTEGERS_BY_WIDTH and target in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(source) <= _INTEGERS_BY_WIDTH.index(target)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits = source.precision - source.scale
        return (
            source.scale <= target.scale
            and integer_digits <= target.precision - target.scale
        )
    return source in (target, NullType())


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, upcasting narrower types and rejecting other type mismatches."""
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = []
    for field in spec.schema:
        name = field.name
        target_type = field.dataType.simpleString()
        if name not in source_types:
            raise SchemaError(f"{spec.name} has no column {name}")
        if not _can_safely_cast(source_types[name], field.dataType):
            raise SchemaError(
                f"{spec.name}.{name} is {source_types[name].simpleString()}, not {target_type}"
            )
        cast_exprs.append(f"CAST({name} AS {target_type}) AS {name}")
    return df.selectExpr(*cast_exprs)


def locate_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[str, str]:
    """Return the path and file format of an input table."""
    for file_format in FORMATS:
        path = f"{str(data_dir).rstrip('/')}/{spec.name}.{file_format}"
        if Folder(spark, path).exists():
            return path, file_format
    raise FileNotFoundError(f"{data_dir} holds no {spec.name} as {', '.join(FORMATS)}")


def _read_files(
    spark: SparkSession, path: str, file_format: str, spec: TableSpec
) -> DataFrame:
    """Read files with their source columns. CSV takes its types from the spec, and JSON its entire schema."""
    reader = spark.read.format(file_format).options(
        **reader_options(file_format, spec.schema)
    )
    if file_format == "json":
        return reader.load(path, schema=spec.schema)
    try:
        df = reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return reader.load(path, schema=spec.schema)
    if file_format != "csv":
        return df
    typed_fields = [
        spec.schema[field.name] if field.name in spec.columns else field
        for field in df.schema
    ]
    return reader.load(path, schema=StructType(typed_fields))


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema. An empty directory yields an empty table.

    A missing column raises an error instead of being filled with nulls. Only JSON may omit null values.
    """
    return conform_schema(
        _read_files(spark, *locate_table(spark, data_dir, spec), spec), spec
    )


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several input tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, (partial(read_table, spark, data_dir, spec) for spec in specs)
    )


def fingerprint_tables(spark: SparkSession, data_dir: str, *specs: TableSpec) -> str:
    """Return a checksum of the path, size and modification time of the tables' files, without opening them."""
    paths = [locate_table(spark, data_dir, spec)[0] for spec in specs]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(rows_checksum("path", "length", "modificationTime")).first()[0]
    )


def read_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table's existing and newly arriving files with its declared schema.

    Existing files are validated against the schema before the stream starts.
    """
    path, file_format = locate_table(spark, data_dir, spec)
    existing_df = _read_files(spark, path, file_format, spec)
    conform_schema(existing_df, spec)
    # The file source accepts a plain path only for a directory; a glob pattern can also match a single file.
    glob_pattern = (
        re.sub(r"([\\*?\[\]{}])", r"\\\1", path.removesuffix(file_format))
        + "{"
        + file_format
        + "}"
    )
    return (
        spark.readStream.format(file_format)
        .schema(existing_df.schema if file_format == "csv" else spec.schema)
        .options(
            maxFilesPerTrigger=files_per_batch,
            **reader_options(file_format, spec.schema),
        )
        .load(glob_pattern)
        .select(*spec.columns)
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], spec: TableSpec
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns omitted from a mapping are null."""
    rows = list(rows)
    unknown_cols = {
        name for row in rows if isinstance(row, Mapping) for name in row
    } - {*spec.columns}
    if unknown_cols:
        raise SchemaError(
            f"{spec.name} has no column {', '.join(sorted(unknown_cols))}"
        )
    return spark.createDataFrame(rows, spec.schema)
