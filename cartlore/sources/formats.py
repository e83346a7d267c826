"""Supported file formats for input tables and exported results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

# In order of preference when a table exists in several formats. JSON is newline-delimited.
FORMATS = ("parquet", "orc", "csv", "json")

# Matches database CSV exports: header row, doubled quotes, null as an empty field and the empty string as "".
_CSV_DIALECT = {"header": True, "escape": '"'}


def reader_options(file_format: str, schema: StructType) -> dict[str, object]:
    """Return reader options that fail the job on malformed records instead of parsing them as nulls."""
    if file_format == "json":
        return {"mode": "FAILFAST"}
    if file_format == "csv":
        return _CSV_DIALECT | {
            "mode": "FAILFAST",
            # Validate every file's header instead of relying on column order.
            "enforceSchema": False,
            # With the default null marker, empty strings would also be read as null.
            "nullValue": "\0",
            # Strings may contain line breaks. Disabled for tables without strings so their files stay splittable.
            "multiLine": any(field.dataType == StringType() for field in schema),
        }
    return {}


def export(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to a new directory, preserving surrounding whitespace and microseconds even in text formats."""
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    if file_format == "csv":
        options |= _CSV_DIALECT | {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
    df.write.options(**options).save(str(path), file_format)
