"""Checksums for comparing datasets without sorting or collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_checksum(*columns: str) -> Column:
    """Return the exact sum of the rows' 64-bit hashes, which is order-independent but sensitive to duplicates."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs = (term for name in columns for term in (name, F.isnull(name)))
    return F.sum(F.xxhash64(*hash_inputs).cast("decimal(19,0)"))
