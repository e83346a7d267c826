"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate ids into a HyperLogLog sketch for use with ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)
