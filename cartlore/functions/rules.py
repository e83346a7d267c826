"""Label rows by an ordered list of rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Mapping[str, Column | str], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition (a Column or SQL expression) is true. Null is treated as false."""
    labels = (
        F.when(F.expr(rule) if isinstance(rule, str) else rule, label)
        for label, rule in rules.items()
    )
    return F.coalesce(*labels, F.lit(otherwise))
