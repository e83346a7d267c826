"""Count violations of length, range and allowed-value constraints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.parsing import parse_price
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import FEEDS, ALLOWED_VALUES, MAX_LENGTHS, STORED_TABLES

_PRICES = ("unit_price", "cost_price")


def is_too_long(column: str) -> Column:
    """Return whether a string column exceeds its maximum length, or null for null input."""
    return F.expr(f"length({column}) > {MAX_LENGTHS[column]}")


def _get_applicable_rules(df: DataFrame) -> Iterator[tuple[str, str, Column]]:
    """Yield (column, rule name, violation condition) for each rule that applies to the columns of ``df``."""
    for column, dtype in df.dtypes:
        if column in MAX_LENGTHS:
            yield column, "too_long", is_too_long(column)
        if column in ALLOWED_VALUES:
            yield column, "not_listed", ~F.col(column).isin(*ALLOWED_VALUES[column])
        if column == "discount_percent":
            yield column, "out_of_range", ~F.col(column).between(0, 100)
        if column in _PRICES and dtype == "string":
            yield column, "bad_price", F.isnotnull(column) & parse_price(
                column
            ).isNull()


def count_domain_violations(df: DataFrame) -> DataFrame:
    """Count checked values and violations per column and rule, for any shop table or feed.

    All rules are evaluated in a single scan. Nulls do not count as violations.
    """
    rule_counts = (
        F.struct(
            F.expr(f"'{column}' AS column_name"),
            F.expr(f"'{rule}' AS rule"),
            F.expr(f"count({column}) AS checked_values"),
            F.count_if(is_violation).alias("violations"),
        )
        for column, rule, is_violation in _get_applicable_rules(df)
    )
    return df.agg(F.array(*rule_counts).alias("tallies")).select(F.inline("tallies"))


def domain_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count length, range and allowed-value violations in all tables and feeds."""
    specs = (*STORED_TABLES, *FEEDS)
    violation_dfs = (
        count_domain_violations(df).selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec, df in zip(specs, read_tables(spark, data_dir, *specs))
    )
    return reduce(DataFrame.union, violation_dfs)
