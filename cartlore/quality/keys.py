"""Find null or duplicate primary keys and orphaned foreign keys in stored and incoming rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.operators.messages import deduplicate_messages
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    NEW_CATEGORIES,
    ORDER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TableSpec,
)

# Maps stored tables to their feeds, for feeds that supply their own primary keys.
KEYED_FEEDS = {
    ORDERS: ORDER_FEED,
    ORDER_ITEMS: ORDER_ITEM_FEED,
    CATEGORIES: NEW_CATEGORIES,
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (ORDERS, "customer_id", CUSTOMERS),
    (ORDER_ITEMS, "product_id", PRODUCTS),
    (ORDER_ITEMS, "order_id", ORDERS),
    (CATEGORIES, "parent_category_id", CATEGORIES),
)


def find_primary_key_violations(
    stored_df: DataFrame, key: str, feed_df: DataFrame | None = None
) -> DataFrame:
    """Return null or duplicate keys, including those that appending the deduplicated feed would introduce."""
    keys_df = stored_df.selectExpr(f"{key} AS key_value", "true AS is_stored")
    if feed_df is not None:
        keys_df = keys_df.union(deduplicate_messages(feed_df).selectExpr(key, "false"))
    return (
        keys_df.groupBy("key_value")
        .agg(
            F.expr("if(key_value IS NULL, 'null_key', 'duplicate_key') AS violation"),
            F.expr("count_if(is_stored) AS stored_rows"),
            F.expr("count_if(NOT is_stored) AS incoming_rows"),
        )
        .filter("key_value IS NULL OR stored_rows + incoming_rows > 1")
    )


def find_foreign_key_violations(
    child_df: DataFrame, fk_col: str, parent_df: DataFrame, pk_col: str
) -> DataFrame:
    """Return non-null foreign key values that have no parent row, with a row count for each.

    Aggregates before the join so that a hot key is joined only once.
    """
    return (
        child_df.dropna(subset=fk_col)
        .groupBy(F.col(fk_col).alias("missing_value"))
        .agg(F.count("*").alias("row_count"))
        .join(
            parent_df.select(F.col(pk_col).alias("missing_value")),
            "missing_value",
            "left_anti",
        )
    )


def primary_key_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary keys that would be null or duplicated if incoming rows were appended without validation."""
    specs = (*KEYED_FEEDS, *KEYED_FEEDS.values())
    tables = dict(zip(specs, read_tables(spark, data_dir, *specs)))
    violation_dfs = (
        find_primary_key_violations(tables[spec], spec.key, tables[feed]).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec, feed in KEYED_FEEDS.items()
    )
    return reduce(DataFrame.union, violation_dfs)


def foreign_key_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys in stored or incoming rows that match neither a stored nor an incoming parent row."""
    specs = (CUSTOMERS, PRODUCTS, *KEYED_FEEDS, *KEYED_FEEDS.values())
    tables = dict(zip(specs, read_tables(spark, data_dir, *specs)))

    def get_primary_keys(spec: TableSpec) -> DataFrame:
        stored_keys_df = tables[spec].select(spec.key)
        if spec not in KEYED_FEEDS:
            return stored_keys_df
        return stored_keys_df.union(
            tables[KEYED_FEEDS[spec]].select(spec.key).distinct()
        )

    violation_dfs = []
    for child, fk_col, parent in FOREIGN_KEYS:
        feed = KEYED_FEEDS[child]
        for spec, df in (
            (child, tables[child]),
            (feed, deduplicate_messages(tables[feed])),
        ):
            orphans_df = find_foreign_key_violations(
                df, fk_col, get_primary_keys(parent), parent.key
            )
            violation_dfs.append(
                orphans_df.selectExpr(
                    f"'{spec.name}' AS table_name", f"'{fk_col}' AS column_name", "*"
                )
            )
    return reduce(DataFrame.union, violation_dfs)
