"""Find duplicate records with different ids, which pass key checks and are double-counted in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.sales import filter_purchases
from cartlore.functions.checksums import rows_checksum
from cartlore.functions.money import round_to_cents, line_revenue
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize
from cartlore.operators.messages import filter_by_keys
from cartlore.sources.readers import read_table, read_tables
from cartlore.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS


def _find_duplicates(df: DataFrame, match_cols: list[str], key: str) -> DataFrame:
    """Return rows that match a row with a lower key on ``match_cols``, adding the lowest key as ``original_<key>``.

    Duplicates are joined only to their original, never to each other, so large groups do not cause a quadratic join.
    """
    original_key = f"original_{key}"
    groups_df = (
        df.groupBy(*match_cols)
        .agg(F.min(key).alias(original_key), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    matched_df = join_lookup(
        df,
        materialize(groups_df.drop("copies")),
        match_cols,
        spread_by=key,
        null_matches=True,
    )
    return matched_df.filter(F.col(key) != F.col(original_key))


def find_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Return accounts that share an email with a lower customer id, ignoring case and leading or trailing spaces."""
    emails_df = customers.select(
        "customer_id", F.lower(F.trim("email")).alias("address")
    ).filter("address != ''")
    return _find_duplicates(emails_df, ["address"], "customer_id").select(
        "customer_id", "original_customer_id", "address"
    )


def find_duplicate_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return completed orders with the same customer, order date and ship date as one with a lower id.

    A customer may legitimately order twice in a day, so ``same_lines`` flags whether the order items also match,
    compared by checksum. Guest and undated orders are excluded because they cannot be matched reliably.
    """
    duplicates_df = materialize(
        _find_duplicates(
            filter_purchases(orders),
            ["customer_id", "order_date", "ship_date"],
            "order_id",
        )
    )
    order_ids_df = duplicates_df.selectExpr(
        "explode(array(order_id, original_order_id)) AS order_id"
    )
    order_summary_df = materialize(
        filter_by_keys(order_items, order_ids_df, "order_id", spread_by="order_item_id")
        .groupBy("order_id")
        .agg(
            rows_checksum(
                "product_id", "quantity", "unit_price", "discount_percent"
            ).alias("checksum"),
            round_to_cents(F.sum(line_revenue())).alias("order_revenue"),
        )
    )
    originals_df = order_summary_df.selectExpr(
        "order_id AS original_order_id", "checksum AS original_checksum"
    )
    return (
        join_lookup(
            duplicates_df,
            originals_df,
            "original_order_id",
            "left",
            spread_by="order_id",
        )
        .join(order_summary_df, "order_id", "left")
        .withColumn("same_lines", F.equal_null("checksum", "original_checksum"))
        .select(
            "order_id",
            "original_order_id",
            "customer_id",
            "order_date",
            "order_revenue",
            "same_lines",
        )
    )


def duplicate_accounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate accounts, which split a customer's lifetime value and are counted as new customers."""
    return find_duplicate_accounts(read_table(spark, data_dir, CUSTOMERS))


def duplicate_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspected duplicate orders and the amount by which each may overstate revenue."""
    return find_duplicate_orders(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS))
