"""Validation rules that determine whether incoming rows are loaded or rejected.

Each ``judge_*`` function takes deduplicated messages and adds an ``outcome`` column with the first
failed rule, or "loaded". Nulls pass validation except in a primary key.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.functions.parsing import parse_date, parse_price
from cartlore.functions.rules import first_match
from cartlore.operators import windows
from cartlore.operators.forest import MISSING, resolve_roots
from cartlore.operators.joins import flag_matched_keys
from cartlore.operators.lineage import materialize
from cartlore.operators.messages import near_keys, filter_new_rows
from cartlore.operators.windows import SlicedWindow
from cartlore.quality.domains import is_too_long
from cartlore.sources.schemas import MAX_LENGTHS

LOADED = "loaded"
IS_LOADED = f"outcome = '{LOADED}'"


def _apply_rejection_rules(messages: DataFrame, **rules: Column) -> DataFrame:
    """Set ``outcome`` to the name of the first failed rule, preserving any earlier rejection."""
    outcome = first_match(rules, otherwise=LOADED)
    if "outcome" in messages.columns:
        outcome = F.when(F.expr(IS_LOADED), outcome).otherwise(F.col("outcome"))
    return messages.withColumn("outcome", outcome)


def _any_column_too_long(messages: DataFrame) -> Column:
    return reduce(
        or_, (is_too_long(name) for name in messages.columns if name in MAX_LENGTHS)
    )


def _reject_unknown_foreign_keys(
    messages: DataFrame, parent_df: DataFrame, key: str, rule: str, feed: DataFrame
) -> DataFrame:
    flagged_df = flag_matched_keys(
        messages, parent_df, key, "_known", spread_by="message_id", keys_like=feed
    )
    return _apply_rejection_rules(
        flagged_df, **{rule: F.expr(f"{key} IS NOT NULL AND NOT _known")}
    ).drop("_known")


def _reject_duplicates(messages: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Accept the first valid message for each new key and reject other valid ones as ``duplicate_key``."""
    messages = materialize(messages)
    first_per_key = (
        messages.filter(IS_LOADED)
        .groupBy(key)
        .agg(F.min("message_id").alias("message_id"))
    )
    accepted_ids = filter_new_rows(first_per_key, stored, key).selectExpr(
        "message_id", "true AS _wins"
    )
    return _apply_rejection_rules(
        messages.join(accepted_ids, "message_id", "left"),
        duplicate_key=F.isnull("_wins"),
    ).drop("_wins")


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: str, start: int = 1
) -> DataFrame:
    """Assign consecutive keys from ``start``, ordered by the unique column ``order_by``."""
    numbered_df = SlicedWindow(df, [], [order_by]).with_columns(
        **{key: windows.row_number()}
    )
    return numbered_df.withColumn(key, F.col(key) + (start - 1))


def _convert_and_assign_keys(
    messages: DataFrame,
    stored: DataFrame,
    key: str,
    rule: str,
    parsed_cols: Mapping[str, Column],
) -> DataFrame:
    parse_failed = reduce(
        or_, (F.isnotnull(name) & value.isNull() for name, value in parsed_cols.items())
    )
    validated_df = _apply_rejection_rules(
        messages, too_long=_any_column_too_long(messages), **{rule: parse_failed}
    )
    typed_cols = {
        name: F.when(F.expr(IS_LOADED), value) for name, value in parsed_cols.items()
    }
    validated_df = materialize(validated_df.withColumns(typed_cols))
    max_key = stored.agg(F.max(key)).first()[0] or 0
    numbered_df = assign_surrogate_keys(
        validated_df.filter(IS_LOADED), key, "message_id", max_key + 1
    )
    return numbered_df.unionByName(
        validated_df.filter(f"NOT {IS_LOADED}"), allowMissingColumns=True
    )


def judge_customers(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Reject ``too_long`` and ``bad_date``, then assign valid rows ids following the maximum stored id."""
    parsed_cols = {"registration_date": parse_date("registration_date")}
    return _convert_and_assign_keys(
        messages, customers, "customer_id", "bad_date", parsed_cols
    )


def judge_products(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Reject ``too_long`` and ``bad_price``, then assign valid rows ids following the maximum stored id."""
    parsed_cols = {name: parse_price(name) for name in ("unit_price", "cost_price")}
    return _convert_and_assign_keys(
        messages, products, "product_id", "bad_price", parsed_cols
    )


def validate_order_versions(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Reject ``null_key``, ``too_long`` and ``unknown_customer``, which apply to both new and updated orders."""
    validated_df = _apply_rejection_rules(
        messages, null_key=F.isnull("order_id"), too_long=_any_column_too_long(messages)
    )
    return _reject_unknown_foreign_keys(
        validated_df, customers, "customer_id", "unknown_customer", messages
    )


def judge_orders(
    messages: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Validate orders, then reject ``duplicate_key``. Messages already rejected do not reserve their order id."""
    return _reject_duplicates(
        validate_order_versions(messages, customers), orders, "order_id"
    )


def judge_order_items(
    messages: DataFrame, order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Reject ``null_key``, ``unknown_order``, ``unknown_product`` and ``duplicate_key``."""
    validated_df = _apply_rejection_rules(messages, null_key=F.isnull("order_item_id"))
    order_ids = near_keys(orders.select("order_id"), messages, "order_id")
    validated_df = _reject_unknown_foreign_keys(
        validated_df, order_ids, "order_id", "unknown_order", messages
    )
    validated_df = _reject_unknown_foreign_keys(
        validated_df, products, "product_id", "unknown_product", messages
    )
    return _reject_duplicates(validated_df, order_items, "order_item_id")


def judge_categories(messages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reject ``null_key``, ``too_long`` and ``duplicate_key``, then orphaned subtrees as ``unknown_parent``.

    The batch is validated as a whole, so a child may arrive before its parent.
    """
    key = "category_id"
    parent_key = "parent_category_id"
    validated_df = _apply_rejection_rules(
        messages, null_key=F.isnull(key), too_long=_any_column_too_long(messages)
    )
    validated_df = materialize(_reject_duplicates(validated_df, nodes, key))
    candidates = validated_df.filter(IS_LOADED)
    unresolved_df = resolve_roots(candidates, key, parent_key).filter(
        F.col("ending") == MISSING
    )
    stored_ids = nodes.select(F.col(key).alias("above"))
    orphans = (
        flag_matched_keys(
            unresolved_df, stored_ids, "above", "is_stored", spread_by="node"
        )
        .filter("NOT is_stored")
        .selectExpr(f"node AS {key}", "true AS _cut_off")
    )
    candidates = _apply_rejection_rules(
        candidates.join(orphans, key, "left"), unknown_parent=F.col("_cut_off")
    )
    return candidates.drop("_cut_off").unionByName(
        validated_df.filter(f"NOT {IS_LOADED}")
    )
