"""Schemas and value constraints for the shop's five stored tables and their five input feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema. The first column is the key; all others are nullable."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


def _table(name: str, **columns: DataType) -> TableSpec:
    return TableSpec(
        name, StructType([StructField(*column) for column in columns.items()])
    )


def _get_column_types(spec: TableSpec) -> dict[str, DataType]:
    return {field.name: field.dataType for field in spec.schema}


_ID = LongType()
_TEXT = StringType()
_DAY = DateType()
_PRICE = DecimalType(10, 2)

CUSTOMERS = _table(
    "customers",
    customer_id=_ID,
    customer_name=_TEXT,
    email=_TEXT,
    registration_date=_DAY,
    country=_TEXT,
    customer_segment=_TEXT,
)
PRODUCTS = _table(
    "products",
    product_id=_ID,
    product_name=_TEXT,
    category=_TEXT,
    subcategory=_TEXT,
    unit_price=_PRICE,
    cost_price=_PRICE,
)
ORDERS = _table(
    "shop_orders",
    order_id=_ID,
    customer_id=_ID,
    order_date=_DAY,
    ship_date=_DAY,
    order_status=_TEXT,
)
ORDER_ITEMS = _table(
    "order_items",
    order_item_id=_ID,
    order_id=_ID,
    product_id=_ID,
    quantity=IntegerType(),
    unit_price=_PRICE,
    discount_percent=DecimalType(5, 2),
)
CATEGORIES = _table(
    "category_hierarchy",
    category_id=_ID,
    category_name=_TEXT,
    parent_category_id=_ID,
)
STORED_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, CATEGORIES)

# In a feed, rows with the same message_id are duplicate deliveries of one message. New customers
# and products arrive as unvalidated strings and without ids.
NEW_CUSTOMERS = _table(
    "new_customers", message_id=_ID, **dict.fromkeys(CUSTOMERS.columns[1:], _TEXT)
)
NEW_PRODUCTS = _table(
    "new_products", message_id=_ID, **dict.fromkeys(PRODUCTS.columns[1:], _TEXT)
)
NEW_CATEGORIES = _table(
    "new_categories", message_id=_ID, **_get_column_types(CATEGORIES)
)
ORDER_FEED = _table(
    "order_feed",
    message_id=_ID,
    sent_at=TimestampNTZType(),
    **_get_column_types(ORDERS),
)
ORDER_ITEM_FEED = _table(
    "order_item_feed",
    message_id=_ID,
    sent_at=TimestampNTZType(),
    **_get_column_types(ORDER_ITEMS),
)
FEEDS = (NEW_CUSTOMERS, NEW_PRODUCTS, NEW_CATEGORIES, ORDER_FEED, ORDER_ITEM_FEED)

# Maximum length of each string column, in Unicode code points.
MAX_LENGTHS = {
    "customer_name": 100,
    "email": 100,
    "country": 50,
    "customer_segment": 20,
    "product_name": 200,
    "category": 50,
    "subcategory": 50,
    "order_status": 20,
    "category_name": 100,
}

# Documented values of the two categorical columns. Quality checks report other values, but loads accept them.
COMPLETED = "Completed"
CANCELLED = "Cancelled"
RETURNED = "Returned"
ALLOWED_VALUES = {
    "customer_segment": ("Premium", "Standard", "Basic"),
    "order_status": (COMPLETED, CANCELLED, RETURNED),
}
