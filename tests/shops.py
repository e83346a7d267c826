"""Small shop datasets for tests. All names, addresses and corrupted values are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartlore.sources.schemas import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    STORED_TABLES,
    TableSpec,
)


def write_rows(path: Path, spec: TableSpec, rows: Sequence[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def write_shop(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write each of the ten input tables as a single Parquet file. Omitted tables are written empty."""
    for spec in (*STORED_TABLES, *FEEDS):
        write_rows(data_dir / f"{spec.name}.parquet", spec, tables.pop(spec.name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def write_long_history_shop(
    data_dir: Path, num_orders: int, **overrides: Sequence[Sequence]
) -> str:
    """Write single-line orders spanning 1,000 days, sorted by id. Tables are directories, so files can be appended."""
    ids, price = np.arange(num_orders), Decimal(10)
    dates = np.datetime64("2022-01-01") + ids * 1000 // num_orders
    envelope = {"message_id": ids, "sent_at": dates.astype("datetime64[us]")}
    headers = {
        "order_id": ids,
        "customer_id": ids // 4,
        "order_date": dates,
        "order_status": ["Completed"] * num_orders,
    }
    lines = {
        "order_item_id": ids,
        "order_id": ids,
        "product_id": ids % 20,
        "quantity": 1 + ids % 3,
    }
    lines |= {
        "unit_price": pa.repeat(price, num_orders),
        "discount_percent": pa.repeat(price, num_orders),
    }
    generated = {
        CUSTOMERS.name: {"customer_id": ids[: num_orders // 4]},
        ORDERS.name: headers,
        ORDER_ITEMS.name: lines,
    }
    generated |= {"order_feed": envelope | headers, "order_item_feed": envelope | lines}
    generated["products"] = {"product_id": ids[:20], "category": ids[:20].astype(str)}
    for spec in (*STORED_TABLES, *FEEDS):
        path = data_dir / f"{spec.name}.parquet/history.parquet"
        write_rows(path, spec, overrides.get(spec.name, []))
        if spec.name in generated.keys() - overrides.keys():
            table = pa.table(generated[spec.name])
            columns = [
                table[name] if name in table.column_names else pa.nulls(len(table))
                for name in spec.columns
            ]
            pq.write_table(
                pa.table(columns, spec.columns).cast(to_arrow_schema(spec.schema)),
                path,
                5000,
            )
    return str(data_dir)


def make_edge_case_shop(seed: int, num_orders: int = 900) -> dict[str, list[tuple]]:
    """Generate a random shop dataset with nulls, ties, orphans, cycles, extreme values and duplicate messages.

    The data is skewed: one customer, one date, one product, one order and one parent node each
    account for about a third of their table's rows.
    """
    rng = Random(seed)
    choice = rng.choice

    def generate_ids(count: int) -> list[int]:
        return [-3, 0, 2**40, *rng.sample(range(1, 3 * count), count - 3)]

    def inject_nulls(*values: object) -> tuple:
        return tuple(None if rng.random() < 0.06 else value for value in values)

    def sample_skewed(values: Sequence):
        return values[3] if rng.random() < 1 / 3 else choice(values)

    def sample_foreign_key(keys: Sequence[int]) -> int:
        return sample_skewed(keys) if rng.random() < 0.95 else 10**6 + rng.randrange(3)

    def make_feed(payloads: list[tuple], with_timestamp: bool = False) -> list[tuple]:
        messages = []
        for index, payload in enumerate(payloads):
            sent_at = datetime(2025, 3, 9) + timedelta(
                minutes=30 * rng.randrange(60), microseconds=choice([0, 0, 1])
            )
            copies = len(payloads) // 2 if index == 5 else choice([1, 1, 1, 1, 2, 3])
            messages += [
                (2 * index + 1, *([sent_at] if with_timestamp else []), *payload)
            ] * copies
        return rng.sample(messages, len(messages))

    customer_ids = generate_ids(num_orders // 6)
    product_ids = generate_ids(num_orders // 6)
    order_ids = generate_ids(num_orders)
    line_ids = generate_ids(3 * num_orders)
    node_ids = generate_ids(num_orders // 6)
    dates = [
        date(2025, 1, 20) - timedelta(rng.randrange(700))
        for _ in range(num_orders // 5)
    ]
    names = ["Ada", "Ada", "", " ben ", "O'Neil\n", "Zoë 🙂", "🙂" * 100]
    countries = ["Velmora", "velmora", "", "Ostrevia", "ALL COUNTRIES", "Øsmark"]
    segments = ["Premium", "Standard", "Basic", "basic", "", "Gold"]
    labels = ["Garden", "garden", "A > B", "Kitchen", "", "Été", "～", "🙂"]
    statuses = ["Completed"] * 12 + [
        "Cancelled",
        "Returned",
        "Returned",
        "completed",
        "Completed ",
    ]
    prices = [
        Decimal(text)
        for text in ("0", "0.01", "2.01", "10", "10", "19.99", "333.33", "-4.50")
    ]
    discounts = [
        Decimal(text)
        for text in ("0", "0", "0", "50", "33.33", "12.5", "100", "150", "-5")
    ]

    def make_email(key: int) -> str:
        """Return an email address shared by many accounts; it may differ in case, be padded or be blank."""
        return [
            "front@shop.example",
            f"{key % 40}@shop.example",
            f" {key % 40}@SHOP.example ",
            " ",
        ][key % 7 // 2]

    def make_order(order_id: int | None, status: str) -> tuple:
        return (
            order_id,
            *inject_nulls(
                sample_foreign_key(customer_ids),
                sample_skewed(dates),
                choice(dates),
                status,
            ),
        )

    def make_order_line(line_id: int | None, known_order_ids: Sequence[int]) -> tuple:
        values = (choice([1, 1, 2, 3, 0, -1]), choice(prices), choice(discounts))
        if rng.random() < 0.002:
            values = (2**31 - 1, Decimal("99999999.99"), Decimal("-999.99"))
        return (
            line_id,
            *inject_nulls(
                sample_foreign_key(known_order_ids),
                sample_foreign_key(product_ids),
                *values,
            ),
        )

    def make_hierarchy(keys: list[int], external_parents: Sequence[int]) -> list[tuple]:
        """Build a root with a wide and a deep branch, three cycles, and an orphaned branch."""
        parents = [
            keys[0],
            10**6,
            keys[4],
            None,
            keys[5],
            keys[2],
            keys[7],
            keys[6],
            *external_parents,
        ]
        for index in range(len(parents), len(keys)):
            parents.append(
                keys[index - 1] if rng.random() < 0.4 else sample_skewed(keys[:index])
            )
        return [
            (key, *inject_nulls(choice(labels)), parent)
            for key, parent in zip(keys, parents)
        ]

    nodes = make_hierarchy(node_ids, [None] * 6)
    nodes[3] = (node_ids[3], "Kitchen", None)
    stored_orders = [make_order(key, choice(statuses)) for key in order_ids]
    stored_orders[3] = (order_ids[3], customer_ids[4], dates[0], None, "Completed")
    feed_order_ids = [*range(5 * num_orders, 5 * num_orders + 60), *order_ids[:60]]
    feed_line_ids = [*range(10 * num_orders, 10 * num_orders + 300), *line_ids[:60]]
    feed_nodes = make_hierarchy(list(range(num_orders, num_orders + 80)), node_ids[:6])
    feed_nodes += [
        inject_nulls(
            choice([num_orders + 9, *node_ids[:2]]), choice(["x", "x" * 101]), 0
        )
        for _ in range(20)
    ]
    raw_dates = [
        "2025-01-05",
        " 2024-02-29  ",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ] * 3
    raw_dates += ["2025-02-29", "0000-01-01", "2025-1-5", "2025-01", ""]
    raw_dates += ["2025-01-05\n", "\t2025-01-05", "２０２５-01-05"]
    raw_prices = [
        "12",
        " +1.005 ",
        "-1.005",
        "0.004999",
        "0" * 60 + "7.5",
        "99999999.994" + "9" * 60,
    ] * 4
    raw_prices += [
        "99999999.995",
        "123456789",
        "1.",
        ".5",
        "1e3",
        "1,50",
        "",
        " ",
        "5\n",
        "--1",
        "١٢",
        "NaN",
    ]
    return {
        "customers": [
            (
                key,
                *inject_nulls(
                    choice(names),
                    make_email(key),
                    choice(dates),
                    sample_skewed(countries),
                    choice(segments),
                ),
            )
            for key in customer_ids
        ],
        "products": [
            (
                key,
                *inject_nulls(
                    choice(names),
                    sample_skewed(labels),
                    choice(labels),
                    choice(prices),
                    choice(prices),
                ),
            )
            for key in product_ids
        ],
        "shop_orders": stored_orders,
        "order_items": [make_order_line(key, order_ids) for key in line_ids],
        "category_hierarchy": nodes,
        "new_customers": make_feed(
            [
                inject_nulls(
                    choice([*names, "🙂" * 101]),
                    "n@shop.example",
                    choice(raw_dates),
                    choice(countries),
                    choice(segments),
                )
                for _ in range(200)
            ]
        ),
        "new_products": make_feed(
            [
                inject_nulls(
                    choice([*names, "x" * 201]),
                    choice(labels),
                    choice(labels),
                    choice(raw_prices),
                    choice(raw_prices),
                )
                for _ in range(250)
            ]
        ),
        "new_categories": make_feed(rng.sample(feed_nodes, len(feed_nodes))),
        "order_feed": make_feed(
            [
                make_order(
                    *inject_nulls(sample_skewed(feed_order_ids)),
                    choice([*statuses, "x" * 21]),
                )
                for _ in range(300)
            ],
            with_timestamp=True,
        ),
        "order_item_feed": make_feed(
            [
                make_order_line(
                    *inject_nulls(sample_skewed(feed_line_ids)), feed_order_ids
                )
                for _ in range(400)
            ],
            with_timestamp=True,
        ),
    }
