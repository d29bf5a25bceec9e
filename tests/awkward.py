"""Small synthetic raw tables covering the edge cases that the schemas allow.

They include nulls, NaN, empty and multi-line strings, duplicate rows, orphan records, many ties, IDs too large to be
represented exactly as doubles, skewed keys (one order, product and customer each account for a third of the rows),
and stores whose ledger is constant, zero, negative, short or has no matching orders.
"""

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.sources.schemas import SCHEMAS

LARGE_INT = 2**60
NAN = float("nan")

# Synthetic strings that exercise whitespace, quoting, null markers and Unicode handling.
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", then\\',
    "two\nlines",
    "dos\r\nline",
    "NA",
    "null",
    "#1",
    "Đà Lạt",
    "😀",
    "ｚ",
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all twelve tables as Parquet. Any table missing from `tables` is written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def days_between(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def make_edge_case_tables(
    n_orders: int = 1_500, seed: int = 7
) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def pick_decimal(*options):
        value = pick(*options)
        return None if value is None else Decimal(str(value))

    def pick_weighted(common, rare):
        return rng.choice(common if rng.random() < 0.85 else rare)

    def pick_skewed_key(hot_key, keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(keys)

    def add_duplicates(rows):
        return rng.sample(
            rows + rows[::7] + rows[:1] * 5,
            len(rows) + len(rows[::7]) + len(rows[:1]) * 5,
        )

    zip_codes = [f"{number:05d}" for number in range(24)]
    regions = ["North", "South", "East", "West"]
    zip_areas = [
        (
            code,
            pick(*"ABCDEFGHIJKL", "Unknown", None),
            pick_weighted(regions, [None, *EDGE_CASE_STRINGS]),
            pick(*"UVWXYZ", None),
        )
        for code in zip_codes
    ]
    zip_code_pool = [*zip_codes, None, "1", " 00001", "99999"]

    product_ids = [-3, 0, *range(1, 38), LARGE_INT + 1]
    products = [
        (
            key,
            pick_weighted([f"Item {key}"], EDGE_CASE_STRINGS),
            pick_weighted(
                ["Casual", "GenZ", "Outdoor", "Streetwear"],
                [None, None, "All", "Unknown", *EDGE_CASE_STRINGS[:3]],
            ),
            pick_weighted(["Campus", "Trail", "Work"], [None, *EDGE_CASE_STRINGS]),
            pick("S", "M", "L", "XL", "m", "One size", None),
            pick("ink", None),
            pick_decimal(0, 16, 16, 25, 32, 64, 160),
            pick_decimal(0, 8, 8, 15, 15.5, 70, None),
        )
        for key in product_ids
    ]
    product_id_pool = [*product_ids[:-4], LARGE_INT + 1, 404, 405]

    customer_ids = [-1, *range(1, 60), *range(LARGE_INT, LARGE_INT + 200)]
    shop_customers = [
        (
            key,
            rng.choice(zip_code_pool),
            pick("Hue", *EDGE_CASE_STRINGS),
            pick(
                "2020-02-29",
                "2021-02-29",
                "2019-05-05 10:30:00",
                "0000-01-01",
                "2020-1-5",
                "soon",
                "",
                None,
            ),
            pick("Female", "Male", "Non-binary", "male", "", None),
            pick("18-24", "25-34", "35-44", "45-54", "55+", "25–34", None),
            pick_weighted(["search", "social", "Social"], [None, *EDGE_CASE_STRINGS]),
        )
        for key in customer_ids
    ]
    customer_id_pool = [*customer_ids[:-10], 404, None, None]

    promotions = [
        (
            "P1",
            "Spring",
            "percentage",
            10.0,
            date(2021, 3, 1),
            date(2021, 9, 30),
            None,
            "web",
            1,
            None,
        ),
        (
            "P2",
            'One "day"',
            "fixed",
            5.0,
            date(2021, 6, 6),
            date(2021, 6, 6),
            "GenZ",
            None,
            0,
            Decimal(50),
        ),
        (
            "P3",
            "Backwards",
            "fixed",
            5.0,
            date(2022, 2, 1),
            date(2022, 1, 1),
            "",
            "",
            0,
            Decimal(0),
        ),
        (
            "P4",
            "Spring too",
            "percentage",
            20.0,
            date(2021, 3, 1),
            date(2021, 9, 30),
            None,
            "web",
            1,
            None,
        ),
        (
            "P5",
            "Planned",
            "percentage",
            20.0,
            date(2022, 12, 20),
            date(2023, 1, 10),
            None,
            "web",
            1,
            None,
        ),
    ]

    trading_days = days_between(date(2019, 10, 1), date(2023, 1, 3))
    shop_orders = []
    order_items = []
    shipments = []
    product_returns = []
    reviews = []
    for order_id in range(LARGE_INT, LARGE_INT + n_orders):
        store_id = pick_weighted([1], [2, 2, 3, 6])
        day = rng.choice(trading_days[-40:] if store_id == 6 else trading_days)
        status = pick_weighted(
            ["delivered", "shipped", "returned", "cancelled"],
            ["CANCELLED", "Completed", "paid ", None],
        )
        customer_id = pick_skewed_key(customer_ids[0], customer_id_pool)
        if rng.random() < 0.97:
            loaded_at = datetime.combine(
                day + timedelta(pick(0, 0, 1, 99)), time(15, microsecond=order_id % 2)
            )
            channel_fields = (
                pick("card", "cash", "", None),
                pick("phone", "desk", None),
                pick("ad", None),
            )
            payment_fields = (
                pick_decimal(
                    -5, 0, 15, 25, 35, 44.5, 45, 100, 1000 + order_id % 9, None
                ),
                pick(1, 2, 12, 24, None),
            )
            zip_code = rng.choice(zip_code_pool)
            shop_orders.append(
                (
                    order_id,
                    store_id,
                    day,
                    customer_id,
                    zip_code,
                    status,
                    *channel_fields,
                    *payment_fields,
                    loaded_at,
                )
            )
        n_lines = n_orders // 2 if order_id == LARGE_INT + 1 else pick(0, 1, 1, 1, 2, 3)
        line_product_ids = [
            pick_skewed_key(product_ids[2], product_id_pool) for _ in range(n_lines)
        ]
        for line_seq, product_id in enumerate(line_product_ids, start=1):
            sale_fields = (
                pick_weighted([1, 2, 3], [0, -1]),
                pick_decimal(16, 25, 25, 32, 64, 0, -16),
                pick_decimal(0, 0, 2.5, 100, -1, None),
            )
            promo_ids = (
                pick(None, None, None, "P1", "P2", "p1", ""),
                pick_weighted([None], ["P4", "P9"]),
            )
            order_items.append(
                (order_id, line_seq, product_id, *sale_fields, *promo_ids)
            )
        if rng.random() < 0.8:
            ship_date = pick_weighted([day + timedelta(1)], [None, day - timedelta(2)])
            transit_days = pick(-1, 0, 1, 2, 2, 3, 4, 5, 9, 10, 30, 31, 60, 61)
            shipments.append(
                (
                    order_id,
                    ship_date,
                    pick_weighted([day + timedelta(1 + transit_days)], [None]),
                    pick_decimal(0, 3, None),
                )
            )
        for _ in range(pick(0, 0, 0, 1, 2)):
            product_id = rng.choice([*line_product_ids, *line_product_ids, 5])
            return_date = day + timedelta(pick(3, 40, 400))
            reason = pick("fit", "Fit", "broken", "", None)
            product_returns.append(
                (
                    order_id,
                    product_id,
                    return_date,
                    reason,
                    pick(1, 1, 2, 0, -1),
                    pick_decimal(8, 16, 500, 0, -8),
                )
            )
        for _ in range(pick(0, 0, 1, 2)):
            reviewer_id = pick_weighted([customer_id], customer_id_pool)
            rating = pick(1, 2, 3, 4, 5, 0, 10, None)
            reviews.append(
                (
                    order_id,
                    1,
                    reviewer_id,
                    day + timedelta(pick(5, 300)),
                    rating,
                    pick(None, *EDGE_CASE_STRINGS),
                )
            )

    inventory = []
    for product_id in product_id_pool[1:]:
        for _ in range(pick(1, 2, 4, 8)):
            day = pick(
                date(2022, 1, 31),
                date(2022, 6, 30),
                date(2022, 12, 31),
                date(2021, 12, 31),
                None,
            )
            counts = (
                pick(0, 20, 62, 300, 900),
                pick(0, 0, 20, 62, 66),
                pick(0, 0, 4, None),
            )
            rates = (
                pick(1.0, 0.5, 100.0, NAN, None),
                pick(0.25, 0.5, 0.75, 1.25, NAN, None),
            )
            flags = (pick(0, 1, None), pick(0, 1, None), pick(0, None))
            inventory.append(
                (
                    product_id,
                    day,
                    *counts,
                    *rates,
                    *flags,
                    "stale",
                    "stale",
                    None,
                    None,
                    None,
                )
            )

    web_traffic = [
        (
            store_id,
            day,
            pick("ad", "mail", "", None),
            pick(0, 10, 55),
            pick(0.25, 0.5, -1.0, NAN, None),
            pick(60.0, NAN),
        )
        for store_id in (1, 2, 9)
        for day in rng.choices(trading_days, k=n_orders // 2)
    ]

    revenue_fn_by_store = {
        1: lambda day: round(
            200
            + 90 * math.sin(day.toordinal() / 25)
            + rng.gauss(0, 40 + 3 * day.month),
            2,
        ),
        2: lambda day: 100.1,
        3: lambda day: 0,
        4: lambda day: pick(-50, 0, 30, 80) if day.day < 3 else None,
        5: lambda day: 70 if day == date(2022, 12, 24) else None,
        7: lambda day: pick(5, 2_000_000) if day.year == 2020 else None,
    }
    daily_ledger = [
        (store_id, day, Decimal(str(revenue)), pick_decimal(0, 61.3, 83.7, 251.9))
        for store_id, revenue_fn in revenue_fn_by_store.items()
        for day in trading_days
        if (revenue := revenue_fn(day)) is not None
        and (store_id != 1 or rng.random() < 0.95)
    ]
    return {
        "shop_orders": shop_orders,
        "order_items": add_duplicates(order_items),
        "products": products,
        "shop_customers": shop_customers,
        "zip_areas": add_duplicates(zip_areas),
        "promotions": promotions,
        "shipments": add_duplicates(shipments),
        "product_returns": add_duplicates(product_returns),
        "reviews": add_duplicates(reviews),
        "inventory": add_duplicates(inventory),
        "web_traffic": add_duplicates(web_traffic),
        "daily_ledger": daily_ledger,
    }
