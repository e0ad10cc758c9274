"""Generate small retail tables with edge cases: ties, gaps, nulls, duplicates and skewed keys.

All data is synthetic, including the deliberately corrupted CSV lines and JSON bodies.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import LANDED_TABLES, ORDER

NAMES = ["Lamp", "Lamp ", "", 'Mug, "Tall"', "A\\B\\", "Two\nlines", "Cr\r\nLf"]
NAMES += ["\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}", "茶"]
CATEGORIES = ["Electronics", "Apparel - Men", "electronics", "", None]
RAW_CATEGORIES = ["phones", "Phones", "shirts", "", None]
CITIES = [
    "Velmanthe",
    "D'Quarro",
    "",
    None,
    *(f"Town {number}" for number in range(16)),
]
STATUSES = ["Delivered", "Delivered", "Returned", "Cancelled", "returned", "", None]
AB_GROUPS = ["A", "A", "A", "B", "B", "B", "a", "holdout", None]
STAGES = ["visited", "viewed", "added_to_cart", "checkout", "purchased"] * 3 + [
    "Viewed",
    None,
]
RATINGS = [
    {"rate": 4.5},
    {"rate": 3},
    {"rate": "4"},
    {"count": 1},
    2.5,
    "3.5",
    [4],
    True,
    None,
]
PRICES = [9.99, 1.49, 0.79, 0.0, 2500.0, 12.0, -3.5, None]
MONTHS = [
    (2023, 12),
    (2024, 1),
    (2024, 4),
    (2024, 9),
    (2024, 10),
    (2024, 12),
    (2025, 1),
    (2025, 3),
]


class EdgeCaseDataGenerator:
    """Generate rows for every landed table from a single random seed."""

    def __init__(self, seed, size=400):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.size = size

    def skewed_id(self, count):
        """Return a random id that is 1 about a third of the time and occasionally None."""
        return self.pick(
            [1] * (count // 2) + [None] * (count // 10 + 1) + list(range(count))
        )

    def day(self):
        year, month = self.pick(MONTHS)
        return date(year, month, self.pick([1, 1, 2, 8, 9, 15, 29, 30]))

    def shared_order_columns(self):
        return {
            "customer_id": self.skewed_id(60),
            "product_id": self.skewed_id(14),
            "city": self.pick(CITIES[:2] * 5 + CITIES),
            "quantity": self.pick([1, 2, 3, 0, -1, 2**31 - 1, None]),
            "payment_method": self.pick(["UPI", "upi", "", None]),
            "status": self.pick(STATUSES),
            "age_group": self.pick(["18-24", "65+", "", None, None]),
            "traffic_source": self.pick(["Direct", "Referral", "", None]),
            "delivery_days": self.pick([1, 2, 2, 3, 0, 40, None]),
            "ab_group": self.pick(AB_GROUPS),
        }

    def order(self, number):
        return {
            **self.shared_order_columns(),
            "order_id": f"O-{number}",
            "product_name": self.pick([*NAMES, None, "Rug", "Vase"]),
            "category": self.pick(CATEGORIES),
            "order_date": self.day(),
            "state": self.pick(["North Vale", "", None]),
            "zone": self.pick(["North", "South", None]),
            "tier": self.pick(["Tier-1", "Tier-2", None]),
            "unit_price": self.pick([834.16, 0.0, 1.5e7, None]),
            "discount_pct": self.pick(
                [0.0, 0.1, 12.3, 29.9, None, self.random.uniform(0, 30)]
            ),
            "amount": self.pick(
                [99, 99, 100, 250, 0, -700, 49_999, self.random.randrange(900_000)]
            ),
        }

    def order_history(self):
        return [self.order(number) for number in range(self.size)]

    def with_repeats(self, rows):
        with_duplicates = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 3)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def order_feed(self):
        order_ids = [
            None,
            "",
            *(f"O-{self.size + offset}" for offset in range(-40, 60)),
        ]
        messages = [
            {
                **self.shared_order_columns(),
                "message_id": number,
                "updated_at": datetime(2025, 4, self.pick([1, 2, 3])),
                "order_id": self.pick(order_ids),
                "order_date": self.pick([self.day()] * 9 + [None]),
                "discount": self.pick([0.0, 0.0125, 0.25, 0.5, 15.0, -1e30, None]),
            }
            for number in range(self.size * 3 // 4)
        ]
        return self.with_repeats(messages)

    def csv_line(self):
        order = self.order(self.skewed_id(self.size // 2 + 2))
        corrupt_value = self.pick(
            ["", "", "two", "1,299", " 7", "2025-02-30", "2024-4-1", "NaN", "1.5"]
        )
        if self.random.random() < 0.3:
            order[self.pick(ORDER.names)] = corrupt_value
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL] * 5 + [csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            order[name] for name in ORDER.names
        )
        line = buffer.getvalue().removesuffix("\r\n")
        unclosed_quote_line = line.rpartition(",")[0] + ',"A'
        return self.pick(
            [line] * 16 + ["", line + ",extra", line[:30], unclosed_quote_line]
        )

    def order_csv(self):
        return [
            {
                "line_id": number,
                "file_name": f"orders-{number // 100}.csv",
                "line_no": number % 100 + 1,
                "line": self.csv_line() if number % 100 else ",".join(ORDER.names),
            }
            for number in range(self.size)
        ]

    def product(self, product_id):
        return {
            "id": product_id,
            "title": self.pick([*NAMES, None]),
            "description": self.pick([*NAMES, None]),
            "category": self.pick(RAW_CATEGORIES),
            "price": self.pick(PRICES),
            "rating": self.pick(RATINGS),
        }

    def product_snapshot(self):
        products = [self.product(number) for number in range(1, min(self.size, 12))]
        for product in products:
            product["rating"] = self.pick(
                [json.dumps(product["rating"])] * 4 + ['{"rate": 4', None]
            )
        return products

    def product_page(self):
        products = [self.product(self.skewed_id(20)) for _ in range(4)]
        products[0][self.pick(["id", "title", "category", "price"])] = self.pick(
            ["7", 7.5, 7, {}]
        )
        del products[1][self.pick(list(products[1]))]
        body = json.dumps({"products": [*products, self.pick([None, 3, "x", []])]})
        malformed_bodies = [
            None,
            "",
            "<html>",
            body[:-1],
            body + " x",
            '{"products": "[]"}',
            "[]",
        ]
        return self.pick([body] * 12 + malformed_bodies)

    def fetch(self, page_id):
        return {
            "page_id": page_id,
            "fetched_at": datetime(2025, 1, self.pick([1, 2, 8]), 23, 59),
        }

    def product_pages(self):
        return [
            {**self.fetch(n), "body": self.product_page()}
            for n in range(self.size // 25)
        ]

    def cart(self):
        items = [
            {
                "id": self.pick([self.skewed_id(8), None]),
                "product_id": self.skewed_id(8),
                "quantity": self.pick([1, 2, 0, -1, None]),
            }
            for _ in range(self.pick([0, 1, 2, 3, 5]))
        ]
        cart = {
            "id": self.skewed_id(50),
            "user_id": self.skewed_id(10),
            "products": self.pick([items] * 6 + [[*items, None], None]),
        }
        return self.pick([cart] * 12 + [None])

    def cart_pages(self):
        return [
            {
                **self.fetch(n),
                "carts": self.pick([[self.cart() for _ in range(8)]] * 8 + [[], None]),
            }
            for n in range(self.size // 20)
        ]

    def visit_events(self):
        events = []
        for event_id in range(self.size * 3):
            # Align to 30-minute intervals to produce gaps of exactly 30 minutes, 2 hours and 1 day.
            month_day = self.pick([(2, 7), (2, 8), (2, 9), (3, 8), (3, 9), (3, 10)])
            event_time = datetime(2025, *month_day) + timedelta(
                minutes=30 * self.random.randrange(48)
            )
            event_time += timedelta(microseconds=self.pick([0, 0, 0, 1]))
            events.append(
                {
                    "event_id": event_id,
                    "event_time": self.pick([event_time] * 20 + [None]),
                    "received_at": event_time
                    + timedelta(minutes=self.pick([-5, 1, 60, 61])),
                    "visitor_id": self.skewed_id(30),
                    "customer_id": self.pick([None] * 25 + [self.skewed_id(30)]),
                    "stage": self.pick(STAGES),
                    "product_id": self.skewed_id(14),
                    "traffic_source": self.pick(["Direct", "", None]),
                    "ab_group": self.pick([None] * 150 + AB_GROUPS),
                }
            )
        return self.with_repeats(events)

    def city_geography(self):
        cities = CITIES[:2] + CITIES[4:10]
        return [
            {"city": city, "state": "Vale", "zone": "East", "tier": "Tier-2"}
            for city in cities
        ]

    def category_map(self):
        labels = {"phones": "Electronics", "shirts": "Apparel - Men"}
        return [
            {"category": raw, "category_label": label} for raw, label in labels.items()
        ]


def write_rows(path, table_name, rows):
    """Write dict rows to a single Parquet file using the landed table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(LANDED_TABLES[table_name])), path
    )


def write_edge_case_tables(output_dir, seed=1, size=400, leave_out=None):
    """Write the landed tables and return their directory. Size 0 populates only lookup tables."""
    generator = EdgeCaseDataGenerator(seed, size)
    for table_name in LANDED_TABLES:
        if table_name != leave_out:
            write_rows(
                Path(output_dir, f"{table_name}.parquet"),
                table_name,
                getattr(generator, table_name)(),
            )
    return str(output_dir)
