"""Generate a small shop dataset with edge cases that the sample tables do not cover.

Includes orphans at every level, overlong and out-of-range values, skewed keys covering a third of
their table, ties, duplicate timestamps, DST transitions, and CDC feeds whose timestamp order differs
from their id order. All people, emails and corrupted values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from shopmart.schema.shop import (
    CATEGORIES,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    LINE_CHANGES,
    LINES,
    ORDER_CHANGES,
    ORDERS,
    PRODUCT_CHANGES,
    PRODUCTS,
    STAGED_CUSTOMERS,
    STAGED_LINES,
    STAGED_PRODUCTS,
    STATUSES,
)
from tests.rows import at, write_shop

LARGE_INT = 2**33
NAMES = ["Ona", "Rui", "", " Eli ", "Zoë", "Zoë", "🙂" * 50, "x" * 51, "O'Dal\n"]
COUNTRIES = [
    "Portugal",
    "Portugal",
    "portugal",
    "Portugal ",
    "France",
    "Germany",
    "Spain",
]
PRICES = [
    Decimal(text) for text in ("0", "9.99", "30", "30.01", "50", "50.01", "120", "-5")
]
PRICE_TEXTS = [
    "12.50",
    "7",
    "0.5",
    "-0.00",
    "-3",
    "1,5",
    "1.234",
    "123456789",
    "4\n",
    ".5",
    "",
]
QUANTITY_TEXTS = [
    "100",
    "101",
    "007",
    "0",
    "-1",
    "-0",
    " 3",
    "３",
    "2\n",
    "9" * 30,
    "0" * 30 + "4",
]
DATE_TEXTS = [
    "2024-02-29",
    "1000-01-01",
    "1582-10-10",
    "2026-02-29",
    "0999-01-01",
    "2026-1-1",
    "",
]
TIME_TEXTS = [
    "2026-03-08 02:30:00",
    "2026-10-01 24:00:00",
    "2026-10-01 10:00:60",
    "2026-10-01T10",
]
EDGE_TIMES = [
    datetime(2025, 12, 31, 23, 59, 59, 999_999),
    datetime(2026, 1, 1),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 11, 1, 1, 30),
    datetime(2027, 1, 1),
]


class _ShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float, value, default):
        return value if self.random.random() < probability else default

    def key(self, count: int) -> int:
        """Return a skewed foreign key: 1 a third of the time, and occasionally a nonexistent id."""
        return self.sometimes(1 / 3, 1, self.random.randint(1, count + count // 10 + 1))

    def moment(self) -> datetime:
        return at(self.random.randrange(0, 2200, 18)) + timedelta(
            microseconds=self.pick([0, 0, 1])
        )

    def holes(self, row: tuple, null_rate: float = 0.04) -> tuple:
        return tuple(self.sometimes(null_rate, None, value) for value in row)

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 8) + [rows[0]] * 20
        return self.random.sample(rows, len(rows))

    def product(self, key: int) -> tuple:
        name = self.sometimes(0.05, "n" * 151, self.pick(["Saw", "Saw ", '"Atlas"\t🗺']))
        return (key, self.key(5), f"S-{key}", name, self.pick(PRICES), at(-key))

    def customer(self, key: int) -> tuple:
        first_name = self.sometimes(0.5, self.pick(NAMES), "Ona")
        signup_date = date(2025, 1, 1) + timedelta(days=9 * key)
        return (
            key,
            first_name,
            "Vell",
            f"é{key}@example.test",
            self.pick(COUNTRIES),
            signup_date,
        )

    def order(self, key: int, ordered_at: datetime) -> tuple:
        status = self.sometimes(0.04, "Cancelled", self.pick(STATUSES))
        return (key, self.key(40), status, ordered_at)

    def line(self, key: int, order_id: int) -> tuple:
        quantity = self.sometimes(
            0.02, self.pick([0, 101, 65_536]), self.pick([1, 1, 2, 5])
        )
        return (key * LARGE_INT, order_id, self.key(30), quantity, self.pick(PRICES))

    def shop(self) -> dict:
        order_times = [
            datetime(2025, 6, 1) + timedelta(hours=59 * n) for n in range(194)
        ] + EDGE_TIMES
        order_ids = sorted(self.key(200) for _ in range(900))
        # The last ten customers place identical orders to create a tie among the top customers.
        tied_ids = range(101, 111)
        return {
            CATEGORIES: list(
                enumerate(["Café", "cafe", "Tools", "c" * 101, "Toys"], start=1)
            )
            + [(9, "Empty")],
            PRODUCTS: [self.product(key) for key in (*range(1, 31), 90)],
            CUSTOMERS: [self.customer(key) for key in (*range(1, 41), 90, *tied_ids)],
            ORDERS: [(1, 1, "paid", order_times[0])]
            + [self.order(key, order_times[key - 1]) for key in range(2, 201)]
            + [(900 + key, key, "paid", order_times[-9]) for key in tied_ids],
            LINES: [
                self.line(key, order_id)
                for key, order_id in enumerate(order_ids, start=1)
            ]
            + [
                ((900 + key) * LARGE_INT, 900 + key, 2, 1000, Decimal(90_000))
                for key in tied_ids
            ],
        }

    def feed(self, count: int, row_factory) -> list[tuple]:
        rows = []
        for seq in range(1, count + 1):
            op = self.pick(["insert", "update", "update", "update", "delete"])
            rows.append(
                (
                    seq * LARGE_INT,
                    op,
                    self.moment(),
                    self.moment(),
                    *row_factory(op, seq),
                )
            )
        return self.repeated(rows)

    def feeds(self) -> dict:
        def make_sparse_payload(op: str, row: tuple) -> tuple:
            return row[:1] if op == "delete" else (row[0], *self.holes(row[1:]))

        def make_order_payload(_: str, seq: int) -> tuple:
            return (
                seq // 3,
                *self.order(self.key(200), self.moment().replace(tzinfo=None)),
            )

        return {
            CUSTOMER_CHANGES: self.feed(
                200, lambda op, _: make_sparse_payload(op, self.customer(self.key(40)))
            ),
            PRODUCT_CHANGES: self.feed(
                200, lambda op, _: make_sparse_payload(op, self.product(self.key(30)))
            ),
            ORDER_CHANGES: self.feed(300, make_order_payload),
            LINE_CHANGES: self.feed(
                400, lambda *_: self.line(self.key(1000), self.key(200))
            ),
        }

    def requests(self, payloads: list[tuple]) -> list[tuple]:
        return self.repeated(
            [
                (n * LARGE_INT, self.moment(), *payload)
                for n, payload in enumerate(payloads, 1)
            ]
        )

    def sign_up(self) -> tuple:
        email_template = self.pick(
            ["é{}@example.test", "E{}@example.test", "é{}@example.test "]
        )
        signup_date = self.sometimes(0.5, self.pick(DATE_TEXTS), "2026-10-02")
        country = self.sometimes(0.05, "c" * 61, self.pick(COUNTRIES))
        return self.holes(
            (
                self.pick(NAMES),
                "Vell",
                email_template.format(self.key(60)),
                country,
                signup_date,
            )
        )

    def listed_price(self) -> tuple:
        sku = self.pick(["S-{}", "S-{}", "s-{}", "S-{:031d}"]).format(self.key(40))
        category_id = self.sometimes(0.05, -1, self.key(5))
        return self.holes(
            (category_id, sku, "Saw", self.pick(PRICE_TEXTS + ["30"] * 6))
        )

    def checkout(self, checkout_id: int) -> list[tuple]:
        def make_header() -> tuple:
            status = self.sometimes(0.1, "Paid", self.pick([*STATUSES, "DEFAULT"]))
            ordered_at = self.sometimes(
                0.2, self.pick(TIME_TEXTS), "2026-11-01 01:30:00"
            )
            return (self.key(40), status, ordered_at)

        def make_line(shared_header: tuple) -> tuple:
            quantity = self.sometimes(0.25, self.pick(QUANTITY_TEXTS), "2")
            payload = (
                *self.sometimes(0.05, make_header(), shared_header),
                self.key(30),
                quantity,
            )
            return (checkout_id, *self.holes(payload, 0.01))

        shared_header = make_header()
        return [make_line(shared_header) for _ in range(self.pick([1, 2, 3]))]

    def staged(self) -> dict:
        lines = [
            line for checkout_id in range(150) for line in self.checkout(checkout_id)
        ]
        return {
            STAGED_CUSTOMERS: self.requests([self.sign_up() for _ in range(200)]),
            STAGED_PRODUCTS: self.requests([self.listed_price() for _ in range(200)]),
            STAGED_LINES: self.requests(self.random.sample(lines, len(lines))),
        }


def generate_edge_case_rows(seed: int = 1) -> dict:
    generator = _ShopGenerator(seed)
    return {**generator.shop(), **generator.feeds(), **generator.staged()}


def write_edge_case_shop(output_dir: Path, seed: int = 1) -> str:
    return write_shop(output_dir, generate_edge_case_rows(seed))
