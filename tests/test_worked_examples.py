"""Tests for the main reports on a dataset small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from shopmart.plans import customers, orders, products, revenue, views
from shopmart.schema.shop import CATEGORIES, CUSTOMERS, LINES, ORDERS, PRODUCTS
from tests.rows import at, collect_tuples, values, write_shop

JAN_5 = datetime(2026, 1, 5)
JAN_6 = datetime(2026, 1, 6)
FEB_1 = datetime(2026, 2, 1)

# (order_id, customer_id, status, ordered_at, product_id, quantity). The unit price is always 10.
SALES = [
    (1, 1, "paid", JAN_5, 1, 6),
    (2, 1, "shipped", JAN_6, 3, 3),
    (3, 1, "cancelled", FEB_1, 1, 50),
    (4, 2, "paid", JAN_5, 2, 8),
    (5, 3, "pending", JAN_6, 1, 7),
    (6, 4, "paid", FEB_1, 3, 7),
    (7, 5, "paid", FEB_1, 2, 4),
    (8, 6, "paid", FEB_1, 3, 4),
    (9, 7, "paid", FEB_1, 3, 1),
    (10, 8, "cancelled", JAN_5, 3, 10),
]

# Customer data is synthetic. Customer 9 has no orders, and order 11 has no lines.
SHOP = {
    CATEGORIES: [(1, "Books"), (2, "Tools"), (3, "Toys")],
    PRODUCTS: [
        (1, 1, "B-1", "Atlas", Decimal(30), at(0)),
        (2, 1, "B-2", "Map", Decimal(20), at(0)),
        (3, 2, "T-1", "Saw", Decimal(12), at(0)),
        (4, 1, "B-3", "Guide", Decimal(10), at(0)),
    ],
    CUSTOMERS: [
        (n, "A", "B", f"{n}@example.test", "Chile", JAN_5.date()) for n in range(1, 10)
    ],
    ORDERS: [*(sale[:4] for sale in SALES), (11, 2, "paid", FEB_1)],
    LINES: [(100 + sale[0], sale[0], *sale[4:], Decimal(10)) for sale in SALES],
}

# Reports with no guaranteed row order, mapped to (columns to compare, expected rows).
UNORDERED_CASES = {
    revenue.revenue_by_month: ((), [("2026-01", 240), ("2026-02", 160)]),
    customers.top_customers_with_ties: (("customer_id",), [(n,) for n in range(1, 7)]),
    customers.repeat_customers: ((), [(1, 3)]),
    customers.customers_with_cancellations: (("customer_id",), [(1,), (8,)]),
    customers.customers_without_orders: (("customer_id",), [(9,)]),
    products.products_above_category_mean: (("product_id",), [(1,)]),
    products.products_never_ordered: (("product_id",), [(4,)]),
    views.view_order_totals: (("order_id", "total"), [(3, 500)]),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("worked"), SHOP)


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"), {})


def test_average_order_value_excludes_cancelled_and_empty_orders(
    spark, shop, empty_shop
):
    assert values(revenue.average_order_value(spark, shop)) == [(8, 400, 50.0)]
    assert values(revenue.average_order_value(spark, empty_shop)) == [(0, None, None)]


def test_previous_order_value_includes_cancelled_orders(spark, shop):
    report = orders.previous_order_value(spark, shop).where("customer_id = 1")
    assert values(report, "order_id", "difference") == [(1, None), (2, -30), (3, 470)]


def test_category_price_list_ranks_products_by_price(spark, shop):
    price_list = products.category_price_list(spark, shop, category_id=1)
    assert collect_tuples(price_list, "position", "name") == [
        (1, "Guide"),
        (2, "Map"),
        (3, "Atlas"),
    ]
