"""Tests for constraint enforcement on inserts, updates, deletes and bulk loads."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmart.jobs.audit import ORDER_AUDIT
from shopmart.jobs.bulk_load import load_shop
from shopmart.jobs.deletes import delete_cascade, delete_rows, delete_set_null
from shopmart.jobs.statements import insert_rows, update_rows
from shopmart.operators.constraints import ConstraintViolation, enforce_constraints
from shopmart.schema.shop import (
    CATEGORIES,
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    refusals_of,
)
from shopmart.sources.shop import copy_missing_tables
from shopmart.sources.store import Store
from shopmart.sources.values import literal_rows
from tests.rows import TINY_SHOP, at, tiny_shop, values

NOON = datetime(2026, 3, 8, 12)


@pytest.fixture
def filled(spark, store):
    copy_missing_tables(tiny_shop(spark), store, *SHOP_TABLES)
    return store


def insert(store, table, **row):
    df = literal_rows(store.spark, table, [tuple(row.values())], list(row))
    return insert_rows(store, table, df, now=at(1))


def ids(store, table):
    return [row_id for (row_id,) in values(store.read(table), table.id)]


def test_insert_fills_omitted_columns_with_defaults_and_generated_ids(filled):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    insert(filled, ORDERS, customer_id=3, ordered_at=dst_gap_time)
    insert(
        filled, PRODUCTS, category_id=1, sku="B-2", name="Map", unit_price=Decimal(4)
    )
    assert values(filled.read(ORDERS))[-1] == (4, 3, "pending", dst_gap_time)
    assert values(filled.read(PRODUCTS))[-1] == (3, 1, "B-2", "Map", 4, at(1))


def test_insert_enforces_each_constraint_type(filled):
    line = {"order_id": 1, "product_id": 1, "unit_price": Decimal(1)}
    product = {"sku": "X", "name": "X", "unit_price": Decimal(1)}
    invalid_inserts = [
        ("category_id:parent", PRODUCTS, {**product, "category_id": 999}),
        ("name repeats", CATEGORIES, {"name": "Books"}),
        ("category_id repeats", CATEGORIES, {"category_id": 1, "name": "Toys"}),
        ("name:length", CATEGORIES, {"name": "x" * 101}),
        ("quantity:rule", LINES, {**line, "quantity": 0}),
        ("quantity:range", LINES, {**line, "quantity": 65_536}),
        ("quantity over 100", LINES, {**line, "quantity": 101}),
        (
            "status:enum",
            ORDERS,
            {"customer_id": 1, "status": "Paid", "ordered_at": NOON},
        ),
        ("status:null", ORDERS, {"customer_id": 1, "status": None, "ordered_at": NOON}),
    ]
    version = filled.version
    for reason, table, row in invalid_inserts:
        with pytest.raises(ConstraintViolation, match=reason):
            insert(filled, table, **row)
    assert filled.version == version


def test_deleted_ids_are_not_reused(filled):
    insert(filled, CATEGORIES, name="Garden")
    assert delete_rows(filled, CATEGORIES, F.col("name") == "Garden") == 1
    insert(filled, CATEGORIES, name="Toys")
    assert ids(filled, CATEGORIES) == [1, 2, 4]


def test_update_reads_old_values_and_counts_only_changed_rows(filled):
    swap_names = {"first_name": F.col("last_name"), "last_name": F.col("first_name")}
    assert update_rows(filled, CUSTOMERS, swap_names, F.col("first_name") == "Ona") == 1
    assert values(filled.read(CUSTOMERS))[0][:3] == (1, "Vell", "Ona")
    assert update_rows(filled, CUSTOMERS, {"country": F.lit("France")}) == 2
    version = filled.version
    assert update_rows(filled, CUSTOMERS, {"country": F.lit("France")}) == 0
    assert filled.version == version


def test_update_enforces_unique_and_foreign_key_constraints(filled):
    is_first_category = F.col("category_id") == 1
    with pytest.raises(ConstraintViolation, match="repeats"):
        update_rows(filled, CATEGORIES, {"name": F.lit("Tools")}, is_first_category)
    with pytest.raises(ConstraintViolation, match="still refers"):
        update_rows(filled, CATEGORIES, {"category_id": F.lit(7)}, is_first_category)


def test_status_update_and_audit_row_commit_atomically(filled, stopped_after_writing):
    set_cancelled = {"status": F.lit("cancelled")}
    with stopped_after_writing(ORDER_AUDIT):
        update_rows(filled, ORDERS, set_cancelled)
    assert values(Store(filled.spark, filled.root).read(ORDERS)) == TINY_SHOP[ORDERS]
    assert [
        update_rows(filled, ORDERS, set_cancelled, now=at(hour)) for hour in (1, 2)
    ] == [2, 0]
    audit_rows = values(
        filled.read(ORDER_AUDIT), "order_id", "old_status", "new_status", "changed_at"
    )
    assert audit_rows == [
        (1, "paid", "cancelled", at(1)),
        (2, "paid", "cancelled", at(1)),
    ]


def test_update_enforces_quantity_limit(filled):
    with pytest.raises(ConstraintViolation, match="quantity over 100"):
        update_rows(filled, LINES, {"quantity": F.col("quantity") + 96})
    assert update_rows(filled, LINES, {"quantity": F.col("quantity") + 95}) == 4


def test_delete_fails_when_child_table_is_missing(spark, store):
    copy_missing_tables(tiny_shop(spark), store, PRODUCTS)
    for delete in (delete_rows, delete_cascade):
        with pytest.raises(
            ConstraintViolation, match="shop_order_items .* is not stored"
        ):
            delete(store, PRODUCTS, F.col("product_id") == 1)
    assert ids(store, PRODUCTS) == [1, 2]


def test_delete_fails_atomically_when_any_row_is_referenced(filled):
    with pytest.raises(ConstraintViolation):
        delete_rows(filled, CUSTOMERS, F.col("customer_id") > 1)
    assert ids(filled, CUSTOMERS) == [1, 2, 3]
    assert delete_rows(filled, CUSTOMERS, F.col("customer_id") > 2) == 1
    assert delete_rows(filled, LINES) == 4
    assert (ids(filled, CUSTOMERS), ids(filled, LINES)) == ([1, 2], [])


def test_interrupted_cascade_leaves_no_orphans_and_succeeds_on_retry(
    filled, stopped_after_writing
):
    in_portugal = F.col("country") == "Portugal"
    with stopped_after_writing(ORDERS):
        delete_cascade(filled, CUSTOMERS, in_portugal)
    reopened = Store(filled.spark, filled.root)
    assert ids(reopened, LINES) == [10, 20, 30, 40]
    assert delete_cascade(reopened, CUSTOMERS, in_portugal).count() == 6
    assert [ids(reopened, table) for table in (CUSTOMERS, ORDERS, LINES)] == [
        [2, 3],
        [2],
        [30],
    ]


def test_delete_set_null_requires_nullable_foreign_key(filled):
    is_first_customer = F.col("customer_id") == 1
    with pytest.raises(ConstraintViolation, match="required"):
        delete_set_null(filled, CUSTOMERS, is_first_customer)
    nullable_orders = ORDERS.with_fields(ORDERS["customer_id"].optional())
    assert delete_set_null(filled, CUSTOMERS, is_first_customer, [nullable_orders]) == 1
    assert values(filled.read(ORDERS), "order_id", "customer_id") == [
        (1, None),
        (2, 2),
        (3, None),
    ]
    assert ids(filled, CUSTOMERS) == [2, 3]


def test_bulk_load_rejects_descendants_of_rejected_row(spark, store):
    shop = tiny_shop(spark, {CATEGORIES: [(1, "Books"), (2, "x" * 101)]})
    with pytest.raises(
        ConstraintViolation, match=r"^shop_categories.name:length in 1 rows$"
    ):
        enforce_constraints(SHOP_TABLES, shop.read)
    for _ in range(2):
        load_shop(shop, store)
    rejected_rows = values(store.read(refusals_of(LINES)), "order_item_id", "reason")
    assert rejected_rows == [(20, "product_id:parent"), (40, "product_id:parent")]
    assert ids(store, LINES) == [10, 30]
    enforce_constraints(SHOP_TABLES, store.read)


@pytest.mark.parametrize(
    ("row", "problem"), [((2, "Toys"), "repeated"), ((None, "Toys"), "null")]
)
def test_bulk_load_with_invalid_primary_key_writes_nothing(spark, store, row, problem):
    with pytest.raises(ConstraintViolation, match=problem):
        load_shop(tiny_shop(spark, {CATEGORIES: [*TINY_SHOP[CATEGORIES], row]}), store)
    assert store.version == 0


def test_bulk_load_keeps_first_duplicate_and_registers_tables_in_catalog(spark, store):
    shop = tiny_shop(
        spark, {CATEGORIES: [(3, "Books"), *TINY_SHOP[CATEGORIES]], LINES: []}
    )
    load_shop(shop, store, "outlet")
    assert values(store.read(refusals_of(CATEGORIES))) == [(3, "Books", "name:unique")]
    assert values(spark.table("outlet.shop_orders")) == TINY_SHOP[ORDERS]
    assert dict(spark.table("outlet.shop_order_items").dtypes) == LINES.types
    insert(Store(spark, store.root), CATEGORIES, name="Toys")
    assert values(spark.table("outlet.shop_categories")) == [
        *TINY_SHOP[CATEGORIES],
        (3, "Toys"),
    ]
