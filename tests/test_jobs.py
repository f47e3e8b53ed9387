"""Tests for write jobs: rejected records, failure recovery, retries and late-arriving changes."""

from datetime import datetime
from decimal import Decimal

import pytest

from shopmart.jobs.audit import (
    ORDER_AUDIT,
    ROLLED_BACK_TRANSACTIONS,
    apply_order_transactions,
    audit_bulk_change,
)
from shopmart.jobs.backup import back_up, restore, restore_as_of, verify
from shopmart.jobs.catalog import CATALOG, REJECTED_PRICES, merge_price_list
from shopmart.jobs.history import CUSTOMER_HISTORY
from shopmart.jobs.intake import REJECTED_SIGN_UPS, sign_up_customers
from shopmart.jobs.replication import get_positions_table, replicate
from shopmart.jobs.totals import (
    ORDER_TOTALS,
    PRODUCT_TOTALS,
    apply_line_changes,
    initialize_order_totals,
    initialize_product_totals,
)
from shopmart.schema.shop import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    LINE_CHANGES,
    LINES,
    ORDER_CHANGES,
    ORDERS,
    PRODUCTS,
    STAGED_CUSTOMERS,
    STAGED_LINES,
    STAGED_PRODUCTS,
)
from shopmart.sources.shop import copy_missing_tables
from shopmart.sources.store import Store
from tests.rows import TINY_SHOP, at, make_change, make_df, tiny_shop, values

NOON = datetime(2026, 10, 1, 12)


@pytest.fixture
def shop(spark):
    return tiny_shop(spark)


def run_and_assert_idempotent(store, job):
    """Run a job twice and assert that the second run writes nothing."""
    job()
    version = store.version
    job()
    assert store.version == version


def make_staged_lines(spark, *lines):
    """Build staged order lines from (request ID, checkout ID, product ID, quantity) tuples."""
    rows = [
        (n, at(n), checkout_id, 1, "DEFAULT", str(NOON), *rest)
        for n, checkout_id, *rest in lines
    ]
    return make_df(spark, STAGED_LINES, rows)


def test_rejected_sign_up_does_not_reserve_email(spark, shop, store):
    # These sign-up requests are synthetic.
    def make_request(request_id, signup_date):
        return (request_id, at(0), "Ida", "", "ida@example.test", "Chile", signup_date)

    rows = [
        make_request(1, "2026-02-30"),
        make_request(2, "2026-02-03"),
        make_request(3, "2026-02-04"),
    ]
    copy_missing_tables(shop, store, CUSTOMERS)
    run_and_assert_idempotent(
        store,
        lambda: sign_up_customers(store, make_df(spark, STAGED_CUSTOMERS, rows * 2)),
    )
    rejected_rows = values(store.read(REJECTED_SIGN_UPS), "request_id", "reason")
    assert rejected_rows == [(1, "bad_date"), (3, "duplicate")]
    assert values(store.read(CUSTOMERS), "customer_id", "email")[3:] == [
        (4, "ida@example.test")
    ]


def test_price_list_merge_updates_timestamp_only_for_changed_rows(spark, shop, store):
    price_rows = [
        (1, "B-1", "Atlas", "30.0"),
        (2, "T-1", "Saw", "14"),
        (2, "T-1", "Saw", "-1"),
    ]
    staged_df = make_df(
        spark, STAGED_PRODUCTS, [(n, at(0), *row) for n, row in enumerate(price_rows)]
    )
    copy_missing_tables(shop, store, PRODUCTS)
    run_times = iter([at(1), at(2)])
    run_and_assert_idempotent(
        store,
        lambda: merge_price_list(store, staged_df, shop.categories, next(run_times)),
    )
    catalog_rows = values(
        store.read(CATALOG), "product_id", "unit_price", "created_at", "touched_at"
    )
    assert catalog_rows == [(1, 30, at(-900), None), (2, 14, at(-900), at(1))]
    assert values(store.read(REJECTED_PRICES), "unit_price", "reason") == [
        ("-1", "bad_price")
    ]


def test_orders_and_audit_rows_commit_atomically(
    spark, shop, store, stopped_after_writing
):
    rows = [
        make_change(1, "update", 70, 1, 1, "cancelled", NOON),
        make_change(2, "insert", 70, 9, 404, "paid", NOON),
        make_change(3, "update", 71, 1, 1, "shipped", NOON),
        make_change(4, "delete", 71, 2, 404, "paid", NOON),
    ]
    changes_df = make_df(spark, ORDER_CHANGES, rows)
    copy_missing_tables(shop, store, ORDERS)
    with stopped_after_writing(ORDER_AUDIT):
        apply_order_transactions(store, shop, changes_df)
    assert values(Store(spark, store.root).read(ORDERS)) == TINY_SHOP[ORDERS]
    run_and_assert_idempotent(
        store, lambda: apply_order_transactions(store, shop, changes_df)
    )
    assert values(store.read(ORDERS), "order_id", "status") == [
        (1, "shipped"),
        (3, "cancelled"),
    ]
    assert values(store.read(ORDER_AUDIT)) == [
        (1, 3, 71, 1, "paid", "shipped", at(3), None)
    ]
    assert values(store.read(ROLLED_BACK_TRANSACTIONS)) == [(70, "customer_id:parent")]


@pytest.mark.usefixtures("finely_cut")
def test_late_changes_produce_same_audit_as_single_batch(spark, shop, store):
    early_changes = [
        make_change(2, "update", 71, 1, 1, "cancelled", NOON),
        make_change(4, "update", 73, 2, 2, "shipped", NOON),
        make_change(5, "update", 74, 3, 1, "paid", NOON),
    ]
    late_changes = [
        make_change(1, "update", 70, 1, 1, "shipped", NOON),
        make_change(3, "update", 72, 2, 2, "shipped", NOON),
        make_change(6, "insert", 74, 9, 404, "paid", NOON),
    ]
    copy_missing_tables(shop, store, ORDERS)
    for rows in (early_changes, late_changes + early_changes):
        apply_order_transactions(store, shop, make_df(spark, ORDER_CHANGES, rows))
    audit_rows = values(
        store.read(ORDER_AUDIT), "change_id", "old_status", "new_status"
    )
    assert audit_rows == [
        (1, "paid", "shipped"),
        (2, "shipped", "cancelled"),
        (3, "paid", "shipped"),
    ]
    assert values(store.read(ORDERS)) == [
        (1, 1, "cancelled", NOON),
        (2, 2, "shipped", NOON),
        TINY_SHOP[ORDERS][2],
    ]


def test_bulk_change_keeps_one_audit_row_per_order(spark, shop, store):
    def run_audit(*statuses):
        updated_df = make_df(
            spark,
            ORDERS,
            [(n, 1, status, NOON) for n, status in enumerate(statuses, 1)],
        )
        return audit_bulk_change(store, "dispatch", shop.orders, updated_df)

    run_and_assert_idempotent(store, lambda: run_audit("shipped", "shipped"))
    assert run_audit("shipped", "cancelled") == 1
    audit_rows = values(store.read(ORDER_AUDIT), "audit_id", "order_id", "new_status")
    assert audit_rows == [(1, 1, "shipped"), (3, 2, "cancelled")]


@pytest.mark.usefixtures("finely_cut")
def test_stale_changes_do_not_override_newer_updates_or_deletes(spark, shop, store):
    def make_line_change(change_id, op, line_id, quantity):
        return make_change(change_id, op, line_id, 1, 1, quantity, Decimal(1))

    newer = [
        make_line_change(5, "update", 10, 5),
        make_line_change(6, "delete", 20, 1),
        make_line_change(7, "delete", 30, 1),
    ]
    older = [
        make_line_change(1, "update", 10, 9),
        make_line_change(2, "update", 20, 9),
        make_line_change(8, "insert", 30, 8),
    ]
    copy_missing_tables(shop, store, LINES)
    for batch in (newer, older, newer):
        with store.transaction() as txn:
            replicate(txn, LINES, make_df(spark, LINE_CHANGES, batch))
    assert values(store.read(LINES), "order_item_id", "quantity") == [
        (10, 5),
        (30, 8),
        (40, 5),
    ]
    assert values(store.read(get_positions_table(LINES))) == [(10, 5), (20, 6), (30, 8)]


def test_totals_reflect_reassigned_and_deleted_lines(spark, shop, store):
    rows = [
        make_change(1, "update", 20, 2, 1, 3, Decimal(10)),
        make_change(2, "delete", 40),
    ]
    copy_missing_tables(shop, store, LINES)
    initialize_order_totals(store, shop.orders)
    initialize_product_totals(store)
    run_and_assert_idempotent(
        store, lambda: apply_line_changes(store, make_df(spark, LINE_CHANGES, rows))
    )
    totals = values(store.read(ORDER_TOTALS), "order_id", "total_amount", "line_count")
    assert totals == [(1, 50, 1), (2, 60, 2), (3, 0, 0)]
    assert values(store.read(PRODUCT_TOTALS)) == [(1, 3, 6, 110)]


def test_noop_change_creates_version_when_late_change_precedes_it(spark, shop, store):
    def merge_country_change(change_id, country):
        row = make_change(change_id, "update", *TINY_SHOP[CUSTOMERS][0][:4], country)
        with store.transaction() as txn:
            CUSTOMER_HISTORY.start(txn, shop.customers)
            CUSTOMER_HISTORY.merge(txn, make_df(spark, CUSTOMER_CHANGES, [row]))

    def read_versions():
        history_df = store.read(CUSTOMER_HISTORY.table).where("customer_id = 1")
        return values(history_df, "version_no", "country", "valid_from", "valid_to")

    merge_country_change(5, "Portugal")
    assert read_versions() == [(1, "Portugal", None, None)]
    run_and_assert_idempotent(store, lambda: merge_country_change(2, "Spain"))
    assert read_versions() == [
        (1, "Portugal", None, at(2)),
        (2, "Spain", at(2), at(5)),
        (3, "Portugal", at(5), None),
    ]


def test_restore_replaces_tables_that_fail_verification(spark, shop, store):
    def count_differing_rows():
        return dict(
            values(verify(shop, store, [LINES]), "table_name", "differing_rows")
        )

    backup = Store(spark)
    back_up(shop, backup, [LINES])
    copy_missing_tables(
        tiny_shop(spark, {LINES: TINY_SHOP[LINES][1:] * 2}), store, LINES
    )
    assert count_differing_rows() == {LINES.name: 4}
    restore(Store(spark, backup.root), store)
    assert count_differing_rows() == {LINES.name: 0}


def test_restore_raises_on_missing_backup(spark, shop, store):
    with pytest.raises(FileNotFoundError):
        restore(Store(spark), store)
    with pytest.raises(FileNotFoundError):
        restore_as_of(Store(spark), ORDERS, shop.read(ORDER_CHANGES), at(1), store)
