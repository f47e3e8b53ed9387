"""Tests for watermark-based incremental warehouse loads and corrections."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shopmart.operators.constraints import enforce_constraints
from shopmart.schema.shop import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    LINE_CHANGES,
    LINES,
    ORDERS,
    PRODUCT_CHANGES,
)
from shopmart.schema.star import CONTROL, DIM_PRODUCT, ORPHAN_LINES
from shopmart.sources.writes import UpsertResult
from shopmart.warehouse.corrections import correct_warehouse, detect_fact_drift
from shopmart.warehouse.load import load_warehouse, read_watermark, set_watermark
from shopmart.warehouse.star import CATEGORY_STAR
from tests.rows import TINY_SHOP, at, make_change, tiny_shop, values


def shop_with_first_lines(spark, line_count):
    return tiny_shop(spark, {LINES: TINY_SHOP[LINES][:line_count]})


def test_price_change_updates_no_facts_and_late_arriving_customer_backfills_facts(
    spark, store
):
    overrides = {
        CUSTOMERS: TINY_SHOP[CUSTOMERS][:1],
        CUSTOMER_CHANGES: [make_change(1, "insert", *TINY_SHOP[CUSTOMERS][1])],
        PRODUCT_CHANGES: [make_change(1, "update", 2, 2, "T-1", "Saw", Decimal(99))],
    }
    shop = tiny_shop(spark, overrides)
    load_warehouse(shop, store)
    assert values(store.read(ORPHAN_LINES)) == [(30, 2, 1, "customer")]
    assert correct_warehouse(shop, store) == UpsertResult(inserted=1)
    assert values(store.read(DIM_PRODUCT), "product_key", "current_price") == [
        (1, 30),
        (2, 99),
    ]
    assert store.is_empty(ORPHAN_LINES)


def test_cancelled_lines_only_advance_watermark_and_empty_load_is_noop(spark, store):
    load_warehouse(shop_with_first_lines(spark, 3), store)
    set_watermark(store, 7, job="another")
    before = dict(store.tables)
    load_warehouse(tiny_shop(spark), store)
    assert [name for name in before if store.tables[name] != before[name]] == [
        CONTROL.name
    ]
    watermarks = values(store.read(CONTROL), "job_name", "last_watermark")
    assert watermarks == [("another", 7), ("sales", 40)]
    version = store.version
    load_warehouse(tiny_shop(spark), store)
    assert store.version == version


def test_revenue_overflow_fails_load_before_watermark_advances(spark, store):
    shop = tiny_shop(spark, {LINES: [(10, 1, 1, 65_535, Decimal(99_999_999))]})
    with pytest.raises(PySparkException, match="too large"):
        load_warehouse(shop, store)
    assert read_watermark(store) == 0


def test_category_star_satisfies_constraints_and_rejects_default_schema_load(
    spark, store
):
    load_warehouse(shop_with_first_lines(spark, 2), store, star=CATEGORY_STAR)
    enforce_constraints([*CATEGORY_STAR.dimensions, CATEGORY_STAR.facts], store.read)
    with pytest.raises(TypeError, match="another kind of star"):
        load_warehouse(tiny_shop(spark), store)
