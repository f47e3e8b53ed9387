"""Extract order lines joined to their parent tables: orders, customers, products and categories."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.conditions import first_matching_label, not_cancelled
from shopmart.functions.money import line_revenue
from shopmart.functions.times import date_key
from shopmart.operators.joins import (
    flag_parent_exists,
    prune_by_keys,
    prepare_for_skew_join,
    join_parent_flag,
)
from shopmart.runtime.scratch import packed, materialize, materialize_with_metrics
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import ORDERS
from shopmart.schema.star import ORPHAN_LINES
from shopmart.sources.shop import Shop, open_shop

LINE_ID = "order_item_id"


def lines_above(shop: Shop, watermark: int) -> DataFrame:
    return shop.lines.where(F.col(LINE_ID) > watermark)


def extract_denormalized_lines(shop: Shop, watermark: int = 0) -> DataFrame:
    """Denormalize the lines above the watermark, excluding orphans but keeping cancelled orders."""
    categories = shop.categories.withColumnRenamed("name", "category_name")
    products = shop.products.withColumnsRenamed(
        {"name": "product_name", "unit_price": "current_price"}
    )
    line_columns = [LINE_ID, "order_id", "quantity", "unit_price"]
    customer_columns = ["customer_id", "first_name", "last_name", "email", "country"]
    product_columns = [
        "product_id",
        "sku",
        "product_name",
        "current_price",
        "category_name",
    ]
    return (
        lines_above(shop, watermark)
        .join(products.join(categories, "category_id"), "product_id")
        .join(shop.orders.join(shop.customers, "customer_id"), "order_id")
        .select(
            *line_columns, "ordered_at", "status", *customer_columns, *product_columns
        )
    )


def sales_extract(spark: SparkSession, source: str, watermark: int = 0) -> DataFrame:
    """Return the lines above the watermark with order, customer, product and category columns."""
    return extract_denormalized_lines(open_shop(spark, source), watermark)


def _flag_customers(shop: Shop) -> DataFrame:
    customers = shop.customers.select("customer_id", F.lit(True).alias("has_customer"))
    orders = join_parent_flag(shop.orders, customers, "customer_id", "has_customer")
    return orders.withColumn("has_customer", F.col("has_customer").isNotNull())


def _flag_categories(shop: Shop, lines: DataFrame, with_category: bool) -> DataFrame:
    product_keys = shop.products.select("product_id", "category_id")
    products = flag_parent_exists(
        product_keys, shop.categories, "category_id", "has_category"
    )
    if with_category:
        return lines.join(products, "product_id", "left")
    return join_parent_flag(lines, products, "product_id", "has_category")


def resolve_lines(
    shop: Shop, lines: DataFrame, with_category: bool = True
) -> DataFrame:
    """Resolve each line's foreign keys, recording the first failed lookup in `missing_parent`.

    Names and emails are omitted: the dimensions fetch them once per key, which keeps them out of
    the largest table's shuffles. Lines are shuffled once for the join with orders, and again only
    if `with_category` is set, to look up `category_id`.
    """
    orders, lines = run_concurrently(
        lines.sparkSession,
        [
            partial(_flag_customers, shop),
            partial(_flag_categories, shop, lines, with_category),
        ],
    )
    has_customer = F.col("has_customer")
    has_category = F.col("has_category")
    missing_parent = first_matching_label(
        {
            "order": has_customer.isNull(),
            "customer": ~has_customer,
            "product": has_category.isNull(),
            "category": ~has_category,
        }
    )
    return (
        lines.join(orders, "order_id", "left")
        .withColumn("missing_parent", missing_parent)
        .drop("has_customer", "has_category")
    )


def _has_parents() -> Column:
    return F.col("missing_parent").isNull()


def _is_sale() -> Column:
    return _has_parents() & not_cancelled()


def select_sales(resolved_lines: DataFrame) -> DataFrame:
    """Filter out orphaned and cancelled lines and select the fact columns derived from a line."""
    category_columns = [F.col("category_id").alias("category_key")]
    return resolved_lines.where(_is_sale()).select(
        LINE_ID,
        "order_id",
        date_key("ordered_at").alias("date_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("product_id").alias("product_key"),
        *(category_columns if "category_id" in resolved_lines.columns else []),
        "quantity",
        "unit_price",
        line_revenue().alias("revenue"),
        "ordered_at",
    )


@dataclass(frozen=True)
class Batch:
    """Resolved lines and their counts, materialized so that every load step sees the same rows.

    `line_count` and `highest_id` cover all non-orphan lines, including cancelled ones.
    `deleted_ids` holds requested line ids that no longer exist in the source.
    """

    resolved: DataFrame
    line_count: int
    orphan_count: int
    sale_count: int
    lowest_sale_id: int | None
    highest_id: int | None
    deleted_ids: DataFrame | None = None

    @classmethod
    def of(cls, shop: Shop, lines: DataFrame, with_category: bool = True) -> Batch:
        resolved, metrics = materialize_with_metrics(
            resolve_lines(shop, lines, with_category),
            packed,
            line_count=F.count_if(_has_parents()),
            sale_count=F.count_if(_is_sale()),
            lowest_sale_id=F.min(F.when(_is_sale(), F.col(LINE_ID))),
            highest_id=F.max(F.when(_has_parents(), F.col(LINE_ID))),
        )
        orphan_count = metrics.pop("count") - metrics["line_count"]
        return cls(resolved, orphan_count=orphan_count, **metrics)

    @classmethod
    def of_few(cls, shop: Shop, lines: DataFrame, with_category: bool = True) -> Batch:
        """Build a batch from a small subset of lines, pruning unrelated orders before the joins."""
        lines = materialize(lines, packed)
        orders = prepare_for_skew_join(
            prune_by_keys(shop.orders, lines.select("order_id")), "order_id"
        )
        return cls.of(shop.replacing({ORDERS: orders}), lines, with_category)

    def with_deleted(self, line_ids: DataFrame) -> Batch:
        return replace(self, deleted_ids=materialize(line_ids))

    @property
    def sales(self) -> DataFrame:
        return select_sales(self.resolved)

    @property
    def orphans(self) -> DataFrame:
        return self.resolved.where(~_has_parents()).select(*ORPHAN_LINES.columns)

    @property
    def settled_ids(self) -> DataFrame:
        """Ids of non-orphan lines: those that have all their parents or were deleted."""
        matched_ids = self.resolved.where(_has_parents()).select(LINE_ID)
        return (
            matched_ids
            if self.deleted_ids is None
            else matched_ids.union(self.deleted_ids)
        )
