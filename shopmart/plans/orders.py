"""Reports on orders and order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.money import checked_cast
from shopmart.functions.times import timestamp_ntz_literal
from shopmart.operators.joins import anti_join
from shopmart.operators.sequences import SlicedWindow, lag
from shopmart.plans.measures import order_totals
from shopmart.runtime.scratch import materialize
from shopmart.sources.shop import open_shop


def cancelled_orders(
    spark: SparkSession, source: str, status: str = "cancelled"
) -> DataFrame:
    """Return all orders whose status exactly matches `status`."""
    return open_shop(spark, source).orders.where(F.col("status") == status)


def orders_in_year(spark: SparkSession, source: str, year: int = 2026) -> DataFrame:
    """Return all orders placed in the given calendar year.

    Uses a range filter because it supports predicate pushdown, unlike `year(ordered_at)`.
    """
    ordered_at = F.col("ordered_at")
    start = timestamp_ntz_literal(date(year, 1, 1))
    end = timestamp_ntz_literal(date(year + 1, 1, 1))
    return open_shop(spark, source).orders.where(
        (ordered_at >= start) & (ordered_at < end)
    )


def recent_orders(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the `count` most recent orders, newest first, breaking ties by highest id."""
    orders = open_shop(spark, source).orders
    sort_order = [F.desc("ordered_at"), F.desc("order_id")]
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    latest_orders = orders.orderBy(*sort_order).limit(count)
    return latest_orders.select(position, *orders.columns).orderBy("position")


def order_items_preview(
    spark: SparkSession, source: str, count: int = 100
) -> DataFrame:
    """Return up to `count` arbitrary order lines without a full table scan."""
    return open_shop(spark, source).lines.limit(count)


def orders_with_customer_name(spark: SparkSession, source: str) -> DataFrame:
    """Return each order with its status and the customer's full name."""
    shop = open_shop(spark, source)
    full_name = F.concat_ws(" ", "first_name", "last_name").alias("full_name")
    customer_names = shop.customers.select("customer_id", full_name)
    return shop.orders.join(customer_names, "customer_id").select(
        "order_id", "full_name", "status"
    )


def orders_without_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with no lines. These appear in order counts but not in any total."""
    shop = open_shop(spark, source)
    return anti_join(shop.orders, shop.lines.select("order_id").distinct())


def order_line_detail(
    spark: SparkSession, source: str, order_id: int | None = None
) -> DataFrame:
    """Return product name, quantity and price paid per line, optionally filtered by `order_id`."""
    shop = open_shop(spark, source)
    orders = (
        shop.orders
        if order_id is None
        else shop.orders.where(F.col("order_id") == order_id)
    )
    product_names = shop.products.select(
        "product_id", F.col("name").alias("product_name")
    )
    return (
        shop.lines.join(orders, "order_id", "left_semi")
        .join(product_names, "product_id")
        .select("order_item_id", "order_id", "product_name", "quantity", "unit_price")
    )


def _window_by_customer(orders: DataFrame) -> SlicedWindow:
    return SlicedWindow.of(orders, ["ordered_at", "order_id"], key="customer_id")


def previous_order_time(spark: SparkSession, source: str) -> DataFrame:
    """Return each order with the customer's previous order time, or null for their first order."""
    orders = open_shop(spark, source).orders.select(
        "order_id", "customer_id", "ordered_at"
    )
    return (
        _window_by_customer(orders)
        .scan(previous_order_at=lag(F.col("ordered_at")))
        .rows
    )


def previous_order_value(spark: SparkSession, source: str) -> DataFrame:
    """Compare each order's total with the customer's previous order total.

    Includes cancelled orders and excludes orders without lines.
    """
    shop = open_shop(spark, source)
    totals = materialize(
        order_totals(shop.orders, shop.lines).drop("status", "line_count")
    )
    with_previous_total = (
        _window_by_customer(totals).scan(previous_total=lag(F.col("total"))).rows
    )
    return with_previous_total.withColumn(
        "difference", checked_cast(F.col("total") - F.col("previous_total"))
    )
