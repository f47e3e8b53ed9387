"""Copies of orders and products, partitioned and clustered for their most common filters."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.times import month_start, timestamp_ntz_literal
from shopmart.runtime.scratch import new_scratch_path
from shopmart.schema.shop import ORDERS
from shopmart.sources.layouts import write_clustered
from shopmart.sources.shop import open_shop


def write_orders_by_time(orders: DataFrame, path: str) -> DataFrame:
    """Write orders partitioned by month and sorted by order time.

    The date is stored too, because Parquet data skipping works on dates but not on TIMESTAMP_NTZ.
    """
    with_dates = orders.withColumns(
        {"month": month_start("ordered_at"), "day": F.to_date("ordered_at")}
    )
    return write_clustered(
        with_dates, path, ["month", "ordered_at", "order_id"], folder_levels=1
    )


def get_orders_between(
    clustered: DataFrame, after: datetime, before: datetime | None = None
) -> DataFrame:
    """Return the orders strictly between two wall-clock times from a copy clustered by time."""
    month = F.col("month")
    day = F.col("day")
    ordered_at = F.col("ordered_at")
    start = timestamp_ntz_literal(after)
    filtered = clustered.where(
        (month >= month_start(start)) & (day >= F.to_date(start)) & (ordered_at > start)
    )
    if before:
        end = timestamp_ntz_literal(before)
        filtered = filtered.where(
            (month <= month_start(end)) & (day <= F.to_date(end)) & (ordered_at < end)
        )
    return filtered.select(*ORDERS.columns)


def orders_time_layout(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    after: datetime = datetime(2026, 3, 1),
    before: datetime | None = None,
) -> DataFrame:
    """Write the orders clustered by time and query that copy for a time range."""
    path = target or new_scratch_path(spark, "orders-by-time")
    clustered = write_orders_by_time(open_shop(spark, source).orders, path)
    return get_orders_between(clustered, after, before)


def write_orders_by_customer(orders: DataFrame, path: str) -> DataFrame:
    """Write the three columns needed for a customer lookup, sorted by customer and status."""
    lookup_columns = ["customer_id", "status", "order_id"]
    return write_clustered(orders.select(*lookup_columns), path, lookup_columns)


def get_customer_orders(clustered: DataFrame, customer_id: int) -> DataFrame:
    """Return one customer's orders. The id is a bound parameter, never interpolated into SQL."""
    return clustered.sparkSession.sql(
        "SELECT order_id, customer_id, status FROM {orders} WHERE customer_id = :customer_id",
        args={"customer_id": customer_id},
        orders=clustered,
    )


def customer_orders_lookup(
    spark: SparkSession, source: str, target: str | None = None, customer_id: int = 1
) -> DataFrame:
    """Write a projection of the orders clustered by customer and look up one customer in it."""
    path = target or new_scratch_path(spark, "orders-by-customer")
    clustered = write_orders_by_customer(open_shop(spark, source).orders, path)
    return get_customer_orders(clustered, customer_id)


def write_products_by_price(products: DataFrame, path: str) -> DataFrame:
    """Write products partitioned by category and sorted by price."""
    cluster_columns = ["category_id", "unit_price", "product_id"]
    return write_clustered(products, path, cluster_columns, folder_levels=1)


def get_category_products(
    clustered: DataFrame, category_id: int, price_threshold: Decimal
) -> DataFrame:
    """Return one category's products priced strictly above `price_threshold`."""
    condition = (F.col("category_id") == category_id) & (
        F.col("unit_price") > price_threshold
    )
    return clustered.where(condition).select("product_id", "name", "unit_price")


def products_category_price_layout(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    category_id: int = 1,
    over: Decimal = Decimal("30.00"),
) -> DataFrame:
    """Write the products clustered by category and price, and filter that copy on both."""
    path = target or new_scratch_path(spark, "products-by-price")
    clustered = write_products_by_price(open_shop(spark, source).products, path)
    return get_category_products(clustered, category_id, over)
