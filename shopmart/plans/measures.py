"""Aggregations shared by several reports.

Order lines are pre-aggregated by join key before each join. The join then sees one row per key,
which avoids skew from best sellers and bulk orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.conditions import not_cancelled
from shopmart.functions.money import line_amount, total
from shopmart.sources.shop import Shop


def sold_orders(shop: Shop) -> DataFrame:
    return shop.orders.where(not_cancelled())


def sold_lines(shop: Shop) -> DataFrame:
    """Return the lines whose order exists and is not cancelled."""
    return shop.lines.join(sold_orders(shop), "order_id", "left_semi")


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `total` and `line_count` to each order, dropping orders without lines."""
    totals = lines.groupBy("order_id").agg(
        total(line_amount()).alias("total"), F.count("*").alias("line_count")
    )
    return orders.join(totals, "order_id")


def product_revenue(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the id, name and `revenue` at the prices paid for each product with order lines."""
    revenue = lines.groupBy("product_id").agg(total(line_amount()).alias("revenue"))
    return products.select("product_id", "name").join(revenue, "product_id")


def customer_spend(shop: Shop) -> DataFrame:
    """Return the id, names and `total_spent` of each customer with a non-cancelled order line."""
    spend = (
        order_totals(sold_orders(shop), shop.lines)
        .groupBy("customer_id")
        .agg(total("total").alias("total_spent"))
    )
    customer_names = shop.customers.select("customer_id", "first_name", "last_name")
    return customer_names.join(spend, "customer_id")


def daily_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `line_count` and `daily_revenue` per `day` with sales, excluding cancelled orders."""
    return (
        order_totals(orders.where(not_cancelled()), lines)
        .groupBy(F.to_date("ordered_at").alias("day"))
        .agg(
            F.sum("line_count").alias("line_count"),
            total("total").alias("daily_revenue"),
        )
    )
