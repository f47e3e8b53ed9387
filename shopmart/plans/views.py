"""Temporary views and a SQL UDF for querying the shop in SQL. Nothing is materialized."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopmart.plans.measures import order_totals, product_revenue
from shopmart.schema.shop import SHOP_TABLES
from shopmart.sources.shop import Shop, open_shop

# Spark decorrelates the per-row subquery into one aggregate and one join.
_ORDER_COUNT_ROUTINE = """
    CREATE OR REPLACE TEMPORARY FUNCTION customer_order_count(wanted_id BIGINT)
    RETURNS BIGINT
    RETURN SELECT count(*) FROM order_customers WHERE order_customers.customer_id = wanted_id
"""


def define_order_totals(shop: Shop) -> None:
    """Create the `order_totals` view: the total of each order with lines, even if cancelled."""
    totals = order_totals(shop.orders, shop.lines)
    totals.select("order_id", "customer_id", "status", "total").createOrReplaceTempView(
        "order_totals"
    )


def define_product_revenue(shop: Shop) -> None:
    """Create the `product_revenue` view: the revenue of each product with order lines."""
    product_revenue(shop.products, shop.lines).createOrReplaceTempView(
        "product_revenue"
    )


def define_order_count(shop: Shop) -> None:
    """Create the SQL UDF `customer_order_count(id)`, which returns 0 if there are no orders."""
    shop.orders.select("order_id", "customer_id").createOrReplaceTempView(
        "order_customers"
    )
    shop.orders.sparkSession.sql(_ORDER_COUNT_ROUTINE)


def register_sql_objects(shop: Shop) -> None:
    """Register the five shop tables, both views and the SQL UDF in the session."""
    for table in SHOP_TABLES:
        shop.read(table).createOrReplaceTempView(table.name)
    define_order_totals(shop)
    define_product_revenue(shop)
    define_order_count(shop)


def view_order_totals(
    spark: SparkSession, source: str, over: Decimal = Decimal(100)
) -> DataFrame:
    """Query the `order_totals` view for totals strictly greater than `over`."""
    define_order_totals(open_shop(spark, source))
    return spark.sql(
        "SELECT * FROM order_totals WHERE total > :least", args={"least": over}
    )


def view_product_revenue(
    spark: SparkSession, source: str, over: Decimal = Decimal(200)
) -> DataFrame:
    """Query the `product_revenue` view for revenue strictly greater than `over`."""
    define_product_revenue(open_shop(spark, source))
    return spark.sql(
        "SELECT * FROM product_revenue WHERE revenue > :least", args={"least": over}
    )


def routine_order_count(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's order count using the `customer_order_count` SQL UDF."""
    shop = open_shop(spark, source)
    define_order_count(shop)
    return shop.customers.selectExpr(
        "customer_id", "customer_order_count(customer_id) AS order_count"
    )
