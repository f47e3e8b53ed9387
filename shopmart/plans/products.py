"""Reports on the product catalog and pricing."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import checked_cast, line_amount, total
from shopmart.operators.changes import get_latest_per_key
from shopmart.operators.joins import join_aggregate, anti_join
from shopmart.operators.sequences import numbered
from shopmart.plans.measures import sold_lines
from shopmart.sources.shop import open_shop


def products_over_price(
    spark: SparkSession, source: str, price: Decimal = Decimal("50.00")
) -> DataFrame:
    """Return the name and current price of each product priced strictly above `price`."""
    products = open_shop(spark, source).products
    return products.where(F.col("unit_price") > price).select("name", "unit_price")


def category_price_list(
    spark: SparkSession, source: str, category_id: int | None = None
) -> DataFrame:
    """Number the products in each category by ascending price, breaking ties by lowest id.

    Pass `category_id` to list a single category.
    """
    products = open_shop(spark, source).products
    if category_id is not None:
        products = products.where(F.col("category_id") == category_id)
    return (
        numbered(products, "position", ["unit_price", "product_id"], key="category_id")
        .select("product_id", "category_id", "position", "name", "unit_price")
        .orderBy("category_id", "position")
    )


def products_never_ordered(spark: SparkSession, source: str) -> DataFrame:
    """Return products that do not appear in any order, including cancelled ones."""
    shop = open_shop(spark, source)
    products = shop.products.select("product_id", "sku", "name")
    return anti_join(products, shop.lines.select("product_id").distinct())


def products_above_category_mean(spark: SparkSession, source: str) -> DataFrame:
    """Return products priced above their category's mean.

    Compares price * count with the sum to avoid rounding the mean.
    """
    products = open_shop(spark, source).products
    category_stats = products.groupBy("category_id").agg(
        F.count("*").alias("product_count"), F.sum("unit_price").alias("price_sum")
    )
    return (
        join_aggregate(products, category_stats, "category_id")
        .where(F.col("unit_price") * F.col("product_count") > F.col("price_sum"))
        .select("product_id", "category_id", "name", "unit_price")
    )


def priciest_per_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the most expensive product in each category, breaking ties by lowest id."""
    shop = open_shop(spark, source)
    products = shop.products.select(
        "category_id", "product_id", F.col("name").alias("product_name"), "unit_price"
    )
    most_expensive = get_latest_per_key(
        products, "category_id", F.struct("unit_price", -F.col("product_id"))
    )
    return shop.categories.withColumnRenamed("name", "category_name").join(
        most_expensive, "category_id"
    )


def paid_versus_current_price(spark: SparkSession, source: str) -> DataFrame:
    """Compare each sold product's revenue at the prices paid with revenue at its current price."""
    shop = open_shop(spark, source)
    prices = shop.products.select(
        "product_id", F.col("unit_price").alias("current_price")
    )
    sales_by_price = (
        sold_lines(shop)
        .groupBy("product_id", "unit_price")
        .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines"))
    )
    paid_price = F.col("unit_price")
    current_price = F.col("current_price")
    line_count = F.col("lines")
    return (
        sales_by_price.join(prices, "product_id")
        .groupBy("product_id", "current_price")
        .agg(
            F.sum("quantity").alias("units"),
            total(line_amount()).alias("paid_revenue"),
            checked_cast(F.sum("quantity") * current_price).alias("current_revenue"),
            F.sum(F.when(paid_price < current_price, line_count).otherwise(0)).alias(
                "lines_below"
            ),
            F.sum(F.when(paid_price > current_price, line_count).otherwise(0)).alias(
                "lines_above"
            ),
        )
    )
