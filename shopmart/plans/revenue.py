"""Revenue, buyer and order value reports computed directly from the shop tables.

Reports by category and by product include cancelled orders. Those by time and by order do not.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.money import checked_cast, line_amount, total
from shopmart.functions.times import month_label, month_start
from shopmart.operators.profiling import distinct_sketch
from shopmart.operators.sequences import numbered
from shopmart.plans.measures import (
    daily_revenue,
    order_totals,
    product_revenue,
    sold_orders,
)
from shopmart.runtime.scratch import materialize
from shopmart.sources.shop import Shop, open_shop

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def revenue_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per category name in descending order."""
    shop = open_shop(spark, source)
    return (
        shop.lines.groupBy("product_id")
        .agg(total(line_amount()).alias("revenue"))
        .join(shop.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(total("revenue").alias("revenue"))
        .join(shop.categories, "category_id")
        .groupBy(F.col("name").alias("category_name"))
        .agg(total("revenue").alias("revenue"))
        .orderBy(F.desc("revenue"), "category_name")
    )


def revenue_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by descending revenue, starting at 1 and breaking ties by lowest id."""
    shop = open_shop(spark, source)
    revenue = materialize(product_revenue(shop.products, shop.lines))
    return numbered(revenue, "position", [-F.col("revenue"), "product_id"]).orderBy(
        "position"
    )


def _sold_totals(shop: Shop) -> DataFrame:
    return order_totals(sold_orders(shop), shop.lines).withColumn(
        "month", month_start("ordered_at")
    )


def revenue_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per calendar month, labelled YYYY-MM."""
    by_month = _sold_totals(open_shop(spark, source)).groupBy("month")
    return by_month.agg(total("total").alias("revenue")).withColumn(
        "month", month_label("month")
    )


def with_running_total(daily_totals: DataFrame) -> DataFrame:
    """Add the cumulative sum of `daily_revenue`. The unpartitioned window has one row per day."""
    window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_totals.withColumn(
        "running_total", checked_cast(F.sum("daily_revenue").over(window))
    )


def running_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return the revenue and running total for each day with sales."""
    shop = open_shop(spark, source)
    daily_totals = daily_revenue(shop.orders, shop.lines).drop("line_count")
    return with_running_total(daily_totals).orderBy("day")


def average_order_value(spark: SparkSession, source: str) -> DataFrame:
    """Return one row with the count, revenue and average value of orders that have lines."""
    summary = _sold_totals(open_shop(spark, source)).agg(
        F.count("*").alias("order_count"), total("total").alias("revenue")
    )
    mean = F.try_divide(F.col("revenue").cast("double"), "order_count")
    return summary.withColumn("average_order_value", mean)


def order_value_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate median and upper quantiles of order value per month.

    A few wholesale orders distort the mean. The sketch is built before the shuffle, so high-volume
    months do not cause skew.
    """
    estimates = F.percentile_approx(
        "total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _sold_totals(open_shop(spark, source))
        .groupBy("month")
        .agg(F.count("*").alias("order_count"), estimates.alias("estimates"))
        .select(
            month_label("month").alias("month"),
            "order_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def _purchases(shop: Shop) -> DataFrame:
    """Enrich each order line with its product category, customer and order time."""
    return (
        shop.lines.select("order_id", "product_id")
        .join(shop.products.select("product_id", "category_id"), "product_id")
        .join(shop.orders, "order_id")
    )


def buyers_per_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact distinct buyer count per category, or 0 for a category with no buyers."""
    shop = open_shop(spark, source)
    buyers = (
        _purchases(shop)
        .groupBy("category_id")
        .agg(F.count_distinct("customer_id").alias("n"))
    )
    return shop.categories.join(buyers, "category_id", "left").select(
        "category_id",
        F.col("name").alias("category_name"),
        F.coalesce("n", F.lit(0)).alias("buyers"),
    )


def buyers_per_category_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct buyers per category, for each month and for the period 'all'.

    The monthly HLL sketches are merged for 'all', so the order lines are scanned only once.
    """
    monthly_sketches = (
        _purchases(open_shop(spark, source))
        .groupBy("category_id", month_start("ordered_at").alias("month"))
        .agg(
            F.count("*").alias("lines"), distinct_sketch("customer_id").alias("buyers")
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month_label("month"), F.lit("all")))
        )
        .groupBy("category_id", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )
