"""Per-category quantity limits, learned from past sales, that tighten the global QUANTITY_GUARD."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.operators.changes import get_distinct_inserts
from shopmart.plans.measures import sold_lines
from shopmart.schema.shop import LINE_CHANGES, QUANTITY_GUARD
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.store import Store

QUANTITY_LIMITS = Table(
    "quantity_limits", (Field("category_id", "bigint"), Field("quantity_limit", "int"))
)


def learn_limits(shop: Shop, percentile: int = 99, min_lines: int = 100) -> DataFrame:
    """Compute the given percentile of sold line quantities per category, capped at QUANTITY_GUARD.

    The percentile is exact. It is computed from a histogram with all quantities above the cap in
    one bucket, so each window partition has about a hundred rows. Categories with fewer than
    `min_lines` sold lines are omitted.
    """
    histogram = (
        sold_lines(shop)
        .join(shop.products.select("product_id", "category_id"), "product_id")
        .groupBy(
            "category_id", F.least("quantity", F.lit(QUANTITY_GUARD)).alias("quantity")
        )
        .count()
    )
    category_window = Window.partitionBy("category_id")
    return (
        histogram.withColumn(
            "within", F.sum("count").over(category_window.orderBy("quantity"))
        )
        .withColumn("lines", F.sum("count").over(category_window))
        .where(
            (F.col("lines") >= min_lines)
            & (F.col("within") * 100 >= F.col("lines") * percentile)
        )
        .groupBy("category_id")
        .agg(F.min("quantity").alias("quantity_limit"))
    )


def flag_quantities(
    lines: DataFrame, products: DataFrame, limits: DataFrame
) -> DataFrame:
    """Add `category_id`, `quantity_limit` and `flagged`. The limit defaults to QUANTITY_GUARD."""
    return (
        lines.join(products.select("product_id", "category_id"), "product_id", "left")
        .join(limits, "category_id", "left")
        .fillna({"quantity_limit": QUANTITY_GUARD})
        .withColumn("flagged", F.col("quantity") > F.col("quantity_limit"))
    )


def learned_quantity_limits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Learn and store the limits, then check each line inserted by the change feed against them."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    with store.transaction() as txn:
        txn.replace(QUANTITY_LIMITS, learn_limits(shop))
    new_lines = get_distinct_inserts(
        shop.read(LINE_CHANGES), "order_item_id", "product_id", "quantity"
    )
    return flag_quantities(
        new_lines, shop.products, store.read(QUANTITY_LIMITS)
    ).select(
        "change_id",
        "order_item_id",
        "category_id",
        "quantity",
        "quantity_limit",
        "flagged",
    )
