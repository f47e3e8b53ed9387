"""Reports on customers, their order activity and their spend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.operators.joins import semi_join, anti_join, outer_join
from shopmart.operators.sequences import with_ranks
from shopmart.plans.measures import customer_spend
from shopmart.runtime.scratch import materialize
from shopmart.schema.shop import CUSTOMER_CHANGES, STAGED_CUSTOMERS
from shopmart.sources.shop import open_shop


def customer_count(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of registered customers as a single row."""
    return open_shop(spark, source).customers.agg(F.count("*").alias("customers"))


def customer_emails_by_country(
    spark: SparkSession, source: str, countries: Sequence[str] = ("Germany", "France")
) -> DataFrame:
    """Return the emails of customers whose country exactly matches one of `countries`."""
    customers = open_shop(spark, source).customers
    return customers.where(F.col("country").isin(*countries)).select(
        "customer_id", "email"
    )


def customer_email_union(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's distinct emails from the table and its change feed, including null."""
    shop = open_shop(spark, source)
    columns = ["customer_id", "email"]
    return (
        shop.customers.select(*columns)
        .union(shop.read(CUSTOMER_CHANGES).select(*columns))
        .distinct()
    )


def customer_order_list(spark: SparkSession, source: str) -> DataFrame:
    """Left join customers to their orders; customers without orders appear once with nulls."""
    shop = open_shop(spark, source)
    customer_names = shop.customers.select("customer_id", "first_name", "last_name")
    customer_orders = outer_join(customer_names, shop.orders, "customer_id")
    return customer_orders.select(
        *customer_names.columns, "order_id", "status", "ordered_at"
    )


def staged_customer_match(spark: SparkSession, source: str) -> DataFrame:
    """Full outer join customers and staged sign-up requests on exact email."""
    shop = open_shop(spark, source)
    customers = shop.customers.select(
        "customer_id", "email", F.col("country").alias("shop_country")
    )
    requests = shop.read(STAGED_CUSTOMERS).select(
        "request_id", "email", F.col("country").alias("staged_country")
    )
    side = (
        F.when(F.col("request_id").isNull(), "shop")
        .when(F.col("customer_id").isNull(), "staged")
        .otherwise("both")
    )
    return outer_join(customers, requests, "email", keep_orphans=True).select(
        side.alias("side"),
        "customer_id",
        "request_id",
        "email",
        "shop_country",
        "staged_country",
    )


def customers_without_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with no orders in any status, including cancelled."""
    shop = open_shop(spark, source)
    customer_names = shop.customers.select("customer_id", "first_name")
    return anti_join(customer_names, shop.orders.select("customer_id").distinct())


def customers_with_cancellations(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per customer with at least one cancelled order."""
    shop = open_shop(spark, source)
    cancelled_orders = shop.orders.where(F.col("status") == "cancelled")
    return semi_join(shop.customers, cancelled_orders.select("customer_id").distinct())


def repeat_customers(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Return order counts for customers with at least `min_orders` orders in any status."""
    orders = open_shop(spark, source).orders
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("order_count"))
    return order_counts.where(F.col("order_count") >= min_orders)


def rank_customers(spark: SparkSession, source: str) -> DataFrame:
    """Rank all customers with purchases by descending spend.

    `spend_rank` is the rank with gaps after ties, `spend_level` is the dense rank, and `position`
    is the row number with ties broken by customer id.
    """
    spend = materialize(customer_spend(open_shop(spark, source)))
    return (
        with_ranks(spend, -F.col("total_spent"), "customer_id")
        .withColumnsRenamed({"rank": "spend_rank", "dense_rank": "spend_level"})
        .select(*spend.columns, "spend_rank", "spend_level", "position")
        .orderBy("position")
    )


def _get_top_spenders(spend: DataFrame, count: int) -> DataFrame:
    sort_order = [F.desc("total_spent"), F.asc("customer_id")]
    position = F.row_number().over(Window.orderBy(*sort_order))
    return spend.orderBy(*sort_order).limit(count).withColumn("position", position)


def top_customers(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the top `count` customers by spend, breaking ties by lowest id."""
    return _get_top_spenders(customer_spend(open_shop(spark, source)), count).orderBy(
        "position"
    )


def top_customers_with_ties(
    spark: SparkSession, source: str, worst_rank: int = 5
) -> DataFrame:
    """Return customers ranked `worst_rank` or better by spend, including all ties.

    A total qualifies if and only if it appears in the top `worst_rank` rows. Only those rows are
    ranked and broadcast, so even a very large tie is never ranked in a single task.
    """
    spend = materialize(customer_spend(open_shop(spark, source)))
    ranks = (
        _get_top_spenders(spend, worst_rank)
        .groupBy("total_spent")
        .agg(F.min("position").alias("spend_rank"))
    )
    return (
        spend.join(F.broadcast(ranks), "total_spent")
        .select(*spend.columns, "spend_rank")
        .orderBy("spend_rank", "customer_id")
    )
