"""Change feed reports: change timing and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import total
from shopmart.functions.times import (
    as_utc_instant,
    clock_in_zone,
    seconds_between,
    zone_offset_minutes,
)
from shopmart.operators.audit import (
    alters_status,
    is_transition,
    build_status_sequences,
)
from shopmart.operators.changes import get_distinct_inserts, is_delete
from shopmart.operators.history import (
    get_latest_states,
    join_state_as_of,
    build_timeline,
    join_version_as_of,
    build_scd2_versions,
)
from shopmart.operators.sequences import last_non_null
from shopmart.plans.measures import order_totals, sold_orders
from shopmart.runtime.scratch import materialize
from shopmart.schema.shop import (
    CUSTOMER_CHANGES,
    LINE_CHANGES,
    LINES,
    ORDER_CHANGES,
    ORDERS,
    PRODUCT_CHANGES,
    TRACKED_PRODUCT_COLUMNS,
)
from shopmart.sources.shop import open_shop


def change_times_in_zone(
    spark: SparkSession, source: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Convert order change times to `zone`. `ordered_at` has no time zone and is left unchanged."""
    changes = open_shop(spark, source).read(ORDER_CHANGES)
    distinct_changes = changes.select(
        "change_id", "order_id", "changed_at", "ordered_at"
    ).distinct()
    return distinct_changes.select(
        "change_id",
        "order_id",
        clock_in_zone("changed_at", zone).alias("changed_local"),
        zone_offset_minutes("changed_at", zone).alias("offset_minutes"),
        "ordered_at",
    )


def status_transition_times(spark: SparkSession, source: str) -> DataFrame:
    """Return counts and duration statistics for each order status transition.

    The duration is measured from the change that created the order or last updated its status. It
    is null if that change predates the feed.
    """
    shop = open_shop(spark, source)
    status_since = last_non_null(
        F.when(alters_status(), F.col("changed_at")), include_current=False
    )
    status_sequences = build_status_sequences(
        shop.orders, shop.read(ORDER_CHANGES)
    ).scan(since=status_since)
    duration = seconds_between("since", "changed_at")
    return (
        status_sequences.rows.where(is_transition())
        .groupBy("old_status", "new_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count(duration).alias("timed"),
            F.avg(duration).alias("mean_seconds"),
            F.max(duration).alias("max_seconds"),
        )
    )


def scd2_product_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Join each inserted line to the SCD2 product version valid at sale time, or nulls if none."""
    shop = open_shop(spark, source)
    product_timeline = build_timeline(
        shop.products, shop.read(PRODUCT_CHANGES), "product_id", TRACKED_PRODUCT_COLUMNS
    )
    history = materialize(
        build_scd2_versions(product_timeline, "product_id")
    ).withColumnsRenamed({"name": "product_name", "unit_price": "list_price"})
    version_columns = ["version_no", "category_id", "product_name", "list_price"]
    inserted_lines = get_distinct_inserts(
        shop.read(LINE_CHANGES),
        "order_item_id",
        "product_id",
        F.col("changed_at").alias("sold_at"),
    )
    return join_version_as_of(
        inserted_lines,
        history,
        "product_id",
        F.col("sold_at"),
        "change_id",
        version_columns,
    )


def country_revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue by the customer's country at order time and their latest country.

    An SCD Type 1 dimension attributes all past sales to the latest country; rows where the two
    differ show how much revenue is restated. Deleted customers keep their last known country.
    """
    shop = open_shop(spark, source).after_changes(ORDERS, LINES)
    customer_upserts = shop.read(CUSTOMER_CHANGES).where(~is_delete())
    country_timeline = build_timeline(
        shop.customers, customer_upserts, "customer_id", ["country"]
    )
    orders = order_totals(sold_orders(shop), shop.lines).drop("status")
    aggregations = [
        F.sum("line_count").alias("line_count"),
        total("total").alias("total"),
    ]
    return (
        join_state_as_of(
            orders,
            country_timeline,
            "customer_id",
            as_utc_instant("ordered_at"),
            "order_id",
        )
        .groupBy("customer_id", F.col("state.country").alias("country_then"))
        .agg(*aggregations)
        .join(get_latest_states(country_timeline, "customer_id"), "customer_id", "left")
        .groupBy("country_then", F.col("state.country").alias("country_now"))
        .agg(*aggregations)
        .withColumnRenamed("total", "revenue")
    )
