"""Order line aggregates, maintained incrementally from the order line change feed.

A batch subtracts the old versions of its lines and adds the new ones, so its cost scales with the
number of changes rather than the size of the affected orders or products. Lines and aggregates are
updated in one transaction, so a replayed batch is never double-counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import (
    TOTAL_TYPE,
    checked_cast,
    line_amount,
    zero_if_null,
    total,
)
from shopmart.jobs.replication import ReplicationResult, replicate
from shopmart.operators.joins import union_all
from shopmart.runtime.scratch import materialize
from shopmart.schema.shop import LINE_CHANGES, LINES, ORDERS
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import open_shop, open_working_copy
from shopmart.sources.store import Store, Transaction
from shopmart.sources.writes import read_matching

ORDER_TOTALS = Table(
    "orders_with_totals",
    (*ORDERS.fields, Field("total_amount", TOTAL_TYPE), Field("line_count", "bigint")),
)

PRODUCT_TOTALS = Table(
    "product_totals",
    (
        Field("product_id", "bigint"),
        Field("line_count", "bigint"),
        Field("units", "bigint"),
        Field("revenue", TOTAL_TYPE),
    ),
)


def _get_line_contributions(lines: DataFrame, key: str, sign: int = 1) -> DataFrame:
    return lines.select(
        key,
        F.lit(sign).alias("line_count"),
        (sign * F.col("quantity")).alias("units"),
        checked_cast(sign * line_amount()).alias("revenue"),
    )


def _sum_contributions(key: str, *contributions: DataFrame) -> DataFrame:
    return (
        union_all(contributions)
        .groupBy(key)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )
    )


def _compute_deltas(result: ReplicationResult, key: str) -> DataFrame:
    return _sum_contributions(
        key,
        _get_line_contributions(result.added, key),
        _get_line_contributions(result.removed, key, -1),
    )


def initialize_order_totals(store: Store, orders: DataFrame) -> None:
    """Write every order with the total of its stored lines, unless the table already exists."""
    if ORDER_TOTALS in store:
        return
    aggregates = _sum_contributions(
        "order_id", _get_line_contributions(store.read(LINES), "order_id")
    )
    totals = orders.join(aggregates, "order_id", "left").withColumns(
        {
            "total_amount": zero_if_null("revenue"),
            "line_count": F.zeroifnull("line_count"),
        }
    )
    with store.transaction() as txn:
        txn.append(ORDER_TOTALS, totals, orders.count())


def initialize_product_totals(store: Store) -> None:
    """Write per-product totals of the stored lines, unless the table already exists."""
    if PRODUCT_TOTALS in store:
        return
    aggregates = _sum_contributions(
        "product_id", _get_line_contributions(store.read(LINES), "product_id")
    )
    with store.transaction() as txn:
        txn.append(PRODUCT_TOTALS, aggregates)


def _adjust_order_totals(txn: Transaction, result: ReplicationResult) -> None:
    deltas = materialize(
        _compute_deltas(result, "order_id").withColumnRenamed("line_count", "lines")
    )
    updated_totals = materialize(
        txn.around(ORDER_TOTALS, deltas.select("order_id"))
        .join(deltas, "order_id")
        .withColumn(
            "total_amount", checked_cast(F.col("total_amount") + F.col("revenue"))
        )
        .withColumn("line_count", F.col("line_count") + F.col("lines"))
        .select(*ORDER_TOTALS.columns)
    )
    txn.merge(ORDER_TOTALS, updated_totals.select("order_id"), updated_totals)


def _adjust_product_totals(txn: Transaction, result: ReplicationResult) -> None:
    deltas = materialize(_compute_deltas(result, "product_id"))
    current_totals = read_matching(txn, PRODUCT_TOTALS, deltas.select("product_id"))
    updated_totals = _sum_contributions("product_id", current_totals, deltas).where(
        F.col("line_count") > 0
    )
    txn.merge(PRODUCT_TOTALS, deltas.select("product_id"), updated_totals)


def apply_line_changes(store: Store, changes: DataFrame) -> None:
    """Merge a batch of changes into the order lines and update any existing totals tables."""
    with store.transaction() as txn:
        result = replicate(txn, LINES, changes)
        if result.count and ORDER_TOTALS in txn:
            _adjust_order_totals(txn, result)
        if result.count and PRODUCT_TOTALS in txn:
            _adjust_product_totals(txn, result)


def order_totals_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the line feed and return each order's previous total, new total and new line count."""
    shop = open_shop(spark, source)
    store = open_working_copy(spark, shop, target, LINES)
    initialize_order_totals(store, shop.orders)
    previous_total = F.col("total_amount").alias("previous_total")
    before = store.read(ORDER_TOTALS).select("order_id", previous_total)
    apply_line_changes(store, shop.read(LINE_CHANGES))
    after = store.read(ORDER_TOTALS).select("order_id", "total_amount", "line_count")
    return before.join(after, "order_id")
