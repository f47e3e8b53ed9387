"""Streaming daily and per-product revenue aggregates over order lines and their CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import TOTAL_TYPE, total
from shopmart.jobs.totals import (
    PRODUCT_TOTALS,
    apply_line_changes,
    initialize_product_totals,
)
from shopmart.operators.joins import filter_by_key_ranges
from shopmart.plans.measures import daily_revenue
from shopmart.plans.revenue import with_running_total
from shopmart.schema.shop import LINE_CHANGES, LINES
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import Shop, copy_missing_tables, open_shop
from shopmart.sources.store import Store
from shopmart.streaming.inbox import Inbox, replay

_DAILY_FIELDS = (
    Field("day", "date"),
    Field("line_count", "bigint"),
    Field("daily_revenue", TOTAL_TYPE),
)

DAILY_REVENUE = Table(
    "daily_revenue", (*_DAILY_FIELDS, Field("running_total", TOTAL_TYPE))
)

# At most two partial aggregates per day: one for the latest batch and one for all earlier batches.
DAILY_REVENUE_BY_BATCH = Table(
    "daily_revenue_shares",
    (Field("batch_no", "bigint"), *_DAILY_FIELDS, Field("stream_id", "string")),
    key_width=2,
)


def _aggregate_by_day(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("day").agg(
        F.sum("line_count").alias("line_count"),
        total("daily_revenue").alias("daily_revenue"),
    )


def add_daily_revenue(
    store: Store, orders: DataFrame, lines: DataFrame, stream_id: str, batch_no: int
) -> None:
    """Merge a micro-batch of lines into the daily revenue table. Late data is always accepted.

    Idempotent: a retried batch overwrites its own partial aggregates. Raises ValueError for an
    older batch or one from another stream, since its lines may or may not already be counted.
    """
    is_conflicting = (F.col("stream_id") != stream_id) | (F.col("batch_no") > batch_no)
    if not store.read(DAILY_REVENUE_BY_BATCH).where(is_conflicting).isEmpty():
        raise ValueError(
            f"the revenue in {store.root} was kept with other saved progress"
        )
    batch_totals = daily_revenue(
        filter_by_key_ranges(orders, lines.select("order_id")), lines
    )
    with store.transaction() as txn:
        prior_totals = _aggregate_by_day(
            txn.read(DAILY_REVENUE_BY_BATCH).where(F.col("batch_no") < batch_no)
        )
        partial_totals = prior_totals.withColumn(
            "batch_no", F.lit(batch_no - 1)
        ).unionByName(batch_totals.withColumn("batch_no", F.lit(batch_no)))
        txn.replace(
            DAILY_REVENUE_BY_BATCH,
            partial_totals.withColumn("stream_id", F.lit(stream_id)),
        )
        txn.replace(
            DAILY_REVENUE,
            with_running_total(_aggregate_by_day(txn.read(DAILY_REVENUE_BY_BATCH))),
        )


def follow_daily_revenue(inbox: Inbox, shop: Shop, store: Store) -> None:
    """Incrementally update daily revenue and its running total. Assumes no duplicate lines."""

    def process_batch(micro_batch: Shop, batch_no: int) -> None:
        add_daily_revenue(
            store, shop.orders, micro_batch.lines, inbox.stream_id, batch_no
        )

    inbox.consume([LINES], process_batch)


def follow_product_revenue(inbox: Inbox, shop: Shop, store: Store) -> None:
    """Incrementally update product totals, retracting old values of updated and deleted lines."""
    copy_missing_tables(shop, store, LINES)
    initialize_product_totals(store)
    inbox.consume(
        [LINE_CHANGES],
        lambda micro_batch, _: apply_line_changes(
            store, micro_batch.read(LINE_CHANGES)
        ),
    )


def stream_daily_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and return daily revenue by replaying all order lines as a stream."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    with store.transaction() as txn:
        txn.drop(DAILY_REVENUE_BY_BATCH)
    for inbox in replay(spark, shop, LINES):
        follow_daily_revenue(inbox, shop, store)
    return store.read(DAILY_REVENUE)


def stream_product_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the order line CDC feed as a stream and return the stored product totals."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    for inbox in replay(spark, shop, LINE_CHANGES):
        follow_product_revenue(inbox, shop, store)
    return store.read(PRODUCT_TOTALS)
