"""Apply CDC streams to a table replica, an SCD Type 2 history or an audit trail."""

from pyspark.sql import DataFrame, SparkSession

from shopmart.jobs.audit import ORDER_AUDIT
from shopmart.jobs.history import PRODUCT_HISTORY, Scd2History, rebuild_from_log
from shopmart.jobs.replication import replicate
from shopmart.operators.audit import get_status_transitions
from shopmart.operators.joins import filter_by_key_ranges
from shopmart.schema.shop import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEEDS,
    ORDER_CHANGES,
    PRODUCT_CHANGES,
)
from shopmart.schema.table import Table
from shopmart.sources.shop import Shop, copy_missing_tables, open_shop
from shopmart.sources.store import Store
from shopmart.streaming.inbox import Inbox, replay

STATUS_LOG = ORDER_CHANGES.projected(
    "status_log", "change_id", "txn_id", "op", "changed_at", "order_id", "status"
).arranged_by("order_id")
STATUS_AUDIT = ORDER_AUDIT.projected(
    "status_audit", "change_id", "order_id", "old_status", "new_status", "changed_at"
).arranged_by("order_id")


def follow_table(inbox: Inbox, shop: Shop, store: Store, table: Table) -> None:
    """Replicate a shop table from its CDC stream, including deletes."""

    def merge_batch(micro_batch: Shop, _: int) -> None:
        with store.transaction() as txn:
            replicate(txn, table, micro_batch.read(FEEDS[table]))

    copy_missing_tables(shop, store, table)
    inbox.consume([FEEDS[table]], merge_batch)


def follow_history(
    inbox: Inbox, shop: Shop, store: Store, history: Scd2History
) -> None:
    """Maintain an SCD2 history from its CDC stream. Late changes correct the stored versions."""

    def merge_batch(micro_batch: Shop, _: int) -> None:
        with store.transaction() as txn:
            history.merge(txn, micro_batch.read(FEEDS[history.of]))

    with store.transaction() as txn:
        history.start(txn, shop.read(history.of))
    inbox.consume([FEEDS[history.of]], merge_batch)


def follow_statuses(inbox: Inbox, shop: Shop, store: Store) -> None:
    """Maintain an audit row for every update on the order stream that changes the status.

    `shop` holds the snapshot of orders from before the stream began. A late change can affect
    whether the next change is a transition, so each affected order's audit rows are rebuilt.
    """

    def build_transitions(affected_keys: DataFrame, changes: DataFrame) -> DataFrame:
        orders = filter_by_key_ranges(shop.orders, affected_keys)
        return get_status_transitions(orders, changes).select(*STATUS_AUDIT.columns)

    def audit_batch(micro_batch: Shop, _: int) -> None:
        changes = micro_batch.read(ORDER_CHANGES)
        with store.transaction() as txn:
            rebuild_from_log(
                txn, STATUS_AUDIT, STATUS_LOG, "order_id", changes, build_transitions
            )

    inbox.consume([ORDER_CHANGES], audit_batch)


def stream_cdc_apply(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the customer feed as a stream, and return the stored customers."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    for inbox in replay(spark, shop, CUSTOMER_CHANGES):
        follow_table(inbox, shop, store, CUSTOMERS)
    return store.read(CUSTOMERS)


def stream_product_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the product feed as a stream, and return the stored versions."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    for inbox in replay(spark, shop, PRODUCT_CHANGES):
        follow_history(inbox, shop, store, PRODUCT_HISTORY)
    return store.read(PRODUCT_HISTORY.table)


def stream_status_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the order feed as a stream, and return the stored audit rows."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    for inbox in replay(spark, shop, ORDER_CHANGES):
        follow_statuses(inbox, shop, store)
    return store.read(STATUS_AUDIT)
