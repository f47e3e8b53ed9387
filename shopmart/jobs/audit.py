"""Audit trail of order status changes from bulk changes and replayed transactions."""

from datetime import datetime
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators.audit import diff_order_statuses, get_status_transitions
from shopmart.operators.changes import apply_changes, is_delete
from shopmart.operators.constraints import with_rejection_reason
from shopmart.operators.joins import anti_join
from shopmart.runtime.scratch import materialize, materialize_with_metrics
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import ORDER_CHANGES, ORDERS, derive_table
from shopmart.schema.table import Default, Field, Table
from shopmart.sources.shop import Shop, open_shop, open_working_copy
from shopmart.sources.store import Store, Transaction
from shopmart.sources.writes import (
    insert,
    read_matching,
    deduplicate_against_ledgers,
    upsert,
)

log = getLogger(__name__)

# A row comes from a change in a transaction, from a named bulk change, or from a single update.
ORDER_AUDIT = Table(
    "order_audit",
    (
        Field("audit_id", "bigint"),
        Field("change_id", "bigint", required=False),
        Field("txn_id", "bigint", required=False),
        Field("order_id", "bigint"),
        Field("old_status", "string"),
        Field("new_status", "string"),
        Field("changed_at", "timestamp", default=Default.RUN_TIME),
        Field("bulk_change", "string", required=False),
    ),
    generated=True,
)

ROLLED_BACK_TRANSACTIONS = Table(
    "rolled_back_transactions", (Field("txn_id", "bigint"), Field("reason", "string"))
)

# Applied changes and each order's state before its first change, kept to replay late changes.
APPLIED_CHANGES = derive_table(ORDER_CHANGES, "applied_order_changes").arranged_by(
    "order_id"
)
ORIGINAL_ORDERS = derive_table(ORDERS, "original_orders")


def audit_bulk_change(
    store: Store,
    name: str,
    before: DataFrame,
    after: DataFrame,
    now: datetime | None = None,
) -> int:
    """Write an audit row for each order whose status differs between two table snapshots.

    Rows are tagged with the bulk change's `name`. A rerun keeps the rows that are still valid, so
    it is idempotent. New rows are timestamped with `now` or the current time. Returns the number
    of rows inserted.
    """
    status_diff = materialize(diff_order_statuses(before, after))
    with store.transaction() as txn:
        txn.create(ORDER_AUDIT)
        if not txn.is_empty(ORDER_AUDIT):
            existing = txn.read(ORDER_AUDIT).where(F.col("bulk_change") == name)
            stale_ids, metrics = materialize_with_metrics(
                anti_join(existing, status_diff).select("audit_id")
            )
            status_diff = materialize(
                anti_join(status_diff, existing.select(*status_diff.columns))
            )
            if metrics["count"]:
                txn.merge(ORDER_AUDIT, stale_ids)
        audit_rows = status_diff.withColumn("bulk_change", F.lit(name))
        return insert(txn, ORDER_AUDIT, audit_rows, ["order_id"], now)


def _roll_back_invalid_transactions(
    txn: Transaction, shop: Shop, changes: DataFrame
) -> DataFrame:
    """Record invalid transactions as rolled back; return the ids of orders they already changed."""
    validated_fields = [ORDERS["customer_id"], ORDERS["status"]]
    invalid_txns = (
        with_rejection_reason(changes.where(~is_delete()), validated_fields, shop.read)
        .where(F.col("reason").isNotNull())
        .groupBy("txn_id")
        .agg(F.min("reason").alias("reason"))
    )
    new_rollbacks = materialize(
        deduplicate_against_ledgers(
            txn, invalid_txns, "txn_id", ROLLED_BACK_TRANSACTIONS
        )
    )
    log.info(
        "rolled back %d transactions",
        txn.append(ROLLED_BACK_TRANSACTIONS, new_rollbacks),
    )
    return read_matching(txn, APPLIED_CHANGES, new_rollbacks.select("txn_id")).select(
        "order_id"
    )


def apply_order_transactions(store: Store, shop: Shop, changes: DataFrame) -> None:
    """Atomically apply transactions to the stored orders and write their audit rows.

    A transaction with an unknown customer or status on any non-delete row is fully rolled back,
    including parts from earlier batches, and recorded with the reason. Each affected order is
    replayed from its first change, so split, duplicate or late changes produce the same orders and
    audit trail as a single pass, except that a late change gets a higher audit id. The change feed
    is the source of truth: a replay overwrites any other modifications to that order.
    """
    with store.transaction() as txn:
        reverted_ids = _roll_back_invalid_transactions(txn, shop, changes)
        rolled_back = txn.read(ROLLED_BACK_TRANSACTIONS).select("txn_id")
        new_changes = materialize(
            deduplicate_against_ledgers(
                txn, anti_join(changes, rolled_back), "change_id", APPLIED_CHANGES
            )
        )
        affected_ids, metrics = materialize_with_metrics(
            new_changes.select("order_id").union(reverted_ids).distinct()
        )
        txn.create(ORDER_AUDIT)
        if not metrics["count"]:
            return

        prior_changes = read_matching(txn, APPLIED_CHANGES, affected_ids)
        first_seen_ids = anti_join(
            affected_ids, prior_changes.select("order_id").distinct()
        )
        original_orders = read_matching(txn, ORDERS, first_seen_ids)
        txn.append_all({ORIGINAL_ORDERS: original_orders, APPLIED_CHANGES: new_changes})
        baseline_orders = read_matching(txn, ORIGINAL_ORDERS, affected_ids)
        history = materialize(
            anti_join(prior_changes, rolled_back).unionByName(new_changes)
        )

        def upsert_audit() -> None:
            transitions = materialize(get_status_transitions(baseline_orders, history))
            stale_ids = anti_join(
                prior_changes.select("change_id"), transitions.select("change_id")
            )
            upsert_result = upsert(
                txn, ORDER_AUDIT, transitions, on="change_id", remove=stale_ids
            )
            log.info("audit rows: %s", upsert_result)

        replayed = apply_changes(baseline_orders, history, "order_id")
        run_concurrently(
            store.spark,
            [upsert_audit, lambda: txn.merge(ORDERS, affected_ids, replayed)],
        )


def order_status_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Audit the entire order change feed as one bulk change, and return its stored audit rows."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    name = ORDER_CHANGES.name
    audit_bulk_change(store, name, shop.orders, shop.after_changes(ORDERS).orders, now)
    audit_rows = store.read(ORDER_AUDIT).where(F.col("bulk_change") == name)
    return audit_rows.drop("change_id", "txn_id", "bulk_change")


def order_change_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the order change feed by transaction, and return the stored audit rows."""
    shop = open_shop(spark, source)
    store = open_working_copy(spark, shop, target, ORDERS)
    apply_order_transactions(store, shop, shop.read(ORDER_CHANGES))
    return store.read(ORDER_AUDIT).drop("bulk_change")
