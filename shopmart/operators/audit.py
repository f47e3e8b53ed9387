"""Order status audit trail, computed for a whole change feed at once instead of row by row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.operators.changes import is_delete
from shopmart.operators.sequences import SlicedWindow, lag
from shopmart.runtime.scratch import materialize


def build_status_sequences(orders: DataFrame, changes: DataFrame) -> SlicedWindow:
    """Sequence each order's distinct changes by `change_id`, with `old_status` and `new_status`.

    The status is null while the order does not exist. An order's row in `orders` comes first in
    its sequence as the initial state, with null `change_id` and `op`.
    """
    new_status = F.when(~is_delete(), F.col("status")).alias("new_status")
    events = changes.select(
        "order_id", "change_id", "txn_id", "op", "changed_at", new_status
    )
    initial_statuses = orders.select(
        "order_id", F.col("status").alias("new_status")
    ).join(changes.select("order_id").distinct(), "order_id", "left_semi")
    status_history = materialize(
        events.distinct().unionByName(initial_statuses, allowMissingColumns=True)
    )
    window = SlicedWindow.of(status_history, ["change_id"], key="order_id")
    return window.scan(old_status=lag(F.col("new_status")))


def is_transition() -> Column:
    """Return a predicate for updates that change an existing order's status."""
    return (F.col("op") == "update") & (F.col("old_status") != F.col("new_status"))


def alters_status() -> Column:
    """Return a predicate for change events that create an order or change its status."""
    return ~is_delete() & ~F.col("old_status").eqNullSafe(F.col("new_status"))


def get_status_transitions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row for each update in `changes` that changes an order's status."""
    return (
        build_status_sequences(orders, changes)
        .rows.where(is_transition())
        .select(
            "change_id", "txn_id", "order_id", "old_status", "new_status", "changed_at"
        )
    )


def diff_order_statuses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row for each order that appears in both snapshots with different statuses."""
    old = before.select("order_id", F.col("status").alias("old_status"))
    new = after.select("order_id", F.col("status").alias("new_status"))
    return old.join(new, "order_id").where(F.col("old_status") != F.col("new_status"))
