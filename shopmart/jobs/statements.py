"""Atomic, constraint-checked insert and update statements on stored tables.

Two business rules are always enforced: no order line is written with a quantity above
QUANTITY_GUARD, and every order status change is audited in the same transaction.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from logging import getLogger

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.times import resolve_run_time
from shopmart.jobs.audit import ORDER_AUDIT
from shopmart.jobs.deletes import require_no_children
from shopmart.operators.constraints import (
    ConstraintViolation,
    require_unique,
    with_rejection_reason,
)
from shopmart.operators.edits import is_changed_by_update, update_where, with_defaults
from shopmart.operators.joins import semi_join
from shopmart.runtime.scratch import materialize
from shopmart.schema.shop import CUSTOMERS, LINES, ORDERS, QUANTITY_GUARD
from shopmart.schema.table import Table
from shopmart.sources.shop import open_shop, open_working_copy
from shopmart.sources.store import Store
from shopmart.sources.writes import insert

log = getLogger(__name__)


def _validate_constraints(
    store: Store,
    table: Table,
    df: DataFrame,
    existing_rows: DataFrame,
    columns: Sequence[str],
) -> None:
    """Raise if `columns` of `df` violate a constraint, including uniqueness vs. `existing_rows`."""
    validated = with_rejection_reason(df, [table[name] for name in columns], store.read)
    if table.name == LINES.name and "quantity" in columns:
        quantity_error = F.when(
            F.col("quantity") > QUANTITY_GUARD, f"a quantity over {QUANTITY_GUARD}"
        )
        validated = validated.withColumn("reason", F.coalesce("reason", quantity_error))
    violation = validated.where(F.col("reason").isNotNull()).select("reason").first()
    if violation:
        raise ConstraintViolation(f"{table.name} refuses a row for {violation.reason}")
    for name in set(columns) & set(table.unique_columns):
        conflicts = semi_join(existing_rows.select(name), df.select(name))
        require_unique(conflicts.union(df.select(name)), table, [name])


def insert_rows(
    store: Store, table: Table, df: DataFrame, now: datetime | None = None
) -> int:
    """Insert rows and return the row count. Omitted columns get their defaults or generated ids.

    Raises ConstraintViolation, and writes nothing, if any row violates a constraint.
    """
    typed_rows = df.select(*(F.col(name).cast(table[name].type) for name in df.columns))
    new_rows = materialize(with_defaults(typed_rows, table, resolve_run_time(now)))
    _validate_constraints(store, table, new_rows, store.read(table), new_rows.columns)
    with store.transaction() as txn:
        return insert(txn, table, new_rows, order=df.columns)


def _get_status_changes(
    orders: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    updated = update_where(
        orders.withColumn("old_status", F.col("status")), assignments
    )
    changes = updated.select(
        "order_id", "old_status", F.col("status").alias("new_status")
    )
    return changes.where(F.col("old_status") != F.col("new_status"))


def update_rows(
    store: Store,
    table: Table,
    assignments: Mapping[str, Column],
    condition: Column | None = None,
    now: datetime | None = None,
) -> int:
    """Update the rows matching `condition` (default: all) and return how many actually changed.

    Only partitions that contain a changed row are rewritten. Audit rows are timestamped with `now`,
    or the current time. Raises ConstraintViolation, and changes nothing, if a new value violates a
    constraint or the update changes an id that child rows reference.
    """
    typed_assignments = {
        name: value.cast(table[name].type) for name, value in assignments.items()
    }
    is_changed = is_changed_by_update(typed_assignments, condition)
    existing_rows = store.read(table)
    count = existing_rows.where(is_changed).count()
    if count:
        updated_rows = update_where(existing_rows.where(is_changed), typed_assignments)
        _validate_constraints(
            store,
            table,
            updated_rows,
            existing_rows.where(~is_changed),
            list(typed_assignments),
        )
        if table.id in typed_assignments:
            require_no_children(
                store,
                table,
                is_changed_by_update(
                    {table.id: typed_assignments[table.id]}, condition
                ),
            )
        with store.transaction() as txn:
            txn.rewrite(
                table,
                is_changed,
                lambda df: update_where(df, typed_assignments, condition),
            )
            if table.name == ORDERS.name and "status" in typed_assignments:
                audit_rows = materialize(
                    _get_status_changes(
                        existing_rows.where(is_changed), typed_assignments
                    )
                )
                insert(txn, ORDER_AUDIT, audit_rows, ["order_id"], now)
    log.info("updated %d rows of %s", count, table.name)
    return count


def customers_update_where(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    country: str = "Portugal",
    new_country: str = "Spain",
) -> DataFrame:
    """Update customers in `country` to `new_country` and return the stored table."""
    store = open_working_copy(spark, open_shop(spark, source), target, CUSTOMERS)
    update_rows(
        store, CUSTOMERS, {"country": F.lit(new_country)}, F.col("country") == country
    )
    return store.read(CUSTOMERS)
