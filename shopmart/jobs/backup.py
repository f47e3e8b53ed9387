"""Table backup, restore and point-in-time recovery.

A backup is itself a store: Parquet data and its column types, written atomically.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import TOTAL_TYPE, total
from shopmart.functions.times import to_aware_datetime
from shopmart.operators.changes import apply_changes
from shopmart.operators.edits import differing_rows
from shopmart.operators.joins import union_all
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import ORDER_CHANGES, ORDERS, SHOP_TABLES
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.store import Store


def back_up(shop: Shop, backup: Store, tables: Sequence[Table] = SHOP_TABLES) -> None:
    """Write a shop's tables to `backup`. A previous backup stays valid until this one commits."""
    with backup.transaction() as txn:
        run_concurrently(
            backup.spark, [partial(txn.copy, t, shop.read(t)) for t in tables]
        )


def restore(backup: Store, target: Store) -> None:
    """Copy every table from one store to another, replacing tables of the same name.

    Only the store's directory is needed, so this can also back up and restore a warehouse.
    """
    if not backup.tables:
        raise FileNotFoundError(f"there is no backup at {backup.root}")

    with target.transaction() as txn:

        def copy_table(name: str) -> None:
            metadata = backup.tables[name]
            fields = tuple(
                Field(*column).optional() for column in metadata.types.items()
            )
            table = Table(name, fields, stored_by=metadata.arrangement)
            txn.drop(table)
            txn.append(table, backup.read(table), backup.row_count(table))
            txn.reserve_ids(table, metadata.highest_ids)

        run_concurrently(
            target.spark, [partial(copy_table, name) for name in backup.tables]
        )


def restore_as_of(
    backup: Store, table: Table, feed: DataFrame, until: datetime, target: Store
) -> None:
    """Restore a table from its backup and apply the changes up to and including `until`."""
    if table not in backup:
        raise FileNotFoundError(f"there is no backup of {table.name} at {backup.root}")
    changes = feed.where(F.col("changed_at") <= to_aware_datetime(until))
    with target.transaction() as txn:
        restored_rows = apply_changes(backup.read(table), changes, table.id)
        txn.replace(table, restored_rows, backup.row_count(table))


def verify(
    original: Shop, restored: Store, tables: Sequence[Table] = SHOP_TABLES
) -> DataFrame:
    """Return each restored table's control totals and the count of rows found on only one side."""

    def compute_totals(table: Table) -> DataFrame:
        lengths = [
            F.char_length(field.name)
            for field in table.fields
            if field.type == "string"
        ]
        has_price = "unit_price" in table.columns
        return restored.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(table.id).alias("min_id"),
            F.max(table.id).alias("max_id"),
            F.zeroifnull(F.sum(sum(map(F.zeroifnull, lengths), F.lit(0)))).alias(
                "text_length"
            ),
            (total("unit_price") if has_price else F.lit(None).cast(TOTAL_TYPE)).alias(
                "price_sum"
            ),
        )

    def diff_table(table: Table) -> DataFrame:
        return differing_rows(original.read(table), restored.read(table)).select(
            F.lit(table.name).alias("table_name"), F.abs("surplus").alias("rows")
        )

    diffs_by_table = union_all(map(diff_table, tables)).groupBy("table_name")
    diff_counts = diffs_by_table.agg(F.sum("rows").alias("differing_rows"))
    summary = union_all(map(compute_totals, tables)).join(
        diff_counts, "table_name", "left"
    )
    return summary.fillna({"differing_rows": 0})


def shop_backup_restore(
    spark: SparkSession,
    source: str,
    backup: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Test recovery: back up the shop, restore it twice to one target, and verify the result."""
    shop = open_shop(spark, source)
    backup_store = Store(spark, backup)
    restored = Store(spark, target)
    back_up(shop, backup_store)
    reopened_backup = Store(spark, backup_store.root)
    restore(reopened_backup, restored)
    restore(reopened_backup, restored)
    return verify(shop, restored)


def orders_point_in_time_restore(
    spark: SparkSession,
    source: str,
    backup: str | None = None,
    until: datetime = datetime(2026, 11, 27, 10, tzinfo=UTC),
    target: str | None = None,
) -> DataFrame:
    """Restore and return orders as of `until`, using `backup` and the change feed in `source`.

    If there is no backup yet, the orders in `source` are backed up first.
    """
    shop = open_shop(spark, source)
    backup_store = Store(spark, backup)
    restored = Store(spark, target)
    if ORDERS not in backup_store:
        back_up(shop, backup_store, [ORDERS])
    restore_as_of(backup_store, ORDERS, shop.read(ORDER_CHANGES), until, restored)
    return restored.read(ORDERS)
