"""Inserts and upserts that honour a table's defaults, generated ids and update timestamp.

They work on both store transactions and databases.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.times import resolve_run_time
from shopmart.operators.bitmap import IdBitmap
from shopmart.operators.edits import (
    ACTION,
    DELETED,
    INSERTED,
    KEPT,
    UPDATED,
    resolve_upsert,
    with_defaults,
    with_new_ids,
)
from shopmart.operators.joins import distinct_keys, semi_join, anti_join, union_all
from shopmart.runtime.scratch import packed, materialize_with_metrics
from shopmart.schema.table import Table
from shopmart.sources.partitions import RowFinalizer, is_small_row_count


class Writer(Protocol):
    """The interface that a load target must implement."""

    spark: SparkSession

    def create(self, *tables: Table) -> None: ...

    def read(self, table: Table) -> DataFrame: ...

    def around(self, table: Table, keys: DataFrame) -> DataFrame: ...

    def differing(
        self, table: Table, rows: DataFrame, on: str, columns: list[str]
    ) -> DataFrame:
        """Return at least those `rows` that are new or differ from the stored rows in `columns`."""

    def columns_of(self, table: Table) -> list[str]: ...

    def is_empty(self, table: Table) -> bool: ...

    def highest_id(self, table: Table, column: str | None = None) -> int | None: ...

    def append(
        self,
        table: Table,
        rows: DataFrame,
        row_count: int | None = None,
        complete: RowFinalizer | None = None,
    ) -> int: ...

    def merge(
        self, table: Table, keys: DataFrame, rows: DataFrame | None = None
    ) -> None: ...


@dataclass(frozen=True)
class UpsertResult:
    """Counts of incoming rows inserted, updated or unchanged, and of existing rows deleted."""

    inserted: int = 0
    updated: int = 0
    kept: int = 0
    deleted: int = 0

    @property
    def incoming(self) -> int:
        return self.inserted + self.updated + self.kept


def read_matching(writer: Writer, table: Table, keys: DataFrame) -> DataFrame:
    """Return the stored rows matching single-column `keys`. Either side may have a hot key."""
    return semi_join(writer.around(table, keys), distinct_keys(keys))


def get_last_id(writer: Writer, table: Table) -> int:
    """Return the table's id high-water mark, floored at 0. New ids start after it."""
    return max(writer.highest_id(table) or 0, 0)


def with_next_ids(
    writer: Writer,
    table: Table,
    rows: DataFrame,
    order: list[str],
    row_count: int | None = None,
) -> DataFrame:
    """Assign positive ids above the table's high-water mark, increasing with `order`.

    Skips the sort if `row_count` is large and the order can be derived from an id bitmap.
    """
    last_id = get_last_id(writer, table)
    if (
        len(order) == 1
        and not is_small_row_count(row_count or 0)
        and (bitmap := IdBitmap.of(rows, *order))
    ):
        return bitmap.numbered(rows, table.id, last_id)
    return with_new_ids(rows, table.id, order, last_id, row_count)


def insert(
    writer: Writer,
    table: Table,
    rows: DataFrame,
    order: list[str],
    now: datetime | None = None,
    row_count: int | None = None,
) -> int:
    """Append rows, filling omitted columns with defaults. Generated ids increase with `order`.

    Ids are assigned in several passes, so `rows` should be materialized or cheap to read. A known
    `row_count` saves one pass and avoids writing a large load twice.
    """
    if table.generated and table.id not in rows.columns:
        rows = with_next_ids(writer, table, rows, order, row_count)
    return writer.append(
        table, with_defaults(rows, table, resolve_run_time(now)), row_count
    )


def upsert(
    writer: Writer,
    table: Table,
    rows: DataFrame,
    *,
    on: str | None = None,
    overwrite: Sequence[str] | None = None,
    now: datetime | None = None,
    remove: DataFrame | None = None,
    row_count: int | None = None,
) -> UpsertResult:
    """Insert rows with a new `on` key and update the rows that already exist.

    `on` defaults to the table's id and must be unique in `rows`; deduplicate with
    `get_latest_per_key` if needed. `overwrite` lists the columns to update and defaults to all
    other incoming columns. Only actual changes are written, so the upsert is idempotent.
    `remove` holds `on` values to delete in the same pass. If `rows` is already materialized,
    pass its exact `row_count` to avoid materializing it again.
    """
    on, now = on or table.id, resolve_run_time(now)
    if writer.is_empty(table):
        return UpsertResult(inserted=insert(writer, table, rows, [on], now, row_count))
    if overwrite is None:
        overwrite = [
            name for name in rows.columns if name != on and name in table.columns
        ]

    if row_count is None:
        rows, metrics = materialize_with_metrics(rows, packed)
        row_count = metrics["count"]
    rows = writer.differing(table, rows, on, list(overwrite))
    keys = rows.select(on) if remove is None else rows.select(on).union(remove)
    existing = read_matching(writer, table, keys)
    changes = resolve_upsert(
        existing, with_defaults(rows, table, now), on, overwrite, table.stamp
    )
    if remove is not None:
        deletes = semi_join(existing.select(on), remove).withColumn(
            ACTION, F.lit(DELETED)
        )
        changes = changes.unionByName(deletes, allowMissingColumns=True)
    changes, counts = materialize_with_metrics(
        changes.where(F.col(ACTION) != KEPT),
        packed,
        **{
            action: F.count_if(F.col(ACTION) == action)
            for action in (INSERTED, UPDATED, DELETED)
        },
    )

    def filter_by_action(*actions: str) -> DataFrame:
        return changes.where(F.col(ACTION).isin(*actions)).drop(ACTION)

    if counts[UPDATED] or counts[DELETED]:
        writer.merge(
            table,
            filter_by_action(UPDATED, DELETED).select(on),
            filter_by_action(UPDATED),
        )
    if counts[INSERTED]:
        inserts = filter_by_action(INSERTED)
        inserts = inserts if table.id in rows.columns else inserts.drop(table.id)
        insert(writer, table, inserts, [on], now, counts[INSERTED])
    unchanged_count = row_count - counts[INSERTED] - counts[UPDATED]
    return UpsertResult(
        counts[INSERTED], counts[UPDATED], unchanged_count, counts[DELETED]
    )


def deduplicate_against_ledgers(
    writer: Writer, rows: DataFrame, key: str, *ledgers: Table
) -> DataFrame:
    """Drop duplicates and rows whose `key` is already in `ledgers`, since input may be redelivered.

    Rows with the same key must be identical, as only the partitions that `rows` map to are read.
    """

    def read_seen_keys(ledger: Table) -> DataFrame:
        return writer.around(ledger, rows.select(ledger.arrangement.column)).select(key)

    return anti_join(rows.distinct(), union_all(map(read_seen_keys, ledgers)))
