"""Apply a change data capture (CDC) feed to a stored table, one batch at a time.

A companion table, `<table>_positions`, tracks the last change applied to each id, including
deletes. It is used to detect late or duplicate changes, even for deleted rows. A batch reads and
writes only the partitions that contain its ids.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.times import to_aware_datetime
from shopmart.operators.changes import is_delete, compute_net_changes
from shopmart.operators.joins import distinct_keys, semi_join
from shopmart.operators.sieve import BloomFilter
from shopmart.runtime.scratch import packed, materialize_with_metrics
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import LINE_CHANGES, LINES
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import open_shop, open_working_copy
from shopmart.sources.store import Transaction


@dataclass(frozen=True)
class ReplicationResult:
    """The result of a batch: the affected ids, the rows removed and the rows added."""

    keys: DataFrame
    removed: DataFrame
    added: DataFrame
    count: int


def get_positions_table(table: Table) -> Table:
    fields = (Field(table.id, "bigint"), Field("change_id", "bigint"))
    return Table(f"{table.name}_positions", fields)


def _get_latest_unapplied_changes(
    txn: Transaction, table: Table, changes: DataFrame, bloom_filter: BloomFilter | None
) -> DataFrame:
    """Return the latest change for each id, if it is newer than the last one applied."""
    positions = txn.around(
        get_positions_table(table), changes.select(table.id), bloom_filter
    )
    applied = positions.toDF("_id", "_applied")
    is_stale = (F.col(table.id) == F.col("_id")) & (
        F.col("change_id") <= F.col("_applied")
    )
    return compute_net_changes(changes, table.id, table.columns).join(
        applied, is_stale, "left_anti"
    )


def replicate(txn: Transaction, table: Table, changes: DataFrame) -> ReplicationResult:
    """Merge a batch of changes into a stored table. Batches may be replayed or arrive out of order.

    One Bloom filter of the batch's ids is reused for all lookups and merges. Rows with new ids are
    assigned their partition ranges up front, so they are written only once.
    """
    bloom_filter = txn.sieve_for(table, changes.select(table.id))
    new_changes, metrics = materialize_with_metrics(
        _get_latest_unapplied_changes(txn, table, changes, bloom_filter),
        packed,
        added=F.count_if(~is_delete()),
    )
    keys = new_changes.select(table.id)
    result = ReplicationResult(
        keys=keys,
        removed=semi_join(txn.around(table, keys, bloom_filter), distinct_keys(keys)),
        added=new_changes.where(~is_delete()).select(*table.columns),
        count=metrics["count"],
    )
    if result.count:
        positions = new_changes.select(table.id, "change_id")
        run_concurrently(
            txn.spark,
            [
                lambda: txn.merge(
                    table, keys, result.added, metrics["added"], bloom_filter
                ),
                lambda: txn.merge(
                    get_positions_table(table),
                    keys,
                    positions,
                    result.count,
                    bloom_filter,
                ),
            ],
        )
    return result


def cdc_apply_order_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    second_batch_from: datetime = datetime(2026, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Apply the order line feed in two batches split by publish time, and return the lines."""
    shop = open_shop(spark, source)
    store = open_working_copy(spark, shop, target, LINES)
    in_first_batch = F.col("published_at") < to_aware_datetime(second_batch_from)
    for batch_filter in (in_first_batch, ~in_first_batch):
        with store.transaction() as txn:
            replicate(txn, LINES, shop.read(LINE_CHANGES).where(batch_filter))
    return store.read(LINES)
