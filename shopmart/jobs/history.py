"""SCD Type 2 history of customers and products: versions with validity periods, never overwritten.

Every change is also written to a change log, including no-op changes, because they become relevant
when a late-arriving change precedes them. Each batch rebuilds the versions of its affected keys
from that log, which is partitioned by key so that only the partitions of those keys are read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators.history import build_timeline, build_scd2_versions
from shopmart.operators.joins import distinct_keys
from shopmart.runtime.scratch import materialize_with_metrics
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEEDS,
    PRODUCTS,
    TRACKED_CUSTOMER_COLUMNS,
    TRACKED_PRODUCT_COLUMNS,
)
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import open_shop
from shopmart.sources.store import Store, Transaction
from shopmart.sources.writes import read_matching, deduplicate_against_ledgers


def rebuild_from_log(
    txn: Transaction,
    table: Table,
    log_table: Table,
    key: str,
    changes: DataFrame,
    build_rows: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Append new changes to `log_table`, rebuild their keys in `table`, and return those changes.

    `build_rows` takes the affected keys and all their logged changes, and returns all rows for
    those keys. This makes the result idempotent and independent of arrival order.
    """
    new_changes, metrics = materialize_with_metrics(
        deduplicate_against_ledgers(
            txn, changes.select(*log_table.columns), "change_id", log_table
        )
    )
    if metrics["count"]:
        affected_keys = distinct_keys(new_changes.select(key))
        all_changes = read_matching(txn, log_table, affected_keys).unionByName(
            new_changes
        )
        run_concurrently(
            txn.spark,
            [
                lambda: txn.merge(
                    table, affected_keys, build_rows(affected_keys, all_changes)
                ),
                lambda: txn.append(log_table, new_changes),
            ],
        )
    return new_changes


@dataclass(frozen=True)
class Scd2History:
    """An SCD Type 2 table called `name` that versions the `tracked` columns of a shop table."""

    name: str
    of: Table
    tracked: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.of.id

    @property
    def table(self) -> Table:
        fields = (
            Field(self.key, "bigint"),
            Field("version_no", "int"),
            *(self.of[name].plain() for name in self.tracked),
            Field("valid_from", "timestamp", required=False),
            Field("valid_to", "timestamp", required=False),
            Field("is_current", "boolean"),
        )
        return Table(self.name, fields, key_width=2)

    @property
    def log(self) -> Table:
        log_columns = ("change_id", "op", "changed_at", self.key, *self.tracked)
        return (
            FEEDS[self.of]
            .projected(f"{self.name}_log", *log_columns)
            .arranged_by(self.key)
        )

    def start(self, txn: Transaction, snapshot: DataFrame) -> None:
        """Load `snapshot` as version 1 with a null `valid_from`, unless the history exists."""
        if self.table in txn:
            return
        initial_values = {
            "version_no": 1,
            "valid_from": None,
            "valid_to": None,
            "is_current": True,
        }
        txn.copy(
            self.table,
            snapshot.withColumns(
                {name: F.lit(v) for name, v in initial_values.items()}
            ),
        )

    def merge(self, txn: Transaction, changes: DataFrame) -> DataFrame:
        """Merge changes into the history, in any order, and return those not seen before."""

        def build_versions(
            affected_keys: DataFrame, all_changes: DataFrame
        ) -> DataFrame:
            initial_versions = read_matching(txn, self.table, affected_keys).where(
                F.col("valid_from").isNull()
            )
            return build_scd2_versions(
                build_timeline(initial_versions, all_changes, self.key, self.tracked),
                self.key,
            )

        return rebuild_from_log(
            txn, self.table, self.log, self.key, changes, build_versions
        )


CUSTOMER_HISTORY = Scd2History("customer_history", CUSTOMERS, TRACKED_CUSTOMER_COLUMNS)
PRODUCT_HISTORY = Scd2History("product_history", PRODUCTS, TRACKED_PRODUCT_COLUMNS)


def scd2_customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load customers as initial versions, merge their change feed, and return the history."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    with store.transaction() as txn:
        CUSTOMER_HISTORY.start(txn, shop.customers)
    with store.transaction() as txn:
        CUSTOMER_HISTORY.merge(txn, shop.read(CUSTOMER_CHANGES))
    return store.read(CUSTOMER_HISTORY.table)
