"""Storage-independent access to the shop tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from shopmart.operators.changes import apply_changes
from shopmart.operators.joins import prepare_for_skew_join
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import CATEGORIES, CUSTOMERS, FEEDS, LINES, ORDERS, PRODUCTS
from shopmart.schema.table import Table
from shopmart.sources.store import Store


class Shop:
    """The shop's tables, CDC feeds and staging tables, each loaded lazily on first access."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = cache(read)

    @property
    def categories(self) -> DataFrame:
        return self.read(CATEGORIES)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self.read(LINES)

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Shop:
        """Return a new Shop with the given tables replaced by the supplied DataFrames."""
        return Shop(
            lambda table: overrides[table] if table in overrides else self.read(table)
        )

    def after_changes(self, *tables: Table) -> Shop:
        """Return a new Shop with the CDC feeds of `tables` applied (all four by default)."""

        def apply_feed(table: Table) -> DataFrame:
            rows = apply_changes(self.read(table), self.read(FEEDS[table]), table.id)
            return rows if table is LINES else prepare_for_skew_join(rows, table.id)

        return self.replacing({table: apply_feed(table) for table in tables or FEEDS})


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<table>.parquet` with its declared schema to avoid schema inference."""
    return spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet")


def open_shop(spark: SparkSession, source: str) -> Shop:
    """Open the shop at `source`, reading tables from its store or falling back to Parquet files."""
    store = Store(spark, source)

    def read(table: Table) -> DataFrame:
        if table in store:
            return store.read(table).select(*table.columns)
        return read_table(spark, source, table)

    return Shop(read)


def copy_missing_tables(shop: Shop, store: Store, *tables: Table) -> None:
    """Copy `tables` from the shop into the store, skipping those that already exist."""
    with store.transaction() as txn:
        missing = [table for table in tables if table not in store]
        run_concurrently(
            store.spark,
            [partial(txn.copy, table, shop.read(table)) for table in missing],
        )


def open_working_copy(
    spark: SparkSession, shop: Shop, target: str | None, *tables: Table
) -> Store:
    """Open the store at `target` and copy in any missing `tables` so that a job can modify them."""
    store = Store(spark, target)
    copy_missing_tables(shop, store, *tables)
    return store
