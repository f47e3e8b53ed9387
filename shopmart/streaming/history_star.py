"""A star schema with SCD Type 2 dimensions, maintained from all four CDC streams.

Customers and products are versioned. Facts are restated when their line or order changes, and each
references the versions in effect at order time. The store also holds current replicas of the shop's
tables, because an order change event carries no line data.

Each micro-batch updates all of these tables in one transaction, so readers always see a consistent
snapshot. The final state is independent of arrival order and duplicate deliveries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.times import as_utc_instant
from shopmart.jobs.history import CUSTOMER_HISTORY, PRODUCT_HISTORY, Scd2History
from shopmart.jobs.replication import replicate
from shopmart.operators.history import join_version_as_of
from shopmart.operators.joins import distinct_keys, semi_join
from shopmart.runtime.scratch import scratch_scope
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import CATEGORIES, FEEDS, SHOP_TABLES
from shopmart.schema.star import DIM_DATE, FACT_SALES
from shopmart.schema.table import Field
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.store import Store, Transaction
from shopmart.streaming.inbox import Inbox, replay
from shopmart.warehouse.corrections import find_affected_lines, restate_lines
from shopmart.warehouse.extract import LINE_ID, Batch
from shopmart.warehouse.reports import facts_with
from shopmart.warehouse.star import Star, date_rows, report_orphans

# For each history, the fact columns that hold its key and its version.
HISTORY_JOIN_KEYS = {
    CUSTOMER_HISTORY: ["customer_key", "customer_version"],
    PRODUCT_HISTORY: ["product_key", "product_version"],
}

# A version is null if the customer or product did not exist at order time.
VERSIONED_FACTS = FACT_SALES.with_fields(
    Field("customer_key", "bigint"),
    Field("product_key", "bigint"),
    Field("ordered_at", "timestamp_ntz"),
    Field("customer_version", "int", required=False),
    Field("product_version", "int", required=False),
)

HISTORY_STAR = Star(VERSIONED_FACTS, {DIM_DATE: date_rows})


def _store_initial_facts(txn: Transaction, shop: Shop) -> None:
    batch = Batch.of(shop, shop.lines, HISTORY_STAR.has_categories)
    report_orphans(txn, batch)
    HISTORY_STAR.store_dimensions(txn, shop, batch)
    facts = batch.sales.withColumns(
        {version: F.lit(1) for _, version in HISTORY_JOIN_KEYS.values()}
    )
    HISTORY_STAR.insert_facts(txn, facts, batch.sale_count)


def initialize_history_star(shop: Shop, store: Store) -> None:
    """Run the initial load from the shop's pre-CDC snapshot, unless it has already run."""
    if VERSIONED_FACTS in store:
        return
    with scratch_scope(store.spark), store.transaction() as txn:
        HISTORY_STAR.create(txn)
        copy_steps = [
            partial(txn.copy, table, shop.read(table)) for table in SHOP_TABLES
        ]
        history_steps = [
            partial(history.start, txn, shop.read(history.of))
            for history in HISTORY_JOIN_KEYS
        ]
        run_concurrently(
            store.spark,
            [partial(_store_initial_facts, txn, shop), *copy_steps, *history_steps],
        )


def _read_versions(reader: Store | Transaction, history: Scd2History) -> DataFrame:
    """Read the stored versions, renaming the key and version columns to match the fact table."""
    key, version = HISTORY_JOIN_KEYS[history]
    return reader.read(history.table).withColumnsRenamed(
        {history.key: key, "version_no": version}
    )


def _with_versions(txn: Transaction, sales: DataFrame) -> DataFrame:
    """Add the customer and product versions in effect at each sale's order time."""

    def lookup_versions(history: Scd2History) -> DataFrame:
        key, version = HISTORY_JOIN_KEYS[history]
        stored_versions = semi_join(
            _read_versions(txn, history), distinct_keys(sales.select(key))
        )
        lookup_keys = sales.select(
            LINE_ID, key, as_utc_instant("ordered_at").alias("at")
        )
        return join_version_as_of(
            lookup_keys, stored_versions, key, F.col("at"), LINE_ID, [version]
        ).drop(key, "at")

    customer_versions, product_versions = run_concurrently(
        txn.spark, [partial(lookup_versions, h) for h in HISTORY_JOIN_KEYS]
    )
    return sales.join(customer_versions, LINE_ID).join(product_versions, LINE_ID)


def apply_to_history_star(store: Store, micro_batch: Shop) -> None:
    """Apply one micro-batch of the four feeds to the replicas, histories and facts."""
    with store.transaction() as txn:
        HISTORY_STAR.create(txn)
        changes = {table: micro_batch.read(feed) for table, feed in FEEDS.items()}
        steps = {
            table: partial(replicate, txn, table, changes[table]) for table in FEEDS
        }
        steps |= {
            history: partial(history.merge, txn, changes[history.of])
            for history in HISTORY_JOIN_KEYS
        }
        results = dict(
            zip(steps, run_concurrently(store.spark, steps.values()), strict=True)
        )

        shop = Shop(txn.read)
        changed_keys = {table: results[table].keys for table in FEEDS}
        revisions = {history.of: results[history] for history in HISTORY_JOIN_KEYS}
        affected_lines = find_affected_lines(
            txn, HISTORY_STAR, shop, changed_keys, revisions
        )
        restate_lines(
            txn, HISTORY_STAR, shop, affected_lines, enrich=partial(_with_versions, txn)
        )


def follow_history_star(inbox: Inbox, shop: Shop, store: Store) -> None:
    """Maintain the star schema from the four CDC streams, starting from the `shop` snapshot."""
    initialize_history_star(shop, store)
    inbox.consume(
        list(FEEDS.values()),
        lambda micro_batch, _: apply_to_history_star(store, micro_batch),
    )


def sales_as_ordered(store: Store) -> DataFrame:
    """Return each fact with its country, product name, category and list price as of order time."""
    customer_keys = HISTORY_JOIN_KEYS[CUSTOMER_HISTORY]
    product_keys = HISTORY_JOIN_KEYS[PRODUCT_HISTORY]
    customers = _read_versions(store, CUSTOMER_HISTORY).select(
        *customer_keys, "country"
    )
    categories = store.read(CATEGORIES).withColumnRenamed("name", "category_name")
    products = (
        _read_versions(store, PRODUCT_HISTORY)
        .withColumnsRenamed({"name": "product_name", "unit_price": "list_price"})
        .join(categories, "category_id", "left")
        .select(*product_keys, "product_name", "category_name", "list_price")
    )
    dim_columns = [*customers.columns, *products.columns]
    return (
        facts_with(store, DIM_DATE)
        .join(customers, customer_keys, "left")
        .join(products, product_keys, "left")
        .select(
            LINE_ID,
            "order_id",
            "full_date",
            *dim_columns,
            "quantity",
            "unit_price",
            "revenue"
        )
    )


def stream_history_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay all four feeds as streams, and return each sale with its attributes as of order time."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    for inbox in replay(spark, shop, *FEEDS.values(), deliveries=2):
        follow_history_star(inbox, shop, store)
    return sales_as_ordered(store)
