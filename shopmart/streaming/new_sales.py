"""Join new lines to their new orders across two CDC streams, regardless of arrival order.

An order may arrive arbitrarily long after its lines. A stream-stream join would keep both streams
in executor state indefinitely, with each order pinned to one task, so the inserts are persisted in
tables instead.
"""

from pyspark.sql import DataFrame, SparkSession

from shopmart.functions.conditions import not_cancelled
from shopmart.functions.money import line_revenue
from shopmart.operators.changes import get_distinct_inserts
from shopmart.operators.joins import distinct_keys, anti_join, prepare_for_skew_join
from shopmart.runtime.scratch import materialize, materialize_with_metrics
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import FEEDS, LINE_CHANGES, LINES, ORDER_CHANGES, ORDERS
from shopmart.schema.star import FACT_SALES
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.store import Store, Transaction
from shopmart.sources.writes import read_matching, deduplicate_against_ledgers
from shopmart.streaming.inbox import Inbox, replay


def _build_inserts_table(name: str, table: Table) -> Table:
    return (
        FEEDS[table]
        .projected(name, "change_id", *table.columns)
        .arranged_by("order_id")
    )


ORDER_INSERTS = _build_inserts_table("order_inserts", ORDERS)
LINE_INSERTS = _build_inserts_table("line_inserts", LINES)
PENDING_LINES = _build_inserts_table("waiting_lines", LINES)

NEW_SALES = Table(
    "new_sales",
    (
        Field("line_change_id", "bigint"),
        Field("order_change_id", "bigint"),
        LINE_CHANGES["order_item_id"],
        LINE_CHANGES["order_id"],
        LINE_CHANGES["product_id"],
        ORDER_CHANGES["customer_id"],
        ORDER_CHANGES["ordered_at"],
        FACT_SALES["revenue"],
    ),
    key_width=2,
)


def _matches(lines: DataFrame, orders: DataFrame) -> DataFrame:
    active_orders = orders.where(not_cancelled()).withColumnRenamed(
        "change_id", "order_change_id"
    )
    joined = lines.withColumnRenamed("change_id", "line_change_id").join(
        active_orders, "order_id"
    )
    return joined.withColumn("revenue", line_revenue())


def _read_prior_inserts(
    txn: Transaction, inserts_table: Table, new_rows: DataFrame
) -> DataFrame:
    """Read one stream's stored inserts that may match `new_rows` from the other stream."""
    return prepare_for_skew_join(
        read_matching(txn, inserts_table, new_rows.select("order_id")), "order_id"
    )


def _update_pending_lines(
    txn: Transaction, unmatched: DataFrame, new_orders: DataFrame
) -> None:
    matched_lines = read_matching(txn, PENDING_LINES, new_orders.select("order_id"))
    matched_order_ids, metrics = materialize_with_metrics(
        matched_lines.select("order_id").distinct()
    )
    if metrics["count"]:
        txn.merge(PENDING_LINES, matched_order_ids, unmatched)
    else:
        txn.append(PENDING_LINES, unmatched)


def match_new_sales(store: Store, micro_batch: Shop) -> None:
    """Store a micro-batch's new inserts and the matches they produce, and update pending lines."""
    with store.transaction() as txn:

        def get_new_inserts(feed: Table, ledger: Table) -> DataFrame:
            inserts = get_distinct_inserts(micro_batch.read(feed), *ledger.attributes)
            return materialize(
                deduplicate_against_ledgers(txn, inserts, "change_id", ledger)
            )

        orders, lines = run_concurrently(
            store.spark,
            [
                lambda: get_new_inserts(ORDER_CHANGES, ORDER_INSERTS),
                lambda: get_new_inserts(LINE_CHANGES, LINE_INSERTS),
            ],
        )
        known_orders = _read_prior_inserts(txn, ORDER_INSERTS, lines).unionByName(
            orders
        )
        prior_line_matches = _matches(
            _read_prior_inserts(txn, LINE_INSERTS, orders), orders
        )
        matches = _matches(lines, known_orders).unionByName(prior_line_matches)
        unmatched = anti_join(lines, distinct_keys(known_orders.select("order_id")))
        rows_by_table = {NEW_SALES: matches, ORDER_INSERTS: orders, LINE_INSERTS: lines}
        run_concurrently(
            store.spark,
            [
                lambda: txn.append_all(rows_by_table),
                lambda: _update_pending_lines(txn, unmatched, orders),
            ],
        )


def run_new_sales_stream(inbox: Inbox, store: Store) -> None:
    """Append each line to the stored sales once its order arrives, unless inserted as cancelled.

    Lines whose order has not been inserted yet are tracked in `waiting_lines`.
    """
    inbox.consume(
        [ORDER_CHANGES, LINE_CHANGES],
        lambda micro_batch, _: match_new_sales(store, micro_batch),
    )


def stream_new_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the order and line feeds as streams, and return the stored matches."""
    store = Store(spark, target)
    for inbox in replay(spark, open_shop(spark, source), ORDER_CHANGES, LINE_CHANGES):
        run_new_sales_stream(inbox, store)
    return store.read(NEW_SALES)
