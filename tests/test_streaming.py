"""Streaming tests for out-of-order input and batch replay after a post-commit crash."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopmart.commands import STREAMS
from shopmart.jobs.history import PRODUCT_HISTORY
from shopmart.jobs.totals import PRODUCT_TOTALS
from shopmart.schema.shop import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEEDS,
    LINE_CHANGES,
    LINES,
    ORDER_CHANGES,
    ORDERS,
    PRODUCT_CHANGES,
    STAGED_LINES,
)
from shopmart.schema.star import FACT_SALES
from shopmart.sources.shop import open_shop
from shopmart.sources.store import Store
from shopmart.streaming import (
    changes,
    history_star,
    new_sales,
    revenue,
    star,
    validation,
)
from shopmart.streaming.inbox import Inbox
from tests.awkward_shop import generate_edge_case_rows
from tests.rows import (
    TINY_SHOP,
    make_arrow_table,
    make_change,
    make_df,
    tiny_shop,
    values,
)

DELIVERIES = 3


def stored(table):
    return lambda store: store.read(table).drop("sale_key")


# Stream name -> (input tables, result reader, query whose specification the result must satisfy).
CASES = {
    "history_star": (
        FEEDS.values(),
        history_star.sales_as_ordered,
        history_star.stream_history_warehouse,
    ),
    "star": ([LINES], stored(FACT_SALES), star.stream_star_load),
    "customers": ([CUSTOMER_CHANGES], stored(CUSTOMERS), changes.stream_cdc_apply),
    "product_history": (
        [PRODUCT_CHANGES],
        stored(PRODUCT_HISTORY.table),
        changes.stream_product_history,
    ),
    "status_audit": (
        [ORDER_CHANGES],
        stored(changes.STATUS_AUDIT),
        changes.stream_status_audit,
    ),
    "new_sales": (
        [ORDER_CHANGES, LINE_CHANGES],
        stored(new_sales.NEW_SALES),
        new_sales.stream_new_sales,
    ),
    "daily_revenue": (
        [LINES],
        stored(revenue.DAILY_REVENUE),
        revenue.stream_daily_revenue,
    ),
    "product_revenue": (
        [LINE_CHANGES],
        stored(PRODUCT_TOTALS),
        revenue.stream_product_revenue,
    ),
    "line_validation": (
        [STAGED_LINES],
        validation.outcomes,
        validation.stream_line_validation,
    ),
}


class CrashingInbox(Inbox):
    """Simulate the worst-case crash: after a batch is committed but before it is checkpointed."""

    def consume(self, tables, process_batch):
        def process_then_fail(batch, batch_id):
            process_batch(batch, batch_id)
            raise InterruptedError("stopped on purpose")

        super().consume(tables, process_then_fail)


def run_shuffled(spark, source, folder: Path, name):
    tables, read_result, _ = CASES[name]
    rows = generate_edge_case_rows()
    inbox_args = (spark, str(folder / "inbox"), str(folder / "progress"))

    def run_stream(inbox):
        STREAMS[name](
            inbox, open_shop(spark, source), Store(spark, str(folder / "store"))
        )

    for table in tables:
        random.Random(table.name).shuffle(rows[table])
        (folder / "inbox" / table.name).mkdir(parents=True)
    for batch_index in range(DELIVERIES):
        for table in tables:
            arrow_table = make_arrow_table(table, rows[table][batch_index::DELIVERIES])
            pq.write_table(
                arrow_table, folder / "inbox" / table.name / f"{batch_index}.parquet"
            )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_stream(CrashingInbox(*inbox_args))
        run_stream(Inbox(*inbox_args))
    return read_result(Store(spark, str(folder / "store"))).toArrow()


@pytest.fixture(scope="module")
def results(spark, awkward_shop, tmp_path_factory):
    run_case = partial(run_shuffled, spark, awkward_shop)
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_case, tmp_path_factory.mktemp(name), name)
            for name in CASES
        }


def test_line_stays_pending_until_its_order_arrives(spark, store):
    line = TINY_SHOP[LINES][0]
    order = (5, *TINY_SHOP[ORDERS][0])
    for feed, row, pending_count, sales_count in (
        (LINE_CHANGES, line, 1, 0),
        (ORDER_CHANGES, order, 0, 1),
    ):
        new_sales.match_new_sales(
            store, tiny_shop(spark, {feed: [make_change(1, "insert", *row)]})
        )
        assert store.read(new_sales.PENDING_LINES).count() == pending_count
        assert store.read(new_sales.NEW_SALES).count() == sales_count


def test_daily_revenue_rejects_batches_from_different_checkpoint(spark, store):
    def add_batch(stream_id, batch_id, lines):
        batch_df = make_df(spark, LINES, lines)
        revenue.add_daily_revenue(
            store, tiny_shop(spark).orders, batch_df, stream_id, batch_id
        )

    add_batch("first", 0, TINY_SHOP[LINES][:1])
    add_batch("first", 1, TINY_SHOP[LINES][1:2])
    for stream_id, batch_id in (("second", 0), ("second", 2), ("first", 0)):
        with pytest.raises(ValueError, match="other saved progress"):
            add_batch(stream_id, batch_id, TINY_SHOP[LINES][2:])
    assert values(store.read(revenue.DAILY_REVENUE), "line_count", "running_total") == [
        (2, 62)
    ]
