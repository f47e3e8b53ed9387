"""Watermark-based incremental load of new order lines into the star schema.

The watermark is the highest processed line id rather than a timestamp, so orders placed in the same
second are not skipped. Dimensions are written first, then facts, then the watermark. A store
commits them atomically, while a database commits them one at a time. Every step is idempotent, so
an interrupted load can be recovered by rerunning it.

Only new ids are read. Later cancellations, updates and deletes are handled by `corrections`.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from logging import getLogger
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.times import resolve_run_time
from shopmart.runtime.scratch import scratch_scope
from shopmart.schema.shop import ORDERS
from shopmart.schema.star import (
    CONTROL,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
)
from shopmart.schema.table import Table
from shopmart.sources.shop import Shop
from shopmart.sources.values import literal_rows
from shopmart.sources.writes import UpsertResult, Writer
from shopmart.warehouse.extract import Batch, lines_above
from shopmart.warehouse.star import CATEGORY_STAR, MEASURES, STAR, Star, report_orphans

log = getLogger(__name__)

DEFAULT_JOB = "sales"


class Warehouse(Protocol):
    """Storage backend for a star schema: a store or a database."""

    spark: SparkSession

    def __contains__(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...

    def between(self, table: Table, low: int | None, high: int | None) -> DataFrame: ...

    def is_empty(self, table: Table) -> bool: ...

    def transaction(self) -> AbstractContextManager[Writer]: ...


class Step(Enum):
    """Steps after which a load can be stopped early."""

    DIMENSIONS = "dimensions"
    FACTS = "facts"


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load run. Dimension counts are the numbers of distinct keys in its facts."""

    watermark_before: int
    extracted_lines: int
    fact_rows: int
    customer_rows: int
    product_rows: int
    date_rows: int
    watermark_after: int
    orphan_lines: int


def detect_star(warehouse: Warehouse) -> Star:
    """Return the star schema variant stored in the warehouse, or the default if there is none."""
    return CATEGORY_STAR if DIM_CATEGORY in warehouse else STAR


def read_watermark(warehouse: Warehouse, job: str = DEFAULT_JOB) -> int:
    """Return the highest line id that `job` has processed, or 0 if it has never run."""
    if warehouse.is_empty(CONTROL):
        return 0
    row = warehouse.read(CONTROL).where(F.col("job_name") == job).first()
    return row.last_watermark if row else 0


def store_watermark(
    writer: Writer, watermark: int, job: str, now: datetime | None = None
) -> None:
    control_row = literal_rows(
        writer.spark, CONTROL, [(job, watermark, resolve_run_time(now))]
    )
    writer.merge(CONTROL, control_row.select("job_name"), control_row)


def set_watermark(
    warehouse: Warehouse,
    watermark: int,
    job: str = DEFAULT_JOB,
    now: datetime | None = None,
) -> None:
    """Set a job's watermark. Lowering it makes the next run reload the lines above it."""
    with warehouse.transaction() as txn:
        store_watermark(txn, watermark, job, now)


def store_batch(
    shop: Shop,
    writer: Writer,
    batch: Batch,
    star: Star = STAR,
    now: datetime | None = None,
    stop_after: Step | None = None,
    overwrite: Sequence[str] = MEASURES,
) -> dict[Table, UpsertResult]:
    """Write a batch's dimensions, facts and orphans, and return upsert results by table.

    A line is removed from the orphan table only after its fact has been written.
    """
    results = dict.fromkeys((*star.dimensions, star.facts), UpsertResult())
    star.create(writer)
    if batch.sale_count:
        results |= star.store_dimensions(writer, shop, batch, now)
        if stop_after is Step.DIMENSIONS:
            return results
        results[star.facts] = star.store_facts(writer, batch, overwrite)
    report_orphans(writer, batch)
    return results


def _adjust_order_time_precision(star: Star, shop: Shop) -> Shop:
    """Truncate `ordered_at` to a date for better compression, unless the fact table stores it."""
    if "ordered_at" in star.facts.columns:
        return shop
    return shop.replacing(
        {ORDERS: shop.orders.withColumn("ordered_at", F.to_date("ordered_at"))}
    )


def load_warehouse(
    shop: Shop,
    warehouse: Warehouse,
    job: str = DEFAULT_JOB,
    *,
    star: Star = STAR,
    now: datetime | None = None,
    stop_after: Step | None = None,
) -> LoadReport:
    """Run one incremental load, creating the tables on the first run.

    The watermark also advances past cancelled lines so that they are not re-read on every run.
    `stop_after` simulates a failure by ending the run early without updating the watermark.
    """
    now = resolve_run_time(now)
    old_watermark = new_watermark = read_watermark(warehouse, job)
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        build_batch = Batch.of_few if old_watermark else Batch.of
        batch = build_batch(
            _adjust_order_time_precision(star, shop),
            lines_above(shop, old_watermark),
            star.has_categories,
        )
        results = store_batch(shop, txn, batch, star, now, stop_after)
        if batch.line_count and stop_after is None:
            new_watermark = batch.highest_id
            store_watermark(txn, new_watermark, job, now)
    report = LoadReport(
        watermark_before=old_watermark,
        extracted_lines=batch.line_count,
        fact_rows=results[star.facts].incoming,
        customer_rows=results[DIM_CUSTOMER].incoming,
        product_rows=results[DIM_PRODUCT].incoming,
        date_rows=results[DIM_DATE].incoming,
        watermark_after=new_watermark,
        orphan_lines=batch.orphan_count,
    )
    log.info("%s: %s", job, report)
    return report
