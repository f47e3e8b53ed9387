"""Star schema definitions and batch writes to their dimension and fact tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from logging import getLogger

from pyspark.sql import DataFrame

from shopmart.functions.money import line_revenue
from shopmart.functions.times import calendar_parts, date_of_key, resolve_run_time
from shopmart.operators.bitmap import IdBitmap
from shopmart.operators.edits import with_defaults, with_new_ids
from shopmart.operators.joins import filter_by_keys
from shopmart.runtime.scratch import materialize_with_metrics
from shopmart.runtime.session import run_concurrently
from shopmart.schema.star import (
    CONTROL,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    FACT_SALES_WITH_CATEGORY,
    ORPHAN_LINES,
)
from shopmart.schema.table import Table
from shopmart.sources.partitions import is_small_row_count
from shopmart.sources.shop import Shop
from shopmart.sources.writes import (
    UpsertResult,
    Writer,
    get_last_id,
    read_matching,
    upsert,
)
from shopmart.warehouse.extract import LINE_ID, Batch

log = getLogger(__name__)

# The only fact columns overwritten when a line is reloaded.
MEASURES = ("quantity", "unit_price", "revenue")


def date_rows(_: Shop, keys: DataFrame) -> DataFrame:
    dates = keys.withColumn("full_date", date_of_key("date_key"))
    return dates.withColumns(calendar_parts("full_date"))


def customer_rows(shop: Shop, keys: DataFrame) -> DataFrame:
    customers = shop.customers.withColumnRenamed("customer_id", "customer_key").drop(
        "signed_up_at"
    )
    return filter_by_keys(customers, keys)


def product_rows(shop: Shop, keys: DataFrame) -> DataFrame:
    column_mapping = {"product_id": "product_key", "unit_price": "current_price"}
    return (
        filter_by_keys(shop.products.withColumnsRenamed(column_mapping), keys)
        .join(shop.categories.withColumnRenamed("name", "category_name"), "category_id")
        .drop("category_id", "created_at")
    )


def category_rows(shop: Shop, keys: DataFrame) -> DataFrame:
    column_mapping = {"category_id": "category_key", "name": "category_name"}
    return shop.categories.withColumnsRenamed(column_mapping).join(
        keys, "category_key", "left_semi"
    )


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions, each mapped to a function that builds rows for given keys."""

    facts: Table
    dimensions: Mapping[Table, Callable[[Shop, DataFrame], DataFrame]]

    @property
    def has_categories(self) -> bool:
        return DIM_CATEGORY in self.dimensions or DIM_CATEGORY.id in self.facts.columns

    def create(self, writer: Writer) -> None:
        """Create the absent tables. Raises TypeError if another kind of star is stored there."""
        writer.create(*self.dimensions, self.facts, CONTROL, ORPHAN_LINES)
        if writer.columns_of(self.facts) != self.facts.columns:
            raise TypeError(
                f"the stored {self.facts.name} belongs to another kind of star"
            )

    def store_dimensions(
        self,
        writer: Writer,
        shop: Shop,
        batch: Batch,
        now: datetime | None = None,
        refresh: Mapping[Table, DataFrame] | None = None,
    ) -> dict[Table, UpsertResult]:
        """Upsert the dimension rows referenced by the batch's sales.

        A changed customer or product with no new sales keeps its existing row, unless its key is
        listed in `refresh`.
        """
        sales = batch.sales

        def upsert_dimension(table: Table) -> UpsertResult:
            keys = sales.select(table.id)
            if refresh and table in refresh:
                keys = keys.union(
                    read_matching(writer, table, refresh[table]).select(table.id)
                )
            keys, metrics = materialize_with_metrics(keys.distinct())
            dimension_rows = self.dimensions[table](shop, keys)
            # An initial load only needs an approximate count to compute key ranges before writing.
            row_count = metrics["count"] if writer.is_empty(table) else None
            return upsert(writer, table, dimension_rows, now=now, row_count=row_count)

        results = run_concurrently(
            writer.spark,
            [partial(upsert_dimension, table) for table in self.dimensions],
        )
        return dict(zip(self.dimensions, results, strict=True))

    def store_facts(
        self, writer: Writer, batch: Batch, overwrite: Sequence[str] = MEASURES
    ) -> UpsertResult:
        """Upsert the batch's sales, updating only the `overwrite` columns of existing facts."""
        facts = batch.sales.select(*self.facts.attributes)
        max_line_id = writer.highest_id(self.facts, LINE_ID)
        if max_line_id is None or max_line_id < batch.lowest_sale_id:
            # Common case: all ids are new, so append without reading existing facts.
            return UpsertResult(
                inserted=self.insert_facts(writer, facts, batch.sale_count)
            )
        # Revenue overflow must fail the run, either during the comparison or during staging.
        row_count = batch.sale_count if "revenue" in overwrite else None
        return upsert(
            writer,
            self.facts,
            facts,
            on=LINE_ID,
            overwrite=overwrite,
            row_count=row_count,
        )

    def insert_facts(self, writer: Writer, sales: DataFrame, row_count: int) -> int:
        """Append `row_count` new sales as facts, assigning surrogate keys in line id order.

        Large batches avoid a sort if their ids fit in a bitmap. The key is then added just before
        the write, along with revenue, so neither column is shuffled.
        """
        sales = sales.drop("revenue")
        last_key = get_last_id(writer, self.facts)
        id_bitmap = (
            None if is_small_row_count(row_count) else IdBitmap.of(sales, LINE_ID)
        )
        if not id_bitmap:
            sales = with_new_ids(sales, self.facts.id, [LINE_ID], last_key, row_count)

        def finalize_facts(df: DataFrame) -> DataFrame:
            keyed = id_bitmap.numbered(df, self.facts.id, last_key) if id_bitmap else df
            facts = keyed.withColumn("revenue", line_revenue())
            return with_defaults(facts, self.facts, resolve_run_time(None))

        return writer.append(self.facts, sales, row_count, finalize_facts)


STAR = Star(
    FACT_SALES,
    {DIM_DATE: date_rows, DIM_CUSTOMER: customer_rows, DIM_PRODUCT: product_rows},
)
CATEGORY_STAR = Star(
    FACT_SALES_WITH_CATEGORY, {**STAR.dimensions, DIM_CATEGORY: category_rows}
)


def report_orphans(
    writer: Writer, batch: Batch, non_orphan_ids: DataFrame | None = None
) -> None:
    """Upsert the batch's orphans into the orphan table and remove lines no longer orphaned.

    Files do not enforce foreign keys, so without this table the watermark would silently skip
    orphans. `non_orphan_ids` holds the ids to remove and defaults to `batch.settled_ids`.
    """
    if batch.orphan_count:
        log.warning(
            "%d lines lack a parent; see %s", batch.orphan_count, ORPHAN_LINES.name
        )
    if batch.orphan_count or not writer.is_empty(ORPHAN_LINES):
        non_orphan_ids = batch.settled_ids if non_orphan_ids is None else non_orphan_ids
        upsert(writer, ORPHAN_LINES, batch.orphans, remove=non_orphan_ids)
