"""Corrections for changes the watermark load misses: cancellations, updates, deletes, late rows."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.conditions import any_of, first_matching_label
from shopmart.functions.money import line_revenue
from shopmart.functions.times import as_utc_instant, clock_in_zone, date_key
from shopmart.operators.changes import apply_net_changes, compute_net_changes
from shopmart.operators.joins import lookup_by_keys, union_all
from shopmart.operators.sieve import SMALL_KEY_SET_THRESHOLD, BloomFilter
from shopmart.runtime.scratch import (
    packed,
    scratch_scope,
    materialize,
    materialize_with_metrics,
)
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import CUSTOMERS, FEEDS, LINES, ORDERS, PRODUCTS
from shopmart.schema.star import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, ORPHAN_LINES
from shopmart.schema.table import Table
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.store import Store
from shopmart.sources.writes import UpsertResult, Writer, upsert
from shopmart.warehouse.extract import LINE_ID, Batch, resolve_lines, select_sales
from shopmart.warehouse.load import Warehouse, load_warehouse
from shopmart.warehouse.star import STAR, Star, report_orphans

log = getLogger(__name__)

_PARENT_KEYS = {CUSTOMERS: "customer_key", PRODUCTS: "product_key"}


def _summarize_parent_changes(
    table: Table, changed: DataFrame, present: DataFrame, revised: DataFrame | None
) -> tuple[DataFrame, dict]:
    """Return each id's delete flag (`is_gone`) and first revision time (`since`), plus metrics."""
    events = changed.join(present, table.id, "left_anti").select(
        table.id,
        F.lit(True).alias("is_gone"),
        F.lit(None).cast("timestamp").alias("since"),
    )
    if revised is not None:
        events = events.union(revised.select(table.id, F.lit(False), "changed_at"))
    summary = events.groupBy(F.col(table.id).alias(_PARENT_KEYS[table])).agg(
        F.max("is_gone").alias("is_gone"), F.min("since").alias("since")
    )
    first_day = F.min(date_key(clock_in_zone("since", "UTC")))
    return materialize_with_metrics(
        summary, gone=F.count_if("is_gone"), first_day=first_day
    )


def _prefilter_affected_facts(
    facts: DataFrame, summaries: Sequence[DataFrame], parent_metrics: Sequence[dict]
) -> DataFrame:
    """Return a superset of the facts with a deleted parent or dated since the earliest revision."""
    days = [
        metrics["first_day"]
        for metrics in parent_metrics
        if metrics["first_day"] is not None
    ]
    flagged = facts
    conditions = [F.col("date_key") >= day for day in days]
    for key, summary, metrics in zip(
        _PARENT_KEYS.values(), summaries, parent_metrics, strict=True
    ):
        bloom_filter = BloomFilter.of(
            summary.where("is_gone").select(key), metrics["gone"]
        )
        if not bloom_filter:
            return facts
        flagged = bloom_filter.flagged(flagged, f"_gone_{key}")
        conditions.append(F.col(f"_gone_{key}"))
    return flagged.where(any_of(conditions)).select(*facts.columns)


def find_facts_with_changed_parents(
    facts: DataFrame,
    shop: Shop,
    changed: Mapping[Table, DataFrame],
    revised: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return facts whose customer or product was deleted, or revised at or before the order time.

    If no parent was deleted, facts older than the earliest revision are not scanned.
    """
    valid_products = shop.products.join(shop.categories, "category_id", "left_semi")
    tasks = [
        partial(
            _summarize_parent_changes,
            table,
            changed[table],
            present,
            revised.get(table),
        )
        for table, present in ((CUSTOMERS, shop.customers), (PRODUCTS, valid_products))
    ]
    summaries, parent_metrics = zip(
        *run_concurrently(facts.sparkSession, tasks), strict=True
    )
    if not any(metrics["gone"] for metrics in parent_metrics):
        days = [metrics["first_day"] for metrics in parent_metrics if metrics["count"]]
        facts = facts.where(F.col("date_key") >= min(days)) if days else facts.limit(0)
    elif sum(metrics["count"] for metrics in parent_metrics) > SMALL_KEY_SET_THRESHOLD:
        facts = _prefilter_affected_facts(facts, summaries, parent_metrics)

    conditions = [F.col("is_affected"), F.col("is_gone")]
    if revised:
        conditions.append(as_utc_instant("ordered_at") >= F.col("since"))
    facts = facts.withColumn("is_affected", F.lit(False))
    for key, summary in zip(_PARENT_KEYS.values(), summaries, strict=True):
        joined = facts.join(summary, key, "left")
        facts = joined.withColumn("is_affected", any_of(conditions)).drop(
            "is_gone", "since"
        )
    return facts.where("is_affected")


def find_affected_lines(
    writer: Writer,
    star: Star,
    shop: Shop,
    changed: Mapping[Table, DataFrame],
    revised: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Return the ids of lines whose facts may be stale after changes to the ids in `changed`.

    `shop` is the source with the changes applied. A changed customer or product only matters if it
    was deleted, which removes its sales, or restored, in which case its lines are in the orphan
    table. Repricing a best seller therefore affects no facts. Facts that reference dimension
    versions are also affected by changes in `revised` at or before their order time. The fact
    table is scanned at most once.
    """
    candidates = [
        changed[LINES],
        lookup_by_keys(shop.lines, changed[ORDERS]),
        find_facts_with_changed_parents(
            writer.read(star.facts), shop, changed, revised or {}
        ),
        writer.read(ORPHAN_LINES),
    ]
    return union_all(df.select(LINE_ID) for df in candidates)


def restate_lines(
    writer: Writer,
    star: Star,
    shop: Shop,
    line_ids: DataFrame,
    *,
    now: datetime | None = None,
    refresh: Mapping[Table, DataFrame] | None = None,
    enrich: Callable[[DataFrame], DataFrame] = lambda sales: sales,
) -> UpsertResult:
    """Insert, update or delete the facts for the given lines so that they match `shop`.

    Retained facts keep their `sale_key`. `enrich` adds the fact columns that are not derived from
    the line itself.
    """
    line_ids = materialize(line_ids.distinct(), packed)
    batch = Batch.of_few(
        shop, lookup_by_keys(shop.lines, line_ids), star.has_categories
    )
    non_orphan_ids = line_ids.join(batch.orphans, LINE_ID, "left_anti")
    non_sale_ids = line_ids.join(batch.sales, LINE_ID, "left_anti")
    facts, *_ = run_concurrently(
        writer.spark,
        [
            lambda: enrich(batch.sales).select(*star.facts.attributes),
            lambda: star.store_dimensions(writer, shop, batch, now, refresh),
            lambda: report_orphans(writer, batch, non_orphan_ids),
        ],
    )
    return upsert(writer, star.facts, facts, on=LINE_ID, remove=non_sale_ids)


def correct_warehouse(
    shop: Shop, warehouse: Warehouse, *, star: Star = STAR, now: datetime | None = None
) -> UpsertResult:
    """Apply the shop's four CDC feeds to a loaded star schema. Idempotent.

    Afterwards the facts match a full reload of the updated source, and changed customers and
    products are overwritten in their dimensions.
    """

    def compact_feed(table: Table) -> DataFrame:
        return materialize(
            compute_net_changes(shop.read(FEEDS[table]), table.id, table.columns),
            packed,
        )

    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        star.create(txn)
        compacted = run_concurrently(
            warehouse.spark, [partial(compact_feed, table) for table in FEEDS]
        )
        net_changes = dict(zip(FEEDS, compacted, strict=True))
        changed = {table: net_changes[table].select(table.id) for table in FEEDS}
        updated_shop = shop.replacing(
            {t: apply_net_changes(shop.read(t), net_changes[t], t.id) for t in FEEDS}
        )
        refresh = {
            DIM_CUSTOMER: changed[CUSTOMERS].toDF(DIM_CUSTOMER.id),
            DIM_PRODUCT: changed[PRODUCTS].toDF(DIM_PRODUCT.id),
        }
        affected_ids = find_affected_lines(txn, star, updated_shop, changed)
        result = restate_lines(
            txn, star, updated_shop, affected_ids, now=now, refresh=refresh
        )
    log.info("corrected facts: %s", result)
    return result


def detect_fact_drift(facts: DataFrame, shop: Shop) -> DataFrame:
    """Return the lines whose fact is 'missing', 'extra' or 'changed' relative to the source."""
    compare_columns = [name for name in FACT_SALES.attributes if name != LINE_ID]
    stored = facts.select(
        LINE_ID, *(F.col(name).alias(f"stored_{name}") for name in compare_columns)
    )
    # Source revenue is derived from other columns, so compute it after the shuffle.
    sales = select_sales(resolve_lines(shop, shop.lines, with_category=False)).drop(
        "revenue"
    )
    joined = (
        stored.withColumn("is_stored", F.lit(True))
        .join(sales.withColumn("is_sale", F.lit(True)), LINE_ID, "full")
        .withColumn("revenue", line_revenue())
    )
    has_mismatch = any_of(
        ~F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in compare_columns
    )
    drift = first_matching_label(
        {
            "missing": F.isnull("is_stored"),
            "extra": F.isnull("is_sale"),
            "changed": has_mismatch,
        }
    )
    return joined.where(drift.isNotNull()).select(
        LINE_ID,
        drift.alias("drift"),
        "stored_revenue",
        F.col("revenue").alias("source_revenue"),
    )


def cdc_fact_corrections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the warehouse, apply the four CDC feeds and return the corrected facts."""
    shop = open_shop(spark, source)
    warehouse = Store(spark, target)
    load_warehouse(shop, warehouse)
    correct_warehouse(shop, warehouse)
    return warehouse.read(FACT_SALES).drop("sale_key")


def warehouse_drift_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the watermark load before and after the source changes, and report the remaining drift."""
    shop = open_shop(spark, source)
    warehouse = Store(spark, target)
    load_warehouse(shop, warehouse)
    updated_shop = shop.after_changes()
    load_warehouse(updated_shop, warehouse)
    return detect_fact_drift(warehouse.read(FACT_SALES), updated_shop)
