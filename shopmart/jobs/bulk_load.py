"""Create and bulk load the shop's tables, enforcing their declared constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators.constraints import (
    ConstraintViolation,
    find_key_violations,
    with_rejection_reason,
)
from shopmart.operators.joins import flag_parent_exists, union_all
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import SHOP_TABLES, refusals_of
from shopmart.schema.table import Table
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.store import Store, Transaction

NAMESPACE = "shop"


def _validate_primary_key(rows: DataFrame, table: Table) -> None:
    if violation := find_key_violations(rows, table.key).first():
        raise ConstraintViolation(
            f"{table.name}.{table.id} is {violation.problem}: {violation[0]}"
        )


def _validate_rows(rows: DataFrame, table: Table, txn: Transaction) -> DataFrame:
    """Add a rejection `reason` column. Uniqueness conflicts keep the lowest-id valid row."""
    validated = with_rejection_reason(rows, table.fields, txn.read)
    reason = F.col("reason")
    for name in (field.name for field in table.fields if field.unique):
        min_ids = (
            validated.where(reason.isNull())
            .groupBy(name)
            .agg(F.min(table.id).alias(table.id))
        )
        duplicate_reason = F.when(~F.col("is_first"), f"{name}:unique")
        flagged = flag_parent_exists(validated, min_ids, table.id, "is_first")
        validated = flagged.select(
            *rows.columns, F.coalesce(reason, duplicate_reason).alias("reason")
        )
    return validated


def load_shop(shop: Shop, store: Store, namespace: str = NAMESPACE) -> None:
    """Overwrite the store's five tables with the rows of `shop` that satisfy their constraints.

    Spark can then read them by name, e.g. `<namespace>.shop_orders`. Parent tables are loaded
    first, so rejecting a row also rejects the rows that reference it. Rejected rows are written to
    `refused_<table>` with a reason. A null or duplicate primary key raises ConstraintViolation
    before anything is written, since the correct row cannot be determined.
    """
    run_concurrently(
        store.spark,
        [partial(_validate_primary_key, shop.read(t), t) for t in SHOP_TABLES],
    )
    with store.transaction() as txn:
        txn.create(*SHOP_TABLES, *map(refusals_of, SHOP_TABLES))
        txn.expose(namespace, *SHOP_TABLES)
        for table in SHOP_TABLES:
            validated, input_count = (
                _validate_rows(shop.read(table), table, txn),
                shop.read(table).count(),
            )
            valid_count = txn.replace(
                table, validated.where(F.col("reason").isNull()), input_count
            )
            txn.clear(refusals_of(table))
            if valid_count < input_count:
                txn.append(
                    refusals_of(table), validated.where(F.col("reason").isNotNull())
                )


def summarize_load(store: Store) -> DataFrame:
    """Return each table's stored and rejected row counts and next id (highest stored id + 1)."""

    def summarize_table(table: Table) -> DataFrame:
        stored = store.read(table).select(table.id, F.lit(True).alias("stored"))
        rejected = store.read(refusals_of(table)).select(F.lit(None), F.lit(False))
        return stored.union(rejected).agg(
            F.lit(table.name).alias("table_name"),
            F.count_if("stored").alias("stored_rows"),
            F.count_if(~F.col("stored")).alias("refused_rows"),
            F.coalesce(F.max(table.id) + 1, F.lit(1)).alias("next_id"),
        )

    return union_all(map(summarize_table, SHOP_TABLES))


def shop_create_and_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Create the shop's tables at `target`, load them from `source`, and summarize the result."""
    store = Store(spark, target)
    load_shop(open_shop(spark, source), store, namespace)
    return summarize_load(store)
