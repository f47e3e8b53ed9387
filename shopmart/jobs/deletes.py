"""Delete from stored tables with RESTRICT, CASCADE or SET NULL foreign key semantics.

Each delete updates all affected tables in one transaction, so a failure never leaves orphan rows.
"""

from collections.abc import Iterator, Sequence
from logging import getLogger

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.conditions import is_true
from shopmart.operators.constraints import ConstraintViolation
from shopmart.operators.edits import delete_where
from shopmart.operators.joins import union_all
from shopmart.runtime.scratch import materialize
from shopmart.schema.shop import CUSTOMERS, LINES, ORDERS, SHOP_TABLES, STAGED_CUSTOMERS
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import open_shop, open_working_copy
from shopmart.sources.store import Store, Transaction

log = getLogger(__name__)


def _get_child_references(
    store: Store, table: Table, related: Sequence[Table]
) -> list[tuple[Table, Field]]:
    """Return foreign keys to `table`. Raises ConstraintViolation if a child table is not stored."""
    references = [
        (child, field)
        for child in related
        for field in child.references
        if field.parent.name == table.name
    ]
    for child, _ in references:
        if child not in store:
            raise ConstraintViolation(
                f"{child.name} may refer to {table.name} but is not stored"
            )
    return references


def _get_referencing_rows(
    store: Store, child: Table, field: Field, where: Column | None
) -> DataFrame:
    parent_rows = store.read(field.parent).where(is_true(where))
    parent_ids = parent_rows.select(F.col(field.parent.id).alias(field.name))
    return store.read(child).join(parent_ids, field.name, "left_semi")


def _delete_matching_rows(txn: Transaction, table: Table, where: Column | None) -> int:
    count = txn.read(table).where(is_true(where)).count()
    if count:
        txn.rewrite(table, is_true(where), lambda rows: delete_where(rows, where))
    log.info("deleted %d rows of %s", count, table.name)
    return count


def require_no_children(
    store: Store,
    table: Table,
    where: Column | None,
    related: Sequence[Table] = SHOP_TABLES,
) -> None:
    """Raise ConstraintViolation if a row in a related table references a matching row."""
    for child, field in _get_child_references(store, table, related):
        if not _get_referencing_rows(store, child, field, where).isEmpty():
            raise ConstraintViolation(
                f"{child.name}.{field.name} still refers to {table.name}"
            )


def delete_rows(
    store: Store,
    table: Table,
    where: Column | None = None,
    related: Sequence[Table] = SHOP_TABLES,
) -> int:
    """Delete the matching rows (all rows if `where` is None) and return the deleted row count.

    Raises ConstraintViolation without deleting anything if a matching row is still referenced, or
    if a child table in `related` is missing from the store.
    """
    require_no_children(store, table, where, related)
    with store.transaction() as txn:
        return _delete_matching_rows(txn, table, where)


def delete_cascade(
    store: Store,
    table: Table,
    where: Column | None = None,
    related: Sequence[Table] = SHOP_TABLES,
) -> DataFrame:
    """Delete the matching rows and, recursively, all rows that reference them.

    Returns each deleted row's `table_name` and `row_id`, and the `root_id` it cascaded from.
    """

    def cascade(
        txn: Transaction, parent: Table, parent_ids: DataFrame
    ) -> Iterator[DataFrame]:
        yield parent_ids.select(
            F.lit(parent.name).alias("table_name"), "row_id", "root_id"
        )
        for child, field in _get_child_references(store, parent, related):
            child_rows = txn.read(child).join(
                parent_ids.toDF(field.name, "root_id"), field.name
            )
            child_ids = materialize(
                child_rows.select(F.col(child.id).alias("row_id"), "root_id")
            )
            yield from cascade(txn, child, child_ids)
            txn.merge(child, child_ids.select(F.col("row_id").alias(child.id)))

    matching_rows = store.read(table).where(is_true(where))
    root_ids = matching_rows.select(table.id, table.id).toDF("row_id", "root_id")
    with store.transaction() as txn:
        deleted_rows = union_all(cascade(txn, table, root_ids))
        _delete_matching_rows(txn, table, where)
    return deleted_rows


def delete_set_null(
    store: Store,
    table: Table,
    where: Column | None = None,
    related: Sequence[Table] = SHOP_TABLES,
) -> int:
    """Delete the matching rows, null the foreign keys to them, and return the deleted row count.

    Raises ConstraintViolation if `related` declares one of those foreign keys as required.
    """
    references = _get_child_references(store, table, related)
    for child, field in references:
        if field.required:
            raise ConstraintViolation(
                f"{child.name}.{field.name} is required and cannot be null"
            )
    with store.transaction() as txn:
        for child, field in references:
            child_rows = _get_referencing_rows(store, child, field, where)
            updates = materialize(
                child_rows.withColumn(field.name, F.lit(None).cast(field.type))
            )
            txn.merge(child, updates.select(child.id), updates)
        return _delete_matching_rows(txn, table, where)


def staged_customers_delete_where(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    country: str = "Portugal",
) -> DataFrame:
    """Delete one country's staged sign-ups and return the rest, including null-country rows."""
    store = open_working_copy(spark, open_shop(spark, source), target, STAGED_CUSTOMERS)
    delete_rows(store, STAGED_CUSTOMERS, F.col("country") == country)
    return store.read(STAGED_CUSTOMERS)


def customers_delete_restrict(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    country: str = "Portugal",
) -> DataFrame:
    """Try to delete one country's customers, and report the blocking orders per customer."""
    store = open_working_copy(
        spark, open_shop(spark, source), target, CUSTOMERS, ORDERS
    )
    in_country = F.col("country") == country
    customer_ids = store.read(CUSTOMERS).where(in_country).select("customer_id")
    try:
        delete_rows(store, CUSTOMERS, in_country)
        deleted = True
    except ConstraintViolation as exc:
        log.warning("delete refused: %s", exc)
        deleted = False
    blocking_orders = (
        store.read(ORDERS)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("blocking_orders"),
            F.min("order_id").alias("first_blocking_order"),
        )
    )
    return (
        customer_ids.join(blocking_orders, "customer_id", "left")
        .fillna({"blocking_orders": 0})
        .withColumn("deleted", F.lit(deleted))
    )


def customers_delete_cascade(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    country: str = "Portugal",
) -> DataFrame:
    """Delete one country's customers with their orders and order lines; list the deleted rows."""
    store = open_working_copy(
        spark, open_shop(spark, source), target, CUSTOMERS, ORDERS, LINES
    )
    deleted_rows = delete_cascade(store, CUSTOMERS, F.col("country") == country)
    return deleted_rows.withColumnRenamed("root_id", "customer_id")


def customers_delete_set_null(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    country: str = "Portugal",
) -> DataFrame:
    """Delete one country's customers, null `customer_id` on their orders, and return all orders."""
    orders = ORDERS.with_fields(ORDERS["customer_id"].optional())
    store = open_working_copy(
        spark, open_shop(spark, source), target, CUSTOMERS, orders
    )
    delete_set_null(store, CUSTOMERS, F.col("country") == country, related=[orders])
    return store.read(orders)
