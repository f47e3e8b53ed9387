"""CLI commands: the operations defined here, plus all discovered reports and predefined jobs."""

import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from shopmart.jobs import backup as backups
from shopmart.jobs.history import CUSTOMER_HISTORY, PRODUCT_HISTORY
from shopmart.operators.constraints import enforce_constraints
from shopmart.plans.views import register_sql_objects
from shopmart.schema.shop import CUSTOMERS, LINES, ORDER_CHANGES, ORDERS, PRODUCTS
from shopmart.schema.star import FACT_SALES
from shopmart.sources.database import Database, DatabaseSettings
from shopmart.sources.shop import open_shop
from shopmart.sources.store import Store
from shopmart.streaming.changes import follow_history, follow_statuses, follow_table
from shopmart.streaming.history_star import follow_history_star
from shopmart.streaming.inbox import Inbox
from shopmart.streaming.new_sales import run_new_sales_stream
from shopmart.streaming.revenue import follow_daily_revenue, follow_product_revenue
from shopmart.streaming.star import load_arriving_lines
from shopmart.streaming.validation import validate_arriving_lines
from shopmart.warehouse.access import ask_warehouse
from shopmart.warehouse.corrections import correct_warehouse, detect_fact_drift
from shopmart.warehouse.database import shop_above
from shopmart.warehouse.load import (
    DEFAULT_JOB,
    load_warehouse,
    read_watermark,
    set_watermark,
    detect_star,
)
from shopmart.warehouse.reports import monthly_revenue, quarterly_sales
from shopmart.warehouse.star import CATEGORY_STAR
from shopmart.warehouse.waiting import load_with_waiting_lines

QUERY_PACKAGES = ("plans", "jobs", "warehouse", "streaming", "models")

# A location of the form `database:<name>` refers to that database; any other is a directory path.
DATABASE_PREFIX = "database:"

STREAMS = {
    "star": load_arriving_lines,
    "history_star": follow_history_star,
    "customers": partial(follow_table, table=CUSTOMERS),
    "products": partial(follow_table, table=PRODUCTS),
    "orders": partial(follow_table, table=ORDERS),
    "lines": partial(follow_table, table=LINES),
    "customer_history": partial(follow_history, history=CUSTOMER_HISTORY),
    "product_history": partial(follow_history, history=PRODUCT_HISTORY),
    "status_audit": follow_statuses,
    "new_sales": lambda inbox, _, store: run_new_sales_stream(inbox, store),
    "daily_revenue": follow_daily_revenue,
    "product_revenue": follow_product_revenue,
    "line_validation": validate_arriving_lines,
}


def _open_warehouse(spark: SparkSession, location: str) -> Store | Database:
    if not location.startswith(DATABASE_PREFIX):
        return Store(spark, location)
    database_name = location.removeprefix(DATABASE_PREFIX)
    settings = DatabaseSettings.named(spark, database_name)
    if settings is None:
        raise ValueError(f"spark.shopmart.{database_name}.url is not set")
    return Database(spark, settings)


def _open_loaded_warehouse(spark: SparkSession, location: str) -> Store | Database:
    warehouse = _open_warehouse(spark, location)
    if FACT_SALES not in warehouse:
        raise FileNotFoundError(f"there is no warehouse at {location}")
    return warehouse


def load(
    spark: SparkSession,
    shop: str,
    warehouse: str,
    job: str = DEFAULT_JOB,
    now: datetime | None = None,
    with_categories: bool = False,
) -> None:
    """Incrementally load order lines added since the job's last run into the warehouse."""
    target = _open_warehouse(spark, warehouse)
    if shop.startswith(DATABASE_PREFIX):
        source = shop_above(_open_warehouse(spark, shop), read_watermark(target, job))
    else:
        source = open_shop(spark, shop)
    star = CATEGORY_STAR if with_categories else detect_star(target)
    load_warehouse(source, target, job, star=star, now=now)


def retry(
    spark: SparkSession, shop: str, warehouse: str, job: str = DEFAULT_JOB
) -> DataFrame:
    """Load new order lines, retry those deferred for a missing parent, and count by outcome."""
    target = _open_warehouse(spark, warehouse)
    outcomes = load_with_waiting_lines(
        open_shop(spark, shop), target, job, star=detect_star(target)
    )
    return outcomes.groupBy("outcome").count().orderBy("outcome")


def rewind(
    spark: SparkSession, warehouse: str, job: str = DEFAULT_JOB, watermark: int = 0
) -> None:
    """Reset a job's watermark so that its next run reloads the order lines above it."""
    set_watermark(_open_loaded_warehouse(spark, warehouse), watermark, job)


def correct(spark: SparkSession, shop: str, warehouse: str) -> None:
    """Apply cancellations, updates and deletes from the four change feeds to the warehouse."""
    target = _open_loaded_warehouse(spark, warehouse)
    correct_warehouse(open_shop(spark, shop), target, star=detect_star(target))


def reconcile(
    spark: SparkSession, shop: str, warehouse: str, with_feeds: bool = False
) -> DataFrame:
    """List the order lines that differ between the fact table and the source shop."""
    source = open_shop(spark, shop)
    facts = _open_loaded_warehouse(spark, warehouse).read(FACT_SALES)
    return detect_fact_drift(facts, source.after_changes() if with_feeds else source)


def verify(spark: SparkSession, warehouse: str) -> None:
    """Fail if the warehouse violates any key, foreign key or not-null constraint."""
    target = _open_loaded_warehouse(spark, warehouse)
    star = detect_star(target)
    enforce_constraints([*star.dimensions, star.facts], target.read)


def report(
    spark: SparkSession,
    warehouse: str,
    by: Literal["month", "quarter"] = "month",
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Report warehouse revenue by month and category, or sales by quarter and all dimensions."""
    build_report = monthly_revenue if by == "month" else quarterly_sales
    return build_report(_open_loaded_warehouse(spark, warehouse), (first_day, last_day))


def backup(spark: SparkSession, shop: str, folder: str) -> None:
    """Write the shop's five tables to a backup directory."""
    backups.back_up(open_shop(spark, shop), Store(spark, folder))


def restore(spark: SparkSession, folder: str, target: str) -> None:
    """Copy all tables from a backup or any other store, overwriting those at the target."""
    backups.restore(Store(spark, folder), Store(spark, target))


def roll_forward(
    spark: SparkSession, folder: str, feed: str, until: datetime, target: str
) -> None:
    """Restore orders to a point in time from a backup and a Parquet order change feed."""
    changes = spark.read.schema(ORDER_CHANGES.schema).parquet(feed)
    backups.restore_as_of(
        Store(spark, folder), ORDERS, changes, until, Store(spark, target)
    )


def follow(
    spark: SparkSession,
    stream: Literal[*STREAMS],
    inbox: str,
    shop: str,
    target: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Run a streaming job over the files in an inbox, once or at an interval such as '1 minute'."""
    stream_source = Inbox(spark, inbox, progress, interval)
    STREAMS[stream](stream_source, open_shop(spark, shop), Store(spark, target))


def sql(spark: SparkSession, shop: str, statement: str) -> DataFrame:
    """Run Spark SQL over the shop's tables, its two views and its order count function."""
    register_sql_objects(open_shop(spark, shop))
    return spark.sql(statement)


def warehouse_sql(
    spark: SparkSession, warehouse: str, statement: str, bind: Sequence[str] = ()
) -> DataFrame:
    """Run Spark SQL over a loaded warehouse, binding each `name=value` to `:name` as a string."""
    bind_params = dict(pair.split("=", 1) for pair in bind)
    return ask_warehouse(
        _open_loaded_warehouse(spark, warehouse), statement, bind_params
    )


OPERATIONS = (
    load,
    retry,
    rewind,
    correct,
    reconcile,
    verify,
    report,
    backup,
    restore,
    roll_forward,
    follow,
    sql,
    warehouse_sql,
)


def _is_shop_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]


def discover_shop_queries() -> list[Callable[..., DataFrame]]:
    """Find all reports and predefined jobs: functions that require only `spark` and `source`."""
    queries = []
    for package in (import_module(f"shopmart.{name}") for name in QUERY_PACKAGES):
        for _, name, _ in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries += [
                function
                for _, function in inspect.getmembers(
                    import_module(name), inspect.isfunction
                )
                if function.__module__ == name and _is_shop_query(function)
            ]
    return queries
