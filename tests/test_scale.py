"""Scalability tests for skew handling, predicate pushdown and data skipping."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmart.functions.times import date_key
from shopmart.jobs import layouts
from shopmart.jobs.replication import replicate
from shopmart.operators.constraints import with_group_size
from shopmart.operators.history import join_state_as_of
from shopmart.operators.joins import (
    distinct_keys,
    semi_join,
    join_aggregate,
    outer_join,
    lookup_by_keys,
    filter_by_key_ranges,
)
from shopmart.operators.sequences import numbered
from shopmart.plans.orders import orders_in_year
from shopmart.runtime.scratch import materialize
from shopmart.schema.shop import CUSTOMERS, FEEDS, LINE_CHANGES, LINES, PRODUCTS
from shopmart.schema.star import FACT_SALES
from shopmart.sources import partitions
from shopmart.sources.shop import open_shop
from shopmart.sources.store import Store
from shopmart.warehouse.corrections import (
    find_affected_lines,
    find_facts_with_changed_parents,
)
from shopmart.warehouse.extract import lines_above, resolve_lines
from shopmart.warehouse.star import STAR
from tests.rows import make_change, make_df

ROWS = 48_000

# Make Spark plan small test tables as it would plan large ones under the default thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(LARGE_DATA_SETTINGS)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share the same key and timestamp."""
    key = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id"))
    columns = {"key": key, "time": F.timestamp_seconds(key)}
    return spark.range(ROWS, numPartitions=8).withColumns(columns)


def max_task_share(rows):
    partition_ids = rows.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(count["counts"].as_py() for count in partition_ids.value_counts()) / len(
        partition_ids
    )


def test_plain_join_to_aggregate_puts_hot_key_in_one_task(skewed):
    assert max_task_share(skewed.join(skewed.groupBy("key").count(), "key")) >= 0.5


def as_of(rows):
    states_df = rows.select(
        "key", F.timestamp_seconds("id").alias("valid_from"), F.struct("id")
    )
    return join_state_as_of(
        rows, states_df.toDF("key", "valid_from", "state"), "key", F.col("time"), "id"
    )


OPERATORS = {
    "join to an aggregate": lambda rows: join_aggregate(
        rows, rows.groupBy("key").count(), "key"
    ),
    "semi join": lambda rows: semi_join(rows, distinct_keys(rows.select("key"))),
    "outer join": lambda rows: outer_join(
        rows.select("id").toDF("key"), rows, "key", True
    ),
    "group size": lambda rows: with_group_size(rows, F.col("key"), "id", "size"),
    "numbers per key": lambda rows: numbered(rows, "number", ["time", "id"], "key"),
    "numbers overall": lambda rows: numbered(rows, "number", ["key", "id"]),
    "as-of lookup": as_of,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_distribute_hot_key_across_tasks(skewed, name):
    assert max_task_share(OPERATORS[name](skewed)) < 0.2


@pytest.mark.parametrize("hot", ["order_id", "product_id"])
def test_extract_uses_skew_join_after_applying_changes(spark, sample_shop, skewed, hot):
    columns = dict.fromkeys(LINES.columns, F.col("id")) | {hot: F.col("key")}
    lines_df = skewed.withColumns(columns).select(*LINES.columns)
    resolved_df = resolve_lines(open_shop(spark, sample_shop).after_changes(), lines_df)
    assert f"SortMergeJoin(skew=true) [{hot}" in executed_plan(resolved_df).toString()


def make_skewed_rows(rows, table, *skewed_cols):
    """Build rows for `table` with `key` in skewed columns, `id` in other bigints, 1 elsewhere."""
    defaults = {
        f.name: F.col("id") if f.type == "bigint" else F.lit(1) for f in table.fields
    }
    columns = defaults | dict.fromkeys(skewed_cols, F.col("key"))
    return rows.select(
        *(columns[f.name].cast(f.type).alias(f.name) for f in table.fields)
    )


def test_corrections_use_skew_joins_for_order_customer_and_product(
    spark, sample_shop, skewed, store
):
    shop = open_shop(spark, sample_shop).replacing(
        {LINES: make_skewed_rows(skewed, LINES, "order_id")}
    )
    changed_keys = {
        table: skewed.select("key").toDF(table.id).distinct() for table in FEEDS
    }
    with store.transaction() as txn:
        facts_df = make_skewed_rows(skewed, FACT_SALES, "customer_key", "product_key")
        txn.append(
            FACT_SALES, facts_df.withColumn("date_key", F.col("sale_key") % 7 * 100)
        )
        plan = executed_plan(
            find_affected_lines(txn, STAR, shop, changed_keys)
        ).toString()
    for join_key in ("order_id", "customer_key", "product_key"):
        assert f"Join(skew=true) [{join_key}" in plan


def executed_plan(rows):
    rows.collect()
    return rows._jdf.queryExecution().executedPlan()


def rows_scanned(rows):
    return (
        executed_plan(rows)
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_watermark_and_year_filters_are_pushed_down(spark, sample_shop, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    new_lines_df = lines_above(open_shop(spark, sample_shop), 77)
    assert "GreaterThan(order_item_id,77)" in executed_plan(new_lines_df).toString()
    year_orders_df = orders_in_year(spark, sample_shop)
    assert "LessThan(ordered_at,2027-01-01" in executed_plan(year_orders_df).toString()


def test_optimized_layouts_enable_data_skipping(spark, sample_shop, tmp_path):
    shop = open_shop(spark, sample_shop)
    by_time_df = layouts.write_orders_by_time(shop.orders, str(tmp_path / "time"))
    by_customer_df = layouts.write_orders_by_customer(
        shop.orders, str(tmp_path / "customer")
    )
    by_price_df = layouts.write_products_by_price(
        shop.products, str(tmp_path / "price")
    )
    may_df = layouts.get_orders_between(
        by_time_df, datetime(2025, 5, 1), datetime(2025, 6, 1)
    )
    assert (
        may_df.count()
        == shop.orders.where("trunc(ordered_at, 'month') = '2025-05-01'").count()
    )
    for filtered_df, full_df in (
        (may_df, by_time_df),
        (layouts.get_customer_orders(by_customer_df, 1), by_customer_df),
        (layouts.get_category_products(by_price_df, 1, Decimal(30)), by_price_df),
    ):
        assert (
            0 < filtered_df.count() <= rows_scanned(filtered_df) < full_df.count() / 4
        )


def test_lookup_with_outlier_key_skips_intermediate_ranges(spark):
    stored_df = materialize(spark.range(ROWS, numPartitions=8))
    keys_df = spark.range(ROWS - 200, ROWS, 2).union(spark.range(5, 6))
    assert sorted(lookup_by_keys(stored_df, keys_df).collect()) == sorted(
        keys_df.collect()
    )
    assert rows_scanned(filter_by_key_ranges(stored_df, keys_df)) <= 2 * ROWS / 8


def test_batch_io_is_independent_of_table_size(spark, monkeypatch):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 1000)

    def measure_io(size):
        store = Store(spark)
        with store.transaction() as txn:
            txn.append(LINES, make_skewed_rows(spark.range(size), LINES))
        before = store.tables[LINES.name].partitions
        batch_df = make_df(
            spark,
            LINE_CHANGES,
            [make_change(1, "delete", 3), make_change(2, "delete", size - 1)],
        )
        with store.transaction() as txn:
            rows_read = txn.around(LINES, batch_df.select(LINES.id)).count()
            replicate(txn, LINES, batch_df)
        assert store.read(LINES).count() == size - 2
        after = store.tables[LINES.name].partitions
        return rows_read, sum(
            partition.rows for partition in before if partition not in after
        )

    assert measure_io(30_000) == pytest.approx(measure_io(3_000), rel=0.1)


def test_batch_without_parent_deletes_skips_older_facts(spark, sample_shop, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    shop = open_shop(spark, sample_shop)
    customer_id = shop.customers.first().customer_id
    hourly_df = spark.range(ROWS, numPartitions=8).selectExpr(
        f"{customer_id}L AS customer_key",
        "id AS product_key",
        "timestampadd(HOUR, -id, TIMESTAMP_NTZ'2026-10-01 05:00:00') AS ordered_at",
    )
    facts_df = hourly_df.withColumn("date_key", date_key("ordered_at"))
    changed_keys = {
        table: spark.range(0).toDF(table.id) for table in (CUSTOMERS, PRODUCTS)
    }
    change_times_df = spark.sql(
        f"SELECT {customer_id}L customer_id, TIMESTAMP'2026-09-30 23:00:00Z' changed_at"
    )

    affected_df = find_facts_with_changed_parents(
        materialize(facts_df), shop, changed_keys, {CUSTOMERS: change_times_df}
    )
    assert sorted(row.product_key for row in affected_df.collect()) == list(range(7))
    assert "(date_key,20260930)" in executed_plan(affected_df).toString()
    assert (
        find_facts_with_changed_parents(
            materialize(facts_df), shop, changed_keys, {}
        ).inputFiles()
        == []
    )

    changed_keys[PRODUCTS] = spark.range(-5, -4).toDF(PRODUCTS.id)
    orphaned_df = facts_df.withColumn("product_key", F.col("product_key") - ROWS)
    assert (
        find_facts_with_changed_parents(
            orphaned_df, shop, changed_keys, {CUSTOMERS: change_times_df}
        ).count()
        == 8
    )
