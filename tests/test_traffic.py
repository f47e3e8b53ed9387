"""Tests for the shuffle volume, write volume and per-task load of writes and checks."""

from contextlib import contextmanager
from datetime import date
from types import SimpleNamespace
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from shopmart.jobs import totals
from shopmart.jobs.replication import replicate
from shopmart.operators import bitmap, sieve
from shopmart.operators.bitmap import IdBitmap
from shopmart.operators.edits import differing_rows
from shopmart.operators.joins import filter_by_keys, lookup_by_keys, join_parent_flag
from shopmart.runtime.scratch import materialize
from shopmart.schema import shop as tables
from shopmart.schema.star import FACT_SALES
from shopmart.sources import partitions
from shopmart.sources.shop import Shop, open_working_copy
from shopmart.sources.writes import UpsertResult, upsert
from shopmart.streaming.inbox import replay
from shopmart.warehouse import corrections
from shopmart.warehouse.load import load_warehouse
from shopmart.warehouse.star import customer_rows, product_rows
from tests.rows import values

ROWS = 120_000


@pytest.fixture(autouse=True)
def no_batch_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})


@contextmanager
def traffic(spark):
    """Yield shuffle and output metrics for the Spark jobs in the block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {id_ for job in jobs for id_ in job.stageIds}
    )
    stages = list(map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids))
    metrics.shuffled_rows = sum(s.shuffleWriteRecords() for s in stages)
    metrics.shuffled_bytes = sum(s.shuffleWriteBytes() for s in stages)
    metrics.written_rows = sum(s.outputRecords() for s in stages)
    metrics.written_bytes = sum(s.outputBytes() for s in stages)
    metrics.rows_per_task = max(
        s.shuffleReadRecords() / max(s.numTasks(), 1) for s in stages
    )


def generated(spark, table, count=ROWS, **columns):
    """Generate synthetic rows for `table`.

    `columns` maps column names to SQL expressions over `id`. Other bigint columns default to
    `id`, and the rest to constants.
    """
    defaults = {"bigint": "id", "date": "'2026-01-01'"}
    defaults |= dict.fromkeys(("timestamp", "timestamp_ntz"), defaults["date"])
    select_exprs = [
        f"CAST({columns.get(name, defaults.get(type_, 1))} AS {type_}) AS {name}"
        for name, type_ in table.types.items()
    ]
    return materialize(
        spark.range(1, count + 1, numPartitions=2).selectExpr(*select_exprs)
    )


@pytest.fixture(scope="module")
def shop(spark):
    """Build a shop with many lines per order and a feed updating every 20th line's quantity."""
    foreign_keys = {"order_id": "1 + id % 6000", "product_id": "1 + id % 2000"}
    change_exprs = {
        name: expr.replace("id", "id * 20") for name, expr in foreign_keys.items()
    }
    change_exprs |= {"order_item_id": "id * 20", "op": "'update'", "quantity": 2}
    order_exprs = {
        "customer_id": "1 + id % 2000",
        "ordered_at": "DATE'2025-12-01' + int(id % 90)",
    }
    dfs_by_table = {
        tables.CATEGORIES: generated(spark, tables.CATEGORIES, 1),
        tables.PRODUCTS: generated(spark, tables.PRODUCTS, 2000, category_id=1),
        tables.CUSTOMERS: generated(spark, tables.CUSTOMERS, 2000),
        tables.ORDERS: generated(spark, tables.ORDERS, 6000, **order_exprs),
        tables.LINES: generated(spark, tables.LINES, **foreign_keys),
        tables.LINE_CHANGES: generated(
            spark, tables.LINE_CHANGES, ROWS // 20, **change_exprs
        ),
    }
    return Shop(dfs_by_table.__getitem__)


@pytest.mark.parametrize("most_pages", [1, sieve.MOST_PAGES])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_pages
):
    monkeypatch.setattr(sieve, "MOST_PAGES", most_pages)
    edge_cases = spark.createDataFrame(
        [(None,), (-(2**63),), (2**63 - 1,)], "id bigint"
    )
    df = spark.range(ROWS).union(edge_cases)
    keys = spark.range(0, ROWS, 4).union(edge_cases)
    bloom_filter = sieve.BloomFilter.of_many(keys)
    assert bloom_filter.candidates(keys).count() == keys.count()
    assert (
        bloom_filter.candidates(df).count() + bloom_filter.ruled_out(df).count()
        == df.count()
    )


def test_merge_across_all_partitions_avoids_full_shuffle(shop, store, monkeypatch):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 10_000)
    null_id_lines = shop.lines.where("order_item_id < 3").withColumn(
        "order_item_id", F.lit(None)
    )
    lines = shop.lines.union(null_id_lines)
    batch = shop.read(tables.LINE_CHANGES).select(*tables.LINES.columns)
    with store.transaction() as txn:
        txn.copy(tables.LINES, lines)
    with traffic(store.spark) as metrics, store.transaction() as txn:
        txn.merge(tables.LINES, batch.select("order_item_id"), batch)
    assert metrics.shuffled_rows < ROWS / 2
    expected = lines.withColumn("quantity", F.expr("if(order_item_id % 20 = 0, 2, 1)"))
    assert differing_rows(store.read(tables.LINES), expected).isEmpty()
    assert store.row_count(tables.LINES) == ROWS + 2


def test_repeated_merges_compact_files(shop, store, monkeypatch):
    monkeypatch.setattr(partitions, "MOST_WRITES_PER_PARTITION", 1)
    with store.transaction() as txn:
        txn.copy(tables.LINES, shop.lines)
        for line_id in (1, 2, 3):
            batch = shop.lines.where(F.col("order_item_id") == line_id)
            txn.merge(tables.LINES, batch.select("order_item_id"), batch)
            assert len(txn.read(tables.LINES).inputFiles()) <= 2
    assert differing_rows(store.read(tables.LINES), shop.lines).isEmpty()


def test_sparse_key_lookup_avoids_full_shuffle(spark, shop):
    keys = shop.read(tables.LINE_CHANGES).select("order_item_id")
    with traffic(spark) as metrics:
        assert lookup_by_keys(shop.lines, keys).count() == ROWS // 20
    assert metrics.shuffled_rows < ROWS / 2


def test_finding_facts_with_deleted_parents_avoids_full_shuffle(spark, shop):
    facts = generated(spark, FACT_SALES)
    changed = {
        tables.CUSTOMERS: spark.range(4001, ROWS, 20).toDF("customer_id"),
        tables.PRODUCTS: spark.range(4002, ROWS, 2000).toDF("product_id"),
    }
    with traffic(spark) as metrics:
        assert (
            corrections.find_facts_with_changed_parents(
                facts, shop, changed, {}
            ).count()
            == 5800 + 58
        )
    assert metrics.shuffled_rows < ROWS / 2


def test_join_parent_flag_matches_left_join_with_null_missing_and_duplicate_keys(spark):
    df = spark.createDataFrame(
        [(key,) for key in (None, 1, 1, 2, 3, 4, 5, 6)], "key int"
    )
    flags = [
        (None, True),
        (1, True),
        (2, False),
        (3, None),
        (4, True),
        (4, True),
        (5, True),
    ]
    parents = spark.createDataFrame([*flags, (5, False)], "key int, flag boolean")
    actual = join_parent_flag(df, parents, "key", "flag")
    assert values(actual) == values(df.join(parents, "key", "left"))


def test_load_shuffles_lines_only_for_order_join_key_assignment_and_partitioning(
    shop, store
):
    with traffic(store.spark) as metrics:
        assert load_warehouse(shop, store).fact_rows == ROWS
    assert metrics.shuffled_rows < 3.7 * ROWS


def test_replayed_upsert_shuffles_unchanged_rows_once_per_side(spark, store):
    with store.transaction() as txn:
        txn.copy(FACT_SALES, generated(spark, FACT_SALES, date_key=1))
    overrides = {
        "quantity": "nullif(sign(id % 20), 0)",
        "order_item_id": f"nullif(id, {ROWS + 2})",
    }
    replayed = generated(spark, FACT_SALES, ROWS + 2, date_key=1, **overrides)
    with traffic(spark) as metrics, store.transaction() as txn:
        result = upsert(
            txn, FACT_SALES, replayed, on="order_item_id", overwrite=["quantity"]
        )
    assert result == UpsertResult(
        inserted=2, updated=ROWS // 20, kept=ROWS - ROWS // 20
    )
    assert differing_rows(store.read(FACT_SALES), replayed).isEmpty()
    assert metrics.shuffled_rows < 3 * ROWS


def test_applying_change_feed_does_not_shuffle_unchanged_rows(spark, shop):
    with traffic(spark) as metrics:
        quantities = values(
            shop.after_changes(tables.LINES).lines.groupBy("quantity").count()
        )
    assert quantities == [(1, ROWS - ROWS // 20), (2, ROWS // 20)]
    assert metrics.shuffled_rows < ROWS / 2


def test_drift_detection_does_not_shuffle_lines_by_product(spark, shop, store):
    load_warehouse(shop, store)
    lines = shop.lines.withColumn("quantity", F.expr("if(order_item_id = 7, 3, 1)"))
    modified_shop = shop.replacing({tables.LINES: lines.where("order_item_id != 8")})
    facts = store.read(FACT_SALES).where("order_item_id != 9")
    with traffic(spark) as metrics:
        drift = values(corrections.detect_fact_drift(facts, modified_shop))
    assert drift == [
        (7, "changed", 1, 3),
        (8, "extra", 1, None),
        (9, "missing", None, 1),
    ]
    assert metrics.shuffled_rows < 3.5 * ROWS


def test_replay_writes_increasing_ids_in_under_one_byte_each(spark):
    lines = generated(spark, tables.LINES)
    with traffic(spark) as metrics:
        list(replay(spark, Shop(lambda _: lines), tables.LINES))
    assert metrics.written_rows == ROWS
    assert metrics.written_bytes < 3 * ROWS


def test_order_totals_are_written_once_and_updated_incrementally(
    shop, store, monkeypatch
):
    with store.transaction() as txn:
        txn.copy(tables.LINES, shop.lines)
    with monkeypatch.context() as patch, traffic(store.spark) as initial_metrics:
        patch.setattr(partitions, "PARTITION_ROWS", 2000)
        totals.initialize_order_totals(store, shop.orders)
    assert initial_metrics.written_rows == 6000
    with traffic(store.spark) as update_metrics:
        totals.apply_line_changes(store, shop.read(tables.LINE_CHANGES))
    assert update_metrics.shuffled_rows < ROWS
    assert values(store.read(totals.ORDER_TOTALS).agg(F.sum("total_amount"))) == [
        (126_000,)
    ]


def test_large_append_is_written_once_and_existing_rows_stay_readable(
    spark, store, monkeypatch
):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 190)
    lines = generated(spark, tables.LINES, 1000)
    in_first_batch = F.expr("order_item_id <= 210 AND order_item_id % 7 = 0")
    with store.transaction() as txn:
        txn.append(tables.LINES, lines.where(in_first_batch))
    with traffic(spark) as metrics, store.transaction() as txn:
        txn.append(tables.LINES, lines.where(~in_first_batch), 970)
    assert metrics.written_rows == 970
    assert (
        max(partition.rows for partition in store.tables[tables.LINES.name].partitions)
        <= 380
    )
    assert store.between(tables.LINES, 200, 400).count() == 201


def test_bitmap_ranks_ids_with_gaps_negatives_and_full_pages(spark):
    ids = [-(2**63), *range(-9000, 9000), *range(2**40, 2**40 + 9000, 7), 2**63 - 1]
    df = spark.createDataFrame([(id_,) for id_ in reversed(ids)], "id bigint")
    ranked = IdBitmap.of(df, "id").numbered(df, "number", after=2**33)
    assert sorted(ranked.collect()) == [
        (id_, 2**33 + n) for n, id_ in enumerate(ids, start=1)
    ]


def test_bitmap_ranks_are_consecutive_across_many_pages(spark):
    df = spark.range(ROWS).withColumn("key", F.expr("id div 60 * 100000 + id % 60"))
    ranked = IdBitmap.of(df, "key").numbered(df, "number")
    assert ranked.where("number = id + 1").count() == ROWS


@pytest.mark.parametrize(
    "key", ["nullif(id, 5)", "greatest(id, 1)", "id * 1000", "string(id)"]
)
def test_bitmap_is_not_built_for_null_duplicate_sparse_or_string_ids(spark, key):
    assert (
        IdBitmap.of(spark.range(10_000).withColumn("key", F.expr(key)), "key") is None
    )


def test_bitmap_is_not_built_above_size_limit(spark, monkeypatch):
    monkeypatch.setattr(bitmap, "MOST_BYTES", 1000)
    assert IdBitmap.of(spark.range(10_000), "id") is None


def test_large_load_assigns_surrogate_keys_without_sorting(shop, store):
    load_warehouse(
        shop.replacing({tables.LINES: shop.lines.where("order_item_id < 9")}), store
    )
    updated_shop = shop.replacing(
        {tables.LINES: shop.lines.where("order_item_id != 9")}
    )
    with traffic(store.spark) as metrics:
        load_warehouse(updated_shop, store)
    has_sequential_key = "sale_key = order_item_id - int(order_item_id > 9)"
    assert store.read(FACT_SALES).where(has_sequential_key).count() == ROWS - 1
    assert metrics.shuffled_rows < 2.8 * ROWS


def test_large_load_assigns_consecutive_surrogate_keys_despite_duplicate_line(
    shop, store
):
    lines = shop.lines.union(shop.lines.where("order_item_id = 9"))
    load_warehouse(shop.replacing({tables.LINES: lines}), store)
    key_stats = store.read(FACT_SALES).agg(
        F.count_distinct("sale_key"), F.max("sale_key")
    )
    assert values(key_stats) == [(ROWS + 1, ROWS + 1)]


@pytest.mark.parametrize("scattered", [False, True])
def test_copy_shuffles_only_when_source_files_are_not_clustered_by_key(
    shop, store, settings, monkeypatch, scattered
):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 10_000)
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    lines = materialize(shop.lines.repartition(24)) if scattered else shop.lines
    with traffic(store.spark) as metrics, store.transaction() as txn:
        assert txn.copy(tables.LINES, lines) == ROWS
    assert metrics.shuffled_rows == pytest.approx(ROWS if scattered else 0, abs=1000)
    assert differing_rows(store.read(tables.LINES), lines).isEmpty()
    lines_in_range = store.between(tables.LINES, 54_001, 56_000)
    assert lines_in_range.count() == 2000 and len(lines_in_range.inputFiles()) <= 2


def test_copying_table_and_applying_change_feed_avoids_full_shuffle(spark, shop):
    with traffic(spark) as metrics:
        store = open_working_copy(spark, shop, None, tables.LINES)
        for predicate in ("change_id % 2 = 0", "change_id % 2 = 1"):
            with store.transaction() as txn:
                replicate(
                    txn, tables.LINES, shop.read(tables.LINE_CHANGES).where(predicate)
                )
    expected = shop.lines.withColumn(
        "quantity", F.expr("if(order_item_id % 20 = 0, 2, 1)")
    )
    assert differing_rows(store.read(tables.LINES), expected).isEmpty()
    assert metrics.shuffled_rows < ROWS


def test_dimension_lookup_does_not_shuffle_rows_without_sales(spark, shop):
    large_shop = shop.replacing(
        {
            tables.CUSTOMERS: generated(spark, tables.CUSTOMERS),
            tables.PRODUCTS: generated(spark, tables.PRODUCTS, category_id=1),
        }
    )
    keys = spark.range(1, ROWS, 20)
    for lookup, key_col in (
        (customer_rows, "customer_key"),
        (product_rows, "product_key"),
    ):
        with traffic(spark) as metrics:
            assert values(lookup(large_shop, keys.toDF(key_col)), key_col) == values(
                keys
            )
        assert metrics.shuffled_rows < ROWS / 2


def test_append_does_not_shuffle_derived_columns(spark, store):
    facts = generated(
        spark, FACT_SALES, sale_key="xxhash64(id)", date_key="id % 3 * 100"
    )
    with traffic(spark) as baseline_metrics, store.transaction() as txn:
        txn.append(FACT_SALES, facts, ROWS)

    def add_sale_key(df):
        return df.withColumn("sale_key", F.xxhash64("order_item_id"))

    with traffic(spark) as derived_metrics, store.transaction() as txn:
        txn.drop(FACT_SALES)
        txn.append(FACT_SALES, facts.drop("sale_key"), ROWS, add_sale_key)
    assert differing_rows(store.read(FACT_SALES), facts).isEmpty()
    assert [(store.highest_id(FACT_SALES),)] == values(facts.agg(F.max("sale_key")))
    assert derived_metrics.shuffled_bytes < baseline_metrics.shuffled_bytes - 4 * ROWS


def test_lookups_and_merges_share_one_bloom_filter_per_batch(spark, shop, monkeypatch):
    monkeypatch.setattr(partitions, "FEW_ROWS", 1000)
    monkeypatch.setattr(sieve.BloomFilter, "of", Mock(wraps=sieve.BloomFilter.of))
    store = open_working_copy(spark, shop, None, tables.LINES)
    for predicate, new_change_count in (
        ("change_id <= 4000", 4000),
        ("change_id > 3000", 2000),
    ):
        with store.transaction() as txn:
            result = replicate(
                txn, tables.LINES, shop.read(tables.LINE_CHANGES).where(predicate)
            )
            assert (result.count, result.removed.count()) == (
                new_change_count,
                new_change_count,
            )
    expected = shop.lines.withColumn(
        "quantity", F.expr("if(order_item_id % 20 = 0, 2, 1)")
    )
    assert differing_rows(store.read(tables.LINES), expected).isEmpty()
    assert sieve.BloomFilter.of.call_count == 2


def test_insert_heavy_change_feed_writes_rows_and_positions_once(
    spark, store, monkeypatch
):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 200)
    id_exprs = dict.fromkeys(("order_item_id", "order_id", "product_id"), "id + 50")
    changes = generated(spark, tables.LINE_CHANGES, 1000, quantity=2, **id_exprs)
    with store.transaction() as txn:
        txn.copy(tables.LINES, generated(spark, tables.LINES, 100))
    with traffic(spark) as metrics, store.transaction() as txn:
        replicate(txn, tables.LINES, changes)
    expected = generated(spark, tables.LINES, 1050, quantity="if(id > 50, 2, 1)")
    assert differing_rows(store.read(tables.LINES), expected).isEmpty()
    assert store.between(tables.LINES, 41, 700).count() == 660
    assert (
        max(part.rows for table in store.tables.values() for part in table.partitions)
        <= 400
    )
    staged_count = 1000
    line_count = 1050
    position_count = 1000
    assert metrics.written_rows == staged_count + line_count + position_count


def test_id_set_is_exact_with_gaps_negatives_duplicates_and_nulls(spark):
    edge_cases = spark.createDataFrame(
        [(None,), (-(2**63),), (2**63 - 1,)], "id bigint"
    )
    ids = spark.range(-9000, 9000).where("id % 3 != 0 AND pmod(id, 1000) < 700")
    df = spark.range(-20_000, 20_000).union(edge_cases)
    keys = ids.union(ids).union(edge_cases)
    id_set = bitmap.IdSet.of(keys)
    members = ids.union(edge_cases.dropna())
    assert id_set.size == members.count()
    assert differing_rows(id_set.members(df), members).isEmpty()
    assert differing_rows(id_set.others(df), df.exceptAll(members)).isEmpty()


def test_id_set_is_not_built_above_size_limit(spark, monkeypatch):
    monkeypatch.setattr(bitmap, "MOST_BYTES_PER_SET", 1000)
    assert bitmap.IdSet.of(spark.range(10_000)) is None


@pytest.mark.parametrize("key", ["id", "xxhash64(id)", "string(id)"])
def test_filter_by_keys_is_exact_for_dense_sparse_and_string_keys(spark, key):
    df = spark.range(ROWS).withColumn("key", F.expr(f"if(id = 0, NULL, {key})"))
    selected = df.where("id % 20 = 0")
    assert differing_rows(
        filter_by_keys(df, selected.select("key")), selected.dropna()
    ).isEmpty()


@pytest.mark.parametrize("key", ["id", "greatest(id, 1)", "nullif(id, 4)"])
def test_join_parent_flag_matches_left_join_for_large_parent_table(spark, key):
    df = spark.range(ROWS + 100).selectExpr(f"nullif(id % {ROWS + 50}, 9) AS key")
    parents = spark.range(ROWS).selectExpr(
        f"{key} AS key", "nullif(id, 2) != 3 AS flag"
    )
    actual = join_parent_flag(df, parents, "key", "flag")
    assert differing_rows(actual, df.join(parents, "key", "left")).isEmpty()
