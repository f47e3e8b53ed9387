"""Tests for the table store: atomic transactions, partition rewrites and the scratch directory."""

from decimal import Decimal
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shopmart.runtime import scratch
from shopmart.schema.shop import CATEGORIES, LINES
from shopmart.schema.star import FACT_SALES
from shopmart.schema.table import Field
from shopmart.sources import partitions
from shopmart.sources import store as store_module
from shopmart.sources.shop import open_shop
from shopmart.sources.store import Store
from shopmart.sources.writes import UpsertResult, upsert
from shopmart.warehouse.load import load_warehouse
from tests.rows import make_df, values


def add(store, *rows):
    with store.transaction() as txn:
        txn.append(CATEGORIES, make_df(store.spark, CATEGORIES, rows))


def list_data_files(store):
    return set(Path(store.root).rglob("part-*.parquet"))


def test_failed_write_rolls_back_all_tables(spark, store):
    add(store, (1, "a"))
    failing_df = store.read(CATEGORIES).withColumn("name", F.raise_error(F.lit("lost")))
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.append(LINES, make_df(spark, LINES, [(1, 1, 1, 1, Decimal(1))]))
        txn.replace(CATEGORIES, failing_df)
    for reader in (store, Store(spark, store.root)):
        assert values(reader.read(CATEGORIES)) == [(1, "a")]
        assert LINES not in reader


def test_overwriting_table_from_itself_preserves_earlier_snapshot(store):
    add(store, (1, "a"))
    snapshot_df = store.read(CATEGORIES)
    with store.transaction() as txn:
        txn.replace(CATEGORIES, snapshot_df.withColumn("name", F.upper("name")))
    assert values(snapshot_df) == [(1, "a")]
    assert values(store.read(CATEGORIES)) == [(1, "A")]


def test_conflicting_commit_is_rejected(spark, store):
    stale_store = Store(spark, store.root)
    add(store, (1, "a"))
    with pytest.raises(FileExistsError):
        add(stale_store, (2, "b"))
    assert values(Store(spark, store.root).read(CATEGORIES)) == [(1, "a")]


def test_store_opens_latest_version(spark, store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.reserve_ids(CATEGORIES, {"category_id": version})
        assert Store(spark, store.root).highest_id(CATEGORIES) == version


def test_merge_rewrites_only_partitions_with_matching_keys(spark, store, monkeypatch):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 10)
    df = (
        spark.range(40, numPartitions=4)
        .toDF("category_id")
        .withColumn("name", F.lit("a"))
    )
    with store.transaction() as txn:
        txn.append(CATEGORIES, df)
    original_files = set(store.read(CATEGORIES).inputFiles())
    for expected_rewrites, key in enumerate((15, 35), start=1):
        with store.transaction() as txn:
            upsert(txn, CATEGORIES, make_df(spark, CATEGORIES, [(key, "b")]))
        assert (
            len(original_files - set(store.read(CATEGORIES).inputFiles()))
            == expected_rewrites
        )
    assert values(store.read(CATEGORIES)) == [
        (n, "ab"[n in (15, 35)]) for n in range(40)
    ]


def test_range_partition_sizes_stay_bounded_with_sparse_ids(store, monkeypatch):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 5)
    ids = [
        None,
        -(2**63),
        *range(20),
        *(2**power for power in range(30, 63)),
        2**63 - 1,
    ]
    for batch in (ids[::2], ids[1::2]):
        add(store, *((row_id, "a") for row_id in batch))
    assert values(store.read(CATEGORIES), "category_id") == [
        (row_id,) for row_id in ids
    ]
    assert (
        max(partition.rows for partition in store.tables[CATEGORIES.name].partitions)
        <= 10
    )


@pytest.fixture
def written_tables(monkeypatch):
    """Record the target table name of each write, in order."""
    original_write = store_module.write_partitioned
    table_names = []

    def spy_write(df, path, *args):
        table_names.append(Path(path).parent.name)
        return original_write(df, path, *args)

    monkeypatch.setattr(store_module, "write_partitioned", spy_write)
    return table_names


def test_copy_writes_once_and_recomputes_partition_ranges(
    spark, store, monkeypatch, written_tables
):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 10)
    for start in (0, 3):
        rows = [(n**5, "a") for n in range(start, start + 40)]
        with store.transaction() as txn:
            assert txn.copy(CATEGORIES, make_df(spark, CATEGORIES, rows)) == 40
        # The 10th, 20th and 30th ids each start a new range partition.
        assert [
            partition.rows for partition in store.tables[CATEGORIES.name].partitions
        ] == [9, 10, 10, 11]
        assert values(store.read(CATEGORIES)) == rows
    assert written_tables == [CATEGORIES.name] * 2


def test_initial_load_writes_fact_table_once(
    spark, store, sample_shop, monkeypatch, written_tables
):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 50)
    load_warehouse(open_shop(spark, sample_shop), store)
    assert written_tables.count(FACT_SALES.name) == 1
    assert (
        len(store.tables[FACT_SALES.name].partitions)
        > store.row_count(FACT_SALES) / 100
    )


def test_file_count_stays_constant_across_repeated_merges(spark, store):
    add(store, (1, "a"), (2, "b"))
    for batch_id in range(20):
        update_df = make_df(spark, CATEGORIES, [(1, str(batch_id))])
        with store.transaction() as txn:
            txn.merge(CATEGORIES, update_df.select("category_id"), update_df)
        assert (
            len(list_data_files(store))
            == len(list(Path(store.root).rglob("*.json")))
            == 2
        )
    assert values(Store(spark, store.root).read(CATEGORIES)) == [(1, "19"), (2, "b")]


def test_small_files_are_compacted(store, monkeypatch):
    monkeypatch.setattr(partitions, "MOST_WRITES_PER_PARTITION", 2)
    for row_id in range(6):
        add(store, (row_id, "a"))
        assert len(store.read(CATEGORIES).inputFiles()) <= 2
    assert store.read(CATEGORIES).count() == 6


def test_cleanup_preserves_files_from_other_runs(store):
    add(store, (1, "a"))
    existing_files = {path for path in Path(store.root).rglob("*") if path.is_file()}
    store_module._owned_writes.clear()
    store_module._owned_state_files.clear()
    for _ in range(3):
        with store.transaction() as txn:
            txn.replace(CATEGORIES, store.read(CATEGORIES))
    assert all(path.exists() for path in existing_files)


def test_upsert_writes_nulls_reports_counts_and_is_idempotent(spark, store):
    add(store, (1, "a"), (2, "b"), (3, "c"))
    source_df = make_df(spark, CATEGORIES, [(1, "a"), (2, None), (4, "d")])
    delete_keys_df = make_df(spark, CATEGORIES, [(3,), (9,)]).select("category_id")
    with store.transaction() as txn:
        assert upsert(
            txn, CATEGORIES, source_df, remove=delete_keys_df
        ) == UpsertResult(1, 1, 1, 1)
    assert values(store.read(CATEGORIES)) == [(1, "a"), (2, None), (4, "d")]
    version = store.version
    with store.transaction() as txn:
        assert upsert(
            txn, CATEGORIES, source_df, remove=delete_keys_df
        ) == UpsertResult(kept=3)
    assert store.version == version


def test_schema_evolution_only_allows_adding_nullable_columns(store):
    add(store, (1, "a"))
    with store.transaction() as txn:
        txn.create(CATEGORIES.with_fields(Field("note", "string", required=False)))
        for field in (Field("name", "int"), Field("rank", "int")):
            with pytest.raises(TypeError):
                txn.create(CATEGORIES.with_fields(field))
    add(store, (2, "b"))
    assert values(store.read(CATEGORIES)) == [(1, "a", None), (2, "b", None)]


def test_scratch_files_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    def materialize_to_file(df):
        return Path(urlparse(scratch.materialize(df).inputFiles()[0]).path)

    outer_file = materialize_to_file(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = materialize_to_file(spark.range(3))
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert outer_file.is_relative_to(shared_dir) and scoped_file.is_relative_to(
        shared_dir
    )
    assert outer_file.exists() and not scoped_file.exists()


def test_materialize_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.shopmart.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.materialize(spark.range(3))


def test_metrics_fall_back_to_file_scan_on_observation_timeout(spark, monkeypatch):
    test_finished = Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: test_finished.wait()))
    monkeypatch.setattr(scratch, "OBSERVATION_WAIT_SECONDS", 0.01)
    _, metrics = scratch.materialize_with_metrics(spark.range(5), highest=F.max("id"))
    test_finished.set()
    assert metrics == {"count": 5, "highest": 4}
