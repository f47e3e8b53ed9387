"""Shared fixtures, with one Spark session configured to expose time zone or ANSI mode dependence."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shopmart.operators import sequences
from shopmart.runtime.session import build_session
from shopmart.schema.table import Table
from shopmart.sources import partitions
from shopmart.sources.store import Store, Transaction
from tests.awkward_shop import write_edge_case_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The tests run thousands of jobs too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("shopmart tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def finely_cut(monkeypatch) -> None:
    """Split small inputs into as many partitions and slices as a large table would have."""
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 1)
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 3)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopped_after_writing():
    """Return a context manager that fails the job right after it writes the given table's files."""

    @contextmanager
    def inject_failure(target_table: Table) -> Iterator[None]:
        original_put = Transaction._put

        def put_then_fail(txn, table, *args, **kwargs):
            count = original_put(txn, table, *args, **kwargs)
            if table.name == target_table.name:
                raise InterruptedError("stopped on purpose")
            return count

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Transaction, "_put", put_then_fail)
            with pytest.raises(Exception, match="stopped on purpose"):
                yield

    return inject_failure
