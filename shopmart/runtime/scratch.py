"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A result that several steps read is written once and read back. Unlike a cache, it survives the
loss of executors, cuts the plan short and tells the optimizer its true size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from queue import Empty, SimpleQueue
from threading import Thread
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from shopmart.runtime.filesystem import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OBSERVATION_WAIT_SECONDS = 5

WriterConfigurator = Callable[[DataFrameWriter], DataFrameWriter]

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_machine(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        folder = OwnedFolder(spark, shared_folder, "shopmart")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder
    return _application_folders[cache_key].path


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, which is deleted when the application exits."""
    return f"{_get_application_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, so they do not accumulate in long jobs."""
    folder = OwnedFolder(spark, _get_application_folder(spark), "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write within the block.

    Peak disk usage of a multi-step job is then that of its largest step, not the sum of all steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _default_writer_config(writer: DataFrameWriter) -> DataFrameWriter:
    return writer


def packed(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable delta encoding and Zstandard compression, which suit tables of ids and amounts."""
    encoding = {
        "parquet.writer.version": "v2",
        "parquet.compression.codec.zstd.level": "1",
    }
    return writer.options(compression="zstd", **encoding)


def write_with_metrics(
    rows: DataFrame,
    path: str,
    configure_writer: WriterConfigurator = _default_writer_config,
    **metrics: Column,
) -> dict:
    """Write rows to a new folder and return the `count` and `metrics` observed during the write."""
    observation = Observation()
    result_queue = SimpleQueue()
    aggregates = [
        expr.alias(name) for name, expr in {"count": F.count("*"), **metrics}.items()
    ]
    configure_writer(rows.observe(observation, *aggregates).write).parquet(path)
    Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
    try:
        return result_queue.get(timeout=OBSERVATION_WAIT_SECONDS)
    except Empty:
        # Observed metrics arrive as a listener event, which Spark may drop under load.
        return _read_back(rows, path).agg(*aggregates).first().asDict()


def _new_staging_path(spark: SparkSession) -> str:
    scope = _scope.get()
    return f"{scope.path}/{uuid4().hex}" if scope else new_scratch_path(spark, "staged")


def materialize(
    rows: DataFrame, configure_writer: WriterConfigurator = _default_writer_config
) -> DataFrame:
    """Write rows to scratch storage and return a DataFrame backed by the written files."""
    path = _new_staging_path(rows.sparkSession)
    configure_writer(rows.write).parquet(path)
    return _read_back(rows, path)


def materialize_with_metrics(
    rows: DataFrame,
    configure_writer: WriterConfigurator = _default_writer_config,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Materialize rows and return the resulting DataFrame with its `count` and `metrics`."""
    path = _new_staging_path(rows.sparkSession)
    metric_values = write_with_metrics(rows, path, configure_writer, **metrics)
    return _read_back(rows, path), metric_values
