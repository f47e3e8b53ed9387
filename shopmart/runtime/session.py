"""SparkSession creation and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Result = TypeVar("Result")

# None of these settings affect results. Skew join handling requires adaptive query execution.
SETTINGS = {
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With a class loader per session, every streaming query would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "shopmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so that a small step does not leave the cluster idle.

    All steps have finished when this returns or raises.
    """
    with ThreadPoolExecutor() as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
        return [future.result() for future in futures]
