"""Read incoming files as a stream, and replay stored tables through such a stream.

No job here drops late data: an old order can still get a line, and a change can arrive weeks out of
order. The streams therefore have no event-time watermark. Job state is kept in stored tables, where
it is committed atomically with the results and no key is pinned to a single task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.runtime import filesystem
from shopmart.runtime.scratch import packed, new_scratch_path, scratch_scope
from shopmart.runtime.session import run_concurrently
from shopmart.schema.table import Table
from shopmart.sources.shop import Shop

REPLAY_DELIVERIES = 3


@dataclass(frozen=True)
class Inbox:
    """A stream of Parquet files under `<folder>/<table name>/`, with one job's checkpoint at `progress`.

    Without a trigger `interval` such as '1 minute', the job processes the available files and stops.
    """

    spark: SparkSession
    folder: str
    progress: str
    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30

    def consume(
        self, tables: Sequence[Table], handler: Callable[[Shop, int], None]
    ) -> None:
        """Call `handler` with the rows of `tables` and the batch id for each micro-batch.

        The last batch may be replayed after a restart, so `handler` must be idempotent. All tables
        are read by one query, which ensures that the store has a single writer.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            def read_table(table: Table) -> DataFrame:
                return batch_df.where(F.col(table.name).isNotNull()).select(
                    f"{table.name}.*"
                )

            with scratch_scope(self.spark):
                handler(Shop(read_table), batch_id)

        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(self._arrivals, tables),
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = combined.writeStream.foreachBatch(handle_batch).trigger(**trigger)
        query = writer.option("checkpointLocation", self.progress).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @property
    def stream_id(self) -> str:
        """The query id Spark assigned when it created the checkpoint. Batch ids are scoped to it."""
        return json.loads(
            filesystem.read_text(self.spark, f"{self.progress}/metadata")
        )["id"]

    def _arrivals(self, table: Table) -> DataFrame:
        """Stream the table's incoming rows, each wrapped in a struct column named after the table."""
        table_dir = f"{self.folder}/{table.name}"
        filesystem.make_folder(self.spark, table_dir)
        reader = self.spark.readStream.schema(table.schema).options(
            maxBytesPerTrigger=self.max_batch_bytes, recursiveFileLookup=True
        )
        return reader.parquet(table_dir).select(
            F.struct(*table.columns).alias(table.name)
        )


def replay(
    spark: SparkSession, shop: Shop, *tables: Table, deliveries: int = REPLAY_DELIVERIES
) -> Iterator[Inbox]:
    """Deliver entire stored tables to a new inbox in chunks, yielding the inbox after each one.

    Running a job at every yield backfills it; between runs it stops and resumes from its checkpoint.
    """
    staging_dir = new_scratch_path(spark, "outbox")
    inbox = Inbox(
        spark, new_scratch_path(spark, "inbox"), new_scratch_path(spark, "progress")
    )

    def stage_table(table: Table) -> None:
        rows = _assign_deliveries(shop.read(table), table, deliveries)
        packed(rows.write).partitionBy("delivery").parquet(
            f"{staging_dir}/{table.name}"
        )
        filesystem.make_folder(spark, f"{inbox.folder}/{table.name}")

    run_concurrently(spark, [partial(stage_table, table) for table in tables])
    for delivery in range(deliveries):
        for table in tables:
            partition_dir = f"{staging_dir}/{table.name}/delivery={delivery}"
            if filesystem.exists(spark, partition_dir):
                filesystem.move(
                    spark, partition_dir, f"{inbox.folder}/{table.name}/{delivery}"
                )
        yield inbox


def _assign_deliveries(rows: DataFrame, table: Table, deliveries: int) -> DataFrame:
    """Add a `delivery` column that splits rows into roughly equal chunks in publication order."""
    order_column = next(
        name
        for name in ("published_at", "received_at", table.id)
        if name in rows.columns
    )
    with_sort_key = rows.withColumn("_sent", F.col(order_column).cast("double"))
    bounds = with_sort_key.approxQuantile(
        "_sent", [n / deliveries for n in range(1, deliveries)], 0.01
    )
    exceeds_bounds = [(F.col("_sent") > bound).cast("int") for bound in bounds]
    return with_sort_key.withColumn("delivery", sum(exceeds_bounds, F.lit(0))).drop(
        "_sent"
    )
