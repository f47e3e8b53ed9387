"""Streaming load of order lines into the star schema."""

from pyspark.sql import DataFrame, SparkSession

from shopmart.schema.shop import LINES
from shopmart.schema.star import FACT_SALES
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.store import Store
from shopmart.streaming.inbox import Inbox, replay
from shopmart.warehouse.extract import Batch
from shopmart.warehouse.load import Warehouse, store_batch
from shopmart.warehouse.star import STAR, Star


def load_arriving_lines(
    inbox: Inbox, shop: Shop, warehouse: Warehouse, star: Star = STAR
) -> None:
    """Load dimensions and then facts for each micro-batch, looking up parent rows in `shop`.

    Progress is tracked by the checkpoint instead of the watermark, so late-arriving lower ids are
    still loaded. Both writes are upserts, so reprocessing a batch creates no duplicates.
    """

    def process_batch(micro_batch: Shop, _: int) -> None:
        with warehouse.transaction() as txn:
            batch = Batch.of_few(
                shop, micro_batch.lines.distinct(), star.has_categories
            )
            store_batch(shop, txn, batch, star)

    inbox.consume([LINES], process_batch)


def stream_star_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the order lines as a stream into the star schema and return the fact table."""
    shop = open_shop(spark, source)
    warehouse = Store(spark, target)
    for inbox in replay(spark, shop, LINES):
        load_arriving_lines(inbox, shop, warehouse)
    return warehouse.read(FACT_SALES)
