"""Upsert a raw price list into the product table by SKU."""

from dataclasses import replace
from datetime import datetime
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.conditions import first_matching_label
from shopmart.functions.parsing import parse_price
from shopmart.operators.changes import get_latest_per_key
from shopmart.operators.constraints import any_null, violates_domain
from shopmart.operators.edits import ACTION, resolve_upsert
from shopmart.operators.joins import flag_parent_exists
from shopmart.runtime.session import run_concurrently
from shopmart.schema.shop import PRODUCTS, STAGED_PRODUCTS, refusals_of
from shopmart.schema.table import Field
from shopmart.sources.shop import open_shop, open_working_copy
from shopmart.sources.store import Store
from shopmart.sources.writes import UpsertResult, deduplicate_against_ledgers, upsert

log = getLogger(__name__)

# The product table with the time at which a price list last changed each row.
CATALOG = replace(
    PRODUCTS.with_fields(Field("touched_at", "timestamp", required=False)),
    stamp="touched_at",
)
REJECTED_PRICES = refusals_of(STAGED_PRODUCTS, "refused_prices")

PRICE_LIST_COLUMNS = ("category_id", "name", "unit_price")


def validate_price_list(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the parsed `price` and a rejection `reason` (null if valid) to each request."""
    price = parse_price(F.col("unit_price"), signed=False)
    reason = first_matching_label(
        {
            "missing": any_null(*STAGED_PRODUCTS.columns),
            "unknown_category": ~F.col("known"),
            "too_long": violates_domain(PRODUCTS["sku"], PRODUCTS["name"]),
            "bad_price": price.isNull(),
        }
    )
    return flag_parent_exists(requests, categories, "category_id", "known").select(
        *requests.columns, price.alias("price"), reason.alias("reason")
    )


def merge_price_list(
    store: Store,
    requests: DataFrame,
    categories: DataFrame,
    now: datetime | None = None,
) -> UpsertResult:
    """Upsert the latest valid request for each SKU, and quarantine invalid ones with a reason.

    Existing products keep their id and creation time. Only new or changed products get a new
    `touched_at` timestamp, so the merge is idempotent.
    """
    validated = validate_price_list(requests, categories)
    valid = validated.where(F.col("reason").isNull()).withColumn(
        "unit_price", F.col("price")
    )
    latest = get_latest_per_key(
        valid.select("request_id", "sku", *PRICE_LIST_COLUMNS), "sku", "request_id"
    )
    with store.transaction() as txn:
        txn.create(CATALOG)
        not_yet_rejected = deduplicate_against_ledgers(
            txn, requests, "request_id", REJECTED_PRICES
        )
        newly_rejected = validate_price_list(not_yet_rejected, categories).where(
            F.col("reason").isNotNull()
        )
        upsert_result, rejected_count = run_concurrently(
            store.spark,
            [
                lambda: upsert(
                    txn, CATALOG, latest.drop("request_id"), on="sku", now=now
                ),
                lambda: txn.append(REJECTED_PRICES, newly_rejected),
            ],
        )
    log.info("price list: %s; refused %d requests", upsert_result, rejected_count)
    return upsert_result


def product_catalog_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Merge the staged price list, and return each stored product with its upsert action."""
    shop = open_shop(spark, source)
    store = open_working_copy(spark, shop, target, PRODUCTS)
    before = store.read(PRODUCTS).select("sku", *PRICE_LIST_COLUMNS)
    merge_price_list(store, shop.read(STAGED_PRODUCTS), shop.categories, now)
    after = store.read(CATALOG)
    actions = resolve_upsert(before, after, "sku", PRICE_LIST_COLUMNS).select(
        "sku", ACTION
    )
    return after.join(actions, "sku")
