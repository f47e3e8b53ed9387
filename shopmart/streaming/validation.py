"""Streaming row-level validation and pricing of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.conditions import first_matching_label
from shopmart.functions.parsing import parse_digits
from shopmart.operators.constraints import any_null
from shopmart.operators.joins import flag_parent_exists
from shopmart.runtime.scratch import materialize
from shopmart.schema.shop import (
    LINES,
    QUANTITY_GUARD,
    STAGED_LINES,
    derive_table,
    refusals_of,
)
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.store import Store
from shopmart.sources.writes import deduplicate_against_ledgers
from shopmart.streaming.inbox import Inbox, replay

ACCEPTED_LINES = derive_table(STAGED_LINES, "accepted_lines").with_fields(
    LINES["quantity"], LINES["unit_price"]
)
REJECTED_LINES = refusals_of(STAGED_LINES, "refused_lines")


def with_price_and_rejection_reason(lines: DataFrame, shop: Shop) -> DataFrame:
    """Add the product's `unit_price` and the first failed check as `reason` (null if valid)."""
    quantity = F.zeroifnull(parse_digits(F.col("quantity")))
    reason = first_matching_label(
        {
            "missing": any_null("customer_id", "product_id", "quantity"),
            "unknown_customer": ~F.col("known_customer"),
            "unknown_product": F.col("unit_price").isNull(),
            "bad_quantity": quantity < 1,
            "over_limit": quantity > QUANTITY_GUARD,
        }
    )
    return (
        flag_parent_exists(lines, shop.customers, "customer_id", "known_customer")
        .join(shop.products.select("product_id", "unit_price"), "product_id", "left")
        .select(*lines.columns, "unit_price", reason.alias("reason"))
    )


def validate_lines(store: Store, shop: Shop, lines: DataFrame) -> None:
    """Append new requests to the accepted (parsed and priced) or rejected (unmodified) table."""
    with store.transaction() as txn:
        new_lines = deduplicate_against_ledgers(
            txn, lines, "request_id", ACCEPTED_LINES, REJECTED_LINES
        )
        validated = materialize(with_price_and_rejection_reason(new_lines, shop))
        is_valid = F.col("reason").isNull()
        accepted = validated.where(is_valid).withColumn(
            "quantity", parse_digits(F.col("quantity"))
        )
        txn.append_all(
            {ACCEPTED_LINES: accepted, REJECTED_LINES: validated.where(~is_valid)}
        )


def validate_arriving_lines(inbox: Inbox, shop: Shop, store: Store) -> None:
    """Validate each incoming line once, dropping duplicates no matter how late they arrive."""
    inbox.consume(
        [STAGED_LINES],
        lambda micro_batch, _: validate_lines(
            store, shop, micro_batch.read(STAGED_LINES)
        ),
    )


def outcomes(store: Store) -> DataFrame:
    """Return each request's validation outcome, with quantity and price if it was accepted."""
    id_columns = ["request_id", "checkout_id"]
    accepted = store.read(ACCEPTED_LINES).select(
        *id_columns, F.lit("accepted").alias("outcome"), "quantity", "unit_price"
    )
    rejected = store.read(REJECTED_LINES).select(
        *id_columns, F.col("reason").alias("outcome")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def stream_line_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the staged lines as a stream and return the stored outcome of each request."""
    shop = open_shop(spark, source)
    store = Store(spark, target)
    for inbox in replay(spark, shop, STAGED_LINES):
        validate_arriving_lines(inbox, shop, store)
    return outcomes(store)
