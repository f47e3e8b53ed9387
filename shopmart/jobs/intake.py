"""Validate sign-up requests and load them into the customers table."""

from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.conditions import first_matching_label
from shopmart.functions.parsing import parse_date
from shopmart.operators.constraints import any_null, violates_domain
from shopmart.operators.joins import flag_parent_exists
from shopmart.runtime.scratch import materialize
from shopmart.schema.shop import CUSTOMERS, STAGED_CUSTOMERS, refusals_of
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import open_shop, open_working_copy
from shopmart.sources.store import Store
from shopmart.sources.writes import deduplicate_against_ledgers, with_next_ids

log = getLogger(__name__)

ACCEPTED_SIGN_UPS = Table(
    "accepted_sign_ups", (Field("request_id", "bigint"), Field("customer_id", "bigint"))
)
REJECTED_SIGN_UPS = refusals_of(STAGED_CUSTOMERS, "refused_sign_ups")


def validate_sign_ups(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid requests.

    Checks apply in the order 'missing', 'too_long', 'bad_date', 'duplicate'. An email not used by
    an existing customer is assigned to the otherwise valid request with the lowest id.
    """
    validation_error = first_matching_label(
        {
            "missing": any_null(*STAGED_CUSTOMERS.columns),
            "too_long": violates_domain(*STAGED_CUSTOMERS.fields),
            "bad_date": parse_date(F.col("signed_up_at")).isNull(),
        }
    )
    accepted_requests = (
        requests.where(validation_error.isNull())
        .groupBy("email")
        .agg(F.min("request_id").alias("request_id"))
        .join(customers, "email", "left_anti")
    )
    reason = F.coalesce(validation_error, F.when(~F.col("wins"), "duplicate")).alias(
        "reason"
    )
    return flag_parent_exists(requests, accepted_requests, "request_id", "wins").select(
        *requests.columns, reason
    )


def sign_up_customers(store: Store, requests: DataFrame) -> None:
    """Append valid requests to the customers table and quarantine the rest with their reason.

    New ids are assigned in request id order. Requests that were already processed are skipped.
    """
    with store.transaction() as txn:
        new_requests = deduplicate_against_ledgers(
            txn, requests, "request_id", ACCEPTED_SIGN_UPS, REJECTED_SIGN_UPS
        )
        validated = materialize(validate_sign_ups(new_requests, txn.read(CUSTOMERS)))
        valid_requests = validated.where(F.col("reason").isNull())
        accepted = materialize(
            with_next_ids(txn, CUSTOMERS, valid_requests, ["request_id"])
        )
        counts = txn.append_all(
            {
                CUSTOMERS: accepted.withColumn(
                    "signed_up_at", parse_date(F.col("signed_up_at"))
                ),
                ACCEPTED_SIGN_UPS: accepted,
                REJECTED_SIGN_UPS: validated.where(F.col("reason").isNotNull()),
            }
        )
    log.info(
        "signed up %d customers; refused %d",
        counts[CUSTOMERS],
        counts[REJECTED_SIGN_UPS],
    )


def customer_intake(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process the staged sign-ups and return each outcome with the customer created, if any."""
    shop = open_shop(spark, source)
    store = open_working_copy(spark, shop, target, CUSTOMERS)
    sign_up_customers(store, shop.read(STAGED_CUSTOMERS))
    inserted = (
        store.read(ACCEPTED_SIGN_UPS)
        .join(store.read(CUSTOMERS), "customer_id")
        .withColumn("outcome", F.lit("inserted"))
        .select("request_id", "outcome", "email", "signed_up_at", "customer_id")
    )
    rejected = store.read(REJECTED_SIGN_UPS).select(
        "request_id", F.col("reason").alias("outcome"), "email"
    )
    return inserted.unionByName(rejected, allowMissingColumns=True)
