"""Deterministic dry runs of the jobs that timestamp rows.

Previews run on a scratch copy with a fixed timestamp. The real jobs use the current time.
"""

from pyspark.sql import DataFrame, SparkSession

from shopmart.functions.times import FIXED_RUN_TIME
from shopmart.jobs.audit import order_status_audit
from shopmart.jobs.catalog import product_catalog_upsert


def order_status_audit_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the audit rows that the order change feed would produce."""
    return order_status_audit(spark, source, now=FIXED_RUN_TIME)


def product_catalog_upsert_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the products as they would be after upserting the staged price list."""
    return product_catalog_upsert(spark, source, now=FIXED_RUN_TIME)


PREVIEWS = (order_status_audit_preview, product_catalog_upsert_preview)
