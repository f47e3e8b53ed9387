"""Helpers for joining results back onto a corpus without column name collisions."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64

IDENTITY_COLUMNS = ("doc_id", "text_hash")


def build_identity_columns() -> list[Column]:
    """Build IDENTITY_COLUMNS, which distinguish documents even with null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{uuid4().hex}"


def join_findings(
    docs: DataFrame, findings: DataFrame, expr: Column, name: str
) -> DataFrame:
    """Left join `findings` onto `docs`, adding `expr` as column `name` (null if unmatched).

    `findings` must be unique on IDENTITY_COLUMNS.
    """
    left_hash, doc_id, right_hash, value = (temp_column_name() for _ in range(4))
    right_df = findings.select(*IDENTITY_COLUMNS, expr).toDF(doc_id, right_hash, value)
    condition = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (
        F.col(left_hash) == F.col(right_hash)
    )
    joined = docs.withColumn(left_hash, F.xxhash64("text")).join(
        right_df, condition, "left"
    )
    return joined.withColumn(name, F.col(value)).drop(
        left_hash, doc_id, right_hash, value
    )


def broadcast_if_small(
    rows: DataFrame, row_count: int, payload_bytes: int | None
) -> DataFrame:
    """Add a broadcast hint if the estimated size fits BROADCAST_BYTES; larger inputs shuffle."""
    estimated_bytes = row_count * ROW_OVERHEAD_BYTES + (payload_bytes or 0)
    return F.broadcast(rows) if estimated_bytes <= BROADCAST_BYTES else rows
