"""Column statistics for choosing keys and storage layouts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch of 2^14 registers has a standard error of about 0.8% and takes at most 16 KiB.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch per group. Values are hashed to support any type."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def estimate_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(distinct_sketch(column))


def profile_dataframe(
    df: DataFrame, count_distinct: Callable[[str], Column] = F.count_distinct
) -> DataFrame:
    """Compute each column's position, type, row count, null count and cardinality in one scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
