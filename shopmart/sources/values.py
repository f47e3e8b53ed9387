"""Build small DataFrames from Python values, like the VALUES clause of an INSERT."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.times import to_aware_datetime, timestamp_ntz_literal
from shopmart.schema.table import Table


def _literal(value: object, type_: str) -> Column:
    if isinstance(value, datetime):
        return (
            F.lit(to_aware_datetime(value))
            if type_ == "timestamp"
            else timestamp_ntz_literal(value).cast(type_)
        )
    return F.lit(value).cast(type_)


def literal_rows(
    spark: SparkSession,
    table: Table,
    values: Sequence[tuple],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build one or more rows for `table`, or a subset of its `columns`, with the declared types.

    The values become literals in the plan, so Spark knows their size and starts no Python worker.
    """

    def to_struct(row: tuple) -> Column:
        fields = zip(columns or table.columns, row, strict=True)
        return F.struct(
            *(_literal(value, table[name].type).alias(name) for name, value in fields)
        )

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(to_struct, values)))
    )
