"""Helpers for building test data and collecting results."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopmart.schema.shop import (
    CATEGORIES,
    CUSTOMERS,
    FEEDS,
    LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    STAGED_TABLES,
)
from shopmart.schema.table import Table
from shopmart.sources.shop import Shop

ALL_TABLES = (*SHOP_TABLES, *FEEDS.values(), *STAGED_TABLES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def at(hours: float) -> datetime:
    """Return the UTC timestamp `hours` hours after the start of the change feeds."""
    return datetime(2026, 10, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_change(change_id: int, op: str, *row) -> tuple:
    """Build a CDC row with event and publish times `change_id` hours after the feeds start."""
    return (change_id, op, at(change_id), at(change_id), *row)


# All customer records are synthetic.
TINY_SHOP = {
    CATEGORIES: [(1, "Books"), (2, "Tools")],
    PRODUCTS: [
        (1, 1, "B-1", "Atlas", Decimal(30), at(-900)),
        (2, 2, "T-1", "Saw", Decimal(12), at(-900)),
    ],
    CUSTOMERS: [
        (1, "Ona", "Vell", "ona@example.test", "Portugal", date(2025, 1, 1)),
        (2, "Rui", "Tamm", "rui@example.test", "France", date(2025, 2, 1)),
        (3, "Eli", "Noor", "eli@example.test", "Norway", date(2025, 3, 1)),
    ],
    ORDERS: [
        (1, 1, "paid", datetime(2026, 1, 3, 9)),
        (2, 2, "paid", datetime(2026, 1, 3, 9)),
        (3, 1, "cancelled", datetime(2026, 2, 1, 9)),
    ],
    LINES: [
        (10, 1, 1, 2, Decimal(25)),
        (20, 1, 2, 1, Decimal(12)),
        (30, 2, 1, 1, Decimal(30)),
        (40, 3, 2, 5, Decimal(10)),
    ],
}


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of `table`, padding short rows with nulls."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[type_]) for name, type_ in table.types.items()]
    )
    records = [dict(zip(table.columns, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema).coalesce(
        1
    )


def tiny_shop(
    spark: SparkSession, overrides: Mapping[Table, list[tuple]] | None = None
) -> Shop:
    """Build a Shop from `TINY_SHOP` with optional table overrides. Missing tables are empty."""
    rows_by_table = {**TINY_SHOP, **(overrides or {})}
    return Shop(lambda table: make_df(spark, table, rows_by_table.get(table, [])))


def write_shop(folder: Path, tables: Mapping[Table, list[tuple]]) -> str:
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timezone-aware timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted(
        collect_tuples(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )
