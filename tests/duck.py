"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

from collections import Counter

import duckdb
import pyarrow as pa

from tests.rows import ALL_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def ask(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _normalize_rows(relation: duckdb.DuckDBPyRelation) -> list[tuple]:
    return [
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in relation.fetchall()
    ]


def assert_matches_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match, including row order if the SQL ends in ORDER BY."""
    with connect(data_dir) as connection:
        actual = connection.from_arrow(result)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert list(map(str, actual.types)) == list(map(str, expected.types))
        to_comparable = list if "\nORDER BY" in sql else Counter
        assert to_comparable(_normalize_rows(actual)) == to_comparable(
            _normalize_rows(expected)
        )
