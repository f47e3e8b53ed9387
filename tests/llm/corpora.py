"""Small test corpora and related helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.plain_sql import get_plain_sql

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "start",
    "hash",
    "words",
    "text_hash",
    "hits",
    "block",
    "component",
    "kind",
    "a.b",
)
_EXTRA_COLUMNS = {
    name: None if i % 2 else name for i, name in enumerate(CONFLICTING_COLUMNS)
}

_SYLLABLES = "ka lo mi ne ru sa té vö zu ñi pa the".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random lowercase words with some punctuation. Short words repeat most often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice([*[""] * 8, ",", "."])
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


# Null, empty and blank texts, null and negative IDs, a duplicate row, and an ID with two texts.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, generate_prose(9004, 30)),
    (None, None),
    (9005, generate_prose(9005, 40)),
    (9005, generate_prose(9005, 40)),
    (9006, generate_prose(9006, 25)),
    (9006, generate_prose(9007, 25)),
    (-(2**62), "Ünï 😀 \x00 ▁ İK 中文 x"),
]


def as_arrow(documents: list[Document], id_column: str = "doc_id") -> pa.Table:
    ids = [doc_id for doc_id, _ in documents]
    texts = [text for _, text in documents]
    return pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_corpus(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Build a three-partition DataFrame of documents with extra columns to test name collisions."""
    extra_columns = [
        F.lit(value).cast("string").alias(name)
        for name, value in _EXTRA_COLUMNS.items()
    ]
    return (
        spark.createDataFrame(as_arrow(documents))
        .repartition(3)
        .select("*", *extra_columns)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def assert_extras_untouched(result_df: DataFrame) -> None:
    expected = tuple(_EXTRA_COLUMNS.values())
    assert set(
        collect_sorted(result_df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {expected}


def write_corpus(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_plain_sql(spark: SparkSession, query, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_plain_sql(query))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert collect_sorted(result_df, "*") == sort_rows(expected.fetchall())
