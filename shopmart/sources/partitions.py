"""Range partitioning of a table on one integer column.

Ids can have arbitrary gaps, so range boundaries are dynamic. A table starts with one range, or one
per month, and an oversized range is split at its key quantiles. An initial load of known size is
split before it is written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.operators.sequences import (
    array_literal,
    compute_quantile_bounds,
    slice_number,
)
from shopmart.runtime.scratch import packed, write_with_metrics
from shopmart.schema.table import RangePartitioning

PARTITION_ROWS = 1_000_000
# Very large tables get larger partitions to keep the partition count bounded.
TARGET_PARTITIONS = 10_000
MOST_WRITES_PER_PARTITION = 16
# Leave headroom for later writes before a copied table's partitions count as fragmented.
MAX_FILES_PER_COPIED_RANGE = MOST_WRITES_PER_PARTITION // 2
# Up to this row count, a shuffle is cheaper than the extra jobs needed to avoid it.
FEW_ROWS = 100_000

_RANGE_START_COLUMN = "from_key"
_MIN_KEY = -(2**63)
FOLDER_PREFIX = f"{_RANGE_START_COLUMN}="

# Adds columns derived from other columns of the same row. It must not shuffle, add or drop rows.
RowFinalizer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Partition:
    """The key range from `start` to the next partition's start, stored in one folder per write."""

    start: int
    writes: list[str]
    rows: int = 0
    rows_when_cut: int = 0

    @property
    def paths(self) -> list[str]:
        return [f"{write_dir}/{FOLDER_PREFIX}{self.start}" for write_dir in self.writes]

    def adding(self, write_dir: str, rows: int) -> Partition:
        return replace(self, writes=[*self.writes, write_dir], rows=self.rows + rows)


def target_rows_per_partition(partitions: Sequence[Partition]) -> int:
    return max(
        PARTITION_ROWS,
        sum(partition.rows for partition in partitions) // TARGET_PARTITIONS,
    )


def find_oversized_partitions(partitions: Sequence[Partition]) -> list[Partition]:
    """Return the partitions with too many rows or writes.

    A partition that stayed large after a split because of a hot key must double in size before its
    row count qualifies it again.
    """
    target_rows = target_rows_per_partition(partitions)
    return [
        partition
        for partition in partitions
        if partition.rows > 2 * max(target_rows, partition.rows_when_cut)
        or len(partition.writes) > MOST_WRITES_PER_PARTITION
    ]


def is_small_row_count(rows: int) -> bool:
    return rows <= FEW_ROWS


def are_fragmented(partitions: Sequence[Partition], num_files: int) -> bool:
    """Return whether the partitions have enough files to need compaction on their next rewrite."""
    return num_files > MOST_WRITES_PER_PARTITION * len(partitions)


def compute_range_starts(
    rows: DataFrame, arrangement: RangePartitioning, count: int, target: int
) -> list[int]:
    """Return lower bounds that split `count` rows into ranges of about `target` rows each."""
    num_ranges = math.ceil(count / target)
    return (
        compute_quantile_bounds(rows, arrangement.column, num_ranges)
        if arrangement.column
        else []
    )


def compute_initial_range_starts(
    rows: DataFrame, arrangement: RangePartitioning, count: int
) -> list[int] | None:
    """Return the range lower bounds for a full table, or None if it fits in one partition."""
    single_partition = [Partition(_MIN_KEY, [], count)]
    return (
        compute_range_starts(
            rows, arrangement, count, target_rows_per_partition(single_partition)
        )
        if find_oversized_partitions(single_partition)
        else None
    )


def range_start(arrangement: RangePartitioning, starts: Sequence[int]) -> Column:
    """Return the lower bound of each row's range. Null keys map to the lowest range."""
    key = F.coalesce(arrangement.column or F.lit(None), F.lit(_MIN_KEY))
    bounds = sorted({_MIN_KEY, *starts})
    sorted_starts = array_literal(bounds, "bigint")
    start = F.element_at(sorted_starts, slice_number(key, sorted_starts, len(bounds)))
    if arrangement.step:
        return F.greatest(
            start, F.try_subtract(key, F.pmod(key, F.lit(arrangement.step)))
        )
    return start


def _is_clustered_by_range(rows: DataFrame) -> bool:
    """Return whether writing without a shuffle would produce few enough files per range."""
    task_ranges = rows.select(F.spark_partition_id(), _RANGE_START_COLUMN).distinct()
    num_files, num_ranges = task_ranges.agg(
        F.count("*"), F.count_distinct(_RANGE_START_COLUMN)
    ).first()
    return num_files <= MAX_FILES_PER_COPIED_RANGE * num_ranges


def _conform_to_schema(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in `types`, filling missing columns with null."""
    return rows.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in rows.columns else 'NULL'} AS {type_}) AS `{name}`"
            for name, type_ in types.items()
        )
    )


def write_partitioned(
    rows: DataFrame,
    path: str,
    types: Mapping[str, str],
    arrangement: RangePartitioning,
    starts: Sequence[int],
    ids: Sequence[str],
    staying: DataFrame | None = None,
    from_files: bool = False,
    complete: RowFinalizer | None = None,
) -> tuple[dict[int, int], dict[str, int | None]]:
    """Write one sorted folder per range; return their row counts and the max of each `ids` column.

    Rebalancing writes a small range to one file and spreads a large one over many tasks. `staying`
    holds additional rows read directly from their partitions' files, which need no shuffle. With
    `from_files`, `rows` also skips the shuffle if it is already clustered by range. `complete` adds
    its derived columns after the shuffle.
    """
    start = range_start(arrangement, starts)
    input_types = {name: type_ for name, type_ in types.items() if name in rows.columns}
    output = _conform_to_schema(rows, input_types if complete else types).withColumn(
        _RANGE_START_COLUMN, start
    )
    if not (from_files and _is_clustered_by_range(output)):
        output = output.hint("rebalance", _RANGE_START_COLUMN)
    if complete:
        output = _conform_to_schema(
            complete(output), {**types, _RANGE_START_COLUMN: "bigint"}
        )
    if staying is not None:
        output = output.unionByName(staying.withColumn(_RANGE_START_COLUMN, start))
    sort_columns = dict.fromkeys(
        [
            _RANGE_START_COLUMN,
            arrangement.column or output.columns[0],
            output.columns[0],
        ]
    )
    metrics = write_with_metrics(
        output.sortWithinPartitions(*sort_columns),
        path,
        lambda writer: packed(writer).mode("append").partitionBy(_RANGE_START_COLUMN),
        starts=F.collect_set(_RANGE_START_COLUMN),
        **{name: F.max(name) for name in ids},
    )
    row_counts = dict.fromkeys(metrics["starts"], metrics["count"])
    if len(row_counts) > 1:
        written_rows = rows.sparkSession.read.schema(output.schema).parquet(path)
        row_counts = dict(written_rows.groupBy(_RANGE_START_COLUMN).count().collect())
    return row_counts, {name: metrics[name] for name in ids}
