"""Window functions that stay parallel for skewed keys and global orderings.

A standard window sends all rows of a key to one task. Here, skewed keys are detected by sampling
and their rows are range-partitioned into slices of roughly equal size. Window functions run within
each slice, and one summary row per slice propagates a running sum or an adjacent value across
slice boundaries. Sampling only affects load balancing; results are exact for any cut points.

The cut points are a single literal in the plan, so slice assignment depends only on the row and
stays deterministic when a task is retried after an executor is lost. The number of plan nodes does
not grow with the number of cut points.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Slices are hashed to shuffle partitions; several per partition even out hash collisions.
SLICES_PER_PARTITION = 4
MIN_SLICES = 32
MIN_SLICE_ROWS = 400
SAMPLES_PER_SLICE = 20

_KEY, _PLACE, _SLICE = "_key", "_place", "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into per-slice and cross-slice steps."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum through the current row. `value` must not be null."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_window(window, -1)),
        lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number as a bigint."""
    return running_sum(F.lit(1))


def last_non_null(value: Column, include_current: bool = True) -> SlicedWindowFunction:
    """Return the last non-null value up to the current row (forward fill)."""
    offset = 0 if include_current else -1
    return SlicedWindowFunction(
        lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, offset)
        ),
        F.max_by(value, F.when(value.isNotNull(), F.col(_PLACE))),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        F.coalesce,
    )


def _adjacent_value(
    value: Column, step: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> SlicedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        lambda window: step(wrapped).over(window),
        boundary_agg(wrapped, _PLACE),
        lambda summary, window: step(summary).over(window),
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for the first row."""
    return _adjacent_value(value, F.lag, F.max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row."""
    return _adjacent_value(value, F.lead, F.min_by)


@dataclass(frozen=True)
class SlicedWindow:
    """Rows ordered per key and range-partitioned into slices. All scans share one row shuffle."""

    _sliced: DataFrame
    _order: list[Column]
    _is_cut: Column | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: list[Column | str],
        key: str | None = None,
        row_count: int | None = None,
    ) -> SlicedWindow:
        """Build a window per `key`, or a global one, ordered ascending with nulls first.

        `order` must be unique within a key; negate a numeric column to sort it descending. The
        input is read several times, so materialize it first if it is expensive to compute. Passing
        `row_count`, even an estimate, saves one of those reads.
        """
        sort_columns = {
            f"by_{i}": F.col(by) if isinstance(by, str) else by
            for i, by in enumerate(order)
        }
        keyed_df = rows.withColumn(_KEY, F.col(key) if key else F.lit(0)).withColumn(
            _PLACE,
            F.struct(
                _KEY, *(column.alias(name) for name, column in sort_columns.items())
            ),
        )
        cut_points = _cut_points(
            keyed_df, keyed_df.count() if row_count is None else row_count
        )
        bounds_type = ArrayType(keyed_df.schema[_PLACE].dataType)
        sort_key = F.col(_PLACE)
        bounds = F.sort_array(F.from_json(F.lit(json.dumps(cut_points)), bounds_type))
        if key is None and len(sort_columns) == 1:
            # Numbering by a single id is the common case, and scalars compare faster than structs.
            sort_key = sort_key["by_0"]
            bounds = bounds["by_0"]
        is_split = _has_split_key(keyed_df, cut_points) if cut_points else None
        slice_id = (
            F.when(is_split, slice_number(sort_key, bounds, len(cut_points)))
            if cut_points
            else F.lit(None)
        )
        return cls(
            keyed_df.withColumn(_SLICE, F.coalesce(slice_id, F.lit(0))),
            [F.col(_PLACE)[name] for name in sort_columns],
            is_split,
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_KEY, _PLACE, _SLICE)

    def where(self, condition: Column) -> SlicedWindow:
        """Filter the rows; later scans see only those that match."""
        return replace(self, _sliced=self._sliced.where(condition))

    def scan(self, **window_funcs: SlicedWindowFunction) -> SlicedWindow:
        """Add one column per window function."""
        slice_window = Window.partitionBy(_KEY, _SLICE).orderBy(*self._order)
        rows = self._sliced.withColumns(
            {
                name: func.within_slice(slice_window)
                for name, func in window_funcs.items()
            }
        )
        carry_values = dict.fromkeys(window_funcs, F.lit(None))
        if self._is_cut is not None:
            same_key = F.col(_KEY).eqNullSafe(F.col("_into_key"))
            same_slice = same_key & (F.col(_SLICE) == F.col("_into_slice"))
            # Safe to broadcast: a key with n cut points has n + 1 summaries, so there are only a
            # few per shuffle partition regardless of data size.
            rows = rows.join(
                F.broadcast(self._carried(window_funcs)), same_slice, "left"
            )
            carry_values = {name: F.col("_carried")[name] for name in window_funcs}
        combined_df = rows.withColumns(
            {
                name: func.combine(F.col(name), carry_values[name])
                for name, func in window_funcs.items()
            }
        )
        return replace(
            self, _sliced=combined_df.drop("_into_key", "_into_slice", "_carried")
        )

    def _carried(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the values carried into each slice from the other slices of the same key."""
        summaries = (
            self._sliced.where(self._is_cut)
            .groupBy(_KEY, _SLICE)
            .agg(
                *(func.slice_summary.alias(name) for name, func in window_funcs.items())
            )
        )
        cross_slice_window = Window.partitionBy(_KEY).orderBy(_SLICE)
        carry_values = [
            func.across_slices(F.col(name), cross_slice_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return summaries.select(
            F.col(_KEY).alias("_into_key"),
            F.col(_SLICE).alias("_into_slice"),
            F.struct(*carry_values).alias("_carried"),
        )


def _cut_points(placed: DataFrame, row_count: int) -> list[dict]:
    """Sample range boundaries that evenly split each key with more than a partition's share of rows.

    Returns at most SLICES_PER_PARTITION cut points per shuffle partition. They are serialized as
    JSON to avoid converting timestamps to Python's local time zone.
    """
    num_partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = max(num_partitions * SLICES_PER_PARTITION, MIN_SLICES)
    num_slices = min(target_slices, row_count // MIN_SLICE_ROWS)
    if num_slices < 2:
        return []
    sample_df = placed.select(_PLACE).sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
    )
    sorted_sample_df = sample_df.agg(
        F.sort_array(F.collect_list(_PLACE)).alias("places")
    )
    step = F.floor(F.size("places") / num_slices) + 1
    evenly_spaced = F.filter("places", lambda _, index: (index + 1) % step == 0)
    candidates = json.loads(
        sorted_sample_df.select(F.to_json(evenly_spaced)).first()[0]
    )

    skew_threshold = max(len(candidates) * SLICES_PER_PARTITION // target_slices, 1)
    points_per_key = Counter(point.get(_KEY) for point in candidates)
    return [
        point
        for point in candidates
        if points_per_key[point.get(_KEY)] > skew_threshold
    ]


def _has_split_key(placed: DataFrame, cut_points: list[dict]) -> Column:
    key = F.col(_KEY)
    key_type = placed.schema[_KEY].dataType
    split_keys = {point[_KEY] for point in cut_points if _KEY in point}
    return key.isNull() | key.isin(
        [F.lit(value).cast(key_type) for value in split_keys]
    )


def array_literal(numbers: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of length."""
    return F.from_json(F.lit(json.dumps(numbers)), f"array<{element_type}>")


def compute_quantile_bounds(
    rows: DataFrame, column: str, num_buckets: int
) -> list[int]:
    """Return the distinct quantiles that split an integer column into roughly equal buckets."""
    if num_buckets < 2:
        return []
    probabilities = array_literal(
        [i / num_buckets for i in range(1, num_buckets)], "double"
    )
    return sorted(
        set(
            rows.agg(
                F.percentile_approx(column, probabilities, 20 * num_buckets)
            ).first()[0]
            or []
        )
    )


def slice_number(place: Column, bounds: Column, bound_count: int) -> Column:
    """Count the sorted, constant `bounds` that are less than or equal to the sort key `place`.

    The binary search is a fold over its step sizes. A chain of projections would be
    self-referential, and the optimizer would expand it exponentially wherever it traces a join key.
    """

    def search_step(acc: Column, step: Column) -> Column:
        return F.when(F.get(bounds, acc + step - 1) <= place, acc + step).otherwise(acc)

    step_sizes = [2**bit for bit in reversed(range(bound_count.bit_length()))]
    return F.aggregate(array_literal(step_sizes, "int"), F.lit(0), search_step)


def numbered(
    rows: DataFrame,
    name: str,
    order: list[Column | str],
    key: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers, per key or globally."""
    return (
        SlicedWindow.of(rows, order, key, row_count).scan(**{name: row_number()}).rows
    )


def with_ranks(
    rows: DataFrame, by: Column, tiebreaker: str, key: str | None = None
) -> DataFrame:
    """Add `position`, `rank` and `dense_rank` columns in ascending order of `by`.

    `position` is the row number, with ties broken by `tiebreaker`. Tied rows share a `rank`, which
    leaves gaps, and a `dense_rank`, which does not.
    """
    is_new_rank = (F.col("position") == 1) | ~by.eqNullSafe(F.col("_before"))
    return (
        SlicedWindow.of(rows, [by, tiebreaker], key)
        .scan(position=row_number(), _before=lag(by))
        .scan(
            rank=last_non_null(F.when(is_new_rank, F.col("position"))),
            dense_rank=running_sum(is_new_rank.cast("int")),
        )
        .rows.drop("_before")
    )
