"""Tests that compare sliced window functions with pure Python reference results."""

import random
import time
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from shopmart.operators import sequences
from shopmart.operators.history import join_state_as_of, build_scd2_versions
from shopmart.operators.sequences import (
    SlicedWindow,
    lead,
    last_non_null,
    numbered,
    lag,
    with_ranks,
    row_number,
    running_sum,
)
from shopmart.schema.table import Field, Table
from tests.rows import at, make_df, collect_tuples, values

EVENTS = Table(
    "events",
    (
        Field("id", "bigint"),
        Field("key", "bigint"),
        Field("time", "timestamp"),
        Field("x", "int"),
    ),
)

pytestmark = pytest.mark.usefixtures("finely_cut")


def events(hot_keys, count=600):
    """Generate rows with timestamps tied or under a millisecond apart, and long runs of nulls."""
    rng = random.Random(count)
    timestamps = [None, at(0), at(1e-9), at(2e-9), at(5)]
    return [
        (
            2**60 + n,
            rng.choice([*hot_keys, rng.randrange(60)]),
            rng.choice(timestamps),
            rng.randrange(9) if rng.random() < 0.04 else None,
        )
        for n in rng.sample(range(count), count)
    ]


def nulls_first(*sort_values):
    return [(value is not None, value) for value in sort_values]


@pytest.mark.parametrize("hot_keys", [[], [7], [None, 2**62 + 1], [3] * 50])
def test_window_functions_match_python_reference(spark, hot_keys):
    rows, x = events(hot_keys), F.col("x")
    window_funcs = {
        "number": row_number(),
        "so_far": running_sum(F.zeroifnull(x)),
        "before": lag(x),
        "after": lead(x),
        "known": last_non_null(x),
        "known_before": last_non_null(x, include_current=False),
    }
    result_df = (
        SlicedWindow.of(make_df(spark, EVENTS, rows), ["time", "id"], "key")
        .scan(**window_funcs)
        .rows
    )

    expected = []
    sorted_rows = sorted(rows, key=lambda row: nulls_first(row[1], row[2], row[0]))
    for _, group in groupby(sorted_rows, key=lambda row: row[1]):
        ids, _, _, xs = zip(*group, strict=True)
        forward_filled = list(
            accumulate(xs, lambda last, value: last if value is None else value)
        )
        running_sums = accumulate(value or 0 for value in xs)
        lag_and_lead = [None, *xs[:-1]], [*xs[1:], None]
        row_numbers = range(1, len(ids) + 1)
        expected += zip(
            ids,
            row_numbers,
            running_sums,
            *lag_and_lead,
            forward_filled,
            [None, *forward_filled[:-1]],
            strict=True,
        )
    assert result_df.columns == [*EVENTS.columns, *window_funcs]
    assert values(result_df, "id", *window_funcs) == sorted(expected)


def test_lead_skips_slices_emptied_by_filter(spark):
    rows = events([7] * 50)
    filtered_window = SlicedWindow.of(make_df(spark, EVENTS, rows), ["id"]).where(
        F.col("x").isNotNull()
    )
    ids = sorted(row[0] for row in rows if row[3] is not None)
    expected = list(zip(ids, [*ids[1:], None], strict=True))
    assert (
        values(filtered_window.scan(after=lead(F.col("id"))).rows, "id", "after")
        == expected
    )


def test_ties_across_slices_get_same_rank(spark):
    scores = [9, 8, 8] + [5] * 200 + [2, 1, 1]
    df = make_df(
        spark, EVENTS, [(n, 0, None, score) for n, score in enumerate(scores, start=1)]
    )
    distinct_scores = sorted(set(scores), reverse=True)
    assert values(
        with_ranks(df, -F.col("x"), "id"), "id", "position", "rank", "dense_rank"
    ) == [
        (n, n, scores.index(score) + 1, distinct_scores.index(score) + 1)
        for n, score in enumerate(scores, start=1)
    ]


@pytest.mark.parametrize("count", [0, 1, 500])
def test_row_numbers_are_consecutive_for_sparse_sort_keys(spark, count):
    ids = [n**7 for n in range(count)]
    result_df = numbered(
        make_df(spark, EVENTS, [(n,) for n in reversed(ids)]), "number", ["id"]
    )
    assert dict(collect_tuples(result_df, "number", "id")) == dict(
        enumerate(ids, start=1)
    )


def ranks_of(rows):
    expected_condition = (
        "position = id + 1 AND rank = 3 * third + 1 AND dense_rank = third + 1"
    )
    return with_ranks(rows, F.col("third"), "id"), expected_condition


def make_skewed_timeline(rows):
    """Build a timeline in which a single key changes state every two seconds."""
    return rows.selectExpr(
        "key", "timestamp_seconds(2 * id) AS valid_from", "struct(id) AS state"
    )


def versions_of(rows):
    expected_condition = (
        "version_no = id + 1 AND nvl(unix_seconds(valid_to), 500000) = 2 * id + 2"
    )
    return build_scd2_versions(make_skewed_timeline(rows), "key"), expected_condition


def lookups_of(rows):
    lookup_time = F.expr("timestamp_seconds(2 * id + 1)")
    return (
        join_state_as_of(rows, make_skewed_timeline(rows), "key", lookup_time, "id"),
        "state.id = id",
    )


@pytest.mark.parametrize("compute", [ranks_of, versions_of, lookups_of])
@pytest.mark.parametrize(
    ("partitions", "least_cuts"), [(2_500, 8_000), (20_000, 60_000)]
)
def test_window_functions_plan_quickly_and_are_correct_with_many_partitions(
    spark, settings, monkeypatch, partitions, least_cuts, compute
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    original_cut_points = sequences._cut_points
    boundaries = []

    def spy_cut_points(*args):
        boundaries.extend(original_cut_points(*args))
        return boundaries

    monkeypatch.setattr(sequences, "_cut_points", spy_cut_points)
    df = spark.range(250_000, numPartitions=2).selectExpr(
        "id", "id div 3 AS third", "7 AS key"
    )
    result_df, expected_condition = compute(df)
    assert len(boundaries) >= least_cuts

    start_time = time.monotonic()
    result_df._jdf.queryExecution().executedPlan()
    assert time.monotonic() - start_time < 30
    assert result_df.agg(F.count_if(F.expr(expected_condition))).first()[0] == 250_000
