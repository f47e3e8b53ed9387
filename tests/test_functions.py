"""Tests for parsing, money and time expressions. Malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shopmart.functions import times
from shopmart.functions.money import line_revenue
from shopmart.schema.shop import LINES
from shopmart.schema.table import Field, Table
from tests.rows import make_df, collect_tuples


def apply_to_inputs(spark, type_, function, inputs):
    df = make_df(
        spark, Table("inputs", (Field("x", type_),)), [(value,) for value in inputs]
    )
    return dict(collect_tuples(df.withColumn("y", function("x"))))


def test_revenue_overflow_raises_even_without_ansi_mode(spark):
    def compute_revenue(quantity):
        line_df = make_df(spark, LINES, [(1, 1, 1, quantity, Decimal("99999999.99"))])
        return line_df.select(line_revenue()).first()[0]

    assert compute_revenue(100) == Decimal("9999999999.00")
    with pytest.raises(PySparkException, match="too large"):
        compute_revenue(101)


def test_naive_timestamps_are_read_as_utc_across_session_dst_transitions(spark):
    naive_timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 11, 1, 1, 30, 0, 7),
        datetime(1000, 1, 1),
    ]
    expected = {ts: ts.replace(tzinfo=UTC) for ts in naive_timestamps}
    assert (
        apply_to_inputs(spark, "timestamp_ntz", times.as_utc_instant, naive_timestamps)
        == expected
    )


def test_two_instants_share_local_time_at_end_of_dst(spark):
    instants = [datetime(2026, 10, 25, hour, 30, tzinfo=UTC) for hour in (0, 1)]

    def apply_in_berlin_tz(function):
        results = apply_to_inputs(
            spark, "timestamp", lambda x: function(x, "Europe/Berlin"), instants
        )
        return [results[instant] for instant in instants]

    assert (
        apply_in_berlin_tz(times.clock_in_zone) == [datetime(2026, 10, 25, 2, 30)] * 2
    )
    assert apply_in_berlin_tz(times.zone_offset_minutes) == [120, 60]


def test_date_keys_round_trip(spark):
    date_to_key = {date(2024, 2, 29): 20240229, date(9999, 12, 31): 99991231}
    assert apply_to_inputs(spark, "date", times.date_key, date_to_key) == date_to_key
    key_to_date = {key: day for day, key in date_to_key.items()}
    assert apply_to_inputs(spark, "int", times.date_of_key, key_to_date) == key_to_date
