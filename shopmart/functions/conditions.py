"""Helpers for building predicates and conditional labels."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def is_true(condition: Column | None) -> Column:
    """Return a null-safe predicate: null is false, as in a WHERE clause; no condition is true."""
    return F.lit(True) if condition is None else condition & condition.isNotNull()


def in_range(value: Column, low: int | None, high: int | None) -> Column:
    """Check whether a value is between `low` and `high`, inclusive. None means unbounded."""
    return (F.lit(True) if low is None else value >= low) & (
        high is None or value <= high
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def not_cancelled() -> Column:
    """Return a predicate for non-cancelled orders, which count as sales."""
    return F.col("status") != "cancelled"
