"""Joins and unions structured so that adaptive query execution (AQE) can split skewed partitions.

Spark splits an oversized join partition into several tasks, but only if both sides were shuffled
for that join, and never on the nullable side of an outer join. A direct join of two tables needs
no special handling. These functions cover the other cases.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.conditions import any_of, is_true
from shopmart.operators.bitmap import IdSet
from shopmart.operators.sieve import SMALL_KEY_SET_THRESHOLD, BloomFilter
from shopmart.runtime.scratch import materialize

# Maximum number of buckets used to summarize a batch's keys, and of ranges used to cover them.
KEY_CELLS, KEY_RANGES = 1024, 16
# With at most this many parents, each task has far fewer distinct keys than rows.
SMALL_PARENT_THRESHOLD = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def prepare_for_skew_join(lookup: DataFrame, *keys: str) -> DataFrame:
    """Prepare `lookup` for a join on `keys` with potentially skewed data, without changing its rows.

    If `lookup` was just grouped or joined on those keys, Spark reuses its partitioning and sends
    every row of a hot key to one task. Wrapping the keys in a no-op expression hides the
    partitioning from the planner, at the cost of an extra shuffle of this smaller side.
    """
    return lookup.withColumns({key: F.greatest(key, key) for key in keys})


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that was grouped by the join key."""
    return df.join(prepare_for_skew_join(aggregate, on), on, how)


def distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate `keys` and prepare them for filtering potentially skewed data."""
    return prepare_for_skew_join(keys.distinct(), *keys.columns)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all its columns. `keys` must not be skewed."""
    return df.join(keys, keys.columns, "left_semi").select(*df.columns)


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`. `keys` must not be skewed."""
    return df.join(keys, keys.columns, "left_anti").select(*df.columns)


def filter_by_key_ranges(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to a few ranges covering the single-column `keys`, for predicate pushdown.

    The largest gaps between integer keys are excluded, so one old key does not force a scan of
    every newer row.
    """
    key = F.col(*keys.columns)
    bounds = [F.min(key), F.max(key)]
    min_key, max_key = keys.agg(*bounds).first()
    if not isinstance(min_key, int):
        return df.where(key.between(F.lit(min_key), F.lit(max_key)))
    bucket = F.shiftright(
        key.cast("bigint"), ((max_key - min_key) // KEY_CELLS).bit_length()
    )
    _, lows, highs = zip(
        *sorted(keys.dropna().groupBy(bucket).agg(*bounds).collect()), strict=True
    )
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    split_points = sorted([0, *indices_by_gap[: KEY_RANGES - 1], len(lows)])
    return df.where(
        any_of(key.between(lows[i], highs[j - 1]) for i, j in pairwise(split_points))
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching the single-column `keys`, ahead of a join with them.

    Most non-matching rows are dropped map-side, so the join does not shuffle them.
    """
    key_count = keys.count()
    if key_count <= SMALL_KEY_SET_THRESHOLD:
        return semi_join(df, F.broadcast(keys))
    bloom_filter = BloomFilter.of(keys, key_count)
    return bloom_filter.candidates(df) if bloom_filter else df


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching the single-column `keys`, which must not be skewed.

    Small or dense key sets need no shuffle of `df`. Otherwise, few non-matching rows are shuffled.
    """
    if keys.count() <= SMALL_KEY_SET_THRESHOLD:
        return semi_join(df, F.broadcast(keys))
    id_set = IdSet.of(keys)
    return (
        id_set.members(df) if id_set else semi_join(prefilter_by_keys(df, keys), keys)
    )


def lookup_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up the rows of a large table that match a small, single-column batch of `keys`.

    Range filters let the scan skip most files, and a Bloom filter drops most non-matching rows
    before the semi-join. An outer join from the batch would shuffle the whole table instead.
    """
    df = filter_by_key_ranges(df, keys)
    bloom_filter = BloomFilter.of_many(keys)
    return semi_join(
        bloom_filter.candidates(df) if bloom_filter else df, distinct_keys(keys)
    )


def prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the `lookup_by_keys` result, without its shuffle, for a later join."""
    df = filter_by_key_ranges(df, keys)
    key_count = keys.count()
    if key_count > SMALL_KEY_SET_THRESHOLD:
        if id_set := IdSet.of(keys):
            return id_set.members(df)
        if bloom_filter := BloomFilter.of(keys, key_count):
            return bloom_filter.candidates(df)
    return semi_join(df, distinct_keys(keys))


def flag_parent_exists(
    df: DataFrame, parents: DataFrame, on: str, flag: str
) -> DataFrame:
    """Add a boolean `flag` for whether the key `on` exists in `parents`, where it must be unique."""
    parent_keys = parents.select(on, F.lit(True).alias(flag))
    return df.join(parent_keys, on, "left").select(
        *df.columns, F.col(flag).isNotNull().alias(flag)
    )


def _find_flag_exceptions(keys: DataFrame, parents: DataFrame) -> DataFrame:
    """Return key and flag for at least the `keys` with a missing, duplicate or unflagged parent."""
    (on, flag), parent_count = parents.columns, parents.count()
    id_set = (
        IdSet.of(parents.select(on)) if parent_count > SMALL_PARENT_THRESHOLD else None
    )
    if id_set and id_set.size == parent_count:
        unflagged = parents.where(~is_true(F.col(flag)))
        return unflagged.unionByName(
            id_set.others(keys).distinct(), allowMissingColumns=True
        )
    joined = keys.distinct().join(parents, on, "left")
    is_flagged_and_unique = is_true(F.col(flag)) & (
        F.count("*").over(Window.partitionBy(on)) == 1
    )
    return (
        joined.withColumn("_is_usual", is_flagged_and_unique)
        .where(~F.col("_is_usual"))
        .select(on, flag)
    )


def join_parent_flag(
    df: DataFrame, parents: DataFrame, on: str, flag: str
) -> DataFrame:
    """Left join the parents' boolean `flag`, optimized for most rows having one flagged parent.

    Keys are looked up in a set of parent ids, or else deduplicated and joined to the parents. `df`
    is joined only to the exceptions, which are materialized so Spark can broadcast them if small.
    """
    exceptions = materialize(
        _find_flag_exceptions(df.select(on), parents.select(on, flag))
    )
    joined = df.join(exceptions.withColumn("_is_usual", F.lit(False)), on, "left")
    flag_value = F.when(F.coalesce("_is_usual", F.col(on).isNotNull()), True).otherwise(
        F.col(flag)
    )
    return joined.select(*df.columns, flag_value.alias(flag))


def outer_join(
    parents: DataFrame, children: DataFrame, on: str, keep_orphans: bool = False
) -> DataFrame:
    """Left outer join `parents` to `children`.

    With `keep_orphans`, children without a parent are also kept, making it a full outer join.
    Unmatched parents are computed separately so that `children` is never the nullable side.
    """
    joined = children.join(parents, on, "left" if keep_orphans else "inner")
    unmatched_parents = anti_join(parents, children.select(on).distinct())
    return joined.unionByName(unmatched_parents, allowMissingColumns=True)
