"""Change data capture (CDC) feeds: a `change_id` in commit order, an `op` and the row's post-image.

Delivery is at-least-once and unordered, so these operators rely only on `change_id` for ordering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.operators.joins import anti_join
from shopmart.operators.sieve import SMALL_KEY_SET_THRESHOLD, BloomFilter
from shopmart.runtime.scratch import packed, materialize


def is_delete() -> Column:
    return F.col("op") == "delete"


def get_distinct_inserts(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the feed's deduplicated inserts with `change_id` and the given columns."""
    return (
        changes.where(F.col("op") == "insert").select("change_id", *columns).distinct()
    )


def get_latest_per_key(df: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Return the row with the highest `order` for each key.

    Unlike a window, an aggregation reduces a hot key to one row per task before the shuffle.
    """
    payload = F.struct(*(name for name in df.columns if name != key))
    latest = df.groupBy(key).agg(F.max_by(payload, order).alias("_last"))
    return latest.select(key, "_last.*").select(*df.columns)


def compute_net_changes(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Return the latest change per key, which determines the row's final state."""
    return get_latest_per_key(
        changes.select("change_id", "op", *columns), key, "change_id"
    )


def _applied(
    df: DataFrame,
    changed_keys: DataFrame,
    net_changes: DataFrame,
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    unchanged = anti_join(
        bloom_filter.candidates(df) if bloom_filter else df, changed_keys
    )
    if bloom_filter:
        unchanged = bloom_filter.ruled_out(df).union(unchanged)
    return unchanged.union(net_changes.where(~is_delete()).select(*df.columns))


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change feed to `df`. Deletes remove the row; other changes upsert the full row."""
    net_changes = compute_net_changes(changes, key, df.columns)
    if changes.count() > SMALL_KEY_SET_THRESHOLD:
        return apply_net_changes(df, materialize(net_changes, packed), key)
    return _applied(df, changes.select(key).distinct(), net_changes)


def apply_net_changes(df: DataFrame, net_changes: DataFrame, key: str) -> DataFrame:
    """Apply a change feed that has already been reduced by `compute_net_changes`."""
    return _applied(
        df,
        net_changes.select(key),
        net_changes,
        BloomFilter.of_many(net_changes.select(key)),
    )
