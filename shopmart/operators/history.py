"""Type 2 slowly changing dimensions (SCD2) and point-in-time (as-of) joins.

Both use a timeline: one row per key and `valid_from`, with a `state`. The state is a struct of the
tracked columns, or null while the row does not exist. A null `valid_from` is an unbounded start.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.operators.changes import is_delete
from shopmart.operators.sequences import (
    SlicedWindow,
    lead,
    last_non_null,
    lag,
    running_sum,
)
from shopmart.runtime.scratch import materialize


def build_timeline(
    snapshot: DataFrame, changes: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build each key's timeline from the initial `snapshot` and its changes by `changed_at`.

    If several changes share a key and timestamp, only the highest `change_id` is kept.
    """
    state = F.struct(*tracked_columns)
    changed_states = changes.groupBy(key, F.col("changed_at").alias("valid_from")).agg(
        F.max_by(F.when(~is_delete(), state), "change_id").alias("state")
    )
    return changed_states.unionByName(
        snapshot.select(key, state.alias("state")), allowMissingColumns=True
    )


def build_scd2_versions(timeline: DataFrame, key: str) -> DataFrame:
    """Convert a timeline to numbered SCD2 versions with `valid_from`, `valid_to` and `is_current`.

    An unchanged state does not create a version. A delete closes the current version and leaves a
    gap. `valid_to` is exclusive, and null for the current version.
    """
    state = F.col("state")
    periods = (
        SlicedWindow.of(materialize(timeline), ["valid_from"], key)
        .scan(_before=lag(state))
        .where(~state.eqNullSafe(F.col("_before")))
        .scan(
            version_no=running_sum(state.isNotNull().cast("int")),
            valid_to=lead(F.col("valid_from")),
        )
    )
    return periods.rows.where(state.isNotNull()).select(
        key,
        F.col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def get_latest_states(timeline: DataFrame, key: str) -> DataFrame:
    """Return the latest `state` for each key."""
    # Wrap the timestamp in a struct so that a null sorts first instead of being ignored.
    return timeline.groupBy(key).agg(
        F.max_by("state", F.struct("valid_from")).alias("state")
    )


def join_state_as_of(
    df: DataFrame, timeline: DataFrame, key: str, as_of: Column, row_id: str
) -> DataFrame:
    """Add the `state` of each row's key at time `as_of`, or null if it had none.

    A range join would compare every row of a key with every state of that key. Instead, rows and
    states are unioned into one sequence per key and the state is forward-filled.
    """
    lookup_rows = df.select(
        key,
        as_of.alias("_at"),
        F.col(row_id).alias("_row_id"),
        F.struct(*df.columns).alias("_row"),
    )
    # State rows have a null row id, so they sort before lookup rows with the same timestamp.
    state_rows = timeline.select(
        key, F.col("valid_from").alias("_at"), F.struct("state").alias("_told")
    )
    merged = materialize(lookup_rows.unionByName(state_rows, allowMissingColumns=True))
    forward_filled = SlicedWindow.of(merged, ["_at", "_row_id"], key).scan(
        _known=last_non_null(F.col("_told"))
    )
    return forward_filled.rows.where(F.col("_row").isNotNull()).select(
        "_row.*", "_known.state"
    )


def join_version_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    as_of: Column,
    row_id: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the SCD2 version valid at time `as_of`, or nulls if there is none."""
    timeline = history.select(
        key, "valid_from", F.struct("valid_to", *columns).alias("state")
    )
    is_valid = F.col("state.valid_to").isNull() | (as_of < F.col("state.valid_to"))
    values = [F.when(is_valid, F.col("state")[name]).alias(name) for name in columns]
    return join_state_as_of(df, timeline, key, as_of, row_id).select(
        *df.columns, *values
    )
