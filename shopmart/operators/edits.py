"""Inserts, updates, deletes and upserts expressed as DataFrame transformations."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.functions.conditions import any_of, is_true
from shopmart.operators.sequences import numbered
from shopmart.schema.table import Default, Table

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
DELETED = "deleted"


def with_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add defaults for missing columns, except a generated id. Explicit nulls are preserved."""
    defaults = {}
    for field in table.fields:
        if field.name in df.columns or (table.generated and field.name == table.id):
            continue
        uses_run_time = field.default is Default.RUN_TIME or field.name == table.stamp
        defaults[field.name] = F.lit(now if uses_run_time else field.default).cast(
            field.type
        )
    return df.withColumns(defaults)


def with_new_ids(
    df: DataFrame,
    id_column: str,
    order: list[str],
    last_id: int,
    row_count: int | None = None,
) -> DataFrame:
    """Assign consecutive ids starting at `last_id + 1`, ordered by the `order` columns."""
    numbered_df = numbered(df.drop(id_column), id_column, order, row_count=row_count)
    return numbered_df.withColumn(id_column, F.col(id_column) + last_id)


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None
) -> DataFrame:
    """Update matching rows (all by default). Expressions are evaluated on pre-update values."""
    return df.withColumns(
        {
            name: F.when(is_true(condition), value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def is_changed_by_update(
    assignments: Mapping[str, Column], condition: Column | None = None
) -> Column:
    """Return a predicate for rows in which the update would change at least one value."""
    has_changes = any_of(
        ~F.col(name).eqNullSafe(value) for name, value in assignments.items()
    )
    return is_true(condition) & has_changes


def delete_where(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Delete matching rows (all by default). Rows where `condition` evaluates to null are kept."""
    return df.where(~is_true(condition))


def resolve_upsert(
    target: DataFrame,
    source: DataFrame,
    on: str,
    update_columns: Sequence[str],
    timestamp_column: str | None = None,
) -> DataFrame:
    """Return each source row as it will be stored after the upsert, with its `action`.

    Unmatched rows are inserted in full. Matched rows take `update_columns` from the source,
    including nulls, and keep their other values. They count as updated, and take the source's
    `timestamp_column`, only if one of `update_columns` differs. `on` must be unique on both sides.
    """
    target_row = F.col("_stored")
    is_new = target_row.isNull()
    has_changes = any_of(
        ~F.col(name).eqNullSafe(target_row[name]) for name in update_columns
    )

    def resolve_column(name: str) -> Column:
        if name not in source.columns:
            return target_row[name]
        if name in update_columns:
            return F.col(name)
        use_source = (is_new | has_changes) if name == timestamp_column else is_new
        return F.when(use_source, F.col(name)).otherwise(target_row[name])

    target_structs = target.select(on, F.struct(*target.columns).alias("_stored"))
    return source.join(target_structs, on, "left").select(
        *(resolve_column(name).alias(name) for name in target.columns),
        F.when(is_new, INSERTED)
        .when(has_changes, UPDATED)
        .otherwise(KEPT)
        .alias(ACTION),
    )


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between two tables; `surplus` is left minus right."""
    signed = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    net_counts = signed.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus"))
    return net_counts.where(F.col("surplus") != 0)
