"""Constraint checks over whole tables, driven by the table definitions.

A database fails on the first invalid row. These checks find all violations in one pass, so a job
can report them, quarantine the rows or abort the write.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.conditions import any_of, first_matching_label
from shopmart.functions.parsing import parse_digits
from shopmart.operators.grouping import counts_per_key
from shopmart.operators.joins import flag_parent_exists, union_all
from shopmart.schema.table import Field, Table

# Unicode root collation at primary strength: ignores case and accents, but not spaces.
IGNORE_CASE_AND_ACCENTS = "UNICODE_CI_AI"


class ConstraintViolation(ValueError):
    """Raised when a write would violate a declared constraint."""


def build_domain_violation_checks(field: Field) -> dict[str, Column]:
    """Build predicates for the field's length, enum and range violations. Nulls are allowed."""
    value = F.col(field.name)
    checks = {}
    if field.max_length is not None:
        checks["length"] = F.char_length(value) > field.max_length
    if field.allowed:
        checks["enum"] = ~value.isin(*field.allowed)
    if field.bounds:
        numeric_value = parse_digits(value, signed=True) if field.meant_as else value
        checks["range"] = ~numeric_value.between(*field.bounds)
    return checks


def violates_domain(*fields: Field) -> Column:
    return any_of(
        check
        for field in fields
        for check in build_domain_violation_checks(field).values()
    )


def any_null(*columns: str) -> Column:
    return any_of(F.col(name).isNull() for name in columns)


def explode_findings(
    df: DataFrame, row_id: str, candidates: Iterable[Column]
) -> DataFrame:
    """Return one deduplicated row per row id and non-null candidate struct."""
    exploded = df.select(row_id, F.explode(F.array(*candidates)).alias("_found"))
    return (
        exploded.where(F.col("_found").isNotNull())
        .select(row_id, "_found.*")
        .distinct()
    )


def _prepare_constraint_checks(
    df: DataFrame, fields: Iterable[Field], read_table: Callable[[Table], DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` joined to its parents, and a violation predicate per `<column>:<condition>`."""
    joined, checks = df, {}
    for field in fields:
        value = F.col(field.name)
        field_checks = {"null": value.isNull()} if field.required else {}
        field_checks |= build_domain_violation_checks(field)
        if field.rule:
            field_checks["rule"] = ~field.rule.holds(value)
        if field.parent:
            exists_column = f"_known_{field.name}"
            joined = flag_parent_exists(
                joined, _read_parent_ids(field, read_table), field.name, exists_column
            )
            field_checks["parent"] = value.isNotNull() & ~F.col(exists_column)
        checks |= {
            f"{field.name}:{kind}": check for kind, check in field_checks.items()
        }
    return joined, checks


def with_rejection_reason(
    df: DataFrame, fields: Iterable[Field], read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add `reason`: the first constraint on `fields` that a typed row violates, or null if valid.

    `read_table` loads the parent tables for foreign key checks.
    """
    joined, checks = _prepare_constraint_checks(df, fields, read_table)
    return joined.select(*df.columns, first_matching_label(checks).alias("reason"))


def _read_parent_ids(
    field: Field, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    return read_table(field.parent).select(F.col(field.parent.id).alias(field.name))


def orphans(
    df: DataFrame, field: Field, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return the rows whose foreign key `field` has no matching parent, ignoring null keys."""
    non_null = df.where(F.col(field.name).isNotNull())
    return non_null.join(_read_parent_ids(field, read_table), field.name, "left_anti")


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that contain a null or are duplicated, with `row_count` and `problem`."""
    problem = first_matching_label(
        {"null": any_null(*key), "repeated": F.col("row_count") > 1}
    )
    key_counts = counts_per_key(df, key, "row_count")
    return key_counts.withColumn("problem", problem).where(F.col("problem").isNotNull())


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `value` and `row_count` for non-null duplicates in each of `columns`."""
    return union_all(
        find_key_violations(df.where(F.col(name).isNotNull()), [name]).select(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("value"),
            "row_count",
        )
        for name in columns
    )


def require_unique(df: DataFrame, table: Table, columns: Sequence[str]) -> None:
    """Raise ConstraintViolation if any of `columns` contains a duplicate non-null value."""
    duplicate = find_duplicate_values(df, columns).orderBy(F.desc("row_count")).first()
    if duplicate:
        raise ConstraintViolation(
            f"{table.name}.{duplicate.column_name} repeats {duplicate.value!r}"
        )


def count_violations(
    tables: Iterable[Table], read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Count the `violating_rows` for each `table_name` and declared `constraint_name`."""

    def count_table_violations(table: Table) -> Iterator[DataFrame]:
        joined, checks = _prepare_constraint_checks(
            read_table(table), table.fields, read_table
        )
        counts = joined.agg(
            *(F.count_if(check).alias(name) for name, check in checks.items())
        )
        yield counts.unpivot([], list(checks), "constraint_name", "violating_rows")
        for name in table.unique_columns:
            yield find_duplicate_values(read_table(table), [name]).agg(
                F.lit(f"{name}:unique").alias("constraint_name"),
                F.zeroifnull(F.sum("row_count")).alias("violating_rows"),
            )

    return union_all(
        union_all(count_table_violations(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in tables
    )


def enforce_constraints(
    tables: Iterable[Table], read_table: Callable[[Table], DataFrame]
) -> None:
    """Raise ConstraintViolation listing every violated constraint, if there are any."""
    violations = (
        count_violations(tables, read_table)
        .where(F.col("violating_rows") > 0)
        .collect()
    )
    if violations:
        raise ConstraintViolation(
            "; ".join("{}.{} in {} rows".format(*row) for row in violations)
        )


def with_group_size(
    df: DataFrame, group_key: Column, row_id: str, output_column: str
) -> DataFrame:
    """Add the number of rows that share each row's `group_key`, which must not be null.

    Groups are salted by row id, then counted and joined back per salt, so a hot key is spread
    across all tasks.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumns(
        {"_group": group_key, "_salt": F.pmod(F.xxhash64(row_id), F.lit(num_salts))}
    )
    group_size = F.sum("count").over(Window.partitionBy("_group")).alias(output_column)
    group_sizes = (
        salted.groupBy("_group", "_salt").count().select("_group", "_salt", group_size)
    )
    return salted.join(group_sizes, ["_group", "_salt"]).select(
        *df.columns, output_column
    )


def find_duplicate_rows(
    df: DataFrame, column: str, row_id: str, collation: str = IGNORE_CASE_AND_ACCENTS
) -> DataFrame:
    """Return the rows whose `column` is duplicated under `collation`, with `matching_rows`."""
    non_null = df.where(F.col(column).isNotNull())
    with_counts = with_group_size(
        non_null, F.collate(column, collation), row_id, "matching_rows"
    )
    return with_counts.where(F.col("matching_rows") > 1)
