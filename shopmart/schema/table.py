"""Classes for declaring table schemas.

Parquet only enforces types, so keys, constraints and defaults are declared once and shared by
readers, validators and writers.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column


class Default(Enum):
    """Default values that are resolved at run time."""

    RUN_TIME = "run time"


@dataclass(frozen=True)
class MinValueRule:
    """A named minimum-value check constraint. Nulls do not violate it."""

    name: str
    least: int

    def holds(self, value: Column) -> Column:
        return value >= self.least


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `max_length` counts code points. `meant_as` is the target type of a raw string column.
    """

    name: str
    type: str
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    rule: MinValueRule | None = None
    parent: Table | None = None
    default: str | int | Default | None = None
    meant_as: str | None = None

    def optional(self) -> Field:
        return replace(self, required=False)

    def plain(self, name: str | None = None) -> Field:
        """Return a nullable copy with the same type and maximum length but no other constraints."""
        return Field(
            name or self.name, self.type, required=False, max_length=self.max_length
        )

    def as_text(self) -> Field:
        """Return a string-typed copy for raw, unparsed client input."""
        return replace(self, type="string", meant_as=self.type)


@dataclass(frozen=True)
class RangePartitioning:
    """The integer column, if any, on which a table is range-partitioned.

    No range crosses a multiple of `step`, if set; a step of 100 partitions date keys by month.
    """

    column: str | None
    step: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first `key_width` fields form the primary key.

    If `generated` is set, the writer assigns ids to new rows. `stamp` names an audit column set to
    the run time whenever a row is inserted or its values change. Rows are range-partitioned by id
    unless `stored_by` overrides it.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    generated: bool = False
    stamp: str | None = None
    stored_by: RangePartitioning | None = None

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return self.columns[self.key_width :]

    @property
    def references(self) -> list[Field]:
        """The foreign key fields."""
        return [field for field in self.fields if field.parent]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def schema(self) -> str:
        return to_ddl(self.types)

    @property
    def unique_columns(self) -> list[str]:
        """The columns that each uniquely identify a row."""
        id_columns = [self.id] if self.key_width == 1 else []
        return id_columns + [field.name for field in self.fields if field.unique]

    @property
    def arrangement(self) -> RangePartitioning:
        has_integer_id = self.fields[0].type in ("int", "bigint")
        return self.stored_by or RangePartitioning(self.id if has_integer_id else None)

    def arranged_by(self, column: str, step: int | None = None) -> Table:
        """Return a copy range-partitioned by `column`, which should be the main lookup column."""
        return replace(self, stored_by=RangePartitioning(column, step))

    def projected(self, name: str, *columns: str) -> Table:
        """Return a new table definition with only the given columns."""
        return Table(name, tuple(self[column] for column in columns))

    def with_fields(self, *fields: Field) -> Table:
        """Return a copy with fields of the same name replaced and new fields appended."""
        merged = {field.name: field for field in (*self.fields, *fields)}
        return replace(self, fields=tuple(merged.values()))


def to_ddl(types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {type_}" for name, type_ in types.items())
