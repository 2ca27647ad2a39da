"""Building blocks for table schemas: field types, fields and row-level validation rules."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions.dates import to_date_or_null
from almoner.functions.numbers import to_decimal, to_tiny, to_whole_number
from almoner.functions.text import blank_to_null, canonical_label


@dataclass(frozen=True)
class FieldType:
    """A column type: either a string with a maximum length, or a SQL type with a string parser."""

    sql_type: str
    parse: Callable[[Column], Column] | None = None
    max_length: int | None = None


def text(max_length: int) -> FieldType:
    """Return a string type limited to ``max_length`` Unicode code points."""
    return FieldType("string", max_length=max_length)


def decimal(precision: int, scale: int) -> FieldType:
    """Return a decimal type with the given precision and scale."""
    sql_type = f"decimal({precision},{scale})"
    return FieldType(sql_type, partial(to_decimal, sql_type=sql_type))


TINY = FieldType("smallint", to_tiny)
SMALLINT = FieldType("smallint", partial(to_whole_number, sql_type="smallint"))
INT = FieldType("int", partial(to_whole_number, sql_type="int"))
BIGINT = FieldType("bigint", partial(to_whole_number, sql_type="bigint"))
DATE = FieldType("date", to_date_or_null)


@dataclass(frozen=True, eq=False)
class Field:
    """A column definition.

    Attributes:
        optional: If true, blanks are allowed and stored as null.
        default: If set, blanks are allowed and replaced with this value.
        labels: Canonical values, matched case-insensitively and stored as spelled here.
        old_spellings: Mapping from legacy aliases to canonical labels.
        allowed: Check constraint: the value must be one of these.
        bounds: Check constraint: the value must be in this inclusive range.
        ignored_symbol: Symbol stripped from a number before parsing, such as a percent sign.
        null_marker: Sentinel value that represents null in the source data.
    """

    name: str
    kind: FieldType
    optional: bool = False
    default: str | None = None
    labels: tuple[str, ...] = ()
    old_spellings: Mapping[str, str] = field(default_factory=dict)
    allowed: tuple[Any, ...] = ()
    bounds: tuple[int, int] | None = None
    ignored_symbol: str | None = None
    null_marker: Any = None

    @property
    def required(self) -> bool:
        return not self.optional and self.default is None

    @property
    def is_text(self) -> bool:
        return self.kind.parse is None

    @property
    def misfit_name(self) -> str:
        """The violation name reported when a value is invalid for this column's type."""
        return "too_long" if self.is_text else "unreadable"

    @property
    def has_check(self) -> bool:
        return bool(self.allowed or self.bounds)

    @cached_property
    def comparable(self) -> Column:
        """The staged column normalised for comparison: text is trimmed and lowercased, other types are parsed."""
        return (
            F.lower(blank_to_null(self.name))
            if self.is_text
            else self.read(F.col(self.name))
        )

    def read(self, staged: Column) -> Column:
        """Parse staged text and canonicalise labels. Return null if it is blank or cannot be parsed."""
        if self.kind.parse:
            return self.kind.parse(self._significant(staged))
        return (
            canonical_label(staged, self.labels, self.old_spellings)
            if self.labels
            else blank_to_null(staged)
        )

    def stored(self, value: Column) -> Column:
        """Apply the default or null marker to a parsed value for storage in the typed table."""
        if self.default is not None:
            return F.coalesce(value, F.lit(self.default))
        return (
            value
            if self.null_marker is None
            else F.when(value != self.null_marker, value)
        )

    def is_blank(self, staged: Column) -> Column:
        """Check whether staged text is null or contains only spaces and the ignored symbol."""
        return F.isnull(staged) | (F.trim(self._significant(staged)) == "")

    def misfits(self, staged: Column, value: Column | None = None) -> Column:
        """Check whether staged text is too long or unparseable. Pass the parsed ``value`` to avoid parsing twice."""
        if self.is_text:
            # Check the cheap byte length first, so short values skip the more expensive code point count.
            return (F.octet_length(staged) > self.kind.max_length) & (
                F.length(F.trim(staged)) > self.kind.max_length
            )
        return F.isnull(self.read(staged) if value is None else value) & ~self.is_blank(
            staged
        )

    def breaks_check(self, value: Column) -> Column:
        """Return whether a parsed value violates the column's check constraint, or null for null input."""
        return (
            ~value.between(*self.bounds) if self.bounds else ~value.isin(*self.allowed)
        )

    def _significant(self, staged: Column) -> Column:
        return (
            F.replace(staged, F.lit(self.ignored_symbol))
            if self.ignored_symbol
            else staged
        )


def choice(
    name: str, max_length: int, labels: tuple[str, ...], default: str | None = None
) -> Field:
    """Define a categorical string column restricted to ``labels``."""
    return Field(name, text(max_length), default=default, labels=labels, allowed=labels)


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint. ``forbids`` takes the values of ``columns`` and is true for rows that violate it."""

    name: str
    columns: tuple[str, ...]
    forbids: Callable[..., Column]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition, with fields in source file order.

    Attributes:
        source_name: Name of the input table.
        raw_name: Table name in the warehouse's raw (all-string) layer, also used for its CSV files.
        core_name: Table name in the warehouse's typed layer.
        expected_rows: Row count of a complete delivery.
    """

    source_name: str
    raw_name: str
    core_name: str
    expected_rows: int
    fields: tuple[Field, ...]
    unique_keys: tuple[str, ...]
    rules: tuple[RowRule, ...] = ()

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def staged_schema(self) -> str:
        """DDL schema of the staged table, with every column as a string."""
        return ", ".join(f"{column.name} string" for column in self.fields)

    @property
    def typed_schema(self) -> str:
        """DDL schema of the table with its declared column types."""
        return ", ".join(
            f"{column.name} {column.kind.sql_type}" for column in self.fields
        )
