"""General-purpose column helpers."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key, preserving order."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def constant(value: Any, sql_type: str) -> Column:
    """Build an array or map literal, sending it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def value_at_index(values: Iterable[str], index: ColumnOrName) -> Column:
    """Look up a string in ``values`` by zero-based index."""
    return F.get(constant(list(values), "array<string>"), index)


def without_codegen(column: Column) -> Column:
    """Exclude a column's projection from whole-stage code generation without changing its value.

    On wide tables, whole-stage codegen produces a method far above the JVM's 8000-byte JIT limit, which halves
    throughput. Spark never fuses a higher-order function, so adding one makes it generate many small methods instead.
    """
    return F.when(F.exists(F.array(F.lit(True)), lambda x: x), column)
