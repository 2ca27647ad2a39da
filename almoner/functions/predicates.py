"""Case-insensitive predicates and helpers that map conditions to flags and labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName, as_column


def is_label(column: ColumnOrName, *labels: str) -> Column:
    """Check whether a string matches any of the labels, ignoring case. Return null for null input."""
    return F.lower(column).isin(*[label.lower() for label in labels])


def starts_with(column: ColumnOrName, prefix: str) -> Column:
    """Check whether a string starts with the prefix, ignoring case."""
    return F.lower(column).startswith(prefix.lower())


def mentions(column: ColumnOrName, substring: str) -> Column:
    """Check whether a string contains the substring, ignoring case."""
    return F.lower(column).contains(substring.lower())


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_null(*columns: ColumnOrName) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.isnull(column) for column in columns)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def classify(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule, or the default."""
    (first_condition, first_label), *remaining_rules = rules
    case_expr = F.when(first_condition, first_label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr if default is None else case_expr.otherwise(default)


def bucketize(
    column: ColumnOrName, ranges: Mapping[Any, tuple[Any, Any]], default: Any = None
) -> Column:
    """Return the label of the first inclusive range containing the value. Use ``None`` for no lower bound."""
    value = as_column(column)
    rules = [
        (value <= high if low is None else value.between(low, high), name)
        for name, (low, high) in ranges.items()
    ]
    return classify(rules, default)
