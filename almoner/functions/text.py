"""String cleaning and formatting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName, as_column, constant


def blank_to_null(column: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null. Tabs are not trimmed."""
    return F.nullif(F.trim(column), F.lit(""))


def lowercase_columns(*names: str) -> list[Column]:
    """Lowercase column values for use as case-insensitive grouping keys, preserving the column names."""
    return [F.lower(name).alias(name) for name in names]


def canonical_label(
    column: ColumnOrName,
    labels: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> Column:
    """Map labels and aliases to their canonical form, ignoring case. Other values are trimmed; blanks become null."""
    text = as_column(column)
    trimmed = F.trim(text)
    label_map = {label: label for label in labels} | dict(aliases or {})
    lookup = constant(
        {variant.lower(): label for variant, label in label_map.items()},
        "map<string,string>",
    )
    normalized = F.coalesce(F.try_element_at(lookup, F.lower(trimmed)), trimmed)
    # Fast path: most values are already canonical, so skip trimming and lowercasing them.
    return F.when(text.isin(*labels), text).when(trimmed != "", normalized)


def short_label(
    column: ColumnOrName, max_length: int | None = None, cut_at: str | None = None
) -> Column:
    """Shorten a chart label to the text before ``cut_at``, truncating with an ellipsis after ``max_length``."""
    label = as_column(column)
    if cut_at is not None:
        label = F.trim(F.substring_index(label, cut_at, 1))
    if max_length is not None:
        truncated = F.concat(F.substring(label, 1, max_length), F.lit("…"))
        label = F.when(F.length(label) > max_length, truncated).otherwise(label)
    return label


def format_amount(
    column: ColumnOrName, prefix: str = "₹", suffix: str = "", grouped: bool = True
) -> Column:
    """Format an amount like ``₹12,345 Cr``, using half-even rounding to the nearest integer."""
    rounded = F.bround(column).cast("bigint")
    formatted = F.format_number(rounded, 0) if grouped else rounded.cast("string")
    return F.concat(F.lit(prefix), formatted, F.lit(suffix))
