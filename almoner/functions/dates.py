"""Date parsing, formatting and calendar helpers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName, as_column, value_at_index

_YEAR_FIRST_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_DAY_FIRST_PATTERN = r"\A *([0-9]{1,2})([-/])([0-9]{1,2})\2(?!0000)([0-9]{4}) *\z"
_MONTH_NAMES = "January February March April May June July August September October November December".split()

SECONDS_PER_DAY = 86_400


def to_date_or_null(column: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd``, ``d-M-yyyy`` or ``d/M/yyyy`` string as a date, returning null if it is invalid."""
    text = as_column(column)
    year_first = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1")
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(text.rlike(_DAY_FIRST_PATTERN), year_first)
        .try_cast("date")
    )


def month_name(column: ColumnOrName) -> Column:
    """Return the full month name of a date, e.g. ``August``."""
    return value_at_index(_MONTH_NAMES, F.month(column) - 1)


def month_label(column: ColumnOrName) -> Column:
    """Format a date as month and year, e.g. ``August 2024``."""
    return F.date_format(column, "MMMM yyyy")


def date_parts(column: ColumnOrName, prefix: str) -> list[Column]:
    """Extract ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_month_name`` columns from a date."""
    return [
        F.year(column).alias(f"{prefix}_year"),
        F.month(column).alias(f"{prefix}_month"),
        month_name(column).alias(f"{prefix}_month_name"),
    ]


def fiscal_year(column: ColumnOrName, start_month: int = 4) -> Column:
    """Return the fiscal year label of a date, e.g. ``2024-25`` for 2025-03-31 with an April start."""
    start_year = F.year(F.add_months(column, 1 - start_month))
    end_year_suffix = F.lpad(((start_year + 1) % 100).cast("string"), 2, "0")
    return F.concat(start_year.cast("string"), F.lit("-"), end_year_suffix)


def days_since(start_date: date, column: ColumnOrName) -> Column:
    """Return the number of days from ``start_date`` to a date."""
    return F.datediff(column, F.lit(start_date))


def utc_day(column: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / SECONDS_PER_DAY).cast("int")
    )
