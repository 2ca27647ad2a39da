"""Window expressions for summary tables with one row per label, day or payment run.

Each window partition is processed by a single task, so apply these only to aggregates whose size does not
grow with the number of applicants. See ``ordering`` and ``sequences`` for equivalents on unbounded inputs.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName, as_column
from almoner.functions.numbers import percent


def grand_total(measure: ColumnOrName) -> Column:
    """Return the sum of a measure over all rows of the summary."""
    return F.sum(measure).over(Window.partitionBy())


def share_of_total(measure: ColumnOrName, places: int = 2, digits: int = 5) -> Column:
    """Return a measure as a percentage of its grand total, or null if the total is zero."""
    return percent(measure, grand_total(measure), places, digits)


def rank_by_rate(
    numerator: ColumnOrName, denominator: ColumnOrName, highest_first: bool = True
) -> Column:
    """Rank by the unrounded rate. Ties share a rank and leave gaps."""
    rate = F.try_divide(numerator, denominator)
    return F.rank().over(Window.orderBy(rate.desc() if highest_first else rate.asc()))


def lag_delta(column: ColumnOrName, window: WindowSpec) -> Column:
    """Return the difference from the previous row, or null for the first row."""
    return as_column(column) - F.lag(column).over(window)


def lag_pct_change(column: ColumnOrName, window: WindowSpec, digits: int) -> Column:
    """Return the percentage change from the previous row to two decimals; null for the first row or after a zero."""
    return percent(lag_delta(column, window), F.lag(column).over(window), digits=digits)


def delta_from_first(column: ColumnOrName, window: WindowSpec) -> Column:
    """Return the difference from the first value in the window."""
    return as_column(column) - F.first(column).over(window)


def centred_mean(
    column: ColumnOrName, window: WindowSpec, half_width: int = 3
) -> Column:
    """Return the centred moving average with ``half_width`` rows on each side, or null if the frame is incomplete."""
    frame = window.rowsBetween(-half_width, half_width)
    return F.when(
        F.count(column).over(frame) == 2 * half_width + 1, F.avg(column).over(frame)
    )


def exclusive_running_total(column: ColumnOrName, window: WindowSpec) -> Column:
    """Return the running total excluding the current row, or 0 for the first row."""
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
