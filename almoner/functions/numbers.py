"""Numeric parsing and exact decimal arithmetic for rates and monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName, as_column

# Validate the format first: Spark casts also accept exponents, tabs and bare decimal points. Space padding is allowed.
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0+)? *\z"
_UINT8_PATTERN = r"\A *(?:\+?0*(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])|-0+)(?:\.0+)? *\z"


def is_number(column: ColumnOrName) -> Column:
    """Check whether a string consists of ASCII digits with an optional sign and fractional part."""
    return as_column(column).rlike(_NUMBER_PATTERN)


def to_decimal(column: ColumnOrName, sql_type: str) -> Column:
    """Parse a string as a decimal, rounding half away from zero. Return null if it is invalid or out of range."""
    return F.when(is_number(column), as_column(column).try_cast(sql_type))


def to_whole_number(column: ColumnOrName, sql_type: str) -> Column:
    """Parse a string as an integer, accepting ``1500.0``. Return null if it is fractional, invalid or out of range."""
    return _integer_part(as_column(column), _INTEGER_PATTERN, sql_type)


def to_tiny(column: ColumnOrName) -> Column:
    """Parse a string as an integer from 0 to 255, stored as a smallint because Spark's tinyint is signed."""
    return _integer_part(as_column(column), _UINT8_PATTERN, "smallint")


def _integer_part(text: Column, pattern: str, sql_type: str) -> Column:
    return F.when(
        text.rlike(pattern), F.substring_index(text, ".", 1).try_cast(sql_type)
    )


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient truncated toward zero, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def safe_ratio(
    dividend: ColumnOrName,
    divisor: ColumnOrName,
    places: int,
    digits: int,
    factor: int = 1,
) -> Column:
    """Return ``factor * dividend / divisor`` as a ``decimal(digits, places)``, or null if the divisor is zero.

    The exact value is rounded half away from zero. Integer division first truncates the quotient at one extra
    decimal place, which avoids the double-rounding errors that ordinary decimal division can introduce.
    """
    scaled_dividend = as_column(dividend) * F.lit(Decimal(factor * 10 ** (places + 1)))
    rescale_factor = F.lit(Decimal(1).scaleb(-places - 1))
    return (integer_divide(scaled_dividend, divisor) * rescale_factor).cast(
        f"decimal({digits},{places})"
    )


def percent(
    part: ColumnOrName, total: ColumnOrName, places: int = 2, digits: int = 5
) -> Column:
    """Return a percentage as an exactly rounded ``decimal(digits, places)``, or null if the total is zero."""
    return safe_ratio(part, total, places, digits, factor=100)


def unrounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a percentage as a double, or null if the total is zero. Equivalent fractions give identical results."""
    return F.try_divide(as_column(part) * 100.0, total)


def scale_units(column: ColumnOrName, unit: int, places: int, digits: int) -> Column:
    """Convert an amount to a larger unit, such as lakh or crore, as an exactly rounded decimal."""
    return safe_ratio(column, F.lit(unit), places, digits)


def integer_average(column: ColumnOrName) -> Column:
    """Aggregate function: return the mean truncated toward zero."""
    return integer_divide(F.sum(column), F.count(column))


def sum_if(condition: Column, column: ColumnOrName) -> Column:
    """Aggregate function: sum the values in rows that match the condition, counting other rows as 0."""
    return F.sum(F.when(condition, as_column(column)).otherwise(0))
