"""Type inference for string columns, using all values rather than a sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from almoner.functions.columns import value_at_index
from almoner.functions.numbers import is_number
from almoner.functions.predicates import classify
from almoner.functions.text import blank_to_null
from almoner.operators.aggregates import group_aggregate
from almoner.operators.ordering import reindex

# The maximum string length guaranteed to fit in each integer type.
_INTEGER_TYPES = {9: "int", 18: "bigint", 38: "decimal(38,0)"}


def profile_value_types(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Profile ``value`` per key: blank, non-blank and numeric counts, decimal point presence and maximum length."""
    value = F.col("value")
    non_blank_count = F.count_if(F.trim(value) != "")
    return group_aggregate(
        values_df,
        keys,
        blank_values=F.count("*") - non_blank_count,
        filled_values=non_blank_count,
        numeric_values=F.count_if(is_number(value)),
        has_point=F.bool_or(value.contains(".")),
        longest=F.max(F.length(F.trim(value))),
    )


def inferred_type() -> Column:
    """Classify as ``empty`` (all blank), ``text`` (any non-number), ``fractional`` (decimal point) or ``integer``."""
    rules = [
        (F.col("filled_values") == 0, "empty"),
        (F.col("numeric_values") < F.col("filled_values"), "text"),
        (F.col("has_point"), "fractional"),
    ]
    return classify(rules, default="integer").alias("inferred_type")


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the types of string columns in a single scan. Returns one row per column, even for empty input."""
    strings_df = _rename_by_position(df)
    values_df = strings_df.select(
        F.posexplode(F.array(*strings_df.columns)).alias("index", "value")
    )
    count_cols = ["blank_values", "filled_values", "numeric_values"]
    profiles_df = reindex(
        profile_value_types(values_df, ["index"]),
        "index",
        range(len(df.columns)),
        "field_no",
    ).fillna(0, count_cols)
    column_name = value_at_index(df.columns, "index").alias("column_name")
    return profiles_df.select(
        "field_no", column_name, *count_cols, inferred_type(), "longest"
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Trim string values, convert blanks to null and cast each column to a type that fits all of its values."""
    strings_df = _rename_by_position(df)
    profiles = sorted(infer_column_types(df).collect())
    typed_cols = [
        blank_to_null(name).cast(_sql_type(profile))
        for name, profile in zip(strings_df.columns, profiles, strict=True)
    ]
    return strings_df.select(typed_cols).toDF(*df.columns)


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Cast columns to string and give them positional names, since headers may contain special characters."""
    names = [f"field_{i}" for i in range(len(df.columns))]
    return df.toDF(*names).select([F.col(name).cast("string") for name in names])


def _sql_type(profile: Row) -> str:
    if profile.inferred_type == "integer":
        return next(
            (
                dtype
                for max_length, dtype in _INTEGER_TYPES.items()
                if profile.longest <= max_length
            ),
            "string",
        )
    return "double" if profile.inferred_type == "fractional" else "string"
