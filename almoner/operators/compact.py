"""Serialise wide rows into a single column to reduce shuffle size.

Spark's row format uses eight bytes per field and pads strings, so it compresses far worse than a delimited string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.columns import without_codegen

_SEPARATOR, _NULL = "\x1f", "\x1e"


def compact_row(schema: StructType) -> Column:
    """Serialise string, integer and date columns into one value. Values are equal if and only if the rows are.

    Rows that cannot round-trip through a delimited string fall back to a struct of the original fields.
    """
    string_cols = [F.col(name).cast("string") for name in schema.names]
    content = F.concat_ws(" ", *string_cols)
    is_encodable = (
        F.is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL)
    )
    line = F.concat_ws(
        _SEPARATOR, *[F.coalesce(column, F.lit(_NULL)) for column in string_cols]
    )
    encoded_struct = F.struct(line.alias("line"), F.lit(None).alias("fields"))
    fallback_struct = F.struct(
        F.lit(None).alias("line"), F.struct(*schema.names).alias("fields")
    )
    return without_codegen(
        F.when(is_encodable, encoded_struct).otherwise(fallback_struct)
    )


def expand_rows(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Deserialise a ``compact_row`` column, replacing it with the original columns."""
    other_cols = [name for name in df.columns if name != column]
    split_df = df.select(
        *other_cols,
        f"{column}.fields",
        F.split(f"{column}.line", _SEPARATOR).alias("texts"),
    )
    string_cols = [F.col("texts")[i] for i in range(len(schema))]
    typed_cols = [
        F.when(value != _NULL, value).cast(field.dataType).alias(field.name)
        for value, field in zip(string_cols, schema, strict=True)
    ]
    row = without_codegen(F.coalesce("fields", F.struct(*typed_cols)))
    return split_df.select(*other_cols, row.alias("row")).select(*other_cols, "row.*")
