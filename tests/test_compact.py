from pyspark.sql import functions as F

from almoner.operators.compact import compact_row, expand_rows
from tests.comparing import collect_sorted


def test_compact_row_round_trips_without_collisions(spark):
    # Synthetic values, including the row encoding's control characters and invalid UTF-8 bytes.
    byte_literals = (
        "array(NULL, X'', X'20', X'61', X'41', X'C3A9', X'1E', X'611F', X'C3', X'A9')"
    )
    strings_expr = f"explode(CAST({byte_literals} AS array<string>))"
    df = (
        spark.range(1)
        .select(F.expr(strings_expr).alias("first"))
        .withColumn("number", F.expr("explode(array(NULL, -32768S))"))
        .withColumn(
            "day", F.expr("explode(array(NULL, DATE'0001-01-01', DATE'+12345-06-07'))")
        )
        .withColumn("last", F.expr(strings_expr))
    )
    compact_df = df.select(compact_row(df.schema).alias("value")).distinct()

    expanded_df = expand_rows(compact_df, "value", df.schema)

    comparison_cols = [F.hex("first"), "number", F.unix_date("day"), F.hex("last")]
    assert expanded_df.dtypes == df.dtypes
    assert collect_sorted(expanded_df, *comparison_cols) == collect_sorted(
        df, *comparison_cols
    )
    assert compact_df.where("value.fields IS NULL").count() == 6 * 2 * 3 * 6
