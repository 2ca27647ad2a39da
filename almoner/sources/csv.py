"""Parsing for delivered CSV files: UTF-8, a header row, one record per line, and fields mapped by position.

Files are processed as numbered lines, so malformed records can be reported by line number while large
files can still be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from almoner.operators.aggregates import group_aggregate
from almoner.operators.inference import (
    inferred_type,
    profile_value_types,
    with_inferred_types,
)
from almoner.operators.lookups import join_lookup
from almoner.operators.partitioning import ensure_parallelism
from almoner.operators.windows import exclusive_running_total
from almoner.sources.scratch import materialize_as_parquet

MAX_ERRORS_PER_FILE = 100

_HEADER_LINE = 1
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# Match a comma and one field: quoted text (closing quote optional at end of line), or everything up to the next comma.
_FIELD_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}"?(?=,|\z)|[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'\A"({_QUOTED_CONTENT_PATTERN})"?\z'


def read_text(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Read files matching a glob pattern as text lines, each with its file name and input split offset."""
    return reader.text(folder, pathGlobFilter=pattern).select(
        F.col("_metadata.file_name").alias("url_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame, field_count: int) -> DataFrame:
    """Parse numbered lines: each file's first line into ``header``, and other non-empty lines into ``fields``.

    Data lines are flagged ``is_data``, and ``malformed`` if they do not have ``field_count`` fields. ``fields`` and
    ``malformed`` are null for all other lines. Empty fields become null. Only malformed lines retain ``line_text``.
    """
    return _separate_headers(
        _split_fields(ensure_parallelism(lines, "line_id"), field_count)
    )


def parse_text(
    text_df: DataFrame,
    field_count: int,
    wanted: Column | None = None,
    ids_after: int = 0,
) -> DataFrame:
    """Parse ``read_text`` output as ``parse_lines`` does, adding ``line_id``, ``file_name`` and ``line_no``.

    The text is read and materialized once. Lines are indexed within each input split, and only the per-split counts
    are combined to derive line numbers. ``wanted`` is an optional file filter on ``file_name`` and ``header_fields``.
    """
    split_keys = ["url_name", "split_start"]
    indexed = ensure_parallelism(
        text_df.withColumn("place", F.monotonically_increasing_id()), "place"
    )
    lines = materialize_as_parquet(_split_fields(indexed, field_count))
    first_width = F.min_by(F.zeroifnull("width"), "place")
    split_stats = group_aggregate(
        lines,
        split_keys,
        size=F.count("*"),
        first=F.min("place"),
        first_width=first_width,
    )

    file_window = Window.partitionBy("url_name").orderBy("split_start")
    offsets = split_stats.select(
        *split_keys,
        # File names are percent-encoded. Escape literal plus signs so they are not decoded as spaces.
        F.url_decode(F.replace("url_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.first("first_width").over(file_window).alias("header_fields"),
        (exclusive_running_total("size", file_window) + 1 - F.col("first")).alias(
            "to_no"
        ),
        (
            exclusive_running_total("size", Window.orderBy(*split_keys))
            + ids_after
            + 1
            - F.col("first")
        ).alias("to_id"),
    )
    numbered = join_lookup(
        lines, offsets if wanted is None else offsets.where(wanted), split_keys
    ).withColumns(
        {
            "line_id": F.col("place") + F.col("to_id"),
            "line_no": F.col("place") + F.col("to_no"),
        }
    )
    return _separate_headers(
        numbered.drop(*split_keys, "place", "header_fields", "to_no", "to_id")
    )


def named_fields(columns: Sequence[str]) -> list[Column]:
    """Map the ``fields`` array of a parsed line to the given column names by position."""
    return [F.get("fields", index).alias(name) for index, name in enumerate(columns)]


def _split_fields(lines: DataFrame, field_count: int) -> DataFrame:
    """Split lines with a regex, because Spark's CSV parser drops some characters and fails on too many fields."""

    def parse_field(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN)
        unquoted = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '"', '""'), None)
            .when(is_quoted, unquoted)
            .otherwise(field)
        )

    has_text = F.coalesce(F.col("line_text") != "", F.lit(False))
    is_malformed = F.col("width") != field_count
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), "line_text"), F.lit(_FIELD_PATTERN), 1
    )
    parsed = lines.withColumns(
        {
            "filled": has_text,
            "fields": F.when(has_text, F.transform(raw_fields, parse_field)),
        }
    )
    with_width = parsed.withColumn("width", F.array_size("fields"))
    return with_width.withColumns(
        {
            "malformed": is_malformed,
            "line_text": F.when(is_malformed, F.col("line_text")),
        }
    )


def _separate_headers(lines: DataFrame) -> DataFrame:
    is_header = F.col("line_no") == _HEADER_LINE
    is_data = F.col("filled") & ~is_header
    data_columns = {
        name: F.when(is_data, F.col(name))
        for name in ("fields", "malformed", "line_text")
    }
    flagged = lines.withColumns(
        {
            "is_data": is_data,
            "header": F.when(is_header, F.col("fields")),
            **data_columns,
        }
    )
    return flagged.drop("filled", "width")


def csv_error_budget(
    parsed: DataFrame, max_errors: int = MAX_ERRORS_PER_FILE
) -> DataFrame:
    """Count data and malformed lines per file. A file is ``accepted`` if at most ``max_errors`` are malformed."""
    is_malformed = F.col("malformed")
    is_accepted = F.count_if(is_malformed) <= max_errors
    return group_aggregate(
        parsed,
        ["file_name"],
        data_lines=F.count(is_malformed),
        malformed_lines=F.count_if(is_malformed),
        first_malformed_line=F.min(F.when(is_malformed, F.col("line_no"))),
        accepted=is_accepted,
        rows_staged=F.when(is_accepted, F.count_if(~is_malformed)).otherwise(0),
    )


def refused_files(
    parsed: DataFrame, max_errors: int = MAX_ERRORS_PER_FILE
) -> DataFrame:
    """Return the error budget rows for files with more than ``max_errors`` malformed lines."""
    return csv_error_budget(parsed, max_errors).where(~F.col("accepted"))


def csv_stage(
    parsed: DataFrame, columns: Sequence[str], rejected: DataFrame
) -> DataFrame:
    """Return ``line_id``, ``file_name`` and string fields for well-formed lines, excluding rejected files."""
    accepted = join_lookup(
        parsed.where(~F.col("malformed")),
        rejected.select("file_name"),
        ["file_name"],
        "left_anti",
    )
    return accepted.select("line_id", "file_name", *named_fields(columns))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name and line number."""
    return parsed.where("malformed").select(
        "line_id", "file_name", "line_no", "line_text"
    )


def csv_infer_schema(parsed: DataFrame) -> DataFrame:
    """Infer each file's column names from its header and column types from all its well-formed lines."""
    field_keys = ["file_name", "index"]
    well_formed_fields = F.posexplode(
        F.when(~F.col("malformed"), F.col("fields"))
    ).alias("index", "value")
    type_counts = profile_value_types(
        parsed.select("file_name", well_formed_fields), field_keys
    )

    header_lines = parsed.where(F.col("line_no") == _HEADER_LINE)
    headers = group_aggregate(
        header_lines, ["file_name"], header=F.min_by("header", "line_id")
    )
    column_names = headers.select(
        "file_name", F.posexplode("header").alias("index", "column_name")
    )
    return type_counts.join(column_names, field_keys, "left").select(
        "file_name",
        (F.col("index") + 1).alias("field_no"),
        "column_name",
        "filled_values",
        "numeric_values",
        inferred_type(),
    )


def read_csv_as_strings(
    spark: SparkSession, path: str, pattern: str = "*"
) -> DataFrame:
    """Read CSV files that share a layout as string columns, taking column names from the header."""
    return spark.read.csv(
        path,
        header=True,
        quote='"',
        escape='"',
        pathGlobFilter=pattern,
        enforceSchema=False,
    )


def read_csv_with_inferred_types(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files for ad hoc analysis, with column names from the header and types inferred from all values."""
    return with_inferred_types(read_csv_as_strings(spark, path))
