"""Column expressions for documents, and helpers for joining per-document decisions back to their source rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.columns import ColumnOrName, as_column, alias_columns
from almoner.operators.joins import join_on
from almoner.operators.lookups import find_hot_keys
from almoner.sources.scratch import materialize_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# doc_id may be duplicated or null, so documents are keyed by internal id and text hash. Neither is ever null.
DOC_KEY_COLUMNS = ["id", "version"]
DOC_KEY_SCHEMA = "id bigint, version bigint"

_NULL_ID_SENTINEL = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def select_keyed_documents(docs: DataFrame, **extra_columns: ColumnOrName) -> DataFrame:
    """Select ``id``, ``version`` and ``text``, plus any extra columns aliased to their keyword names."""
    return docs.select(
        to_internal_id().alias("id"),
        F.xxhash64(text_or_empty()).alias("version"),
        text_or_empty().alias("text"),
        *alias_columns(extra_columns),
    )


def to_internal_id() -> Column:
    """Convert ``doc_id`` to the internal ``id``, replacing null with a sentinel."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))


def to_doc_id(column: ColumnOrName = "id") -> Column:
    """Convert an internal ``id`` back to its nullable ``doc_id``."""
    return F.nullif(as_column(column), F.lit(_NULL_ID_SENTINEL))


def pack_row() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's columns."""
    return F.struct("*")


def unpack_row(
    df: DataFrame, columns: Sequence[str], /, **results: ColumnOrName
) -> DataFrame:
    """Select ``columns`` from the ``row`` struct and add ``results``, overwriting columns with the same name."""
    passthrough = {name.lower(): F.col("row")[name].alias(name) for name in columns}
    return df.select(
        *(
            passthrough | dict(zip(results, alias_columns(results), strict=True))
        ).values()
    )


def join_document_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Join each decision to its document's ``row`` struct, shuffling the texts only once.

    Rows with the same id and text are deduplicated deterministically.
    """
    packed_df = select_keyed_documents(docs, row=pack_row()).drop("text")
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
    )
    return (
        packed_df.withColumn("place", row_number)
        .where(F.col("place") == 1)
        .drop("place")
        .join(decisions_df, DOC_KEY_COLUMNS)
    )


def materialise_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and materialise the result, so the ids are stable across repartitioning and retries."""
    return materialize_as_parquet(
        df.withColumn("row_no", F.monotonically_increasing_id())
    )


def with_salt(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add a salt column ``draw``, a seeded hash of the keys, to the output of ``materialise_with_row_ids``.

    For hot keys with too many rows for one task, the hash also includes ``row_no`` to avoid skew.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys.is_empty:
        return df.withColumn("draw", F.xxhash64(F.lit(seed), *keys))
    flagged_df = join_on(
        df, hot_keys.frame.withColumn("is_hot", F.lit(True)), keys, "left"
    )
    salt = F.xxhash64(F.lit(seed), *keys, F.when(F.col("is_hot"), F.col("row_no")))
    return flagged_df.select(*df.columns, salt.alias("draw"))


def total(df: DataFrame, column: ColumnOrName) -> int:
    """Return the sum of an integer column, or 0 if it has no values."""
    return df.agg(F.sum(column)).first()[0] or 0


def partition_count(total_size: int, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed for ``total_size``, with a minimum of 1."""
    return max(1, -(-total_size // partition_size))
