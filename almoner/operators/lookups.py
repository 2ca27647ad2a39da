"""Skew-aware joins between a large table and a derived lookup of unknown size.

Spark cannot estimate the size of an aggregate, so it would shuffle the large side before it had runtime statistics.
It also detects skew only by compressed size, which is tiny for repeated rows. Size and skew are therefore measured here.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from almoner.functions.predicates import all_of
from almoner.operators.joins import join_on
from almoner.session import shuffle_partitions
from almoner.sources.scratch import checkpoint, checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.almoner.broadcastLimitBytes"
HOT_KEY_SETTING = "spark.almoner.hotKeyRows"

_DEFAULTS = {BROADCAST_LIMIT_SETTING: 64 * 1024 * 1024, HOT_KEY_SETTING: 200_000}
_BYTES_PER_FIELD = 16
_SAMPLES_PER_HOT_KEY = 100
_WORDS_PER_BLOCK = 4
_BYTES_PER_BLOCK = 64
# A Bloom filter block has a false positive rate under 1% at the target key count, and 40% at the maximum.
_KEYS_PER_BLOCK, _MAX_KEYS_PER_BLOCK = 20, 100


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, and a join strategy chosen from its measured size."""

    stored: DataFrame
    is_empty: bool
    strategy: str

    @property
    def is_small(self) -> bool:
        return self.strategy == "broadcast"

    @property
    def frame(self) -> DataFrame:
        """The lookup DataFrame with its join strategy hint applied."""
        return self.stored.hint(self.strategy)

    def narrowed(self, condition: Column, *columns: Column) -> "Lookup":
        """Filter and project this lookup, reusing its join strategy without measuring it again."""
        return replace(self, stored=self.stored.where(condition).select(*columns))

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Null-safe join with ``df`` on the left and this lookup on the right."""
        if self.is_small:
            return join_on(df, self.frame, keys, how)
        return salted_join(df, self.stored, keys, how, self.strategy)

    def join_to_wide(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left ``join_to``, shuffling only the rows of ``df`` that may have a match."""
        if how not in ("inner", "left"):
            raise ValueError(f"Only inner and left joins can be filtered, not {how}.")
        if self.is_small:
            return self.join_to(df, keys, how)
        candidates, unmatched = split_by_candidate_keys(df, self.stored, keys)
        joined = self.join_to(candidates, keys, how)
        return (
            joined
            if how == "inner"
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )


def materialize_lookup(df: DataFrame) -> Lookup:
    """Checkpoint a lookup table and choose a join strategy from its measured size.

    Use a broadcast join if it fits the broadcast limit. If each partition fits, use a shuffle hash join, which avoids
    sorting the large side. Otherwise use a sort-merge join.
    """
    spark = df.sparkSession
    checkpointed, metrics = checkpoint_with_metrics(
        df, size=F.sum(_estimate_row_bytes(df.schema))
    )
    size = metrics["size"] or 0
    limit = _get_int_setting(spark, BROADCAST_LIMIT_SETTING)
    if size <= limit:
        return Lookup(checkpointed, size == 0, "broadcast")
    return Lookup(
        checkpointed,
        size == 0,
        "shuffle_hash" if size <= limit * shuffle_partitions(spark) else "merge",
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a derived lookup with one row per key, choosing the join strategy from the lookup's size."""
    return materialize_lookup(lookup_df).join_to(df, keys, how)


def join_with_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left ``join_lookup`` for rows that are expensive to shuffle and often have no match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, provided a selective one
    fits the same limit. Only rows that pass the filter are shuffled. In that case ``df`` is read more than once.
    """
    return materialize_lookup(lookup_df).join_to_wide(df, keys, how)


def split_by_candidate_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and rows that definitely do not.

    If no selective Bloom filter of the keys fits the broadcast limit, all rows are returned as candidates.
    """
    key_count = lookup_df.count()
    limit = _get_int_setting(df.sparkSession, BROADCAST_LIMIT_SETTING)
    num_blocks = min(key_count // _KEYS_PER_BLOCK + 1, limit // _BYTES_PER_BLOCK)
    # Key types must match because equal numbers of different types hash differently.
    if (
        key_count >= num_blocks * _MAX_KEYS_PER_BLOCK
        or df.select(*keys).dtypes != lookup_df.select(*keys).dtypes
    ):
        return df, df.limit(0)
    return _split_by_bloom_filter(df, lookup_df, keys, num_blocks)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    strategy: str = "merge",
) -> DataFrame:
    """Null-safe shuffle join of ``df`` to a lookup with one row per key.

    Hot keys are salted to spread their rows across tasks, and the matching lookup row is replicated for each salt.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys.is_empty:
        return join_on(df, lookup_df.hint(strategy), keys, how)

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        salt_counts = hot_keys.frame.withColumn(
            "salts", F.lit(shuffle_partitions(df.sparkSession))
        )
        return join_on(input_df, salt_counts, keys, "left").fillna(1, "salts")

    # Salt by input partition ID: it spreads even identical rows and is stable across task retries.
    salted = with_salt_count(df).withColumn(
        "salt", F.spark_partition_id() % F.col("salts")
    )
    replicated = with_salt_count(lookup_df).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    joined = join_on(
        salted,
        replicated.withColumnRenamed("salts", "side_copies").hint(strategy),
        [*keys, "salt"],
        how,
    )
    if how == "full":
        # A hot key always exists in df, so its unused lookup replicas must not appear as unmatched rows.
        joined = joined.where(F.isnotnull("salts") | (F.col("side_copies") == 1))
    return joined.drop("salt", "salts", "side_copies")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Return a broadcast lookup of the keys that have too many rows for one task.

    Counts are estimated from a sample to avoid shuffling every key. Keys near the threshold may be misclassified,
    which is safe because this affects only the execution plan, not the result.
    """
    spark = df.sparkSession
    min_rows = _get_int_setting(spark, HOT_KEY_SETTING)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=1).groupBy(*keys).count()
    hot_keys = sample_counts.where(F.col("count") >= min_rows * fraction).orderBy(
        F.desc("count"), *keys
    )
    # With n partitions, at most n keys can exceed the average partition size, which bounds the broadcast.
    checkpointed, metrics = checkpoint_with_metrics(
        hot_keys.limit(shuffle_partitions(spark)).select(*keys), rows=F.count("*")
    )
    return Lookup(checkpointed, metrics["rows"] == 0, "broadcast")


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate and unmatched rows. Each key sets one bit per word of one Bloom filter block."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    block = F.shiftrightunsigned(key_hash, 6 * _WORDS_PER_BLOCK) % num_blocks
    bit_offsets = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    ]
    masks = {
        f"bloom_word_{i}": F.call_function("shiftleft", one, offset)
        for i, offset in enumerate(bit_offsets)
    }
    bloom_filter = lookup_df.groupBy(block.alias("bloom_block")).agg(
        *[F.bit_or(mask).alias(name) for name, mask in masks.items()]
    )

    probed = df.withColumn("bloom_block", block).join(
        F.broadcast(checkpoint(bloom_filter)), "bloom_block", "left"
    )
    may_match = all_of(
        F.zeroifnull(name).bitwiseAND(mask) != 0 for name, mask in masks.items()
    )
    return probed.where(may_match).drop("bloom_block", *masks), probed.where(
        ~may_match
    ).drop("bloom_block", *masks)


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _estimate_row_bytes(schema: StructType) -> Column:
    return sum(
        _estimate_value_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    size = F.lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(data_type, StructType):
        return size + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return size + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, ArrayType):
        array_size = F.aggregate(
            value,
            size,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_size, size)
    if isinstance(data_type, MapType):
        raise TypeError(f"Cannot measure the map in {value}.")
    return size
