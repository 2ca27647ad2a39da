"""Incremental exact deduplication of a text corpus.

Each batch's distinct texts are written to an immutable snapshot: texts bucketed by digest, plus a binary fuse filter
per bucket. Later batches probe the filters first, and only candidate matches are joined to the buckets and compared
byte by byte. Texts are compared after collapsing each run of ASCII whitespace to a single space.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.documents import (
    DOC_KEY_COLUMNS,
    to_doc_id,
    select_keyed_documents,
    materialise_with_row_ids,
    partition_count,
)
from almoner.llm.fuse_filter import FuseFilter
from almoner.operators.aggregates import group_aggregate
from almoner.operators.lookups import join_with_bloom_filter, salted_join
from almoner.sources.scratch import create_scratch_dir, materialize_as_parquet
from almoner.sources.storage import list_committed_dirs

DIGESTS_PER_BUCKET = 250_000

# Matches any whitespace run other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_TEXTS_SCHEMA = "bucket int, digest binary, keep_id bigint, text string"
_FILTERS_SCHEMA = "bucket int, buckets int, seed int, segment_length int, slots binary"


@dataclass(frozen=True)
class Snapshot:
    """The persisted ``texts`` of previously processed documents, and their per-bucket ``filters``."""

    texts: DataFrame
    filters: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Snapshot":
        """Read a snapshot. The filters are written last, so a snapshot without them is rejected as incomplete."""
        if not list_committed_dirs(spark, f"{path}/filters"):
            raise FileNotFoundError(f"{path} holds no finished snapshot.")
        texts_df = spark.read.schema(_TEXTS_SCHEMA).parquet(f"{path}/texts")
        return cls(
            texts_df, spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters")
        )

    def screen(self, digests_df: DataFrame) -> DataFrame:
        """Given distinct ``digest`` values, return those that may be in this snapshot."""
        num_buckets = self.filters.agg(F.max("buckets")).first()[0] or 1
        # If the batch is larger than the snapshot, split each filter's probes into several slices.
        num_slices = partition_count(
            digests_df.count(), num_buckets * DIGESTS_PER_BUCKET
        )
        probes_df = digests_df.select(
            "digest",
            *_key_and_bucket_columns(num_buckets),
            F.pmod(F.hash("digest"), F.lit(num_slices)).alias("slice"),
        )
        filters_df = self.filters.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
        )
        cogrouped = probes_df.groupBy("bucket", "slice").cogroup(
            filters_df.groupBy("bucket", "slice")
        )
        return cogrouped.applyInArrow(_probe_filters, "digest binary")


class Batch:
    """New documents, deduplicated against each other and against the snapshots of all earlier batches.

    A text already in a snapshot takes precedence. Otherwise the duplicate with the smallest ``doc_id`` (nulls last)
    is kept; if that row is repeated, only one copy is kept. Null text is treated as an empty string.
    """

    def __init__(self, docs: DataFrame, snapshots: Sequence[Snapshot] = ()):
        self._rows = select_keyed_documents(docs)
        digest = F.unhex(F.sha2(_normalised_text(), 256)).alias("digest")
        self._members = materialise_with_row_ids(
            self._rows.select(*DOC_KEY_COLUMNS, digest)
        )
        first_row = F.min(F.struct(*DOC_KEY_COLUMNS, "row_no"))
        counts_df = group_aggregate(
            self._members, ["digest"], first=first_row, copies=F.count("*")
        )
        groups_df = materialize_as_parquet(
            counts_df.select("digest", "first.*", "copies")
        )
        if snapshots:
            self._groups = materialize_as_parquet(
                groups_df.join(
                    self._sealed_matches(groups_df, snapshots), "digest", "left"
                )
            )
        else:
            self._groups = groups_df.withColumn("sealed_id", F.lit(None).cast("bigint"))

    def decisions(self, *others: "Batch") -> DataFrame:
        """Return the deduplication decision for each row of this batch and ``others``.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``version``.
        ``group_size`` counts only rows in these batches, and ``version`` distinguishes rows that share an id.
        """
        batches = (self, *others)
        members_df = _union(
            [
                batch._members.withColumn("batch", F.lit(i))
                for i, batch in enumerate(batches)
            ]
        )
        groups_df = _union(
            [
                batch._groups.withColumn("batch", F.lit(i))
                for i, batch in enumerate(batches)
            ]
        )
        kept_row = F.when(F.isnull("sealed_id"), F.col("row_no")).alias("kept_row")
        group_sizes_df = groups_df.groupBy(
            "digest", F.coalesce("sealed_id", "id").alias("keep_id")
        ).agg(
            F.sum("copies").alias("group_size"),
            F.collect_list(F.struct("batch", kept_row)).alias("batches"),
        )
        decisions_df = group_sizes_df.select(
            "digest", "keep_id", "group_size", F.inline("batches")
        )
        return salted_join(
            members_df, decisions_df, ["digest", "batch"], "inner"
        ).select(
            to_doc_id().alias("doc_id"),
            to_doc_id("keep_id").alias("keep_id"),
            "group_size",
            F.col("row_no").eqNullSafe(F.col("kept_row")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "version",
        )

    def seal(self, path: str, digests_per_bucket: int = DIGESTS_PER_BUCKET) -> Snapshot:
        """Write this batch's new texts as a snapshot in a new directory. An existing snapshot is never overwritten."""
        new_groups_df = self._groups.where(F.isnull("sealed_id"))
        num_buckets = partition_count(new_groups_df.count(), digests_per_bucket)
        texts_df = self._texts_of(new_groups_df).select(
            *_key_and_bucket_columns(num_buckets),
            "digest",
            F.col("id").alias("keep_id"),
            "text",
        )
        texts_df.drop("key").sortWithinPartitions("bucket", "digest").write.parquet(
            f"{path}/texts", compression="zstd"
        )

        def build_filter(bucket: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.of(bucket["key"].to_numpy().view(np.uint64))
            params = {
                "buckets": num_buckets,
                "seed": fuse_filter.seed,
                "segment_length": fuse_filter.segment_length,
            }
            columns = {
                name: pa.array([value], pa.int32()) for name, value in params.items()
            }
            return pa.table(
                {
                    "bucket": bucket["bucket"][:1],
                    **columns,
                    "slots": [fuse_filter.slots.tobytes()],
                }
            )

        filters_df = (
            new_groups_df.select(*_key_and_bucket_columns(num_buckets))
            .groupBy("bucket")
            .applyInArrow(build_filter, _FILTERS_SCHEMA)
        )
        filters_df.write.parquet(f"{path}/filters")
        return Snapshot.read(new_groups_df.sparkSession, path)

    def _sealed_matches(
        self, groups_df: DataFrame, snapshots: Sequence[Snapshot]
    ) -> DataFrame:
        filter_hits_df = _union([snapshot.screen(groups_df) for snapshot in snapshots])
        candidates_df = materialize_as_parquet(
            groups_df.join(filter_hits_df, "digest", "left_semi")
        )
        existing_df = join_with_bloom_filter(
            _union([snapshot.texts for snapshot in snapshots]),
            candidates_df.select("digest"),
            ["digest"],
        )
        matches_df = self._texts_of(candidates_df).join(existing_df, ["digest", "text"])
        return matches_df.groupBy("digest").agg(F.min("keep_id").alias("sealed_id"))

    def _texts_of(self, groups_df: DataFrame) -> DataFrame:
        canonical_df = join_with_bloom_filter(
            self._rows, groups_df.select(*DOC_KEY_COLUMNS, "digest"), DOC_KEY_COLUMNS
        )
        return canonical_df.dropDuplicates(["digest"]).select(
            "digest", "id", _normalised_text().alias("text")
        )


def deduplicate(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``version`` for each row.

    The input is processed in ``num_batches`` ascending ``doc_id`` ranges, each checked against earlier snapshots.
    The batch count never affects the result: each duplicate group keeps exactly one row, with the smallest id.
    Null ids sort last, null text is treated as an empty string, and other columns are ignored.
    """
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    snapshots, batches = [], []
    for low, high in pairwise([None, *sorted(set(boundaries or ())), None]):
        batches.append(Batch(docs.where(_id_between(low, high)), snapshots))
        if high is not None:
            snapshots.append(batches[-1].seal(create_scratch_dir(docs.sparkSession)))
    return Batch.decisions(*batches)


def _id_between(low: int | None, high: int | None) -> Column:
    above_low = F.lit(True) if low is None else F.col("doc_id") > low
    return (
        above_low | F.isnull("doc_id")
        if high is None
        else above_low & (F.col("doc_id") <= high)
    )


def _normalised_text() -> Column:
    return F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")


def _key_and_bucket_columns(num_buckets: int) -> list[Column]:
    """Return the filter ``key`` and ``bucket`` columns derived from ``digest``."""
    key = F.xxhash64("digest")
    return [
        key.alias("key"),
        F.pmod(key, F.lit(num_buckets)).cast("int").alias("bucket"),
    ]


def _probe_filters(asking: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(asking.num_rows, bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["slots"], np.uint8)
        )
        is_candidate |= fuse_filter.may_hold(asking["key"].to_numpy().view(np.uint64))
    return asking.select(["digest"]).filter(is_candidate)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
