"""Sharded lookups for every word, shingle or passage in a corpus, without exploding each into a Spark row.

Each block of documents sends one row per shard, with its requests packed into arrays. Each shard processes its
requests, and the responses are regrouped by block. Both steps are ordinary shuffles; texts are shuffled only if they
are in the block's state (``memo``). Keys are deduplicated within each block, so hot keys do not skew the shards.
"""

import pickle
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.llm.arrays import (
    BLOCK_BYTES,
    Ragged,
    to_list_array,
    lengths_to_offsets,
    range_partition_ids,
    starts_run,
    text_blocks,
)
from almoner.llm.documents import DOC_KEY_COLUMNS, partition_count
from almoner.session import shuffle_partitions

KEYS_PER_SHARD = 1_000_000


class ShardRequests(NamedTuple):
    """A block's lookup requests: ``columns`` with one entry per request, sorted ascending by ``shards``.

    ``memo`` is per-block state that is passed back with the responses.
    """

    shards: np.ndarray
    columns: list[np.ndarray | pa.Array]
    memo: Any


def shard_count(df: DataFrame, expected_size: int, shard_size: int) -> int:
    """Return the number of shards needed to stay within ``shard_size``, and at least one per shuffle partition."""
    return max(
        partition_count(expected_size, shard_size), shuffle_partitions(df.sparkSession)
    )


def query_shards(
    df: DataFrame,
    request_fn: Callable[[pa.RecordBatch], ShardRequests],
    request_types: list[pa.DataType],
    response_fn: Callable[..., np.ndarray | pa.Array],
    response_type: pa.DataType,
    result_fn: Callable[[Any, pa.ChunkedArray], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Run a sharded lookup and apply ``result_fn`` to each block's memo and its responses, in request order.

    ``response_fn`` receives all of a shard's requests, one argument per column, and returns one value per request.
    If ``stored`` is given, it must have a ``shard`` column; the shard's rows are passed as an extra table argument.
    """
    header = [("shard", pa.int64()), ("block", pa.int64()), ("memo", pa.binary())]
    request_fields = [
        (f"request_{i}", pa.list_(dtype)) for i, dtype in enumerate(request_types)
    ]
    request_schema = pa.schema(header + request_fields)
    response_schema = pa.schema([*header, ("answers", pa.list_(response_type))])

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            text_blocks(batches, block_bytes), TaskContext.get().partitionId() << 32
        ):
            shards, columns, memo = request_fn(block)
            starts = np.flatnonzero(starts_run(shards))
            request_columns = [
                to_list_array(column, np.append(starts, len(shards)))
                for column in columns
            ]
            header_columns = [
                shards[starts],
                np.full(len(starts), block_id),
                pa.nulls(len(starts), pa.binary()),
            ]
            yield pa.record_batch(
                header_columns + request_columns, schema=request_schema
            )
            # Route the memo through a dedicated shard.
            memo_row = {
                "shard": -1 - block_id,
                "block": block_id,
                "memo": zstandard.compress(pickle.dumps(memo), 1),
            }
            yield pa.RecordBatch.from_pylist([memo_row], request_schema)

    def process_shard(shard: pa.Table, *stored_tables: pa.Table) -> pa.Table:
        responses = pa.nulls(shard.num_rows, pa.list_(response_type))
        if shard["memo"].null_count:
            request_columns = shard.columns[len(header) :]
            values = response_fn(
                *[
                    pc.list_flatten(column).combine_chunks()
                    for column in request_columns
                ],
                *stored_tables,
            )
            responses = to_list_array(
                values,
                lengths_to_offsets(pc.list_value_length(request_columns[0]).to_numpy()),
            )
        return pa.table(
            [*shard.columns[: len(header)], responses], schema=response_schema
        )

    def merge_responses(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by("shard")
        memo = pickle.loads(zstandard.decompress(sorted_block["memo"][0].as_py()))
        return result_fn(memo, pc.list_flatten(sorted_block["answers"]))

    # Sort first so that a retried task produces the same blocks.
    requests_df = df.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        emit_requests, from_arrow_schema(request_schema)
    )
    if stored is None:
        responses_df = requests_df.groupBy("shard").applyInArrow(
            lambda shard: process_shard(shard), from_arrow_schema(response_schema)
        )
    else:
        cogrouped = requests_df.groupBy("shard").cogroup(stored.groupBy("shard"))
        responses_df = cogrouped.applyInArrow(
            lambda shard, stored_table: process_shard(shard, stored_table),
            from_arrow_schema(response_schema),
        )
    return responses_df.groupBy("block").applyInArrow(merge_responses, schema)


def with_corpus_counts(
    df: DataFrame,
    key_fn: Callable[[pa.Array], Ragged],
    expected_keys: int,
    result_fn: Callable[[pa.Table, Ragged], pa.Table],
    schema: str,
    extra_columns_fn: Callable[[pa.Array, Ragged], dict[str, Any]] | None = None,
    counted: str | None = None,
    key_type: type = np.int64,
) -> DataFrame:
    """Look up the corpus-wide frequency of each document's keys and build the output rows with ``result_fn``.

    ``key_fn`` returns the 64-bit keys of each text. ``result_fn`` receives a block's non-text columns, including any
    that ``extra_columns_fn`` derives from its texts and keys, and each document's counts in ascending key order.
    If ``counted`` names a boolean column, only rows where it is true contribute to the counts. ``expected_keys``
    sets the number of shards. A 32-bit ``key_type`` halves the shuffle size; hash collisions then inflate a few
    counts, but by the same amount for every document.
    """
    num_shards = shard_count(df, expected_keys, KEYS_PER_SHARD)

    def build_requests(block: pa.RecordBatch) -> ShardRequests:
        keys = key_fn(block["text"])
        sort_idx = np.argsort(keys.values)
        sorted_keys = keys.values[sort_idx]
        doc_idx = keys.owners.astype(np.uint16)[sort_idx]
        is_run_start = starts_run(sorted_keys)
        is_counted = (
            block[counted].to_numpy(zero_copy_only=False)[doc_idx]
            if counted
            else np.ones(len(doc_idx), bool)
        )
        counts = Ragged(
            is_counted, np.append(np.flatnonzero(is_run_start), len(is_counted))
        ).sums(np.int32)
        passthrough = {
            name: pa.concat_arrays([block[name]])
            for name in block.schema.names
            if name != "text"
        }
        documents = pa.table(
            passthrough
            | (extra_columns_fn(block["text"], keys) if extra_columns_fn else {})
        )
        distinct_keys = sorted_keys[is_run_start]
        memo = (documents, keys.offsets, doc_idx, np.packbits(is_run_start))
        return ShardRequests(
            range_partition_ids(distinct_keys, num_shards),
            [distinct_keys.astype(key_type), counts],
            memo,
        )

    def sum_by_key(keys: pa.Array, counts: pa.Array) -> np.ndarray:
        codes = keys.dictionary_encode().indices.to_numpy()
        return np.bincount(codes, counts.to_numpy()).astype(np.int64)[codes]

    def map_counts_to_docs(memo: tuple, totals: pa.ChunkedArray) -> pa.Table:
        documents, offsets, doc_idx, run_start_bitmap = memo
        request_idx = (
            np.cumsum(
                np.unpackbits(run_start_bitmap, count=len(doc_idx)), dtype=np.int64
            )
            - 1
        )
        return result_fn(
            documents,
            Ragged(
                totals.to_numpy()[request_idx][np.argsort(doc_idx, kind="stable")],
                offsets,
            ),
        )

    return query_shards(
        df,
        build_requests,
        [pa.from_numpy_dtype(key_type), pa.int32()],
        sum_by_key,
        pa.int64(),
        map_counts_to_docs,
        schema,
    )
