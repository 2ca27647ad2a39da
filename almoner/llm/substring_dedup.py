"""Remove passages that already appear in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content. The *anchor*
(minimizer) of a word window is the minimum hash of its n-grams, where n is half the window length. Identical windows
have the same anchor. Adjacent windows usually do too, and are sent to the anchor's shard as a single passage. Each
shard indexes its distinct passages, runs a backward search on the passages it received, and reports matches that reach
the threshold along with the earliest document containing them. A passage whose anchor appears in no other document
cannot match, so it is not shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.arrays import (
    BLOCK_BYTES,
    Ragged,
    Words,
    ngram_hashes,
    mix64,
    range_partition_ids,
    text_blocks,
)
from almoner.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    to_doc_id,
    select_keyed_documents,
    total,
)
from almoner.llm.exchange import (
    ShardRequests,
    query_shards,
    shard_count,
    with_corpus_counts,
)
from almoner.llm.fm_index import FMIndex
from almoner.operators.lookups import join_with_bloom_filter
from almoner.sources.scratch import materialize_as_parquet

WORDS_PER_SHARD = 750_000
HOT_ANCHOR_DOCUMENTS = 5000

_INTERVALS_SQL_TYPE = "array<struct<start: bigint, end: bigint>>"
_BYTES_PER_WORD = 6
# Size limit for a block's passages in the worst case, where every window is sent as a separate passage.
_MAX_PASSAGE_BYTES = 48 << 20


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    words_per_shard: int = WORDS_PER_SHARD,
    hot_threshold: int = HOT_ANCHOR_DOCUMENTS,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also appears in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word intervals (zero-based, end-exclusive) and
    ``kept_text``, the remaining words joined by single spaces. Words are compared verbatim, and always against the
    original input rather than the deduplicated text. If an anchor appears in more than ``hot_threshold`` documents, its
    windows are spread across all shards. Neither ``words_per_shard`` nor ``hot_threshold`` affects the result.

    A null text has no words. Rows with the same id are not deduplicated against each other, and null ids sort last.
    Other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    keyed_df = select_keyed_documents(docs)
    flagged_df = materialize_as_parquet(
        _flag_shared_anchors(keyed_df, min_words, hot_threshold)
    )
    num_shards = shard_count(
        keyed_df, total(flagged_df, "words_to_send"), words_per_shard
    )
    candidates_df = join_with_bloom_filter(
        keyed_df,
        flagged_df.drop("words_to_send").dropDuplicates(DOC_KEY_COLUMNS),
        DOC_KEY_COLUMNS,
    )
    intervals_df = _find_repeated_intervals(
        candidates_df, min_words, num_shards
    ).dropDuplicates(DOC_KEY_COLUMNS)

    joined_df = join_with_bloom_filter(
        keyed_df, intervals_df, DOC_KEY_COLUMNS, "left"
    ).select(to_doc_id().alias("doc_id"), "text", "removed")
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, removed {_INTERVALS_SQL_TYPE}, kept_text string"
    return joined_df.withColumn("removed", F.coalesce("removed", F.array())).mapInArrow(
        _remove_intervals, schema
    )


def _compute_anchors(
    hashes: np.ndarray, words: Words, window_size: int
) -> tuple[Ragged, np.ndarray]:
    """Return the anchors of each text's windows and the starting word index of each window."""
    ngram_size = max(1, window_size // 2)
    min_hashes = ngram_hashes(hashes, ngram_size)
    covered = 1
    num_ngrams = window_size - ngram_size + 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    starts = Ragged.ranges(
        words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0)
    )
    return starts.holding(mix64(min_hashes[starts.values])), starts.values


def _flag_shared_anchors(
    df: DataFrame, window_size: int, hot_threshold: int
) -> DataFrame:
    """Build ``shared`` and ``hot`` bitmaps (one bit per anchor, ascending) for documents that share an anchor."""
    windows_per_anchor = window_size // 4 + 1

    def extract_anchors(texts: pa.Array) -> Ragged:
        words = Words.of(texts)
        anchors, _ = _compute_anchors(words.hashes(), words, window_size)
        return anchors.where(anchors.starts_run()).distinct()

    def add_flags(documents: pa.Table, doc_counts: Ragged) -> pa.Table:
        is_shared = doc_counts.holding(doc_counts.values > 1)
        is_hot = doc_counts.holding(doc_counts.values > max(hot_threshold, 1))
        for name, flags in (("shared", is_shared), ("hot", is_hot)):
            documents = documents.append_column(
                name,
                pa.array([np.packbits(doc_flags).tobytes() for doc_flags in flags]),
            )
        words_to_send = is_shared.sums() * (
            window_size + windows_per_anchor
        ) + is_hot.sums() * window_size * (windows_per_anchor - 1)
        return documents.append_column("words_to_send", pa.array(words_to_send)).filter(
            words_to_send > 0
        )

    estimated_anchors = total(df, F.octet_length("text")) // (
        _BYTES_PER_WORD * windows_per_anchor
    )
    schema = f"{DOC_KEY_SCHEMA}, shared binary, hot binary, words_to_send bigint"
    return with_corpus_counts(
        df, extract_anchors, estimated_anchors, add_flags, schema, key_type=np.int32
    )


def _find_repeated_intervals(
    flagged_df: DataFrame, window_size: int, num_shards: int
) -> DataFrame:
    def build_requests(block: pa.RecordBatch) -> ShardRequests:
        words = Words.of(block["text"])
        hashes = words.hashes()
        anchors, window_starts = _compute_anchors(hashes, words, window_size)
        is_shared, is_hot = _anchor_flags_by_window(anchors, block)
        boundaries = _passage_starts(anchors.starts_run() | is_hot, window_size)
        first_window = boundaries[is_shared[boundaries]]
        window_counts = np.diff(boundaries, append=len(is_shared))[
            is_shared[boundaries]
        ]
        starts = window_starts[first_window]
        doc_idx = anchors.owners[first_window]
        shard_keys = np.where(
            is_hot[first_window],
            ngram_hashes(hashes, window_size)[starts],
            anchors.values[first_window],
        )

        passages = words.joined(
            Ragged.ranges(starts, window_counts + window_size - 1)
        ).dictionary_encode()
        codes = passages.indices.to_numpy()
        ids = block["id"].to_numpy()
        # The block is sorted by id, so a passage's first occurrence has the smallest document id.
        first_occurrence = np.unique(codes, return_index=True)[1]
        order = np.argsort(shard_keys[first_occurrence], kind="stable")
        occurrences = np.stack(
            [doc_idx, starts - words.offsets[doc_idx], np.argsort(order)[codes]]
        ).astype(np.int32)
        columns = [
            passages.dictionary.take(order),
            ids[doc_idx[first_occurrence[order]]],
        ]
        state = (ids, block["version"].to_numpy(), occurrences)
        return ShardRequests(
            range_partition_ids(shard_keys[first_occurrence[order]], num_shards),
            columns,
            state,
        )

    def find_earliest_doc_ids(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        words = Words.of(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        passages = Ragged(
            words.values.dictionary_encode().indices.to_numpy(), words.offsets
        )
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids.to_numpy())
        match_lengths, match_doc_ids = FMIndex(
            passages, min_doc_ids, window_size
        ).matching_statistics(passages)
        return (
            passages.holding(match_doc_ids)
            .where(match_lengths >= window_size)
            .take(codes)
            .to_arrow()
        )

    def build_intervals(state: tuple, responses: pa.ChunkedArray) -> pa.Table:
        ids, versions, (doc_idx, starts, request_idx) = state
        earliest_ids = Ragged.from_arrow(responses).take(request_idx)
        doc_idx = doc_idx[earliest_ids.owners]
        starts = Ragged.ranges(starts, earliest_ids.lengths).values
        duplicate_starts = Ragged(
            starts, np.searchsorted(doc_idx, np.arange(len(ids) + 1))
        ).where(earliest_ids.values < ids[doc_idx])
        return pa.table(
            [ids, versions, _merge_intervals(duplicate_starts, window_size)],
            [*DOC_KEY_COLUMNS, "removed"],
        ).filter(duplicate_starts.lengths > 0)

    schema = f"{DOC_KEY_SCHEMA}, removed {_INTERVALS_SQL_TYPE}"
    request_types = [pa.string(), pa.int64()]
    response_type = pa.list_(pa.int64())
    block_bytes = min(BLOCK_BYTES, _MAX_PASSAGE_BYTES // window_size)
    return query_shards(
        flagged_df,
        build_requests,
        request_types,
        find_earliest_doc_ids,
        response_type,
        build_intervals,
        schema,
        block_bytes,
    )


def _passage_starts(is_boundary: np.ndarray, window_size: int) -> np.ndarray:
    """Start a passage at each boundary, and every ``window_size`` windows in repetitive text with a constant anchor."""
    positions = np.arange(len(is_boundary))
    return np.flatnonzero(
        (positions - np.maximum.accumulate(positions * is_boundary)) % window_size == 0
    )


def _anchor_flags_by_window(anchors: Ragged, block: pa.RecordBatch) -> list[np.ndarray]:
    """Expand the per-anchor ``shared`` and ``hot`` bitmaps into per-window boolean masks."""
    is_run_start = anchors.starts_run()
    ranks = [
        np.unique(doc_anchors, return_inverse=True)[1]
        for doc_anchors in anchors.where(is_run_start)
    ]
    run_idx = np.cumsum(is_run_start) - 1

    def expand_flags(bitmaps: pa.Array) -> np.ndarray:
        bits = (
            np.unpackbits(np.frombuffer(bitmap, np.uint8))
            for bitmap in bitmaps.to_pylist()
        )
        return np.concatenate(
            [
                doc_bits[doc_ranks]
                for doc_bits, doc_ranks in zip(bits, ranks, strict=True)
            ]
        ).view(bool)[run_idx]

    return [expand_flags(block["shared"]), expand_flags(block["hot"])]


def _merge_intervals(starts: Ragged, window_size: int) -> pa.Array:
    """Merge each list's overlapping or adjacent windows into intervals. Starts must be in ascending order."""
    is_interval_start = starts.holding(np.zeros(len(starts.values), bool)).starts_run()
    is_interval_start[1:] |= np.diff(starts.values) > window_size
    interval_starts = starts.where(is_interval_start)
    interval_ends = starts.values[np.roll(is_interval_start, -1)] + window_size
    return interval_starts.holding(
        pa.StructArray.from_arrays(
            [interval_starts.values, interval_ends], ["start", "end"]
        )
    ).to_arrow()


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words, removed = Words.of(block["text"]), block["removed"]
        starts, ends = (field.to_numpy() for field in removed.flatten().flatten())
        doc_offsets = np.repeat(words.offsets[:-1], removed.value_lengths().to_numpy())
        keep_mask = np.ones(len(words.values), bool)
        keep_mask[Ragged.ranges(doc_offsets + starts, ends - starts).values] = False
        kept_indices = Ragged(np.arange(len(keep_mask)), words.offsets).where(keep_mask)
        columns = [
            block["doc_id"],
            words.counts,
            words.counts - kept_indices.lengths,
            removed,
            words.joined(kept_indices),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "removed", "kept_text"]
        )
