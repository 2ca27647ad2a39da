"""Packing of documents into fixed-length training sequences, using first-fit decreasing within random groups."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.arrays import Ragged, lengths_to_offsets, text_blocks
from almoner.llm.documents import (
    materialise_with_row_ids,
    partition_count,
    text_or_empty,
    total,
    unpack_row,
    pack_row,
    with_salt,
)
from almoner.llm.tokens import TokenEncoder

SEQUENCE_LENGTH = 4096
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# Per-chunk overhead, in tokens, added when sizing groups. This also bounds the row count of a group of tiny chunks.
_TOKENS_PER_ROW = 64


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``max_length``; the last may be shorter.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    encoded as little-endian uint32. Null or empty text yields one chunk containing only ``end_id``. Duplicate rows
    each yield their own chunks, null ids stay null, and other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in text_blocks(batches):
            encoder = encoder or TokenEncoder(tokenizer_json.value)
            encoded = encoder.encode(block["text"])
            ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
            doc_tokens = encoded.lengths + 1
            chunk_indices = Ragged.ranges(
                np.zeros_like(doc_tokens), -(-doc_tokens // max_length)
            )
            doc_index = chunk_indices.owners
            start = chunk_indices.values * max_length
            length = np.minimum(doc_tokens[doc_index] - start, max_length)
            columns = [
                block["doc_id"].take(doc_index),
                start,
                length,
                doc_tokens[doc_index],
                _to_binary_array(ids, length),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(chunk_batches, _PIECES_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_tokens: int = 1 << 24,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` within that sequence.

    Documents are randomly partitioned into groups of about ``group_tokens``, so each group has the corpus's length
    distribution and packs as tightly as the full corpus would. Offsets are contiguous from 0; sequence ids are not
    contiguous. Ties on length are broken in seeded order, and null or duplicate ids get no special handling. Other
    columns pass through unless their names collide with an output column. A chunk longer than ``capacity`` is an error.
    """
    rows = materialise_with_row_ids(
        chunks.select("doc_id", "start", "length", pack_row().alias("row"))
    )
    n_groups = partition_count(
        total(rows, F.col("length") + _TOKENS_PER_ROW), group_tokens
    )
    grouped = with_salt(rows, ["doc_id"], seed).withColumn(
        "group", F.pmod("draw", F.lit(n_groups))
    )

    def pack_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by(
            [("length", "descending"), ("draw", "ascending"), ("row_no", "ascending")]
        )
        bins, offsets = first_fit(ordered["length"].to_pylist(), capacity)
        base_sequence_id = group["group"][0].as_py() << 32
        return pa.table(
            {
                "row": ordered["row"],
                "sequence_id": base_sequence_id + bins,
                "offset": offsets,
            }
        )

    schema = rows.select("row").schema.add("sequence_id", "long").add("offset", "long")
    packed = grouped.groupBy("group").applyInArrow(pack_group, schema)
    return unpack_row(
        packed, chunks.columns, sequence_id="sequence_id", offset="offset"
    )


def build_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``n_tokens``, ``piece_offsets`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded = F.rpad(
        ids, capacity * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    output_ids = (
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        output_ids,
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run first-fit bin packing and return each item's bin index and offset within that bin.

    The bins are the leaves of a tournament tree whose nodes store the maximum remaining capacity in their subtree,
    so finding and updating a bin are both O(log n).
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens does not fit a sequence of {capacity}."
        )
    n_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * n_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        node = 1
        while node < n_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins[i], offsets[i] = node - n_leaves, capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
