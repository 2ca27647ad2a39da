import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from almoner.llm.packing import (
    ID_TYPE,
    first_fit,
    pack_chunks,
    build_sequences,
    tokenize_and_chunk,
)
from almoner.llm.tokens import TokenEncoder
from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_chunk_exceeding_sequence_capacity_is_rejected():
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([21], 20)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        *map(chr, range(0x140)),
        *[" ", "the", "Été", "'s", ".", ",", "!!"] * 30,
        "<|endoftext|>",
        "́",
        "Σ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    encoder = TokenEncoder(tokenizer.to_str())
    for batch in (texts[:700], texts[700:], ["", " "]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(batch))] == expected


def test_token_ids_round_trip_through_packed_sequences(spark):
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = [
        *[(i, random_text(i, rng.randrange(150))) for i in range(600)],
        *edge_case_rows(),
    ]
    packed = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), tokenizer_file(), 2, 256),
        256,
        group_tokens=150_000,
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed, pad_id=7, capacity=256).collect()
    }

    actual = Counter()
    positions_by_sequence = defaultdict(list)
    for chunk in packed.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, ID_TYPE)[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids.tolist())] += 1
        positions_by_sequence[chunk.sequence_id] += range(
            chunk.offset, chunk.offset + chunk.length
        )
    encoded = [
        (row[0], (*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2))
        for row in rows
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    assert actual == Counter(expected)

    for sequence_id, row in sequences.items():
        assert sorted(positions_by_sequence[sequence_id]) == list(range(row.n_tokens))
        padding = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert np.frombuffer(row.ids, ID_TYPE)[row.n_tokens :].tolist() == [7] * padding
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert sum(row.n_tokens for row in sequences.values()) > 0.98 * 256 * len(sequences)


def test_skewed_doc_id_is_spread_across_groups_and_extra_columns_are_preserved(
    shuffling,
):
    chunks = shuffling.sql(
        "SELECT 1L AS doc_id, 0L AS start, 5L AS length, id AS draw, 'x' AS offset FROM range(400)"
    )
    packed = pack_chunks(chunks, 10, group_tokens=7000)
    assert (
        max(
            row_multiset(
                packed.selectExpr("shiftright(sequence_id, 32) AS part"), "part"
            ).values()
        )
        < 150
    )
    assert set(row_multiset(packed, "draw")) == {(i,) for i in range(400)} and set(
        row_multiset(packed, "offset")
    ) == {(0,), (5,)}
