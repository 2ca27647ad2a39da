import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.arrays import Ragged
from almoner.llm.fm_index import CompressedSequence, FMIndex, WaveletTree
from almoner.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    rank,
    sliding_windows,
    words,
)


def passages_strategy(max_symbol):
    return st.lists(
        st.lists(st.integers(0, max_symbol), min_size=1, max_size=30),
        min_size=1,
        max_size=6,
    )


@settings(deadline=None, max_examples=200)
@given(passages_strategy(3), passages_strategy(5), st.integers(1, 9))
def test_matching_statistics_match_brute_force(passages, queries, depth):
    doc_ids = np.arange(len(passages))[::-1] * 10
    index = FMIndex(Ragged.from_arrow(pa.array(passages)), doc_ids, depth)
    lengths, matched_ids = index.matching_statistics(
        Ragged.from_arrow(pa.array(queries + passages))
    )

    windows = [
        query[start : start + depth]
        for query in queries + passages
        for start in range(len(query))
    ]
    for window, length, matched_id in zip(windows, lengths, matched_ids, strict=True):
        matches = [
            (size, -doc_id)
            for passage, doc_id in zip(passages, doc_ids)
            for size in range(len(window) + 1)
            if tuple(window[:size]) in sliding_windows(passage, size)
        ]
        assert length == max(matches)[0]
        assert length < depth or matched_id == -max(matches)[1]


def test_compressed_sequence_matches_wavelet_tree_and_is_smaller_on_skewed_symbols():
    rng = np.random.default_rng(0)
    symbols = np.minimum(rng.zipf(1.3, 100_000), 2**17)
    compressed = CompressedSequence(symbols, 2**17)
    tree = WaveletTree(symbols, 18)
    positions = rng.integers(len(symbols) + 1, size=(2, len(symbols)))
    assert np.array_equal(
        compressed.sorted_places(symbols, positions),
        tree.sorted_places(symbols, positions),
    )
    assert len(pickle.dumps(compressed)) < 0.55 * len(pickle.dumps(tree))


def brute_force_substring_dedup(rows, width):
    min_ranks = {}
    for row in rows:
        for window in sliding_windows(words(row[1]), width):
            min_ranks[window] = min(min_ranks.get(window, rank(None)), rank(row[0]))
    result = Counter()
    for row in rows:
        tokens = words(row[1])
        starts = [
            start
            for start, window in enumerate(sliding_windows(tokens, width))
            if min_ranks[window] < rank(row[0])
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        result[
            row[0],
            len(tokens),
            len(removed),
            " ".join(word for i, word in enumerate(tokens) if i not in removed),
        ] += 1
    return result


def make_overlapping_documents():
    """Build documents from excerpts of a few shared passages, with excerpt lengths around the window width."""
    rng = random.Random(2)
    passages = [
        random_text(seed, 120, vocab_size).split()
        for seed, vocab_size in enumerate([2, 30, 3000, 3000])
    ]

    def sample_fragment():
        start = rng.randrange(60)
        excerpt = rng.choice(passages)[
            start : start + rng.choice([3, 12, 13, 14, 30, 60])
        ]
        return " ".join([*excerpt, random_text(rng.random(), rng.randrange(3))])

    texts = [
        rng.choice(" \n\t").join(sample_fragment() for _ in range(3)) for i in range(80)
    ]
    return list(zip(rng.sample(range(500), 82), [*texts, texts[0], texts[1].upper()]))


@pytest.mark.parametrize(
    ("width", "shard_words", "hot_documents"),
    [(13, 1500, 6), (50, 10**6, 1000), (1, 50_000, 2)],
)
def test_substring_dedup_matches_brute_force(spark, width, shard_words, hot_documents):
    rows = make_overlapping_documents() + edge_case_rows()
    result = remove_repeated_passages(
        documents(spark, rows), width, shard_words, hot_documents
    )
    assert row_multiset(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == brute_force_substring_dedup(rows, width)


def test_windows_are_matched_against_original_text_and_repeats_within_a_document_are_kept(
    shuffling,
):
    rows = [(1, "a b c x a b c"), (2, "y a b c d e z a b c"), (3, "c d e"), (4, "a b")]
    result = (
        remove_repeated_passages(documents(shuffling, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in result] == ["a b c x a b c", "y d e z", "", "a b"]
    assert [list(map(tuple, row.removed)) for row in result] == [
        [],
        [(1, 4), (7, 10)],
        [(0, 3)],
        [],
    ]


def test_handles_very_long_document_of_one_repeated_phrase(spark):
    rows = [(1, "la di " * 10), (2, "la di " * 400_000 + "da")]
    result = remove_repeated_passages(documents(spark, rows), 13)
    assert row_multiset(result, "doc_id", "n_words", "n_removed") == {
        (1, 20, 0): 1,
        (2, 800_001, 800_000): 1,
    }
