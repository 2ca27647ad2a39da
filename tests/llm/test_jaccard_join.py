import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from almoner.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    rank,
    sliding_windows,
    words,
)


def shingles(text, width):
    tokens = words(text, lower=True)
    return frozenset(sliding_windows(tokens, width) or [tuple(tokens)] * bool(tokens))


def jaccard_similarity(a, b):
    return Fraction(len(a & b), len(a) + len(b) - len(a & b))


def brute_force_jaccard_join(rows, config):
    """Return the connected components and the edges between distinct shingle sets by comparing all pairs."""
    shingle_sets = [shingles(row[1], config.width) for row in rows]
    set_ids = {
        s: min(
            (row[0] for row, other in zip(rows, shingle_sets) if other == s), key=rank
        )
        for s in shingle_sets
        if s
    }
    edges = [
        (a, b)
        for a, b in combinations(set_ids, 2)
        if jaccard_similarity(a, b) >= config.threshold
    ]
    component_ids = dict(set_ids)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b], key=rank
            )
    components = Counter(
        (row[0], len(s), component_ids.get(s, row[0]))
        for row, s in zip(rows, shingle_sets)
    )
    return components, Counter(
        (*sorted((set_ids[a], set_ids[b]), key=rank), float(jaccard_similarity(a, b)))
        for a, b in edges
    )


def make_near_duplicate_chains():
    """Generate texts by successive small edits, so edges form chains and many pairs fall just below the threshold."""
    rng, texts = random.Random(1), []
    for seed in range(24):
        versions = [
            random_text(
                seed, rng.choice([4, 12, 60, 150]), rng.choice([6, 40, 3000])
            ).split()
        ]
        for _ in range(rng.choice([1, 8, 50])):
            edited = list(rng.choice(versions[-4:]))
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = random_text(
                rng.random(), rng.randrange(1, 3), 40
            ).split()
            versions.append(edited)
        texts += [" ".join(version) for version in versions]
    texts += [
        texts[0].upper(),
        texts[1].replace(" ", "\n\t"),
        "É a",
        "é a",
        "one",
        "ONE",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "cell_shingles"),
    [
        (SimilarityConfig(3, Fraction(9, 10)), 600),
        (SimilarityConfig(), 100_000),
        (SimilarityConfig(1, Fraction(3, 5)), 1500),
    ],
)
def test_components_and_edges_match_brute_force(spark, similarity, cell_shingles):
    rows = make_near_duplicate_chains() + edge_case_rows()
    join = JaccardJoin(documents(spark, rows), similarity, cell_shingles)
    expected_components, expected_edges = brute_force_jaccard_join(rows, similarity)
    assert len(expected_edges) > 20
    assert (
        row_multiset(join.components(), "doc_id", "n_shingles", "component_id")
        == expected_components
    )
    assert (
        row_multiset(join.pairs(), "set_id", "other_set_id", "similarity")
        == expected_edges
    )


def test_similarity_threshold_is_an_inclusive_lower_bound(shuffling):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    join = JaccardJoin(
        documents(shuffling, [*rows, *[(5, rows[3][1])] * 4, (6, None)]),
        SimilarityConfig(1, 0.9),
    )
    expected = {(1, 1): 1, (2, 1): 1, (3, 3): 1, (4, 4): 1, (5, 4): 4, (6, 6): 1}
    assert row_multiset(join.components(), "doc_id", "component_id") == expected
    assert set(row_multiset(join.membership(), "doc_id", "set_id")) == {
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, None),
    }


def test_near_duplicate_cluster_spanning_many_cells_forms_one_component(spark):
    original = random_text("original", 200).split()
    rows = [
        (i, " ".join([*original[: i % 200], f"edit{i}", *original[i % 200 + 1 :]]))
        for i in range(3000)
    ]
    join = JaccardJoin(documents(spark, rows), cell_shingles=20_000)
    assert row_multiset(join.components(), "component_id") == {(0,): 3000}
    assert row_multiset(join.representatives(), "id") == {(0,): 1}


def test_zero_threshold_is_rejected():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(3, 0)
