import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from almoner.llm.mixing import mix_sources, min_cost_max_flow
from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text, words


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_max_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    supplies = {
        pattern: rng.choice([1, 2, 4])
        for pattern in [("a", "b"), ("a",), ("b", "c"), ("c",)]
    }
    quotas = {source: rng.randrange(7) for source in "abc"}
    arcs = [(pattern, source) for pattern in supplies for source in pattern]

    def score_flows(flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), flow in flows.items():
            outflow[pattern] += flow
            inflow[source] += flow
        is_feasible = all(
            outflow[node] <= 2 * supplies[node] for node in outflow
        ) and inflow <= Counter(quotas)
        return (
            is_feasible,
            outflow.total(),
            -sum(
                outflow[node] * (outflow[node] + 1) / supplies[node] for node in outflow
            ),
        )

    candidates = product(
        *[
            range(min(quotas[source], 2 * supplies[pattern]) + 1)
            for pattern, source in arcs
        ]
    )
    assert score_flows(min_cost_max_flow(supplies, quotas, 2)) == max(
        score_flows(dict(zip(arcs, flows))) for flows in candidates
    )


def test_targets_are_capped_at_twice_the_source_size_and_met_exactly(spark):
    sizes = {"B": 10, "a": 100, "é": 60, None: 30}
    rows = [
        (i, random_text(i, size), "en", source)
        for i, (source, size) in enumerate([*sizes.items()] * 10)
    ]
    docs = documents(spark, rows)
    result = mix_sources(
        docs, (3, 1, 2), share=1.5, whole_documents=False
    ).by_document()
    by_source = result.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken")
    )
    # Of the 3,000-word budget, B and null are capped at 200 and 600, then é at 1,200; source a gets the remainder.
    expected = {
        ("B", 100, 200, 200),
        ("a", 1000, 1000, 1000),
        ("é", 600, 1200, 1200),
        (None, 300, 600, 600),
    }
    assert set(row_multiset(by_source, "*")) == expected


def test_edge_case_rows_are_separate_documents_and_mix_is_independent_of_input_order(
    spark,
):
    rows = [
        *[(i, random_text(i, 20 + i), "en", f"s{i % 3}") for i in range(90)],
        *edge_case_rows(),
    ]
    mixes = [
        mix_sources(documents(spark, input_rows), (3, 1, 2), share=0.2)
        for input_rows in (rows, rows[::-1])
    ]
    first, second = (
        row_multiset(mix.by_document(), "doc_id", "size", "taken") for mix in mixes
    )
    assert first == second
    assert Counter(row[:2] for row in first.elements()) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    assert {n_sampled / size for _, size, n_sampled in first if size} == {0, 1, 2}

    docs = documents(spark, rows)
    mixed = mixes[0].documents(docs)
    assert mixed.dtypes == docs.dtypes
    assert sum(len(words(row.text)) for row in mixed.collect()) == sum(
        row[2] for row in first.elements()
    )


def test_shared_documents_are_assigned_to_the_source_that_would_otherwise_be_upsampled(
    shuffling,
):
    memberships = (
        [["web"]] * 16
        + [["web", "news"], ["news", "web", "news"]] * 4
        + [["news"]] * 8
        + [[], None]
    )
    rows = [(i, random_text(i, 10), tags) for i, tags in enumerate(memberships)]
    docs = shuffling.createDataFrame(
        rows, "doc_id bigint, text string, tags array<string>"
    )
    mix = mix_sources(docs, {"web": 1, "news": 1}, share=320 / 340, sources="tags")
    expected = Counter((i, "web" if i < 16 else "news", 10) for i in range(32))
    assert row_multiset(mix.takes, "id", "source", "words") == expected


def test_mix_with_truncated_documents_meets_word_targets_exactly(spark):
    rows = [
        (i, random_text(i, 100).replace(" ", "\n", 1), "en", "ab"[i % 2])
        for i in range(10)
    ]
    docs = documents(spark, rows)
    mixed = (
        mix_sources(docs, {"a": 3, "b": 1}, share=0.9, whole_documents=False)
        .documents(docs)
        .collect()
    )
    assert Counter(row.source for row in mixed for _ in row.text.split()) == {
        "a": 675,
        "b": 225,
    }
    assert sum(row.text != rows[row.doc_id][1] for row in mixed) == 2
    assert all(
        " ".join(row.text.split()) in random_text(row.doc_id, 100) for row in mixed
    )
