"""Check connected components and record linkage against a breadth-first search in Python."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from almoner.operators.components import (
    MAX_EDGES_PER_TASK,
    connected_components,
    link_records,
)
from almoner.plans.casework import BANK_ACCOUNT_COLUMNS, IDENTITY_COLUMNS
from almoner.queries.casework import duplicate_registration_clusters
from tests.comparing import run_reference_query, collect_sorted
from tests.made_up import frame


def find_components_reference(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        components.append(sorted(component))
    return sorted(components)


def group_by_label(labels):
    members = defaultdict(list)
    for node, component in labels:
        members[component].append(node)
    return sorted(members.values())


@pytest.mark.parametrize("max_edges_per_task", [0, 40, MAX_EDGES_PER_TASK])
def test_components_match_reference_on_path_star_and_random_graphs(
    shuffling, max_edges_per_task
):
    rng = random.Random(5)
    edges = [
        *pairwise(range(150)),
        *pairwise(rng.sample(range(1000, 2000), 150)),
        *[(-1, -i) for i in range(2, 200)],
    ]
    edges += [tuple(rng.sample(range(3000, 3200), 2)) for _ in range(110)]
    ignored = [(9000, 9000), (9001, None), edges[0], edges[1][::-1]]
    labels = connected_components(
        frame(shuffling, edges + ignored, "source bigint, target bigint"),
        max_edges_per_task,
    )
    assert group_by_label(collect_sorted(labels)) == find_components_reference(edges)


def test_link_records_matches_on_any_key_and_ignores_nulls(spark):
    rows = [
        (1, "a", "p", "u"),
        (2, "a", "q", "v"),
        (3, "b", "q", "w"),
        (4, "c", "r", "w"),
    ]
    rows += [
        (5, None, None, "x"),
        (6, None, None, "y"),
        (7, "p", "a", "z"),
        (8, "d", "s", "z"),
    ]
    df = frame(spark, rows, "id bigint, k string, l string, m string")
    assert group_by_label(
        collect_sorted(link_records(df, "id", [["k"], ["l"], ["m"]]))
    ) == [[1, 2, 3, 4], [7, 8]]


@pytest.mark.parametrize(
    ("session", "folder"),
    [("spark", "medium_dir"), ("shuffling", "awkward_dir"), ("spark", "empty_dir")],
)
def test_duplicate_registration_clusters_match_reference(request, session, folder):
    data_dir = request.getfixturevalue(folder)
    records = {
        row["record_id"]: row
        for row in run_reference_query(data_dir, "folded_register").to_pylist()
    }
    ids_by_key = defaultdict(list)
    for record_id, row in records.items():
        for key_cols in (BANK_ACCOUNT_COLUMNS, IDENTITY_COLUMNS):
            ids_by_key[tuple(row[name] for name in key_cols)].append(record_id)
    expected = [
        (
            record_id,
            cluster[0],
            len(cluster),
            sum(records[member]["amount"] for member in cluster),
        )
        for cluster in find_components_reference(
            edge for ids in ids_by_key.values() for edge in pairwise(ids)
        )
        for record_id in cluster
    ]
    assert collect_sorted(
        duplicate_registration_clusters(request.getfixturevalue(session), data_dir)
    ) == sorted(expected)
