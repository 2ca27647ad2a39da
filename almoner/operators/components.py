"""Connected components of rows linked, directly or transitively, by shared keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.predicates import any_null
from almoner.operators.aggregates import group_aggregate
from almoner.operators.lookups import Lookup, materialize_lookup, join_lookup
from almoner.session import map_concurrently
from almoner.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_EDGES_PER_TASK = 250_000


def link_records(
    df: DataFrame,
    row_id: str,
    match_keys: Sequence[Sequence[str]],
    carry: Sequence[str] = (),
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Assign the same ``component`` to rows that match on all columns of any key, directly or transitively.

    Returns ``row_id``, the ``carry`` columns and ``component`` for rows linked to at least one other row.
    Avoids generating row pairs: each shared key value is represented by its minimum row id, and only rows
    with multiple shared values add edges between those representatives.
    """
    representative_cols = [f"anchor_{i}" for i in range(len(match_keys))]

    def build_shared_key_lookup(key_index: int) -> Lookup:
        non_null_count = F.count_if(~any_null(*match_keys[key_index]))
        key_counts_df = group_aggregate(
            df,
            match_keys[key_index],
            **{representative_cols[key_index]: F.min(row_id)},
            holders=non_null_count,
        )
        return materialize_lookup(
            key_counts_df.where(F.col("holders") > 1).drop("holders")
        )

    joined_df = df
    for key, lookup in zip(
        match_keys,
        map_concurrently(
            df.sparkSession, build_shared_key_lookup, range(len(match_keys))
        ),
        strict=True,
    ):
        joined_df = lookup.join_to(joined_df, key, "left")
    members_df = joined_df.select(
        row_id,
        *carry,
        *representative_cols,
        F.coalesce(*representative_cols).alias("node"),
    )
    members_df = checkpoint(members_df.where(F.isnotnull("node")))

    edges_df = members_df.select(
        F.col("node").alias("source"),
        F.explode(F.array(*representative_cols)).alias("target"),
    )
    labelled_df = join_lookup(
        members_df, connected_components(edges_df, max_edges_per_task), ["node"], "left"
    )
    return labelled_df.select(
        row_id, *carry, F.coalesce("component", "node").alias("component")
    )


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a (``source``, ``target``) edge list with a representative node of its ``component``.

    Self-loops and edges with a null endpoint are ignored. The graph is contracted until it fits in one task: each node
    is mapped to its neighbour with the smallest hash, which removes a constant fraction of nodes per pass even on a
    long chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    node_mappings = []
    remaining_df, num_edges = _simplify_edges(edges_df)
    while num_edges > max_edges_per_task:
        node_mappings.append(_choose_neighbours(remaining_df, seed=len(node_mappings)))
        remaining_df, num_edges = _simplify_edges(
            _contract_edges(remaining_df, node_mappings[-1])
        )

    labels_df = _solve_in_one_task(remaining_df)
    for mapping_df in reversed(node_mappings):
        joined_df = join_lookup(
            mapping_df,
            labels_df.withColumnRenamed("node", "moved_to"),
            ["moved_to"],
            "left",
        )
        labels_df = joined_df.select(
            "node", F.coalesce("component", "moved_to").alias("component")
        )
    return labels_df


def _simplify_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    endpoints = ("source", "target")
    valid_df = edges_df.where(F.col("source") != F.col("target"))
    undirected_df = valid_df.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()
    checkpointed_df, metrics = checkpoint_with_metrics(
        undirected_df, edges=F.count("*")
    )
    return checkpointed_df, metrics["edges"]


def _choose_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    source_has_lower_hash = F.xxhash64("source", F.lit(seed)) < F.xxhash64(
        "target", F.lit(seed)
    )
    candidates_df = edges_df.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.when(source_has_lower_hash, F.col("source"))
        .otherwise(F.col("target"))
        .alias("offer"),
    )
    return checkpoint(
        group_aggregate(
            candidates_df,
            ["node"],
            moved_to=F.min_by("offer", F.xxhash64("offer", F.lit(seed))),
        )
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges_df = (
            edges_df.join(mapping_df.toDF(endpoint, "moved_to"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("moved_to", endpoint)
        )
    return edges_df


def _solve_in_one_task(edges_df: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        endpoints = np.concatenate(
            [
                np.empty((0, 2), np.int64),
                *(batch.to_numpy(np.int64) for batch in batches),
            ]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        indices = indices.reshape(-1, 2)
        root = np.arange(len(nodes))
        while (root[indices[:, 0]] != root[indices[:, 1]]).any():
            np.minimum.at(root, root[indices].max(axis=1), root[indices].min(axis=1))
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    return edges_df.coalesce(1).mapInPandas(
        find_components, "node bigint, component bigint"
    )
