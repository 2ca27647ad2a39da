"""K-means clustering in a few passes over the table."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from almoner.functions.predicates import classify
from almoner.operators.aggregates import group_aggregate

Centroid = Sequence[float]

_MAX_GRID_CELLS = 10_000
_GRID_EXTENT = 3.5
_RESTARTS = 20
_CONVERGENCE_THRESHOLD = 0.01
_MAX_ITERATIONS = 100


def standardise(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return each column's z-score using the population standard deviation, or 0 for a constant column."""
    stats_exprs = [
        F.struct(
            F.avg(name).alias("mean"),
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias("deviation"),
        )
        for name in columns
    ]
    return [
        (F.col(name) - stats.mean) / stats.deviation if stats.deviation else F.lit(0.0)
        for name, stats in zip(columns, df.agg(*stats_exprs).first(), strict=True)
    ]


def k_means(
    df: DataFrame,
    row_id: str,
    features: Sequence[Column],
    k: int,
    max_passes: int = _MAX_ITERATIONS,
) -> DataFrame:
    """Add each row's cluster as ``segment`` (numbered from 1, largest first) and its ``distance_sq`` to the centroid.

    Features should be standardised. To avoid a poor local optimum, random restarts run on a coarse grid aggregated
    from all rows. The best centroids are then refined on the full data, one aggregation per pass, until at most 1% of
    rows would be reassigned. Raises ``RuntimeError`` if this does not converge within ``max_passes``.
    Spark ML is not used because it does not accept initial centroids.
    """
    feature_cols = [f"axis_{i}" for i in range(len(features))]
    points_df = df.withColumns(dict(zip(feature_cols, features, strict=True)))
    centroids = _init_centroids(points_df, feature_cols, k)
    if not centroids:
        return df.withColumns({"segment": F.lit(1), "distance_sq": F.lit(0.0)})

    clusters = _assign_clusters(points_df, row_id, feature_cols, centroids, centroids)
    for _ in range(max_passes):
        next_centroids = _update_centroids(clusters, k)
        next_clusters = _assign_clusters(
            points_df,
            row_id,
            feature_cols,
            next_centroids,
            [centroids[cluster.cluster] for cluster in clusters],
        )
        num_reassigned, num_rows = (
            sum(cluster[name] for cluster in next_clusters)
            for name in ("moved", "size")
        )
        if (
            len(next_centroids) == len(clusters)
            and num_reassigned <= num_rows * _CONVERGENCE_THRESHOLD
        ):
            break
        centroids, clusters = next_centroids, next_clusters
    else:
        raise RuntimeError(f"The segments have not settled after {max_passes} passes.")

    clusters_by_size = sorted(
        clusters, key=lambda cluster: (-cluster.size, cluster.first_row)
    )
    cluster_conditions = [
        F.col("cluster") == cluster.cluster for cluster in clusters_by_size
    ]
    distances = [
        _distance_sq(feature_cols, cluster.mean) for cluster in clusters_by_size
    ]
    return points_df.withColumn(
        "cluster", _nearest_centroid_index(feature_cols, centroids)
    ).select(
        *df.columns,
        classify(
            zip(cluster_conditions, range(1, len(clusters_by_size) + 1), strict=True)
        ).alias("segment"),
        classify(zip(cluster_conditions, distances, strict=True)).alias("distance_sq"),
    )


def _init_centroids(
    points_df: DataFrame, feature_cols: Sequence[str], k: int
) -> list[Centroid]:
    bins_per_axis = int(_MAX_GRID_CELLS ** (1 / len(feature_cols)))
    # Reserve two bins per axis for values below and above the grid's range.
    cell_keys = [
        F.width_bucket(
            name, F.lit(-_GRID_EXTENT), F.lit(_GRID_EXTENT), bins_per_axis - 2
        )
        for name in feature_cols
    ]
    grid_df = group_aggregate(
        points_df,
        cell_keys,
        size=F.count("*"),
        **{name: F.avg(name) for name in feature_cols},
    )
    cells = np.array(sorted(grid_df.collect()), dtype=float).reshape(
        -1, 2 * len(feature_cols) + 1
    )
    sizes = cells[:, len(feature_cols)]
    means = cells[:, len(feature_cols) + 1 :]
    if len(cells) <= k:
        return means.tolist()
    rng = np.random.default_rng(0)
    _, centroids = min(_cluster_cells(means, sizes, k, rng) for _ in range(_RESTARTS))
    return centroids


def _cluster_cells(
    cells: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[Centroid]]:
    """Run weighted k-means once with k-means++ initialisation, and return the cost and centroids."""

    def squared_distances(centroids: Sequence[np.ndarray]) -> np.ndarray:
        return ((cells[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, sampling_weights = [], sizes
    while len(centroids) < k:
        centroids.append(rng.choice(cells, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = sizes * squared_distances(centroids).min(axis=1)
    assignments = None
    for _ in range(_MAX_ITERATIONS):
        prev_assignments, assignments = assignments, squared_distances(
            centroids
        ).argmin(axis=1)
        if np.array_equal(prev_assignments, assignments):
            break
        centroids = [
            np.average(cells, axis=0, weights=sizes * (assignments == i))
            for i in np.unique(assignments)
        ]
    return (
        sizes @ squared_distances(centroids).min(axis=1),
        np.array(centroids).tolist(),
    )


def _assign_clusters(
    points_df: DataFrame,
    row_id: str,
    feature_cols: Sequence[str],
    centroids: list[Centroid],
    prev_centroids: list[Centroid],
) -> list[Row]:
    """Assign rows to their nearest centroid and summarise each non-empty cluster, counting reassigned rows."""
    assigned_df = points_df.withColumns(
        {
            "cluster": _nearest_centroid_index(feature_cols, centroids),
            "earlier": _nearest_centroid_index(feature_cols, prev_centroids),
        }
    )
    cluster_stats_df = group_aggregate(
        assigned_df,
        ["cluster"],
        size=F.count("*"),
        first_row=F.min(row_id),
        moved=F.count_if(F.col("cluster") != F.col("earlier")),
        mean=F.array(*[F.avg(name) for name in feature_cols]),
        extent=F.array(*[F.max(name) - F.min(name) for name in feature_cols]),
    )
    return sorted(cluster_stats_df.collect())


def _update_centroids(clusters: list[Row], k: int) -> list[Centroid]:
    """Return the cluster means. If there are fewer than k, split the widest cluster in two on its longest axis."""
    centroids = [list(cluster.mean) for cluster in clusters]
    max_extent, widest_index, axis = max(
        (extent, i, axis)
        for i, cluster in enumerate(clusters)
        for axis, extent in enumerate(cluster.extent)
    )
    if len(centroids) < k and max_extent > 0:
        centroids.append(centroids[widest_index].copy())
        centroids[widest_index][axis] -= max_extent / 100
        centroids[-1][axis] += max_extent / 100
    return centroids


def _distance_sq(feature_cols: Sequence[str], centroid: Centroid) -> Column:
    diffs = [
        f"({name} - {value!r}D)"
        for name, value in zip(feature_cols, centroid, strict=True)
    ]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _nearest_centroid_index(
    feature_cols: Sequence[str], centroids: list[Centroid]
) -> Column:
    distances = F.array(
        *[_distance_sq(feature_cols, centroid) for centroid in centroids]
    )
    return F.array_position(distances, F.array_min(distances)) - 1
