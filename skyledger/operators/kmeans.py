"""K-means clustering that converges to a good optimum, with stable, non-empty clusters.

A single k-means run often converges to a poor local optimum, and restarts on the full dataset are expensive. The rows
are first summarised as a few dozen weighted centres, restarts run on that summary, and only the best result is refined.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr

Centres = list[list[float]]

_SUMMARY_CENTRES_PER_CLUSTER = 10
_RESTARTS = 30
# Stop iterating once the fraction of rows that would change cluster falls below this threshold.
_CONVERGENCE_THRESHOLD = 0.005


def fit_centres(points: DataFrame, k: int, seed: int = 0) -> Centres:
    """Fit cluster centres and return them ordered by each cluster's smallest id.

    ``points`` must be non-empty, with an ``id`` column and a ``point`` array column. Fewer than ``k`` centres
    are returned only if there are fewer than ``k`` distinct points.
    """
    vectors = points.select(array_to_vector("point").alias("features"))
    summary_model = KMeans(
        k=k * _SUMMARY_CENTRES_PER_CLUSTER, seed=seed, maxIter=3
    ).fit(vectors)
    centres = np.array(summary_model.clusterCenters())
    sizes = np.array(summary_model.summary.clusterSizes)
    rng = np.random.default_rng(seed)
    _, best_centres = min(
        _fit_weighted_kmeans(centres, sizes[: len(centres)], k, rng)
        for _ in range(_RESTARTS)
    )
    return _refine_centres(points, best_centres, k)


def nearest_centre(centres: Centres) -> Column:
    """Return the index of the centre nearest to ``point``. Tie-breaking is independent of centre order."""
    sorted_centres = sorted(centres)
    distances = [
        " + ".join(f"pow(point[{axis}] - {x!r}D, 2)" for axis, x in enumerate(centre))
        for centre in sorted_centres
    ]
    candidates = [
        f"struct({distance} AS distance, {rank} AS rank, {centres.index(sorted_centres[rank])} AS index)"
        for rank, distance in enumerate(distances)
    ]
    return expr(f"array_min(array({', '.join(candidates)})).index")


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centres]:
    """Run weighted k-means++ once on the summary points and return the cost and centres."""

    def squared_distances_to(centres: np.ndarray) -> np.ndarray:
        return np.square(points[:, None] - centres).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < k and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances_to(points[seed_indices]).min(
            axis=1
        )

    centres, cost = points[seed_indices], np.inf
    while (new_cost := weights @ squared_distances_to(centres).min(axis=1)) < cost:
        cost, labels = new_cost, squared_distances_to(centres).argmin(axis=1)
        cluster_weights = [weights * (labels == index) for index in range(len(centres))]
        centres = np.array([w @ points / w.sum() for w in cluster_weights if w.any()])
    return cost, centres.tolist()


def _refine_centres(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Run Lloyd's algorithm until few rows change cluster. Each centre update is a single aggregation."""
    mean = array([avg(col("point")[axis]) for axis in range(len(centres[0]))])
    while True:
        clusters = (
            points.groupBy(nearest_centre(centres).alias("centre"))
            .agg(
                F.min("id").alias("first_id"),
                mean.alias("mean"),
                F.min("point").alias("one_end"),
                F.max("point").alias("other_end"),
            )
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster.first_id)
        centres, means = [centres[cluster.centre] for cluster in clusters], [
            cluster.mean for cluster in clusters
        ]
        splittable = [
            cluster for cluster in clusters if cluster.one_end != cluster.other_end
        ]
        if len(clusters) < k and splittable:
            means.remove(splittable[0].mean)
            means += [splittable[0].one_end, splittable[0].other_end]
        else:
            is_reassigned = nearest_centre(means) != nearest_centre(centres)
            if (
                points.select(avg(is_reassigned.cast("int"))).first()[0]
                < _CONVERGENCE_THRESHOLD
            ):
                return centres
        centres = means
