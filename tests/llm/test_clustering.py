"""Test k-means with distance-bound pruning against a brute-force, exact-integer reference."""

import hashlib
import math
import random

import numpy as np
import pytest

from tallymill.llm import nearest_centroids, queries
from tallymill.llm.clustering import cluster_vectors
from tallymill.llm.drift_bounds import CentroidDrift, max_distance_decrease
from tallymill.llm.nearest_centroids import DistanceBounds, reassign_clusters
from tests.helpers import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, n_clusters, n_iterations, seed=0, start=None):
    def find_nearest_centroid(vector):
        squared_distances = (
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        )
        return min(
            (squared_distance, cluster_id)
            for cluster_id, squared_distance in enumerate(squared_distances)
        )

    def null_on_overflow(value):
        return value if value < 2**63 else None

    vectors = [[math.floor(1024 * x) for x in embedding] for _, embedding in rows]
    sampling_keys = [
        sha256(f"{seed}" if vec_id is None else f"{seed}:{vec_id}")
        for vec_id, _ in rows
    ]
    centroids = list(
        start
        or (vector for _, vector in sorted(zip(sampling_keys, vectors))[:n_clusters])
    )
    for _ in range(n_iterations):
        labels = [find_nearest_centroid(vector)[1] for vector in vectors]
        for cluster_id in set(labels):
            members = [
                vector for vector, label in zip(vectors, labels) if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    assignments = list(map(find_nearest_centroid, vectors))
    inertias = [
        sum(d for d, label in assignments if label == n) for n in range(len(centroids))
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (
            vec_id,
            n,
            null_on_overflow(distance),
            null_on_overflow(inertias[n]),
            null_on_overflow(sum(inertias)),
            digests[n],
        )
        for (vec_id, _), (distance, n) in zip(rows, assignments)
    ]


def make_blobs(n_rows, dimensions, cluster_std):
    rng = random.Random(0)
    centres = [[rng.uniform(-9, 9) for _ in range(dimensions)] for _ in range(7)]
    return [
        (n, [rng.gauss(x, cluster_std) for x in rng.choice(centres)])
        for n in range(n_rows)
    ]


def test_bounds_prune_most_distance_computations_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest_centroids, "BLOCK_DISTANCES", 500)
    rows = make_blobs(1_500, 3, 0.8)
    clustering = cluster_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(3), 3, 9, 6
    )
    assert_rows_equal(clustering.members, reference_kmeans(rows, 9, 6))
    assert clustering.n_scanned[-1] < 0.2 * len(rows) < clustering.n_scanned[0]


def test_stops_early_on_convergence(spark):
    rows = make_blobs(60, 2, 0.01)
    clustering = cluster_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(2), 2, 3, 50
    )
    assert_rows_equal(clustering.members, reference_kmeans(rows, 3, 50))
    assert len(clustering.n_scanned) < 8


def test_initial_centroids_support_warm_start_and_prediction(spark):
    rows = make_blobs(300, 3, 2)
    small_rows = [(n, [n / 1024, 0.0, -n / 1024]) for n in range(9)]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(2)
    start = cluster_vectors(vectors_df, 3, 5, 1).centroids
    assert_rows_equal(
        cluster_vectors(vectors_df, 3, 5, 2, start=start).members,
        reference_kmeans(rows, 5, 3),
    )

    # The second set of centroids is so far away that the distances are equal in double precision.
    for centroids in (start, [[2**30, 1, 0], [2**30, 0, 0]]):
        clustering = cluster_vectors(
            spark.createDataFrame(small_rows, VECTORS_SCHEMA),
            3,
            len(centroids),
            0,
            start=centroids,
        )
        assert_rows_equal(
            clustering.members,
            reference_kmeans(small_rows, len(centroids), 0, start=centroids),
        )
        assert clustering.centroids == centroids
    assert cluster_vectors(vectors_df.limit(0), 3, 5, start=start).centroids == start
    with pytest.raises(ValueError, match="4 centroids of 3"):
        cluster_vectors(vectors_df, 3, 4, start=start)


def test_handles_ties_duplicates_and_empty_clusters(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-3, 3) / 1024 for _ in range(2)]) for n in range(200)]
    rows += [(n, [0.0, 0.0]) for n in range(200, 400)] + [
        (None, [0.001, 0.0]),
        *rows[:20],
    ]
    expected = reference_kmeans(rows, 8, 3)
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "cluster", "vector", "lower"
    )
    assert_rows_equal(
        cluster_vectors(vectors_df.repartition(3), 2, 8, 3).members, expected
    )
    assert len({row[1] for row in expected}) < 8


def test_filters_out_invalid_embeddings(spark):
    invalid_values = [None, math.nan, math.inf, -math.inf, 1e300]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        *([1.0, value] for value in invalid_values),
    ]
    invalid = list(enumerate(invalid))
    valid = [(20, [-0.0001, 0.5]), (21, [3.0, -4.0])]
    for rows in ([], valid[:1], valid):
        clustering = cluster_vectors(
            spark.createDataFrame(invalid + rows, VECTORS_SCHEMA), 2, 8, 1
        )
        assert_rows_equal(clustering.members, reference_kmeans(rows, 8, 1))
        assert len(clustering.centroids) == len(rows)


@pytest.mark.parametrize("offset, stretch", [(1e12, 1), (0, 1e14)])
def test_large_components_do_not_lose_precision(spark, offset, stretch):
    rows = [
        (n, [offset + stretch * x for x in vector])
        for n, vector in make_blobs(120, 2, 1)
    ]
    clustering = cluster_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(2), 2, 4, 3
    )
    assert_rows_equal(clustering.members, reference_kmeans(rows, 4, 3))


def test_max_distance_decrease_bounds_all_points_in_sphere():
    rng, ratios = np.random.default_rng(0), []
    for _ in range(500):
        centre, displacement = rng.normal(size=(2, 3)) * 10.0 ** rng.uniform(
            -1, 1, (2, 1)
        )
        radius, points = rng.choice([0, 0.1, 1, 3]), rng.normal(size=(2_000, 3))
        points *= (
            radius
            * rng.random((2_000, 1)) ** 0.1
            / np.linalg.norm(points, axis=1)[:, None]
        )
        old_distances, new_distances = (
            np.linalg.norm(centre + points - centroid, axis=1)
            for centroid in (0, displacement)
        )
        (bound,) = max_distance_decrease(centre[None], np.array([radius]), displacement)
        assert (old_distances - new_distances).max() <= bound
        ratios.append(bound / np.linalg.norm(displacement))
    assert min(ratios) < 0 and np.mean(ratios) < 0.5 and max(ratios) < 1.0001


def triangle_inequality_drift(drift):
    """Return baseline drift bounds that use only the triangle inequality."""
    max_other_drift = np.array(
        [np.delete(drift.own, n).max() for n in range(len(drift.own))]
    )
    unbounded_loss = np.full(len(max_other_drift), 1e300)
    return drift._replace(
        approach=max_other_drift, inner_loss=unbounded_loss, outer_loss=unbounded_loss
    )


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
def test_loosened_lower_bounds_never_exceed_true_distance(dimensions):
    rng = np.random.default_rng(dimensions)
    for _ in range(100):
        vectors = np.floor(rng.normal(0, rng.choice([3, 300]), (300, dimensions)))
        old_centroids = np.floor(vectors[:5] * rng.random())
        new_centroids = old_centroids + np.floor(
            rng.normal(size=old_centroids.shape) * 10 ** rng.uniform(-1, 3, (5, 1))
        )
        zero_drift = CentroidDrift.between(old_centroids, old_centroids, np.zeros(5))
        bounds, _ = reassign_clusters(
            vectors, DistanceBounds.unknown(300), old_centroids, zero_drift
        )
        radii = np.array(
            [bounds.upper[bounds.cluster == n].max(initial=0) for n in range(5)]
        )
        distances = np.linalg.norm(vectors[:, None] - new_centroids, axis=2)
        distances[np.arange(300), bounds.cluster] = np.inf
        assert (
            CentroidDrift.between(old_centroids, new_centroids, radii).loosen(*bounds)
            <= distances.min(axis=1)
        ).all()


def test_most_bounds_are_tighter_than_baseline_when_spheres_contain_all_centroids():
    rng = np.random.default_rng(0)
    centroids = np.floor(rng.normal(0, 60, (4, 64)))
    vectors = np.floor(rng.normal(centroids[np.arange(2_000) % 4], 100))
    bounds, _ = reassign_clusters(
        vectors,
        DistanceBounds.unknown(2_000),
        centroids,
        CentroidDrift.between(centroids, centroids, np.zeros(4)),
    )
    radius = bounds.upper.max()
    drift = CentroidDrift.between(
        centroids,
        centroids + np.floor(rng.normal(0, 5, centroids.shape)),
        np.full(4, radius),
    )
    assert np.linalg.norm(centroids[:, None] - centroids, axis=2).max() < radius
    assert drift.approach == pytest.approx(triangle_inequality_drift(drift).approach)
    gains = drift.loosen(*bounds) - triangle_inequality_drift(drift).loosen(*bounds)
    assert gains.min() > -1e-9 and np.median(gains) > 1


def test_geometric_bounds_rescan_fewer_vectors_than_triangle_inequality():
    vectors = np.floor(1024 * np.random.default_rng(0).uniform(0, 9, (5_000, 2)))
    old_centroids = 1024.0 * np.array(
        [(x, y) for x in (1.5, 4.5, 7.5) for y in (1.5, 4.5, 7.5)]
    )
    zero_drift = CentroidDrift.between(old_centroids, old_centroids, np.zeros(9))
    bounds, _ = reassign_clusters(
        vectors, DistanceBounds.unknown(5_000), old_centroids, zero_drift
    )
    new_centroids = np.vstack([old_centroids[:-1], old_centroids[-1] + 900])
    drift = CentroidDrift.between(
        old_centroids, new_centroids, np.full(9, bounds.upper.max())
    )
    tight_bounds, tight_rescans = reassign_clusters(
        vectors, bounds, new_centroids, drift
    )
    loose_bounds, loose_rescans = reassign_clusters(
        vectors, bounds, new_centroids, triangle_inequality_drift(drift)
    )
    assert (
        np.array_equal(tight_bounds.cluster, loose_bounds.cluster)
        and len(tight_rescans) < len(loose_rescans) * 0.7
    )


def test_embedding_clusters_query_matches_reference(spark, small_dir):
    rows = queries.load_corpus_table(spark, small_dir, "embeddings").collect()
    assert_rows_equal(
        queries.embedding_clusters(spark, small_dir),
        reference_kmeans(rows, 8, 10, seed=3),
    )
