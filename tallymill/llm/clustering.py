"""Exact k-means on quantized embeddings, using geometric bounds to skip most distance computations.

Each round is one pass over the vectors, which are never shuffled. The vectors and their updated
bounds (see `nearest_centroids`) are checkpointed to shared storage to survive executor loss, along
with one partial aggregate per task and cluster. Only the merged statistics, one row per cluster,
are collected to the driver, which updates the centroids and computes their drift (see
`drift_bounds`).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import ManagedDirectory
from tallymill.llm.arrays import RaggedArray
from tallymill.llm.blocks import Columns, emit_rows
from tallymill.llm.drift_bounds import CentroidDrift
from tallymill.llm.nearest_centroids import (
    DistanceBounds,
    reassign_clusters,
    squared_distances,
)
from tallymill.sources.sequences import empty_source
from tallymill.workspace import create_scratch_folder

MEMBER_COLUMNS = (
    "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint,"
    " centroid_sha256 string"
)

_TOO_LARGE = 2**63
# Each row is either a vector or a task's partial aggregate for a cluster. In aggregate rows,
# `upper` is the maximum upper bound of the members.
_ROUND_COLUMNS = (
    "vector binary, vec_id bigint, distance bigint, cluster int, upper double, lower double,"
    " tally array<decimal(38)>"
)
# Indices into the `tally` array. The per-dimension sums come last.
_N_MEMBERS, _N_SCANNED, _INERTIA, _SUMS = range(4)


class ClusteringResult(NamedTuple):
    """The output of k-means. `members` has the MEMBER_COLUMNS schema.

    `n_scanned` is the number of vectors in each pass that could not be assigned from bounds alone.
    """

    members: DataFrame
    centroids: list[list[int]]
    n_scanned: list[int]


class _Quantizer(NamedTuple):
    """Quantizes embedding components to integers with absolute value at most `reach`."""

    dimensions: int
    scale: int
    reach: int

    def quantise(self, embeddings: np.ndarray) -> np.ndarray:
        quantized = np.floor(embeddings.astype(float) * self.scale).astype(
            self._stored_type
        )
        return quantized.reshape(-1, self.dimensions)

    def unpack(self, packed: pa.Array) -> np.ndarray:
        return (
            RaggedArray.of_bytes(packed)
            .values.view(self._stored_type)
            .reshape(-1, self.dimensions)
        )

    def exact(self, quantized: np.ndarray) -> np.ndarray:
        """Cast to float64 if all squared distances stay exact, otherwise to Python integers."""
        return quantized.astype(
            float if 4 * self.reach**2 * self.dimensions < 2**53 else object
        )

    @property
    def _stored_type(self) -> np.dtype:
        return np.min_scalar_type(-self.reach - 1)


def cluster_vectors(
    embeddings_df: DataFrame,
    dimensions: int,
    n_clusters: int,
    n_rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
    start: Sequence[Sequence[int]] | None = None,
) -> ClusteringResult:
    """Run k-means on (vec_id, embedding) rows, quantizing each component x to floor(`scale` * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of '<seed>:<vec_id>'; there
    are fewer than `n_clusters` if there are too few vectors. Each round assigns every vector to its
    nearest centroid, breaking ties by lowest cluster ID, and updates the centroid of each non-empty
    cluster to its mean, rounded down. A final pass reassigns the vectors. The result is identical
    to brute-force k-means. Iteration stops early once no centroid changes.

    Pass the `centroids` of a previous run as `start` to warm-start instead of sampling. This
    continues that run for more rounds or, with `n_rounds=0`, assigns new vectors to its clusters.

    An embedding is dropped if it is null, its length differs from `dimensions`, or any component is
    null, non-finite or overflows int64 after scaling. All other rows are kept, including those with
    null or duplicate IDs. A squared `distance` or inertia that overflows int64 is returned as null.
    Empty input produces empty output.
    """
    if min(dimensions, n_clusters, scale) < 1 or n_rounds < 0:
        raise ValueError(
            "dimensions, n_clusters and scale must be positive, n_rounds at least 0"
        )
    if start is not None and list(map(len, start)) != [dimensions] * n_clusters:
        raise ValueError(
            f"start must have {n_clusters} centroids of {dimensions} components"
        )
    spark = embeddings_df.sparkSession
    embedding = F.col("embedding")
    row_max_abs = (
        F.greatest(F.array_max(embedding), -F.array_min(embedding)).cast("double")
        * scale
    )
    vectors_df = embeddings_df.select(embedding, F.col("vec_id").cast("bigint")).where(
        (F.array_size(embedding) == dimensions)
        & ~F.exists(embedding, F.isnull)
        & (row_max_abs < float(_TOO_LARGE))
    )
    warm_start = [
        list(map(int, centroid)) for centroid in (() if start is None else start)
    ]
    max_abs = vectors_df.agg(F.max(row_max_abs)).first()[0]
    if max_abs is None:
        return ClusteringResult(empty_source(spark, MEMBER_COLUMNS), warm_start, [])
    quantizer = _Quantizer(
        dimensions, scale, max([math.ceil(max_abs), *map(abs, chain(*warm_start))])
    )
    initial_centroids = (
        np.array(warm_start, object)
        if warm_start
        else quantizer.quantise(_sample_embeddings(vectors_df, n_clusters, seed))
    )
    means = centroids = quantizer.exact(initial_centroids)

    scratch_dir = create_scratch_folder(spark, "clustering")
    previous_dir = None
    radii, n_scanned = np.zeros(len(centroids)), []
    for _ in range(n_rounds + 1):
        centroids, drift = means, CentroidDrift.between(centroids, means, radii)
        round_dir = ManagedDirectory(spark, scratch_dir, "round")
        _assign_clusters(vectors_df, quantizer, centroids, drift).write.parquet(
            round_dir.path, mode="append"
        )
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = round_dir
        round_df = spark.read.schema(_ROUND_COLUMNS).parquet(round_dir.path)
        vectors_df = round_df.drop("tally").where(F.isnotnull("lower"))

        stats, radii = _aggregate_cluster_stats(round_df, centroids.shape)
        n_scanned.append(stats[:, _N_SCANNED].sum())
        means = centroids.copy()
        nonempty_ids = np.flatnonzero(stats[:, _N_MEMBERS])
        means[nonempty_ids] = (
            stats[nonempty_ids, _SUMS:] // stats[nonempty_ids, _N_MEMBERS, None]
        )
        if np.array_equal(means, centroids):
            break

    final_centroids = [list(map(int, centroid)) for centroid in centroids]
    members_df = vectors_df.join(
        F.broadcast(_describe(spark, final_centroids, stats[:, _INERTIA])), "cluster"
    )
    return ClusteringResult(
        members_df.select(empty_source(spark, MEMBER_COLUMNS).columns),
        final_centroids,
        n_scanned,
    )


def _sample_embeddings(df: DataFrame, n_rows: int, seed: int) -> np.ndarray:
    sort_key = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    return np.array(
        [row.embedding for row in df.orderBy(sort_key, "embedding").take(n_rows)]
    )


def _assign_clusters(
    df: DataFrame, quantizer: _Quantizer, centroids: np.ndarray, drift: CentroidDrift
) -> DataFrame:
    """Compute assignments and partial aggregates from embeddings or the last round's vectors."""

    def assign_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        stats = np.zeros((len(centroids), _SUMS + quantizer.dimensions), object)
        radii = np.zeros(len(centroids))
        for block in blocks:
            if "embedding" in block.schema.names:
                quantized = quantizer.quantise(
                    RaggedArray.of_lists(block["embedding"]).values
                )
                bounds = DistanceBounds.unknown(len(block))
            else:
                quantized = quantizer.unpack(block["vector"])
                bounds = DistanceBounds(
                    *(block[name].to_numpy() for name in DistanceBounds._fields)
                )
            vectors = quantizer.exact(quantized)
            bounds, scanned = reassign_clusters(vectors, bounds, centroids, drift)
            sq_dists = squared_distances(vectors, centroids[bounds.cluster])
            sq_dists = np.minimum(
                sq_dists, np.array(_TOO_LARGE, sq_dists.dtype)
            ).astype(np.uint64)
            _update_cluster_stats(stats, bounds.cluster, scanned, sq_dists, vectors)
            np.maximum.at(radii, bounds.cluster, bounds.upper)

            packed = RaggedArray.of_sizes(
                quantized.ravel(), np.full(len(block), quantizer.dimensions)
            )
            distances = pa.array(sq_dists.astype(np.int64), mask=sq_dists == _TOO_LARGE)
            yield packed.to_binaries(), block["vec_id"], distances, *bounds, pa.nulls(
                len(block)
            )
        nonempty_ids = np.flatnonzero(stats[:, _N_MEMBERS])
        nulls = pa.nulls(len(nonempty_ids))
        yield nulls, nulls, nulls, nonempty_ids, radii[nonempty_ids], nulls, stats[
            nonempty_ids
        ].tolist()

    return emit_rows(df, _ROUND_COLUMNS, assign_blocks)


def _update_cluster_stats(
    stats: np.ndarray,
    labels: np.ndarray,
    scanned: np.ndarray,
    sq_dists: np.ndarray,
    vectors: np.ndarray,
) -> None:
    """Accumulate a block into `stats` in place. `stats` holds Python integers to avoid overflow."""
    order = np.argsort(labels)
    nonempty_ids, starts, n_members = np.unique(
        labels[order], return_index=True, return_counts=True
    )
    sums = np.add.reduceat(vectors[order], starts)
    stats[nonempty_ids, _N_MEMBERS] += n_members
    stats[nonempty_ids, _N_SCANNED] += np.bincount(
        labels[scanned], minlength=len(stats)
    )[nonempty_ids]
    stats[nonempty_ids, _INERTIA] += np.add.reduceat(
        sq_dists[order].astype(object), starts
    )
    stats[nonempty_ids, _SUMS:] += (
        sums if sums.dtype == object else sums.astype(np.int64)
    )


def _aggregate_cluster_stats(
    round_df: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's merged statistics and its bounding radius around the centroid."""
    totals_df = (
        round_df.select(
            "cluster", "upper", F.posexplode("tally").alias("place", "amount")
        )
        .groupBy("cluster", "place")
        .agg(F.sum("amount"), F.max("upper"))
    )
    stats = np.zeros((shape[0], _SUMS + shape[1]), object)
    radii = np.zeros(shape[0])
    for cluster_id, stat_index, total, radius in totals_df.collect():
        stats[cluster_id, stat_index], radii[cluster_id] = int(total), radius
    return stats, radii


def _describe(
    spark: SparkSession, centroids: list[list[int]], inertias: np.ndarray
) -> DataFrame:
    def to_int64_or_null(values: list[int]) -> pa.Array:
        return pa.array([n if n < _TOO_LARGE else None for n in values], pa.int64())

    serialized_centroids = (
        ",".join(map(str, centroid)).encode() for centroid in centroids
    )
    cluster_summary = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "cluster_inertia": to_int64_or_null(inertias.tolist()),
        "inertia": to_int64_or_null([inertias.sum()] * len(centroids)),
        "centroid_sha256": [
            hashlib.sha256(data).hexdigest() for data in serialized_centroids
        ],
    }
    return spark.createDataFrame(pa.table(cluster_summary))
