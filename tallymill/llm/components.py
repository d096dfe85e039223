"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.frames import settle, materialize_steps


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to a smaller one via (low, high) edges.

    The component ID is the smallest reachable node. No step increases the edge count, the number of
    steps is polylogarithmic even for a path graph, and adjacency lists are never materialized.
    """
    return materialize_steps(
        edges_df.sparkSession, "components", lambda: _contract(edges_df)
    )


def _contract(edges_df: DataFrame) -> DataFrame:
    edges_df = edges_df.select("low", "high")
    while True:
        parents_df = settle(_smallest_neighbours(edges_df), "parents")
        if parents_df.where(F.col("degree") > 1).isEmpty():
            return parents_df.select("node", F.col("parent").alias("component"))
        edges_df = settle(_large_star(edges_df, parents_df), "links")
        edges_df = settle(_small_star(edges_df), "links")


def _smallest_neighbours(edges_df: DataFrame) -> DataFrame:
    symmetric_edges_df = edges_df.union(edges_df.select("high", "low")).toDF(
        "node", "neighbour"
    )
    return (
        symmetric_edges_df.groupBy("node")
        .agg(F.min("neighbour").alias("parent"), F.count("*").alias("degree"))
        .where(F.col("parent") < F.col("node"))
    )


def _large_star(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined_df = edges_df.join(parents_df, F.col("low") == F.col("node"), "left")
    return joined_df.select(F.coalesce("parent", "low").alias("low"), "high")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    parents_df = settle(
        edges_df.groupBy("high").agg(F.min("low").alias("parent")), "parents"
    )
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges_df.join(parents_df, "high")
        .select("parent", child)
        .toDF("low", "high")
        .distinct()
    )
