"""Exact Jaccard self-join on word shingles, using rare-first prefix filtering (Xiao et al., 2008).

Each text is represented as a set of `width`-word shingles, with ASCII letters lowercased. A shorter
text is a single shingle. A null or wordless text has an empty set and never matches. Shingles are
compared by 64-bit hashes.

1. Deduplicate identical sets, identifying each by its smallest doc_id.
2. Prune sets whose prefix can contain only unshared shingles, since they cannot match.
3. Sort each remaining set rare-first and build an inverted index of its prefix shingles. Drop a
   posting if its size and position rule out every other set with that shingle, as happens for texts
   that share a template but have too much unique content.
4. Join the smaller set's short indexing prefix with the larger set's full prefix. Each candidate
   pair must pass the length, positional and suffix filters, and is then verified once.

Rows with a null id are ignored. Rows with the same id are treated as one document; if their texts
differ, one is chosen deterministically. Empty input gives empty results.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm import shingles
from tallymill.llm.components import connected_components
from tallymill.llm.frames import broadcast_if_small, settle, materialize_steps

# Approximate number of a shingle's postings from each side in one cell of the salted join grid.
CELL_POSTINGS = 1_000

# A set cannot match once more than 1 - threshold of its shingles are known to be unshared. Checking
# this multiple of that fraction proves it for most sets. The rest go through the full join.
PROOF_MARGIN = 1.7


class SimilarityJoinResult(NamedTuple):
    """Similar set `pairs` (low, high, jaccard) and set `members` (doc_id, n_shingles, set_id)."""

    pairs: DataFrame
    members: DataFrame


class _PrefixIndex(NamedTuple):
    threshold: Fraction
    members: DataFrame
    ordered: DataFrame
    postings: DataFrame


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityJoinResult:
    """Find all similar pairs of distinct sets. For clustering, `similarity_classes` is cheaper."""
    index = _build_index(docs, width, threshold)
    singletons = index.postings.withColumn("component", F.col("entry.doc_id"))
    verified = _verify(
        _pairs_across_components(singletons.drop("pivot"), index.threshold), index
    )
    return SimilarityJoinResult(
        verified.where("is_link").drop("is_link"), index.members
    )


def similarity_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), labelling each cluster by its smallest doc_id.

    The cost of a near-duplicate cluster is linear in its size rather than quadratic. Each set is
    first compared with one pivot per prefix shingle. The remaining candidates are then verified,
    skipping pairs already in the same connected component, since they can't change the result.
    """

    def assign_components() -> DataFrame:
        index = _build_index(docs, width, threshold)
        components = broadcast_if_small(_linked_components(index))
        return index.members.join(
            components, F.col("set_id") == F.col("node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "set_id").alias("component_id"),
        )

    return materialize_steps(docs.sparkSession, "classes", assign_components)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with each cluster's smallest doc_id, plus rows with a null id or no words."""
    clusters = similarity_classes(docs, width, threshold)
    duplicates = clusters.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _build_index(docs: DataFrame, width: int, threshold: float) -> _PrefixIndex:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())

    sample_fraction = PROOF_MARGIN * (1 - threshold)
    sketches = settle(shingles.shingle_sets(docs, width, sample_fraction), "outlines")
    members = settle(_deduplicate_sets(sketches), "members")
    canonical_docs = members.where(
        (F.col("doc_id") == F.col("set_id")) & (F.col("n_shingles") > 0)
    )
    candidate_sets = settle(
        _filter_candidate_sets(canonical_docs, sketches, ratio), "linkable"
    )

    def build_ordered_sets() -> DataFrame:
        candidate_keys = broadcast_if_small(candidate_sets)
        sets = shingles.shingle_sets(
            docs.join(candidate_keys, "doc_id", "left_semi"), width
        )
        sets = settle(
            sets.join(candidate_keys, ["doc_id", "digest"], "left_semi"), "sets"
        )
        return shingles.order_shingles_by_frequency(sets)

    def build_postings() -> DataFrame:
        return _filter_candidate_postings(
            settle(shingles.prefix_postings(ordered, ratio), "prefixes"), ratio
        )

    ordered = materialize_steps(spark, "ordered", build_ordered_sets)
    return _PrefixIndex(
        ratio,
        members.drop("digest"),
        ordered,
        materialize_steps(spark, "postings", build_postings),
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    documents = sketches.groupBy("doc_id").agg(
        F.max(F.struct("digest", "size")).alias("set")
    )
    documents = settle(documents.select("doc_id", "set.*"), "documents")
    duplicate_sets = (
        documents.where(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("n_documents"))
        .where(F.col("n_documents") > 1)
    )
    return documents.join(
        broadcast_if_small(settle(duplicate_sets, "folded")), "digest", "left"
    ).select(
        "doc_id",
        "digest",
        F.col("size").alias("n_shingles"),
        F.coalesce("set_id", "doc_id").alias("set_id"),
    )


def _filter_candidate_sets(
    canonical_docs: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (doc_id, digest) for the sets that may share enough shingles to meet the threshold."""
    keys = ["doc_id", "digest"]
    distinct_sets = sketches.join(
        broadcast_if_small(canonical_docs.select(keys)), keys, "left_semi"
    )
    size = F.col("n_shingles")
    max_overlap = size - F.coalesce("n_unshared", F.lit(0))
    return (
        canonical_docs.join(shingles.count_unshared(distinct_sets), "doc_id", "left")
        .where(max_overlap * threshold.denominator >= size * threshold.numerator)
        .select(keys)
    )


def _filter_candidate_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the postings that may match an indexed posting, and add each shingle's `pivot`.

    The pivot is the indexed set with the fewest rarer shingles.
    """
    size = F.col("entry.size")
    max_match_size = _max_match_size(threshold)
    is_indexed = _is_indexed(threshold)
    shingle_bounds = (
        postings.groupBy("shingle")
        .agg(
            F.min(F.when(is_indexed, F.col("entry"))).alias("pivot"),
            F.min(F.when(is_indexed, size)).alias("least_size"),
            F.max(F.when(is_indexed, max_match_size)).alias("most_reach"),
            F.count("*").alias("n_postings"),
        )
        .where((F.col("n_postings") > 1) & F.isnotnull("least_size"))
    )
    return (
        postings.join(settle(shingle_bounds, "extremes"), "shingle")
        .where((max_match_size >= F.col("least_size")) & (size <= F.col("most_reach")))
        .select("shingle", "entry", "pivot")
    )


def _max_match_size(threshold: Fraction) -> Column:
    """Return the maximum size of a matching set whose first common shingle is this `entry`'s."""
    remaining = "(entry.size - entry.position)"
    ratio_sum = sum(threshold.as_integer_ratio())
    return F.expr(f"{remaining} * {ratio_sum} div {threshold.numerator} - entry.size")


def _is_indexed(threshold: Fraction) -> Column:
    """Check if `entry` is in the indexing prefix, which suffices to match equal or larger sets."""
    return _max_match_size(threshold) >= F.col("entry.size")


def _linked_components(index: _PrefixIndex) -> DataFrame:
    verified = settle(_verify(_pairs_with_pivots(index), index), "tried")
    components = connected_components(verified.where("is_link"))

    labelled = index.postings.join(
        broadcast_if_small(components), F.col("entry.doc_id") == F.col("node"), "left"
    ).select(
        "shingle", "entry", F.coalesce("component", "entry.doc_id").alias("component")
    )
    candidates = _pairs_across_components(labelled, index.threshold)
    unverified = settle(
        candidates.join(verified, ["low", "high"], "left_anti"), "untried"
    )
    if unverified.isEmpty():
        return components
    new_edges = settle(
        _verify(unverified, index).where("is_link").select("low", "high"), "bridges"
    )
    if new_edges.isEmpty():
        return components
    return connected_components(new_edges.union(components.select("component", "node")))


def _pairs_with_pivots(index: _PrefixIndex) -> DataFrame:
    return _candidates(
        index.postings.withColumnRenamed("pivot", "other"), index.threshold
    )


def _pairs_across_components(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all candidate pairs whose sets are in different components.

    Each shingle's join is salted over a grid, with indexed postings hashed to rows and all postings
    to columns. At least one set of each pair is outside the shingle's largest component, so that
    component gets dedicated rows and columns, and the cells where they intersect stay empty.
    """
    is_indexed = _is_indexed(threshold)
    cross_component_shingles = (
        postings.groupBy("shingle", "component")
        .agg(F.count("*").alias("column"), F.count_if(is_indexed).alias("row"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("column", "row", "component")).alias("largest"),
            F.struct(*(F.sum(axis).alias(axis) for axis in ("column", "row"))).alias(
                "everyone"
            ),
        )
        .where(F.col("everyone.column") > F.col("largest.column"))
    )
    postings = postings.join(
        broadcast_if_small(settle(cross_component_shingles, "contested")), "shingle"
    )
    indexed = _assign_grid_cells(postings.where(is_indexed), "row", "column")
    probing = _assign_grid_cells(postings, "column", "row").withColumnsRenamed(
        {"entry": "other", "component": "other_component"}
    )
    matches = indexed.join(probing, ["shingle", "row", "column"])
    is_cross_component = F.col("component") != F.col("other_component")
    is_no_larger = F.col("entry.size") <= F.col("other.size")
    return _candidates(matches.where(is_cross_component & is_no_larger), threshold)


def _assign_grid_cells(
    postings: DataFrame, salt_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each posting to one bucket on `salt_axis` and replicate it along `replica_axis`."""

    def count_buckets(axis: str) -> tuple[Column, Column]:
        n_largest = F.col("largest")[axis]
        n_other = F.col("everyone")[axis] - n_largest
        return F.ceil(n_other / CELL_POSTINGS), F.ceil(n_largest / CELL_POSTINGS)

    in_largest = F.col("component") == F.col("largest.component")
    doc_hash = F.xxhash64("entry.doc_id")
    n_other, n_largest = count_buckets(salt_axis)
    salt = F.when(in_largest, n_other + F.pmod(doc_hash, n_largest)).otherwise(
        F.pmod(doc_hash, n_other)
    )
    n_other, n_largest = count_buckets(replica_axis)
    n_replicas = F.when(in_largest, n_other).otherwise(n_other + n_largest)
    replica_idx = F.explode(
        F.when(n_replicas > 0, F.sequence(F.lit(0), n_replicas - 1))
    ).alias(replica_axis)
    return postings.select(
        "shingle", salt.alias(salt_axis), replica_idx, "entry", "component"
    )


def _candidates(matches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct (low, high) pairs that pass the length, positional and suffix filters.

    Each (`entry`, `other`) match is evaluated as if its shingle were the first common one, where a
    similar pair always passes. The suffix filter partitions both suffixes at the same hash values.
    Each partition whose two sizes differ in parity contains a shingle that only one set has.
    """
    x, y = F.col("entry"), F.col("other")
    total_size = x["size"] + y["size"]
    shorter = F.least(x["size"], y["size"])
    longer = F.greatest(x["size"], y["size"])
    length_filter = shorter * threshold.denominator >= longer * threshold.numerator
    max_overlap = F.least(x["size"] - x["position"], y["size"] - y["position"])
    positional_filter = _meets_threshold(max_overlap, total_size, threshold)
    suffix_mismatches = sum(
        F.bit_count(x[name].bitwiseXOR(y[name])) for name in shingles.PARITY_FIELDS
    )
    min_mismatches = x["position"] + y["position"] + suffix_mismatches
    suffix_filter = _meets_threshold(
        F.shiftright(total_size - min_mismatches, 1), total_size, threshold
    )
    ids = x["doc_id"], y["doc_id"]
    return (
        matches.where(
            (ids[0] != ids[1]) & length_filter & positional_filter & suffix_filter
        )
        .select(F.least(*ids).alias("low"), F.greatest(*ids).alias("high"))
        .distinct()
    )


def _verify(pairs: DataFrame, index: _PrefixIndex) -> DataFrame:
    """Compute exact similarity from the full sets, returning (low, high, jaccard, is_link)."""
    for side in ("high", "low"):
        pairs = pairs.join(
            index.ordered.toDF(side, f"{side}_size", f"{side}_shared"), side
        )
    overlap = F.col("overlap")
    total_size = F.col("low_size") + F.col("high_size")
    intersection_size = F.size(F.array_intersect("low_shared", "high_shared")).cast(
        "bigint"
    )
    return pairs.withColumn("overlap", intersection_size).select(
        "low",
        "high",
        (overlap / (total_size - overlap)).alias("jaccard"),
        _meets_threshold(overlap, total_size, index.threshold).alias("is_link"),
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )
