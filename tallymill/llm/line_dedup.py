"""Remove boilerplate: lines that occur on many distinct sites.

Lines are split on LF, trimmed of ASCII whitespace and compared by a 64-bit hash. Blank lines are
never boilerplate. Each site counts once per line, so duplicate rows have no effect. Rows with a
null site don't contribute to site counts, but are still cleaned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.copied_lines import exclude_copied_occurrences
from tallymill.llm.frames import (
    broadcast_if_small,
    join_spread,
    row_digest,
    settle,
    materialize_steps,
    unique_column_name,
)
from tallymill.operators.projection import compute_once

# Below this threshold, most shared lines come from copied texts rather than unrelated ones.
MIN_SITES = 4
# A sketch estimate is trusted if it is more than this many standard errors from the threshold.
MARGIN_STD_ERRORS = 6

_WHITE_SPACE = " \t\n\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    precision: int = 12,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites from `text`.

    All rows are kept, with `n_lines` and `n_removed_lines` added. A text without boilerplate is
    unchanged, one with every line removed becomes empty, and null stays null with zero lines. The
    HyperLogLog sketches have 2 ** `precision` registers.

    With `spare_copies`, copies and excerpts of a line's original documents (see `copied_lines`) are
    excluded from its site count, so a text doesn't become boilerplate by being copied.
    """

    def filter_to_boilerplate(occurrences: DataFrame, to_count: DataFrame) -> DataFrame:
        boilerplate = settle(
            find_boilerplate_lines(to_count, min_sites, precision), "boilerplate"
        )
        return join_spread(occurrences, boilerplate, "line_hash")

    def find_removals() -> DataFrame:
        occurrences = settle(_line_occurrences(docs, site_col), "lines")
        matches = filter_to_boilerplate(occurrences, to_count=occurrences)
        if spare_copies:
            matches = settle(matches, "hits")
            snapshot_cols = {
                "document": row_digest("doc_id", "text"),
                "whole": F.col("text"),
            }
            raw_docs = docs.select("doc_id", "text").withColumns(snapshot_cols)
            cleaned_docs = _remove_lines(
                raw_docs, settle(_group_lines_to_remove(matches), "removals")
            ).where("n_removed_lines > 0")
            texts = cleaned_docs.select(
                "document", "whole", F.col("text").alias("rest")
            )
            matches = filter_to_boilerplate(
                matches, to_count=exclude_copied_occurrences(matches, texts)
            )
        return _group_lines_to_remove(matches)

    return _remove_lines(
        docs, materialize_steps(docs.sparkSession, "removals", find_removals)
    )


def _group_lines_to_remove(matches: DataFrame) -> DataFrame:
    return matches.groupBy("document").agg(F.collect_set("line_no").alias("line_nos"))


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    join_key, removed_col, lines_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "removed", "lines")
    )
    removals = broadcast_if_small(removals.toDF(join_key, removed_col))
    joined = docs.join(
        removals, row_digest("doc_id", "text") == F.col(join_key), "left"
    )
    line_numbers = F.sequence(F.lit(0), F.array_size(lines_col) - 1)
    retained_lines = F.transform(
        F.array_except(line_numbers, removed_col), lambda n: F.get(lines_col, n)
    )
    cleaned = F.when(F.isnull(removed_col), F.col("text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    return (
        compute_once(joined, **{lines_col: F.split("text", "\n")})
        .withColumns(
            {
                "text": cleaned,
                "n_lines": _size(lines_col),
                "n_removed_lines": _size(removed_col),
            }
        )
        .drop(join_key, removed_col, lines_col)
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Return each `line_hash` in `occurrences` with at least `min_sites` distinct `site` values.

    Each task builds a HyperLogLog sketch of sites per line and the aggregation merges them, so even
    the most frequent line costs one sketch per task. Lines whose estimate is too close to the
    threshold then get an exact distinct count, with sites deduplicated within each task first.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = math.ceil(min_sites * MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision))
    sketches = occurrences.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("n_sites")
    )
    estimates = settle(
        sketches.where(F.col("n_sites") >= min_sites - margin), "estimates"
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    exact_counts = (
        join_spread(
            occurrences,
            estimates.where(~is_above_margin).select("line_hash"),
            "line_hash",
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"))
        .where(F.col("n_sites") >= min_sites)
    )
    return estimates.where(is_above_margin).union(exact_counts).select("line_hash")


def _line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return (document, site, line_no, line_hash) for each non-blank line."""
    keyed_docs = docs.select(
        row_digest("doc_id", "text").alias("document"),
        F.when(F.isnotnull(site_col), F.xxhash64(site_col)).alias("site"),
        "text",
    )
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    trimmed_line = F.btrim("line", F.lit(_WHITE_SPACE))
    return (
        keyed_docs.select("document", "site", exploded_lines)
        .where(trimmed_line != "")
        .select(
            "document", "site", "line_no", F.xxhash64(trimmed_line).alias("line_hash")
        )
    )


def _size(array_col: str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")
