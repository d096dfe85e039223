"""Measure term distribution divergence between each language's sources, in exact integer arithmetic.

A language's vocabulary is the V terms that meet a minimum document frequency. For each source, and
for the language as a whole, every vocabulary term gets a smoothed share in parts per billion:

    1 + floor(10 ** 9 * (count + pseudo_count) / (N + pseudo_count * V))

where N is the total count for that source or language. A term's merged stripe (see `stripes`) holds
its count in every source, so its contribution to every divergence can be computed without a join.
Only the totals are also needed, and they are passed as an extra stripe with a null term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.blocks import valid_text
from tallymill.llm.frames import settle
from tallymill.llm.stripes import term_stripes

# Each language's stripes are hash-partitioned into batches. These are approximate limits on the
# terms and the dense count matrix cells (zeros included) per batch.
TERMS_PER_BATCH = 2**10
BUNDLE_CELLS = 2**20

_METRICS_SCHEMA = "lang string, source string, part string, item string, value bigint"


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    pseudo_count: int = 5,
    n_top_terms: int = 50,
) -> DataFrame:
    """Return per-source divergence metrics as (lang, source, part, item, value, rank).

    For part 'pair', the item is another source in the same language and the value is the L1
    distance between their shares. For part 'term', the items are the source's `n_top_terms` terms
    whose share most exceeds the language-wide share, and the value is that excess. Ranks start at 1
    in descending order of value, with ties broken by the items' UTF-8 order.

    A null `text`, `lang` or `source` is treated as empty. Documents are neither deduplicated nor
    truncated. A source with no terms is still compared, and its pair values are 0 if the language's
    vocabulary is empty. Empty input returns no rows.
    """
    if pseudo_count < 1:
        raise ValueError("pseudo_count must be positive")
    docs = docs.select(*map(valid_text, ("text", "lang", "source"))).fillna("")
    stripes = settle(term_stripes(docs, min_documents).drop("n_documents"), "stripes")
    totals = settle(_language_totals(docs, stripes), "totals")
    max_sizes = totals.agg(F.max("n_terms"), F.max(F.size("counts"))).first()
    n_terms, n_sources = (size or 1 for size in max_sizes)
    n_batches = math.ceil(n_terms / min(TERMS_PER_BATCH, BUNDLE_CELLS / n_sources))

    def compute_metrics(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _compute_batch_metrics(
            pa.Table.from_batches(record_batches), pseudo_count, n_top_terms
        )

    batched_stripes = stripes.withColumn(
        "bundle", F.pmod(F.hash("term"), F.lit(n_batches))
    ).unionByName(
        totals.withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), F.lit(n_batches - 1)))
        ),
        allowMissingColumns=True,
    )
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        F.desc("value"), "item"
    )
    return (
        batched_stripes.groupBy("lang", "bundle")
        .applyInArrow(compute_metrics, _METRICS_SCHEMA)
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(rank_window))
        # This keeps every pair, and a constant rank limit lets tasks prune rows before the shuffle.
        .where(F.col("rank") <= max(n_top_terms, n_sources))
        .where((F.col("part") == "pair") | (F.col("rank") <= n_top_terms))
    )


def smoothed_shares(
    counts: np.ndarray, totals: np.ndarray, n_terms: int, pseudo_count: int
) -> np.ndarray:
    """Compute shares in parts per billion by long division, exact up to 9 * 10 ** 15 words."""
    shares, remainder = 0, counts + pseudo_count
    for _ in range(3):
        digits, remainder = np.divmod(
            1_000 * remainder, totals + pseudo_count * n_terms
        )
        shares = 1_000 * shares + digits
    return 1 + shares


def _language_totals(docs: DataFrame, stripes: DataFrame) -> DataFrame:
    """Return the vocabulary size (`n_terms`) and per-source totals (`counts`) for each `lang`."""
    cells = stripes.select("lang", F.posexplode("counts").alias("place", "cell"))
    return (
        cells.select("lang", "place", "cell.*")
        .unionByName(docs.select("lang", "source"), allowMissingColumns=True)
        .groupBy("lang", "source")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("count"),
            F.count_if(F.col("place") == 0).alias("n_first"),
        )
        .groupBy("lang")
        .agg(
            F.collect_list(F.struct("source", "count")).alias("counts"),
            F.sum("n_first").alias("n_terms"),
        )
    )


def _compute_batch_metrics(
    batch: pa.Table, pseudo_count: int, n_top_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield each source's partial pairwise distances and top terms for one batch."""
    # The totals row has a null term, so it sorts last.
    (batch,) = batch.sort_by("term").combine_chunks().to_batches()
    lang = batch["lang"][0]
    n_terms = batch["n_terms"][-1].as_py()
    terms = batch["term"][:-1]
    sources = batch["counts"][-1].values.field("source")
    cells = batch["counts"].flatten()
    count_matrix = np.zeros((len(sources), len(batch)), np.int64)
    coords = pc.index_in(cells.field("source"), sources), pc.list_parent_indices(
        batch["counts"]
    )
    count_matrix[coords[0].to_numpy(), coords[1].to_numpy()] = cells.field(
        "count"
    ).to_numpy()
    counts = count_matrix[:, :-1]
    totals = count_matrix[:, -1:]
    shares = smoothed_shares(counts, totals, n_terms, pseudo_count)
    lang_shares = smoothed_shares(
        counts.sum(axis=0), totals.sum(), n_terms, pseudo_count
    )

    def build_rows(
        source_idx: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        keys = (pa.repeat(key, len(items)) for key in (lang, sources[source_idx], part))
        return pa.record_batch(
            [*keys, items, values], ["lang", "source", "part", "item", "value"]
        )

    for i, source_shares in enumerate(shares):
        is_other = np.arange(len(sources)) != i
        yield build_rows(
            i,
            "pair",
            sources.filter(is_other),
            np.abs(shares - source_shares).sum(axis=1)[is_other],
        )
        excess = source_shares - lang_shares
        overrepresented = np.flatnonzero((counts[i] > 0) & (excess > 0))
        top_indices = overrepresented[
            np.argsort(-excess[overrepresented], kind="stable")[:n_top_terms]
        ]
        yield build_rows(i, "term", terms.take(top_indices), excess[top_indices])
