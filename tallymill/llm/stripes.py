"""Count terms by language and source using stripes and in-mapper combining (Lin and Dyer, 2010).

A stripe holds the document frequency and per-source counts of one (lang, term) pair. Each task
hash-aggregates whole documents into stripes and spills them when they exceed the memory limit.
Even a very common term is therefore shuffled only once per spill, and the shuffle is never keyed
by source or by language alone.

Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. They are compared
as strings, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.arrays import RaggedArray, WordSpans
from tallymill.llm.blocks import Columns, emit_rows

# A task combines its buffered counts above this size, then spills if they still exceed half of it.
SPILL_BYTES = 32 * 2**20

_SPILLED_BATCH_ROWS = 20_000
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


def term_stripes(docs: DataFrame, min_documents: int = 1) -> DataFrame:
    """Return (lang, term, n_documents, counts) for terms in at least `min_documents` rows per lang.

    `docs` must have non-null `text`, `lang` and `source`. `counts` is an array of (source, count).
    """
    partials = emit_rows(
        docs.select("text", "lang", "source"),
        "lang string, term string, n_documents bigint, source array<string>, count array<bigint>",
        _aggregate_blocks,
    )
    # Only the window shuffles. The many rare terms are filtered out before stripes are exploded.
    keys = ["lang", "term", "n_documents"]
    return (
        partials.withColumn(
            "n_documents", F.sum("n_documents").over(Window.partitionBy(keys[:2]))
        )
        .where(F.col("n_documents") >= min_documents)
        .select(*keys, F.inline(F.arrays_zip("source", "count")))
        .groupBy(*keys, "source")
        .agg(F.sum("count").alias("count"))
        .groupBy(keys)
        .agg(F.collect_list(F.struct("source", "count")).alias("counts"))
    )


def _aggregate_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = []
    for block in blocks:
        buffer.append(_count_terms(block))
        if sum(table.nbytes for table in buffer) > SPILL_BYTES:
            buffer = [_combine(buffer)]
            if buffer[0].nbytes > SPILL_BYTES // 2:
                yield from _spill(buffer.pop())
    if buffer:
        yield from _spill(_combine(buffer))


def _count_terms(block: pa.RecordBatch) -> pa.Table:
    """Count term occurrences, returning one row per distinct term in each document."""
    words = WordSpans.find(pc.ascii_lower(block["text"]), _IS_TERM_BYTE)
    tokens = RaggedArray.of_sizes(
        words.data[_IS_TERM_BYTE[words.data]], words.ends - words.starts
    )
    terms = tokens.to_binaries().dictionary_encode()
    row_ids = np.repeat(np.arange(len(block)), np.diff(words.bounds))
    term_ids = terms.indices.to_numpy().astype(np.int64)
    composite_keys, counts = np.unique(
        term_ids * len(block) + row_ids, return_counts=True
    )
    term_ids, row_ids = np.divmod(composite_keys, len(block))
    return pa.table(
        {
            "lang": block["lang"].take(row_ids),
            "term": terms.dictionary.cast(pa.string()).take(term_ids),
            "source": block["source"].take(row_ids),
            "n_documents": np.ones_like(counts),
            "count": counts,
        }
    )


def _combine(tables: Sequence[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(
        ["lang", "term", "source"], use_threads=False
    )
    sums = grouped.aggregate([("n_documents", "sum"), ("count", "sum")])
    return sums.rename_columns(tables[0].column_names)


def _spill(term_counts: pa.Table) -> Iterator[Columns]:
    stripes = term_counts.group_by(["lang", "term"], use_threads=False).aggregate(
        [("n_documents", "sum"), ("source", "list"), ("count", "list")]
    )
    return (batch.columns for batch in stripes.to_batches(_SPILLED_BATCH_ROWS))
