"""I-Match fingerprints with lexicon randomisation (Kołcz, Chowdhury and Alspector, 2004).

The lexicon contains the terms with mid-range inverse document frequency (IDF). A signature is the
hash of a text's sorted, distinct lexicon terms. Any edit to those terms changes the signature, so
additional signatures are computed over random subsets of the lexicon, which an edit may not affect.
Each random draw partitions the lexicon into subsets of a half, a quarter and so on. Regardless of
text length, some subsets therefore contain only a few of its terms, and the number of matching
signatures estimates the overlap between two texts.

The lexicon has poor coverage of very short texts, and of texts whose many near-duplicates have made
their terms common. Every text therefore also gets secondary signatures computed over all its terms.
The lower the lexicon coverage of either text, the more weight a comparison gives to those.

Terms are lowercased runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    WordSpans,
    mix64,
    to_signed,
)
from tallymill.llm.blocks import Columns, add_columns, emit_rows, valid_text
from tallymill.llm.frames import (
    broadcast_if_small,
    row_digest,
    settle,
    materialize_steps,
    unique_column_name,
)
from tallymill.llm.unigrams import count_keys

N_DRAWS = 12
# The lexicon weight ramps from 0 to 1 over this coverage range (share of a text's terms in the lexicon).
COVERED_SHARES = (0.1, 0.3)
# Larger lexicons fall back to a join.
MAX_BROADCAST_TERMS = 2_000_000

_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_FIELDS = {
    "signatures": "array<bigint>",
    "secondary_signatures": "array<bigint>",
    "lexicon_weight": "double",
    "fingerprint": "string",
}
_FINGERPRINT_TYPE = f"struct<{', '.join(map(': '.join, _FIELDS.items()))}>"


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 10.0
) -> DataFrame:
    """Return the hashes (`key`) of terms whose IDF is between `min_idf` and `max_idf`.

    IDF is ln(texts / texts containing the term), computed over distinct texts, including null.
    Terms that occur in only one text are excluded.
    """

    def compute_lexicon() -> DataFrame:
        texts = docs.select("text", row_digest("text").alias("digest"))
        digest_counts = settle(texts.groupBy("digest").count(), "copies")
        # Only texts with duplicates need to be shuffled for deduplication.
        duplicate_digests = broadcast_if_small(
            digest_counts.where(F.col("count") > 1).select("digest")
        )
        unique_texts = texts.join(duplicate_digests, "digest", "left_anti").select(
            "text"
        )
        deduped_texts = (
            texts.join(duplicate_digests, "digest", "left_semi")
            .select("text")
            .distinct()
        )
        idf = F.log(F.lit(digest_counts.count()) / F.col("count"))
        in_range = (F.col("count") > 1) & idf.between(min_idf, max_idf)
        return (
            count_keys(unique_texts.union(deduped_texts), _distinct_terms)
            .where(in_range)
            .select("key")
        )

    return materialize_steps(docs.sparkSession, "lexicon", compute_lexicon)


def add_fingerprints(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `signatures`, `secondary_signatures`, `lexicon_weight` and `fingerprint`.

    The first signature covers the whole lexicon and serves as a near-duplicate key. The first
    secondary signature is a key over all terms. Both keys are always present, and a key with no
    terms is 0, so both are 0 for null or empty text. Each key is followed by one signature per
    subset containing a term from the text, so the arrays grow with text length. The fingerprint
    concatenates 16 hex digits per key and four per remaining signature. The weight, from 0 to 1,
    indicates how well the lexicon terms represent the text.

    Texts are not truncated. Identical texts get identical results, and empty input returns no rows.
    """
    struct_col = unique_column_name(docs, "signed")
    fingerprinted = add_fingerprint_structs(docs, lexicon, **{struct_col: "text"})
    return fingerprinted.withColumns(
        {field: F.col(struct_col)[field] for field in _FIELDS}
    ).drop(struct_col)


def add_fingerprint_structs(
    rows: DataFrame, lexicon: DataFrame, **columns: str
) -> DataFrame:
    """Add a named struct of the `add_fingerprints` fields for each given text column.

    All columns are processed in one Python pass, and a text repeated in nearby rows or columns is
    fingerprinted only once.
    """
    if lexicon.count() > MAX_BROADCAST_TERMS:
        for name, column in columns.items():
            rows = _add_fingerprints_by_join(rows, lexicon, name, column)
        return rows
    broadcast_lexicon = rows.sparkSession.sparkContext.broadcast(
        lexicon.toArrow()["key"].to_numpy()
    )

    def fingerprint_batches(batches: Iterator[pa.StructArray]) -> Iterator[Columns]:
        lexicon_index = pd.Index(broadcast_lexicon.value)
        for batch in batches:
            texts = pa.concat_arrays(batch.flatten()).fill_null("").dictionary_encode()
            terms = _distinct_terms(texts.dictionary)
            in_lexicon = lexicon_index.get_indexer(to_signed(terms.values)) >= 0
            results = _compute_fingerprints(terms, terms.where(in_lexicon)).take(
                texts.indices
            )
            yield [
                results.slice(start, len(batch))
                for start in range(0, len(texts), len(batch))
            ]

    texts = F.struct(
        *(valid_text(column).alias(name) for name, column in columns.items())
    )
    return add_columns(
        rows,
        texts,
        ", ".join(f"{name} {_FINGERPRINT_TYPE}" for name in columns),
        fingerprint_batches,
    )


def sketch() -> Column:
    """Return a struct of the `add_fingerprints` columns that `estimate_similarity` compares."""
    return F.struct("signatures", "secondary_signatures", "lexicon_weight")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' terms from their `sketch` structs.

    The estimate over lexicon terms is weighted by the smaller `lexicon_weight`, and the estimate
    over all terms gets the remaining weight.
    """
    weight = F.least(left["lexicon_weight"], right["lexicon_weight"])
    primary, secondary = (
        _estimate_jaccard(left[name], right[name])
        for name in ("signatures", "secondary_signatures")
    )
    return F.when(weight == 1, primary).otherwise(
        weight * primary + (1 - weight) * secondary
    )


def _estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity J of two term sets from their signatures.

    Each draw is expected to have -log2(1 - J) subsets containing only shared terms, regardless of
    text length. Identical signatures return 1, including when neither text has any terms.
    """
    n_matches = F.size(
        F.array_intersect(F.array_remove(left, 0), F.array_remove(right, 0))
    )
    return F.when(left == right, 1.0).otherwise(1 - F.pow(0.5, n_matches / N_DRAWS))


def _add_fingerprints_by_join(
    docs: DataFrame, lexicon: DataFrame, output_col: str, text_col: str
) -> DataFrame:
    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            terms = _distinct_terms(batch[0])
            yield terms.per_value(batch[1].to_numpy()), to_signed(terms.values)

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for batch in batches:
            keys, in_lexicon = (
                field.to_numpy(False) for field in batch.flatten().flatten()
            )
            sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
            terms = RaggedArray.of_sizes(keys.view(np.uint64), sizes)
            yield [
                _compute_fingerprints(
                    terms.distinct(), terms.where(in_lexicon).distinct()
                )
            ]

    id_col = unique_column_name(docs, "row")
    terms_col = unique_column_name(docs, "terms")
    docs_with_id = settle(
        docs.withColumn(id_col, F.monotonically_increasing_id()), "texts"
    )
    terms = (
        emit_rows(
            docs_with_id.select(valid_text(text_col), id_col),
            f"{id_col} bigint, key bigint",
            explode_terms,
        )
        .join(lexicon.withColumn("is_known", F.lit(True)), "key", "left")
        .groupBy(id_col)
        .agg(F.collect_list(F.struct("key", F.isnotnull("is_known").alias("is_known"))))
        .toDF(id_col, terms_col)
    )
    joined = docs_with_id.join(terms, id_col, "left")
    return add_columns(
        joined,
        F.col(terms_col),
        f"{output_col} {_FINGERPRINT_TYPE}",
        fingerprint_batches,
    ).drop(id_col, terms_col)


def _distinct_terms(texts: pa.Array) -> RaggedArray:
    return WordSpans.find(pc.utf8_lower(texts), _IS_TERM_BYTE).hashes().distinct()


def _compute_fingerprints(
    terms: RaggedArray, lexicon_terms: RaggedArray
) -> pa.StructArray:
    def encode_hex(primary: np.ndarray, secondary: np.ndarray) -> str:
        parts = (
            (primary[:1], ">u8"),
            (secondary[:1], ">u8"),
            (primary[1:], ">u2"),
            (secondary[1:], ">u2"),
        )
        return b"".join(part.astype(dtype).tobytes() for part, dtype in parts).hex()

    primary = _signatures(lexicon_terms)
    secondary = _signatures(terms)
    coverage = lexicon_terms.sizes / np.maximum(terms.sizes, 1)
    fields = (
        primary.to_lists(),
        secondary.to_lists(),
        np.interp(coverage, COVERED_SHARES, (0, 1)),
        list(map(encode_hex, primary.rows(), secondary.rows())),
    )
    return pa.StructArray.from_arrays(fields, list(_FIELDS))


def _signatures(terms: RaggedArray) -> RaggedArray:
    multipliers = (
        mix64(np.arange(1, N_DRAWS + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    )
    draws = [_subset_signatures(terms, multiplier) for multiplier in multipliers]
    signature_matrix = np.column_stack([_hash_rows(terms, GOLDEN_RATIO_64), *draws])
    keep_mask = signature_matrix != 0
    keep_mask[:, 0] = True
    return RaggedArray.of_sizes(signature_matrix[keep_mask], keep_mask.sum(axis=1))


def _subset_signatures(terms: RaggedArray, multiplier: np.uint64) -> np.ndarray:
    """Compute each text's signatures for one draw, defined by an odd hash multiplier.

    A term's subset is the number of leading zeros in the top 53 bits of its hash times `multiplier`.
    """
    n_texts = len(terms.sizes)
    subset = (53 - np.frexp(to_signed(terms.values * multiplier >> 11))[1]).astype(
        np.uint8
    )
    group_ids = subset.astype(np.int64) * n_texts + terms.per_value(np.arange(n_texts))
    sizes = np.bincount(group_ids, minlength=(int(subset.max(initial=0)) + 1) * n_texts)
    grouped_terms = RaggedArray.of_sizes(
        terms.values[np.argsort(subset, kind="stable")], sizes
    )
    return _hash_rows(grouped_terms, multiplier).reshape(-1, n_texts).T


def _hash_rows(terms: RaggedArray, salt: np.uint64) -> np.ndarray:
    """Hash each row's sequence of terms, returning 0 for an empty row."""
    return terms.holding(
        mix64(terms.values + (terms.places() + 1).view(np.uint64) * salt)
    ).sums()
