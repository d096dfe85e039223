"""Tests for source divergence against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymill.llm import blocks, divergence, queries, stripes
from tallymill.llm.divergence import compute_source_divergence, smoothed_shares
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_physical_plan,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    lower_words,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "text string, lang string, source string"


def reference_divergence(rows, min_documents, n_top_terms):
    def compute_shares(counts, vocab):
        total = sum(counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

    def rank_values(key, values):
        ordered = sorted(
            values.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*key, *entry, rank) for rank, entry in enumerate(ordered, start=1)]

    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", " ".join(lower_words(text))
        )
        doc_freqs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    for lang, by_source in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = compute_shares(sum(by_source.values(), Counter()), vocab)
        all_shares = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in by_source.items()
        }
        for source, p in all_shares.items():
            distances = {
                s: sum(abs(p[t] - other[t]) for t in vocab)
                for s, other in all_shares.items()
            }
            del distances[source]
            overrepresented = {
                t: p[t] - q[t] for t in vocab if by_source[source][t] and p[t] > q[t]
            }
            yield from rank_values((lang, source, "pair"), distances)
            yield from rank_values((lang, source, "term"), overrepresented)[
                :n_top_terms
            ]


def generate_skewed_rows():
    """Generate rows where one source holds a third of the data and several terms and sources tie."""
    langs = ["en", "fr", None, ""]
    sources = ["hot", "a", "b", "hot", None, "é", "hot", "", "Z"]
    rows = [(generate_text(n, 60), langs[n % 4], sources[n % 9]) for n in range(150)]
    rows += [(text, "en", "odd") for text in EDGE_CASE_TEXTS * 3]
    tied_text = "z\N{GUITAR} z\N{FULLWIDTH TILDE} Zé zÉ it's_a[b]c`d{e}f@g9h"
    rows += [
        (tied_text, "en", source)
        for source in ("twin\N{GUITAR}", "twin\N{FULLWIDTH TILDE}") * 2
    ]
    rows += [
        (None, "en", "silent"),
        ("once", "rare", "a"),
        ("twice twice", "rare", "b"),
    ]
    return [
        *rows,
        ("all alone", "lonely", "a"),
        (generate_text("long", 150_000), "fr", "b"),
    ]


@pytest.mark.parametrize("is_cramped", [False, True])
def test_divergence_matches_reference_regardless_of_spills(
    spark, monkeypatch, is_cramped
):
    if is_cramped:
        monkeypatch.setattr(blocks, "BLOCK_BYTES", 2_000)
        monkeypatch.setattr(stripes, "SPILL_BYTES", 9_000)
        monkeypatch.setattr(divergence, "BUNDLE_CELLS", 50)
    rows = generate_skewed_rows()
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "term", "counts", "value"
    ).repartition(3)
    assert_rows_equal(
        compute_source_divergence(docs, min_documents=3, n_top_terms=11),
        reference_divergence(rows, 3, 11),
    )


def test_smoothed_shares_avoid_integer_overflow():
    counts = [0, 7, 10**10 + 1, 3 * 10**14 + 1]
    total = 4 * 10**15 + 3
    expected = [1 + 10**9 * (count + 5) // (total + 5 * 77) for count in counts]
    assert (
        smoothed_shares(np.array(counts), np.array(total), 77, 5).tolist() == expected
    )


def test_stripes_are_merged_in_one_shuffle_by_term(spark):
    merged = stripes.term_stripes(
        create_df(spark, DOCUMENTS_SCHEMA, [("a b a", "en", "x"), ("a", "en", "y")] * 2)
    )
    (shuffle,) = re.findall("Exchange .*", get_physical_plan(merged))
    assert "term#" in shuffle
    actual = {row.term: (row.n_documents, dict(row.counts)) for row in merged.collect()}
    assert actual == {"a": (4, {"x": 4, "y": 2}), "b": (2, {"x": 2})}


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        compute_source_divergence(create_df(spark, DOCUMENTS_SCHEMA, [])), []
    )


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.source_divergences(spark, medium_dir)
    assert_matches_sql(result, queries.SOURCE_DIVERGENCES_SQL, medium_dir)
