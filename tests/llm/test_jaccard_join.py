"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallymill.llm import jaccard_join, queries
from tallymill.llm.components import connected_components
from tallymill.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from tallymill.operators import joins
from tests.helpers import assert_matches_sql, assert_rows_equal, create_df, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    lower_words,
    generate_text,
    with_conflicting_columns,
)


def shingle_set(text, width):
    words = lower_words(text)
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(sets, threshold):
    pairs = combinations((n for n, shingles in enumerate(sets) if shingles), 2)
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scored
        if jaccard >= Fraction(str(threshold))
    ]


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicate_texts():
    """Generate clusters and chains above and below the thresholds, plus short low-vocabulary texts."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "again " * 9]
    for group in range(6):
        base = generate_text(group, 40 + 30 * group)
        texts += [
            apply_random_edits(base, rng.random(), rng.randrange(4)) for _ in range(12)
        ]
        texts += [" ".join(base.split()[offset:]) for offset in (3, 6, 9, 12, 30)]
    chain = generate_text("chain", 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 7)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(120)]
    texts += [
        generate_text("long", 30_000),
        apply_random_edits(generate_text("long", 30_000), 0, 100),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, max_broadcast", [(4, 0.85, 10**6), (2, 0.6, 0)]
)
def test_similarity_classes_match_brute_force(
    spark, monkeypatch, width, threshold, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    monkeypatch.setattr(jaccard_join, "CELL_POSTINGS", 3)
    texts = generate_near_duplicate_texts()
    sets = [shingle_set(text, width) for text in texts]
    labels = reference_connected_components(
        len(sets), reference_similar_pairs(sets, threshold)
    )
    expected = [(n, len(sets[n]), label) for n, label in enumerate(labels)]
    assert_rows_equal(
        similarity_classes(documents(spark, texts), width, threshold), expected
    )


@pytest.mark.parametrize("width, threshold", [(5, 0.8), (2, 0.5)])
def test_candidate_filters_have_no_false_negatives(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "CELL_POSTINGS", 5)
    texts = generate_near_duplicate_texts()
    sets = [shingle_set(text, width) for text in texts]
    set_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    distinct_sets = [
        shingles if set_ids[n] == n else None for n, shingles in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(documents(spark, texts), width, threshold)
    assert_rows_equal(pairs, reference_similar_pairs(distinct_sets, threshold))
    assert_rows_equal(members.select("doc_id", "set_id"), list(enumerate(set_ids)))


def test_pairs_missed_by_pivots_still_merge_classes(spark, monkeypatch):
    empty_pairs = create_df(spark, "low bigint, high bigint", [])
    monkeypatch.setattr(jaccard_join, "_pairs_with_pivots", lambda index: empty_pairs)
    words = [f"w{n}" for n in range(20)]
    at_threshold = " ".join(words[:17])
    below_threshold = " ".join(words[4:])
    docs = documents(spark, [below_threshold, " ".join(words), at_threshold])
    assert_rows_equal(
        similarity_classes(docs, 1, 0.85), [(0, 16, 0), (1, 20, 1), (2, 17, 1)]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = jaccard_join._verify
    verified_pairs = []

    def verify_spy(pairs, index):
        verified_pairs.extend(to_tuples(pairs))
        return original_verify(pairs, index)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    texts = [apply_random_edits(generate_text(0, 150), n, 1) for n in range(600)]
    classes = similarity_classes(documents(spark, texts))
    assert_rows_equal(classes.select("component_id"), [(0,)] * 600)
    assert len(verified_pairs) == len(set(verified_pairs)) < 10 * 600


def test_match_count_scales_linearly_for_templated_texts(spark, monkeypatch):
    original_candidates = jaccard_join._candidates
    n_matches = []

    def candidates_spy(matches, threshold):
        n_matches[-1] += matches.count()
        return original_candidates(matches, threshold)

    monkeypatch.setattr(jaccard_join, "_candidates", candidates_spy)
    for n_texts in (200, 1_600):
        suffixes = (
            " ".join(f"w{n}x{i}" for i in range(2 + n % 25)) for n in range(n_texts)
        )
        docs = documents(
            spark, [f"{generate_text(0, 90)} {suffix}" for suffix in suffixes]
        )
        n_matches.append(0)
        classes = similarity_classes(docs, 4, 0.85)
        assert classes.where("component_id = 0").count() == n_texts * 12 // 25
    assert 0 < n_matches[1] <= 8 * n_matches[0]


def test_deduplication_keeps_one_doc_id_per_class(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 0, 1)),
        (2, apply_random_edits(text, 0, 1)),
        (9, text.upper()),
    ]
    rows += [
        (None, text),
        (3, None),
        (4, None),
        (7, other_text),
        (7, generate_text(2, 9)),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, "doc_id bigint, text string", rows))
    )
    assert_rows_equal(
        deduplicated.select("doc_id"), [(2,), (2,), (None,), (3,), (4,), (7,), (7,)]
    )
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_classes(spark):
    assert_rows_equal(similarity_classes(documents(spark, [])), [])


def test_connected_components_handles_chains_stars_and_duplicate_edges(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], leaf) for leaf in nodes[51:150]),
    ]
    edges = [tuple(sorted(edge)) for edge in edges + edges[:5]]
    expected = [
        (n, label)
        for n, label in enumerate(reference_connected_components(200, edges))
        if label != n
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "low bigint, high bigint", edges)),
        expected,
    )


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.near_duplicate_classes(spark, medium_dir)
    assert_matches_sql(result, queries.NEAR_DUPLICATE_CLASSES_SQL, medium_dir)
