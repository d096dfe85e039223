"""Tests for source mixing with weighted fair queueing."""

import hashlib
import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from tallymill.llm import queries
from tallymill.llm.mixing import round_robin_weights, plan_mix
from tallymill.operators import joins
from tests.helpers import assert_rows_equal, create_df, records, to_tuples
from tests.llm.corpora import (
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight int"


def create_corpus_df(spark, **n_documents):
    rng = random.Random(0)
    sources = [source for source, n in n_documents.items() for _ in range(n)]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "w " * rng.randint(1, 9), s) for n, s in enumerate(sources)],
    )


def test_weights_cycle_in_code_point_order(spark):
    sources = ["", "B", "a", "￿", "🎸", None]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "", source) for n, source in enumerate(sources[::-1] * 2)],
    )
    assert_rows_equal(round_robin_weights(docs), list(zip(sources, [1, 2, 3] * 2)))


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 940, "b": 50, "c": 10, "d": 0, "e": 7}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("a", 1), ("b", 1), ("c", 8), ("d", 1), ("absent", 5)]
    )
    mix = plan_mix(create_df(spark, DOCUMENTS_SCHEMA, rows), weights, budget=1_000)
    targets = {"a": 820, "b": 150, "c": 30, "d": 0, "e": 0}
    assert_rows_equal(
        mix.targets, [(source, sizes[source], targets[source]) for source in sizes]
    )


def test_mix_matches_reference_queue_simulation(spark):
    def md5(text):
        return hashlib.md5(str(text).encode()).hexdigest()

    def build_queue(source):
        source_rows = [row for row in docs.collect() if row.source == source]
        n_epochs = math.ceil(
            targets[source] / sum(len(words(row.text)) for row in source_rows)
        )
        digests = [
            md5(md5(row.doc_id) + md5(source) + md5(row.text)).upper()
            for row in source_rows
        ]
        return sorted(
            (epoch, md5(f"0:{epoch}:{digest}"), row.doc_id, len(words(row.text)))
            for epoch in range(n_epochs)
            for digest, row in zip(digests, source_rows)
        )

    def get_finish_time_key(source):
        _, tiebreaker, _, size = queues[source][0]
        return (emitted_words[source] + size) / targets[source], tiebreaker

    docs = create_corpus_df(spark, a=120, b=40, c=25)
    emitted_words = Counter()
    expected = []
    targets = {"a": 100.0, "b": 200.0, "c": 300.0}
    queues = {source: build_queue(source) for source in targets}
    while emitted_words.total() <= 600:
        source = min(filter(queues.get, queues), key=get_finish_time_key)
        epoch, _, doc_id, size = queues[source].pop(0)
        expected.append((doc_id, epoch, emitted_words.total()))
        emitted_words[source] += size
    mixed = plan_mix(docs, round_robin_weights(docs), budget=600).documents()
    assert mixed.select("doc_id", "epoch", "word_offset").collect() == expected[:-1]


def test_mix_is_proportional_at_every_prefix_and_deterministic(spark, monkeypatch):
    docs = create_corpus_df(spark, a=900, b=150, c=20)
    mix = plan_mix(docs, round_robin_weights(docs))
    targets = {source: target for source, _, target in to_tuples(mix.targets)}
    budget = sum(len(words(row.text)) for row in docs.collect())
    assert sum(targets.values()) == pytest.approx(budget)

    rows = mix.documents().collect()
    emitted_words = Counter()
    sizes = [len(words(row.text)) for row in rows]
    assert [row.word_offset for row in rows] == list(accumulate(sizes, initial=0))[:-1]
    assert budget - 9 < sum(sizes) <= budget
    for row, size in zip(rows, sizes):
        emitted_words[row.source] += size
        for source, target in targets.items():
            assert (
                abs(emitted_words[source] - emitted_words.total() * target / budget)
                < 3 * 9
            )
    occurrences = Counter(row.doc_id for row in rows)
    assert max(occurrences.values()) == 3
    assert all(
        row.taken == occurrences[row.doc_id] * row.size
        for row in mix.report().collect()
    )
    source_a_ids = [row.doc_id for row in rows if row.source == "a"]
    assert source_a_ids != sorted(source_a_ids)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert (
        plan_mix(docs.repartition(5), round_robin_weights(docs)).documents().collect()
        == rows
    )


def test_handles_nulls_duplicates_column_conflicts_and_long_texts(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", None),
        (2, None, "s"),
        (3, " ", "s"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [*rows, (4, "w " * 500_000, None)]), "epoch"
    )
    mix = plan_mix(docs, round_robin_weights(docs))
    assert_rows_equal(
        mix.report().select("doc_id", "size", "taken"),
        [(1, 2, 2), (None, 1, 1), (2, 0, 0), (3, 0, 0), (4, 500_000, 500_000)],
    )
    assert_rows_equal(
        mix.documents().select("doc_id", "epoch"), [(1, 0), (None, 0), (4, 0)]
    )
    assert preserves_conflicting_columns(mix.documents())


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(
        create_corpus_df(spark), round_robin_weights(create_corpus_df(spark))
    )
    assert mix.report().collect() == mix.documents().collect() == []


def test_query_samples_each_source_within_one_document_of_target(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    expected_sizes = {
        doc.doc_id: len(words(doc.text)) for doc in records(medium_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == expected_sizes
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
