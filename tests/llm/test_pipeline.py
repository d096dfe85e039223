"""Tests for the corpus pipeline, using a corpus seeded with one test case per stage."""

from collections import Counter

import corpus_pipeline
from tallymill.llm.byte_bpe import read_vocabulary
from tests.helpers import append_parquet_file
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"

CLEAN_DOCS = {n: generate_text(n, 200) for n in range(30)} | {
    30: generate_text(30, 20_000)
}
LOW_QUALITY_DOCS = {
    100 + n: generate_text(100 + n, 200).replace(" ", "### ") for n in range(9)
}
# The last digit of an ID determines its source, so the duplicates and notices span all ten sources.
DUPLICATE_DOCS = {200 + n: CLEAN_DOCS[29] for n in range(10)} | {
    210: apply_random_edits(CLEAN_DOCS[1], 0, 1)
}
NOTICE = generate_text(400, 200)
NOTICES = {400 + n: NOTICE for n in range(10)}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    with_footer = {n: f"{CLEAN_DOCS[n]}\nShare this page" for n in range(20)}
    with_footer |= {n: f"{with_footer[n]}\n{NOTICE}" for n in range(10, 20)}
    texts = (
        CLEAN_DOCS
        | with_footer
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | NOTICES
        | dict(enumerate(EDGE_CASE_TEXTS, start=300))
    )
    rows = [
        (n, text, None, f"s{n % 10}" if n else None, None) for n, text in texts.items()
    ]
    labels = [*((n, 1) for n in range(15)), *((n, 0) for n in range(100, 106))]
    append_parquet_file(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    path = append_parquet_file(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [*rows, rows[5]]
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.read.parquet(path)
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        path = f"{tmp_path}/{name}"
        stage(spark, with_conflicting_columns(docs), str(tmp_path)).write.parquet(path)
        results[name] = spark.read.parquet(path).collect()

    assert {row.doc_id for row in results["quality_rules"]} == set(
        CLEAN_DOCS | DUPLICATE_DOCS | NOTICES
    )
    assert {
        row.doc_id: row.text for row in results["line_dedup"]
    } == CLEAN_DOCS | DUPLICATE_DOCS
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert {row.doc_id: row.text for row in results["near_duplicates"]} == CLEAN_DOCS
    sample_counts = Counter(row.doc_id for row in results["source_mix"])
    assert max(sample_counts.values()) == 3 and 30 not in sample_counts
    assert Counter(row.doc_id for row in results["byte_bpe"]) == sample_counts
    vocabulary = read_vocabulary()
    for row in results["byte_bpe"]:
        assert (
            b"".join(vocabulary[n] for n in row.token_ids).decode()
            == CLEAN_DOCS[row.doc_id]
        )
        assert row.round_trips


def test_dedup_keeps_one_intact_copy_of_text_shared_by_all_sources(spark, tmp_path):
    story, report = (
        "\n".join(generate_text(seed + n, 50) for n in range(4)) for seed in (500, 600)
    )
    first_line, remainder = story.split("\n", 1)
    bodies = [
        *[story] * 10,
        *(apply_random_edits(story, n, 1) for n in range(5)),
        *(f"Edition {n}\n{report}" for n in range(10)),
        *(CLEAN_DOCS[n] for n in range(10)),
        *(f"{first_line}\n{apply_random_edits(remainder, n, 20)}" for n in range(10)),
    ]
    texts = [f"{body}\nShare this page" for body in [*bodies, ""]]
    docs = documents(spark, texts, source=lambda n: f"s{n % 10}")
    stripped = corpus_pipeline.strip_boilerplate(spark, docs, str(tmp_path))
    assert collect_sorted_by_id(stripped, "text") == bodies
    deduplicated = corpus_pipeline.keep_one_of_each_group(
        spark, stripped, str(tmp_path)
    )
    assert collect_sorted_by_id(deduplicated, "text") == [
        story,
        bodies[15],
        *bodies[25:],
    ]


def test_source_mix_order_is_recoverable_from_multiple_files(
    spark, tmp_path, configure
):
    docs = documents(spark, [generate_text(n, 5 + n % 40) for n in range(300)])
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    expected_order = [
        (position, row.doc_id) for position, row in enumerate(mixed.collect())
    ]
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mixed.write.option("maxRecordsPerFile", 9).parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    assert len(stored.inputFiles()) > 30
    for df in (stored, mixed):
        tokens = corpus_pipeline.tokenise(spark, df, str(tmp_path))
        assert sorted(tokens.select("position", "doc_id").collect()) == expected_order


def test_line_dedup_leaves_texts_without_boilerplate_unchanged(spark, tmp_path):
    stripped = corpus_pipeline.strip_boilerplate(
        spark, documents(spark, EDGE_CASE_TEXTS), str(tmp_path)
    )
    assert collect_sorted_by_id(stripped, "text") == EDGE_CASE_TEXTS


def test_empty_corpus_produces_empty_training_set(spark, tmp_path):
    append_parquet_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    append_parquet_file(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.collect() == []
