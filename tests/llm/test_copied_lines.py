"""Test that lines shared by copies and excerpts of a document are not treated as boilerplate."""

import pytest

from tallymill.llm import copied_lines
from tallymill.llm.line_dedup import remove_boilerplate
from tallymill.operators import joins
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
FOOTER = "All rights reserved."


def test_preserves_paragraph_excerpted_by_other_sources(spark):
    texts = []
    for article_idx, n_paragraphs in enumerate([8, 2, 400]):
        first, second, *rest = (
            generate_text(f"{article_idx}-{n}", 60) for n in range(n_paragraphs)
        )
        longer_excerpts = [f"{first}\n{paragraph}" for paragraph in [second, *rest[:2]]]
        attributed_excerpts = [f"Via site {n}\n{first}" for n in range(4)]
        texts += [
            "\n".join([first, second, *rest]),
            *[[first] * 4, attributed_excerpts, longer_excerpts][article_idx],
        ]
    texts += [first] * 2
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, f"s{n}", text) for n, text in enumerate(texts)]
    )
    assert_rows_equal(
        remove_boilerplate(docs_df, spare_copies=True).select("text"), zip(texts)
    )


@pytest.mark.parametrize("max_broadcast, lane_bytes", [(10**6, 10**6), (0, 2_000)])
def test_handles_edge_case_rows_and_tied_originals(
    spark, monkeypatch, max_broadcast, lane_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    monkeypatch.setattr(copied_lines, "LANE_BYTES", lane_bytes)
    article = generate_text(0, 80)
    rows = [(n, f"s{n}", f"{article}\nedition {n}") for n in range(6)]
    rows += [(None, f"s{n}", generate_text(n + 1, 30)) for n in range(5)]
    rows += [(7, None, article), (7, "s7", generate_text("long", 50_000)), *rows[:2]]
    rows_with_footer = [
        (doc_id, source, f"{text}\n{FOOTER}") for doc_id, source, text in rows
    ]
    edge_case_rows = [(None, None, text) for text in EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows_with_footer + edge_case_rows),
        "whole",
        "rest",
        "original",
    )
    cleaned_df = remove_boilerplate(docs_df.repartition(3), spare_copies=True)
    assert_rows_equal(
        cleaned_df.select("doc_id", "source", "text"), rows + edge_case_rows
    )
    assert preserves_conflicting_columns(cleaned_df)
