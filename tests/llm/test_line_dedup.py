"""Tests for removing boilerplate lines that appear on many sites."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallymill.llm import line_dedup, queries
from tallymill.llm.line_dedup import remove_boilerplate
from tallymill.operators import joins
from tests.helpers import assert_matches_sql, assert_rows_equal, create_df
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_removes_lines_that_reach_min_sites(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    cases = [
        ((1, "a", "menu\nown\n\ntwice\nmenu"), ("own\n\ntwice", 5, 2)),
        ((1, "a", "menu\nown\n\ntwice\nmenu"), ("own\n\ntwice", 5, 2)),
        ((1, "a", "own\nmenu"), ("own", 2, 1)),
        ((2, "b", " menu\r\n\ntwice\r\nMenu\n"), ("\ntwice\r\nMenu\n", 5, 1)),
        ((3, "c", "menu"), ("", 1, 1)),
        ((None, None, "twice\nmenu"), ("twice", 2, 1)),
        ((4, "c", ""), ("", 1, 0)),
        ((5, "c", None), (None, 0, 0)),
        ((6, "c", "menu\nkeep\n" * 50_000), ("keep\n" * 50_000, 100_001, 50_000)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [row for row, _ in cases]), "n_lines"
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert_rows_equal(
        cleaned.select("text", "n_lines", "n_removed_lines"),
        [expected for _, expected in cases],
    )
    assert preserves_conflicting_columns(cleaned)


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [20, *range(290, 311), 700]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(700)
    ]
    cleaned = remove_boilerplate(
        documents(spark, texts, source=str), min_sites=300, precision=7
    )
    assert collect_sorted_by_id(cleaned, "text")[0] == "\n".join(
        f"on {n} sites" for n in site_counts if n < 300
    )


def test_matches_reference_on_random_texts(spark):
    rng = random.Random(0)
    sites_by_line = defaultdict(set)
    lines = [f"{pad}line {n}{pad}" for n in range(60) for pad in ("", " ", "\t\r")] + [
        "",
        " ",
    ]
    rows = [
        (
            n,
            rng.choice([None, *"aaaaabcdefgh"]),
            "\n".join(rng.choices(lines, k=rng.randrange(6))),
        )
        for n in range(150)
    ]
    for _, site, text in rows:
        for line in text.split("\n"):
            sites_by_line[line.strip()] |= {site} if site and line.strip() else set()
    expected_lines = (
        [line for line in text.split("\n") if len(sites_by_line[line.strip()]) < 4]
        for *_, text in rows
    )
    assert collect_sorted_by_id(
        remove_boilerplate(create_df(spark, DOCUMENTS_SCHEMA, rows)), "text"
    ) == list(map("\n".join, expected_lines))


def test_hot_key_near_threshold_is_spread_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    original_join = line_dedup.join_spread
    max_partition_sizes = []

    def join_spy(*args):
        partition_sizes = original_join(*args).groupBy(F.spark_partition_id()).count()
        max_partition_sizes.append(partition_sizes.agg(F.max("count")).first()[0])
        return original_join(*args)

    monkeypatch.setattr(line_dedup, "join_spread", join_spy)
    text_expr = "concat('a', id, '\\nfooter\\nb', id) AS text"
    docs = spark.range(9_000).selectExpr("id AS doc_id", "id % 4 AS source", text_expr)
    assert remove_boilerplate(docs).where("n_removed_lines = 1").count() == 9_000
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 9_000 / 2


def test_min_sites_defaults_to_four(spark):
    texts = [*["on three sites\nAll rights reserved."] * 3, "own\nAll rights reserved."]
    cleaned = remove_boilerplate(documents(spark, texts, source=str))
    assert collect_sorted_by_id(cleaned, "text") == [*["on three sites"] * 3, "own"]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.texts_without_boilerplate(spark, medium_dir)
    assert_matches_sql(result, queries.TEXTS_WITHOUT_BOILERPLATE_SQL, medium_dir)
    assert not result.where("n_removed_lines > 0").isEmpty()
