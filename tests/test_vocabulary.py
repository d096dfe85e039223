"""Tests that top tokens per file are exact and task size stays bounded as the input grows."""

import re
from collections import Counter, defaultdict

import pytest

from tallymill.operators import vocabulary
from tests.helpers import assert_rows_equal, create_df, get_physical_plan

LINES_SCHEMA = "file_path string, line_no bigint, line_text string"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(vocabulary, "TASK_BYTES", 50_000)


def reference_top_tokens(lines, n):
    counts_by_file = defaultdict(Counter)
    for path, _, text in set(lines):
        counts_by_file[path].update(token for token in (text or "").split(" ") if token)
    return [
        (path, rank, token, counts[token])
        for path, counts in counts_by_file.items()
        for rank, token in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:n], start=1
        )
    ]


@pytest.mark.parametrize(
    "lines_per_file, n_shuffles",
    [(1, 1), (10**6, 3)],
    ids=["small files", "one large file"],
)
def test_shuffle_partitions_scale_with_token_count(spark, lines_per_file, n_shuffles):
    def get_partition_count(n_words):
        lines = [
            (
                f"/{n // lines_per_file}",
                n,
                " ".join(f"w{n * i % 97}" for i in range(n_words)),
            )
            for n in range(20 * spark.sparkContext.defaultParallelism)
        ]
        result_df = vocabulary.top_tokens(create_df(spark, LINES_SCHEMA, lines), 3)
        partition_counts = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(result_df)
        )
        assert_rows_equal(result_df, reference_top_tokens(lines, 3))
        return sorted(map(int, partition_counts))[-n_shuffles]

    assert get_partition_count(n_words=150) >= 3 * get_partition_count(n_words=40)


def test_top_tokens_deduplicates_lines_for_any_file_size(spark):
    long_lines = [
        ("/long", n, " ".join([f"own{n}"] * 300 + ["all"] * 100)) for n in range(8)
    ]
    short_lines = [(None, n, f"a b{n % 7}  é") for n in range(1_000)]
    duplicate_lines = [("/flood", 0, "x y x")] * 2_000
    small_file_lines = [
        ("/s", 0, "b a"),
        ("/s", None, "b"),
        ("/s", None, "c"),
        ("/s", 1, None),
        ("/e", 0, ""),
    ]
    lines = (long_lines + short_lines + small_file_lines) * 2 + duplicate_lines
    assert_rows_equal(
        vocabulary.top_tokens(create_df(spark, LINES_SCHEMA, lines), 3),
        reference_top_tokens(lines, 3),
    )
