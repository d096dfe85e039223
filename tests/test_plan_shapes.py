"""Tests for the physical plan properties that let jobs scale to large inputs."""

import re

import pytest

from tallymill.operators import joins, slicing
from tallymill.operators.elements import take_first
from tallymill.operators.progress import count_from_offsets
from tallymill.operators.running import assign_ids
from tallymill.plans import (
    elements,
    guitars,
    paging,
    players,
    progress,
    requests,
    word_counts,
)
from tallymill.plans.text_statistics import top_words_per_file, word_frequencies
from tallymill.sources.tables import load_table
from tests.helpers import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small_by_default(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize(
    "query, condition",
    [
        (players.player_by_nickname, "EqualTo(nickname,grumble_newt77)"),
        (players.players_by_class, "EqualTo(character_class,Mossguard)"),
        (guitars.guitar_stock_lists, "GreaterThanOrEqual(quantity,0)"),
        (guitars.guitar_bulk_lookup, "EqualTo(op,find)"),
        (paging.pager_application_pages, "EqualTo(application,till-gateway)"),
        (requests.decode_item_requests, "StringStartsWith(uri,/api/item)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, query, condition):
    pushed_filters = re.findall(
        r"PushedFilters: (.*), ReadSchema", get_physical_plan(query(spark, small_dir))
    )
    assert any(condition in filters for filters in pushed_filters)


@pytest.mark.parametrize(
    "query, column",
    [
        (requests.decode_item_requests, "body"),
        (paging.pager_engineer_load, "description"),
        (elements.fold_sums, "payload"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, column):
    assert column not in get_physical_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (word_counts.numbered_lines, 0),
        (word_counts.words_per_file, 0),
        (word_counts.total_words, 1),
        (word_counts.words_per_line, 1),
        (word_frequencies, 1),
        (requests.decode_player_requests, 1),
    ],
)
def test_shuffles_match_expected_count_and_exclude_raw_text(
    spark, small_dir, query, n_shuffles
):
    shuffles = re.findall(r"Exchange .*", get_physical_plan(query(spark, small_dir)))
    assert len(shuffles) == n_shuffles
    assert not any("text#" in shuffle or "body#" in shuffle for shuffle in shuffles)


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir):
    first_rows_df = take_first(
        load_table(spark, awkward_dir, "stream_elements"), 5, "seq", "stream_name"
    )
    for result_df in (first_rows_df, top_words_per_file(spark, awkward_dir)):
        assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(result_df))


@pytest.mark.parametrize(
    "query",
    [
        progress.progress_marks,
        progress.running_words_per_file,
        progress.count_job_states,
        elements.sort_elements_desc,
        guitars.guitar_stock_by_make,
        guitars.guitar_command_replies,
        players.player_lookup_replies,
    ],
)
def test_ordered_queries_partition_by_slice_and_run_in_jvm(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert re.search(r"Exchange hashpartitioning\(.*_slice", plan)
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "query",
    [
        requests.decode_guitar_requests,
        requests.decode_player_requests,
        elements.reply_by_type,
    ],
)
def test_json_is_parsed_once(spark, small_dir, query):
    assert get_physical_plan(query(spark, small_dir)).count("from_json(") == 1


def test_running_totals_scan_input_once(spark, small_dir):
    result_df = progress.running_words_per_file(spark, small_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_roster_is_broadcast_only_below_threshold(spark, small_dir, monkeypatch):
    assert "SortMergeJoin" not in get_physical_plan(
        paging.pager_seeded_assignment(spark, small_dir)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_physical_plan(
        paging.pager_seeded_assignment(spark, small_dir)
    )


def test_progress_marks_shuffles_files_before_exploding_lines(spark, small_dir):
    plan = get_physical_plan(progress.progress_marks(spark, small_dir))
    plan_nodes = re.findall(r"Generate posexplode|Exchange \w+", plan)
    assert plan_nodes[:2] == ["Generate posexplode", "Exchange hashpartitioning"]


def test_unrequested_files_are_filtered_by_broadcast_semi_join(spark, small_dir):
    tables = (
        load_table(spark, small_dir, name) for name in ("count_commands", "line_tasks")
    )
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", get_physical_plan(count_from_offsets(*tables))
    )


def test_partition_count_exceeds_session_default_for_large_table(spark, monkeypatch):
    monkeypatch.setattr(slicing, "TARGET_SLICE_ROWS", 50)
    df = spark.range(1_000)
    numbered_df = assign_ids(df, slicing.Slices.sample(df, "id"), "place")
    assert re.search(
        r"hashpartitioning\(_slice#\d+, 20\)", get_physical_plan(numbered_df)
    )
    assert numbered_df.where("id != place").isEmpty()
