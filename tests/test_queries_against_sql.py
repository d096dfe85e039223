"""Tests that each query matches its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.plans import (
    elements,
    guitars,
    paging,
    players,
    progress,
    requests,
    single_file,
    text_statistics,
    word_counts,
)
from tallymill.workspace import scratch_scope
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    word_counts.word_count_files: word_counts.WORD_TOTAL_SQL,
    word_counts.sentence_word_count_files: word_counts.SENTENCE_TOTAL_SQL,
    word_counts.total_words: word_counts.DOCUMENT_TOTAL_SQL,
    word_counts.document_word_count: word_counts.DOCUMENT_WORD_COUNT_SQL,
    word_counts.numbered_lines: word_counts.NUMBERED_LINES_SQL,
    word_counts.words_per_line: word_counts.WORDS_PER_LINE_SQL,
    word_counts.split_sentences: word_counts.SPLIT_SENTENCES_SQL,
    word_counts.words_per_file: word_counts.WORDS_PER_FILE_SQL,
    word_counts.words_per_folder: word_counts.WORDS_PER_FOLDER_SQL,
    word_counts.line_sentence_gaps: word_counts.LINE_SENTENCE_GAPS_SQL,
    word_counts.recount_changed_files: word_counts.PATH_TOTALS_SQL,
    word_counts.stream_word_total: word_counts.TASK_TOTAL_SQL,
    word_counts.stream_file_completion: word_counts.FILE_COMPLETION_SQL,
    word_counts.stream_hourly_words: word_counts.HOURLY_WORDS_SQL,
    progress.resumable_word_count: word_counts.WORD_TOTAL_SQL,
    progress.word_count_offset_report: progress.OFFSET_REPORT_SQL,
    progress.word_count_from_offsets: progress.COUNTS_FROM_OFFSETS_SQL,
    progress.word_count_live_control: progress.COUNTER_REPLIES_SQL,
    progress.count_inbox_offsets: progress.INBOX_OFFSETS_SQL,
    progress.count_job_states: progress.JOB_STATES_SQL,
    progress.word_count_in_rounds: progress.SAVED_PROGRESS_SQL,
    progress.progress_marks: progress.PROGRESS_MARKS_SQL,
    progress.running_words_per_file: progress.RUNNING_WORDS_SQL,
    progress.skip_corpus_lines: progress.REMAINING_LINES_SQL,
    progress.missing_line_ranges: progress.MISSING_RANGES_SQL,
    progress.safe_resume_offsets: progress.RESUME_OFFSETS_SQL,
    single_file.word_count_single_file: single_file.FILE_STAGES_SQL,
    single_file.text_file_line_index: single_file.LINE_INDEX_SQL,
    text_statistics.word_frequencies: text_statistics.WORD_FREQUENCIES_SQL,
    text_statistics.top_words_per_file: text_statistics.TOP_WORDS_SQL,
    elements.integer_range_source: elements.INTEGER_RANGE_SQL,
    elements.counter_source: elements.COUNTER_SQL,
    elements.increment_to_sink: elements.INCREMENTED_SQL,
    elements.acknowledged_sink: elements.DELIVERED_SQL,
    elements.double_and_take: elements.DOUBLE_AND_TAKE_SQL,
    elements.fold_sums: elements.FOLD_SUMS_SQL,
    elements.reduce_sums: elements.REDUCE_SUMS_SQL,
    elements.first_and_last_elements: elements.FIRST_AND_LAST_SQL,
    elements.label_by_value: elements.LABELS_SQL,
    elements.sort_elements_desc: elements.SORTED_ELEMENTS_SQL,
    requests.decode_control_requests: requests.CONTROL_COMMANDS_SQL,
    requests.stream_request_fanout: requests.ROUTED_REQUESTS_SQL,
    guitars.guitar_list: guitars.GUITAR_LIST_SQL,
    guitars.guitar_stock_lists: guitars.STOCK_LISTS_SQL,
    guitars.guitar_bulk_lookup: guitars.BULK_LOOKUP_SQL,
    guitars.guitar_insert: guitars.INVENTORY_AFTER_INSERTS_SQL,
    guitars.guitar_add_quantity: guitars.ADJUSTED_INVENTORY_SQL,
    guitars.stream_guitar_stock: guitars.STOCK_BALANCES_SQL,
    guitars.guitar_replay: guitars.REPLAYED_INVENTORY_SQL,
    guitars.stream_guitar_store: guitars.REPLAYED_INVENTORY_SQL,
    guitars.guitar_stock_by_make: guitars.STOCK_BY_MAKE_SQL,
    guitars.guitar_command_replies: guitars.COMMAND_REPLIES_SQL,
    guitars.guitar_list_sizes: guitars.LIST_SIZES_SQL,
    guitars.guitar_list_members: guitars.LIST_MEMBERS_SQL,
    guitars.guitar_lost_adjustments: guitars.UNAPPLIED_ADJUSTMENTS_SQL,
    guitars.guitar_stockout_spells: guitars.STOCKOUT_INTERVALS_SQL,
    guitars.guitar_history: guitars.GUITAR_HISTORY_SQL,
    players.player_by_nickname: players.PLAYER_BY_NICKNAME_SQL,
    players.players_by_class: players.PLAYERS_BY_CLASS_SQL,
    players.players_sorted_desc: players.SORTED_PLAYERS_SQL,
    players.player_upsert: players.MERGED_REGISTRY_SQL,
    players.player_delete: players.REMAINING_PLAYERS_SQL,
    players.player_replay: players.REPLAYED_REGISTRY_SQL,
    players.stream_player_registry: players.LIVE_REGISTRY_SQL,
    players.player_lookup_replies: players.LOOKUP_REPLIES_SQL,
    players.player_list_sizes: players.LIST_SIZES_SQL,
    players.player_list_members: players.LIST_MEMBERS_SQL,
    players.player_history: players.PLAYER_HISTORY_SQL,
    players.player_net_changes: players.NET_CHANGES_SQL,
    paging.pager_notifications: paging.NOTIFICATIONS_SQL,
    paging.pager_seeded_assignment: paging.ASSIGNMENT_SQL,
    paging.pager_application_pages: paging.PAGE_TEXTS_SQL,
    paging.pager_concurrent_lookup: paging.ADDRESS_REPLIES_SQL,
    paging.pager_service_stream: paging.SERVICE_NOTIFICATIONS_SQL,
    paging.pager_engineer_load: paging.ENGINEER_LOAD_SQL,
    paging.stream_pager_bursts: paging.BURSTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, query):
    def check_dataset(data_dir):
        with scratch_scope():
            assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    # These small jobs spend most of their time waiting, so check the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [small_dir, awkward_dir, empty_dir]))


@pytest.mark.parametrize(
    "query",
    [
        word_counts.stream_hourly_words,
        progress.word_count_offset_report,
        paging.pager_application_pages,
        paging.pager_engineer_load,
        paging.stream_pager_bursts,
    ],
)
def test_timestamps_are_independent_of_session_time_zone(
    spark, awkward_dir, configure, query
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
