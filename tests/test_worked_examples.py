"""Test queries on a small synthetic dataset against hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tallymill.cli import QUERIES
from tests import awkward_data
from tests.helpers import assert_rows_equal

NOON = datetime(2025, 3, 1, 12)
NO_GUITAR = (None, None, None, None)
INBOX_OPS = "line start line line stop line get_offset resume get_offset".split()

TABLES = {
    "text_files": [(1, "/d/a", NOON, "a . b\r\n\n"), (2, "/d/e/b", NOON, "b b")],
    "line_tasks": [
        ("/f", 0, 5, "a b", NOON),
        ("/f", 1, 5, "c . d", NOON),
        ("/f", 1, 5, "c . d", NOON),
        ("/f", 3, 5, "  ", NOON),
    ],
    "count_commands": [
        (1, None, "resume", None, None),
        (2, None, "start", "/f", 1),
        (3, None, "stop", None, None),
        (4, None, "start", "/none", -1),
    ],
    "count_inbox": [
        (seq, None, 7, op, "/f", 1, "a b") for seq, op in enumerate(INBOX_OPS)
    ],
    "guitars": [(4, "Oak", "One", 0)],
    "guitar_commands": [
        (1, None, "find", 4, *NO_GUITAR),
        (2, None, "adjust", 4, None, None, 2, None),
        (3, None, "create", None, "Elm", "Two", 1, None),
        (4, None, "adjust", 5, None, None, -1, None),
        (5, None, "find", 5, *NO_GUITAR),
    ],
    "players": [("ann", "Elf", 1), ("bob", "Orc", 2)],
    "player_commands": [
        (1, None, "upsert", "ann", "Orc", 3),
        (2, None, "delete", "bob", None, None),
        (3, None, "upsert", "cy", "Elf", 4),
    ],
    "pager_events": [(8, "till-gateway", "slow", NOON), (5, None, None, NOON)],
    "pager_roster": [(3, "ada")],
    "pager_contacts": [("ada", "ada@example.com")],
}

EXPECTED = {
    "numbered_lines": (
        "file_id line_no line_text",
        [(1, 0, "a . b"), (1, 1, ""), (2, 0, "b b")],
    ),
    "words_per_line": ("line_no n_words", [(0, 2), (1, 3), (3, 0)]),
    "words_per_folder": (
        "folder n_lines total_words",
        [("/", 3, 6), ("/d/", 3, 6), ("/d/e/", 1, 2)],
    ),
    "word_frequencies": ("*", [("a", 1, 1), (".", 1, 1), ("b", 3, 2)]),
    "running_words_per_file": (
        "*",
        [("/f", 0, 1, 2), ("/f", 1, 2, 5), ("/f", 3, 3, 5)],
    ),
    "missing_line_ranges": ("*", [("/f", 2, 2, 1), ("/f", 4, 5, 2)]),
    "safe_resume_offsets": ("*", [("/f", 2, 5, 1)]),
    "word_count_from_offsets": (
        "*",
        [(2, "/f", 1, True, 2, 3), (4, "/none", 0, False, 0, 0)],
    ),
    "count_inbox_offsets": (
        "*",
        [(6, 7, "/f", False, 2, 1, 2), (8, 7, "/f", True, 3, 2, 4)],
    ),
    "count_job_states": (
        "seq is_active current_file",
        [(1, True, None), (2, True, "/f"), (3, False, "/f"), (4, True, "/none")],
    ),
    "guitar_bulk_lookup": ("seq found quantity", [(1, True, 0), (5, False, None)]),
    "guitar_insert": ("*", [(4, "Oak", "One", 0, None), (5, "Elm", "Two", 1, 3)]),
    "guitar_add_quantity": ("*", [(4, "Oak", "One", 2)]),
    "guitar_stock_by_make": ("*", [("Oak", 1, 1, 0, 0, 2), ("Elm", 1, 0, 1, 0, 0)]),
    "guitar_stockout_spells": ("*", [(4, 1, None, 2, 1), (5, 1, 4, None, 1)]),
    "guitar_history": (
        "guitar_id quantity from_seq to_seq",
        [(4, 0, None, 2), (4, 2, 2, None), (5, 1, 3, 4), (5, 0, 4, None)],
    ),
    "player_upsert": ("*", [("ann", "Orc", 3), ("bob", "Orc", 2), ("cy", "Elf", 4)]),
    "player_delete": ("*", [("ann", "Elf", 1)]),
    "players_sorted_desc": ("sort_no nickname", [(0, "bob"), (1, "ann")]),
    "player_net_changes": (
        "nickname change_kind",
        [("ann", "changed"), ("bob", "removed"), ("cy", "added")],
    ),
    "player_list_members": (
        "listing nickname from_seq to_seq",
        [
            *((listing, "ann", None, 1) for listing in ("all", "class:Elf")),
            *((listing, "ann", 1, None) for listing in ("all", "class:Orc")),
            *((listing, "bob", None, 2) for listing in ("all", "class:Orc")),
            *((listing, "cy", 3, None) for listing in ("all", "class:Elf")),
        ],
    ),
    "pager_concurrent_lookup": (
        "*",
        [(0, 5, "ada@example.com"), (1, 8, "ada@example.com")],
    ),
    "pager_engineer_load": ("*", [("ada", date(2025, 3, 1), 2, 1, True)]),
    "pager_application_pages": (
        "page_text",
        [
            (
                "email:ada@example.com event: PagerEvent(till-gateway,slow,2025-03-01 12:00:00)",
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return awkward_data.write_tables(tmp_path_factory.mktemp("example"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    columns, expected_rows = EXPECTED[name]
    assert_rows_equal(
        QUERIES[name](spark, example_dir).select(columns.split()), expected_rows
    )
