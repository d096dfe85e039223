"""Tests for replaying typed commands, checked against sequential in-memory reference stores."""

import json
from operator import attrgetter
from pathlib import Path

from tallymill.jobs import records as record_jobs
from tallymill.operators import keyed, timelines
from tallymill.plans import guitars, players
from tallymill.sinks.tables import VersionedTable
from tallymill.sources.tables import load_table, table_path
from tallymill.stores import inventory, registry
from tests import by_hand
from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    create_df,
    records,
    to_tuples,
)


def read_sorted_log(data_dir, table_name):
    return sorted(records(data_dir, table_name), key=attrgetter("seq"))


def test_replays_small_inventory_log(spark):
    log_df = create_df(
        spark,
        "seq bigint, op string, guitar_id bigint, make string, model string, quantity int",
        [
            (0, "create", None, "Oak", "One", 0),
            (1, "adjust", 1, None, None, 7),
            (2, "create", None, "Elm", "Two", None),
            (3, "create", 99, "Elm", "Two", 0),
            (4, "adjust", 0, None, None, 3),
            (5, "adjust", 2, None, None, -1),
        ],
    )
    empty_df = create_df(spark, "guitars", [])
    replayed_df = inventory.replay_inventory(empty_df, log_df)
    assert_rows_equal(
        replayed_df, [(0, "Oak", "One", 3), (1, "Elm", "Two", 0), (2, "Elm", "Two", -1)]
    )
    assert_rows_equal(
        inventory.filter_stock(replayed_df, True), [(0, "Oak", "One", 3, True)]
    )
    assert_rows_equal(
        inventory.filter_stock(replayed_df, False), [(1, "Elm", "Two", 0, False)]
    )
    assert_rows_equal(
        inventory.find_unapplied_adjustments(empty_df, log_df), [(1, 1, 7, "too_early")]
    )


def test_replays_small_registry_log(spark):
    log_df = create_df(
        spark,
        "seq bigint, op string, nickname string, character_class string, player_level bigint",
        [
            (0, "upsert", "A", "AA", 1),
            (1, "upsert", "B", "BB", 2),
            (2, "upsert", "A", "CC", 9),
            (3, "delete", "B", "ZZ", 0),
            (4, "delete", "a", "CC", 9),
            (5, "upsert", "B", "DD", 4),
        ],
    )
    empty_df = create_df(spark, "players", [])
    assert_rows_equal(
        registry.replay_registry(empty_df, log_df),
        [("A", "CC", 9, 2), ("B", "DD", 4, 5)],
    )
    assert_rows_equal(
        timelines.build_version_history(
            registry.timeline(empty_df, log_df), "nickname"
        ),
        [
            ("A", 1, "AA", 1, 0, 2),
            ("A", 2, "CC", 9, 2, None),
            ("B", 1, "BB", 2, 1, 3),
            ("B", 2, "DD", 4, 5, None),
        ],
    )


def test_guitar_replies_and_listings(spark, awkward_dir):
    store = by_hand.Store(records(awkward_dir, "guitars"))
    replies = []
    sizes = []
    for command in read_sorted_log(awkward_dir, "guitar_commands"):
        match store.obey(command):
            case list(listing):
                sizes.append((command.seq, command.op, len(listing)))
            case guitar_id, guitar:
                record = guitar or (None, None, None)
                replies.append(
                    (command.seq, command.op, guitar_id, guitar is not None, *record)
                )
    assert_rows_equal(guitars.guitar_command_replies(spark, awkward_dir), replies)
    assert_rows_equal(guitars.guitar_list_sizes(spark, awkward_dir), sizes)
    assert_rows_equal(guitars.guitar_replay(spark, awkward_dir), store.rows())


def test_player_replies_and_listings(spark, awkward_dir):
    store = by_hand.Registry(records(awkward_dir, "players"))
    replies = []
    sizes = []
    for command in read_sorted_log(awkward_dir, "player_commands"):
        reply = store.obey(command)
        if isinstance(reply, list):
            sizes.append((command.seq, command.op, len(reply)))
        elif command.op == "get":
            fields = reply[1:] if reply else (None, None)
            replies.append((command.seq, command.nickname, reply is not None, *fields))
    assert_rows_equal(players.player_lookup_replies(spark, awkward_dir), replies)
    assert_rows_equal(players.player_list_sizes(spark, awkward_dir), sizes)
    assert_rows_equal(
        players.player_replay(spark, awkward_dir).drop("last_seq"), store.rows()
    )


def run_length_encode(replies):
    """Encode (listing, seq, records by key) replies as one row per run of an unchanged record."""
    closed_runs, open_runs = [], {}
    for listing, seq, records_by_key in replies:
        previous_runs = open_runs.get(listing, {})
        current_runs = {}
        for entry in records_by_key.items():
            first_seq, _, n_requests = previous_runs.pop(entry, (seq, None, 0))
            current_runs[entry] = first_seq, seq, n_requests + 1
        closed_runs.append((listing, previous_runs))
        open_runs[listing] = current_runs
    return [
        (listing, key, *run, *record)
        for listing, runs in [*closed_runs, *open_runs.items()]
        for (key, record), run in runs.items()
    ]


def test_guitar_listing_replies_match_reference(spark, data_dir):
    store = by_hand.Store(records(data_dir, "guitars"))
    replies = []
    for command in read_sorted_log(data_dir, "guitar_commands"):
        if isinstance(reply := store.obey(command), list):
            stock_filter = "in_stock" if command.in_stock else "out_of_stock"
            guitars_by_id = {
                key: guitar for key, guitar in store.guitars.items() if guitar in reply
            }
            replies.append(
                (
                    "all" if command.op == "list_all" else stock_filter,
                    command.seq,
                    guitars_by_id,
                )
            )
    assert_rows_equal(
        guitars.guitar_listing_replies(spark, data_dir), run_length_encode(replies)
    )


def test_player_listing_replies_match_reference(spark, data_dir):
    store = by_hand.Registry(records(data_dir, "players"))
    replies = []
    for command in read_sorted_log(data_dir, "player_commands"):
        if isinstance(reply := store.obey(command), list):
            listing = (
                "all"
                if command.op == "list_all"
                else f"class:{command.character_class}"
            )
            replies.append(
                (listing, command.seq, {player[0]: player[1:] for player in reply})
            )
    assert_rows_equal(
        players.player_listing_replies(spark, data_dir), run_length_encode(replies)
    )


def test_incremental_replay_matches_full_replay(spark, awkward_dir):
    initial_df = load_table(spark, awkward_dir, "guitars")
    log_df = load_table(spark, awkward_dir, "guitar_commands")
    split_seq = read_sorted_log(awkward_dir, "guitar_commands")[170].seq
    snapshot = to_tuples(
        inventory.replay_inventory(initial_df, log_df[log_df.seq < split_seq])
    )
    result_df = inventory.replay_inventory(
        create_df(spark, "guitars", snapshot), log_df[log_df.seq >= split_seq]
    )
    assert_rows_equal(
        result_df, to_tuples(inventory.replay_inventory(initial_df, log_df))
    )


def test_upsert_is_idempotent(spark, awkward_dir):
    upserts_df = registry.filter_upserts(
        load_table(spark, awkward_dir, "player_commands")
    )
    merged_df = keyed.upsert(
        load_table(spark, awkward_dir, "players"), upserts_df, "nickname", "seq"
    )
    assert_rows_equal(
        keyed.upsert(merged_df, upserts_df, "nickname", "seq"), to_tuples(merged_df)
    )


def test_player_lookups_filter_by_given_value(spark, awkward_dir):
    rows = by_hand.Registry(records(awkward_dir, "players")).rows()
    assert_rows_equal(players.player_by_nickname(spark, awkward_dir, "nobody"), [])
    assert_rows_equal(
        players.player_by_nickname(spark, awkward_dir, rows[1][0]), [rows[1]]
    )
    assert_rows_equal(
        players.players_by_class(spark, awkward_dir, ""), [p for p in rows if not p[1]]
    )


def test_json_export_round_trip(spark, data_dir):
    exports = [
        (guitars.guitar_json_export, by_hand.GUITAR_FIELDS, "guitars"),
        (players.player_json_export, by_hand.PLAYER_FIELDS, "players"),
    ]
    for export, fields, table_name in exports:
        exported_df = export(spark, data_dir)
        expected = [
            tuple(vars(row).values())[-3:] for row in records(data_dir, table_name)
        ]
        assert_rows_equal(exported_df.drop("record_json"), expected)
        for *values, record_json in to_tuples(exported_df):
            assert json.loads(record_json) == dict(zip(fields, values))


def test_player_export_is_partitioned_by_class(spark, awkward_dir, tmp_path):
    record_jobs.export_players(spark, table_path(awkward_dir, "players"), str(tmp_path))
    (export_dir,) = VersionedTable(spark, str(tmp_path)).folders()
    classes_by_folder = {}
    for part in Path(export_dir).glob("*/part-*"):
        part_classes = {
            json.loads(line)["characterClass"]
            for line in part.read_bytes().splitlines()
        }
        classes_by_folder.setdefault(part.parent.name.lower(), set()).update(
            part_classes
        )
    classes = {player.character_class for player in records(awkward_dir, "players")}
    assert sorted(map(list, classes_by_folder.values())) == sorted(
        [name] for name in classes
    )


def test_new_export_replaces_previous_export(spark, tmp_path):
    for model in ("old", "new"):
        guitars_path = append_parquet_file(
            tmp_path / model, "guitars", [(1, "Oak", model, 0)]
        )
        exported_df = record_jobs.export_guitars(spark, guitars_path, f"{tmp_path}/out")
    assert_rows_equal(exported_df.drop("record_json"), [("Oak", "new", 0)])
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/out", recursiveFileLookup=True),
        [("Oak", "new", 0)],
    )


def test_ingests_multiline_json_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.json").write_text('{\n  "make": "Oak",\n  "model": "914"\n}\n')
    (tmp_path / "in/bad.json").write_text('{\n  "make": "Oak"\n}\n')
    ingested_df = record_jobs.ingest_files(
        spark, "guitar", f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert_rows_equal(
        ingested_df.select("make", "model", "quantity", "reject_reason"),
        [("Oak", "914", 0, None), (None, None, None, "missing_field")],
    )
