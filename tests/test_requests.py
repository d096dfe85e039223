"""Tests for request log decoding, replay and responses against the reference implementation."""

import json

import pytest

from tallymill.jobs import records as record_jobs
from tallymill.jobs import stores as store_jobs
from tallymill.jobs import word_count
from tallymill.plans import requests
from tallymill.sinks.tables import read_published
from tallymill.sources.tables import table_path
from tests import by_hand
from tests.helpers import assert_rows_equal, append_parquet_file, records


def decoded(data_dir, service):
    return by_hand.decode_requests(records(data_dir, "api_requests"), service)


def test_decodes_guitar_requests(spark, data_dir):
    expected = [
        tuple(vars(command).values()) for command in decoded(data_dir, "guitar")
    ]
    assert_rows_equal(requests.decode_guitar_requests(spark, data_dir), expected)


def test_decodes_player_requests(spark, data_dir):
    expected = [
        tuple(vars(command).values()) for command in decoded(data_dir, "player")
    ]
    assert_rows_equal(requests.decode_player_requests(spark, data_dir), expected)


def test_decodes_item_requests(spark, data_dir):
    commands = decoded(data_dir, "item")
    expected = [(c.seq, c.outcome, c.number1, c.number2, c.item_id) for c in commands]
    assert_rows_equal(requests.decode_item_requests(spark, data_dir), expected)


def test_ingests_posted_guitars(spark, data_dir):
    expected = [
        (request.seq, *by_hand.parse_json_body(request.body, by_hand.GUITAR_FIELDS))
        for request in records(data_dir, "api_requests")
        if request.http_method == "POST" and request.uri.split("?")[0] == "/api/guitar"
    ]
    assert_rows_equal(requests.guitar_json_ingest(spark, data_dir), expected)


def test_ingests_posted_players(spark, data_dir):
    expected = [
        (request.seq, *by_hand.parse_json_body(request.body, by_hand.PLAYER_FIELDS))
        for request in records(data_dir, "api_requests")
        if request.http_method == "POST" and request.uri.startswith("/api/player")
    ]
    assert_rows_equal(requests.player_json_ingest(spark, data_dir), expected)


def test_guitar_store_applies_valid_requests(spark, data_dir):
    store = by_hand.Store(records(data_dir, "guitars"))
    for command in decoded(data_dir, "guitar"):
        store.obey(command)
    assert_rows_equal(
        requests.guitar_store_from_requests(spark, data_dir), store.rows()
    )


def test_registry_applies_valid_requests(spark, data_dir):
    registry = by_hand.Registry(records(data_dir, "players"))
    for command in decoded(data_dir, "player"):
        registry.obey(command)
    assert_rows_equal(
        requests.player_registry_from_requests(spark, data_dir), registry.rows()
    )


def expected_responses(data_dir):
    """Return the expected (status, body) by request seq. A listing's body is a list of records."""
    responses = {
        request.seq: (404, None) for request in records(data_dir, "api_requests")
    }
    for request in records(data_dir, "api_requests"):
        route = f"{request.http_method} {request.uri.split('?')[0]}"
        if route == "GET /api/test/get_offset":
            responses[request.seq] = (200, {"value": 0})
        for action in (
            "start_process",
            "stop_process",
            "resume_process",
            "check",
            "hello",
        ):
            if route == f"GET /api/test/{action}":
                responses[request.seq] = (200, None)

    store = by_hand.Store(records(data_dir, "guitars"))
    registry = by_hand.Registry(records(data_dir, "players"))
    for service, state in (("guitar", store), ("player", registry), ("item", None)):
        for command in decoded(data_dir, service):
            if command.outcome == "ok":
                responses[command.seq] = expected_response(
                    command, state and state.obey(command)
                )
            elif command.outcome == "bad_request":
                responses[command.seq] = (400, None)
    return responses


def expected_response(command, reply):
    match command.op:
        case "find":
            return (
                (200, dict(zip(by_hand.GUITAR_FIELDS, reply[1])))
                if reply[1]
                else (404, None)
            )
        case "get":
            return 200, reply and dict(zip(by_hand.PLAYER_FIELDS, reply))
        case "list_all" | "list_stock" | "list_class":
            return 200, reply
        case "echo_numbers":
            return 200, {"number1": command.number1, "number2": command.number2}
        case "echo_id":
            return 200, {"id": command.item_id}
    return 200, None


def replay(spark, data_dir, output_path, count_path=None):
    input_paths = [
        table_path(data_dir, name) for name in ("api_requests", "guitars", "players")
    ]
    return store_jobs.replay_responses(
        spark, *input_paths, str(output_path), count_path
    )


def test_replay_returns_all_responses_and_listing_records(spark, data_dir, tmp_path):
    expected = expected_responses(data_dir)
    rows = replay(spark, data_dir, tmp_path).collect()
    responses = [row for row in rows if row.row_label == "response"]
    entries = [
        (row, tuple(json.loads(row.body).values()))
        for row in rows
        if row.row_label != "response"
    ]
    assert sorted(row.seq for row in responses) == sorted(expected)
    for seq, _, last_seq, status, body, listing in responses:
        expected_status, expected_body = expected[seq]
        assert (last_seq, status) == (seq, expected_status)
        if isinstance(expected_body, list):
            actual = [
                v
                for r, v in entries
                if r.listing == listing and r.seq <= seq <= r.last_seq
            ]
            assert body is None and sorted(actual) == sorted(expected_body)
        else:
            assert (body and json.loads(body)) == expected_body


def test_replays_responses_for_small_log(spark, tmp_path, capsys):
    # Synthetic requests.
    uris = [
        "/api/guitar",
        "/api/guitar",
        "/api/player",
        "/api/test/get_offset",
        "/nowhere",
    ]
    log = [(seq, None, "GET", uri, None) for seq, uri in enumerate(uris)]
    append_parquet_file(tmp_path / "api_requests.parquet", "api_requests", log)
    append_parquet_file(
        tmp_path / "guitars.parquet",
        "guitars",
        [(7, "Elm", "1", 0), (8, "Elm", "1", 0)],
    )
    append_parquet_file(tmp_path / "players.parquet", "players", [("b", "Orc", 2)])
    guitar_json = '{"make":"Elm","model":"1","quantity":0}'
    assert_rows_equal(
        requests.api_response_replay(spark, str(tmp_path)),
        [
            *((seq, "response", seq, 200, None) for seq in range(3)),
            (3, "response", 3, 200, '{"value":0}'),
            (4, "response", 4, 404, None),
            (0, "record:7", 1, 200, guitar_json),
            (0, "record:8", 1, 200, guitar_json),
            (
                2,
                "record:b",
                2,
                200,
                '{"nickname":"b","characterClass":"Orc","level":2}',
            ),
        ],
    )

    (tmp_path / "text").write_text("a\nb\nc\n")
    word_count.count_file(spark, f"{tmp_path}/text", f"{tmp_path}/count", stop_offset=2)
    responses_df = replay(spark, tmp_path, tmp_path / "out", f"{tmp_path}/count")
    assert responses_df.where("seq = 3").first().body == '{"value":2}'
    store_jobs.print_listing(spark, f"{tmp_path}/out", 1)
    assert json.loads(capsys.readouterr().out) == [json.loads(guitar_json)] * 2
    with pytest.raises(LookupError):
        store_jobs.read_listing(spark, f"{tmp_path}/out", 3)


# Synthetic requests, some intentionally invalid.
WRITE_REQUESTS = [
    (1, None, "POST", "/api/guitar", '{\n "make": "Oak",\n "model": "914"\n}'),
    (2, None, "POST", "/api/guitar", '{"make": "Oak", "model": 914}'),
    (2, None, "POST", "/api/guitar", '{"make": "Oak", "model": 914}'),
    (3, None, "POST", "/api/guitar/inventory?id=8&quantity=2", None),
    (4, None, "POST", "/api/guitar/inventory?id=8&quantity=two", None),
    (5, None, "GET", "/api/guitar?id=eight", None),
    (
        6,
        None,
        "POST",
        "/api/player",
        '{"nickname": "a", "characterClass": "Elf", "level": 1}',
    ),
    (7, None, "DELETE", "/api/player", '{"nickname": "a"}'),
]


def test_guitar_store_quarantines_invalid_writes_and_preserves_input(spark, tmp_path):
    log_path = append_parquet_file(tmp_path / "log", "api_requests", WRITE_REQUESTS)
    guitars_path = append_parquet_file(
        tmp_path / "stored", "guitars", [(7, "Elm", "1", 0)]
    )
    for _ in range(2):
        result_df = store_jobs.run_guitar_store(
            spark, log_path, guitars_path, f"{tmp_path}/out"
        )
        assert_rows_equal(result_df, [(7, "Elm", "1", 0), (8, "Oak", "914", 2)])
    assert_rows_equal(spark.read.parquet(guitars_path), [(7, "Elm", "1", 0)])
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/out/quarantine"),
        [(*WRITE_REQUESTS[1], "wrong_type"), (*WRITE_REQUESTS[4], "bad_quantity")],
    )


def test_registry_quarantines_invalid_writes_and_accepts_previous_output(
    spark, tmp_path
):
    log_path = append_parquet_file(tmp_path / "log", "api_requests", WRITE_REQUESTS)
    players_path = append_parquet_file(
        tmp_path / "stored", "players", [("b", "Orc", 2)]
    )
    out_dir = f"{tmp_path}/out"
    store_jobs.run_player_registry(spark, log_path, players_path, out_dir)
    result_df = store_jobs.run_player_registry(
        spark, log_path, f"{out_dir}/registry", out_dir
    )
    assert_rows_equal(result_df, [("a", "Elf", 1), ("b", "Orc", 2)])
    assert_rows_equal(
        read_published(spark, f"{out_dir}/quarantine"),
        [(*WRITE_REQUESTS[7], "missing_field")],
    )


def test_ingest_keeps_rejected_bodies_unchanged(spark, tmp_path):
    log_path = append_parquet_file(tmp_path / "log", "api_requests", WRITE_REQUESTS)
    assert_rows_equal(
        record_jobs.ingest_posts(spark, "guitar", log_path, f"{tmp_path}/out"),
        [
            (1, None, "Oak", "914", 0, None, "accepted"),
            (2, WRITE_REQUESTS[1][-1], None, None, None, "wrong_type", "quarantined"),
        ],
    )


def test_bodies_exceeding_parser_limits_are_quarantined_as_malformed(spark, tmp_path):
    extras = ["[" * 900 + "]" * 900, "1" * 900, "[" * 1_100 + "]" * 1_100, "1" * 1_100]
    bodies = [f'{{"make": "Oak", "model": "1", "extra": {extra}}}' for extra in extras]
    posts = [
        (seq, None, "POST", "/api/guitar", body) for seq, body in enumerate(bodies)
    ]
    log_path = append_parquet_file(tmp_path / "log", "api_requests", posts)
    ingested_df = record_jobs.ingest_posts(spark, "guitar", log_path, f"{tmp_path}/out")
    reasons = [None, None, "malformed", "malformed"]
    assert_rows_equal(
        ingested_df.select("seq", "reject_reason"), list(enumerate(reasons))
    )
