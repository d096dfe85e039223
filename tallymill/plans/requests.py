"""Queries that decode, route, apply and replay the raw HTTP request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import records, stores
from tallymill.sources.feeds import feed
from tallymill.sources.tables import load_table, table_path
from tallymill.stores import requests
from tallymill.streaming.stores import RequestFanout
from tallymill.workspace import create_scratch_folder


def decode_guitar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each guitar store request into a typed command or an error type."""
    return _decode_requests(spark, data_dir, "guitar")


def decode_player_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each player registry request into a typed command or an error type."""
    return _decode_requests(spark, data_dir, "player")


def decode_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric path parameters or query string ID of each item request."""
    return _decode_requests(spark, data_dir, "item").drop("op")


def decode_control_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each request to the word counter's control routes into a command."""
    return _decode_requests(spark, data_dir, "control")


CONTROL_COMMANDS_SQL = """
SELECT DISTINCT seq,
       CASE http_method || ' ' || split_part(uri, '?', 1)
           WHEN 'GET /api/test/start_process' THEN 'start'
           WHEN 'GET /api/test/stop_process' THEN 'stop'
           WHEN 'GET /api/test/resume_process' THEN 'resume'
           WHEN 'GET /api/test/get_offset' THEN 'get_offset'
           WHEN 'GET /api/test/check' THEN 'check'
           WHEN 'GET /api/test/hello' THEN 'hello'
       END AS op,
       if(op IS NULL, 'not_found', 'ok') AS outcome
FROM api_requests
WHERE starts_with(uri, '/api/test')
"""


def guitar_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted guitars, returning a typed record or quarantine reason for each."""
    return _ingest_request_bodies(spark, data_dir, "guitar")


def player_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted players, returning a typed record or quarantine reason for each."""
    return _ingest_request_bodies(spark, data_dir, "player")


def guitar_store_from_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory after applying valid write requests and quarantining invalid ones."""
    return stores.run_guitar_store(
        spark,
        table_path(data_dir, "api_requests"),
        table_path(data_dir, "guitars"),
        create_scratch_folder(spark, "guitar-store"),
    )


def player_registry_from_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after applying valid write requests and quarantining invalid ones."""
    return stores.run_player_registry(
        spark,
        table_path(data_dir, "api_requests"),
        table_path(data_dir, "players"),
        create_scratch_folder(spark, "player-registry"),
    )


def api_response_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests and return each response's status and JSON body, plus all listing records."""
    return stores.replay_responses(
        spark,
        table_path(data_dir, "api_requests"),
        table_path(data_dir, "guitars"),
        table_path(data_dir, "players"),
        create_scratch_folder(spark, "responses"),
    ).drop("listing")


def stream_request_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the request stream to per-service folders and return their contents."""
    job = RequestFanout(spark, create_scratch_folder(spark, "fanout"))
    return job.catch_up(feed(load_table(spark, data_dir, "api_requests")))


ROUTED_REQUESTS_SQL = """
SELECT DISTINCT seq,
       CASE WHEN starts_with(uri, '/api/guitar') THEN 'guitar'
            WHEN starts_with(uri, '/api/player') THEN 'player'
            WHEN starts_with(uri, '/api/item') THEN 'item'
            WHEN starts_with(uri, '/api/test') THEN 'control'
            ELSE 'other' END AS service,
       sent_at, http_method, uri, body
FROM api_requests
"""


def _decode_requests(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Decode a service's requests, deduplicating afterwards to avoid shuffling raw bodies."""
    decoded_df = requests.decode(load_table(spark, data_dir, "api_requests"), service)
    return decoded_df.drop(*requests.RAW_COLUMNS, "reject_reason").distinct()


def _ingest_request_bodies(
    spark: SparkSession, data_dir: str, kind: records.RecordKind
) -> DataFrame:
    output_path = create_scratch_folder(spark, f"{kind}-records")
    ingested_df = records.ingest_posts(
        spark, kind, table_path(data_dir, "api_requests"), output_path
    )
    return ingested_df.drop("body", "status")
