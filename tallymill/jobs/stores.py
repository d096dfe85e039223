"""End-to-end jobs that replay a raw request log against the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sinks.tables import publish, read_published
from tallymill.sources.tables import read_table
from tallymill.stores import inventory, registry, requests, responses
from tallymill.stores.requests import RAW_COLUMNS
from tallymill.streaming.ledger import CountJournal
from tallymill.workspace import materialize


def run_guitar_store(
    spark: SparkSession, requests_path: str, inventory_path: str, output_path: str
) -> DataFrame:
    """Apply a request log's inserts and stock updates to an inventory.

    The updated inventory is published to <output_path>/inventory. Invalid write requests are
    published with their reject reasons to <output_path>/quarantine.
    """
    log = read_table(spark, requests_path, "api_requests")
    decoded = requests.decode(log.where(F.col("http_method") == "POST"), "guitar")
    commands = _quarantine_rejected(decoded, f"{output_path}/quarantine")
    snapshot = read_table(spark, inventory_path, "guitars")
    return publish(
        inventory.replay_inventory(snapshot, commands), f"{output_path}/inventory"
    )


def run_player_registry(
    spark: SparkSession, requests_path: str, registry_path: str, output_path: str
) -> DataFrame:
    """Apply a request log's upserts and deletes to a registry.

    The updated registry is published to <output_path>/registry. Invalid write requests are
    published with their reject reasons to <output_path>/quarantine.
    """
    log = read_table(spark, requests_path, "api_requests")
    decoded = requests.decode(
        log.where(F.col("http_method").isin("POST", "DELETE")), "player"
    )
    commands = _quarantine_rejected(decoded, f"{output_path}/quarantine")
    snapshot = read_table(spark, registry_path, "players")
    merged = registry.replay_registry(snapshot, commands).drop("last_seq")
    return publish(merged, f"{output_path}/registry")


def replay_responses(
    spark: SparkSession,
    requests_path: str,
    inventory_path: str,
    registry_path: str,
    output_path: str,
    count_path: str | None = None,
) -> DataFrame:
    """Replay a request log and publish the response status and JSON body for each request.

    The output also includes the records of all listings (see `stores.responses`). Offset requests
    return the committed offset of the count job at `count_path`, or 0 if no path is given.
    """
    replayed_responses = responses.replay_requests(
        read_table(spark, requests_path, "api_requests"),
        read_table(spark, inventory_path, "guitars"),
        read_table(spark, registry_path, "players"),
        (
            0
            if count_path is None
            else CountJournal(spark, count_path).progress().line_offset
        ),
    )
    return publish(replayed_responses, output_path)


def read_listing(spark: SparkSession, replay_path: str, seq: int) -> DataFrame:
    """Read the records for one listing request from the `replay_responses` output."""
    return responses.get_listing_records(read_published(spark, replay_path), seq)


def print_listing(spark: SparkSession, replay_path: str, seq: int) -> None:
    """Print the JSON array for one listing request from the `replay_responses` output."""
    for chunk in responses.iter_json_array(read_listing(spark, replay_path, seq)):
        print(chunk)


def _quarantine_rejected(decoded: DataFrame, quarantine_path: str) -> DataFrame:
    """Publish the rejected requests and return the accepted ones, decoding each only once."""
    request = F.when(F.col("outcome") != "ok", F.struct(*RAW_COLUMNS))
    validated = materialize(
        decoded.withColumn("request", request).drop(*RAW_COLUMNS), "decoded"
    )
    rejected = validated.where(F.col("outcome") != "ok")
    publish(
        rejected.select("seq", "request.*", "reject_reason").distinct(), quarantine_path
    )
    return requests.filter_valid_requests(validated)
