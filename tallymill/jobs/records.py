"""Import and export of guitar and player records as JSON."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.uri import extract_path
from tallymill.operators.json_records import RecordFormat, ingest_json
from tallymill.sinks.json_lines import export_json, read_export
from tallymill.sinks.tables import publish
from tallymill.sources.tables import read_table
from tallymill.sources.text_folders import read_whole_files
from tallymill.stores.inventory import GUITAR_RECORD
from tallymill.stores.registry import PLAYER_RECORD
from tallymill.stores.requests import SERVICE_PREFIXES

RecordKind = Literal["guitar", "player"]

_RECORDS = {"guitar": GUITAR_RECORD, "player": PLAYER_RECORD}


def ingest_posts(
    spark: SparkSession, kind: RecordKind, requests_path: str, output_path: str
) -> DataFrame:
    """Ingest guitar or player records from the POST bodies in a request log.

    Parsed records are written to the 'status=accepted' partition. Invalid bodies are written
    unchanged, with their `reject_reason`, to 'status=quarantined'.
    """
    uri, prefix = F.col("uri"), SERVICE_PREFIXES[kind]
    log = read_table(spark, requests_path, "api_requests")
    posts = log.where((F.col("http_method") == "POST") & uri.startswith(prefix))
    if kind == "guitar":
        posts = posts.where(extract_path(uri) == prefix)
    return _ingest(posts.select("seq", "body").distinct(), _RECORDS[kind], output_path)


def ingest_files(
    spark: SparkSession, kind: RecordKind, input_path: str, output_path: str
) -> DataFrame:
    """Ingest a directory of JSON files, each containing one single-line or multiline record."""
    files = read_whole_files(spark, input_path).withColumnRenamed("file_text", "body")
    return _ingest(files, _RECORDS[kind], output_path)


def export_guitars(
    spark: SparkSession, inventory_path: str, output_path: str
) -> DataFrame:
    """Export an inventory as JSON Lines, omitting ids."""
    export_json(
        read_table(spark, inventory_path, "guitars"), GUITAR_RECORD, output_path
    )
    return read_export(spark, GUITAR_RECORD, output_path)


def export_players(
    spark: SparkSession, registry_path: str, output_path: str
) -> DataFrame:
    """Export a registry as JSON Lines, partitioned by character class."""
    players = read_table(spark, registry_path, "players")
    export_json(players, PLAYER_RECORD, output_path, folder_per="character_class")
    return read_export(spark, PLAYER_RECORD, output_path)


def _ingest(
    documents: DataFrame, record_format: RecordFormat, output_path: str
) -> DataFrame:
    is_rejected = F.isnotnull("reject_reason")
    validated = ingest_json(documents, F.col("body"), record_format).withColumns(
        {
            "body": F.when(is_rejected, F.col("body")),
            "status": F.when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    return publish(validated, output_path, partition_by=["status"])
