"""Streaming jobs that apply commands to the stores and route raw requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.keyed import next_free_id
from tallymill.sinks.results import result_writer
from tallymill.sinks.tables import VersionedTable, publish_if_absent, read_published
from tallymill.sources.schemas import SCHEMAS
from tallymill.stores import inventory, registry
from tallymill.stores.requests import get_service_name
from tallymill.streaming.base import StreamJob
from tallymill.streaming.live_tables import StreamingTable
from tallymill.streaming.ordered_scan import (
    StateMachine,
    OrderedScan,
    pack_integers,
    unpack,
)
from tallymill.streaming.redelivery import deduplicate_stream


class SeededTable(StreamingTable):
    """A streaming table whose state is initialised from stored seed rows in the first batch."""

    def seed(self, seed_df: DataFrame) -> None:
        """Store the initial rows, unless the table is already seeded. Call before `run`."""
        publish_if_absent(self.spark, self._opening_path, lambda: seed_df)

    @property
    def _opening_path(self) -> str:
        return f"{self.path}/opening"

    def _opening(self) -> DataFrame:
        return read_published(self.spark, self._opening_path)

    def _opening_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._opening().schema)
        return reader.parquet(*VersionedTable(self.spark, self._opening_path).folders())


class StreamingPlayerRegistry(SeededTable):
    """Maintains the player registry from upserts and deletes that may be unordered or duplicated.

    The write with the highest `seq` wins for each nickname, so no deduplication state is needed.
    Deletes remain in state as tombstones, which prevent a late upsert from restoring the player.
    """

    STATE = "nickname string, latest struct<seq: bigint, character_class: string, player_level: bigint>"

    def aggregate(self, stream: DataFrame) -> DataFrame:
        writes_df = registry.extract_writes(stream).unionByName(
            self._opening_stream(), allowMissingColumns=True
        )
        return writes_df.groupBy("nickname").agg(
            F.max(F.struct("seq", "character_class", "player_level"))
        )

    def present(self, state_df: DataFrame) -> DataFrame:
        return registry.present(state_df.select("nickname", "latest.*")).drop("seq")


class StreamingInventory(SeededTable):
    """Maintains stock for a fixed set of guitars from adjustments that may arrive out of order.

    The state also stores the `seq` of every adjustment for deduplication.
    """

    STATE = f"{SCHEMAS['guitars']}, n_changes bigint"

    def aggregate(self, stream: DataFrame) -> DataFrame:
        seed_df = self._opening_stream().withColumn("n_changes", F.lit(0))
        adjustments_df = deduplicate_stream(inventory.filter_adjustments(stream), "seq")
        adjustments_df = adjustments_df.drop("seq").withColumn("n_changes", F.lit(1))
        return inventory.settle(
            seed_df.unionByName(adjustments_df, allowMissingColumns=True)
        )

    def present(self, state_df: DataFrame) -> DataFrame:
        return state_df.where(F.isnotnull("make"))


@dataclass
class IdAllocator(StateMachine):
    """Converts store commands to postings (see `inventory.postings`), allocating new guitar IDs.

    A message is (0, seq, guitar_id, make, model, quantity). Only adjustments have a `guitar_id`.
    """

    STATE = "next_id bigint"
    OUTPUT = SCHEMAS["guitars"]

    next_id: int

    def take(self, message: tuple) -> tuple | None:
        _, _, guitar_id, *record = message
        if guitar_id is None:
            guitar_id, self.next_id = self.next_id, self.next_id + 1
        return (guitar_id, *record) if guitar_id < self.next_id else None

    @classmethod
    def summarise(cls, messages: Sequence[tuple]) -> tuple:
        create_seqs = [seq for _, seq, guitar_id, *_ in messages if guitar_id is None]
        return messages[0][1], len(create_seqs), pack_integers(create_seqs)

    def leap(self, summary: tuple, after_seq: float) -> None:
        first_seq, n_creates, packed = summary
        self.next_id += (
            n_creates
            if first_seq > after_seq
            else sum(seq > after_seq for seq in unpack(packed))
        )


class StreamingGuitarStore(SeededTable):
    """Maintains the full guitar store from batches that cover ascending ranges of `seq`.

    The next free ID and the balances are both state of one query, so Spark commits them atomically.
    A command from an earlier range is treated as a redelivery and skipped with a warning.
    """

    STATE = SCHEMAS["guitars"]

    @cached_property
    def _scan(self) -> OrderedScan:
        return OrderedScan(self.spark)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        is_create = inventory.is_create()
        messages_df = stream.where(is_create | inventory.is_adjustment()).select(
            F.lit(0).cast("bigint").alias("key"),
            "seq",
            F.when(~is_create, F.col("guitar_id")).alias("guitar_id"),
            *(F.when(is_create, F.col(name)).alias(name) for name in ("make", "model")),
            F.coalesce("quantity", F.lit(0)).alias("quantity"),
        )
        postings_df = self._scan.apply(
            messages_df, IdAllocator(next_free_id(self._opening(), "guitar_id"))
        )
        return inventory.settle(postings_df.unionByName(self._opening_stream()))

    def present(self, state_df: DataFrame) -> DataFrame:
        return state_df.where(F.isnotnull("make"))

    def between_batches(self) -> None:
        self._scan.report_skipped()
        super().between_batches()


class RequestFanout(StreamJob):
    """Appends each request, unchanged and exactly once, to its service's partition."""

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        routed_df = deduplicate_stream(stream, "seq").withColumn(
            "service", get_service_name(F.col("uri"))
        )
        writer = result_writer(
            routed_df, "parquet", f"{self.path}/requests"
        ).partitionBy("service")
        self._start(writer, every).awaitTermination()

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(f"{SCHEMAS['api_requests']}, service string")
        requests_df = reader.parquet(f"{self.path}/requests")
        return requests_df.select(
            "seq", "service", "sent_at", "http_method", "uri", "body"
        )
