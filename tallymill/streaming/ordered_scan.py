"""Run a per-key state machine over an ordered stream, even under heavy key skew.

`applyInPandasWithState` alone would send all of a key's messages to one task. Instead, each batch
is range-partitioned by key and `seq`, split into spans of 2 ** SPAN_BITS messages, and processed
as a three-step prefix scan:

1. Each span summarises, per key, the effect of its messages on the state machine.
2. Each key's state machine, held in Spark's state store, fast-forwards through the summaries and
   records its start state for each span.
3. Each span replays its messages from those start states and emits the output.

Spans are split by message count, so tasks stay balanced regardless of the distribution of keys and
`seq` values, and step 2 receives at most one summary per key plus one per span. A span's messages
reach step 3 as a single payload row (`is_cargo`), which passes through step 2 unchanged.

Batches must cover ascending ranges of `seq`, in any order within a batch. Duplicates are dropped,
and a message that isn't newer than its key's last one is treated as a redelivery and skipped.
"""

from __future__ import annotations

import logging
import math
import pickle
import zlib
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, replace
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tallymill.streaming.redelivery import deduplicate_locally

log = logging.getLogger(__name__)

SPAN_BITS = 16

# Schema of the rows passed between steps. A payload row uses its span ID as its key.
_ENVELOPE_SCHEMA = "key bigint, span bigint, is_cargo boolean, content binary"


class StateMachine(ABC):
    """Base class for dataclasses whose fields hold one key's state and match the STATE schema.

    A message is a tuple of row values: the key, the `seq`, and then any remaining columns.
    """

    STATE: ClassVar[str]
    OUTPUT: ClassVar[str]

    @abstractmethod
    def take(self, message: tuple) -> tuple | None:
        """Apply one message and return the resulting OUTPUT row, if any."""

    @classmethod
    @abstractmethod
    def summarise(cls, messages: Sequence[tuple]) -> object:
        """Return a compact summary of consecutive messages for use by `leap`."""

    @abstractmethod
    def leap(self, summary: object, after_seq: float) -> None:
        """Fast-forward the state over the summarised messages whose `seq` exceeds `after_seq`."""


class OrderedScan:
    """A prefix scan over one stream that tracks the number of skipped messages."""

    def __init__(self, spark: SparkSession) -> None:
        self._n_skipped = spark.sparkContext.accumulator(0)
        self._n_reported = 0

    def apply(self, messages_df: DataFrame, initial: StateMachine) -> DataFrame:
        """Run a state machine per key over `messages_df` and return the output.

        The first two columns must be the non-null bigints `key` and `seq`. Each key's state
        machine starts as `initial`. Its stored state is `last_seq`, followed by STATE.
        """
        machine_cls = type(initial)
        n_skipped = self._n_skipped
        envelope_schema, output_schema = map(
            _ddl_to_arrow_schema, (_ENVELOPE_SCHEMA, machine_cls.OUTPUT)
        )

        def summarise_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_span_id = TaskContext.get().partitionId() << 32
            for span_id, by_key in enumerate(
                _group_messages_by_span(list(batches)), first_span_id
            ):
                envelopes = [(span_id, span_id, True, pickle.dumps(by_key))] + [
                    (
                        key,
                        span_id,
                        False,
                        pickle.dumps(
                            (messages[-1][1], machine_cls.summarise(messages))
                        ),
                    )
                    for key, messages in by_key.items()
                ]
                yield from _rows_to_arrow_table(envelopes, envelope_schema).to_batches()

        def compute_start_states(
            _: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            last_seq, machine = -math.inf, replace(initial)
            if state.exists:
                last_seq = state.get[0]
                machine = machine_cls(*state.get[1:])
            input_rows = (row for pdf in pdf_iter for row in pdf.values.tolist())
            envelopes = []
            for key, span_id, is_payload, content in sorted(input_rows):
                if not is_payload:
                    span_last_seq, summary = pickle.loads(content)
                    content = pickle.dumps((last_seq, astuple(machine)))
                    if span_last_seq > last_seq:
                        machine.leap(summary, last_seq)
                        last_seq = span_last_seq
                        state.update((last_seq, *astuple(machine)))
                envelopes.append((key, span_id, is_payload, content))
            yield pd.DataFrame(envelopes, columns=envelope_schema.names)

        def replay_span(span: pa.Table) -> pa.Table:
            *start_states, payload = span.sort_by("is_cargo").to_pylist()
            by_key = pickle.loads(payload["content"])
            output_rows = []
            for row in start_states:
                messages, (last_seq, fields) = by_key[row["key"]], pickle.loads(
                    row["content"]
                )
                new_messages = [
                    message for message in messages if message[1] > last_seq
                ]
                n_skipped.add(len(messages) - len(new_messages))
                output_rows += filter(
                    None, map(machine_cls(*fields).take, new_messages)
                )
            return _rows_to_arrow_table(output_rows, output_schema)

        return (
            deduplicate_locally(messages_df, "key", "seq")
            .repartitionByRange("key", "seq")
            .mapInArrow(summarise_spans, _ENVELOPE_SCHEMA)
            .groupBy("key")
            .applyInPandasWithState(
                compute_start_states,
                _ENVELOPE_SCHEMA,
                state_schema(machine_cls),
                "append",
                GroupStateTimeout.NoTimeout,
            )
            .groupBy("span")
            .applyInArrow(replay_span, machine_cls.OUTPUT)
        )

    def report_skipped(self) -> None:
        """Log a warning if any messages were skipped since the last call."""
        n_unreported = self._n_skipped.value - self._n_reported
        if n_unreported:
            log.warning("skipped %d commands from past ranges", n_unreported)
            self._n_reported += n_unreported


def state_schema(kind: type[StateMachine]) -> str:
    return f"last_seq bigint, {kind.STATE}"


def pack_integers(values: Sequence[int]) -> bytes:
    """Delta-encode and compress integers, using about a byte each when the deltas are small."""
    deltas = np.diff(np.array(values, "<i8"), prepend=0)
    return zlib.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> list[int]:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<i8").cumsum().tolist()


def _group_messages_by_span(
    batches: Sequence[pa.RecordBatch],
) -> Iterator[dict[int, list[tuple]]]:
    """Yield the sorted, deduplicated messages of each span in a partition, grouped by key."""
    if not batches:
        return
    messages = pa.Table.from_batches(batches).combine_chunks()
    indices = pc.sort_indices(
        messages, [("key", "ascending"), ("seq", "ascending")]
    ).to_numpy()
    keys, seqs = (messages[name].to_numpy()[indices] for name in ("key", "seq"))
    duplicate_positions = np.flatnonzero(
        (keys[1:] == keys[:-1]) & (seqs[1:] == seqs[:-1])
    )
    indices = np.delete(indices, duplicate_positions)
    for start in range(0, len(indices), 2**SPAN_BITS):
        span = messages.take(indices[start : start + 2**SPAN_BITS])
        by_key = defaultdict(list)
        for message in zip(*span.to_pydict().values()):
            by_key[message[0]].append(message)
        yield by_key


def _ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def _rows_to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(list(zip(*rows)), schema=schema) if rows else schema.empty_table()
