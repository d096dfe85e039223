"""Streaming word counters driven by a single ordered stream of lines and commands.

- 'start' begins a new running count of `file_path` and discards any pending lines. Words in the
  first `line_offset` lines are skipped. Messages before the first start have no effect.
- 'line' is processed immediately while the counter is running. An unreadable line has zero words.
- 'stop' leaves subsequent lines pending, and 'resume' processes them.
- 'get_offset' reports the counter's progress.

Unknown ops are ignored. Each line is reduced to its word count in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import word_count
from tallymill.functions.values import first_match
from tallymill.operators.progress import start_offset
from tallymill.sinks.results import result_writer
from tallymill.sinks.tables import publish
from tallymill.streaming.base import StreamJob
from tallymill.streaming.ordered_scan import (
    StateMachine,
    OrderedScan,
    pack_integers,
    state_schema,
    unpack,
)

OPS = ("start", "stop", "resume", "get_offset", "line")
START, STOP, RESUME, GET_OFFSET, LINE = range(len(OPS))


@dataclass
class WordCounter(StateMachine):
    """State machine for one counter. Received but unprocessed lines are pending until 'resume'.

    A message is (counter_id, seq, op, amount, file_path), where `amount` is the line offset for a
    'start' or the word count for a 'line'.
    """

    STATE = (
        "start_seq bigint, file_path string, line_offset bigint, is_running boolean,"
        " lines_received bigint, words_received bigint, lines_passed bigint, total_words bigint"
    )
    OUTPUT = (
        "seq bigint, counter_id bigint, op string, file_path string, lines_passed bigint,"
        " total_words bigint"
    )

    start_seq: int | None = None
    file_path: str | None = None
    line_offset: int = 0
    is_running: bool = True
    lines_received: int = 0
    words_received: int = 0
    lines_passed: int = 0
    total_words: int = 0

    def take(self, message: tuple) -> tuple | None:
        """Apply a message. Return progress for 'get_offset', or any previous totals for 'start'."""
        counter_id, seq, op, amount, file_path = message
        if op == GET_OFFSET:
            return seq, counter_id, OPS[op], *self._progress()
        if op == START:
            previous_totals = self.start_seq, counter_id, OPS[op], *self._progress()
            self._become(WordCounter(seq, file_path, amount))
            return None if previous_totals[0] is None else previous_totals
        if op == LINE:
            self.lines_received += 1
            self.words_received += (
                amount if self.lines_received > self.line_offset else 0
            )
        else:
            self.is_running = op == RESUME
        if self.is_running:
            self.lines_passed, self.total_words = (
                self.lines_received,
                self.words_received,
            )
        return None

    @classmethod
    def summarise(cls, messages: Sequence[tuple]) -> tuple:
        """Pre-aggregate messages into a new counter and pack those from the last 'start' onward."""
        partial_state = cls()
        for message in messages:
            partial_state.take(message)
        first_seq = (
            messages[0][1]
            if partial_state.start_seq is None
            else partial_state.start_seq
        )
        seqs, ops, amounts = zip(
            *(message[1:4] for message in messages if message[1] >= first_seq)
        )
        return (
            astuple(partial_state),
            first_seq,
            RESUME in ops,
            [pack_integers(seqs), pack_integers(ops), pack_integers(amounts)],
        )

    def leap(self, summary: tuple, after_seq: float) -> None:
        """Merge a summary, unpacking it only if redelivered or skipped lines end within it."""
        fields, first_seq, has_resume, packed_messages = summary
        partial_state = WordCounter(*fields)
        lines_to_skip = self.line_offset - self.lines_received
        if first_seq > after_seq and partial_state.start_seq is not None:
            self._become(partial_state)
        elif (
            first_seq > after_seq
            and not 0 < lines_to_skip < partial_state.lines_received
        ):
            include_words = lines_to_skip <= 0
            if self.is_running or has_resume:
                self.is_running = partial_state.is_running
                self.lines_passed = self.lines_received + partial_state.lines_passed
                self.total_words = (
                    self.words_received + include_words * partial_state.total_words
                )
            self.lines_received += partial_state.lines_received
            self.words_received += include_words * partial_state.words_received
        else:
            for seq, op, amount in zip(*map(unpack, packed_messages)):
                if seq > after_seq:
                    self.take((None, seq, op, amount, None))

    def _progress(self) -> tuple[str | None, int, int]:
        if self.start_seq is None:
            return None, 0, 0
        return self.file_path, self.lines_passed, self.total_words

    def _become(self, other: WordCounter) -> None:
        vars(self).update(vars(other))


class StreamingCounters(StreamJob):
    """Processes a `count_inbox` message stream whose batches cover ascending ranges of `seq`.

    Each counter's progress is kept in Spark's state store. A batch's replies and the totals of any
    counts it ends are appended to <path>/replies before the next batch begins.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._replies = f"{path}/replies"

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        scan = OrderedScan(self.spark)
        replies = scan.apply(extract_counter_messages(stream), WordCounter())
        self._follow(
            result_writer(replies, "parquet", self._replies), every, scan.report_skipped
        )

    def read(self) -> DataFrame:
        """Return the reply to each 'get_offset' processed so far."""
        return self._read_replies().where(F.col("op") == "get_offset")

    def counters(self) -> DataFrame:
        """Return the state of each started counter as of the last committed batch."""
        schema = f"counter_id bigint, {state_schema(WordCounter)}"
        return self._read_state(schema, "value.groupState").where(
            F.isnotnull("start_seq")
        )

    def publish_totals(self) -> DataFrame:
        """Publish each count's final or current totals to <path>/result, keyed by start `seq`."""
        replies = self._read_replies()
        current = self.counters().withColumns(
            {"seq": F.col("start_seq"), "op": F.lit("start")}
        )
        # A batch's replies become visible just before its state, so a count can appear in both.
        totals = (
            replies.where(F.col("op") == "start")
            .union(current.select(replies.columns))
            .groupBy("seq", "counter_id", "op", "file_path")
            .agg(*(F.max(name).alias(name) for name in ("lines_passed", "total_words")))
        )
        return publish(totals, f"{self.path}/result")

    def _read_replies(self) -> DataFrame:
        return self.spark.read.schema(WordCounter.OUTPUT).parquet(self._replies)


def extract_counter_messages(inbox: DataFrame) -> DataFrame:
    """Convert inbox rows with a known op to `WordCounter` messages, dropping the line text."""
    op = F.col("op")
    n_words = F.coalesce(word_count(F.col("line_text")), F.lit(0))
    return inbox.where(op.isin(*OPS)).select(
        F.col("counter_id").alias("key"),
        "seq",
        first_match((op == name, code) for code, name in enumerate(OPS)).alias("op"),
        first_match(
            [(op == "line", n_words), (op == "start", start_offset())], 0
        ).alias("amount"),
        F.when(op == "start", F.col("file_path")).alias("file_path"),
    )
