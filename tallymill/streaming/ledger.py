"""Durable state for a resumable word count: its command log and committed progress."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.word_counts import total_words
from tallymill.sinks.journal import Journal
from tallymill.sinks.tables import BatchTable
from tallymill.sources.sequences import create_metrics_row

log = logging.getLogger(__name__)


class Progress(NamedTuple):
    """Word count progress. `line_offset` includes skipped lines, while `n_lines` excludes them."""

    line_offset: int = 0
    n_lines: int = 0
    total_words: int = 0


class CountJournal(BatchTable):
    """Persists command and progress journals so any process can stop a count or read its offset."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "n_lines bigint, total_words bigint")
        self._commands = Journal(spark, f"{path}/commands")

    def start(self, **settings: object) -> None:
        if len(self._commands):
            raise FileExistsError(
                f"{self.path} already holds a count; resume it instead"
            )
        self._commands.append(command="start", **settings)

    def record(self, command: str) -> None:
        if not len(self._commands):
            raise FileNotFoundError(f"no count has been started in {self.path}")
        self._commands.append(command=command)

    def settings(self) -> dict:
        """Return the settings recorded with the 'start' command."""
        return next(iter(self._commands))

    def is_stopped(self) -> bool:
        return self._commands.last().get("command") == "stop"

    def progress(self) -> Progress:
        return Progress(**self.journal.last().get("progress", {}))

    def save(
        self, progress: Progress, file_lines: int | None = None, **metadata: object
    ) -> None:
        """Commit and log progress, formatted as "line i of n" if `file_lines` is given."""
        self.commit([], progress=progress._asdict(), **metadata)
        offset, *counts = progress
        position = offset if file_lines is None else f"{offset} of {file_lines}"
        log.info(
            "%s is at line %s, with %d lines and %d words counted",
            self.path,
            position,
            *counts,
        )

    def count(self, lines: DataFrame, **metadata: object) -> None:
        """Count the lines and words in the next batch and commit the updated progress."""
        n_lines, n_words = total_words(lines).first()
        offset, prev_lines, prev_words = self.progress()
        self.save(
            Progress(offset + n_lines, prev_lines + n_lines, prev_words + n_words),
            **metadata,
        )

    def read(self) -> DataFrame:
        return self._figures().drop("line_offset")

    def offset(self) -> DataFrame:
        """Return one row with the committed `line_offset` and `total_words`, defaulting to zero."""
        return self._figures().drop("n_lines")

    def _figures(self) -> DataFrame:
        return create_metrics_row(self.spark, **self.progress()._asdict())
