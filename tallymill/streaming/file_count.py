"""Word count over a single large text file that can start, stop and resume at any line."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallymill.sources.byte_ranges import FileChangedError
from tallymill.sources.large_files import IndexedFile
from tallymill.streaming.ledger import CountJournal, Progress

DEFAULT_BATCH_LINES = 100_000_000


class FileWordCountJob:
    """Counts a file's words in batches of lines, committing the offset and total after each."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = CountJournal(spark, path)

    def start(
        self,
        input_path: str,
        start_offset: int = 0,
        lines_per_batch: int = DEFAULT_BATCH_LINES,
        index_path: str | None = None,
    ) -> None:
        """Initialize a count that skips the first `start_offset` lines. Call `resume` to run it.

        Jobs with the same `index_path` share the file's index. By default each has its own.
        """
        if start_offset < 0 or lines_per_batch < 1:
            raise ValueError(
                "start_offset can't be negative, and lines_per_batch must be positive"
            )
        self.ledger.start(
            path=input_path,
            start_offset=start_offset,
            batch=lines_per_batch,
            index_path=index_path or f"{self.ledger.path}/index",
        )

    def resume(self, stop_offset: int | None = None) -> Progress:
        """Continue counting until line offset `stop_offset`, end of file or a 'stop' command.

        Raises `FileChangedError` if the file has changed, since the committed total is then stale.
        """
        ledger = self.ledger
        ledger.record("resume")
        settings = ledger.settings()
        file = IndexedFile(ledger.spark, settings["path"], settings["index_path"])
        metadata = {"file_lines": file.n_lines, "stamp": file.stamp}
        if not len(ledger.journal):
            ledger.save(
                Progress(line_offset=min(settings["start_offset"], file.n_lines)),
                **metadata,
            )
        if ledger.journal.last()["stamp"] != file.stamp:
            raise FileChangedError(f"{settings['path']} has changed; start a new count")
        end_offset = (
            file.n_lines if stop_offset is None else min(stop_offset, file.n_lines)
        )
        while (
            offset := ledger.progress().line_offset
        ) < end_offset and not ledger.is_stopped():
            ledger.count(
                file.lines(offset, min(offset + settings["batch"], end_offset)),
                **metadata,
            )
        return ledger.progress()
