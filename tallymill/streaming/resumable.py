"""A resumable word count over text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.arrivals import IN_PROGRESS_NAME_PATTERN, FileArrivalWatcher
from tallymill.sources.text_folders import can_read_ranges, stream_lines
from tallymill.streaming.base import MicroBatchJob
from tallymill.streaming.ledger import CountJournal


class ResumableWordCount(MicroBatchJob):
    """Counts the words in each file of a folder exactly once, across restarts and failures.

    Spark's checkpoint records the byte ranges of each batch (see `arrivals`), so the job can stop
    mid-file. The running total is committed under the batch ID. Commands go through a journal in
    the same folder, so `stop` and `offset` can be called from another process. On filesystems that
    Arrow can't open, the job falls back to Spark's built-in text source.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = CountJournal(spark, path)

    def start(
        self,
        input_path: str,
        bytes_per_batch: int | None = None,
        every: str | None = None,
        max_batches: int | None = None,
        unfinished: str = IN_PROGRESS_NAME_PATTERN,
    ) -> None:
        """Start counting words in `input_path`. Returns under the same conditions as `resume`."""
        source_config = {"path": input_path, "bytes_per_batch": bytes_per_batch}
        if can_read_ranges(self.spark, input_path):
            source_config["unfinished"] = unfinished
        watcher = self._arrivals(source_config)
        self.table.start(**source_config)
        self._count(source_config, watcher, every, max_batches)

    def resume(self, every: str | None = None, max_batches: int | None = None) -> None:
        """Resume until stopped, `max_batches` is reached or, without `every`, input runs out."""
        self.table.record("resume")
        source_config = self.table.settings()
        self._count(source_config, self._arrivals(source_config), every, max_batches)

    def stop(self) -> None:
        """Request a graceful stop once the current batch is committed."""
        self.table.record("stop")

    def offset(self) -> DataFrame:
        """Return one row with the committed `line_offset` and `total_words`, initially zeros."""
        return self.table.offset()

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.count(batch_df, batch_id=batch_id)

    def _arrivals(self, source_config: dict) -> FileArrivalWatcher | None:
        """Return a watcher, or None if the checkpoint is permanently on Spark's text source."""
        if "unfinished" not in source_config:
            return None
        watcher_args = source_config["bytes_per_batch"], source_config["unfinished"]
        return FileArrivalWatcher(
            self.spark, source_config["path"], f"{self.path}/notices", *watcher_args
        )

    def _count(
        self,
        source_config: dict,
        watcher: FileArrivalWatcher | None,
        every: str | None,
        max_batches: int | None,
    ) -> None:
        n_prior_batches = len(self.table.journal)

        def should_stop() -> bool:
            n_batches = len(self.table.journal) - n_prior_batches
            return self.table.is_stopped() or (
                max_batches is not None and n_batches >= max_batches
            )

        if watcher is None:
            lines_df = stream_lines(
                self.spark, source_config["path"], source_config["bytes_per_batch"]
            )
            self.run(lines_df, every, until=should_stop)
        else:
            watcher.look()
            self.run(watcher.lines(), every, until=should_stop, poll=watcher.look)
