"""Word count progress tracking: running totals, offsets, gaps and control command state."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import split_lines, word_count
from tallymill.functions.values import first_match
from tallymill.operators.joins import measure_table
from tallymill.operators.running import LastNonNull, RunningSum, add_window_measures
from tallymill.operators.slicing import SLICE_COLUMN, Slices
from tallymill.operators.word_counts import (
    explode_lines,
    line_counts,
    sum_or_zero,
    text_totals,
)
from tallymill.workspace import materialize, materialize_with_metrics

END_OF_FILE = 2**63 - 1

_BLOCK_BITS = 6


def running_file_totals(line_tasks: DataFrame) -> DataFrame:
    """Return deduplicated lines with `n_words` and per-file `lines_done` and `running_words`."""
    lines = line_counts(line_tasks)
    slices = Slices.sample(lines, "line_no", key="file_path")
    measures = {
        "lines_done": RunningSum(F.lit(1)),
        "running_words": RunningSum(F.col("n_words")),
    }
    return add_window_measures(slices.distinct(lines), slices, **measures)


def running_progress(text_files: DataFrame, every: int = 100) -> DataFrame:
    """Return the lines at which a corpus-wide word count reports progress.

    Files are counted in `file_id` order. A line is returned if `words_before`, the word count of
    all preceding lines, is a multiple of `every`. `line_idx` is its index in the corpus, from 0 to
    `last_idx`. Each file is shuffled as a single row holding an array of per-line word counts.
    """
    counts = F.transform(split_lines(F.col("file_text")), word_count).alias("counts")
    files, n_files, n_lines = materialize_with_metrics(
        text_files.select("file_id", counts),
        "line-counts",
        n_lines=sum_or_zero(F.size("counts")),
    )
    slices = Slices.sample(files, "file_id", n_rows=n_files)
    lines = slices.shuffle(files).select(
        "file_id", SLICE_COLUMN, F.posexplode("counts").alias("line_no", "n_words")
    )
    line_slices = replace(slices, order=("file_id", "line_no"))
    totals = add_window_measures(
        lines,
        line_slices,
        lines_done=RunningSum(F.lit(1)),
        words=RunningSum(F.col("n_words")),
    )
    return totals.select(
        "file_id",
        F.col("line_no").cast("bigint"),
        (F.col("lines_done") - 1).alias("line_idx"),
        F.lit(n_lines - 1).cast("bigint").alias("last_idx"),
        (F.col("words") - F.col("n_words")).alias("words_before"),
    ).where(F.col("words_before") % every == 0)


class LineIndex:
    """Corpus-wide line numbering in `file_id` order, derived from per-file line counts."""

    def __init__(self, text_files: DataFrame) -> None:
        self._texts = text_files.select("file_id", "file_text")
        sizes = text_totals(self._texts, "file_text").select("file_id", "n_lines")
        self._sizes = materialize(sizes, "file-sizes")
        self._n_files, self.n_lines = self._sizes.agg(
            F.count("*"), sum_or_zero("n_lines")
        ).first()

    def from_offset(self, offset: int) -> DataFrame:
        """Return the lines whose `line_idx` is at least `offset`. The scan skips earlier files."""
        slices = Slices.sample(self._sizes, "file_id", n_rows=self._n_files)
        file_ends = add_window_measures(
            self._sizes, slices, end=RunningSum(F.col("n_lines"))
        )
        file_starts = file_ends.where(F.col("end") > offset).select(
            "file_id", (F.col("end") - F.col("n_lines")).alias("start")
        )
        file_starts = materialize(file_starts, "file-starts")
        first_id = file_starts.agg(F.min("file_id")).first()[0]
        texts = self._texts.where(F.col("file_id") >= F.lit(first_id)).join(
            file_starts, "file_id"
        )
        line_idx = (F.col("start") + F.col("line_no")).alias("line_idx")
        lines = explode_lines(texts, "file_text").select(
            line_idx, "file_id", "line_no", "line_text"
        )
        return lines.where(F.col("line_idx") >= offset)


def compute_resume_offsets(line_tasks: DataFrame) -> DataFrame:
    """Find each file's first missing line, from which counting can safely resume.

    `words_before` is the word count before that `resume_offset`, and `lines_beyond` is the number
    of received lines past the gap.
    """
    lines = line_counts(line_tasks)
    line_no = F.col("line_no")
    slices = Slices.sample(lines, "line_no", key="file_path")
    ranked = add_window_measures(
        slices.distinct(lines), slices, received=RunningSum((line_no >= 0).cast("int"))
    )
    expected_line_no = F.col("received") - 1
    is_before_gap = (line_no >= 0) & (line_no == expected_line_no)
    return ranked.groupBy("file_path").agg(
        F.count_if(is_before_gap).alias("resume_offset"),
        sum_or_zero(F.when(is_before_gap, F.col("n_words"))).alias("words_before"),
        F.count_if(line_no > expected_line_no).alias("lines_beyond"),
    )


def find_missing_ranges(line_tasks: DataFrame) -> DataFrame:
    """Find each file's maximal ranges of missing line numbers between 0 and its `last_idx`."""
    blocks = materialize(_build_received_bitmasks(line_tasks), "line-blocks")
    mask = F.col("mask")
    block_start = F.shiftleft("block", _BLOCK_BITS)
    last_line = block_start + _highest_bit(mask)

    slices = Slices.sample(blocks, "block", key="file_path")
    with_previous = add_window_measures(
        blocks, slices, earlier=LastNonNull(last_line, earlier_only=True)
    )
    # A gap can end only at a received line whose predecessor is not in the same block's mask.
    run_start_mask = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    bits = F.sequence(F.lit(0), F.lit(2**_BLOCK_BITS - 1))
    run_starts = with_previous.withColumn(
        "bit", F.explode(F.filter(bits, lambda bit: F.getbit(run_start_mask, bit) == 1))
    )
    lower_bits = mask.bitwiseAND(F.bitwise_not(F.expr("shiftleft(-1L, bit)")))
    previous_line = F.when(lower_bits != 0, block_start + _highest_bit(lower_bits))
    inner_gaps = run_starts.select(
        "file_path",
        (F.coalesce(previous_line, "earlier") + 1).alias("first_missing"),
        (block_start + F.col("bit") - 1).alias("last_missing"),
    )

    trailing_gaps = blocks.groupBy("file_path").agg(
        (F.max(last_line) + 1).alias("first_missing"),
        F.max("last_idx").alias("last_missing"),
    )
    return (
        inner_gaps.unionByName(trailing_gaps)
        .withColumn("first_missing", F.greatest("first_missing", F.lit(0)))
        .withColumn("n_missing", F.col("last_missing") - F.col("first_missing") + 1)
        .where(F.col("n_missing") > 0)
    )


def _build_received_bitmasks(line_tasks: DataFrame) -> DataFrame:
    """Build one bitmask per block of 64 lines, which also deduplicates before the shuffle."""
    block = F.shiftright("line_no", _BLOCK_BITS).alias("block")
    bit = F.expr(f"shiftleft(1L, int(pmod(line_no, {2**_BLOCK_BITS})))")
    return line_tasks.groupBy("file_path", block).agg(
        F.bit_or(bit).alias("mask"), F.max("last_idx").alias("last_idx")
    )


def _highest_bit(mask: Column) -> Column:
    return F.length(F.bin(mask)) - 1


def sum_lines_before_offsets(
    lines: DataFrame, requests: DataFrame, **offsets: Column
) -> DataFrame:
    """For each request and offset, total the lines of its `file_path` before that line number.

    `lines` is the output of `line_counts`, `seq` identifies a request, and both inputs are
    deduplicated. Each offset adds a struct of `n_lines` and `total_words`. Offsets become probe
    rows that are sorted with the lines to pick up the running totals, so the cost scales with
    lines plus requests rather than their product. Unrequested files are filtered out on read if
    the requested paths are small enough to broadcast.
    """
    probes = requests.select(
        "file_path",
        F.posexplode(F.array(*offsets.values())).alias("probe_no", "limit"),
        "seq",
        F.struct(*requests.columns).alias("request"),
    )
    probes = probes.withColumn("line_no", F.col("limit") - 1).drop("limit")
    combined = lines.unionByName(probes, allowMissingColumns=True)
    # Sample boundaries from all files so that the two sampling jobs don't have to run the join.
    slices = Slices.sample(combined, "line_no", "seq", "probe_no", key="file_path")
    requested_paths = requests.select("file_path").distinct()
    if measure_table(requested_paths).fits_broadcast:
        requested_lines = lines.join(
            F.broadcast(requested_paths), "file_path", "left_semi"
        )
        combined = requested_lines.unionByName(probes, allowMissingColumns=True)
    totals = add_window_measures(
        slices.distinct(combined),
        slices,
        n_lines=RunningSum(F.isnull("seq").cast("int")),
        total_words=RunningSum(F.col("n_words")),
    )
    pivot_exprs = [
        F.max(
            F.when(F.col("probe_no") == probe_no, F.struct("n_lines", "total_words"))
        ).alias(name)
        for probe_no, name in enumerate(offsets)
    ]
    request_totals = (
        totals.where(F.isnotnull("seq")).groupBy("request").agg(*pivot_exprs)
    )
    return request_totals.select("request.*", *offsets)


def start_offset() -> Column:
    """Return a start command's first line: its `line_offset`, or 0 if null or negative."""
    return F.greatest("line_offset", F.lit(0))


def count_from_offsets(commands: DataFrame, line_tasks: DataFrame) -> DataFrame:
    """Run an independent count for each 'start' command, from its offset to the end of its file."""
    start_commands = commands.where(F.col("op") == "start")
    jobs = start_commands.select(
        "seq", "file_path", start_offset().alias("start_offset")
    )
    totals = sum_lines_before_offsets(
        line_counts(line_tasks),
        jobs,
        skipped=F.col("start_offset"),
        whole=F.lit(END_OF_FILE),
    )
    return totals.select(
        *jobs.columns,
        (F.col("whole.n_lines") > 0).alias("file_found"),
        (F.col("whole.n_lines") - F.col("skipped.n_lines")).alias("n_lines"),
        (F.col("whole.total_words") - F.col("skipped.total_words")).alias(
            "total_words"
        ),
    )


def compute_job_states(commands: DataFrame) -> DataFrame:
    """Deduplicate control commands and return the counter's state after each one.

    'start' and 'resume' set `is_active` and 'stop' clears it. `current_file`, `start_seq` and
    `start_offset` come from the latest 'start'. The counter is initially inactive, with no job.
    """
    slices = Slices.sample(commands, "seq")
    deduplicated = slices.distinct(
        commands.select("seq", "op", "file_path", "line_offset")
    )
    is_active = F.coalesce("switch", F.lit(False)).alias("is_active")
    return add_window_measures(
        deduplicated, slices, **_control_state_measures()
    ).select("seq", "op", is_active, "job.*")


def answer_offset_requests(message_log: DataFrame) -> DataFrame:
    """Answer each 'get_offset' request in a combined log of many counters' commands and lines.

    A 'start' begins a new count of the subsequent 'line' messages, skipping the number given by
    its offset. Lines that arrive while stopped are deferred until 'resume'. An unreadable line
    counts as zero words. The response has the `line_offset` reached and the `n_lines` and
    `total_words` counted, all of which are 0 before a counter's first start.
    """
    op, n_skipped = F.col("op"), F.col("start_offset")
    n_words = F.when(op == "line", word_count(F.col("line_text"))).alias("n_words")
    messages = message_log.select(
        "counter_id", "seq", "op", "file_path", "line_offset", n_words
    )
    counter_slices = Slices.sample(messages, "seq", key="counter_id")
    states = add_window_measures(
        counter_slices.distinct(messages), counter_slices, **_control_state_measures()
    )
    states = states.select("counter_id", "seq", "op", "n_words", "switch", "job.*")

    progress, n_rows = materialize_with_metrics(states, "states")
    job_slices = Slices.sample(progress, "seq", key="start_seq", n_rows=n_rows)
    is_job_line = (op == "line") & F.isnotnull("start_seq")
    progress = materialize(
        add_window_measures(
            progress, job_slices, received=RunningSum(is_job_line.cast("int"))
        ),
        "received",
    )
    running_words = RunningSum(F.when(F.col("received") > n_skipped, F.col("n_words")))
    progress = materialize(
        add_window_measures(progress, job_slices, words=running_words), "words"
    )
    active_totals = F.when(F.col("switch"), F.struct("received", "words"))
    responses = add_window_measures(
        progress, job_slices, done=LastNonNull(active_totals)
    ).where(op == "get_offset")
    return responses.select(
        "seq",
        "counter_id",
        F.col("current_file").alias("file_path"),
        F.coalesce("switch", F.lit(False)).alias("is_active"),
        F.coalesce("done.received", F.lit(0)).alias("line_offset"),
        F.greatest(F.col("done.received") - n_skipped, F.lit(0)).alias("n_lines"),
        F.coalesce("done.words", F.lit(0)).alias("total_words"),
    )


def _control_state_measures() -> dict[str, LastNonNull]:
    """Build measures that forward-fill `switch` (active flag) and `job` (latest 'start')."""
    op = F.col("op")
    is_active = first_match([(op.isin("start", "resume"), True), (op == "stop", False)])
    job = F.struct(
        F.col("file_path").alias("current_file"),
        F.col("seq").alias("start_seq"),
        start_offset().alias("start_offset"),
    )
    return {
        "switch": LastNonNull(is_active),
        "job": LastNonNull(F.when(op == "start", job)),
    }
