"""Queries covering sources, transformations and sinks for element streams."""

from __future__ import annotations

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import elements
from tallymill.operators.projection import map_values
from tallymill.operators.running import sort_desc
from tallymill.sinks.tables import publish
from tallymill.sources.feeds import feed
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.sequences import sequence_source
from tallymill.sources.tables import load_table
from tallymill.streaming.elements import AcknowledgedSink, Counter, Incrementer
from tallymill.workspace import create_scratch_folder


def integer_range_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 1 to the row count of `stream_elements`."""
    return sequence_source(
        spark, 1, load_table(spark, data_dir, "stream_elements").count()
    )


INTEGER_RANGE_SQL = """
SELECT row_number() OVER () - 1 AS element_no, element_no + 1 AS element FROM stream_elements
"""


def counter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take one element from an unbounded counter for each row of `stream_elements`."""
    n = load_table(spark, data_dir, "stream_elements").count()
    counter = Counter(spark, create_scratch_folder(spark, "counter"))
    return counter.take(n, rows_per_batch=math.ceil(n / 3))


COUNTER_SQL = "SELECT row_number() OVER () AS element FROM stream_elements"


def increment_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment each integer element in a streaming job and return the sink's contents."""
    job = Incrementer(spark, create_scratch_folder(spark, "increment"))
    return job.catch_up(feed(load_table(spark, data_dir, "stream_elements")))


INCREMENTED_SQL = """
SELECT seq, stream_name, int_value::BIGINT + 1 AS mapped_value
FROM stream_elements
WHERE int_value IS NOT NULL
"""


def acknowledged_sink(
    spark: SparkSession, data_dir: str, failing_batch: int = 1
) -> DataFrame:
    """Exercise recovery by failing one written batch's acknowledgment once and restarting."""
    failed_folders = []

    def acknowledge_batch(batch_id: int, folder: str) -> None:
        if batch_id == failing_batch and not failed_folders:
            failed_folders.append(folder)
            raise ConnectionError(
                f"recovery drill: batch {batch_id} is not acknowledged"
            )

    path = create_scratch_folder(spark, "acknowledged")
    sink = AcknowledgedSink(spark, path, SCHEMAS["stream_elements"], acknowledge_batch)
    for stream in feed(load_table(spark, data_dir, "stream_elements")):
        n_failures_before = len(failed_folders)
        try:
            sink.run(stream)
        except StreamingQueryException:
            if len(failed_folders) == n_failures_before:
                raise
            sink.run(stream)
    sink.complete()
    return sink.read().withColumn("int_value", F.col("int_value").cast("bigint"))


DELIVERED_SQL = """
SELECT seq, stream_name, int_value::BIGINT AS int_value, payload FROM stream_elements
"""


def double_and_take(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first `n` integer elements of each stream, doubled."""
    doubled = map_values(
        _load_integer_elements(spark, data_dir), doubled=F.col("int_value") * 2
    )
    first_n = elements.take_first(doubled, n, order_by="seq", by="stream_name")
    result = first_n.select("stream_name", "element_no", "seq", "doubled")
    return publish(result, create_scratch_folder(spark, "first-elements"))


DOUBLE_AND_TAKE_SQL = """
SELECT stream_name, row_number() OVER (PARTITION BY stream_name ORDER BY seq) - 1 AS element_no,
       seq, int_value::BIGINT * 2 AS doubled
FROM stream_elements
WHERE int_value IS NOT NULL
QUALIFY element_no < 5
"""


def fold_sums(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sum each stream, using `seed` as the initial value."""
    streams = load_table(spark, data_dir, "stream_elements")
    return elements.fold_sum(streams, "int_value", seed, by=["stream_name"])


FOLD_SUMS_SQL = """
SELECT stream_name, count(int_value) AS n_elements, coalesce(sum(int_value), 0)::BIGINT AS total
FROM stream_elements
GROUP BY stream_name
"""


def reduce_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each stream without an initial value, reporting empty streams as failures."""
    streams = load_table(spark, data_dir, "stream_elements")
    return elements.reduce_sum(streams, "int_value", by=["stream_name"])


REDUCE_SUMS_SQL = """
SELECT stream_name, sum(int_value)::BIGINT AS total,
       coalesce('sum: ' || total, 'stream failure!') AS report
FROM stream_elements
GROUP BY stream_name
"""


def first_and_last_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's first and last element, marking empty streams as failed."""
    streams = load_table(spark, data_dir, "stream_elements")
    widened = streams.withColumn("int_value", F.col("int_value").cast("bigint"))
    return elements.first_and_last(
        widened, "int_value", order_by="seq", by=["stream_name"]
    )


FIRST_AND_LAST_SQL = """
SELECT stream_name, arg_min(int_value, seq)::BIGINT AS first_element,
       arg_max(int_value, seq)::BIGINT AS last_element, count(int_value) = 0 AS failed
FROM stream_elements
GROUP BY stream_name
"""


def label_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a label and a code to each integer element based on its value."""
    return elements.label_values(
        _load_integer_elements(spark, data_dir).drop("stream_name"), "int_value"
    )


LABELS_SQL = """
SELECT seq, int_value::BIGINT AS int_value,
       CASE int_value WHEN 1 THEN 'first' WHEN 2 THEN 'second' ELSE 'unknown' END AS case_label,
       CASE int_value WHEN 1 THEN 42 WHEN 2 THEN 65 ELSE 999 END::BIGINT AS case_code
FROM stream_elements
WHERE int_value IS NOT NULL
"""


def reply_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build replies by payload type: echo strings, double integers and drop other types."""
    payloads = load_table(spark, data_dir, "stream_elements").drop("int_value")
    return elements.answer_by_type(payloads, "payload").drop("payload")


def sort_elements_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all integer elements in descending order, breaking ties by arrival order."""
    return sort_desc(
        _load_integer_elements(spark, data_dir).drop("stream_name"),
        "int_value",
        ties_by="seq",
    )


SORTED_ELEMENTS_SQL = """
SELECT row_number() OVER (ORDER BY int_value DESC, seq) - 1 AS sort_no,
       seq, int_value::BIGINT AS int_value
FROM stream_elements
WHERE int_value IS NOT NULL
"""


def _load_integer_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the integer elements, cast to bigint to avoid arithmetic overflow."""
    integers = load_table(spark, data_dir, "stream_elements").where(
        F.isnotnull("int_value")
    )
    return integers.select("seq", "stream_name", F.col("int_value").cast("bigint"))
