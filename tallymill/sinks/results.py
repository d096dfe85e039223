"""Basic result sinks: Parquet, console and no-op."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.sinks.tables import publish

Sink = Literal["parquet", "console", "noop"]


def write_result(df: DataFrame, sink: Sink, path: str | None = None) -> None:
    """Publish `df` to `path`, print it, or evaluate and discard it, depending on `sink`."""
    _validate_sink(sink, path)
    if sink == "parquet":
        publish(df, path)
    elif sink == "console":
        print_rows(df)
    else:
        write_noop(df)


def result_writer(
    stream_df: DataFrame, sink: Sink, path: str | None = None
) -> DataStreamWriter:
    """Build the streaming equivalent of `write_result`. Parquet writes are exactly-once."""
    _validate_sink(sink, path)
    if sink == "console":
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: print_rows(batch_df)
        )
    writer = stream_df.writeStream.format(sink)
    return writer.option("path", path) if sink == "parquet" else writer


def print_rows(df: DataFrame) -> None:
    """Print each row as a JSON line, fetching one partition at a time to the driver."""
    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    for (json_line,) in df.select(json_col).toLocalIterator():
        print(json_line)


def write_noop(df: DataFrame) -> None:
    """Evaluate every row without writing any output."""
    df.write.format("noop").mode("append").save()


def _validate_sink(sink: str, path: str | None) -> None:
    if sink not in get_args(Sink):
        raise ValueError(
            f"unknown sink {sink!r}; choose from {', '.join(get_args(Sink))}"
        )
    if sink == "parquet" and path is None:
        raise ValueError("the parquet sink needs a path")
