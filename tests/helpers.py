from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallymill.sources.arrivals import FileArrivalWatcher
from tallymill.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema, rows):
    """Build an Arrow table. `schema` is a table name in SCHEMAS or a DDL schema string."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def append_parquet_file(directory, schema, rows):
    """Add one Parquet file to a directory and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    temp_path = Path(directory) / f"_{uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(schema, rows), temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))
    return str(directory)


def ingest_new_lines(spark, input_dir, job_path, *options):
    """Incrementally ingest a directory and return the lines from this and all previous runs."""
    watcher = FileArrivalWatcher(spark, str(input_dir), f"{job_path}/notices", *options)
    watcher.look()
    writer = watcher.lines().writeStream.trigger(availableNow=True)
    query = writer.start(
        f"{job_path}/lines", checkpointLocation=f"{job_path}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema("line_text string").parquet(f"{job_path}/lines")


def delete_last_commit(job_path):
    """Delete the latest checkpoint commit to simulate a crash just before the batch commits."""
    commits_dir = Path(job_path.removeprefix("file:"), "checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def to_tuples(table):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(table, expected, source=""):
    """Assert that the rows match `expected`, ignoring order but counting duplicates."""
    actual_counts = Counter(to_tuples(table))
    expected_counts = Counter(expected)
    unexpected = list((actual_counts - expected_counts).items())[:5]
    missing = list((expected_counts - actual_counts).items())[:5]
    assert (
        actual_counts == expected_counts
    ), f"{source} unexpected: {unexpected}, missing: {missing}"


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_tuples(expected), data_dir)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def records(data_dir, name):
    """Read a Parquet table's distinct rows as objects with one attribute per column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    distinct_rows = dict.fromkeys(to_tuples(table))
    return [
        SimpleNamespace(**dict(zip(table.schema.names, row))) for row in distinct_rows
    ]


def evaluate(spark, expression, texts):
    """Evaluate `expression(text)` for each text and return the results in input order."""
    df = create_df(spark, "place bigint, text string", list(enumerate(texts)))
    values = dict(to_tuples(df.select("place", expression(F.col("text")))))
    return [values[index] for index in range(len(texts))]
