"""Read Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.sinks.tables import VersionedTable, read_published
from tallymill.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read plain Parquet, or a table published by an upstream job, with the named schema.

    Raises ValueError if a declared column is missing, rather than letting Spark fill it with nulls.
    """
    folders = VersionedTable(spark, path).folders()
    stored = read_published(spark, path) if folders else spark.read.parquet(path)
    table = spark.read.schema(SCHEMAS[schema_name]).parquet(*(folders or [path]))
    missing = [name for name in table.columns if name not in stored.columns]
    if missing:
        raise ValueError(
            f"{path} is not a {schema_name} table: it lacks {', '.join(missing)}"
        )
    return table


def stream_table(
    spark: SparkSession, path: str, schema_name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive anywhere under `path` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[schema_name]).option(
        "recursiveFileLookup", True
    )
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)
