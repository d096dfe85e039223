"""Generated sources. Spark rows are unordered, so each element has an explicit index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sequence_source(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Return the integers from `first` to `last` inclusive as (`element_no`, `element`)."""
    indices = spark.range(max(last - first + 1, 0)).toDF("element_no")
    return indices.withColumn("element", F.col("element_no") + first)


def list_source(
    spark: SparkSession, values: Sequence, element_type: str = "bigint"
) -> DataFrame:
    """Return `values`, indexed in order, as (`element_no`, `element`)."""
    elements = F.lit(list(values)).cast(f"array<{element_type}>")
    indexed = spark.range(1).select(
        F.posexplode(elements).alias("element_no", "element")
    )
    return indexed.withColumn("element_no", F.col("element_no").cast("bigint"))


def single_source(
    spark: SparkSession, value: object, element_type: str = "bigint"
) -> DataFrame:
    """Return a source with exactly one element."""
    return list_source(spark, [value], element_type)


def create_metrics_row(spark: SparkSession, **metrics: int) -> DataFrame:
    """Return a single-row DataFrame with one bigint column per metric."""
    columns = (
        F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)


def empty_source(
    spark: SparkSession, schema: str = "element_no bigint, element bigint"
) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema).fields
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(null_columns).limit(0)


def counter_stream(spark: SparkSession, rows_per_batch: int) -> DataFrame:
    """Return an unbounded stream whose `element` column counts up from 1."""
    reader = spark.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", rows_per_batch
    )
    return reader.load().select((F.col("value") + 1).alias("element"))
