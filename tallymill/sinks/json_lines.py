"""Write and read exports stored as folders of UTF-8 JSON Lines files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.json_records import RecordFormat
from tallymill.sinks.tables import VersionedTable


def export_json(
    df: DataFrame, record_format: RecordFormat, path: str, folder_per: str | None = None
) -> None:
    """Overwrite the export at `path` with one JSON object per row.

    If `folder_per` is set, partition the output by that column. Each task writes its own files to
    each partition, so a skewed value causes neither a shuffle nor a single-writer bottleneck.
    """
    lines_df = df.withColumn("value", record_format.encode())
    table = VersionedTable(df.sparkSession, path)
    if folder_per is None:
        table.replace(lines_df.select("value"), "text")
    else:
        output_df = lines_df.select(
            "value", _safe_folder_name(F.col(folder_per)).alias("listing")
        )
        table.replace(output_df, "text", partition_by=["listing"])


def read_export(
    spark: SparkSession, record_format: RecordFormat, path: str
) -> DataFrame:
    """Read the records exported to `path`, keeping each raw JSON line as `record_json`."""
    folders = VersionedTable(spark, path).folders()
    if not folders:
        raise FileNotFoundError(f"nothing has been exported to {path}")
    lines_df = spark.read.text(folders, recursiveFileLookup=True).toDF("record_json")
    return lines_df.withColumn(
        "record", record_format.decode(F.col("record_json"))
    ).select("record.*", "record_json")


def _safe_folder_name(value: Column) -> Column:
    """Build a unique, filesystem-safe name from a sanitized prefix and a hash of `value`."""
    prefix = F.substring(F.regexp_replace(value, "[^A-Za-z0-9]", "_"), 1, 40)
    return F.concat(prefix, F.lit("-"), F.md5(value))
