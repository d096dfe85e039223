"""Predict a file's word count from its size and path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.paths import folder_at_depth
from tallymill.operators.joins import enrich
from tallymill.operators.word_counts import text_totals
from tallymill.sinks.tables import VersionedTable

_RATES_SCHEMA = "folder string, words_per_byte double"


def count_words_per_file(text_files: DataFrame) -> DataFrame:
    """Return `file_id`, `file_path`, `n_bytes` and `actual_words` for each readable file."""
    readable = text_files.where(F.isnotnull("file_text"))
    sized = readable.withColumn("n_bytes", F.octet_length("file_text").cast("bigint"))
    actual_words = F.col("total_words").alias("actual_words")
    return text_totals(sized, "file_text").select(
        "file_id", "file_path", "n_bytes", actual_words
    )


@dataclass(frozen=True)
class WordForecast:
    """Per-folder model of words per byte, a rate that varies with language and script.

    Folder paths are truncated to `depth`. Folders missing from `rates` fall back to `overall_rate`.
    """

    rates: DataFrame
    overall_rate: float
    depth: int

    @classmethod
    def fit(cls, files: DataFrame, depth: int = 1, min_files: int = 4) -> WordForecast:
        """Fit on the output of `count_words_per_file`.

        A folder's rate is the median over its files, which is robust to outliers. It is kept only
        if the overall rate falls outside the folder's interquartile range.
        """
        ratio = F.try_divide(F.sum("actual_words"), F.sum("n_bytes"))
        overall_rate = files.agg(ratio).first()[0] or 0.0
        rate = F.col("actual_words") / F.col("n_bytes")
        folder_stats = (
            files.where(F.col("n_bytes") > 0)
            .groupBy(folder_at_depth(F.col("file_path"), depth).alias("folder"))
            .agg(
                F.count("*").alias("n_files"),
                F.percentile_approx(rate, [0.25, 0.5, 0.75]).alias("quartiles"),
            )
        )
        q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
        use_folder_rate = (F.col("n_files") >= min_files) & ~F.lit(
            overall_rate
        ).between(q1, q3)
        rates = folder_stats.where(use_folder_rate).select(
            "folder", median.alias("words_per_byte")
        )
        return cls(rates, overall_rate, depth)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordForecast:
        table = VersionedTable(spark, path)
        metadata = table.journal.last()
        if not metadata:
            raise FileNotFoundError(f"no model has been saved at {path}")
        rates = spark.read.schema(_RATES_SCHEMA).parquet(*table.folders())
        return cls(rates, metadata["overall_rate"], metadata["depth"])

    def save(self, path: str) -> None:
        table = VersionedTable(self.rates.sparkSession, path)
        table.replace(
            self.rates, "parquet", overall_rate=self.overall_rate, depth=self.depth
        )

    def predict(self, files: DataFrame) -> DataFrame:
        """Add `predicted_words` to files that have a `file_path` and `n_bytes`."""
        with_folder = files.withColumn(
            "folder", folder_at_depth(F.col("file_path"), self.depth)
        )
        rate = F.coalesce("words_per_byte", F.lit(self.overall_rate))
        predicted = (F.col("n_bytes") * rate).alias("predicted_words")
        return enrich(with_folder, self.rates, "folder").select(
            *files.columns, predicted
        )
