"""Model training and batch inference jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.models.alert_source import AlertSourceModel
from tallymill.models.word_forecast import WordForecast, count_words_per_file
from tallymill.sinks.tables import publish
from tallymill.sources.tables import read_table
from tallymill.workspace import materialize


def train_word_forecast(spark: SparkSession, files_path: str, model_path: str) -> None:
    """Train a model on a table of text files to predict word counts from file size and path."""
    counts = materialize(
        count_words_per_file(read_table(spark, files_path, "text_files")), "counted"
    )
    WordForecast.fit(counts).save(model_path)


def forecast_words(
    spark: SparkSession, sizes_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Predict word totals for uncounted files from a table of their paths and sizes."""
    sizes = read_table(spark, sizes_path, "file_sizes")
    return publish(WordForecast.load(spark, model_path).predict(sizes), output_path)


def train_alert_classifier(
    spark: SparkSession, events_path: str, model_path: str
) -> None:
    """Train a classifier that predicts an alert's application from its description."""
    AlertSourceModel.fit(read_table(spark, events_path, "pager_events")).save(
        model_path
    )


def predict_alert_sources(
    spark: SparkSession, events_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Predict the application for each alert where it is null."""
    events = read_table(spark, events_path, "pager_events")
    unlabeled = events.where("application IS NULL")
    return publish(
        AlertSourceModel.load(spark, model_path).predict(unlabeled), output_path
    )
