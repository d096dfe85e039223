"""Predict which application raised an alert from its description."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import enrich
from tallymill.sinks.tables import publish, read_published

# Pseudocount of negative examples added to every word, which lowers the confidence of rare words.
CONFIDENCE_SMOOTHING = 2


@dataclass(frozen=True)
class AlertSourceModel:
    """A decision list that classifies a description by its highest-confidence word.

    `clues` maps each `word` to its most frequent application (`points_to`) and a `confidence`.
    The model is stored as a table, so it scales to any number of words and applications, and can
    be queried to explain a prediction.
    """

    clues: DataFrame

    @classmethod
    def fit(cls, events: DataFrame) -> AlertSourceModel:
        """Fit on deduplicated alerts with a non-null `application`."""
        labeled = events.where(F.isnotnull("application"))
        examples = labeled.select("event_id", "application", "description").distinct()
        counts = _explode_words(examples).groupBy("word", "application").count()
        top_app = F.max(F.struct("count", "application"))
        return cls(
            counts.groupBy("word").agg(
                top_app["application"].alias("points_to"),
                (top_app["count"] / (F.sum("count") + CONFIDENCE_SMOOTHING)).alias(
                    "confidence"
                ),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AlertSourceModel:
        return cls(read_published(spark, path))

    def save(self, path: str) -> None:
        publish(self.clues, path)

    def predict(self, events: DataFrame) -> DataFrame:
        """Each alert once: `event_id`, its own `application` and the `predicted_application`.

        The prediction depends only on the `description`. It is null if the model saw no alerts.
        """
        scored_words = enrich(_explode_words(events), self.clues, "word")
        prediction = F.max(F.struct("confidence", "points_to"))["points_to"]
        alerts = scored_words.groupBy("event_id", "application")
        return alerts.agg(prediction.alias("predicted_application"))


def _explode_words(events: DataFrame) -> DataFrame:
    """Explode each description into one row per distinct run of letters.

    Numbers are ignored because they indicate a fault's severity, not its source. Every alert also
    gets an empty-string token, which provides a fallback to the most frequent application.
    """
    text = F.lower(F.coalesce("description", F.lit("")))
    words = F.array_union(
        F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), F.array(F.lit(""))
    )
    return events.select("event_id", "application", F.explode(words).alias("word"))
