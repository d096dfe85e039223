"""Build a mixed, tokenised training set from a raw corpus.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. Its
output is materialized as Parquet and read back as the next stage's `docs`. Every stage but the last
returns exactly the columns of the documents table. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import byte_bpe
from tallymill.llm.arrays import WORD_PATTERN
from tallymill.llm.frames import materialize_steps, with_row_index
from tallymill.llm.jaccard_join import drop_near_duplicates
from tallymill.llm.line_dedup import remove_boilerplate
from tallymill.llm.mixing import round_robin_weights, plan_mix
from tallymill.llm.quality_rules import apply_quality_rules, fit_quality_rules
from tallymill.llm.queries import load_corpus_table
from tallymill.session import build_session
from tallymill.sinks.tables import publish
from tallymill.workspace import scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the base rules or rules learned from the labels.

    Rules are evaluated on the full text without truncation, so duplicate rows get the same result.
    """
    rules = fit_quality_rules(docs, load_corpus_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).where("kept").select(DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that this leaves without words.

    A text, its exact and near duplicates and its excerpts count as one source, so their content is
    preserved and the next stage deduplicates them. Texts with no boilerplate pass through
    unchanged, even if null or empty. Long texts are checked in full, and duplicate rows get the
    same result.
    """
    is_boilerplate_only = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(
        WORD_PATTERN
    )
    cleaned = remove_boilerplate(docs.select(DOCUMENT_COLUMNS), spare_copies=True)
    filtered = cleaned.where(~is_boilerplate_only)
    return filtered.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest doc_id. Rows with no id or no words are all kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign source weights 1, 2 and 3 round-robin, and return the documents in mix order.

    A document appears once each time it is sampled, up to three times. Documents with no words are
    excluded.
    """
    return (
        plan_mix(docs, round_robin_weights(docs)).documents().select(DOCUMENT_COLUMNS)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, treating null as empty, and flag whether it round-trips.

    `position` is the row's 0-based index in the mix, so sorting by it restores the mix order across
    any number of files. Texts are not truncated, and duplicate rows each keep their own position.
    """
    encoded = byte_bpe.encode(
        with_row_index(docs), byte_bpe.read_vocabulary(), verified=True
    )
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trips", "position"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the documents table, materializing each result in the shared directory."""
    docs = load_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_steps(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds the documents and labels tables"
    )
    parser.add_argument("--publish-to", required=True, help="receives the training set")
    options = parser.parse_args()
    with scratch_scope():
        publish(run(build_session(), options.data_dir), options.publish_to)


if __name__ == "__main__":
    main()
