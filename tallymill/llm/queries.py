"""Predefined queries that run each operator over a full table in a data directory.

Constants ending in `_SQL` are DuckDB reference queries for the parts of a result SQL can express.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import byte_bpe
from tallymill.llm.clustering import cluster_vectors
from tallymill.llm.divergence import compute_source_divergence
from tallymill.llm.html_extraction import extract_main_text, fit_block_classifier
from tallymill.llm.html_layouts import generate_synthetic_pages
from tallymill.llm.jaccard_join import similarity_classes
from tallymill.llm.language_id import fit_language_profiles, identify_languages
from tallymill.llm.language_model import fit_language_model, score_texts
from tallymill.llm.line_dedup import remove_boilerplate
from tallymill.llm.mixing import round_robin_weights, plan_mix
from tallymill.llm.quality_classifier import fit_quality_model, score_quality
from tallymill.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from tallymill.llm.toxicity import fit_toxicity_model, score_toxicity
from tallymill.llm.unigrams import count_unigrams, score_unigrams
from tallymill.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}

# Minimum score to classify a document as good. The threshold errs towards keeping documents.
MIN_GOOD_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_WORDS = _WORDS.format(_LOWER_TEXT)


def load_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table using its schema from CORPUS_SCHEMAS."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Flag rows held out from training. Rows with a null `doc_id` are always held out."""
    row_fold = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return F.coalesce(row_fold == fold, F.lit(True)).alias("held_out")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.85 on 4-word shingles)."""
    return similarity_classes(
        load_corpus_table(spark, data_dir), width=4, threshold=0.85
    )


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
members AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
    ]) AS shingle
    FROM worded
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN members USING (doc_id) GROUP BY ALL
),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM members x JOIN members y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a nearest-neighbour classifier, using a 20% holdout."""
    docs = load_corpus_table(spark, data_dir)
    held_out = _is_held_out(0, 5)
    model = fit_quality_model(
        docs, load_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page, excluding boilerplate."""
    pages = load_corpus_table(spark, data_dir, "pages")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    extracted = extract_main_text(
        pages, fit_block_classifier(generate_synthetic_pages(spark))
    )
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the SHA-256 of its token ids and decoded bytes."""
    vocabulary = byte_bpe.read_vocabulary()
    encoded = byte_bpe.encode(
        load_corpus_table(spark, data_dir), vocabulary, packed=True
    )
    return byte_bpe.decode(
        encoded.select("doc_id", "n_tokens", "token_ids"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with round-robin source weights of 1, 2 and 3."""
    docs = load_corpus_table(spark, data_dir)
    return plan_mix(docs, round_robin_weights(docs)).report()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its results for the base and learned quality rules."""
    docs = load_corpus_table(spark, data_dir)
    rules = fit_quality_rules(docs, load_corpus_table(spark, data_dir, "labels"))
    results = apply_quality_rules(docs, rules)
    return results.select("doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rule")


BASE_VERDICTS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)), lambda line: len({_WORDS.format("line")}) > 0
        ) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS i,
        unnest([array_to_string(words[n:n + 7], ' ') FOR n IN range(1, len(words) - 6)]) AS run
    FROM split
),
repeated AS (SELECT doc_id, i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model, using a 10% holdout.

    `base_score` is the baseline log10 probability from exact unigram counts. Returns one row per
    input row, even for duplicate or null ids. Rows with a null id are held out.
    """
    docs = load_corpus_table(spark, data_dir)
    held_out = _is_held_out(0, 10)
    train_docs = docs.where(~held_out)
    unigrams = count_unigrams(train_docs)
    join_key = F.struct("doc_id", "text_hash").alias("row")
    baseline = score_unigrams(docs, unigrams).select(
        join_key, "n_known", "unigram_score"
    )
    scores = score_texts(docs, fit_language_model(train_docs)).select("*", join_key)
    return scores.join(baseline.dropDuplicates(["row"]), "row").select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(unigrams.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's main language and its proportion, using a 25% holdout."""
    docs = load_corpus_table(spark, data_dir)
    held_out = _is_held_out(2, 4)
    predictions = identify_languages(docs, fit_language_profiles(docs.where(~held_out)))
    n_languages = F.size("languages").alias("n_languages")
    return predictions.select("doc_id", held_out, "lang_pred", "score", n_languages)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in four or more sources from each document."""
    cleaned = remove_boilerplate(load_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM numbered
),
spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 4 AS is_removed
    FROM lines GROUP BY content
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '') AS kept
    FROM lines JOIN spread USING (content) GROUP BY doc_id
)
SELECT doc_id, source, kept AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 64-dimensional embedding's k-means cluster and distance (k=8, 10 iterations)."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    return cluster_vectors(
        embeddings, dimensions=64, n_clusters=8, n_rounds=10, seed=3
    ).members


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its highest window toxicity probability, using a 20% holdout."""
    docs = load_corpus_table(spark, data_dir)
    held_out = _is_held_out(0, 5)
    model = fit_toxicity_model(
        docs, load_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= MIN_TOXIC_SCORE).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source divergence and each source's overrepresented terms, per language."""
    return compute_source_divergence(load_corpus_table(spark, data_dir))


SOURCE_DIVERGENCES_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
occurrences AS (SELECT row_no, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT row_no) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, count(row_no)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER own AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)
            // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER own) AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
),
findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce(sum(abs(x.p - y.p)), 0)::BIGINT AS value
    FROM sources a
    JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
"""
