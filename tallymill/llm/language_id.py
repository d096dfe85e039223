"""Identify the languages of a text and their proportions (after Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed letter n-grams, and each text as a mixture
of languages. Expectation-maximisation estimates the proportions, and a language is added to the
mixture only if it raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import RaggedArray, pad_texts
from tallymill.llm.blocks import Columns, add_columns, emit_rows, valid_text
from tallymill.llm.characters import LETTER, class_table, code_points

UNDETERMINED = "und"

NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Weight for smoothing each language towards the mean, so an unseen n-gram rules out no language.
SHARED_WEIGHT = 0.02

MAX_ITERATIONS = 30
TOLERANCE = 1e-3

# An odd multiplier near 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageProfiles(NamedTuple):
    """Language names and `likelihoods[bucket, language]`, relative to each bucket's mean."""

    names: list[str]
    likelihoods: np.ndarray


def fit_language_profiles(
    docs: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Fit n-gram profiles on all rows with a non-null `lang` and at least one letter in `text`.

    The model is broadcast at 0.5 MB per language, so exceeding `max_languages` raises ValueError.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(valid_text(), "lang")
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    names = sorted(row.lang for row in language_rows)
    char_classes_bc = docs.sparkSession.sparkContext.broadcast(class_table())

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(names) << BUCKET_BITS, np.int64)
        for batch in batches:
            ngrams = _letter_ngrams(batch["text"], char_classes_bc.value)
            language_idx = pc.index_in(batch["lang"], pa.array(names)).to_numpy()
            np.add.at(
                counts, ngrams.per_value(language_idx << BUCKET_BITS) + ngrams.values, 1
            )
        cells = np.flatnonzero(counts)
        yield cells, counts[cells]

    partial_counts = emit_rows(labelled, "cell int, count bigint", count_ngrams)
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(names), 2**BUCKET_BITS), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()

    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    mean = frequencies.sum(axis=0) / max(1, len(observed))
    relative = np.divide(
        frequencies, mean, out=np.ones_like(frequencies), where=mean > 0
    )
    likelihoods = (1 - SHARED_WEIGHT) * relative + SHARED_WEIGHT
    return LanguageProfiles(
        [names[n] for n in observed], np.ascontiguousarray(likelihoods.T)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = NGRAM_LENGTH / 2
) -> DataFrame:
    """Add `languages`, a language-to-proportion map, and its top entry as `lang_pred` and `score`.

    Each additional language costs `penalty` times the log of the n-gram count. The default is the
    Bayesian information criterion, adjusted for overlapping n-grams. Ties go to the first name. The
    result is UNDETERMINED with score 0 if the text is null or has no letters, or if `profiles` has
    no languages. Each row is classified independently on its full text.
    """
    names = profiles.names
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (profiles.likelihoods, class_table())
    )

    def predict(ngrams: np.ndarray) -> tuple[str, float, list[tuple[str, float]]]:
        if not len(ngrams) or not names:
            return UNDETERMINED, 0.0, []
        buckets, counts = np.unique(ngrams, return_counts=True)
        likelihoods = model_bc.value[0].take(buckets, axis=0).T.astype(float, order="C")
        cost = penalty * math.log(len(ngrams)) / len(ngrams)
        selected, proportions = select_mixture(likelihoods, counts / len(ngrams), cost)
        mixture = [
            (names[n], p) for n, p in zip(selected, proportions.round(6).tolist())
        ]
        return *max(mixture, key=lambda item: item[1]), mixture

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for batch in batches:
            yield list(
                zip(*map(predict, _letter_ngrams(batch, model_bc.value[1]).rows()))
            )

    schema = "lang_pred string, score double, languages map<string, double>"
    return add_columns(docs, valid_text(), schema, predict_batches)


def select_mixture(
    likelihoods: np.ndarray, weights: np.ndarray, cost: float
) -> tuple[list[int], np.ndarray]:
    """Return the selected rows of `likelihoods` and their proportions, given n-gram `weights`.

    Uses greedy forward selection, refitting the proportions for each candidate. The mixture of all
    languages ranks the candidates and bounds the gain, stopping the search if it can't beat `cost`.
    """
    n_languages = len(likelihoods)
    full_mixture, max_loglik = _run_em(
        likelihoods, weights, np.full(n_languages, 1 / n_languages)
    )
    first, *others = np.argsort(-full_mixture, kind="stable").tolist()
    selected = [first]
    proportions = np.ones(1)
    loglik = np.log(likelihoods[first]) @ weights
    for language in others:
        if max_loglik - loglik <= cost:
            break
        trial = [*selected, language]
        trial_proportions, trial_loglik = _run_em(
            likelihoods[trial], weights, full_mixture[trial]
        )
        if trial_loglik - loglik > cost:
            selected = trial
            proportions = trial_proportions
            loglik = trial_loglik
    return selected, proportions


def _run_em(
    likelihoods: np.ndarray, weights: np.ndarray, proportions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Refine `proportions` by expectation-maximisation. Return them and the mean log-likelihood."""
    for _ in range(MAX_ITERATIONS):
        previous = proportions
        proportions = proportions * (
            likelihoods @ (weights / (proportions @ likelihoods))
        )
        if math.dist(previous.tolist(), proportions.tolist()) < TOLERANCE:
            break
    return proportions, np.log(proportions @ likelihoods) @ weights


def _letter_ngrams(texts: pa.Array, char_classes: np.ndarray) -> RaggedArray:
    """Hash each text's n-grams to buckets, lowercasing and collapsing non-letters to one space."""
    pad_offsets = np.arange(NGRAM_LENGTH - 1)
    chars = code_points(pad_texts(pc.utf8_lower(texts), " " * len(pad_offsets), " "))
    is_letter = char_classes.take(chars.values) == LETTER
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[chars.firsts[:, None] + pad_offsets] = True
    letters = chars.holding(chars.values * is_letter).where(keep_mask)

    hashes = np.zeros_like(letters.values)
    for _ in range(NGRAM_LENGTH):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + letters.values) * _HASH_MULTIPLIER
    is_full_ngram = np.ones(len(hashes), bool)
    is_full_ngram[letters.firsts[:, None] + pad_offsets] = False
    return letters.holding((hashes >> 32 - BUCKET_BITS).astype(np.int32)).where(
        is_full_ngram
    )
