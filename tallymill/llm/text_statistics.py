"""Text quality counts and ratios, computed using only Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.arrays import WORD_PATTERN

REPEAT_WINDOW = 8

_CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]+",
    "n_capitals": r"\p{Lu}+",
    "n_digits": r"[0-9]+",
    "n_exclamations": r"[!?]+",
}

# Maps each statistic to its (numerator, denominator) counts.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of word, line and character counts. Null text is treated as empty.

    Lines are split on LF and counted only if they contain a word. `n_dup_lines` counts duplicates
    of an earlier line. `n_repeat_words` counts the words covered by any REPEAT_WINDOW-word window
    that occurs more than once, including its first occurrence.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_distinct_words": F.size(F.array_distinct(tokenized["hashes"])),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokenized["hashes"]),
        }
        for name, pattern in _CHAR_COUNT_PATTERNS.items():
            counts[name] = F.length(
                F.concat_ws("", F.regexp_extract_all(text, F.lit(pattern), 0))
            )
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def build_tokenized(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        return F.struct(
            words.alias("words"), hashes.alias("hashes"), lines.alias("lines")
        )

    return _let(
        _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_tokenized),
        build_counts,
    )


def compute_text_statistics(counts: Column) -> dict[str, Column]:
    """Compute statistics that are largely independent of text length from a `text_counts` struct.

    `word_variety` is log1p(distinct words) / log1p(words). All are 0 for a text with no words.
    """
    n_words = F.greatest(counts["n_words"], F.lit(1))
    n_distinct = counts["n_distinct_words"]
    return {"word_variety": F.log1p(n_distinct) / F.log1p(n_words)} | {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }


def _count_repeated_words(hashes: Column) -> Column:
    def count_repeated(windows: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates,
            _let(_find_duplicate_window_starts(windows), _count_covered_words),
        ).otherwise(0)

    windows = _window_hashes(hashes, REPEAT_WINDOW)
    return F.when(
        F.size(hashes) > REPEAT_WINDOW, _let(windows, count_repeated)
    ).otherwise(0)


def _window_hashes(hashes: Column, width: int) -> Column:
    """Hash each `width`-word window by combining the hashes of two shorter windows covering it."""
    if width == 1:
        return hashes
    shift = width // 2

    def combine(sub_hashes: Column) -> Column:
        n_windows = F.size(sub_hashes) - shift
        left = F.slice(sub_hashes, 1, n_windows)
        right = F.slice(sub_hashes, 1 + shift, n_windows)
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    return _let(_window_hashes(hashes, width - shift), combine)


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return duplicate windows' start offsets in ascending order.

    Duplicates are found by sorting the window hashes and comparing adjacent entries.
    """

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_windows, index - 1)
            next_item = F.get(sorted_windows, index + 1)
            return (item["key"] == prev_item["key"]) | (item["key"] == next_item["key"])

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    indexed = F.transform(
        windows, lambda key, i: F.struct(key.alias("key"), i.alias("start"))
    )
    return _let(F.sort_array(indexed), get_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    def covered_length(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, covered_length), F.lit(0), lambda acc, n: acc + n
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is reused or used inside a loop."""
    return F.transform(F.array(value), func)[0]
