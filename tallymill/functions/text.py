"""Expressions for counting words and splitting text into lines, sentences and tokens.

These expressions scan the entire corpus, so they use plain substring search instead of regular
expressions wherever possible.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTENCE_SEPARATOR = ". "

# The lookbehind anchors the match to the first separator in a run, keeping matching time linear.
_TRAILING_SEPARATORS = r"(?<!\. )(?:\. )++\z"


def word_count(text: Column) -> Column:
    """Count the fields delimited by single spaces (U+0020), excluding trailing empty fields.

    Leading and inner empty fields count, so " a" has 2 words and "a  b" has 3. An empty string
    has 1 word and a string of only spaces has none.
    """
    trimmed_bytes = F.octet_length(F.rtrim(text))
    n_separators = trimmed_bytes - F.octet_length(replace_all(text, {" ": ""}))
    count = (
        F.when(text == "", 1).when(trimmed_bytes == 0, 0).otherwise(n_separators + 1)
    )
    return count.cast("bigint")


def split_lines(text: Column) -> Column:
    """Split text into lines on LF, CRLF or CR.

    Blank lines are kept. A trailing terminator adds no line, and null or empty text has no lines.
    """
    terminator_bytes = (
        F.when(text.endswith("\r\n"), 2)
        .when(text.endswith("\n") | text.endswith("\r"), 1)
        .otherwise(0)
    )
    body_bytes = F.octet_length(text) - terminator_bytes
    body = F.substring(text.cast("binary"), 1, body_bytes).cast("string")
    normalized = replace_all(body, {"\r\n": "\n", "\r": "\n"})
    lines = F.split(F.when(text.contains("\r"), normalized).otherwise(body), "\n")
    return F.when(text != "", lines).otherwise(F.array())


def split_sentences(line: Column) -> Column:
    """Split a line on ". " into untrimmed sentences, dropping trailing empty ones.

    An empty line is one empty sentence, and a line of only separators has no sentences.
    """
    ends_with_sep = line.endswith(SENTENCE_SEPARATOR)
    body = F.when(
        ends_with_sep, F.regexp_replace(line, _TRAILING_SEPARATORS, "")
    ).otherwise(line)
    return (
        F.when(~line.contains(SENTENCE_SEPARATOR), F.array(line))
        .when(ends_with_sep & (body == ""), F.array())
        .otherwise(F.split(body, r"\. "))
    )


def line_tokens(line: Column) -> Column:
    """Split a line on spaces into non-empty tokens, without normalizing them."""
    return F.array_remove(F.split(line, " "), "")


def tokenize_text(text: Column) -> Column:
    """Split text into tokens on spaces and line breaks."""
    return line_tokens(replace_all(text, {"\r": " ", "\n": " "}))


def sum_over_array(array: Column, func: Callable[[Column], Column]) -> Column:
    """Sum `func` over the elements of an array. This runs per row and needs no shuffle."""
    return F.aggregate(array, F.lit(0).cast("bigint"), lambda acc, x: acc + func(x))


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal substring replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
