"""Tests for line and sentence splitting, word counts, tokenization and folder paths."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.functions import paths, text
from tallymill.plans.word_counts import total_words
from tests import by_hand
from tests.awkward_data import PATHS, TERMINATORS, TEXT_ATOMS
from tests.helpers import assert_rows_equal, evaluate

# Test cases: (line, word count, sentences, total word count across sentences).
LINES = [
    ("a b c", 3, ["a b c"], 3),
    ("", 1, [""], 1),
    ("   ", 0, ["   "], 0),
    ("a ", 1, ["a "], 1),
    (" a", 2, [" a"], 2),
    ("a  b", 3, ["a  b"], 3),
    ("a\tb", 1, ["a\tb"], 1),
    ("One two. Three.", 3, ["One two", "Three."], 3),
    ("a.b", 1, ["a.b"], 1),
    (". ", 1, [], 0),
    ("a . b", 3, ["a ", "b"], 2),
    ("a. . b", 3, ["a", "", "b"], 3),
    ("a. . ", 2, ["a"], 1),
]


def text_list_strategy(fragments):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=10).map("".join)
    return st.lists(text_strategy, min_size=100, max_size=200)


def test_word_counts_and_sentences_for_known_lines(spark):
    def count_words_by_sentence(line):
        return text.sum_over_array(text.split_sentences(line), text.word_count)

    lines, word_counts, sentences, sentence_word_counts = map(list, zip(*LINES))
    assert evaluate(spark, text.word_count, lines) == word_counts
    assert evaluate(spark, text.split_sentences, lines) == sentences
    assert evaluate(spark, count_words_by_sentence, lines) == sentence_word_counts


@given(lines=text_list_strategy(TEXT_ATOMS))
def test_word_counts_sentences_and_tokens_match_reference(spark, lines):
    assert evaluate(spark, text.word_count, lines) == list(
        map(by_hand.word_count, lines)
    )
    assert evaluate(spark, text.split_sentences, lines) == list(
        map(by_hand.sentences, lines)
    )
    assert evaluate(spark, text.line_tokens, lines) == list(map(by_hand.tokens, lines))


@given(texts=text_list_strategy(TEXT_ATOMS + TERMINATORS * 5))
def test_split_lines_matches_reference(spark, texts):
    texts = [None, *texts]
    assert evaluate(spark, text.split_lines, texts) == list(map(by_hand.lines, texts))


def test_handles_long_runs_of_separators(spark):
    lines = [". " * 300_000 + "x. . ", " " * 600_000 + "x ", ". " * 300_000]
    assert evaluate(spark, text.word_count, lines) == [300_002, 600_001, 300_000]
    assert list(map(len, evaluate(spark, text.split_sentences, lines))) == [
        300_001,
        1,
        0,
    ]


def test_enclosing_and_parent_folders_match_reference(spark):
    ancestors = list(map(by_hand.folders, PATHS))
    assert evaluate(spark, paths.enclosing_folders, PATHS) == ancestors
    assert evaluate(spark, paths.parent_folder, PATHS) == [
        max(f, default="") for f in ancestors
    ]


@pytest.mark.parametrize(
    "depth, expected", [(1, ["/a/", "/", ""]), (2, ["/a/b/", "/", ""])]
)
def test_folder_at_depth(spark, depth, expected):
    files = ["/a/b/c/d.txt", "/d.txt", "d.txt"]
    assert (
        evaluate(spark, lambda path: paths.folder_at_depth(path, depth), files)
        == expected
    )


def test_total_words_matches_known_totals(spark, small_dir, medium_dir):
    assert_rows_equal(total_words(spark, small_dir), [(1_829, 79_047)])
    assert_rows_equal(total_words(spark, medium_dir), [(9_344, 390_171)])
