"""Tests for HTML block features on synthetic pages, which must not depend on batching."""

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import html_extraction
from tallymill.llm.html_blocks import parse_blocks
from tallymill.llm.html_features import N_FEATURES, describe
from tallymill.llm.html_layouts import generate_page

EDGE_CASE_PAGES = [
    None,
    "",
    "words",
    "<p></p>",
    "<a href=x>link",
    "<div>" * 3_000 + "deep.",
    "<p>a<p>b",
]


def test_computes_features_for_article_with_comments():
    page = (
        "<nav><a href=/>Home</a></nav><main><article class=post><h1>Title</h1><p>A story of some"
        " length, with <a href=/x>a link</a>.</article><section><h2>2 comments</h2>"
        + "<div><b>ann</b><p>Nice.</div>" * 2
    )
    features = describe(parse_blocks(page))
    assert [
        "".join({0: "0", 1: "1"}.get(value, "~") for value in row) for row in features
    ] == [
        "~100000000001111000000000000000000~00111~00010010010~~",
        "~00010011111000000000000000000111~011011~00010~0110000",
        "~~0111000111000000000000000000111~011011~0000000110000",
        "~00010010010010000000000000000111~011000~0011100000100",
        "~01000000010010000000000000000111~010100~11111000001~0",
        "~00111000010010000000000000000111~010100~11101000001~~",
        "~01000000010010000000000000000111~010100~11111000001~0",
        "~00111000010010000000000000000111~010100~11101000001~~",
    ]
    expected_sums = [
        11.288295,
        17.585099,
        16.847548,
        14.360718,
        *[15.386569, 16.907182] * 2,
    ]
    assert list(map(sum, features)) == pytest.approx(expected_sums)


def test_batched_features_match_unbatched_with_null_edge_case_and_duplicate_pages():
    pages = [
        page
        for n in range(40)
        for page in (generate_page(str(n))[0], EDGE_CASE_PAGES[n % 7])
    ]
    pages += [page for page in (pages[0], *EDGE_CASE_PAGES) for _ in range(2)]
    batched = html_extraction._featurize_pages(pa.array(pages))
    for page, (blocks, features) in zip(pages, batched, strict=True):
        assert features.shape == (len(blocks), N_FEATURES)
        assert np.array_equal(features, describe(parse_blocks(page)))


def test_batches_small_pages_up_to_limit_and_isolates_oversized_page(monkeypatch):
    def describe_spy(blocks):
        batch_sizes.append(len(blocks))
        return describe(blocks)

    batch_sizes = []
    monkeypatch.setattr(html_extraction, "describe", describe_spy)
    monkeypatch.setattr(html_extraction, "BUNDLE_TAGS", 20)
    pages = pa.array([*["<p>a"] * 12, "<p>a" * 100, "<p>a"])
    assert len(list(html_extraction._featurize_pages(pages))) == len(pages)
    assert batch_sizes == [10, 2, 100, 1]
