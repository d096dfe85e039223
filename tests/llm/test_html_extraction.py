"""Tests for main-text extraction on synthetic pages and the underlying min-cut solver."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from tallymill.llm import html_extraction, queries
from tallymill.llm.html_extraction import extract_main_text, fit_block_classifier
from tallymill.llm.html_features import N_FEATURES
from tallymill.llm.html_layouts import generate_synthetic_pages
from tallymill.llm.min_cut import solve_min_cut
from tallymill.llm.perceptron import Perceptron
from tests.helpers import create_df, records
from tests.llm.corpora import (
    collect_sorted_by_id,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, html string"

ONE, TWO, NOISE = (f"{generate_text(seed, 40).capitalize()}." for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title {ONE} Yes. {TWO}"
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a></li>" * 6 + "</ul>"
COMMENTS = f"<div><b>ann</b><p>{NOISE}</p></div>" * 8

LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</p></aside></main><footer><p>{NOISE}</p></footer>",
    f"<div id='topNav'>{LINKS}</div><div class='cookie-banner'><p>{NOISE}</p></div>"
    f"<div class='post'>{ARTICLE_HTML}</div><div id='comments'>{COMMENTS}</div>",
    f"<div class='c1'>{LINKS}</div><div class='c2'>{ARTICLE_HTML}</div><div class='c3'>{COMMENTS}</div>"
    "<div class='c4'>&copy; Nobody. All rights reserved.</div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td colspan=2>&copy; Nobody</table>",
    f"<body class='has-sidebar'><form><div class='sidebar-layout'><div>{ARTICLE_HTML}</div>"
    f"<div class='sidebar'><p>{NOISE}</p></div></div></form>",
    f"<article><header><h1>Title</h1></header><p>{ONE}<div class='ad'>{NOISE}</div><p>Yes.<p>{TWO}"
    f"{LINKS}<form><label>Your name</label><input><button>Send</button></form>"
    f"<article><p>{NOISE}</p></article><footer>Filed under things.</footer></article>",
    f"<title>Not this</title><script>a = '</p><p>no'</script><style>p {{}}</style><!-- <p>no -->"
    f"<main>{ARTICLE_HTML}<p hidden>no</p><div style='display: none'><p>no</p></div></main>",
    f"<div>{LINKS}</div><div><h1>Title</h1><div>{ONE}<br><br>Yes.<br>{TWO}</div></div>",
    f"<div>{LINKS}</div><div><h1>Title</h1><section><p>{ONE}</p><p>Yes.</p></section>"
    f"<section><p>{TWO}</p></section></div><div><a href='/'>Home</a> | 2025</div>",
    f"<article class='post comments-open'>{ARTICLE_HTML}</article><ol class='comments'>{COMMENTS}</ol>",
    f"<div class='has-sidebar'><h2 id='related'>Title</h2><p>{ONE}<p>Yes.<p>{TWO}</div>{LINKS}",
    f"<div id='header'><h1>Site</h1></div><div class='post'><div class='post-header'><h2>Title</h2>"
    f"</div><p>{ONE}</p><blockquote><p>Yes.</p></blockquote><p>{TWO}</p></div>",
    f"<main><header><h1>Title</h1></header><p>{ONE}<ul><li>Yes.</ul><p>{TWO}</main>",
    f"<div>{LINKS}</div><div><div><h1>Title</h1></div><div><p>{ONE}</p></div><div><p>Yes.</p></div>"
    f"<div><p>{TWO}</p></div></div><div><p>We use cookies. <a href='/ok'>Accept</a></p></div>",
    f"{LINKS}{ARTICLE_HTML}{LINKS}",
    f"<div class='x'><article><h3><a href='/1'>Teaser</a></h3><p>Short words.</p></article></div>"
    f"<div class='y'>{ARTICLE_HTML}</div>",
]

ANCHOR_LAYOUTS = [
    f"{LINKS}<article><a name='top'>{ARTICLE_HTML}</article>",
    f"<div><h1><a href='/'>Site</a></h1></div><article><h1><a href='/title'>Title</a></h1>"
    f"<p>{ONE}<p>Yes.<p>{TWO}</article>",
    f"<article><h2><a href='#title'>Title</a></h2><p>{ONE}<p>Yes.<p>{TWO}"
    "<p><a href='#title'>Back to top</a><h3><a href='/next'>Next story</a></h3></article>",
]

H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1>", "h2>")
MISLEADING_LAYOUTS = [
    f"{LINKS}<article class='post comments-open'>{H2_ARTICLE_HTML}</article>",
    f"<form>{LINKS}<div>{H2_ARTICLE_HTML}</div></form>",
    f"<nav>{LINKS}</nav><form action='/'>{H2_ARTICLE_HTML}</form><footer>&copy; Nobody</footer>",
    f"<div class='content-sidebar-wrap'><div>{H2_ARTICLE_HTML}</div><aside>{NOISE}</aside></div>",
    f"<div class='content-sidebar-wrap'>{H2_ARTICLE_HTML}</div><div id='comments'>{COMMENTS}</div>",
    f"<nav>{LINKS}</nav><article><article>{ARTICLE_HTML}</article></article>",
    f"<article class='outer'><article>{H2_ARTICLE_HTML}</article>{LINKS}</article>",
    f"<article><h1>Title</h1><p>{ONE}</p><section id='side-effects'><h2>Yes.</h2><p>{TWO}</p>"
    "</section></article>",
    f"<article><h1>Title</h1><section id='social-history'><p>{ONE}</section><p>Yes.<p>{TWO}",
    f"<main>{ARTICLE_HTML}<section><h2>What readers say</h2>{COMMENTS}</section></main>",
    f"<main>{ARTICLE_HTML}<div class='x7'>{COMMENTS}</div></main>",
    f"<main><div>{ARTICLE_HTML}</div><section><h2>3 Comments</h2>{f'<p>{NOISE}</p>' * 3}</section></main>",
    f"<div id='left-sidebar'><p>{NOISE}</div><div>{ARTICLE_HTML}</div><div id='site-footer'><p>{NOISE}",
]

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just words": "just words",
    f"<nav>{LINKS}</nav><article></article><footer><p>{NOISE}</p></footer>": "",
    "<article><p> a&amp;b &lt;i&gt;\n\t&#233;&#xE9;&eacute; </p></article>": "a&b <i> ééé",
    "<article><p>un<b>bro</b>ken <a href=x>link</a> in text<br>next": "unbroken link in text next",
    "<article><ul><li>one<li>two</ul><table><tr><td>3<td>4</table></article>": "one two 3 4",
    "</div></p><article><![bogus]><p>1 < 2 &#" + "9" * 5_000 + ";": "1 < 2 �",
    "<article>one</p>two</br>three</article>": "one two three",
    "<article><ul><li hidden>no<li>One.</ul><p hidden>no<p>Two.</article>": "One. Two.",
    "<p>Cut off." + "<a " * 100_000: "Cut off.",
    "<p>Cut off." + "<!-- <b>" * 100_000: "Cut off.",
    "<p>Cut off.<script>if (a <b) {": "Cut off.",
    "<div>" * 20_000 + "deep.": "deep.",
    "<article>"
    + "<p>Line.</p><div class=ad>Buy</div>" * 20_000: " ".join(["Line."] * 20_000),
}


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(generate_synthetic_pages(spark))


def extract(spark, pages, classifier):
    return collect_sorted_by_id(
        extract_main_text(
            create_df(spark, PAGES_SCHEMA, list(enumerate(pages))), classifier
        ),
        "text",
    )


def test_extracts_article_from_varied_layouts(spark, classifier):
    assert extract(spark, LAYOUTS, classifier) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_anchors_and_self_linking_titles_are_not_treated_as_navigation(
    spark, classifier
):
    assert extract(spark, ANCHOR_LAYOUTS, classifier) == [ARTICLE_TEXT] * len(
        ANCHOR_LAYOUTS
    )


def test_keeps_article_and_drops_comments_despite_misleading_markup(spark, classifier):
    assert extract(spark, MISLEADING_LAYOUTS, classifier) == [ARTICLE_TEXT] * len(
        MISLEADING_LAYOUTS
    )


def test_handles_edge_cases_and_malformed_html(spark, classifier):
    assert extract(spark, EXPECTED_TEXT_BY_HTML, classifier) == list(
        EXPECTED_TEXT_BY_HTML.values()
    )


def test_held_out_accuracy_is_high_only_with_trained_weights(spark, classifier):
    def compute_accuracy(model):
        pages = extract_main_text(generate_synthetic_pages(spark, 500, seed=1), model)
        return pages.where("text = main_text").count() / 500

    assert compute_accuracy(classifier) > 0.85
    assert compute_accuracy(Perceptron(*map(np.zeros_like, classifier))) < 0.1


def test_classifier_follows_training_labels_over_markup(spark):
    examples = create_df(
        spark, "html string, main_text string", [(LAYOUTS[0], NOISE), (None, None)]
    )
    noise_classifier = fit_block_classifier(
        with_conflicting_columns(examples, "features")
    )
    assert extract(spark, LAYOUTS[:1], noise_classifier) == [f"{NOISE} {NOISE}"]


def test_smoothing_labels_ambiguous_block_from_neighbours(spark, monkeypatch):
    page = f"<article><p>{ONE}</p><div><a href=x>see</a></div><p>{TWO}</p></article>"
    length_classifier = Perceptron(
        np.eye(N_FEATURES, 1), np.zeros(1), np.array([10]), np.array([-3])
    )
    assert extract(spark, [page], length_classifier) == [f"{ONE} see {TWO}"]
    monkeypatch.setattr(html_extraction, "SMOOTHNESS", 0)
    assert extract(spark, [page], length_classifier) == [f"{ONE} {TWO}"]


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark, classifier):
    rows = [(1, LAYOUTS[0]), (1, LAYOUTS[0]), (None, LAYOUTS[1]), (2, None)]
    extracted = extract_main_text(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows), "text"),
        classifier,
    )
    assert sorted(row.text for row in extracted.collect()) == ["", *[ARTICLE_TEXT] * 3]
    assert preserves_conflicting_columns(extracted)
    assert extract(spark, [], classifier) == []
    assert extract(
        spark, LAYOUTS[:1], fit_block_classifier(generate_synthetic_pages(spark, 0))
    ) == [""]


@pytest.mark.parametrize("seed", range(3))
def test_min_cut_matches_brute_force(seed):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    rng = random.Random(seed)
    for _ in range(100):
        scores = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 6))
            for _ in range(rng.randrange(12))
        ]
        optimal_labels = min(product([False, True], repeat=7), key=compute_cost)
        assert solve_min_cut(scores, edges) == list(optimal_labels)


def test_query_returns_article_text_for_each_page(spark, medium_dir):
    expected = {}
    for page in records(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id] = (page.url, text, len(text))
    actual = collect_sorted_by_id(
        queries.main_texts(spark, medium_dir), "url", "text", "n_chars"
    )
    assert actual == [expected[page_id] for page_id in sorted(expected)]
