"""Generate web pages with known main text, to train the block classifier without labelled data.

Each page surrounds an article with menus, notices, adverts, teasers and comments. Its markup may be
semantic, conventional, meaningless or misleading, so the labels do not depend on it. The words are
random letters, since the classifier sees only a text's length and punctuation.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.html_blocks import BOILERPLATE_WORDS, ARTICLE_WORDS, WRAPPER_WORDS

_SEMANTIC_TAGS = {
    "navigation": "nav",
    "side": "aside",
    "footer": "footer",
    "advert": "aside",
}

FragmentGenerator = Callable[[], str]


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate (page_id, html, main_text) rows, deterministically for a given `seed`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                generate_page(f"{seed}:{page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                [batch["id"], *zip(*pages)], ["page_id", "html", "main_text"]
            )

    return spark.range(n_pages).mapInArrow(
        generate_batches, "page_id bigint, html string, main_text string"
    )


def generate_page(seed: str) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    generator = _PageGenerator(random.Random(seed))
    return generator.page(), " ".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.main_blocks: list[str] = []
        self._rng = rng
        self._candour = rng.choice([0, 0.5, 1, 1])
        self._wordiness = rng.choice([2, 10, 40, 80, 160])
        self._paragraph_markup = rng.choice(
            [*["<p>{}</p>"] * 6, "<div><p>{}</p></div>", "<div>{}</div>"]
        )

    def page(self) -> str:
        if self._chance(0.05):
            self._candour = 1
            return self._some(0.6, self._menu, self._sidebar, self._footer)
        if self._chance(0.02):
            return self._main(self._line(self._wordiness, 0.5))
        boilerplate_prob = self._rng.choice([0, 0.2, 0.5, 0.5, 0.8])
        article = self._story()
        suffix = self._some(boilerplate_prob, self._teasers, self._comments)
        column = (
            self._wrapped(article + suffix)
            if self._chance(0.5)
            else self._wrapped(article) + suffix
        )
        columns = self._rng.sample(
            [column, self._some(boilerplate_prob, self._sidebar)], 2
        )
        top = self._some(
            boilerplate_prob, self._masthead, self._menu, self._notice, self._advert
        )
        top += self._some(boilerplate_prob / 2, self._teasers)
        bottom = self._some(boilerplate_prob, self._menu, self._notice, self._footer)
        middle = "".join(columns)
        if self._chance(0.1):
            middle = f"<table><tr><td>{'<td>'.join(columns)}<tr><td>{self._line(9, 0.4)}</table>"
        return self._wrapped(top + self._wrapped(middle) + bottom, is_page=True)

    def _story(self) -> str:
        kind = self._rng.choice(
            ["article", "article", "article", "main", "named", "div", "none"]
        )
        title = (
            self._title(is_enclosed=kind not in ("div", "none"))
            if self._chance(0.85)
            else ""
        )
        body = self._some(0.85, self._passage)
        if not body or self._chance(0.35):
            body += self._several(self._section, 1, 3) + self._some(0.3, self._passage)
        article = title + (self._plain(body) if self._chance(0.25) else body)
        article += self._some(0.12, self._links, self._form, self._comments)
        if kind == "article" and self._chance(0.2):
            article += f"<footer>{self._sentence(12)}</footer>"
        class_names = self._pick(ARTICLE_WORDS)
        if self._chance(0.3):
            class_names += f" {self._furniture_word()}-{self._words(1)}"
        return {
            "article": self._rng.choice(
                ["<article>", f"<article class='{class_names}'>"]
            )
            + f"{article}</article>",
            "main": f"<main>{article}</main>",
            "named": f"<div class='{class_names}'>{article}</div>",
            "div": self._plain(article),
            "none": article,
        }[kind]

    def _title(self, is_enclosed: bool) -> str:
        tag = self._rng.choice(["h1", "h1", "h2"])
        text = self._main(self._line(14, 0.1))
        title = f"<{tag}>{self._link(text) if self._chance(0.12) else text}</{tag}>"
        headers = [
            "<header>{}</header>",
            "<div class='entry-header'>{}</div>",
        ] * is_enclosed
        return self._rng.choice([*["{}"] * 5, "<div>{}</div>", *headers]).format(title)

    def _section(self) -> str:
        heading = f"<h2>{self._main(self._words(6))}</h2>" if self._chance(0.7) else ""
        words = self._rng.sample([self._furniture_word(), self._words(1)], 2)
        anchor = f" id='{'-'.join(words)}'" if self._chance(0.3) else ""
        tag = "section" if self._chance(0.75) else "div"
        return f"<{tag}{anchor}>{heading}{self._passage()}</{tag}>"

    def _passage(self) -> str:
        def make_fragment() -> str:
            if self._chance(0.25):
                return self._rng.choice([self._advert, self._advert, self._links])()
            container_template, item_template, max_items = self._rng.choice(
                [
                    ("<ul>{}</ul>", "<li>{}</li>", 5),
                    ("<table>{}</table>", "<tr><td>{}<td>{}</tr>", 5),
                    ("<dl>{}</dl>", "<dt>{}<dd>{}", 3),
                    ("{}", "<pre>{}</pre>", 1),
                    ("<blockquote>{}</blockquote>", "<p>{}</p>", 1),
                    ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1),
                    ("{}", "<h3>{}</h3>", 1),
                ]
            )
            return container_template.format(
                self._several(lambda: make_item(item_template), 1, max_items)
            )

        def make_item(template: str) -> str:
            sizes = self._rng.choices([3, 8, 40], k=template.count("{}"))
            return template.format(
                *(self._main(self._line(size, 0.3)) for size in sizes)
            )

        paragraphs = self._several(
            lambda: self._some(0.25, make_fragment) + self._paragraph(), 1, 5
        )
        return paragraphs + self._some(0.1, make_fragment, make_fragment)

    def _paragraph(self) -> str:
        words = self._main(
            self._line(self._rng.choice([self._wordiness] * 6 + [3]), 0.85)
        ).split()
        link_idx = self._rng.randrange(len(words))
        if self._chance(0.25) and len(words) > 3:
            words[link_idx] = self._link(words[link_idx])
        if self._chance(0.15):
            words[0] = f"<b>{words[0]}</b>"
        return self._paragraph_markup.format(" ".join(words))

    def _comments(self) -> str:
        byline = self._rng.choice(
            ["<b>{}</b>", "<div>{}</div>", "<p>{}</p>", self._link("{}"), ""]
        )
        tag = self._rng.choice(["div", "div", "li", "article"])
        is_inline = not byline and self._chance(0.5)

        def make_comment() -> str:
            author, text = self._words(3), self._line(90, 0.8)
            text = f"<b>{author}</b> {text}" if is_inline else text
            return f"<{tag}>{byline.format(author)}<p>{text}</p></{tag}>"

        title = self._rng.choice(
            [self._words(4), f"2 {self._pick(BOILERPLATE_WORDS['comments'])}"]
        )
        heading = f"<h3>{title}</h3>" * self._chance(0.5)
        hint_prob = self._candour if byline or is_inline or heading else 1
        return self._furniture(
            "comments", heading + self._several(make_comment, 1, 8), hint_prob
        )

    def _teasers(self) -> str:
        tag = self._rng.choice(["div", "li", "article"])

        def make_teaser() -> str:
            return f"<{tag}><h3>{self._link(self._words(8))}</h3><p>{self._sentence(20)}</{tag}>"

        return self._furniture("side", self._several(make_teaser, 1, 4))

    def _sidebar(self) -> str:
        about = (
            f"<h3>{self._words(3)}</h3>" * self._chance(0.4)
            + f"<p>{self._sentence(60)}</p>"
        )
        if self._chance(0.5):
            return self._furniture(
                "side", about + self._some(0.4, self._links), candour=1
            )
        return self._rng.choice([self._teasers, self._menu])()

    def _masthead(self) -> str:
        site_name = self._rng.choice([self._words(3), self._link(self._words(3))])
        inner = f"<h1>{site_name}</h1>" + self._some(0.5, self._links)
        if not self._chance(self._candour):
            return self._plain(inner)
        return self._rng.choice(
            [f"<header>{inner}</header>", f"<div id='header'>{inner}</div>"]
        )

    def _menu(self) -> str:
        return (
            self._furniture("navigation", self._links())
            if self._chance(0.8)
            else self._links()
        )

    def _links(self) -> str:
        container_template, item_template = self._rng.choice(
            [*[("<ul>{}</ul>", "<li>{}</li>")] * 3, ("<div>{}</div>", "{} | ")]
            + [("{}", "<p>{}</p>"), ("{}", "<h3>{}</h3>")]
        )
        return container_template.format(
            self._several(
                lambda: item_template.format(self._link(self._words(4))), 1, 7
            )
        )

    def _notice(self) -> str:
        action_link = self._link(self._words(2)) * self._chance(0.7)
        return self._furniture("notice", f"<p>{self._sentence(35)} {action_link}</p>")

    def _advert(self) -> str:
        template = self._rng.choice(["{}", "<p>{}</p>", self._link("{}")])
        return self._furniture(
            "advert", template.format(self._line(45, 0.7)), candour=1
        )

    def _footer(self) -> str:
        text = self._rng.choice(["{}", "<p>{}</p>"]).format(self._line(20, 0.7))
        return self._furniture("footer", self._some(0.3, self._links) + text)

    def _form(self) -> str:
        return f"<form>{self._several(lambda: f'<div>{self._line(6, 0.2)}</div>', 1, 3)}</form>"

    def _furniture(self, kind: str, inner: str, candour: float | None = None) -> str:
        if not self._chance(self._candour if candour is None else candour):
            return self._plain(inner)
        if kind in _SEMANTIC_TAGS and self._chance(0.45):
            return f"<{_SEMANTIC_TAGS[kind]}>{inner}</{_SEMANTIC_TAGS[kind]}>"
        word = self._pick(BOILERPLATE_WORDS[kind])
        suffix = self._rng.choice(
            [self._words(1), self._pick(WRAPPER_WORDS | ARTICLE_WORDS)]
        )
        name = self._rng.choice([word, f"{word}-{suffix}"])
        tag = "section" if self._chance(0.1) else "div"
        return f"<{tag} {self._rng.choice(['id', 'class', 'class'])}='{name}'>{inner}</{tag}>"

    def _wrapped(self, inner: str, is_page: bool = False) -> str:
        """Randomly wrap the content, occasionally in an element that looks like boilerplate."""
        word = self._pick(BOILERPLATE_WORDS["side"] | BOILERPLATE_WORDS["navigation"])
        suffix = self._pick(WRAPPER_WORDS) if self._chance(0.7) else self._words(1)
        misleading = [f"<div class='{word}-{suffix}'>{inner}</div>"]
        misleading += [
            f"<form>{inner}</form>",
            *[f"<article>{inner}</article>"] * (not is_page),
        ]
        standard = [
            inner,
            inner,
            self._plain(inner),
            *[f"<main>{inner}</main>"] * (not is_page),
        ]
        return self._rng.choice(misleading if self._chance(0.12) else standard)

    def _plain(self, inner: str) -> str:
        return f"<div class='c{self._rng.randrange(99)}'>{inner}</div>"

    def _main(self, text: str) -> str:
        self.main_blocks.append(text)
        return text

    def _line(self, max_words: int, sentence_prob: float) -> str:
        return self._words(max_words) + "." * self._chance(sentence_prob)

    def _sentence(self, max_words: int) -> str:
        return self._line(max_words, 1)

    def _words(self, max_words: int) -> str:
        lengths = self._rng.choices(range(3, 8), k=self._rng.randint(1, max_words))
        return " ".join(
            "".join(self._rng.choices(string.ascii_lowercase, k=n)) for n in lengths
        )

    def _furniture_word(self) -> str:
        return self._pick(self._rng.choice(list(BOILERPLATE_WORDS.values())))

    def _some(self, probability: float, *generators: FragmentGenerator) -> str:
        return "".join(
            generator() for generator in generators if self._chance(probability)
        )

    def _several(
        self, generator: FragmentGenerator, min_count: int, max_count: int
    ) -> str:
        return "".join(
            generator() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _pick(self, words: Iterable[str]) -> str:
        return self._rng.choice(sorted(words))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    @staticmethod
    def _link(text: str) -> str:
        return f"<a href='/'>{text}</a>"
