"""Parse a web page into text blocks, each with its position in the DOM tree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from tallymill.llm.html_tags import PageParser

# Standard HTML tag names, grouped by how the parser treats them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_LAYOUT_TAGS = frozenset(
    "address article body center details div dl fieldset figure form header hgroup hr html legend"
    " main ol section summary table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Elements that each start tag implicitly closes when they are the innermost open blocks.
_IMPLIED_END_TAGS = {
    **{tag: {"p"} for tag in _BLOCK_TAGS},
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_EMPHASIS_TAGS = ("b", "cite", "strong")
# Attributes that can identify or hide an element.
_RELEVANT_ATTRIBUTES = frozenset("aria-hidden class hidden id role style".split())

# Common class, id and role keywords for each category of boilerplate.
BOILERPLATE_WORDS = {
    category: frozenset(words.split())
    for category, words in {
        "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor"
        " sponsored",
        "comments": "comment commentlist comments discussion replies reply respond responses",
        "footer": "contentinfo copyright disclaimer foot footer",
        "navigation": "breadcrumb breadcrumbs login masthead menu menubar nav navbar navigation"
        " pager pagination search share sharing social toolbar topbar",
        "notice": "alert alertdialog banner consent cookie cookies dialog gdpr modal newsletter"
        " notice notices popup signup subscribe",
        "side": "complementary recommended related side sidebar widget",
    }.items()
}
_ALL_BOILERPLATE_WORDS = frozenset().union(*BOILERPLATE_WORDS.values())
# Common keywords for the article itself and for wrapper elements.
ARTICLE_WORDS = frozenset("article entry post story".split())
WRAPPER_WORDS = frozenset("container content grid layout page wrap wrapper".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's purpose.
_MODIFIER_CLASSES = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A block-level element, with the words from its class, id and role in `names`.

    `is_named_in_passing` is true if its only boilerplate keyword is part of a longer id, such as
    'side-effects'.
    """

    def __init__(
        self,
        tag: str,
        parent: Element | None,
        class_words: frozenset[str] = frozenset(),
        id_words: frozenset[str] = frozenset(),
    ) -> None:
        self.tag, self.parent = tag, parent
        self.names = class_words | id_words if id_words else class_words
        self.depth = parent.depth + 1 if parent else 0
        self.is_named_in_passing = (
            not id_words.isdisjoint(_ALL_BOILERPLATE_WORDS)
            and bool(id_words - _ALL_BOILERPLATE_WORDS - WRAPPER_WORDS)
            and class_words.isdisjoint(_ALL_BOILERPLATE_WORDS)
        )


class Block(NamedTuple):
    """A run of text. `is_emphasised` is true if it starts with bold text or a citation."""

    text: str
    link_share: float
    is_emphasised: bool
    element: Element


def parse_blocks(html: str | None) -> list[Block]:
    """Return visible text blocks in document order, with entities decoded and whitespace collapsed.

    Named anchors and in-page links inside headings don't count as links.
    """
    parser = _BlockParser()
    parser.read(_sanitize_html(html or ""))
    parser.end_block()
    return parser.blocks


def _sanitize_html(html: str) -> str:
    """Rewrite markup that the standard library parser can't handle, matching browser behaviour.

    That parser raises on oversized numeric character references and unknown marked sections, and
    takes quadratic time on unterminated tags and comments.
    """
    if unterminated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: unterminated_tag.start()]
    html = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html)
    return html.replace("<![", "<! [") + "<!-- -->"


class _BlockParser(PageParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        # Stack of open tags as (tag name, innermost block-level element, is_invisible).
        self._open = [("", Element("", None), False)]
        self._n_open = defaultdict(int)
        self._parts: list[str] = []
        self._link_chars = 0
        self._anchor_is_link = self._is_emphasised = False

    def handle_starttag(
        self, tag: str, attrs: Iterable[tuple[str, str | None]]
    ) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self._make_way_for(tag)
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        _, element, is_invisible = self._open[-1]
        attributes = dict(attrs) if attrs else {}
        word_sets, is_hidden = (
            _read_attributes(tag, attributes) if attributes else ((), False)
        )
        if tag == "a":
            self._anchor_is_link = _is_link(attributes.get("href"), element)
        if word_sets and not is_block:
            is_standalone = not self._parts and element.tag not in PROSE_TAGS
            is_block = is_standalone and any(
                words & _ALL_BOILERPLATE_WORDS for words in word_sets
            )
        if is_block:
            element = Element(tag, element, *word_sets)
        self._open.append(
            (tag, element, is_invisible or is_hidden or tag in _INVISIBLE_TAGS)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # Browsers insert the missing start tag for </br> and </p>, so they still separate words.
        if tag in ("br", "p") and not self._n_open[tag]:
            self.handle_data(" ")
        while self._n_open[tag]:
            closed_tag, element, is_invisible = self._open[-1]
            if element is not self._open[-2][1] and not is_invisible:
                self.end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2] and (self._parts or data.strip()):
            if not self._parts:
                self._is_emphasised = self._open[-1][0] in _EMPHASIS_TAGS
            self._parts.append(data)
            if self._n_open["a"] and self._anchor_is_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._parts:
            text = "".join(self._parts).strip()
            # Space is the only printable whitespace character.
            if not text.isprintable() or "  " in text:
                text = " ".join(text.split())
            link_density = min(1, self._link_chars / len(text))
            self.blocks.append(
                Block(text, link_density, self._is_emphasised, self._open[-1][1])
            )
            self._parts, self._link_chars = [], 0

    def _make_way_for(self, tag: str) -> None:
        """Flush the current block and close elements whose end tag is implied by `tag`."""
        tags_to_close = _IMPLIED_END_TAGS[tag]
        while self._open[-1][0] in tags_to_close:
            self.handle_endtag(self._open[-1][0])
        if not self._open[-1][2]:
            self.end_block()
            while (innermost := self._open[-1][1].tag) in tags_to_close:
                self.handle_endtag(innermost)


def _is_link(href: str | None, element: Element) -> bool:
    return href is not None and not (href.startswith("#") and element.tag in HEADINGS)


def _read_attributes(
    tag: str, attributes: dict[str, str | None]
) -> tuple[list[frozenset[str]], bool]:
    """Return an element's class and role words, its id words, and whether it is hidden."""
    if tag in ("html", "body") or _RELEVANT_ATTRIBUTES.isdisjoint(attributes):
        return [], False
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
    )
    class_words = _words(
        f"{attributes.get('class') or ''} {attributes.get('role') or ''}"
    )
    # Ignore a heading's id, since it only repeats the heading text.
    return [
        class_words,
        _words(None if tag in HEADINGS else attributes.get("id")),
    ], is_hidden


def _words(value: str | None) -> frozenset[str]:
    if not value:
        return frozenset()
    return frozenset(
        map(str.lower, _NAME_WORDS.findall(_MODIFIER_CLASSES.sub("", value)))
    )
