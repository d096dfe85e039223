"""Tokenise HTML into tags and text like the standard parser, using one regex match per tag."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

_ATTRIBUTE_SEPARATOR = r"\s*(?:/(?!>)\s*)*"
_NAME = r"[^\s/>][^\s/=>]*"
_VALUE = r"""'[^']*'|"[^"]*"|(?!['"])[^\s>]*"""
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*(=+)\s*({_VALUE}))?")
# A start tag's closing bracket is optional to avoid catastrophic backtracking when it is missing.
_TEXT_AND_MARKUP = re.compile(
    rf"""(?P<text>[^<]*)(?:
        </(?P<end_tag>[a-zA-Z][-.:_a-zA-Z0-9]*)(?:>|[\t\n\r\f /][^>]*>)
      | <(?P<start_tag>[a-zA-Z][^\t\n\r\f />\x00]*)
        (?P<attributes>(?=>)|{_ATTRIBUTE_SEPARATOR}(?:(?<=['"\s/]){_NAME}(?:\s*=+\s*(?:{_VALUE}))?{_ATTRIBUTE_SEPARATOR})*)
        (?P<bracket>>|/>|)
      | <!--.*?--\s*>
      | <(?:\?|!(?!--|\[))[^>]*>
      | (?P<less_than><)(?=[^a-zA-Z/!?])
    )""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</\s*(?ai:{tag})\s*>") for tag in ("script", "style")
}


class PageParser(HTMLParser):
    """A non-streaming HTML parser for callers that need only tags and text.

    It does not track line numbers, and parses a tag's attributes lazily on iteration.
    """

    def read(self, html: str) -> None:
        """Parse `html` and call the handlers, switching to `HTMLParser` at unsupported markup."""
        position = 0
        while match := _TEXT_AND_MARKUP.match(html, position):
            text, end_tag, start_tag, attributes, bracket, less_than = match.groups()
            if start_tag and not bracket:
                break
            position = match.end()
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag.lower())
            elif start_tag:
                tag = start_tag.lower()
                self.handle_starttag(
                    tag, _split_attributes(attributes) if attributes else ()
                )
                if bracket == "/>":
                    self.handle_endtag(tag)
                elif tag in _RAW_TEXT_ENDS:
                    position = self._read_raw_text(tag, html, position)
            elif less_than:
                self.handle_data(less_than)
        self.feed(html[position:])
        self.close()

    def _read_raw_text(self, tag: str, html: str, start: int) -> int:
        """Consume a script or style element. Return its end offset, or the page's if unclosed."""
        if not (end_match := _RAW_TEXT_ENDS[tag].search(html, start)):
            return len(html)
        if text := html[start : end_match.start()]:
            self.handle_data(text)
        self.handle_endtag(tag)
        return end_match.end()


def _split_attributes(attributes: str) -> Iterator[tuple[str, str | None]]:
    for name, equals, value in _ATTRIBUTE.findall(attributes):
        unquoted = value[1:-1] if value.startswith(("'", '"')) else value
        yield name.lower(), unescape(unquoted) if equals else None
