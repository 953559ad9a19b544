"""Parses an HTML page and selects elements, tolerating malformed markup.

A single regular expression tokenizes the page into tags and text. Attributes and character
references are decoded lazily, only for the requested elements, which takes less than half the
time of building a tree with ``html.parser``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+) >
           | [!?][^>]*+>?
           | /?[a-z].* )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference exceeds Python's digit limit for integer conversion.
        return text


def _element_ends(tags: list[str]) -> list[int]:
    """Return, for each start tag, the index of the tag that closes its element.

    An end tag also closes any open descendants, and a new ``li`` or ``p`` implicitly closes the
    previous one. Unclosed elements extend to the end of the page.
    """
    ends, open_stack = [len(tags)] * len(tags), [0]
    # Index open elements by tag name to avoid scanning the whole stack for each tag.
    open_by_tag: defaultdict[str, list[int]] = defaultdict(lambda: [0])

    def close_element(name: str, end_index: int) -> None:
        start_index = open_by_tag[name][-1]
        while start_index and open_stack[-1] >= start_index:
            ends[open_by_tag[tags[open_stack.pop()]].pop()] = end_index

    for index, tag in enumerate(tags[1:], 1):
        if tag[:1] == "/":
            close_element(tag[1:], index)
        elif not tag or tag in _VOID_TAGS:
            ends[index] = index
        else:
            is_sibling_li = tag == "li" and open_by_tag["li"][-1] > max(
                open_by_tag["ul"][-1], open_by_tag["ol"][-1]
            )
            if is_sibling_li or tag == "p" == tags[open_stack[-1]]:
                close_element(tag, index)
            open_stack.append(index)
            open_by_tag[tag].append(index)
    return ends


class _Page(NamedTuple):
    """Parallel lists of each tag's name, raw attributes, trailing text and end index."""

    tags: list[str]
    attributes: list[str]
    texts: list[str]
    ends: list[int]


class Element(NamedTuple):
    """An HTML element whose start tag has index ``at`` in ``page``."""

    page: _Page
    at: int

    def attribute(self, name: str) -> str | None:
        """Return an attribute's value, or None if it is absent."""
        for attr_name, *value_groups in _ATTRIBUTE_PATTERN.findall(
            self.page.attributes[self.at]
        ):
            if attr_name.lower() == name:
                return _safe_unescape("".join(value_groups))
        return None

    def meets(self, conditions: list[tuple[str, str]]) -> bool:
        """Return whether the element matches every ``("#", id)`` and ``(".", class)`` condition."""
        for prefix, expected in conditions:
            if expected not in self.page.attributes[self.at]:
                return False
            value = self.attribute("id" if prefix == "#" else "class") or ""
            if expected not in ([value] if prefix == "#" else value.split()):
                return False
        return True

    def text(self) -> str:
        """Return the text content, excluding comments, scripts and styles."""
        return "".join(
            map(_safe_unescape, self.page.texts[self.at : self.page.ends[self.at]])
        )

    def children(self, tag: str) -> Iterator[Element]:
        """Yield the direct children with the given tag."""
        page, index = self.page, self.at + 1
        while index < page.ends[self.at]:
            if page.tags[index] == tag:
                yield Element(page, index)
            index = (
                index + 1
                if page.tags[index][:1] == "/"
                else max(index + 1, page.ends[index])
            )


def parse_page(html: str | None) -> Element:
    """Parse HTML into a root element spanning the whole page. Never fails on malformed markup."""
    tokens = _TOKEN_PATTERN.split(html or "")
    tags = ["", *(tag.lower() if tag else "" for tag in tokens[2::4])]
    return Element(
        _Page(tags, ["", *tokens[3::4]], tokens[::4], _element_ends(tags)), 0
    )


class Selector:
    """A CSS selector: ``tag``, ``tag#id``, ``tag.class.class`` or a comma-separated list."""

    def __init__(self, text: str) -> None:
        self._by_tag: dict[str, list[list[tuple[str, str]]]] = {}
        for selector in map(str.strip, text.split(",")):
            conditions = re.findall(r"([#.])([^#.]+)", selector)
            self._by_tag.setdefault(re.split("[#.]", selector)[0].lower(), []).append(
                conditions
            )

    def all(self, scope: Element | None) -> Iterator[Element]:
        """Yield matching descendants of ``scope`` in document order, or nothing if it is None."""
        if scope is None:
            return
        page = scope.page
        tags = scope.page.tags
        by_tag = self._by_tag
        for index in range(scope.at + 1, page.ends[scope.at]):
            if tags[index] in by_tag:
                element = Element(page, index)
                if any(map(element.meets, by_tag[tags[index]])):
                    yield element

    def first(self, scope: Element | None) -> Element | None:
        """Return the first match, or None."""
        return next(self.all(scope), None)

    def text(self, scope: Element | None) -> str | None:
        """Return the text content of the first match, or None."""
        element = self.first(scope)
        return element.text() if element else None

    def attribute(self, scope: Element | None, name: str) -> str | None:
        """Return the named attribute of the first match, or None."""
        element = self.first(scope)
        return element.attribute(name) if element else None
