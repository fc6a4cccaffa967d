"""Parse an HTML page into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from string import digits
from typing import NamedTuple

# Tags grouped by their role in text extraction. All other tags are treated as inline.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | frozenset(
    "p pre blockquote li dt dd caption figcaption".split()
)
_CONTAINERS = frozenset(
    "address article center details div dl fieldset figure form header hgroup main ol section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE = frozenset("aside dialog footer menu nav".split())
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe label math noembed noframes noscript object script select "
    "style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCKS = _PARAGRAPHS | _CONTAINERS | _BOILERPLATE
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Keywords commonly found in the class or id of boilerplate elements.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!no[-_])(?<!with[-_])"
    r"(?:ad|advert[a-z]*|banner|breadcrumb|comment|consent|cookie|copyright|disqus|footer|gdpr|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|"
    r"replies|reply|share|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)s?(?![a-z])"
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{99,};?")
_TRUNCATED_TAG = re.compile("(?s)<[A-Za-z/!].*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TagPath(NamedTuple):
    """A node in the tag path tree. `parent` is the parent path's index, which precedes its own."""

    parent: int
    is_paragraph: bool
    is_heading: bool
    # Number of forms, page headers and elements with a boilerplate class or id on the path.
    suspects: int
    # The most specific enclosing content level (MAIN or ARTICLE), or 0 if there is none.
    in_article: int

    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    """A run of text delimited by block elements or line breaks."""

    path: int
    text: str
    link_share: float


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: int
    is_unseen: bool
    is_link: bool


class _ElementNames(NamedTuple):
    """An element's lowercased class and id, and whether they match a boilerplate keyword."""

    words: str
    is_suspect: bool

    @classmethod
    def of(cls, attributes: dict[str, str | None]) -> _ElementNames:
        if "class" not in attributes and "id" not in attributes:
            return cls("", False)
        # Strip digits from the id so that numbered elements of the same kind share a path.
        names = f"{attributes.get('class') or ''} {(attributes.get('id') or '').strip(digits)}"
        words = _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
        return cls(words, bool(_BOILERPLATE_NAME.search(words)))


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths = [TagPath(0, False, False, 0, 0)]
        self.blocks: list[Block] = []
        self._path_numbers: dict[tuple, int] = {}
        self._open = [_Element("", "", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_length = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = min(self._link_length / len(text), 1.0)
            self.blocks.append(Block(self._open[-1].path, text, link_density))
        self._parts, self._link_length = [], 0

    def _path_below(
        self, parent_id: int, tag: str, role: str | None, names: _ElementNames
    ) -> int:
        parent = self.paths[parent_id]
        level = {"main": TagPath.MAIN, "article": TagPath.ARTICLE}.get(role or tag, 0)
        is_header = tag == "header" or "header" in names.words
        is_suspect = (
            "comment" in names.words.split()
            if level
            else tag == "form"
            or names.is_suspect
            or (is_header and not parent.in_article)
        )
        n_suspects = parent.suspects + is_suspect
        level = max(parent.in_article, level)
        path = TagPath(
            parent_id, tag in _PARAGRAPHS, tag in _HEADINGS, n_suspects, level
        )
        key = (path, tag, "" if path.is_paragraph else names.words)
        if key not in self._path_numbers:
            self._path_numbers[key] = len(self.paths)
            self.paths.append(path)
        return self._path_numbers[key]

    def _close_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        while self._open[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1].block_tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._open[-1].is_unseen:
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCKS:
            self._close_implied(tag)
        attributes, parent = dict(attrs), self._open[-1]
        role = attributes.get("role")
        names = _ElementNames.of(attributes)
        is_ignored = (
            parent.is_unseen
            or tag in _INVISIBLE_TAGS
            or tag in _BOILERPLATE
            or role in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
            # Class and id are unreliable inside paragraphs: syntax highlighters also use "comment".
            or (
                names.is_suspect
                and tag not in _BLOCKS
                and parent.block_tag not in _PARAGRAPHS
            )
        )
        block_tag, path = parent.block_tag, parent.path
        if tag in _BLOCKS:
            self.end_block()
            block_tag = tag
            path = path if is_ignored else self._path_below(path, tag, role, names)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._open.append(_Element(tag, block_tag, path, is_ignored, is_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCKS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open[-1].is_link:
                self._link_length += len(data.strip())


def parse_page(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return the tag paths and visible blocks in page order, skipping menus, footers and asides."""
    parser = _PageParser()
    # Unlike browsers, HTMLParser raises on unknown marked sections and huge character references.
    html = _OVERSIZED_CHAR_REF.sub("\ufffd", html.lstrip("\ufeff").replace("<![", "<!"))
    last_tag_end = html.rfind(">") + 1
    parser.feed(html[:last_tag_end] + _TRUNCATED_TAG.sub("", html[last_tag_end:]))
    parser.close()
    parser.end_block()
    return parser.paths, parser.blocks
