"""A lenient HTML parser that builds a tree of block elements with text runs as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is never extracted.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "p": HEADING_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_PROMOTION_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo share sharing".split()
)
_BOILERPLATE_WORDS = _PROMOTION_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright
    disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup
    related replies reply sidebar signup social sponsor sponsored subscribe toolbar""".split()
)
_STORY_WORDS = frozenset("article entry post story".split())

# Full headings that start a boilerplate section, with an optional count, e.g. "Comments (2)".
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*((reader |user )?comments|replies|leave a (comment|reply)"
    r"|related (articles|posts|stories)|advertisement|share this)[\W\d]*",
    re.IGNORECASE,
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Node:
    """A block element or, if ``tag`` is empty, a text run between two block boundaries.

    Counts cover this node only and exclude its descendants.
    """

    tag: str
    parent: Node | None
    labelled_boilerplate: bool = False
    text: str = ""
    tags: int = 0
    link_chars: int = 0
    links: int = 0


def parse_blocks(html: str) -> list[Node]:
    """Parse HTML into nodes in document order (pre-order), starting with the body.

    Inline markup creates no nodes. Missing end tags are inferred and unmatched ones are ignored.
    """
    builder = _TreeBuilder()
    # Truncate long character references: Python rejects huge integers, and none is valid Unicode.
    builder.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    builder.close()
    builder.end_run()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    block_depth: int
    in_link: bool
    unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._stack = [_OpenElement("", self.nodes[0], 0, False, False)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr") and not self._stack[-1].unseen:
            self.end_run()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            tags_to_close = {"p", *_IMPLICITLY_CLOSED_BY.get(tag, ())}
            while (
                self._stack[-1].block.tag in tags_to_close
                and not self._in_unseen_inline()
            ):
                self._close_to(self._stack[-1].block_depth)
        attributes = {name: value or "" for name, value in attrs}
        _, block, depth, in_link, hidden = self._stack[-1]
        hidden = hidden or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if attributes and tag not in _BLOCK_TAGS:
            # Only promotional classes hide inline text: highlighted code has "comment" spans.
            hidden |= not _PROMOTION_WORDS.isdisjoint(
                _tokenize_names(attributes.get("class", ""))
            )
        if tag in _BLOCK_TAGS:
            if not hidden:
                self.end_run()
            effective_tag = "main" if attributes.get("role") == "main" else tag
            block = Node(effective_tag, block, self._is_boilerplate(tag, attributes))
            depth = len(self._stack)
            self.nodes.append(block)
        elif tag == "a" and "href" in attributes and not hidden:
            in_link = True
            self._links += 1
        self._stack.append(_OpenElement(tag, block, depth, in_link, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            depths = range(len(self._stack) - 1, 0, -1)
            self._close_to(
                next(depth for depth in depths if self._stack[depth].tag == tag)
            )
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if text := " ".join("".join(self._parts).split()):
            block = self._stack[-1].block
            # Unless this run is first in its block, count the preceding tag (e.g. a line break).
            tag_count = self._links + (self.nodes[-1] is not block)
            link_chars = min(self._link_chars, len(text))
            if self._opens_section(block) and _BOILERPLATE_HEADING.fullmatch(text):
                block.parent.labelled_boilerplate = True
            self.nodes.append(
                Node("", block, False, text, tag_count, link_chars, self._links)
            )
        self._parts, self._link_chars, self._links = [], 0, 0

    def _opens_section(self, block: Node) -> bool:
        """Return whether the block is a heading and the first child of a div or section."""
        is_leading_heading = (
            block.tag in HEADING_TAGS and self.nodes[-2] is block.parent
        )
        return is_leading_heading and block.parent.tag in ("div", "section")

    def _close_to(self, depth: int) -> None:
        if self._stack[-1].block_depth >= depth and not self._stack[depth].unseen:
            self.end_run()
        while len(self._stack) > depth:
            self._open_tags[self._stack.pop().tag] -= 1

    def _in_unseen_inline(self) -> bool:
        top = self._stack[-1]
        return top.unseen and not self._stack[top.block_depth].unseen

    def _is_boilerplate(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
            return True
        # Ignore heading ids, which reflect the heading's text rather than its role.
        names = attributes.get("class", ""), (
            "" if tag in HEADING_TAGS else attributes.get("id", "")
        )
        tokens = _tokenize_names(*names)
        in_article = (
            self._open_tags["article"]
            or self._open_tags["main"]
            or tokens & _STORY_WORDS
        )
        if "header" in (tag, *tokens) and not in_article and tag not in HEADING_TAGS:
            return True
        return not tokens.isdisjoint(_BOILERPLATE_WORDS)


def _tokenize_names(*names: str) -> set[str]:
    return {word.lower() for name in names for word in _NAME_WORD.findall(name)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
