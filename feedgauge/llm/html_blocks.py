"""Parse HTML into leaf text blocks, each annotated with context from its ancestors' markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

# HTML element categories: void, not rendered as text, and inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# Tags and class, id or role keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "header", "menu", "nav")
BOILERPLATE_WORDS = tuple(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_TAGS = ("article", "main")
CONTENT_WORDS = ("article", "content", "entry", "main", "post", "story")

_FURNITURE = frozenset(BOILERPLATE_TAGS + BOILERPLATE_WORDS)
_CONTENT = frozenset(CONTENT_TAGS + CONTENT_WORDS)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names that describe a layout or a topic, such as has-sidebar or tag-social, and not the element itself.
_QUALIFIER = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# These references can exceed Python's integer conversion limit. Browsers render them as a replacement character.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{600,}")
PATH_DEPTH = 8


@dataclass(eq=False, slots=True)
class Path:
    """An element's DOM path: the ``steps`` from its nearest ancestors and a ``zone`` derived from the full path.

    Each step holds an element's tag and its class, id and role words. The zone is "content", "furniture"
    (boilerplate), "lead" (an article header), or "plain" (no hints in the markup).
    """

    steps: tuple[tuple[str, ...], ...] = ()
    zone: str = "plain"
    parent: Path | None = field(default=None, repr=False)
    depth: int = 0

    def route_to(self, other: Path) -> tuple[int, int]:
        """Return the number of levels up to the lowest common ancestor, then down to ``other`` on the same page."""
        left, right = self, other
        while left is not right:
            left, right = (
                (left.parent, right)
                if left.depth > right.depth
                else (left, right.parent)
            )
        return self.depth - left.depth, other.depth - left.depth

    def child(self, tag: str, names: str = "") -> Path:
        """Return the path of a child element whose class, id and role values are given in ``names``."""
        own_names = (
            name
            for name in names.split()
            if tag not in ("html", "body") and not _QUALIFIER.search(name)
        )
        step = (
            tag,
            *sorted(
                {
                    word.lower()
                    for name in own_names
                    for word in _NAME_WORD.findall(name)
                }
            ),
        )
        boilerplate_hints = _FURNITURE.intersection(step)
        zone = self.zone
        # Some sites wrap the whole page in a form.
        is_article_in_form = (
            tag == "article"
            and not boilerplate_hints
            and _FURNITURE.intersection(chain(*self.steps)) == {"form"}
        )
        if (
            tag == "main"
            or is_article_in_form
            or (tag in HEADING_TAGS and zone == "lead")
        ):
            zone = "content"
        elif boilerplate_hints == {"header"} and zone in ("content", "lead"):
            zone = "content" if tag in HEADING_TAGS else "lead"
        elif boilerplate_hints:
            zone = "furniture"
        elif zone == "plain" and not _CONTENT.isdisjoint(step):
            zone = "content"
        return Path((*self.steps[1 - PATH_DEPTH :], step), zone, self, self.depth + 1)


class Block(NamedTuple):
    """A run of text between block boundaries, with its link density in ``linked``."""

    path: Path
    text: str
    linked: float = 0.0


class _Element(NamedTuple):
    tag: str
    path: Path
    unseen: bool
    block_depth: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", Path(), False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0

    def end_block(self) -> None:
        raw = "".join(self._parts)
        if text := " ".join(raw.split()):
            self.blocks.append(
                Block(
                    self._open[-1].path, text, min(self._linked_chars / len(text), 1.0)
                )
            )
        self._parts, self._linked_chars = [], 0

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self.end_block()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            return self.handle_data(" ")
        attributes = dict(attrs)
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if is_block and not any(
            self._open_tags[name] for name in _SKIPPED_TAGS if self._open[-1].unseen
        ):
            self.end_block()
            while (
                enclosing := self._open[self._open[-1].block_depth]
            ).tag == "p" or enclosing.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(enclosing.block_depth)
        if tag in _VOID_TAGS:
            return None
        _, path, hidden, block_depth = self._open[-1]
        if is_block and not hidden:
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            path = path.child(tag, names)
            block_depth = len(self._open)
        self._open.append(
            _Element(
                tag,
                path,
                hidden or tag in _SKIPPED_TAGS or _is_hidden(attributes),
                block_depth,
            )
        )
        self._open_tags[tag] += 1
        return None

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_from(
                next(
                    depth
                    for depth in reversed(range(len(self._open)))
                    if self._open[depth].tag == tag
                )
            )
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._linked_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers parse <![...> as a comment, whereas the base class raises an error.
        return self.parse_bogus_comment(i, report)


def _is_hidden(attributes: Mapping[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def parse_text_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks, with character references decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. A truncated tag or comment at the end of the page is dropped.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("&#0", html))
    if not re.match(r"<[!/?A-Za-z]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks
