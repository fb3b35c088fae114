"""Generate training examples for the block labeller from unlabelled pages.

Labels are derived from pages that identify their article with semantic markup. Their text is then reused in
synthetic layouts that often omit semantic tags and names, so that the labeller also learns to classify blocks
by their order, nesting, length and link density.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from random import Random

from feedgauge.llm.html_blocks import (
    CONTENT_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Block,
    Path,
)

LabelledPage = list[tuple[Block, bool]]

_ARTICLE_PARTS = (
    "h2",
    "h3",
    "ul li",
    "ol li",
    "blockquote",
    "blockquote p",
    "pre",
    "div",
    "section p",
    "table tr td",
)
_WIDGETS = ("ad", "advert", "comments", "newsletter", "promo", "related", "share")


def label_from_markup(blocks: Sequence[Block]) -> LabelledPage:
    """Label blocks from the page's semantic markup. Return an empty list if none is marked as content."""
    labelled = [(block, block.path.zone == "content") for block in blocks]
    return labelled if any(is_content for _, is_content in labelled) else []


def generate_filler_paragraphs(rng: Random) -> list[str]:
    """Generate paragraphs of random letters as a fallback for when no page has article markup."""

    def random_word() -> str:
        return "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8)))

    return [
        " ".join(random_word() for _ in range(rng.randint(2, 70))).capitalize() + "."
        for _ in range(300)
    ]


class LayoutGenerator:
    """Generates synthetic labelled pages from the given paragraphs."""

    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs, self._random = paragraphs, rng

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _prose(self, max_words: int | None = None) -> str:
        text = self._random.choice(self._paragraphs)
        return (
            " ".join(text.split()[: self._random.randint(1, max_words)])
            if max_words
            else text
        )

    def _down(self, path: Path, tags: str) -> Path:
        for tag in tags.split():
            path = path.child(
                tag,
                (
                    "".join(self._random.choices("bcdfgkxz", k=4))
                    if self._chance(0.2)
                    else ""
                ),
            )
        return path

    def _links(self, parent: Path) -> list[Block]:
        if self._chance(0.3):
            return [Block(parent, self._prose(12), self._random.uniform(0.7, 1))]
        heading = (
            [Block(parent.child("h3"), self._prose(3))] if self._chance(0.2) else []
        )
        outer, item = self._random.choice(
            (("ul", "li"), ("ul", "li"), ("", "div"), ("", "p"))
        )
        parent, max_words = self._down(parent, outer), self._random.choice((2, 8))
        return heading + [
            Block(parent.child(item), self._prose(max_words), 1.0)
            for _ in range(self._random.randint(1, 6))
        ]

    def _notice(self, parent: Path) -> list[Block]:
        return [
            Block(
                self._down(parent, self._random.choice(("", "", "p"))), self._prose(25)
            )
        ]

    def _thread(self, parent: Path) -> list[Block]:
        blocks = (
            [Block(parent.child("h3"), self._prose(3))] if self._chance(0.5) else []
        )
        has_author = self._chance(0.6)
        for _ in range(self._random.randint(1, 4)):
            comment = parent.child("div")
            blocks += [Block(comment.child("div"), self._prose(3))] * has_author
            blocks.append(Block(comment.child("p"), self._prose(40)))
        return blocks

    def _furniture(
        self, parent: Path, keywords: Sequence[str] = BOILERPLATE_WORDS
    ) -> LabelledPage:
        """Generate an element whose tag or name marks it as boilerplate, regardless of its contents."""
        if self._chance(0.4):
            container = parent.child(self._random.choice(BOILERPLATE_TAGS))
        else:
            container = parent.child(
                self._random.choice(("div", "div", "section", "p")),
                self._random.choice(keywords),
            )
        if self._chance(0.6):
            blocks = self._random.choice(
                (self._links, self._links, self._notice, self._thread)
            )(container)
        else:
            tag_paths = self._random.choices(
                ("", "p", "p", "article p", "h1"), k=self._random.randint(1, 4)
            )
            blocks = [
                Block(self._down(container, tags), self._prose()) for tags in tag_paths
            ]
        return [(block, block.path.zone == "content") for block in blocks]

    def _article(self, parent: Path, with_widgets: bool) -> LabelledPage:
        labelled = (
            [(Block(parent.child("h1"), self._prose(12)), True)]
            if self._chance(0.85)
            else []
        )
        default_tag = self._random.choice(("p", "p", "p", "p", "div", ""))
        for _ in range(self._random.choice((1, 2, 3, 4, 5, 8, 12))):
            tags = (
                self._random.choice(_ARTICLE_PARTS)
                if self._chance(0.2)
                else default_tag
            )
            link_density = (
                self._random.uniform(0, 1 if parent.zone == "content" else 0.3)
                if self._chance(0.2)
                else 0.0
            )
            outer, _, inner = tags.rpartition(" ")
            wrapper = self._down(parent, outer)
            for _ in range(self._random.randint(1, 3) if outer else 1):
                text = self._prose(
                    8 if inner in ("h2", "h3", "li") or self._chance(0.1) else None
                )
                labelled.append(
                    (Block(self._down(wrapper, inner), text, link_density), True)
                )
            if with_widgets and self._chance(0.1):
                labelled += self._furniture(parent, _WIDGETS)
        return labelled

    def page(self) -> LabelledPage:
        """Generate an article surrounded by boilerplate. Either may lack semantic markup."""
        root = self._down(
            Path(),
            self._random.choice(
                ("", "html body", "html body", "html body", "html body div")
            ),
        )
        column = self._down(root, "div" * self._chance(0.3))
        mark_boilerplate = self._chance(0.55)
        if self._chance(0.55):
            container = self._down(
                column,
                self._random.choice(
                    ("", "div", "div", "div", "section", "table tr td")
                ),
            )
        elif self._chance(0.5):
            container = self._down(
                column,
                self._random.choice((*CONTENT_TAGS, "main article", "article div")),
            )
        else:
            container = column.child("div", self._random.choice(CONTENT_WORDS))

        def generate_boilerplate(
            *unmarked_builders: Callable[[Path], list[Block]]
        ) -> LabelledPage:
            labelled: LabelledPage = []
            for _ in range(self._random.randint(0, 3)):
                if mark_boilerplate and self._chance(0.85):
                    labelled += self._furniture(root)
                else:
                    # If the article has no container of its own, only links are distinguishable from its paragraphs.
                    builder = (
                        self._links
                        if container is root
                        else self._random.choice(unmarked_builders)
                    )
                    labelled += [
                        (block, False) for block in builder(self._down(root, "div"))
                    ]
            return labelled

        header = generate_boilerplate(self._links, self._notice)
        article = self._article(container, mark_boilerplate)
        return (
            header
            + article
            + generate_boilerplate(self._links, self._notice, self._thread)
        )
