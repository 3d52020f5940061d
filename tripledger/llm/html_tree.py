"""Parse HTML into flat lists of elements and text blocks, even if malformed or deeply nested."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by category.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """html body main article section div center blockquote figure details hgroup ul ol dl table
    thead tbody tfoot tr td th nav header footer aside form fieldset menu dialog br hr""".split()
)
IGNORED_TAGS = set(
    """script style title noscript template iframe object svg canvas audio video button select
    textarea""".split()
)

# Open elements that each start tag implicitly closes, unless another block element is in between.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile("<[A-Za-z/!]")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as `has-sidebar` or `tag-social` describe an element's context, not its role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True)
class Element:
    """An HTML element. `parent` and `block` (nearest block ancestor or self) are list indices."""

    tag: str
    parent: int
    block: int
    labels: frozenset[str] = frozenset()
    unseen: bool = False
    linked: bool = False


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text, with its containing element's index and its link text length."""

    element: int
    text: str
    linked: int


def parse_page(
    html: str, ignored_inline_labels: set[str]
) -> tuple[list[Element], list[Block]]:
    """Return elements and visible text blocks in document order. The first element is the root.

    Inline elements with a class, id or role keyword in `ignored_inline_labels` count as hidden.
    """
    builder = _TreeBuilder(ignored_inline_labels)
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    # The parser rejects an unknown `<![...]>`, which browsers treat as a comment.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self, ignored_inline_labels: set[str]) -> None:
        super().__init__()
        self.unwanted_inline = ignored_inline_labels
        self.elements = [Element("", 0, 0)]
        self.blocks: list[Block] = []
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0

    @property
    def current(self) -> Element:
        return self.elements[self.open[-1]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS and not self.current.unseen:
            tags_to_close = IMPLIED_END_TAGS.get(tag, set()) | HEADING_TAGS | {"p"}
            while (block_tag := self.elements[self.current.block].tag) in tags_to_close:
                self.handle_endtag(block_tag)
        self.elements.append(
            self._element(tag, {name: value or "" for name, value in attrs})
        )
        self.open.append(len(self.elements) - 1)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            if self.current.tag in BLOCK_TAGS:
                self.end_block()
            self.open_tags[self.elements[self.open.pop()].tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.pieces.append(data)
            self.linked += len(data.strip()) if self.current.linked else 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(
                Block(self.current.block, text, min(self.linked, len(text)))
            )
        self.pieces, self.linked = [], 0

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self.current
        block = len(self.elements) if tag in BLOCK_TAGS else parent.block
        element = Element(
            tag, self.open[-1], block, unseen=parent.unseen or tag in IGNORED_TAGS
        )
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        if attributes:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            labels = (
                name
                for name in names.split()
                if not _DESCRIPTIVE_CLASS_PATTERN.fullmatch(name)
            )
            element.labels = frozenset(
                map(str.lower, _LABEL_WORD.findall(" ".join(labels)))
            )
            element.unseen |= tag not in ("html", "body") and (
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
                or (
                    tag not in BLOCK_TAGS
                    and not element.labels.isdisjoint(self.unwanted_inline)
                )
            )
        return element
