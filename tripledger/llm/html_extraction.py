"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. An element's score is penalized by its link density. The article consists of
the highest-scoring container plus any siblings that appear to continue it.
"""

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)

# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
ADVERT_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer foot contentinfo copyright legal disclaimer
    sidebar side aside rail complementary widget related recommended trending popular teaser
    notice alert cookie cookies consent gdpr popup modal dialog overlay
    sponsor promo promotion newsletter subscribe signup login search share sharing social byline
    comment comments commentlist disqus discussion reply replies respond responses""".split()
)

# Tags and keywords that indicate article content.
ARTICLE_TAGS = {"article", "main"}
ARTICLE_WORDS = set("article main content entry post story".split())

ARTICLE_BONUS = 25
TITLE_FACTOR = 2
MIN_PARAGRAPH_LENGTH = 25
# Fraction of a paragraph's score propagated to its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Minimum sibling score: a fraction of the best container's score, and an absolute floor.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
# Link density thresholds above which a sibling is not prose, and a list or container is a menu.
PROSE_LINKS, MENU_LINKS = 0.25, 0.6


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a `text` column with the article's blocks in document order, one per line.

    Whitespace is collapsed and character references are decoded. Null, empty or boilerplate-only
    HTML yields an empty string. Pages are parsed in full regardless of length or nesting depth.
    Ties go to the first container. All rows are preserved and processed independently, without a
    shuffle. An existing `text` column is overwritten.
    """

    @F.pandas_udf("string")
    def extract(markup: pd.Series) -> pd.Series:
        return markup.map(extract_page_text)

    return pages.withColumn("text", extract(html))


def extract_page_text(html: str | None) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_page(html or "", ADVERT_WORDS)
    page = _ScoredPage(elements, blocks, _find_boilerplate(elements))
    if menus := page.link_lists():
        page = _ScoredPage(elements, page.blocks, menus)
    if not page.blocks:
        return ""
    content_indices = page.descendants(page.with_siblings(page.best_container()))
    return "\n".join(
        block.text for block in page.blocks if block.element in content_indices
    )


def _has_article_marker(element: Element) -> bool:
    return element.tag in ARTICLE_TAGS or not element.labels.isdisjoint(ARTICLE_WORDS)


def _get_boilerplate_markers(element: Element) -> frozenset[str]:
    return (element.labels & BOILERPLATE_WORDS) | ({element.tag} & BOILERPLATE_TAGS)


def _with_ancestors(elements: list[Element], indices: Iterable[int]) -> set[int]:
    """Return the given element indices plus those of all their ancestors."""
    visited = set()
    for index in indices:
        while index not in visited:
            visited.add(index)
            index = elements[index].parent
    return visited


def _find_boilerplate(elements: list[Element]) -> set[int]:
    """Return the indices of elements in boilerplate subtrees (menus, notices, ads, comments, etc.).

    Wrappers around the main content or a titled article are exempt, regardless of their markers.
    """
    indices_by_tag = defaultdict(list)
    for index, element in enumerate(elements):
        indices_by_tag[element.tag].append(index)
    title_ancestors = _with_ancestors(elements, indices_by_tag["h1"])
    candidates = (
        index for index in title_ancestors if _has_article_marker(elements[index])
    )
    articles = [
        index for index in candidates if not _get_boilerplate_markers(elements[index])
    ]
    wrappers = _with_ancestors(
        elements, articles + indices_by_tag["main"] + indices_by_tag["body"]
    )

    boilerplate, in_article = set(), [False]
    for index, element in enumerate(elements[1:], 1):
        in_article.append(in_article[element.parent] or element.tag == "article")
        markers = _get_boilerplate_markers(element)
        if index in title_ancestors:
            # Some sites wrap the whole page in a form, and an article's header contains its title.
            markers -= {"form", "header"} if in_article[index] else {"form"}
        if element.parent in boilerplate or (markers and index not in wrappers):
            boilerplate.add(index)
    return boilerplate


class _ScoredPage:
    """A page's non-boilerplate blocks and per-element scoring statistics.

    `length`, `linked` and `points` are totals over each element's subtree, and `received` is the
    weighted score propagated up to it. `paragraphs` holds the scores of its direct paragraphs.
    """

    def __init__(
        self, elements: list[Element], blocks: list[Block], boilerplate: set[int]
    ) -> None:
        self.elements = elements
        self.blocks = [block for block in blocks if block.element not in boilerplate]
        self.length, self.linked, self.points, self.received = (
            [0.0] * len(elements) for _ in range(4)
        )
        self.paragraphs: dict[int, list[float]] = {}
        self.titled = {element.parent for element in elements if element.tag == "h1"}
        for block in self.blocks:
            self._add(block)
        for index in range(len(elements) - 1, 0, -1):
            for totals in (self.length, self.linked, self.points):
                totals[elements[index].parent] += totals[index]

    def _add(self, block: Block) -> None:
        index, length = block.element, len(block.text)
        score = (
            1 + block.text.count(",") + block.text.count("，") + min(length / 100, 3)
        )
        if length < MIN_PARAGRAPH_LENGTH:
            score = length / 100
        self.length[index] += length
        self.linked[index] += block.linked
        self.points[index] += score
        if self.elements[index].tag in PARAGRAPH_TAGS:
            index = self.elements[index].parent
        self.paragraphs.setdefault(index, []).append(score)
        for weight in ANCESTOR_WEIGHTS:
            self.received[index] += weight * score
            if index == 0:
                break
            index = self.elements[index].parent

    def link_density(self, index: int) -> float:
        return self.linked[index] / (self.length[index] or 1)

    def link_lists(self) -> set[int]:
        """Find link-heavy lists and their descendants, which must not lower an article's score."""
        menus = set()
        for index, element in enumerate(self.elements):
            is_menu = (
                element.tag in ("ul", "ol") and self.link_density(index) > MENU_LINKS
            )
            if is_menu or element.parent in menus:
                menus.add(index)
        return menus

    def is_marked(self, index: int) -> bool:
        return _has_article_marker(self.elements[index])

    def score(self, index: int) -> float:
        """Score an element. Marker and title boosts require mostly direct paragraph content."""
        mostly_direct = 2 * sum(self.paragraphs.get(index, [])) > self.points[index]
        has_bonus = self.elements[index].tag == "article" or (
            mostly_direct and self.is_marked(index)
        )
        score = self.received[index] * (
            TITLE_FACTOR if mostly_direct and index in self.titled else 1
        )
        return (score + ARTICLE_BONUS * has_bonus) * (1 - self.link_density(index))

    def best_container(self) -> int:
        """Return the top-scoring element, expanded to its `article` or wrappers adding no text."""
        candidates = (index for index, score in enumerate(self.received) if score)
        best = ancestor = max(candidates, key=self.score)
        while ancestor:
            if self.elements[ancestor].tag == "article":
                return ancestor
            if self.length[ancestor] == self.length[best] and not self.is_marked(best):
                best = ancestor
            ancestor = self.elements[ancestor].parent
        return best

    def with_siblings(self, best: int) -> set[int]:
        """Return the best container and the siblings that continue the article.

        A sibling container qualifies if it has a high-scoring group of paragraphs. This excludes
        single notices, and comment threads of any length where each comment has its own container.
        """
        min_score = max(SIBLING_POINTS, SIBLING_SHARE * self.points[best])
        prose_containers = (
            index
            for index, scores in self.paragraphs.items()
            if sum(scores) >= min_score and sum(score >= 1 for score in scores) > 1
        )
        prose_indices = _with_ancestors(self.elements, prose_containers)
        parent = self.elements[best].parent
        return {best} | {
            index
            for index, element in enumerate(self.elements[1:], 1)
            if element.parent == parent
            and self._continues(index, best, index in prose_indices)
        }

    def _continues(self, index: int, best: int, has_prose: bool) -> bool:
        sibling = self.elements[index]
        container = self.elements[best]
        if self.link_density(index) > PROSE_LINKS:
            return False
        if sibling.tag in HEADING_TAGS:
            return index < best or not self.is_marked(best)
        if sibling.tag in ("p", "pre", "blockquote", "ul", "ol"):
            return container.tag not in ARTICLE_TAGS and self.points[index] >= 1
        same_markup = (sibling.tag, sibling.labels) == (container.tag, container.labels)
        is_fragment = (
            container.tag == "section" or len(self.paragraphs.get(best, [])) == 1
        )
        if same_markup and (container.labels or is_fragment):
            return True
        return has_prose and (self.is_marked(index) or not self.is_marked(best))

    def descendants(self, roots: set[int]) -> set[int]:
        """Return the roots and their descendants, pruning link-heavy containers."""
        included = set(roots)
        for index, element in enumerate(self.elements):
            is_container = element.tag in ("div", "section", "table")
            if element.parent in included and not (
                is_container and self.link_density(index) > MENU_LINKS
            ):
                included.add(index)
        return included
