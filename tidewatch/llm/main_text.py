"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, penalized by its link ratio. The element whose children have the
largest density sum is the core of the main text. The minimum density on the path from the body to the core is
the page's threshold, which determines which siblings are included with the core and which link lists inside it
are dropped. Boilerplate (see `furniture`) counts as links and is always excluded from the output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.furniture import find_boilerplate
from tidewatch.llm.html_tree import HEADING_TAGS, Node, Page
from tidewatch.llm.workers import distribute_package

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "a blockquote caption dd dt figcaption li p pre".split()
)
# Elements that can be part of the main text but are never its container.
_TEXT_CONTENT_TAGS = _PARAGRAPH_TAGS | frozenset(
    "dl figure ol table tbody thead tr ul".split()
)
# Density sum multiplier per hint: inside declared content, inside an article, or an h1 alongside paragraphs.
_HINT_WEIGHT = 4
# Density sum multiplier near the headline, since a comment section can be many times longer than its article.
_HEADLINE_WEIGHT = 16
# Shorter blocks may be just a date or byline.
_MIN_BLOCK_CHARS = 60


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Extract the main text of each page's HTML into `text`, one line per block in document order.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only pages produce
    an empty string. The HTML may be malformed and of any length or depth. Density ties go to the first element.
    Rows are processed independently without a shuffle, so other columns and duplicate rows are preserved. Empty
    input returns an empty DataFrame.
    """
    distribute_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        texts = [
            extract_page_text((html.as_py() or b"").decode("utf-8-sig", "replace"))
            for html in html_batch
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", extract(F.col(html_col).cast("string").cast("binary"))
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    content_nodes = _PageDensityStats(page).content()
    blocks = (fragments for is_text, fragments in groupby(page.pieces, bool) if is_text)
    lines = (
        "".join(text for node, text in fragments if node in content_nodes).split()
        for fragments in blocks
    )
    return "\n".join(" ".join(words) for words in lines if words)


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that is zero for link-only text. Zero divisors count as one."""
    if chars <= link_chars:
        return 0.0
    tags = max(tags, 1)
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / (chars - link_chars) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log((chars + 1) / clamped_link_chars * tags / max(link_tags, 1), base)
    )


@dataclass(slots=True)
class _NodeStats:
    """Aggregate statistics for an element and its descendants."""

    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0
    blocks: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _PageDensityStats:
    """Per-element statistics for a page, with its highest-scoring element (`core`) and density `threshold`."""

    def __init__(self, page: Page):
        self._page = page
        self._furniture = find_boilerplate(page)
        self._of = {node: _NodeStats() for node in page.nodes}
        self._count()
        self._weigh()
        self._story = self._around_headline()
        self.core = max(page.nodes, key=self._merit)
        self.threshold = min(
            self._of[node].density for node in _get_path_to_body(self.core)
        )

    def content(self) -> set[Node]:
        """Return the elements whose direct text belongs to the main text."""
        if not self._merit(self.core):
            return set()
        content_nodes = set(self._parts())
        for node in self._page.nodes:
            if node.parent in content_nodes and not self._is_noise(node):
                content_nodes.add(node)
        return content_nodes

    def _count(self) -> None:
        for node in reversed(self._page.nodes):
            stats = self._of[node]
            is_link = node.in_link or node in self._furniture
            stats.chars += node.own_chars
            stats.link_chars += node.own_chars * is_link
            # Text directly inside a container counts as an implicit paragraph.
            stats.tags += 1 + (node.own_chars > 0 and node.tag not in _PARAGRAPH_TAGS)
            stats.link_tags += is_link
            stats.blocks += (
                node.own_chars >= _MIN_BLOCK_CHARS
                and not is_link
                and node.tag not in HEADING_TAGS
            )
            if node.tag in HEADING_TAGS and node not in self._furniture:
                stats.heading_chars = stats.chars
            if node.parent:
                parent_stats = self._of[node.parent]
                parent_stats.chars += stats.chars
                parent_stats.link_chars += stats.link_chars
                parent_stats.heading_chars += stats.heading_chars
                parent_stats.blocks += stats.blocks
                parent_stats.tags += stats.tags
                parent_stats.link_tags += stats.link_tags

    def _weigh(self) -> None:
        body_stats = self._of[self._page.body]
        link_ratio = body_stats.link_chars / max(body_stats.chars, 1)
        for node, stats in self._of.items():
            if stats.chars > stats.link_chars:
                stats.density = composite_density(
                    stats.chars,
                    stats.tags,
                    stats.link_chars,
                    stats.link_tags,
                    link_ratio,
                )
                stats.density_sum += composite_density(
                    node.own_chars, 0, 0, 0, link_ratio
                )
                if node.parent:
                    self._of[node.parent].density_sum += stats.density

    def _headline(self) -> Node | None:
        """Return the longest heading that is a prefix or suffix of the page title, falling back to the first h1."""
        headings = [
            node
            for node in self._page.nodes
            if node.tag in HEADING_TAGS and self._of[node].density
        ]
        texts = {node: " ".join(node.opening.split()) for node in headings}
        title = self._page.title
        title_matches = [
            node
            for node, text in texts.items()
            if text and (title.startswith(text) or title.endswith(text))
        ]
        first_h1 = next((node for node in headings if node.tag == "h1"), None)
        return max(title_matches, key=lambda node: len(texts[node]), default=first_h1)

    def _around_headline(self) -> set[Node]:
        """Return the smallest subtree with the headline and two prose blocks, as a single block could be a tagline."""
        path = _get_path_to_body(self._headline() or self._page.body)
        subtree = {
            next((node for node in path if self._of[node].blocks > 1), self._page.body)
        }
        for node in self._page.nodes:
            if node.parent in subtree:
                subtree.add(node)
        return subtree

    def _merit(self, node: Node) -> float:
        child_tags = {child.tag for child in node.children if self._of[child].density}
        is_titled_text = (
            "h1" in child_tags
            and ("p" in child_tags or node.own_chars > 0)
            and node.parent is not None
        )
        n_hints = node.in_content + node.in_article + is_titled_text
        return (
            self._of[node].density_sum
            * _HINT_WEIGHT**n_hints
            * _HEADLINE_WEIGHT ** (node in self._story)
        )

    def _parts(self) -> list[Node]:
        """Return the main text's subtree roots: the core's container and related siblings of it or its ancestors."""
        container = self.core
        while container.parent and (
            container.tag in _TEXT_CONTENT_TAGS or container.in_article
        ):
            if container.tag == "article":
                break
            container = container.parent
        roots = [container]
        for node in _get_path_to_body(container)[:-1]:
            siblings = node.parent.children
            roots += [
                sibling
                for sibling in siblings
                if sibling is not node and self._continues(sibling, node)
            ]
            if node.tag != "article" and not any(map(self._opens_with_title, roots)):
                roots += self._under_title(siblings, siblings.index(node))
        return roots

    def _continues(self, sibling: Node, node: Node) -> bool:
        """Check whether a sibling matches the tag and class of a node on the core's path and is dense enough."""
        is_similar = (sibling.tag, sibling.css_class) == (
            node.tag,
            node.css_class,
        ) and node.tag != "article"
        if (
            not is_similar
            or not (node.css_class or node.tag == "section")
            or sibling in self._furniture
        ):
            return False
        stats = self._of[sibling]
        return stats.density >= self.threshold or (
            node.parent.parent is not None and stats.link_chars == 0
        )

    def _opens_with_title(self, node: Node) -> bool:
        while node.tag not in HEADING_TAGS:
            node = next(
                (
                    child
                    for child in node.children
                    if self._of[child].chars and not self._is_noise(child)
                ),
                None,
            )
            if node is None:
                return False
        return node.tag == "h1" or node.parent.tag != "section"

    def _under_title(self, siblings: list[Node], index: int) -> list[Node]:
        """Return the siblings from the nearest preceding heading up to `index`, plus the text elements after it."""
        heading_indices = [
            i
            for i in range(index)
            if 2 * self._of[siblings[i]].heading_chars > self._of[siblings[i]].chars
        ]
        if not heading_indices:
            return []
        following = (
            sibling
            for sibling in siblings[index + 1 :]
            if sibling.tag in _TEXT_CONTENT_TAGS
        )
        return [
            sibling
            for sibling in (*siblings[heading_indices[-1] : index], *following)
            if not self._is_noise(sibling)
        ]

    def _is_noise(self, node: Node) -> bool:
        """Check for boilerplate or a link-heavy container below the threshold. A valid sentence may be all links."""
        stats = self._of[node]
        is_container = (
            node.tag not in _PARAGRAPH_TAGS
            and node.tag not in ("td", "th", "tr")
            and not node.in_link
        )
        return node in self._furniture or (
            is_container
            and stats.density < self.threshold
            and self._is_mostly_links(node)
        )

    def _is_mostly_links(self, node: Node) -> bool:
        stats = self._of[node]
        boilerplate_chars = sum(
            self._of[child].chars for child in node.children if child in self._furniture
        )
        return (
            2 * (stats.link_chars - boilerplate_chars) > stats.chars - boilerplate_chars
        )


def _get_path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path
