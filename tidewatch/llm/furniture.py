"""Boilerplate detection for web pages: menus, notices, adverts and comments, regardless of text density.

Boilerplate is identified by its markup, its leading label or its structure.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

from tidewatch.llm.html_tree import HEADING_TAGS, Node, Page

# Matches the headings of comment sections and related-article lists.
_SECTION_LABEL_PATTERN = re.compile(
    r"(?:\d+ |readers?'? |user )?comments?(?: \(\d+\))?:?|\d+ (?:responses?|reply|replies)"
    r"|leave a (?:comment|reply)|(?:related|more|popular|recent) (?:articles|posts|stories)",
    re.IGNORECASE,
)
# Matches the leading text of adverts and legal footers.
_BOX_LABEL_PATTERN = re.compile(
    r"(?:advertisement|sponsored)(?::|$)|(?:copyright )?©", re.IGNORECASE
)
_MAX_BYLINE_CHARS = 40


def find_boilerplate(page: Page) -> set[Node]:
    """Return the boilerplate elements and all their descendants.

    An element that contains most of the page's non-link text along with its <h1>, <main> or first <article> is
    treated as a wrapper rather than boilerplate, such as a form around the whole page.
    """
    first_article = next((node for node in page.nodes if node.tag == "article"), None)
    landmarks = {
        node
        for node in page.nodes
        if node.tag in ("h1", "main") or node is first_article
    }
    non_link_chars = {
        node: 0 if node.in_link else node.own_chars for node in page.nodes
    }
    for node in reversed(page.nodes[1:]):
        non_link_chars[node.parent] += non_link_chars[node]
        if node in landmarks:
            landmarks.add(node.parent)
    heuristic_matches = {
        *_find_site_headers(page),
        *_find_labelled_boilerplate(page),
        *_find_user_comments(page, non_link_chars),
    }
    boilerplate = set()
    for node in page.nodes:
        is_wrapper_candidate = node in landmarks and node.tag not in (
            "aside",
            "footer",
            "header",
            "nav",
        )
        is_wrapper = (
            is_wrapper_candidate
            and 2 * non_link_chars[node] > non_link_chars[page.body]
        )
        if node.parent in boilerplate or (
            (node.furniture or node in heuristic_matches) and not is_wrapper
        ):
            boilerplate.add(node)
    return boilerplate


def _find_site_headers(page: Page) -> Iterator[Node]:
    """Yield `bare_header` nodes, except those that have a heading, start a container and directly precede a <p>."""
    for node in page.nodes:
        if node.bare_header:
            siblings = node.parent.children
            introduces_content = (
                siblings[0] is node and len(siblings) > 1 and siblings[1].tag == "p"
            )
            has_heading = any(
                child.tag in HEADING_TAGS and child.own_chars for child in node.children
            )
            if node.parent is page.body or not (introduces_content and has_heading):
                yield node


def _find_labelled_boilerplate(page: Page) -> Iterator[Node]:
    for node in page.nodes:
        if node.tag == "div" and _BOX_LABEL_PATTERN.match(node.opening):
            yield node
        elif node.tag in ("div", "section") and node.children and not node.opening:
            first_child = node.children[0]
            if (
                first_child.tag in HEADING_TAGS
                and first_child.tag != "h1"
                and _SECTION_LABEL_PATTERN.fullmatch(first_child.opening)
            ):
                yield node


def _find_user_comments(
    page: Page, non_link_chars: Mapping[Node, int]
) -> Iterator[Node]:
    """Find comments: two or more siblings with the same tag and class, each a linked author name then text blocks."""

    def get_group_key(node: Node) -> tuple:
        return node.parent, node.tag, node.css_class

    def is_comment_candidate(node: Node) -> bool:
        if (
            node.tag not in ("article", "div", "li")
            or len(node.children) < 2
            or node.children[0].tag in HEADING_TAGS
        ):
            return False
        byline = node.children[0]
        author = byline if byline.in_link or not byline.children else byline.children[0]
        metadata_chars = node.own_chars + non_link_chars[byline]
        is_short = author.own_chars + metadata_chars <= _MAX_BYLINE_CHARS
        return (
            author.in_link
            and author.own_chars > 0
            and is_short
            and non_link_chars[node] > metadata_chars
        )

    candidates = list(filter(is_comment_candidate, page.nodes))
    group_sizes = Counter(map(get_group_key, candidates))
    return (node for node in candidates if group_sizes[get_group_key(node)] > 1)
