"""A lenient HTML parser that turns any string into an element tree, in linear time and without recursion.

Inline formatting tags, such as <b> and <span>, do not create nodes. The parser also flags elements whose
markup identifies them as boilerplate, such as menus, adverts and comments.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Void elements (no end tag), plus <html>, <head> and <body>, whose tags are ignored.
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Maps a start tag to (open elements it implicitly closes, scope boundaries that prevent this if nested inside them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class or id keywords that mark the main content, whose own header is not boilerplate.
_CONTENT_KEYWORDS = frozenset("article entry post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?
           | !-- (?:-?> | .*?(?:--!?>|\Z))
           | [!?/] [^>]* >? )""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes that describe the page or its topic, such as "has-sidebar", "tag-cookies" and "comments-open".
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-zA-Z])(?:(?:has|with|without|no|tag|category)[-_]\S*|comments[-_](?:open|enabled))"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element. `own_chars` counts its direct text; `in_link` and `in_article` include the element itself.

    `opening` is its first text fragment, if that precedes all of its children. `bare_header` flags a header
    outside any element marked as content, which may belong to either the site or the article.
    """

    tag: str
    css_class: str = ""
    parent: Node | None = None
    furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    in_content: bool = False
    bare_header: bool = False
    own_chars: int = 0
    opening: str = ""
    children: list[Node] = field(default_factory=list)


class Page:
    """A parsed page: `title`, `nodes` in document order from the body, and text `pieces` with None between blocks."""

    def __init__(self, html: str):
        self.title = ""
        self.body = Node("body")
        self.nodes = [self.body]
        self.pieces: list[tuple[Node, str] | None] = []
        # Stack of open elements: (tag, node that receives its text, depth of the nearest block element).
        self._open = [("body", self.body, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)

        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith(('"/', "'/", " /")):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[match.end() : position]).split()
                    )
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        text = _decode_entities(text)
        node = self._open[-1][1]
        if not node.own_chars and not node.children:
            node.opening = text.strip()
        node.own_chars += len(text.strip())
        self.pieces.append((node, text))

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._break()
            block_depth = self._open[-1][2]
            if tag != "br" and self._open[block_depth][0] == "p":
                self._close_from(block_depth)
        if (
            tag in _VOID_TAGS
            or (not is_block and attributes.endswith(('"/', "'/", " /")))
            or attributes == "/"
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)

        _, node, block_depth = self._open[-1]
        css_class, is_boilerplate, is_header, is_content = _classify_start_tag(
            tag, attributes
        )
        in_content = node.in_content or is_content
        bare_header = is_header and not in_content
        if (
            is_block
            or is_boilerplate
            or bare_header
            or (tag == "a" and "href" in attributes.lower())
        ):
            in_link = node.in_link or tag == "a"
            in_article = node.in_article or tag == "article"
            node = Node(
                tag,
                css_class,
                node,
                is_boilerplate,
                in_link,
                in_article,
                in_content,
                bare_header,
            )
            node.parent.children.append(node)
            self.nodes.append(node)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, node, len(self._open) if is_block else block_depth))

    def _end(self, tag: str) -> None:
        depth = (
            max(map(self._depth, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth(tag)
        )
        is_formatting_tag = self._open[depth][1] is self._open[depth - 1][1]
        if depth and not (is_formatting_tag and self._open[-1][2] > depth):
            self._close_from(depth)
        if tag in _BLOCK_TAGS:
            self._break()

    def _break(self) -> None:
        if self.pieces and self.pieces[-1] is not None:
            self.pieces.append(None)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


@lru_cache(maxsize=1024)
def _classify_start_tag(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Return a start tag's CSS class and whether it marks the element as boilerplate, a header and content."""
    attrs = defaultdict(
        str,
        (
            (name.lower(), value.strip("\"'"))
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        ),
    )
    # A heading's id is an anchor generated from its text, so it says nothing about the heading's role.
    identifiers = (
        attrs["class"]
        if tag in HEADING_TAGS
        else f"{attrs['class']} {attrs['id']} {attrs['itemprop']}"
    )
    keywords = {
        word.lower()
        for word in _NAME_PART_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", identifiers)
        )
    }
    role = attrs["role"].lower()
    is_hidden = (
        "hidden" in attrs
        or attrs["aria-hidden"] == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or bool(keywords & _BOILERPLATE_KEYWORDS)
    )
    is_header = tag == "header" or (tag not in HEADING_TAGS and "header" in keywords)
    is_content = bool({tag, role} & {"article", "main"} or keywords & _CONTENT_KEYWORDS)
    return attrs["class"], is_boilerplate, is_header, is_content
