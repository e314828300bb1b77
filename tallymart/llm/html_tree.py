"""Lenient HTML parser that produces a tree of block elements and a list of text blocks.

Elements identified as boilerplate by their tag, role or class are removed.
"""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text content elements, as opposed to layout elements.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption address caption summary".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog fieldset".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main center details table thead tbody tfoot tr td th".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS
# Elements whose content is not page text, followed by void elements, which have no content.
SKIPPED_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select button object video audio "
    "canvas".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe content, not boilerplate.
MODIFIER_PREFIX = re.compile(r"(?:has|with|no|is|tag|category)[-_]")
MAX_DEPTH = 100

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*")
NUMERIC_SUFFIX = re.compile(r"[-_]\d+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Node:
    """A block element. `label` combines its tag and first class and is used for tree alignment."""

    tag: str
    label: str
    parent: "Node | None" = None
    # The tag or keywords that flag this element as boilerplate.
    marks: frozenset[str] = frozenset()
    children: list["Node"] = field(default_factory=list)
    slot: int = 0

    def ancestry(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, innermost first."""
        node = self
        while node:
            yield node
            node = node.parent


class Block(NamedTuple):
    """Text delimited by block tags or line breaks. `linked` counts its characters inside links."""

    node: Node
    text: str
    linked: int


class Page(NamedTuple):
    """A parsed page: its element tree and its text blocks in document order."""

    root: Node
    blocks: list[Block]


def parse(markup: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and closing open elements at EOF."""
    builder, position = _TreeBuilder(), 0
    while match := TAG.search(markup, position):
        if match.start() > position:
            builder.text(markup[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag not in SKIPPED_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag_pattern = re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE)
            position = end_tag_pattern.search(markup, position).end()
    builder.text(markup[position:])
    builder.end_block()
    return _remove_boilerplate(builder.stack[0], builder.blocks)


class _TreeBuilder:
    def __init__(self) -> None:
        self.stack = [Node("body", "body")]
        self.blocks = []
        self.parts = []
        self.linked = 0
        self.in_link = False
        # Tag of the currently open hidden inline element, and the nesting depth of that tag.
        self.hidden_tag, self.hidden_depth = "", 0

    def text(self, raw: str) -> None:
        if not self.hidden_depth:
            text = (
                html.unescape(OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            )
            self.parts.append(text)
            # Count the space or separator after a link as link text.
            self.linked += len(text.strip()) + 1 if self.in_link else 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(
                    Block(self.stack[-1], text, min(self.linked, len(text)))
                )
            self.parts, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self.stack[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self.stack.pop()
            label, markers = _classify_element(tag, attributes)
            # As browsers do, flatten elements nested beyond the depth limit into siblings.
            parent = self.stack[min(len(self.stack), MAX_DEPTH) - 1]
            if tag == "article" and any(node.tag == tag for node in parent.ancestry()):
                markers |= {"comment"}
            self.stack.append(Node(tag, label, parent, markers))
        elif tag in ("br", "hr"):
            self.end_block()
        elif self.hidden_depth:
            self.hidden_depth += tag == self.hidden_tag
        elif attributes and tag not in VOID_TAGS and tag not in ("html", "body"):
            self.in_link |= tag == "a" and "href" in attributes.lower()
            if "hidden" in _classify_element(tag, attributes)[1]:
                self.hidden_tag, self.hidden_depth = tag, 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.hidden_depth = 0
            for depth in reversed(
                range(max(len(self.stack) - MAX_DEPTH, 1), len(self.stack))
            ):
                if self.stack[depth].tag == tag:
                    del self.stack[depth:]
                    break
        elif self.hidden_depth:
            self.hidden_depth -= tag == self.hidden_tag
        self.in_link &= tag != "a" and tag not in BLOCK_TAGS


def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's label and its boilerplate markers."""
    markers = BOILERPLATE_TAGS & {tag}
    if not attributes:
        return tag, markers
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    for name in names:
        if not MODIFIER_PREFIX.match(name) and (
            tag not in HEADING_TAGS or name != values.get("id")
        ):
            markers |= BOILERPLATE_WORDS.intersection(
                map(str.lower, NAME_WORD.findall(name))
            )
    if "hidden" in values or HIDDEN_STYLE.search(values.get("style", "")):
        markers |= {"hidden"}
    return f"{tag}.{NUMERIC_SUFFIX.sub('', names[0])[:40]}" if names else tag, markers


def _remove_boilerplate(root: Node, blocks: list[Block]) -> Page:
    """Drop blocks inside boilerplate elements and build the tree from nodes that still have text.

    There are two exceptions: an element that wraps the headline and most of the page (such as a
    page-wide form) is not treated as boilerplate, and a heading in an article's header is kept.
    """
    total_chars = sum(len(block.text) for block in blocks)
    headlines = {block.node for block in blocks if block.node.tag == "h1"}
    chars_by_ancestor = {
        node: 0 for headline in headlines for node in headline.ancestry() if node.marks
    }
    for block in blocks if chars_by_ancestor else ():
        for node in chars_by_ancestor.keys() & block.node.ancestry():
            chars_by_ancestor[node] += len(block.text) - block.linked
    for node, non_link_chars in chars_by_ancestor.items():
        if 2 * non_link_chars > total_chars and "header" not in node.marks:
            node.marks = frozenset()

    content_blocks, attached_nodes = [], {root}
    for block in blocks:
        ancestors = list(block.node.ancestry())
        markers = [marker for node in ancestors for marker in node.marks]
        if markers and not _is_article_title(ancestors, markers):
            continue
        content_blocks.append(block)
        for node in ancestors:
            if node in attached_nodes:
                break
            attached_nodes.add(node)
            node.parent.children.append(node)
    return Page(root, content_blocks)


def _is_article_title(ancestors: list[Node], markers: list[str]) -> bool:
    in_article = any(node.tag in ("article", "main") for node in ancestors)
    return (
        ancestors[0].tag in HEADING_TAGS and set(markers) == {"header"} and in_article
    )
