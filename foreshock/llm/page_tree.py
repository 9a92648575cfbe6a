"""Parse a web page into a tree of block elements using Python's HTML parser, tolerating malformed markup.

Inline elements do not create nodes, and adjacent siblings with the same structure are merged, so articles with three
and thirty paragraphs produce the same tree. Only hidden and non-text elements, such as scripts and forms, are dropped.
Menus, footers and ads stay in the tree, and their markup is recorded in each block's *zone*. A tag or role explicitly
marks boilerplate; a class or id keyword only marks suspected boilerplate, since an article may have a class such as
``comments-open``.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "button canvas form iframe noscript object script select style svg template textarea title".split()
)
# Tags and roles that explicitly mark boilerplate, and class or id keywords that suggest it.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
BOILERPLATE_ZONE = -1
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_PAGE_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")


class Block(NamedTuple):
    """A block of text and its markup context.

    ``zone`` is ``BOILERPLATE_ZONE`` inside explicit boilerplate. Otherwise it is the id of the innermost enclosing
    element suspected of being boilerplate, or 0 if there is none.
    """

    text: str
    link_chars: int
    in_article: bool
    zone: int


@dataclass(eq=False, slots=True)
class Node:
    """A tree node representing one or more merged block elements.

    ``blocks`` holds the indices of the page's text blocks directly inside those elements. Within a page, nodes have the
    same ``shape`` if their subtrees have the same structure and labels.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    shape: int | None = None

    def absorb(self, other: "Node") -> None:
        stack = [(self, other)]
        while stack:
            node, other = stack.pop()
            node.blocks += other.blocks
            stack += zip(node.children, other.children, strict=True)


class Page(NamedTuple):
    """A parsed web page.

    ``declares_article`` is true if the page has a visible article or main element, even an empty one, outside any
    explicit or suspected boilerplate.
    """

    root: Node
    blocks: list[Block]
    declares_article: bool


class _OpenElement(NamedTuple):
    """Parser state for an open element: its nearest node and block tag, and the tag hiding its text, if any."""

    tag: str
    node: Node
    block_tag: str
    hidden_by: str | None
    in_article: bool
    zone: int = 0


def parse_page(html: str | None) -> Page:
    """Parse HTML into a ``Page``, decoding character references, collapsing whitespace and also splitting on <br>."""
    builder = _TreeBuilder()
    # HTMLParser raises on two things browsers tolerate: oversized character references and unknown marked sections.
    builder.feed(re.sub(r"&#\d{100,}", "&#0", html or "").replace("<![", "<! ["))
    builder.close()
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [_OpenElement("", Node(""), "", None, False)]
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.shapes: dict[tuple, int] = {}
        self.pending: list[str] = []
        self.link_chars = 0
        self.zones = 0
        self.declares_article = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self.stack[-1].hidden_by:
                self._end_block()
            return
        attributes = {name: (value or "").lower() for name, value in attrs}
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                enclosing_tag := self.stack[-1].block_tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(enclosing_tag)
        _, node, block_tag, hidden_by, in_article, zone = self.stack[-1]
        if tag in BLOCK_TAGS:
            block_tag = tag
            name = re.match(
                "[a-z_-]*", attributes.get("class") or attributes.get("id", "")
            )[0]
            node = Node(f"{tag}.{name}.{attributes.get('role', '')}")
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = is_main or tag == "article"
        # Some sites wrap the whole page in a form, or in an element that is hidden until a script has run.
        if is_main and hidden_by == "div" or is_article and hidden_by == "form":
            hidden_by = None
        if is_main:
            zone = 0
        elif not hidden_by:
            is_boilerplate = _is_boilerplate(tag, attributes, in_article)
            has_boilerplate_marker = is_boilerplate or _has_boilerplate_keyword(
                tag, attributes
            )
            if (
                _is_hidden_or_non_text(tag, attributes)
                or has_boilerplate_marker
                and tag not in BLOCK_TAGS
            ):
                hidden_by = tag
            elif is_boilerplate:
                zone = BOILERPLATE_ZONE
            elif has_boilerplate_marker and zone != BOILERPLATE_ZONE:
                zone = self.zones = self.zones + 1
        self.declares_article |= is_article and not (hidden_by or zone)
        self.stack.append(
            _OpenElement(
                tag, node, block_tag, hidden_by, in_article or is_article, zone
            )
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag] and self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].hidden_by:
            self.pending.append(data)
            if self.open_tags["a"]:
                self.link_chars += len(data.strip())

    def finish(self) -> Page:
        while len(self.stack) > 1:
            self._close_innermost()
        self._end_block()
        return Page(self.stack[0].node, self.blocks, self.declares_article)

    def _close_innermost(self) -> str:
        if self.stack[-1].tag in BLOCK_TAGS:
            self._end_block()
        tag, node, *_ = self.stack.pop()
        self.open_tags[tag] -= 1
        parent = self.stack[-1].node
        if node is not parent and (node.blocks or node.children):
            shape_key = (node.label, *(child.shape for child in node.children))
            node.shape = self.shapes.setdefault(shape_key, len(self.shapes))
            if parent.children and parent.children[-1].shape == node.shape:
                parent.children[-1].absorb(node)
            else:
                parent.children.append(node)
        return tag

    def _end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.stack[-1].node.blocks.append(len(self.blocks))
                self.blocks.append(
                    Block(
                        text,
                        self.link_chars,
                        self.stack[-1].in_article,
                        self.stack[-1].zone,
                    )
                )
            self.pending, self.link_chars = [], 0


def _is_hidden_or_non_text(tag: str, attributes: dict[str, str]) -> bool:
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return tag in NON_TEXT_TAGS or is_hidden and tag not in ("html", "body")


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    has_boilerplate_role = attributes.get("role") in BOILERPLATE_ROLES and tag not in (
        "html",
        "body",
    )
    return (
        has_boilerplate_role
        or tag in BOILERPLATE_TAGS
        or tag == "header"
        and not in_article
    )


def _has_boilerplate_keyword(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    class_and_id = _PAGE_MODIFIER_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return not BOILERPLATE_KEYWORDS.isdisjoint(re.findall("[a-z]+", class_and_id))
