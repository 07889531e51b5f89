"""Parse HTML into an element tree, inferring omitted tags as a browser would."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

# Groups of element names from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
BLOCKS = HEADINGS.union(
    LISTS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre search section summary
    table""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}

# Scope boundaries: the search for an open element to close stops at these tags.
_SCOPE = CELLS | {"caption", "object", "table", "template"}
_TABLE_SCOPE = frozenset({"table", "template"})

# Maps a start tag to the open tags it implicitly closes and the scope boundaries for that search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, _TABLE_SCOPE)),
}


@dataclass
class Element:
    """An HTML element with its attributes, and child elements and text nodes in document order."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_page(html: str) -> tuple[Element, str]:
    """Return a page's root element, whose only child is the body, and its CSS.

    Always produces a tree, even for malformed input.
    """
    builder = _TreeBuilder()
    builder.feed(
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    builder.close()
    rules = (
        text
        for style in builder.styles
        for text in style.children
        if isinstance(text, str)
    )
    return builder.root, "\n".join(rules)


class _TreeBuilder(HTMLParser):
    """Parses all content into one implicit body, since head elements are invisible anywhere."""

    def __init__(self):
        super().__init__()
        self._open = [Element("body")]
        # Index positions in ``_open`` by tag to avoid scanning the stack on deeply nested pages.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self.root = Element("html", children=[self._open[0]])
        self.styles: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            implicit_element = self.root if tag == "html" else self._open[0]
            implicit_element.attributes = (
                dict(reversed(attrs)) | implicit_element.attributes
            )
        is_orphan_table_tag = tag in _TABLE_PARTS and not self._depths["table"]
        if is_orphan_table_tag or tag in ("html", "head", "body"):
            return
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in CELLS and self._open[-1].tag in ROW_GROUPS | {"table"}:
            self._insert(Element("tr"))
        self._insert(Element(tag, dict(reversed(attrs))))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._insert(Element("br"))
        elif tag == "p":
            if not self._close({"p"}, _SCOPE):
                self._open[-1].children.append(Element("p"))
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        else:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                () if tag == "template" else _SCOPE,
            )

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def _insert(self, element: Element) -> None:
        self._open[-1].children.append(element)
        if element.tag not in _VOID_TAGS:
            self._depths[element.tag].append(len(self._open))
            self._open.append(element)
        if element.tag == "style" and element.attributes.get("media") != "print":
            self.styles.append(element)

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element, leaving any unclosed blocks inside it open.

        Only the content already in those blocks keeps the formatting.
        """
        closed = self._close({tag}, _SCOPE)
        blocks = [
            outer.children.pop()
            for outer, inner in pairwise(closed)
            if inner.tag in BLOCKS
        ]
        for block in blocks:
            block.children = [Element(tag, closed[0].attributes, block.children)]
            self._insert(block)

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> list[Element]:
        """Close and return the innermost matching element and its open descendants, if in scope."""
        depth = self._innermost(tags)
        if not depth or depth < len(self._open) - 1 and depth < self._innermost(scope):
            return []
        closed = self._open[depth:]
        del self._open[depth:]
        for element in closed:
            self._depths[element.tag].pop()
        return closed

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )
