"""Extract visible text from web pages, formatted as in a text-mode browser.

Paragraphs and headings are separated by a blank line, list items keep their markers and
indentation, and table cells are aligned in columns. This module does not remove boilerplate.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tutormart.llm.corpus import read_table, make_text_udf
from tutormart.llm.html_styles import Match, StyleSheet
from tutormart.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element, parse_page

# Elements whose content browsers do not render.
INVISIBLE_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)

# Cell lines over this width are not truncated, but do not widen the column for other rows.
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 64

_SPACED_BLOCKS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BLOCKS = BLOCKS | CELLS | {"caption", "option", "tr"}
_INDENT = "  "
_COLUMN_GAP = 2

# Marks a placeholder for multiple lines. This character never appears in parsed page text.
_PLACEHOLDER = "\0"

_WHITE_SPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def render_page(html: str) -> str:
    """Render the visible content of an HTML page as plain text."""
    root, css = parse_page(html)
    (body,) = root.children
    sheet = StyleSheet(css)
    return "\n".join(
        _TextRenderer(sheet).lines(
            body, {"match": sheet.match(body, sheet.match(root))}
        )
    )


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of ``html``, empty for null or blank pages."""
    return pages_df.withColumn("text", make_text_udf(render_page, "string")("html"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the visible text of every page."""
    return extract_text(read_table(spark, input_dir, "pages")).select(
        "page_id", "url", "text"
    )


class _TextFlow:
    """Text buffer that collapses spaces and line breaks by deferring them until text follows."""

    def __init__(self):
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def add_text(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.add_verbatim(text.strip(" "))
        self._space |= text.endswith(" ")

    def add_verbatim(self, text: str) -> None:
        if text:
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            stripped = text.rstrip("\n")
            self._parts.append(stripped)
            self._breaks, self._space = len(text) - len(stripped), False

    def add_line_break(self) -> None:
        self._breaks += 1

    def separate(self, min_breaks: int) -> None:
        self._breaks = max(self._breaks, min_breaks)

    def lines(self) -> list[str]:
        text = (
            "".join(self._parts)
            .replace("\xa0", " ")
            .replace("\xad", "")
            .rstrip()
            .lstrip("\n")
        )
        return [line.rstrip() for line in text.split("\n")] if text else []


class _Indenter:
    """Indents blocks without copying their lines at every nesting level.

    Only a block's first and last lines can adjoin other text, so the lines in between are replaced
    with a single placeholder.
    """

    def __init__(self):
        self._inner: list[list[str]] = []

    def hanging(self, marker: str, lines: list[str]) -> str:
        start = next((i + 1 for i, line in enumerate(lines) if line), 0)
        if len(inner_lines := lines[start:-1]) > 1:
            lines = [*lines[:start], f"{_PLACEHOLDER}{len(self._inner)}", lines[-1]]
            self._inner.append(inner_lines)
        return marker + f"\n{' ' * len(marker)}".join(lines) if lines else ""

    def spelt_out(self, lines: list[str]) -> list[str]:
        """Expand each placeholder into its original lines, at the placeholder's indentation."""
        if not self._inner:
            return lines
        expanded, stack = [], lines[::-1]
        while stack:
            prefix, _, index = stack.pop().partition(_PLACEHOLDER)
            if index:
                stack += [
                    line and prefix + line for line in reversed(self._inner[int(index)])
                ]
            else:
                expanded.append(prefix)
        return expanded


class _TextRenderer:
    """Renders an element tree as text using the page's stylesheet.

    ``context`` holds the state an element inherits from its ancestors: style properties, the
    selector ``match``, the enclosing list's item ``numbers`` and the enclosing table's ``rows``.
    Each element's generator yields generators for its children. These run on an explicit stack, so
    deeply nested pages do not hit the recursion limit.
    """

    def __init__(self, sheet: StyleSheet):
        self._sheet = sheet
        self._indenter = _Indenter()

    def lines(self, element: Element, context: dict) -> list[str]:
        flow = _TextFlow()
        stack = [self._add_children(element, flow, context)]
        while stack:
            if child_generator := next(stack[-1], None):
                stack.append(child_generator)
            else:
                stack.pop()
        return self._indenter.spelt_out(flow.lines())

    def _add_children(
        self, element: Element, flow: _TextFlow, context: dict
    ) -> Iterator:
        is_collapsed = element.tag == "details" and "open" not in element.attributes
        for child in element.children:
            if not isinstance(child, str):
                if not is_collapsed or child.tag == "summary":
                    yield self._add(child, flow, context)
            elif is_collapsed or context.get("visibility") in ("hidden", "collapse"):
                continue
            elif context.get("white-space", "").startswith("pre"):
                flow.add_verbatim(child)
            else:
                flow.add_text(child)

    def _add(self, element: Element, flow: _TextFlow, context: dict) -> Iterator:
        if self._sheet:
            context = context | {"match": self._sheet.match(element, context["match"])}
        tag = element.tag
        style = self._style(element, context["match"])
        display = style.pop("display", None)
        if display == "none":
            return
        num_breaks = _count_line_breaks(tag, display, is_in_list="numbers" in context)
        context = context | style
        flow.separate(num_breaks)
        if tag == "br":
            flow.add_line_break()
        elif tag in LISTS:
            numbers = (
                [_parse_int_attribute(element, "start", 1)] if tag == "ol" else None
            )
            yield from self._add_children(element, flow, context | {"numbers": numbers})
        elif tag in ("blockquote", "dd", "li", "pre"):
            marker = "" if tag == "pre" else _INDENT
            block_flow = _TextFlow()
            if tag == "li":
                marker = _next_list_marker(element, context.get("numbers"))
            yield from self._add_children(element, block_flow, context)
            flow.add_verbatim(self._indenter.hanging(marker, block_flow.lines()))
        elif tag == "table":
            # The caption and any text outside cells are written first, so they precede the rows.
            rows: list[list] = []
            yield from self._add_children(element, flow, context | {"rows": rows})
            flow.separate(1)
            flow.add_verbatim("\n".join(_align_table_rows(rows)))
        elif tag == "tr" and "rows" in context:
            context["rows"].append([])
            yield from self._add_children(element, flow, context)
        elif tag in CELLS and context.get("rows"):
            row, cell_flow = context["rows"][-1], _TextFlow()
            yield from self._add_children(element, cell_flow, context)
            row.append((element, self._indenter.spelt_out(cell_flow.lines())))
        else:
            yield from self._add_children(element, flow, context)
        flow.separate(num_breaks)

    def _style(self, element: Element, match: Match) -> dict[str, str]:
        """Resolve the style: browser defaults, overridden by page rules and then inline styles."""
        tag, attributes = element.tag, element.attributes
        if tag in INVISIBLE_TAGS:
            return {"display": "none"}
        style = {"white-space": "pre"} if tag in ("pre", "textarea") else {}
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            style["display"] = "none"
        if match.rules or "style" in attributes:
            style |= match.properties(attributes.get("style") or "")
        return style


def _count_line_breaks(tag: str, display: str | None, is_in_list: bool) -> int:
    if display and display.startswith("inline") and tag != "li":
        return 0
    if tag in _SPACED_BLOCKS:
        return 1 if tag in LISTS and is_in_list else 2
    return int(tag in _LINE_BLOCKS or display in ("block", "flex", "grid", "list-item"))


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _next_list_marker(item: Element, numbers: list[int] | None) -> str:
    """Return the item's bullet or number. For ordered lists, append the next one to ``numbers``."""
    if numbers is None:
        return "- "
    number = _parse_int_attribute(item, "value", numbers[-1])
    numbers.append(number + 1)
    return f"{number}. "


def _display_width(line: str) -> int:
    """Return the width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    num_wide = sum(unicodedata.east_asian_width(char) in "WF" for char in line)
    return len(line) + num_wide - sum(unicodedata.combining(char) > 0 for char in line)


def _build_table_grid(rows: list[list]) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as (start column, end column, lines), skipping rowspan slots."""
    next_free_row: dict[int, int] = defaultdict(int)
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element, lines in row:
            while next_free_row[column] > row_index:
                column += 1
            end = column + min(
                max(_parse_int_attribute(element, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            end_row = row_index + (
                _parse_int_attribute(element, "rowspan", 1) or len(rows)
            )
            next_free_row.update(dict.fromkeys(range(column, end), end_row))
            cells.append((column, end, [line for line in lines if line]))
            column = end
        yield cells


def _align_table_rows(rows: list[list]) -> Iterator[str]:
    grid = list(_build_table_grid(rows))
    min_widths: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for cells in grid:
        for start, end, lines in cells:
            widths = [
                width
                for width in map(_display_width, lines)
                if width <= MAX_COLUMN_WIDTH
            ]
            min_widths[end].append((start, max(widths) + _COLUMN_GAP if widths else 0))
    offsets = [0]
    for end in range(1, max(min_widths, default=0)):
        offsets.append(
            max([offsets[-1], *(offsets[start] + w for start, w in min_widths[end])])
        )
    for cells in grid:
        line_parts: dict[int, list[str]] = defaultdict(list)
        line_widths: dict[int, int] = defaultdict(int)
        for start, _, lines in cells:
            for i, line in enumerate(lines):
                padding = max(
                    offsets[start] - line_widths[i],
                    _COLUMN_GAP if line_widths[i] else 0,
                )
                line_parts[i] += " " * padding, line
                line_widths[i] += padding + _display_width(line)
        yield from map("".join, line_parts.values())
