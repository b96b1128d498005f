"""Extract all visible text from web pages, laid out as in a text browser.

Paragraphs are separated by a blank line, other blocks start a new line, list items get markers and indents, and
table cells are padded into columns. Pages are processed independently, in a single pass without a shuffle.
"""

import itertools
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.llm.batches import apply_text_udf
from tagtide.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    SECTIONS,
    Element,
    parse,
)

_SPACES = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*-?[0-9]{1,9}")
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_PREFORMATTED = ("listing", "pre", "textarea", "xmp")
_INDENT, _COLUMN_GAP = "  ", "  "
# Wider cells are written in full but do not widen their column; otherwise one long cell would pad every row.
_MAX_COLUMN_WIDTH = 80


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace a ``text`` column containing the visible text of ``html``.

    Excludes comments, the title, scripts, styles, templates, fallback content, closed dialogs and details, and
    content hidden by a ``hidden`` attribute, an inline style or a simple rule in an earlier ``style`` element.
    Linked stylesheets are not fetched. Malformed or truncated markup is repaired, never rejected. Null input
    yields null, and a page with no visible text yields an empty string. Rows are rendered independently, and
    other columns pass through.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [None if html is None else render(html) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf(render_batch, "string", ["html"]))


def render(html: str) -> str:
    """Return the visible text of a single page."""
    return "\n".join(_lines(parse(html)))


class _TextFlow:
    """Buffer of output lines. Line breaks between blocks collapse like CSS margins."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._breaks, self._space = 1, False
        self.next_number: int | None = None

    def break_line(self, count: int) -> None:
        """Ensure at least ``count`` line breaks before the next text."""
        self._breaks = max(self._breaks, count)

    def force_break(self) -> None:
        """Add an extra line break before the next text."""
        self._breaks += 1

    def write(self, text: str) -> None:
        """Append inline text, collapsing whitespace."""
        text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if text.strip(" "):
            self._put(text.strip(" "))
            self._space = text.endswith(" ")

    def write_lines(self, lines: list[str]) -> None:
        """Append lines without collapsing whitespace."""
        for i, line in enumerate(lines):
            self._breaks += i > 0
            if line:
                self._put(line)

    def lines(self) -> list[str]:
        """Return the buffered lines with trailing whitespace removed."""
        return ["".join(fragments).rstrip() for fragments in self._lines]

    def _put(self, text: str) -> None:
        if self._breaks:
            self._lines += [[] for _ in range(self._breaks if self._lines else 1)]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text.replace("\xa0", " "))
        self._breaks, self._space = 0, False


def _lines(element: Element, preformatted: bool = False) -> list[str]:
    flow = _TextFlow()
    _lay_out_children(element, flow, preformatted)
    return flow.lines()


def _lay_out_children(parent: Element, flow: _TextFlow, preformatted: bool) -> None:
    preformatted |= parent.tag in _PREFORMATTED or parent.style.get(
        "white-space", ""
    ).startswith("pre")
    for child in parent.children:
        if isinstance(child, Element):
            margin = _get_margin(child, parent)
            flow.break_line(margin)
            _lay_out(child, flow, preformatted)
            flow.break_line(margin)
        elif preformatted:
            strip_leading_newline = (
                parent.tag in _PREFORMATTED and child is parent.children[0]
            )
            flow.write_lines(
                (child.removeprefix("\n") if strip_leading_newline else child).split(
                    "\n"
                )
            )
        else:
            flow.write(child)


def _get_margin(element: Element, parent: Element) -> int:
    display = element.style.get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in PARAGRAPHS:
        return (
            1
            if element.tag in LISTS and (parent.tag == "li" or parent.tag in LISTS)
            else 2
        )
    return int(
        element.tag in _LINE_BREAK_TAGS
        or display in ("block", "flex", "grid", "list-item", "table")
    )


def _lay_out(element: Element, flow: _TextFlow, preformatted: bool) -> None:
    if element.tag == "br":
        flow.force_break()
    elif element.tag == "table":
        flow.write_lines(_render_table(element, preformatted))
    elif element.tag in ("blockquote", "dd"):
        flow.write_lines(_apply_hanging_indent(_INDENT, _lines(element, preformatted)))
    elif element.tag == "li":
        marker = "* "
        if flow.next_number is not None:
            number = _parse_int_attribute(element, "value", flow.next_number)
            marker, flow.next_number = f"{number}. ", number + 1
        flow.write_lines(_apply_hanging_indent(marker, _lines(element, preformatted)))
    elif element.tag in LISTS:
        outer_number, flow.next_number = flow.next_number, (
            _parse_int_attribute(element, "start", 1) if element.tag == "ol" else None
        )
        _lay_out_children(element, flow, preformatted)
        flow.next_number = outer_number
    else:
        _lay_out_children(element, flow, preformatted)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[0].strip()) if match else default


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    return [(" " * len(marker) if i else marker) + line for i, line in enumerate(lines)]


def _render_table(table: Element, preformatted: bool) -> list[str]:
    """Render content outside the cells, such as the caption, followed by the rows in aligned columns."""
    non_cell_content, rows = Element("div"), []
    _collect_rows(table, non_cell_content, rows)
    grid, widths, rowspan_ends = [], {}, {}
    for row_index, row in enumerate(rows):
        cells, column = {}, 0
        for cell in row:
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_WIDTH
            )
            cells[column] = _lines(cell, preformatted)
            eligible_widths = (
                width
                for width in map(_display_width, cells[column])
                if width <= _MAX_COLUMN_WIDTH
            )
            widths[column] = max(
                widths.get(column, 0),
                max(eligible_widths, default=0) if colspan == 1 else 0,
            )
            rowspan_ends |= dict.fromkeys(
                range(column, column + colspan),
                row_index + _parse_int_attribute(cell, "rowspan", 1),
            )
            column += colspan
        grid.append(cells)
    strides = (
        widths[column] + len(_COLUMN_GAP) if widths[column] else 0
        for column in sorted(widths)
    )
    offsets = dict(zip(sorted(widths), itertools.accumulate(strides, initial=0)))
    return _lines(non_cell_content, preformatted) + [
        line for cells in grid for line in _render_row(cells, offsets)
    ]


def _collect_rows(
    parent: Element, non_cell_content: Element, rows: list[list[Element]]
) -> None:
    for child in parent.children:
        tag = child.tag if isinstance(child, Element) else None
        if tag == "tr":
            rows.append([])
        if tag in CELLS and rows:
            rows[-1].append(child)
        elif tag in SECTIONS or tag in ("tr", "form"):
            _collect_rows(child, non_cell_content, rows)
        else:
            non_cell_content.children.append(child)


def _render_row(cells: dict[int, list[str]], offsets: dict[int, int]) -> list[str]:
    height = max(map(len, cells.values()), default=0)
    lines = [[] for _ in range(height)]
    line_widths = [0] * height
    for column, cell in cells.items():
        for i, line in enumerate(cell):
            padding = max(
                offsets[column] - line_widths[i],
                len(_COLUMN_GAP) if line_widths[i] else 0,
            )
            lines[i].append(" " * padding + line)
            line_widths[i] += padding + _display_width(line)
    return ["".join(fragments) for fragments in lines]


def _display_width(line: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining characters as zero."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in line
        if not unicodedata.combining(c)
    )
