"""Convert HTML pages to plain text while preserving their layout."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from ordertrail.llm.batches import map_column
from ordertrail.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_visible_tree,
)

_PARAGRAPH_BREAK_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"option", "tr"}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
# Cap padding and spans so one outlier cell cannot inflate every row. Longer cells overflow without truncation.
_MAX_PADDING = 60
_MAX_CELL_SPAN = 50


def extract_text(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Extract the `title` and all visible `text` from each page's `html`, without a shuffle.

    Block elements start new lines, and blank lines surround paragraphs, headings, lists and tables. List items get a
    bullet or number and are indented by depth, table cells are aligned in columns, and `pre` preserves whitespace.
    Scripts, styles, comments, closed dialogs and details, and content hidden by attributes, inline styles or embedded
    style sheets are excluded. External style sheets are not fetched.

    Null or empty HTML produces an empty text and a null title, and malformed markup is repaired. Every row gets a
    result, including duplicates and rows with a null id. Columns not listed in `keep` are dropped, and a result column
    replaces a kept column of the same name.
    """

    def render_batch(batch: pa.Array) -> list[tuple]:
        return list(
            zip(*(render(html or "") for html in batch.to_pylist()), strict=True)
        )

    return map_column(pages, "html", render_batch, "title string, text string", keep)


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    title, body = parse_visible_tree(html)
    return title, "\n".join(_render_lines(body.children))


def _render_lines(nodes: Iterable[Element | str], in_list: bool = False) -> list[str]:
    builder = _TextBuilder(in_list)
    builder.add(nodes, preformatted=False)
    return "".join(builder.parts).split("\n") if builder.parts else []


class _TextBuilder:
    """Buffer for rendered text. Spaces and line breaks are deferred until the next write, so adjacent ones collapse."""

    def __init__(self, in_list: bool):
        self.parts: list[str] = []
        self._in_list = in_list
        self._owed_breaks = 0
        self._owes_space = False

    def add(self, nodes: Iterable[Element | str], preformatted: bool) -> None:
        for node in nodes:
            if not isinstance(node, str):
                self._add_element(node, preformatted)
            elif preformatted:
                self._write(node.rstrip("\n"))
                self._owed_breaks += len(node) - len(node.rstrip("\n"))
            else:
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", node)
                self._owes_space |= text.startswith(" ")
                self._write(text.strip(" "))
                self._owes_space |= text.endswith(" ")

    def _add_element(self, element: Element, preformatted: bool) -> None:
        tag, children = element.tag, element.children
        margin = (
            2
            if tag in _PARAGRAPH_BREAK_TAGS and not (self._in_list and tag in LISTS)
            else int(tag in _LINE_BREAK_TAGS)
        )
        self._owed_breaks = max(self._owed_breaks, margin)
        if tag == "br":
            self._owed_breaks += 1
        elif tag in LISTS or tag == "li":
            self._write(
                "\n".join(
                    _render_list(
                        element if tag in LISTS else Element("ul", {}, [element])
                    )
                )
            )
        elif tag == "table":
            self._write("\n".join(_render_table(element)))
        elif tag in ("blockquote", "dd"):
            self._write("\n".join(_apply_hanging_indent("  ", _render_lines(children))))
        elif tag in ("pre", "textarea") and children and isinstance(children[0], str):
            self.add([children[0].removeprefix("\n"), *children[1:]], preformatted=True)
        else:
            self.add(children, preformatted or tag == "pre")
        self._owed_breaks = max(self._owed_breaks, margin)

    def _write(self, text: str) -> None:
        if text:
            if self.parts:
                self.parts.append("\n" * self._owed_breaks or " " * self._owes_space)
            self.parts.append(text)
            self._owed_breaks, self._owes_space = 0, False


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    return [
        line and (" " * len(marker) if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _render_list(element: Element) -> Iterator[str]:
    number = _get_int_attribute(element, "start", 1)
    non_item_nodes = []
    for child in element.children:
        if isinstance(child, str) or child.tag != "li":
            non_item_nodes.append(child)
            continue
        yield from _apply_hanging_indent(
            "  ", _render_lines(non_item_nodes, in_list=True)
        )
        number = _get_int_attribute(child, "value", number)
        yield from _apply_hanging_indent(
            f"{number}. " if element.tag == "ol" else "- ",
            _render_lines(child.children, in_list=True),
        )
        number, non_item_nodes = number + 1, []
    yield from _apply_hanging_indent("  ", _render_lines(non_item_nodes, in_list=True))


def _render_table(table: Element) -> Iterator[str]:
    """Yield a table's lines: the caption and any other content outside the cells, followed by the rows."""
    non_cell_nodes: list[Element | str] = []
    grid: list[dict[int, list[str]]] = []
    next_free_row: dict[int, int] = {}
    for row in _iter_table_parts(table, {"tr"}, non_cell_nodes):
        cells, column = {}, 0
        for cell in _iter_table_parts(row, CELLS, non_cell_nodes):
            while next_free_row.get(column, 0) > len(grid):
                column += 1
            cells[column] = _render_lines(cell.children)
            for _ in range(
                min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN)
            ):
                next_free_row[column] = len(grid) + min(
                    _get_int_attribute(cell, "rowspan", 1), _MAX_CELL_SPAN
                )
                column += 1
        grid.append(cells)
    widths = [0] * len(next_free_row)
    for cells in grid:
        for column, lines in cells.items():
            widths[column] = min(
                max([widths[column], *map(_display_width, lines)]), _MAX_PADDING
            )

    yield from _render_lines(non_cell_nodes)
    for cells in grid:
        columns = [
            cells.get(column, ()) for column in range(max(cells, default=-1) + 1)
        ]
        for texts in zip_longest(*columns, fillvalue=""):
            padded = (
                text + " " * (width - _display_width(text))
                for text, width in zip(texts, widths, strict=False)
            )
            yield "  ".join(filter(None, padded)).rstrip(" ")


def _iter_table_parts(
    parent: Element, tags: Iterable[str], unmatched: list[Element | str]
) -> Iterator[Element]:
    """Yield a table's rows or a row's cells, recursing into wrappers. Append all other nodes to `unmatched`."""
    for child in parent.children:
        if not isinstance(child, str) and child.tag in tags:
            yield child
        elif not isinstance(child, str) and (
            child.tag in ROW_GROUPS or child.tag == "form"
        ):
            yield from _iter_table_parts(child, tags, unmatched)
        else:
            unmatched.append(child)


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting wide East Asian characters as two and combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
