"""Render the visible content of an HTML tree as plain text."""

import re
import unicodedata
from collections.abc import Generator
from itertools import zip_longest
from typing import Any, NamedTuple

from lobbyledger.llm.html_styles import Step, StyleSheet
from lobbyledger.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    build_tree,
    tag_set,
)

COLUMN_GAP = 2
MAX_COLSPAN = 1000

# Tags grouped by their default browser styling.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video"
)
_SPACED_TAGS = HEADING_TAGS | tag_set("blockquote dl figure hr listing p pre table xmp")
_LIST_TAGS = tag_set("dir menu ol ul")
_INDENTED_TAGS = tag_set("blockquote dd")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_LINE_BREAKING_TAGS = BLOCK_TAGS | tag_set("caption optgroup option")

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
# Roman numerals in descending order of value.
_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

# A rendering coroutine that yields subtasks and receives their results.
_Task = Generator["_Task", Any, Any]


class Layout(NamedTuple):
    """Page layout options. Only ``screen_width`` affects which text is visible.

    Attributes:
        screen_width: Viewport width in pixels, used to evaluate media queries.
        max_column_width: Maximum table column width. Wider cells overflow instead of adding
            padding to every other row.
        max_nesting: Nesting depth beyond which list items, quotations and tables keep their
            markers and separators but are no longer indented or aligned. Without this limit,
            whitespace would grow quadratically with page depth.
    """

    screen_width: int = 1280
    max_column_width: int = 120
    max_nesting: int = 60


def _run_trampoline(task: _Task) -> Any:
    """Run nested tasks on an explicit stack, since page depth can exceed the recursion limit."""
    stack, result = [task], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns that ``line`` occupies in a monospace font."""
    if line.isascii():
        return len(line)
    spacing_chars = (
        c for c in line if unicodedata.category(c) not in ("Mn", "Me", "Cf")
    )
    return sum(1 + (unicodedata.east_asian_width(c) in "WF") for c in spacing_chars)


class _LineBuffer:
    """An output buffer that defers spaces and blank lines until more text is written."""

    def __init__(self):
        self._lines = []
        self._line = []
        self._space = False
        self._blank = False

    def _put(self, text: str) -> None:
        if self._blank and self._lines and self._lines[-1]:
            self._lines.append("")
        self._line.append(f" {text}" if self._space and self._line else text)
        self._space = self._blank = False

    def write(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped)
            self._space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self.break_line()
            if line:
                self._put(line)

    def break_line(self) -> None:
        if self._line or self._lines:
            self._lines.append("".join(self._line))
        self._line = []

    def end_block(self, add_blank_line: bool = False) -> None:
        if self._line:
            self.break_line()
        self._blank |= add_blank_line

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _InheritedState(NamedTuple):
    """State inherited by child elements. ``counter`` holds a list's next number, step and type."""

    visible: bool = True
    verbatim: bool = False
    in_list: bool = False
    nesting: int = 0
    counter: list | None = None
    selectors: frozenset[Step] = frozenset()


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    flush_right: bool


def _align(rows: list[list[_Cell]], max_width: int) -> list[str]:
    """Render table rows as lines of text with aligned columns."""
    offsets, right_edge = {0: 0}, 0
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda c: c.column + c.span
    ):
        width = max(
            (w for w in map(_display_width, cell.lines) if w <= max_width), default=0
        )
        right_edge = max(
            right_edge, offsets[cell.column] + width + COLUMN_GAP * bool(cell.lines)
        )
        offsets[cell.column + cell.span] = right_edge
    lines = []
    for row in rows:
        for texts in zip_longest(*[cell.lines for cell in row]):
            parts, line_width = [], 0
            for cell, text in zip(row, texts):
                if text:
                    start = offsets[cell.column]
                    end = offsets[cell.column + cell.span] - COLUMN_GAP
                    if cell.flush_right:
                        start = max(start, end - _display_width(text))
                    padding = max(start - line_width, COLUMN_GAP if parts else 0)
                    parts += [" " * padding, text]
                    line_width += padding + _display_width(text)
            lines.append("".join(parts))
    return lines


def _start_counter(ordered_list: Element) -> list:
    step = -1 if "reversed" in ordered_list.attributes else 1
    list_type = ordered_list.attributes.get("type")
    default_start = (
        1
        if step > 0
        else sum(element.tag == "li" for element in ordered_list.elements())
    )
    return [_get_int_attribute(ordered_list, "start", default_start), step, list_type]


def _format_numeral(number: int, list_type: str | None) -> str:
    """Format a number as letters (``a``/``A``), Roman numerals (``i``/``I``) or else digits."""
    text, remainder = "", number
    if list_type in ("a", "A"):
        while remainder > 0:
            remainder, letter_index = divmod(remainder - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN.items():
            count, remainder = divmod(remainder, value)
            text += symbol * count
    return (text.upper() if list_type in ("A", "I") else text) or str(number)


def _next_marker(item: Element, counter: list | None) -> str:
    if counter is None:
        return "* "
    number = _get_int_attribute(item, "value", counter[0])
    counter[0] = number + counter[1]
    return f"{_format_numeral(number, item.attributes.get('type', counter[2]))}. "


def _visible_children(element: Element) -> list[Element | str]:
    """Return the element's children, or only the first ``summary`` of a closed ``details``."""
    if element.tag == "details" and "open" not in element.attributes:
        return [child for child in element.elements() if child.tag == "summary"][:1]
    return element.children


class _Renderer:
    def __init__(self, styles: StyleSheet, layout: Layout):
        self._styles, self._layout = styles, layout

    def _enter(
        self, element: Element, state: _InheritedState
    ) -> tuple[str, _InheritedState]:
        """Return the element's ``display`` (empty if unset) and the state its children inherit."""
        style, selectors = self._styles.apply(element, state.selectors)
        tag, attributes = element.tag, element.attributes
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            style.setdefault("display", "none")
        if tag in _HIDDEN_TAGS or style.get("opacity") in ("0", "0.0"):
            style["display"] = "none"
        if selectors != state.selectors:
            state = state._replace(selectors=selectors)
        if "visibility" in style:
            state = state._replace(
                visible=style["visibility"] not in ("hidden", "collapse")
            )
        if "white-space" in style or element.tag in _PREFORMATTED_TAGS:
            state = state._replace(
                verbatim=style.get("white-space", "pre").startswith("pre")
            )
        return style.get("display", ""), state

    def _shown(
        self, parent: Element, state: _InheritedState
    ) -> list[tuple[Element, _InheritedState]]:
        styled = [(child, *self._enter(child, state)) for child in parent.elements()]
        return [
            (child, child_state)
            for child, display, child_state in styled
            if display != "none"
        ]

    def lines(self, element: Element, state: _InheritedState) -> _Task:
        """Render the content of ``element`` into a new buffer and return its lines."""
        buffer = _LineBuffer()
        yield self._content(element, state._replace(nesting=state.nesting + 1), buffer)
        return buffer.finish()

    def _content(
        self, element: Element, state: _InheritedState, buffer: _LineBuffer
    ) -> _Task:
        for index, child in enumerate(_visible_children(element)):
            if not isinstance(child, str):
                yield from self._element(child, state, buffer)
            elif not state.visible:
                buffer.write(" ")
            elif not state.verbatim:
                buffer.write(child)
            else:
                strip_newline = index == 0 and element.tag in _PREFORMATTED_TAGS
                buffer.write_verbatim(
                    child.removeprefix("\n") if strip_newline else child
                )

    def _element(
        self, element: Element, state: _InheritedState, buffer: _LineBuffer
    ) -> _Task:
        tag, (display, state) = element.tag, self._enter(element, state)
        if display == "none":
            return
        if tag == "br":
            buffer.break_line()
            return
        is_inline = (
            display.startswith(("inline", "contents"))
            if display
            else tag not in _LINE_BREAKING_TAGS
        )
        if is_inline and tag != "table":
            yield self._content(element, state, buffer)
            return
        add_blank_line = tag in _SPACED_TAGS or tag in _LIST_TAGS and not state.in_list
        buffer.end_block(add_blank_line)
        within_nesting_limit = state.nesting <= self._layout.max_nesting
        if tag == "table" and within_nesting_limit:
            buffer.write_verbatim("\n".join((yield self._table(element, state))))
        elif tag == "table":
            yield self._unaligned_table(element, state, buffer)
        elif (tag == "li" or tag in _INDENTED_TAGS) and within_nesting_limit:
            marker = _next_marker(element, state.counter) if tag == "li" else "  "
            lines = yield self.lines(element, state)
            indented_lines = [line and " " * len(marker) + line for line in lines[1:]]
            buffer.write_verbatim(
                "\n".join([marker + line for line in lines[:1]] + indented_lines)
            )
        elif tag in _LIST_TAGS:
            counter = _start_counter(element) if tag == "ol" else None
            yield self._content(
                element, state._replace(in_list=True, counter=counter), buffer
            )
        else:
            if tag == "li":
                buffer.write(_next_marker(element, state.counter))
            yield self._content(element, state, buffer)
        buffer.end_block(add_blank_line)

    def _parts(
        self, table: Element, state: _InheritedState
    ) -> list[tuple[Element, _InheritedState]]:
        tag_order = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}
        return sorted(
            self._shown(table, state), key=lambda part: tag_order.get(part[0].tag, 0)
        )

    def _table(self, table: Element, state: _InheritedState) -> _Task:
        captions, rows = [], []
        for part, part_state in self._parts(table, state):
            if part.tag in ROW_GROUP_TAGS:
                rows += yield self._rows(part, part_state)
            else:
                captions += yield self.lines(part, part_state)
        return captions + _align(rows, self._layout.max_column_width)

    def _unaligned_table(
        self, table: Element, state: _InheritedState, buffer: _LineBuffer
    ) -> _Task:
        for part in self._parts(table, state):
            rows = (self._shown(*row) for row in self._shown(*part))
            for cells in rows if part[0].tag in ROW_GROUP_TAGS else [[part]]:
                for cell in cells:
                    yield self._content(*cell, buffer)
                    buffer.write(" ")
                buffer.end_block()

    def _rows(self, group: Element, state: _InheritedState) -> _Task:
        rows, rowspan_ends = [], {}
        for row_index, (row, row_state) in enumerate(self._shown(group, state)):
            cells, column = [], 0
            for cell, cell_state in self._shown(row, row_state):
                while rowspan_ends.get(column, 0) > row_index:
                    column += 1
                colspan = min(
                    max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLSPAN
                )
                if (
                    rowspan := _get_int_attribute(cell, "rowspan", 1)
                    or len(group.children)
                ) > 1:
                    rowspan_ends |= dict.fromkeys(
                        range(column, column + colspan), row_index + rowspan
                    )
                align_right = cell.attributes.get("align", "").lower() == "right"
                cells.append(
                    _Cell(
                        column,
                        colspan,
                        (yield self.lines(cell, cell_state)),
                        align_right,
                    )
                )
                column += colspan
            rows.append(cells)
        return rows


def render_page(page: str, layout: Layout = Layout()) -> str:
    """Render the content that a browser would display for ``page`` as plain text."""
    root, sheets = build_tree(page)
    renderer = _Renderer(StyleSheet(sheets, layout.screen_width), layout)
    return "\n".join(
        _run_trampoline(renderer.lines(Element("", children=[root]), _InheritedState()))
    )
