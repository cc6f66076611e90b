"""Parse possibly malformed HTML into a tree, using the HTML standard's implied tags and scopes."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass, field


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories defined by the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set("iframe noembed noframes noscript script style xmp")
ESCAPABLE_TEXT_TAGS = tag_set("textarea title")
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form header hgroup hr legend li listing main menu nav ol p pre search section"
    " summary table ul xmp"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_SCOPES = CELL_TAGS | tag_set("applet button caption marquee object table template")
_TABLE_SCOPES = tag_set("table template")
_ITEM_SCOPES = _SCOPES | BLOCK_TAGS - tag_set("address div p")
_FOREIGN_TAGS = tag_set("math svg")
# These tags do not affect the text. Elements allowed in <head> are hidden wherever they appear.
_SKIPPED_TAGS = tag_set("body colgroup head html")

# Maps a start tag to the open elements it implicitly closes and the scopes that bound the search.
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _SCOPES | BLOCK_TAGS),
    "li": (tag_set("li"), _ITEM_SCOPES),
    "option": (tag_set("option"), tag_set("datalist select")),
    "optgroup": (tag_set("optgroup"), tag_set("select")),
    "tr": (tag_set("caption tr"), _TABLE_SCOPES),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), _ITEM_SCOPES)),
    **dict.fromkeys(tag_set("rp rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPES)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (ROW_GROUP_TAGS | {"caption"}, _TABLE_SCOPES)
    ),
}

# Every alternative can match to the end of the input, so malformed markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>])*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.I)
    for tag in RAW_TEXT_TAGS | ESCAPABLE_TEXT_TAGS
}
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def elements(self) -> Iterator["Element"]:
        return (child for child in self.children if not isinstance(child, str))


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    return html.unescape(
        _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate name."""
    matches = _ATTRIBUTE.findall(raw_attributes)[::-1]
    return {name.lower(): _unescape("".join(values)) for name, *values in matches}


class _TreeBuilder:
    """A tree builder that indexes open elements by tag to run in linear time at any depth."""

    def __init__(self):
        self.root = Element("html", children=[Element("body")])
        # An inline element closed before its nested blocks leaves a None placeholder on the stack.
        self.open: list[Element | None] = list(self.root.children)
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._inline_depths: list[int] = []
        self._table_parents: dict[int, Element] = {}

    def _innermost(self, tags: Set[str]) -> int:
        return max(
            [0, *(depths[-1] for tag in tags if (depths := self._depths.get(tag)))]
        )

    def find(self, tags: Set[str], scopes: Set[str] = frozenset()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = self._innermost(tags)
        return (
            depth
            if depth in (0, len(self.open) - 1) or depth >= self._innermost(scopes)
            else 0
        )

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self.open))
        if element.tag not in BLOCK_TAGS:
            self._inline_depths.append(len(self.open))
        elif element.tag == "table":
            self._table_parents[len(self.open)] = self.open[-1]
        self.open.append(element)

    def _end_from(self, depth: int, keep_blocks: bool = False) -> None:
        while self._inline_depths and self._inline_depths[-1] >= depth:
            inline_depth = self._inline_depths.pop()
            self._depths[self.open[inline_depth].tag].pop()
            self.open[inline_depth] = None
        while self.open[-1] is None or len(self.open) > depth and not keep_blocks:
            if block := self.open.pop():
                self._depths[block.tag].pop()

    def _close(self, tags: Set[str], scopes: Set[str] = frozenset()) -> bool:
        if depth := self.find(tags, scopes):
            self._end_from(depth)
        return bool(depth)

    def add(self, node: Element | str) -> None:
        """Append ``node``, moving misplaced table content before the table (foster parenting)."""
        parent = self.open[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in _TABLE_PART_TAGS
        ):
            self._table_parents[self.find({"table"})].children.insert(-1, node)
        else:
            parent.children.append(node)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in ("body", "html"):
            existing = self.open[0] if tag == "body" else self.root
            existing.attributes = (
                _parse_attributes(raw_attributes) | existing.attributes
            )
        if (
            tag in _SKIPPED_TAGS
            or tag in _TABLE_PART_TAGS
            and not self.find({"table"}, _TABLE_SCOPES)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPES)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS)
        if tag in _TABLE_PART_TAGS:
            self._end_from(self.find(_TABLE_STRUCTURE_TAGS) + 1)
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self.start("tr")
            elif tag == "tr" and self.open[-1].tag == "table":
                self.start("tbody")
        elif tag == "table" and self.open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self.end("table")
        element = Element(
            tag, _parse_attributes(raw_attributes) if raw_attributes else {}
        )
        self.add(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in _FOREIGN_TAGS or self.find(_FOREIGN_TAGS)
        )
        if tag not in VOID_TAGS and not is_self_closing:
            self._push(element)

    def end(self, tag: str) -> None:
        if tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPES)
        elif tag == "template":
            self._close({tag})
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPES)
        elif tag in BLOCK_TAGS or tag in _SCOPES or tag == "br":
            scopes = _SCOPES | {"ol", "ul"} if tag == "li" else _SCOPES
            if not self._close({tag}, scopes) and tag in ("br", "p"):
                self.add(Element(tag))
        elif depth := self.find({tag}, _SCOPES):
            # Close the inline element but leave its nested blocks open.
            self._end_from(depth, keep_blocks=True)


def build_tree(page: str) -> tuple[Element, list[tuple[str, str]]]:
    """Return the root element and (style sheet, media) pairs, ignoring styles inside templates."""
    builder, styles, offset = _TreeBuilder(), [], 0
    page = page.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    page = page.replace("\r\n", "\n").replace("\r", "\n")
    while markup := _MARKUP.search(page, offset):
        if markup.start() > offset:
            builder.add(_unescape(page[offset : markup.start()]))
        offset = markup.end()
        is_end_tag, name, raw_attributes = markup.groups()
        if is_end_tag:
            builder.end(name.lower())
        elif name:
            builder.start(tag := name.lower(), raw_attributes)
            if tag in _END_TAG_PATTERNS and builder.open[-1].tag == tag:
                end = (
                    match.start()
                    if (match := _END_TAG_PATTERNS[tag].search(page, offset))
                    else len(page)
                )
                text, offset = page[offset:end], end
                builder.add(text if tag in RAW_TEXT_TAGS else _unescape(text))
                if tag == "style" and not builder.find({"template"}):
                    styles.append(
                        (text, _parse_attributes(raw_attributes).get("media", ""))
                    )
    builder.add(_unescape(page[offset:]))
    return builder.root, styles
