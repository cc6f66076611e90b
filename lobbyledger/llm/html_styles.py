"""Resolve the CSS cascade for the properties that control text visibility and whitespace."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

from lobbyledger.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_PART = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|opacity)\s*:\s*([\w.-]+)[^;!]*+(!\s*important)?"
)
_NAME = re.compile(
    r"""[.#]?[\w-]++|\*|\[[\w-]++(?:=(?:"[^"]*+"|'[^']*+'|[\w-]++))?\]"""
)
_STEP = re.compile(rf"\s*+(>?)\s*+((?:{_NAME.pattern})++)")
_SELECTOR = re.compile(rf"(?:\s*+>?\s*+(?:{_NAME.pattern}))++")
_WIDTH = re.compile(
    r"\(\s*(?P<side>min|max)-width\s*:\s*(?P<number>[0-9]+(?:\.[0-9]+)?)(?P<unit>px|r?em)?\s*\)"
)
_PIXELS_PER_EM = 16
_INLINE_SPECIFICITY = (float("inf"),)

# Declarations sort by !important, rule priority (specificity, source order), then position in
# the rule.
_Declaration = tuple[bool, tuple, int, str, str]


@dataclass(frozen=True, eq=False)
class Step:
    """One compound selector in a chain. The last step holds the rule's ``declarations``."""

    names: frozenset[str]
    is_child: bool
    then: "Step | None"
    declarations: list[_Declaration]


def _parse_declarations(source: str, priority: tuple) -> list[_Declaration]:
    matches = enumerate(_DECLARATION.findall(source.lower()))
    return [
        (bool(important), priority, index, name, value)
        for index, (name, value, important) in matches
    ]


def _matches_media_condition(condition: str, screen_width: int) -> bool:
    if match := _WIDTH.fullmatch(condition):
        threshold_px = float(match["number"]) * (
            1 if match["unit"] == "px" else _PIXELS_PER_EM
        )
        return (
            screen_width >= threshold_px
            if match["side"] == "min"
            else screen_width <= threshold_px
        )
    return condition in ("", "all", "screen")


def _matches_media_query(media: str, screen_width: int) -> bool:
    """Return whether any query in ``media`` matches. Features other than width never match."""
    for query in map(str.strip, media.lower().split(",")):
        conditions = re.split(r"\band\b", re.sub(r"^(not|only)\b", "", query))
        if all(
            _matches_media_condition(c.strip(), screen_width) for c in conditions
        ) != query.startswith("not"):
            return True
    return False


def _parse_rules(sheet: str, screen_width: int) -> Iterator[tuple[str, str]]:
    """Yield (selector, rule body) pairs, including those inside matching ``@media`` blocks."""
    open_blocks = [("", True)]
    for text, brace in _PART.findall(_COMMENT.sub("", sheet)):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            is_media = prelude[:6].lower() == "@media"
            applies = (
                open_blocks[-1][1]
                and is_media
                and _matches_media_query(prelude[6:], screen_width)
            )
            open_blocks.append((prelude, applies))
        elif len(open_blocks) > 1:
            prelude, _ = open_blocks.pop()
            if open_blocks[-1][1] and _DECLARATION.search(text.lower()):
                yield from ((selector.strip(), text) for selector in prelude.split(","))


def _normalize_simple_selector(name: str) -> str:
    """Normalize a simple selector to the format returned by `_get_simple_selectors`."""
    if name[0] in ".#":
        return name
    key, equals, value = name.partition("=")
    return key.lower() + equals + re.sub("[\"']", "", value)


def _get_simple_selectors(element: Element) -> set[str]:
    attributes = element.attributes
    selectors = {"*", element.tag, f"#{attributes.get('id', '')}"}
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    return selectors.union(
        *[(f"[{key}]", f"[{key}={value}]") for key, value in attributes.items()]
    )


def _compile_selector(selector: str, body: str, source_order: int) -> Step:
    prefixes = [name[0] for name in _NAME.findall(selector) if name != "*"]
    priority = (
        prefixes.count("#"),
        prefixes.count(".") + prefixes.count("["),
        len(prefixes),
        source_order,
    )
    step = None
    declarations = _parse_declarations(body, priority)
    for combinator, compound in reversed(_STEP.findall(selector)):
        simple_selectors = frozenset(
            map(_normalize_simple_selector, _NAME.findall(compound))
        )
        step = Step(simple_selectors, bool(combinator), step, declarations)
        declarations = []
    return step


class StyleSheet:
    """CSS rules with tag, class, ID and attribute selectors, and child and descendant combinators.

    Selectors are matched top-down from the root, so each ancestor is visited only once.
    """

    def __init__(self, sheets: list[tuple[str, str]], screen_width: int):
        self._starting_with: dict[str, list[Step]] = defaultdict(list)
        active_sheets = [
            sheet
            for sheet, media in sheets
            if _matches_media_query(media, screen_width)
        ]
        rules = chain.from_iterable(
            _parse_rules(sheet, screen_width) for sheet in active_sheets
        )
        for source_order, (selector, body) in enumerate(rules):
            if _SELECTOR.fullmatch(selector):
                step = _compile_selector(selector, body, source_order)
                self._starting_with[min(step.names)].append(step)

    def apply(
        self, element: Element, pending_steps: frozenset[Step]
    ) -> tuple[dict[str, str], frozenset[Step]]:
        """Return the element's cascaded style and the ``pending_steps`` for its children."""
        inline_style = element.attributes.get("style")
        declarations = (
            _parse_declarations(inline_style, _INLINE_SPECIFICITY)
            if inline_style
            else []
        )
        if self._starting_with:
            selectors = _get_simple_selectors(element)
            candidates = chain(
                pending_steps,
                *[self._starting_with.get(name, ()) for name in selectors],
            )
            matched = [step for step in candidates if step.names <= selectors]
            declarations += [
                declaration for step in matched for declaration in step.declarations
            ]
            inherited = [step for step in pending_steps if not step.is_child]
            pending_steps = frozenset(
                inherited + [step.then for step in matched if step.then]
            )
        return {name: value for *_, name, value in sorted(declarations)}, pending_steps
