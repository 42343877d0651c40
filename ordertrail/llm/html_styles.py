"""Resolve an element's `display` and `visibility` from a page's embedded style sheets and inline styles.

Compound selectors (tag, classes and id) follow the standard cascade. Any other rule depends on the element's context,
the device or user interaction. Such a rule may show an element but never hides one, so that no visible text is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Matches style elements, plus the comments and elements inside which they have no effect.
_STYLESHEET = re.compile(
    r"<!--.*?(?:-->|\Z)|<(noscript|script|style|template|textarea)(?=[\s/>])([^>]*+)>?(.*?)(?:</\1|\Z)",
    re.DOTALL,
)
_CONDITIONAL_MEDIA = re.compile(
    r"""media\s*+=\s*+["']?+(?!(?:all|screen)\s*+(?:["',]|\Z))"""
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)[^;!]*+(!)?"
)
_BRACKETED = re.compile(r"\((?:[^()]++|\([^()]*+\))*+\)?|\[[^\]]*+\]?")
_NAME = re.compile(r"[.#]?[\w-]++")
_COMPOUND_SELECTOR = re.compile(r"(?:[.#]?[\w-]++)*+")
_COMBINATOR = re.compile(r"[\s>+~]")


class _CascadeValue(NamedTuple):
    """A CSS declaration that sorts by cascade precedence. The greatest one for a property takes effect."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    place: int
    name: str
    value: str


class PageStyles:
    """Case-insensitive index of the rules in `style` elements anywhere in a page."""

    def __init__(self, html: str):
        self._by_name: dict[str, list[tuple[frozenset[str], _CascadeValue]]] = {}
        for position, (selector, (name, value, important), unconditional) in enumerate(
            _parse_declarations(html.lower())
        ):
            subject = _COMPOUND_SELECTOR.match(_COMBINATOR.split(selector)[-1])[0]
            always_applies = unconditional and subject == selector
            if subject and (
                always_applies or value not in ("none", "hidden", "collapse")
            ):
                specificity = (
                    selector.count("#"),
                    selector.count("."),
                    len(_NAME.findall(selector)),
                )
                declaration = _CascadeValue(
                    bool(important), False, specificity, position, name, value
                )
                names = _NAME.findall(subject)
                self._by_name.setdefault(names[-1], []).append(
                    (frozenset(names), declaration)
                )

    def of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded properties. A `hidden` attribute counts as its first inline declaration."""
        inline = "display:none;" * ("hidden" in attributes) + attributes.get(
            "style", ""
        )
        if not inline and not self._by_name:
            return {}
        declarations = [
            _CascadeValue(bool(important), True, (), position, name, value)
            for position, (name, value, important) in enumerate(
                _DECLARATION.findall(inline)
            )
        ]
        names = {
            tag,
            "#" + attributes.get("id", ""),
            *("." + name for name in attributes.get("class", "").split()),
        }
        declarations += [
            decl
            for name in names
            for required, decl in self._by_name.get(name, ())
            if required <= names
        ]
        return {decl.name: decl.value for decl in sorted(declarations)}


def _parse_declarations(html: str) -> Iterator[tuple[str, tuple[str, str, str], bool]]:
    """Yield each selector and declaration pair, with a flag for whether the rule applies unconditionally."""
    for tag, attributes, css in _STYLESHEET.findall(html):
        if tag != "style":
            continue
        depth = 0
        selectors = []
        on_all_media = not _CONDITIONAL_MEDIA.search(attributes)
        for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", css)):
            if brace == "{":
                depth = depth + 1
                selectors = _BRACKETED.sub("()", text.rpartition(";")[2]).split(",")
            elif depth:
                for declaration in _DECLARATION.findall(text):
                    for selector in selectors:
                        yield selector.strip(), declaration, on_all_media and depth == 1
                depth, selectors = depth - 1, []
