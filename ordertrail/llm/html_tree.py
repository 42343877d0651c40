"""Parse possibly malformed HTML into a tree of visible elements, inferring optional end tags."""

from __future__ import annotations

import re
from collections.abc import Set
from html import unescape
from typing import NamedTuple

from ordertrail.llm.html_styles import PageStyles

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main nav p pre section summary table""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "table", "tr"}
_SCOPES = CELLS | {"button", "caption", "object", "table", "template"}
_ITEM_SCOPES = _SCOPES | LISTS

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPES | BLOCKS),
    "li": ({"li"}, _ITEM_SCOPES),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (CELLS | {"caption", "colgroup", "tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPES | (BLOCKS - HEADINGS))),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(
        ROW_GROUPS, (CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}, {"table"})
    ),
}

# Matches a tag, comment or declaration. If unterminated, the match extends to the end of the input.
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!(?=--).*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}(?=[\s/>])|\Z")
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_VISIBILITY_VALUES = {"visible": True, "hidden": False, "collapse": False}
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
# As in browsers, content nested more deeply is attached to its ancestor at this depth.
_MAX_DEPTH = 128


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list
    shows_text: bool = True


def parse_visible_tree(html: str) -> tuple[str | None, Element]:
    """Return a page's title and its body tree with hidden elements removed."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\x00", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    builder = _TreeBuilder(PageStyles(html))
    position = 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        # Skip html, head and body tags: head content is never rendered, and all other content implies the body.
        elif tag not in ("", "html", "head", "body"):
            builder.start(
                tag,
                {
                    name: value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(attributes.lower())
                },
            )
            if attributes.endswith((" /", '"/', "'/")) or attributes == "/":
                builder.end_within({tag})
            elif tag in _RAW_TEXT_ENDS:
                start = position
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
                builder.add_text(html[start:position])
    builder.add_text(html[position:])
    return (
        builder.title and " ".join("".join(builder.title.children).split()),
        builder.body,
    )


class _TreeBuilder:
    def __init__(self, styles: PageStyles):
        self._styles = styles
        self.body = Element("body", {}, [])
        self.title: Element | None = None
        self._open = [self.body]
        self._depths: dict[str, list[int]] = {}

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCKS and "p" in self._depths:
            self.end_within({"p"}, _SCOPES)
        while tag in _IMPLIED_END_TAGS and self.end_within(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELLS and self._innermost({"table"}) > self._innermost({"tr"}):
            self.start("tr", {})

        parent = self._open[-1]
        style = self._styles.of(tag, attributes)
        is_hidden = (
            tag in _HIDDEN_TAGS
            or style.get("display") == "none"
            or (tag == "dialog" and "open" not in attributes)
            or (tag != "summary" and _is_collapsed(parent))
        )
        is_too_deep = len(self._open) > _MAX_DEPTH and not is_hidden
        is_text_visible = _VISIBILITY_VALUES.get(
            style.get("visibility"), parent.shows_text
        )
        element = Element(
            tag, attributes, parent.children if is_too_deep else [], is_text_visible
        )
        if not is_hidden:
            parent.children.append(
                Element(tag, attributes, []) if is_too_deep else element
            )
        if tag == "title" and self.title is None and "svg" not in self._depths:
            self.title = element
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        scope_tags = (
            {"table"}
            if tag in _TABLE_PARTS
            else _ITEM_SCOPES if tag == "li" else _SCOPES
        )
        closed = self.end_within(
            HEADINGS if tag in HEADINGS else {tag},
            set() if tag in _HIDDEN_TAGS else scope_tags,
        )
        if not closed and tag in ("br", "p"):
            self._open[-1].children.append(Element(tag, {}, []))

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if text and parent.shows_text and not _is_collapsed(parent):
            parent.children.append(
                unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )

    def end_within(self, tags: Set[str], scope_tags: Set[str] = frozenset()) -> bool:
        """Close the innermost element in `tags` and its descendants, unless one of `scope_tags` is open inside it."""
        depth = len(self._open) - 1
        if not depth or self._open[-1].tag not in tags:
            depth = self._innermost(tags)
            if not depth or self._innermost(scope_tags) > depth:
                return False
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
        return True

    def _innermost(self, tags: Set[str]) -> int:
        return max([0, *(self._depths[tag][-1] for tag in self._depths.keys() & tags)])


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
