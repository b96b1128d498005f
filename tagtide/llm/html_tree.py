"""Parse an HTML page into a tree of its visible content, inferring omitted optional tags."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from tagtide.llm.html_style import StyleRules

# Element categories, as defined by the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
SECTIONS = frozenset("tbody tfoot thead".split())
PARAGRAPHS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCKS = PARAGRAPHS | frozenset(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup
    legend li main nav search section summary""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title xmp".split()
_NON_RENDERED = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template
    title video""".split()
)
_TABLE_PARTS = CELLS | SECTIONS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | {"button", "caption", "object"}

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | LISTS),
    "tr": (_TABLE_PARTS - SECTIONS, _TABLE_SCOPE),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "a": ({"a"}, _SCOPE | BLOCKS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS - HEADINGS)),
    **dict.fromkeys(CELLS, (_TABLE_PARTS - SECTIONS - {"tr"}, _TABLE_SCOPE)),
    **dict.fromkeys(SECTIONS, (_TABLE_PARTS, _TABLE_SCOPE)),
}

# On unterminated markup, each alternative matches to the end of input instead of failing, keeping the scan linear.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
    |<[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")
# As in browsers, elements nested deeper than this are attached at this depth.
_MAX_DEPTH = 128


@dataclass
class Element:
    """An HTML element. ``displayed=False`` hides the whole subtree; descendants can override ``visible=False``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    displayed: bool = True
    visible: bool = True
    children: list["Element | str"] = field(default_factory=list)

    def displays(self, tag: str | None) -> bool:
        """Return whether a child with this tag (None for a text node) is included in the layout."""
        is_collapsed = self.tag == "details" and "open" not in self.attributes
        return self.displayed and (not is_collapsed or tag == "summary")


def parse(html: str) -> Element:
    """Build a tree of visible elements and text and return its root. Malformed HTML never raises an error."""
    builder, position = _TreeBuilder(), 0
    html = _OVERLONG_REFERENCE.sub(
        "\ufffd", html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    )
    while markup := _MARKUP.search(html, position):
        builder.text(unescape(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup["closing"]:
            builder.end(tag)
        elif builder.start(tag, markup["attributes"]) and tag in _RAW_TEXT_END:
            end = _RAW_TEXT_END[tag].search(html, position).start()
            builder.text(
                unescape(html[position:end])
                if tag == "textarea"
                else html[position:end]
            )
            position = end
    builder.text(unescape(html[position:]))
    return builder.root


class _TreeBuilder:
    """Build the tree using a stack of open elements. Hidden elements are pushed but not added to the tree."""

    def __init__(self):
        self.root = Element("body")
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._rules = StyleRules()

    def text(self, text: str) -> None:
        """Add text to the innermost open element. Text in ``style`` is parsed as CSS for subsequent elements."""
        if self._stack[-1].tag == "style" and not self._depths["template"]:
            media = self._stack[-1].attributes.get("media", "").strip().lower()
            self._rules.read(
                text if media in ("", "all", "screen") else f"@media {{{text}}}"
            )
        elif text and self._stack[-1].visible and self._stack[-1].displays(None):
            self._attach(text)

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Add an element with the given ``raw_attributes`` and return whether it stays open."""
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in CELLS and self._stack[-1].tag in SECTIONS | {"table"}:
            self.start("tr")
        element = _build_element(tag, raw_attributes, self._stack[-1], self._rules)
        if element.displayed:
            self._attach(element)
        is_foreign = (
            tag in ("svg", "math") or self._depths["svg"] or self._depths["math"]
        )
        if tag in _VOID or is_foreign and raw_attributes.endswith("/"):
            return False
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)
        return True

    def end(self, tag: str) -> None:
        """Close an element and its open descendants.

        Unmatched end tags are ignored, except for ``p`` and ``br``, which create an empty element.
        """
        if tag == "template":
            scope = frozenset()
        elif tag == "table" or tag in _TABLE_PARTS:
            scope = _TABLE_SCOPE
        else:
            scope = _SCOPE
        if not self._close(HEADINGS if tag in HEADINGS else {tag}, scope) and tag in (
            "p",
            "br",
        ):
            self.start(tag)
            self._close({tag}, scope)

    def _close(self, tags: frozenset[str], scope: frozenset[str]) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < len(self._stack) - 1 and depth < self._innermost(scope):
            return False
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
        return True

    def _innermost(self, tags: frozenset[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _attach(self, node: Element | str) -> None:
        self._stack[min(len(self._stack) - 1, _MAX_DEPTH)].children.append(node)


def _build_element(
    tag: str, raw_attributes: str, parent: Element, rules: StyleRules
) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
    style = rules.style_of(tag, attributes)
    hidden = (
        tag in _NON_RENDERED
        or "hidden" in attributes
        or style.get("display") == "none"
        or (tag == "dialog" and "open" not in attributes)
    )
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent.visible
    )
    return Element(tag, attributes, style, parent.displays(tag) and not hidden, visible)
