"""Parse and resolve the embedded CSS rules that control text visibility and layout."""

import itertools
import re
from collections import defaultdict

_LAYOUT_PROPERTY = re.compile("display|visibility|white-space", re.IGNORECASE)
_HIDING_VALUES = ("none", "hidden", "collapse")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")
_COMBINATOR = re.compile(r"[\s>+~]+")
# Specificity order is id > class > tag. A rule that might show an element takes precedence over all three.
_SPECIFICITY = {".": 1, "#": 2}
_MIGHT_SHOW_SPECIFICITY = 3


def parse_declarations(css: str) -> dict[str, str]:
    """Parse the layout properties from a ``style`` attribute or rule body, lowercasing names and values."""
    declarations = (
        declaration.partition(":")
        for declaration in css.lower().split(";")
        if declaration
    )
    pairs = (
        (name.strip(), value.replace("!important", "").strip())
        for name, _, value in declarations
    )
    return {name: value for name, value in pairs if _LAYOUT_PROPERTY.fullmatch(name)}


class StyleRules:
    """CSS rules with a single tag, class or id selector, applied by specificity and then source order.

    Other rules, such as those with complex selectors or inside ``@media``, are handled conservatively to avoid
    losing visible text: they never hide an element, and any element they might show stays visible.
    """

    def __init__(self):
        self._settings: dict[str, dict[str, tuple[int, int, str]]] = defaultdict(dict)
        self._order = itertools.count()

    def read(self, stylesheet: str) -> None:
        """Parse a stylesheet and add its rules. Malformed CSS never raises an error."""
        if not _LAYOUT_PROPERTY.search(stylesheet):
            return
        preludes = []
        for css, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", stylesheet)):
            if brace == "{":
                preludes.append(css.rpartition(";")[2])
            elif preludes:
                selectors = preludes.pop().split(",")
                style = parse_declarations(css)
                for selector, (name, value) in itertools.product(
                    selectors, style.items()
                ):
                    self._add(selector.strip(), name, value, conditional=bool(preludes))

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Resolve an element's layout properties. Its ``style`` attribute overrides stylesheet rules."""
        inline_style = (
            parse_declarations(attributes["style"]) if "style" in attributes else {}
        )
        if not self._settings:
            return inline_style
        selectors = [
            tag,
            "#" + attributes.get("id", ""),
            *("." + name for name in attributes.get("class", "").split()),
        ]
        settings = [
            (setting, name)
            for key in selectors
            for name, setting in self._settings.get(key, {}).items()
        ]
        return {name: value for (_, _, value), name in sorted(settings)} | inline_style

    def _add(self, selector: str, name: str, value: str, conditional: bool) -> None:
        if not conditional and _SIMPLE_SELECTOR.fullmatch(selector):
            self._set(selector, name, _SPECIFICITY.get(selector[0], 0), value)
        elif name != "white-space" and value not in _HIDING_VALUES:
            for subject in _SIMPLE_SELECTOR.findall(_COMBINATOR.split(selector)[-1]):
                self._set(
                    subject,
                    name,
                    _MIGHT_SHOW_SPECIFICITY,
                    "revert" if name == "display" else value,
                )

    def _set(self, selector: str, name: str, specificity: int, value: str) -> None:
        settings = self._settings[
            selector if selector[0] in _SPECIFICITY else selector.lower()
        ]
        setting = (specificity, next(self._order), value)
        settings[name] = max(settings.get(name, setting), setting)
