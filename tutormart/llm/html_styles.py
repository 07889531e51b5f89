"""The subset of the CSS cascade that controls text visibility and whitespace handling.

Supports tag, class and ID selectors with descendant and child combinators. Rules that depend on
anything else, such as media queries or pseudo-classes, are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from tutormart.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([\w-]+)\s*(!\s*important)?"
)
_NAME = re.compile(r"[.#]?[\w-]+")
_COMPOUND = r"(?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+"
_SELECTOR = re.compile(rf"{_COMPOUND}(?:(?:\s*+>\s*+|\s++){_COMPOUND})*+")
_STEP = re.compile(rf"({_COMPOUND})\s*(>?)")

# Specificity is a tuple of (inline style, ID, class, tag) counts.
_INLINE_STYLE_SPECIFICITY = (1, 0, 0, 0)

SimpleSelectors = frozenset[str]


def get_simple_selectors(element: Element) -> SimpleSelectors:
    """Return the simple selectors that match an element: its tag, ``#id`` and each ``.class``."""
    classes = [f".{name}" for name in (element.attributes.get("class") or "").split()]
    return frozenset([element.tag, f"#{element.attributes.get('id') or ''}", *classes])


class _Rule(NamedTuple):
    specificity: tuple[int, ...]
    number: int
    declarations: list[tuple[str, str, str]]


class _SelectorStep(NamedTuple):
    """A compound selector, numbered sequentially across the stylesheet.

    Only the final step of each selector has a ``rule``.
    """

    number: int
    names: SimpleSelectors
    is_first: bool
    is_parent: bool
    rule: _Rule | None


class Match(NamedTuple):
    """An element's matched rules, and the steps its descendants or children can match next."""

    rules: tuple[_Rule, ...] = ()
    for_descendants: frozenset[int] = frozenset()
    for_children: frozenset[int] = frozenset()

    def properties(self, inline_style: str) -> dict[str, str]:
        """Resolve the element's property values by importance, specificity and source order."""
        inline = _Rule(
            _INLINE_STYLE_SPECIFICITY, 0, _DECLARATION.findall(inline_style.lower())
        )
        rules = sorted((*self.rules, inline))
        declarations = [
            declaration for rule in rules for declaration in rule.declarations
        ]
        important = {
            name: value for name, value, is_important in declarations if is_important
        }
        return {name: value for name, value, _ in declarations} | important


class StyleSheet:
    """A page's selector steps, each indexed by one of the simple selectors it requires."""

    def __init__(self, css: str):
        self._steps: dict[str, list[_SelectorStep]] = defaultdict(list)
        first = 0
        for selector, declarations in _parse_unconditional_rules(css):
            steps = [
                (
                    frozenset(
                        n if n[0] in "#." else n.lower() for n in _NAME.findall(step)
                    ),
                    bool(op),
                )
                for step, op in _STEP.findall(selector)
            ]
            prefixes = [name[0] for names, _ in steps for name in names]
            ids, classes = prefixes.count("#"), prefixes.count(".")
            rule = _Rule(
                (0, ids, classes, len(prefixes) - ids - classes), first, declarations
            )
            last = first + len(steps) - 1
            for i, (names, is_parent) in enumerate(steps, first):
                step = _SelectorStep(
                    i, names, i == first, is_parent, rule if i == last else None
                )
                self._steps[min(names, default="*")].append(step)
            first = last + 1

    def __bool__(self) -> bool:
        return bool(self._steps)

    def match(self, element: Element, parent_match: Match = Match()) -> Match:
        """Match an element incrementally from its parent's match. Cost is independent of depth."""
        names = get_simple_selectors(element)
        matched = [
            step
            for name in ("*", *names)
            for step in self._steps.get(name, ())
            if step.names <= names
            and (
                step.is_first
                or step.number in parent_match.for_descendants
                or step.number in parent_match.for_children
            )
        ]
        next_steps = {
            step.number + 1 for step in matched if not step.rule and not step.is_parent
        }
        inherited_steps = parent_match.for_descendants
        return Match(
            tuple(step.rule for step in matched if step.rule),
            (
                inherited_steps
                if next_steps <= inherited_steps
                else inherited_steps | next_steps
            ),
            frozenset(step.number + 1 for step in matched if step.is_parent),
        )


def _parse_unconditional_rules(
    css: str,
) -> Iterator[tuple[str, list[tuple[str, str, str]]]]:
    open_selectors: list[str] = []
    parts = re.split(r"([{}])", _COMMENT.sub("", css))
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{":
            open_selectors.append(text.rpartition(";")[2])
        elif open_selectors:
            selectors = filter(
                _SELECTOR.fullmatch, map(str.strip, open_selectors.pop().split(","))
            )
            declarations = _DECLARATION.findall(text.lower())
            if declarations and not open_selectors:
                yield from ((selector, declarations) for selector in selectors)
