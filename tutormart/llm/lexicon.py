"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie and matched with a Levenshtein automaton. The automaton tracks a set of
positions, each a trie node and the number of edits needed to reach it. Each set is cached as a DFA
state on first use, so matching costs one lookup per character regardless of lexicon size.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

# A term with this suffix is a stem: it matches any longer word that starts with it.
STEM_MARK = "-"

# Leetspeak substitutions of digits and symbols for letters. These do not count as edits.
_LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi", strict=True))

_MAX_STATES = 100_000


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed for a term.

    Stems and short terms allow no edits because they are close to too many ordinary words.
    """
    if term.endswith(STEM_MARK) or len(term) < 5:
        return 0
    return 1 if len(term) < 9 else 2


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    max_edits: int = 0
    word: str | None = None
    stem: str | None = None


# (trie node, edit count, next character required to complete a pending transposition)
_Position = tuple[_Node, int, str]


@dataclass
class _State:
    positions: frozenset[_Position]
    match: tuple[int, str] | None
    transitions: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """Fuzzy matcher for lowercase terms.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _Node()
        for term in terms:
            self._add(term)
        self._forget_states()

    def match(self, word: str) -> tuple[int, str] | None:
        """Return ``(edit distance, term)`` for the closest match, or None if no term matches."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.transitions.get(char) or self._advance(state, char)
            if not state.positions:
                break
        return state.match

    def _add(self, term: str) -> None:
        path = [self._root]
        for char in term.removesuffix(STEM_MARK):
            path.append(path[-1].children.setdefault(char, _Node()))
        for node in path:
            node.max_edits = max(node.max_edits, max_edit_distance(term))
        if term.endswith(STEM_MARK):
            path[-1].stem = term
        else:
            path[-1].word = term

    def _forget_states(self) -> None:
        self._states: dict[frozenset[_Position], _State] = {}
        self._start = self._state([(self._root, 0, "")])

    def _advance(self, state: _State, char: str) -> _State:
        stems = [
            node.stem for node, edits, _ in state.positions if node.stem and not edits
        ]
        if stems:
            next_state = _State(frozenset(), (0, min(stems)))
        else:
            next_state = self._state(self._positions_after(state, char))
        state.transitions[char] = next_state
        return next_state

    @staticmethod
    def _positions_after(state: _State, char: str) -> list[_Position]:
        char_variants = {char, _LEETSPEAK_MAP.get(char)}
        next_positions = []
        for node, edits, expected_char in state.positions:
            if expected_char:
                if expected_char in char_variants:
                    next_positions.append((node, edits, ""))
                continue
            next_positions.append((node, edits + 1, ""))
            for letter, child in node.children.items():
                next_positions.append(
                    (child, edits + (letter not in char_variants), "")
                )
                if char in child.children:
                    next_positions.append((child.children[char], edits + 1, letter))
        return next_positions

    def _state(self, worklist: list[_Position]) -> _State:
        """Get or create the state for the positions' epsilon closure (skipped term characters)."""
        positions = set()
        while worklist:
            node, edits, expected_char = position = worklist.pop()
            if edits <= node.max_edits and position not in positions:
                positions.add(position)
                if not expected_char:
                    worklist += [
                        (child, edits + 1, "") for child in node.children.values()
                    ]
        key = frozenset(positions)
        if key not in self._states:
            matches = [
                (edits, node.word)
                for node, edits, expected_char in key
                if node.word
                and not expected_char
                and edits <= max_edit_distance(node.word)
            ]
            self._states[key] = _State(key, min(matches, default=None))
        return self._states[key]
