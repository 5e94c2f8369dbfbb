"""Compile license templates into word-level finite automata.

A template consists of fixed text and two kinds of region, marked up as in the SPDX matching guidelines:

- ``<<beginOptional>> ... <<endOptional>>`` is optional. Optional regions can be nested.
- ``<<var;name="...";match="...">>`` is replaceable. If ``match`` is an alternation of literal phrases, only
  those phrases are accepted. Any other pattern is treated as a non-greedy wildcard that consumes words until
  the rest of the template matches. It can consume zero words only if the pattern matches the empty string.

Matching compares only words, ignoring case, punctuation, line breaks and comment markers.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MARKUP = re.compile(r"(<<.*?>>)", re.DOTALL)
_WORD_BYTES = frozenset((string.ascii_letters + string.digits).encode()) | frozenset(
    range(128, 256)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_ANY_WORD = None


class Match(NamedTuple):
    first_word: int
    length: int
    fixed_words: int


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing the ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


class Automaton:
    """A nondeterministic finite automaton (NFA) that matches a template in a single pass.

    A text can match only if it contains every word in ``mandatory``.
    """

    def __init__(self, template: str):
        # Maps each state except the start state (0) to its incoming transitions: (word label, source states).
        self._entries: dict[int, tuple[bytes | None, set[int]]] = {}
        self._loops: set[int] = set()
        self.mandatory: set[bytes] = set()
        states, optional_stack = {0}, []
        for part in _MARKUP.split(template):
            if part.startswith("<<beginOptional"):
                optional_stack.append(states)
            elif part == "<<endOptional>>" and optional_stack:
                states = states | optional_stack.pop()
            elif var_match := re.fullmatch(
                r'<<var;.*\bmatch="(.*)">>', part, re.DOTALL
            ):
                states = self._add_replaceable(states, var_match[1])
            elif part.startswith("<<"):
                raise ValueError(f"misplaced or unknown markup: {part}")
            else:
                words = split_words(part.encode())
                states = self._add_words(states, words)
                self.mandatory.update([] if optional_stack else words)
        if optional_stack or not self.mandatory:
            raise ValueError(
                "a template needs some mandatory wording, and an end to every optional region"
            )
        self._accepting = states
        self._last_words = {self._entries[state][0] for state in states}

    def matches(self, words: Sequence[bytes]) -> Iterator[Match]:
        """Yield each template match, starting at its first fixed word and covering as many fixed words as possible.

        If equally good matches end on the same word, only the shortest is returned.
        """
        best_by_end = {}
        for match in self._accepted(words):
            end = match.first_word + match.length
            if (
                end not in best_by_end
                or match.fixed_words > best_by_end[end].fixed_words
            ):
                best_by_end[end] = match
        yield from sorted(best_by_end.values())

    def _accepted(self, words: Sequence[bytes]) -> Iterator[Match]:
        """Yield the best match per start position, last first. Scanning backwards covers all starts in one pass."""
        # Maps each state to the score of its best path to an accepting state: (fixed word count, negated end).
        scores: dict[int, tuple[int, int]] = {}
        ends_with_wildcard = _ANY_WORD in self._last_words
        for position in reversed(range(len(words))):
            word = words[position]
            if not (scores or ends_with_wildcard or word in self._last_words):
                continue
            new_scores = {}
            for state, (num_fixed, neg_end) in [
                *scores.items(),
                *((s, (0, -position - 1)) for s in self._accepting),
            ]:
                label, sources = self._entries[state]
                if label is _ANY_WORD or label == word:
                    score = (num_fixed + (label == word), neg_end)
                    for source in sources:
                        new_scores[source] = max(new_scores.get(source, score), score)
            # Wildcards are non-greedy: consume another word only if the rest of the template does not match here.
            for state in self._loops & scores.keys():
                new_scores.setdefault(state, scores[state])
            if 0 in new_scores:
                num_fixed, neg_end = new_scores.pop(0)
                yield Match(position, -neg_end - position, num_fixed)
            scores = new_scores

    def _add_words(self, states: set[int], labels: Sequence[bytes | None]) -> set[int]:
        for label in labels:
            state = len(self._entries) + 1
            self._entries[state] = (label, states)
            states = {state}
        return states

    def _add_replaceable(self, states: set[int], pattern: str) -> set[int]:
        if re.fullmatch(r"[\w\s|'-]*", pattern):
            return set().union(
                *(
                    self._add_words(states, split_words(phrase.encode()))
                    for phrase in pattern.split("|")
                )
            )
        # A wildcard before the first fixed word needs no states, since a match may begin anywhere.
        bypass_states, states = (
            states if re.fullmatch(pattern, "") else states & {0}
        ), states - {0}
        wildcard_states = self._add_words(states, [_ANY_WORD]) if states else set()
        self._loops |= wildcard_states
        return bypass_states | wildcard_states
