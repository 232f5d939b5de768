"""Compile templates with optional and replaceable regions into word-level automata.

The markup follows the SPDX licence template syntax:

* ``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole. Regions may be nested.
* ``<<var;name="holder";words=8>>`` matches from zero up to that many arbitrary words.
  Other attributes are allowed and ignored.

All other text is required and must match word for word, ignoring case and ASCII punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from wordtide.llm.shingles import PUNCTUATION_TRANSLATION

REPLACEABLE_WORDS = 12
ANY_WORD = None


@dataclass(frozen=True)
class Automaton:
    """A nondeterministic finite automaton (NFA) over words.

    State ``s`` consumes ``steps[s]`` and transitions to ``s + 1``; ``len(steps)`` is the accepting
    state. ``reach[s]`` is the epsilon closure of ``s``: the states reachable without consuming
    input, including ``s`` itself.
    """

    steps: tuple[bytes | None, ...]
    reach: tuple[tuple[int, ...], ...]

    @classmethod
    def compile(cls, markup: str) -> Automaton:
        """Compile template markup into an automaton.

        Raises ``ValueError`` if the markup is invalid or a match could start with anything other
        than two literal words.
        """
        steps, epsilon_edges, open_regions = [], {}, []
        for index, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
            tag = part.split(";")[0].strip()
            if index % 2 == 0:
                steps += part.encode().translate(PUNCTUATION_TRANSLATION).split()
            elif tag == "beginOptional":
                open_regions.append(len(steps))
            elif tag == "endOptional" and open_regions:
                epsilon_edges.setdefault(open_regions.pop(), []).append(len(steps))
            elif tag == "var":
                words_attr = re.search(r";\s*words=(\d+)", part)
                for _ in range(int(words_attr[1]) if words_attr else REPLACEABLE_WORDS):
                    epsilon_edges.setdefault(len(steps), []).append(len(steps) + 1)
                    steps.append(ANY_WORD)
            else:
                raise ValueError(f"Unexpected markup <<{part}>>")
        if open_regions:
            raise ValueError("An optional region is never closed")

        closures = [{state} for state in range(len(steps) + 1)]
        for state in sorted(epsilon_edges, reverse=True):
            closures[state] = closures[state].union(
                *(closures[target] for target in epsilon_edges[state])
            )
        automaton = cls(
            tuple(steps), tuple(tuple(sorted(states)) for states in closures)
        )
        if any(ANY_WORD in prefix for prefix in automaton.openings()):
            raise ValueError(
                "Every match must start with two words that the template spells out"
            )
        return automaton

    @property
    def n_words(self) -> int:
        """The number of literal words in the template, including optional ones."""
        return len(self.steps) - self.steps.count(ANY_WORD)

    def openings(self) -> set[tuple[bytes | None, bytes | None]]:
        """Return all two-word prefixes that can start a match."""
        steps = (*self.steps, ANY_WORD)
        closures = (*self.reach, (len(self.steps),))
        return {
            (steps[first], steps[second])
            for first in closures[0]
            for second in closures[first + 1]
        }

    def match(self, words: Iterable[bytes]) -> tuple[int, int] | None:
        """Match a prefix of ``words`` and return (words consumed, literal words matched), or None.

        If several prefixes match, prefer the one with the most literal words, breaking ties by
        shortest length.
        """
        best_match = None
        states = dict.fromkeys(self.reach[0], 0)
        for length, word in enumerate(words, start=1):
            prev_states, states = states, {}
            for state, n_literals in prev_states.items():
                if self.steps[state] in (word, ANY_WORD):
                    n_literals += self.steps[state] is not ANY_WORD
                    for target in self.reach[state + 1]:
                        states[target] = max(n_literals, states.get(target, 0))
            n_accepted_literals = states.pop(len(self.steps), 0)
            if n_accepted_literals > (best_match[1] if best_match else 0):
                best_match = length, n_accepted_literals
            if not states:
                break
        return best_match
