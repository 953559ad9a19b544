"""Relative Lempel-Ziv parsing of word sequences against one indexed reference block."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

_ROOT = 0


class ReferenceBlock:
    """A suffix automaton over reference texts that can be extended between parses.

    Each state represents the substrings with the same set of end positions. It stores its
    transitions keyed by word, the length of its longest substring, and its suffix link.
    """

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._longest = [0]
        self._link = [-1]
        self._last = _ROOT

    def add(self, words: Sequence[Hashable]) -> None:
        """Index a text, followed by a sentinel so that no factor spans two texts."""
        transitions = self._moves
        max_len = self._longest
        link = self._link
        last = self._last
        for word in (*words, None):
            state, last = last, len(transitions)
            transitions.append({})
            max_len.append(max_len[state] + 1)
            link.append(_ROOT)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if max_len[target] == max_len[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            max_len.append(max_len[state] + 1)
            link.append(link[target])
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        self._last = last

    def factors(self, words: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
        """Parse greedily left to right, yielding each longest match's start, end and final state.

        Words missing from the block are literals and belong to no factor.
        """
        transitions, start, state = self._moves, 0, _ROOT
        for pos, word in enumerate(words):
            if word not in transitions[state]:
                if pos > start:
                    yield start, pos, state
                start = pos + (word not in transitions[_ROOT])
                state = _ROOT
            state = transitions[state].get(word, _ROOT)
        if len(words) > start:
            yield start, len(words), state

    def matches(
        self, words: Sequence[Hashable], length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans that together cover exactly the ``length``-word windows found in the block.

        These are the factors of at least that length, plus matches that cross a factor boundary.
        """
        for start, end, state in self.factors(words):
            if end - start >= length:
                yield start, end
            yield from self._across_boundary(words, length, start, end, state)

    def _across_boundary(
        self,
        words: Sequence[Hashable],
        length: int,
        start: int,
        boundary: int,
        state: int,
    ) -> Iterator[tuple[int, int]]:
        """Yield matches of at least ``length`` words that start in a factor and end beyond it.

        Follows suffix links to drop leading words until the match can be extended.
        """
        for pos in range(boundary, len(words)):
            while words[pos] not in self._moves[state]:
                state = self._link[state]
                start = pos - self._longest[state]
                if start >= boundary:
                    return
            state = self._moves[state][words[pos]]
            if pos + 1 - start >= length:
                yield start, pos + 1
