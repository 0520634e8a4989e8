"""Suffix automaton used for matching in each `decontamination` task (Blumer et al., TCS 1985)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class BenchmarkItem(NamedTuple):
    """A tokenized benchmark item, matched by sliding windows of `width` consecutive words."""

    item_id: str | None
    words: Sequence[bytes]
    width: int


@dataclass
class SuffixAutomaton:
    """A word-level suffix automaton over benchmark items. State 0 is the empty sequence."""

    moves: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    # Each state's suffix link and the length of its longest word sequence.
    link: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    # Sequences long enough to count as a match: state -> window width -> item ids.
    windows: dict[int, dict[int, set]] = field(default_factory=dict)
    # The first state with windows on each state's suffix link chain, or 0 if there is none.
    nearest: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, items: Sequence[BenchmarkItem]) -> "SuffixAutomaton":
        """Build the automaton in time and space linear in the total number of words."""
        automaton = cls()
        for item in items:
            state = 0
            for word in item.words:
                state = automaton._extend(state, word)
        for item in items:
            automaton._mark_windows(*item)
        nearest = automaton.nearest = [0] * len(automaton.link)
        for state in sorted(range(1, len(nearest)), key=automaton.longest.__getitem__):
            nearest[state] = (
                state if state in automaton.windows else nearest[automaton.link[state]]
            )
        return automaton

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, set]]:
        """Yield (start, end, item ids) for every window match, with offsets in words."""
        transitions = self.moves
        link = self.link
        longest = self.longest
        nearest = self.nearest
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                length = longest[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            match_state = nearest[state]
            while match_state:
                for width, item_ids in self.windows[match_state].items():
                    if width <= length:
                        yield end - width, end, item_ids
                match_state = nearest[link[match_state]]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the item prefix at state `last` and return the resulting state."""
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self.longest[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is `state`'s plus `word`, cloning if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _mark_windows(
        self, item_id: str | None, words: Sequence[bytes], width: int
    ) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= width:
                state = self.link[state]
            if end >= width:
                self.windows.setdefault(state, {}).setdefault(width, set()).add(item_id)
