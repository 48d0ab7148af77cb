"""A word-level generalized suffix automaton for matching n-gram windows of benchmark items."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

ROOT = 0


@dataclass
class SuffixAutomaton:
    """Accepts every word-level substring of any item, using fewer than two states per item word.

    A state represents substrings with the same end positions. ``moves`` holds its transitions,
    ``longest`` is the length of its longest substring, and ``link`` is its suffix link.
    ``windows`` maps a state and length to the IDs of the items that have that substring as a
    window. ``marked`` is the nearest state on the suffix link path that has any windows.
    ``shortest`` is the minimum window size.
    """

    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    windows: dict[int, dict[int, set]] = field(default_factory=dict)
    marked: list[int] = field(default_factory=list)
    shortest: int = 1

    @classmethod
    def of_items(
        cls, items: Sequence[tuple[str | None, Sequence[int], int]]
    ) -> "SuffixAutomaton":
        """Build an automaton from ``(item_id, words, window_size)`` tuples."""
        automaton = cls(
            shortest=min((size for _, words, size in items if words), default=1)
        )
        for _, words, _ in items:
            state = ROOT
            for word in words:
                state = automaton._append(state, word)
        for item in items:
            automaton._mark_windows(*item)

        automaton.marked = marked = [ROOT] * len(automaton.moves)
        for state in sorted(range(1, len(marked)), key=automaton.longest.__getitem__):
            marked[state] = (
                state if state in automaton.windows else marked[automaton.link[state]]
            )
        return automaton

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for word in words:
            while state != ROOT and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            yield state, length

    def windows_ending(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the state and size of each window that is a suffix of a match from ``stream``."""
        while (state := self.marked[state]) != ROOT:
            yield from ((state, size) for size in self.windows[state] if size <= length)
            state = self.link[state]

    def _append(self, state: int, word: int) -> int:
        """Get or create the state for the longest substring of ``state`` followed by ``word``."""
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, ROOT, self.longest[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, source: int, word: int) -> int:
        """Return a transition's target, cloning it if it also represents longer substrings."""
        target = self.moves[source][word]
        if self.longest[target] == self.longest[source] + 1:
            return target
        length = self.longest[source] + 1
        clone = self._add_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.link[source]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _mark_windows(
        self, item_id: str | None, words: Sequence[int], window_size: int
    ) -> None:
        state = ROOT
        for word_count, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= window_size:
                state = self.link[state]
            if word_count >= window_size:
                self.windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )
