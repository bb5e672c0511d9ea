"""A generalised suffix automaton (Blumer et al., 1985) that indexes all word n-grams of multiple sequences."""

from array import array
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches the ``window``-word n-grams of ``items``, and shorter items in full. Words are integer ids."""

    def __init__(self, items: Sequence[Sequence[int]], window: int) -> None:
        self.window = window
        self.shortest = min([window, *(len(item) for item in items if item)])
        self._links = array("i", [-1])
        self._lengths = array("i", [0])
        edges: list[dict[int, int]] = [{}]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(edges, state, word)
        # A flat transition table uses much less memory than one dict per state.
        self._edges = {
            state << 32 | word: target
            for state, row in enumerate(edges)
            for word, target in row.items()
        }

        # A state represents substrings of several lengths; its suffix links cover all shorter suffixes.
        states_by_length = sorted(range(1, len(edges)), key=self._lengths.__getitem__)
        window_states = array("i", [0]) * len(edges)
        for state in states_by_length:
            link = self._links[state]
            window_states[state] = (
                window_states[link] if self._lengths[link] >= window else state
            )
        self._windows: dict[int, tuple[int, list[int]]] = {}
        for item_index, item in enumerate(items):
            size = min(window, len(item))
            for state in {
                window_states[state]
                for state, match_length in self._walk(item)
                if match_length >= size
            }:
                self._windows.setdefault(state, (size, []))[1].append(item_index)
        self._nearest_window = array("i", [0]) * len(edges)
        for state in states_by_length:
            self._nearest_window[state] = (
                state
                if state in self._windows
                else self._nearest_window[self._links[state]]
            )

    def hits(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, length of the longest match ending there, window id) for each window in ``words``."""
        for end, (state, match_length) in enumerate(self._walk(words), 1):
            while state := self._nearest_window[state]:
                size = self._windows[state][0]
                if size <= match_length:
                    yield end - size, end, match_length, state
                state = self._links[state]

    def items_with(self, window: int) -> list[int]:
        """Return the indices of the items that contain the window with the given id."""
        return self._windows[window][1]

    def _walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and the length of the longest indexed substring ending at each word."""
        get_transition = self._edges.get
        links = self._links
        lengths = self._lengths
        state = match_length = 0
        for word in words:
            while not (next_state := get_transition(state << 32 | word, 0)) and state:
                state = links[state]
                match_length = lengths[state]
            state = next_state
            match_length = match_length + 1 if next_state else 0
            yield state, match_length

    def _extend(self, edges: list[dict[int, int]], last: int, word: int) -> int:
        if word in edges[last]:
            return self._exact_successor(edges, last, word)
        new_state = self._add_state(edges, {}, self._lengths[last] + 1, link=0)
        while last >= 0 and word not in edges[last]:
            edges[last][word] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_successor(edges, last, word)
        return new_state

    def _exact_successor(
        self, edges: list[dict[int, int]], state: int, word: int
    ) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        successor = edges[state][word]
        if self._lengths[successor] == self._lengths[state] + 1:
            return successor
        clone = self._add_state(
            edges,
            dict(edges[successor]),
            self._lengths[state] + 1,
            self._links[successor],
        )
        self._links[successor] = clone
        while state >= 0 and edges[state].get(word) == successor:
            edges[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self,
        edges: list[dict[int, int]],
        out_edges: dict[int, int],
        length: int,
        link: int,
    ) -> int:
        edges.append(out_edges)
        self._lengths.append(length)
        self._links.append(link)
        return len(edges) - 1
