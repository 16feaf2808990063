"""A generalised suffix automaton over words (Blumer et al., 1985).

It accepts exactly the n-grams that occur in any of its items, with at most two states per word.
A state represents the n-grams that share the same set of end positions in the items. Its suffix
link points to the state of their longest suffix that has a larger set of end positions.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Matches windows of the indexed items against a stream of words.

    A window is `window` consecutive words of an item. A shorter item counts as a single window.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window: int):
        self._window = window
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        # Index the windows: state -> window length -> ids of the items that contain the window.
        self._windows = defaultdict(lambda: defaultdict(set))
        for item_id, words in items:
            length = min(window, len(words))
            for _, state, _ in self._scan(words, length):
                self._windows[state][length].add(item_id)
        self._shortest = min(
            (len(words) for _, words in items if words), default=window
        )

        # Map each state to the first state on its suffix link chain that has windows, or the root.
        self._nearest = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            has_windows = state in self._windows
            self._nearest[state] = (
                state if has_windows else self._nearest[self._link[state]]
            )

    def find(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Return the span of the longest window ending at each word, and all matched item ids."""
        spans, all_matches = [], set()
        for end, state, match_len in self._scan(
            words, min(self._shortest, self._window)
        ):
            matches, state = [], self._nearest[state]
            while state != _ROOT:
                matches += [
                    (length, state)
                    for length in self._windows[state]
                    if length <= match_len
                ]
                state = self._nearest[self._link[state]]
            if matches:
                spans.append((end - max(matches)[0], end))
                all_matches.update(matches)
        return spans, {
            item_id
            for length, state in all_matches
            for item_id in self._windows[state][length]
        }

    def _scan(
        self, words: Iterable[bytes], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) of the longest match at each word, capped at window size."""
        transitions = self._moves
        link = self._link
        longest = self._longest
        window = self._window
        state = match_len = 0
        for end, word in enumerate(words, 1):
            while state != _ROOT and word not in transitions[state]:
                state = link[state]
                match_len = longest[state]
            state = transitions[state].get(word, _ROOT)
            if state == _ROOT:
                continue
            if match_len < window:
                match_len += 1
            elif longest[link[state]] >= window:
                state = link[state]
            if match_len >= min_length:
                yield end, state, match_len

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the item prefix whose state is `last`, and return the new state."""
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        state = last
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`; clone if needed."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict[bytes, int], link: int, longest: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(longest)
        return len(self._moves) - 1
