"""Minimal acceptors of word lists, and the pairs of their words that differ by one edit."""

from __future__ import annotations

from collections.abc import Iterator


class Acceptor:
    """The smallest automaton that accepts exactly the given words, which it numbers in their order.

    States that accept the same rests of words are one.  ``steps[s]`` maps a letter to the next state and
    to the number of words that come before those taking this step; ``sizes[s]`` counts the rests.
    """

    def __init__(self, words: list[str]):
        """``words``: different and in ascending order."""
        self.steps: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.sizes: list[int] = []
        known: dict[tuple, int] = {}
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]  # the last word's states, which may still change
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, steps = path.pop()
                path[-1][1][last[len(path) - 1]] = self._state(final, steps, known)

        for word in words:
            same = 0
            while same < len(last) and same < len(word) and last[same] == word[same]:
                same += 1
            close(same)
            path.extend((False, {}) for _ in range(len(word) - same))
            path[-1] = (True, path[-1][1])
            last = word
        close(0)
        self.start = self._state(*path[0], known)

    def _state(self, final: bool, steps: dict[str, int], known: dict[tuple, int]) -> int:
        key = (final, *steps.items())
        if key not in known:
            known[key] = len(self.steps)
            before, numbered = int(final), {}
            for letter, to in steps.items():
                numbered[letter] = to, before
                before += self.sizes[to]
            self.steps.append(numbered)
            self.final.append(final)
            self.sizes.append(before)
        return known[key]

    def pairs_one_edit_apart(self) -> Iterator[tuple[int, int]]:
        """Numbers of all pairs of words that one replaced, inserted or deleted letter tells apart, each once.

        The acceptor is composed with a transducer that copies letters, edits once and copies the rest, and
        with itself again.  Both words are read side by side; the edit comes at their first difference.
        """
        steps, final = self.steps, self.final
        copying = [(self.start, 0)]
        edited: list[tuple[int, int, int, int]] = []  # states and numbers so far of both words after the edit
        while copying:
            state, n = copying.pop()
            out = steps[state]
            for a, (to_a, i) in out.items():
                copying.append((to_a, n + i))
                if final[state] and final[to_a]:
                    yield n, n + i  # the longer word has one letter more at its end
                for b, (to_b, j) in out.items():
                    if a < b:
                        edited.append((to_a, to_b, n + i, n + j))
                    if a != b and a in steps[to_b]:  # b is inserted before a
                        to, k = steps[to_b][a]
                        edited.append((to_a, to, n + i, n + j + k))
            while edited:
                p, q, i, j = edited.pop()
                if p == q:
                    yield from ((i + k, j + k) for k in range(self.sizes[p]))
                    continue
                if final[p] and final[q]:
                    yield i, j
                other = steps[q]
                for letter, (to, k) in steps[p].items():
                    if letter in other:
                        edited.append((to, other[letter][0], i + k, j + other[letter][1]))
