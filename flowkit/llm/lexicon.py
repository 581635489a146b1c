"""A compact word list that maps each word to its token ids.

The words form a minimal acyclic transducer: words share the states of their
common beginnings and of their common ends.  Each arc carries the number of
words that come before it in its state, so the numbers on a word's path add up
to the word's place in the sorted list, and the ids stand in a flat table by
that place.  The whole is one file that tasks map into memory.
"""

from __future__ import annotations

import mmap
from array import array
from collections.abc import Mapping, Sequence

HEADER = 4  # numbers at the start of the file: states, arcs, words, ids


class _State:
    __slots__ = ("arcs", "final", "number", "words")

    def __init__(self) -> None:
        self.arcs: dict[int, _State] = {}
        self.final = False
        self.number = -1
        self.words = 0

    def key(self) -> tuple:
        return self.final, tuple((label, id(state)) for label, state in self.arcs.items())


def _minimal(words: Sequence[bytes]) -> _State:
    """The minimal automaton of sorted, distinct words, built one word at a time.

    When a word leaves the path of the one before, that path's end can no
    longer change and is replaced by an equal state seen earlier.
    """
    root, seen = _State(), {}
    path = [root]  # states along the previous word
    previous = b""

    def settle(depth: int) -> None:
        for at in range(len(path) - 1, depth, -1):
            parent, label = path[at - 1], previous[at - 1]
            parent.arcs[label] = seen.setdefault(path[at].key(), path[at])
        del path[depth + 1:]

    for word in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        settle(shared)
        for label in word[shared:]:
            path[-1].arcs[label] = state = _State()
            path.append(state)
        path[-1].final = True
        previous = word
    settle(0)
    return root


def compile_lexicon(entries: Mapping[bytes, Sequence[int]], path: str) -> None:
    """Write the transducer of ``entries`` (word to ids) to ``path``."""
    words = sorted(entries)
    states, stack = [], [_minimal(words)]
    while stack:  # number the states
        state = stack.pop()
        if state.number < 0:
            state.number = len(states)
            states.append(state)
            stack.extend(state.arcs.values())
    waiting = [states[0]]
    while waiting:  # count the words below each state, children first
        state = waiting[-1]
        open_ = [s for s in state.arcs.values() if not s.words]
        if open_:
            waiting += open_
        else:
            state.words = state.final + sum(s.words for s in state.arcs.values())
            waiting.pop()
            if not state.words:
                break  # no words at all
    first, labels, target, skip, final = array("i"), bytearray(), array("i"), array("i"), bytearray()
    for state in states:
        first.append(len(labels))
        final.append(state.final)
        before = int(state.final)
        for label, child in state.arcs.items():
            labels.append(label)
            target.append(child.number)
            skip.append(before)
            before += child.words
    first.append(len(labels))
    starts, ids = array("i", [0]), array("i")
    for word in words:
        ids.extend(entries[word])
        starts.append(len(ids))
    with open(path, "wb") as out:
        for part in (array("i", [len(states), len(labels), len(words), len(ids)]), first, target, skip, starts, ids):
            out.write(part.tobytes())
        out.write(labels + final)


class Lexicon:
    """A compiled lexicon, mapped into memory; processes on one machine share its pages."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            self._map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._map)
        at = HEADER * 4
        self.states, arcs, self.words, n_ids = numbers[:at].cast("i")
        parts = []
        for length in (self.states + 1, arcs, arcs, self.words + 1, n_ids):
            parts.append(numbers[at:at + 4 * length].cast("i"))
            at += 4 * length
        self._first, self._target, self._skip, self._starts, self._ids = parts
        self._labels, self._final = at, at + arcs

    def get(self, word: bytes) -> list[int] | None:
        """The ids of ``word``, or None if the lexicon does not hold it."""
        state = place = 0
        first, labels, find = self._first, self._labels, self._map.find
        for i in range(len(word)):
            arc = find(word[i:i + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            place += self._skip[arc]
            state = self._target[arc]
        if not self._map[self._final + state]:
            return None
        return self._ids[self._starts[place]:self._starts[place + 1]].tolist()
