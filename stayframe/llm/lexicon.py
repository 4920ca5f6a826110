"""A minimal acyclic transducer from words to token ids, in one memory-mapped file.

Words with equal beginnings share states, and so do words with equal endings.
Each edge carries a number; the sum along a word's path is the word's position in
sorted order, which points to its ids.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Mapping

import numpy as np

_HASH = 0x9E3779B1


def _minimal_states(words: list[bytes]) -> tuple[list[tuple[bool, tuple[tuple[int, int], ...]]], int]:
    """States of the smallest automaton for sorted ``words``: (is a word, edges), and the root.

    A state is stored once it can't change any more, and only if no equal one exists.
    """
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple, int] = {}

    def store(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
        return known[key]

    path: list[list] = [[False, []]]  # open states along the latest word
    latest = b""
    for word in [*words, b""]:
        common = 0
        while common < min(len(word), len(latest)) and word[common] == latest[common]:
            common += 1
        for at in range(len(latest), common, -1):
            target = store(path.pop())
            path[-1][1].append((latest[at - 1], target))
        path.extend([False, []] for _ in range(len(word) - common))
        if word:
            path[-1][0] = True
        latest = word
    return states, store(path[0])


def compile_lexicon(ids_of: Mapping[str, bytes]) -> bytes:
    """The transducer of ``ids_of`` as one block of 32-bit numbers."""
    ordered = sorted((w.encode(), ids) for w, ids in ids_of.items() if w)
    states, root = _minimal_states([w for w, _ in ordered])
    below = []  # words that can be completed from each state; targets come before their sources
    for is_word, edges in states:
        below.append(is_word + sum(below[target] for _, target in edges))

    # Edges live in an open-addressing table: key, target with its word flag, number.
    size = 1 << max(4, (2 * sum(len(edges) for _, edges in states)).bit_length())
    table = np.zeros((size, 3), np.uint32)
    for source, (is_word, edges) in enumerate(states):
        skipped = int(is_word)
        for label, target in edges:
            key = (source << 8 | label) + 1
            slot = key * _HASH % (1 << 32) % size
            while table[slot, 0]:
                slot = (slot + 1) % size
            table[slot] = key, target << 1 | states[target][0], skipped
            skipped += below[target]
    ends = np.cumsum([0] + [len(ids) // 4 for _, ids in ordered], dtype=np.uint32)
    longest = max((len(w) for w, _ in ordered), default=0)
    head = np.array([root, size, len(ends), longest], np.uint32)
    return head.tobytes() + table.tobytes() + ends.tobytes() + b"".join(ids for _, ids in ordered)


class Lexicon:
    """Looks words up in a compiled block, mapped from an unnamed file of this process."""

    def __init__(self, block: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(block)
            file.flush()
            self._bytes = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._bytes).cast("I")
        self._root, self._size, n, self._longest = numbers[:4]
        self._table = numbers[4:4 + 3 * self._size]
        self._ends = numbers[4 + 3 * self._size:4 + 3 * self._size + n]
        self._ids_at = 4 * (4 + 3 * self._size + n)

    def get(self, word: str) -> bytes | None:
        """The word's ids, four bytes each, or None if it isn't in the lexicon."""
        if len(word) > self._longest:
            return None
        table, size = self._table, self._size
        state, number, is_word = self._root, 0, 0
        for byte in word.encode():
            key = (state << 8 | byte) + 1
            slot = 3 * (key * _HASH % (1 << 32) % size)
            while table[slot] != key:
                if not table[slot]:
                    return None
                slot = (slot + 3) % (3 * size)
            state, is_word = divmod(table[slot + 1], 2)
            number += table[slot + 2]
        if not is_word:
            return None
        start = self._ids_at
        return self._bytes[start + 4 * self._ends[number]:start + 4 * self._ends[number + 1]]
