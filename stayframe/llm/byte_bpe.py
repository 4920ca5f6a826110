"""A byte-level BPE vocabulary in a tokenizers JSON file: splitting, exact merging, decoding."""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import regex

# The split pattern of the ByteLevel pre-tokenizer. A piece depends only on the text
# from its start to one character behind its end.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ANY = regex.compile(_PATTERN)
# The same split with the classes spelled out for Latin text, which the standard
# library matches twice as fast, and the characters for which that isn't valid.
_CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ɏ", r"\p{N}": "0-9²³¹¼½¾"}
_SPACES = "\t-\r \x85\xa0"
_LATIN = re.compile(
    rf" ?[{_CLASSES[r'\p{L}']}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_CLASSES[r'\p{N}']}]+"
    rf"| ?[^{_SPACES}{''.join(_CLASSES.values())}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")

# Longer pieces are merged with a heap, as scanning all pairs for each merge would
# take quadratic time.
_LONG = 200
_NONE = 1 << 30


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable ones for
    themselves, the others for those from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def pieces(text: str) -> list[str]:
    """Split a text into the pieces that are merged separately."""
    return (_ANY if _BEYOND_LATIN.search(text) else _LATIN).findall(text)


class ByteBpe:
    """Splits texts into pieces and merges a piece's bytes into token ids.

    Ids are returned as bytes, four per id, little-endian.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        pre, model = spec["pre_tokenizer"], spec["model"]
        added = spec["added_tokens"]
        plain = (
            pre["type"] == "ByteLevel" and not pre["add_prefix_space"] and pre.get("use_regex", True)
            and model["type"] == "BPE" and not model.get("ignore_merges") and not spec["normalizer"]
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added))
        if not plain:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        byte_of = _byte_characters()
        ids = model["vocab"]
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.added = {t["content"]: int(t["id"]).to_bytes(4, "little") for t in added}
        self.longest_added = max(map(len, self.added), default=0)
        self.token_bytes |= {t["id"]: t["content"].encode() for t in added}
        self._added_pattern = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if added else None
        self._byte_ids = [0] * 256
        for character, byte in byte_of.items():
            self._byte_ids[byte] = ids[character]
        # Pairs of ids are looked up as one number: left * _wide + right.
        self._wide = max(ids.values()) + 1
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self._ranks = {ids[left] * self._wide + ids[right]: rank for rank, (left, right) in enumerate(pairs)}
        self._merged = [ids[left + right] for left, right in pairs]

    def split(self, text: str) -> Iterator[tuple[list[str], bytes]]:
        """Pieces up to each added token, and that token's id (empty after the last)."""
        if self._added_pattern is None or not any(t in text for t in self.added):
            yield pieces(text), b""
            return
        parts = self._added_pattern.split(text)
        for part, token in zip(parts[::2], [*parts[1::2], None], strict=True):
            yield pieces(part), self.added[token] if token else b""

    def merge(self, piece: str) -> bytes:
        """Token ids of one piece: the adjacent pair of lowest rank is joined first, from the left."""
        byte_ids = self._byte_ids
        ids = [byte_ids[b] for b in piece.encode()]
        if len(ids) > _LONG:
            ids = self._merge_long(ids)
        elif len(ids) > 1:
            find, wide, merged = self._ranks.get, self._wide, self._merged
            ranks = [find(a * wide + b, _NONE) for a, b in pairwise(ids)]
            while (best := min(ranks)) != _NONE:
                at = ranks.index(best)
                new = ids[at] = merged[best]
                del ids[at + 1], ranks[at]
                if not ranks:
                    break
                if at:
                    ranks[at - 1] = find(ids[at - 1] * wide + new, _NONE)
                if at < len(ranks):
                    ranks[at] = find(new * wide + ids[at + 1], _NONE)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge_long(self, ids: list[int]) -> list[int]:
        n = len(ids)
        before, behind = list(range(-1, n - 1)), list(range(1, n + 1))
        find, wide = self._ranks.get, self._wide
        heap = [(m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := find(ids[i] * wide + ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            best, at, left, right = heapq.heappop(heap)
            then = behind[at]
            if ids[at] != left or then >= n or ids[then] != right:
                continue
            ids[at], ids[then] = self._merged[best], -1
            behind[at] = behind[then]
            if behind[at] < n:
                before[behind[at]] = at
            for i in (before[at], at):
                if i >= 0 and behind[i] < n and (m := find(ids[i] * wide + ids[behind[i]])) is not None:
                    heapq.heappush(heap, (m, i, ids[i], ids[behind[i]]))
        return [i for i in ids if i >= 0]


class PieceCache(dict):
    """Token ids by piece; unknown pieces are resolved once and kept up to a bounded number."""

    def __init__(self, resolve, size: int = 400_000) -> None:
        super().__init__()
        self._resolve, self._size = resolve, size

    def __missing__(self, piece: str) -> bytes:
        found = self._resolve(piece)
        if len(piece) <= 40:
            if len(self) >= self._size:
                self.clear()
            self[piece] = found
        return found
