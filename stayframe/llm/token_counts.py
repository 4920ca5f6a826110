"""Token counts that stay current while texts are edited.

A document's text is cut into the pieces that a BPE vocabulary merges separately.
Their lengths and token counts are the leaves of a segment tree, whose inner nodes
hold sums. An edit finds its place by descending the tree, splits again only from
the piece before it until the old and new cuts meet behind it, and updates the sums
above the leaves that changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.bpe import read_vocabulary
from stayframe.llm.byte_bpe import ByteBpe, PieceCache

# A piece may depend on one character behind its end, so an edit can change the piece
# that holds the second character before it, or more with an added token's length.
_REACH = 2


class PieceTree:
    """Text as leaves of whole pieces, with sums of characters and tokens above them."""

    def __init__(self, text: str, bpe: ByteBpe, ids: PieceCache) -> None:
        self._bpe, self._ids = bpe, ids
        self.read = 0  # characters that edits made it split again
        leaves, counts = self._split(text)
        self._leaves = leaves or [""]
        self._size = 1 << (len(self._leaves) - 1).bit_length()
        # Rows: characters and tokens. Node i has the children 2i and 2i + 1.
        self._sums = np.zeros((2, 2 * self._size), np.int64)
        self._sums[0, self._size:self._size + len(leaves)] = list(map(len, leaves))
        self._sums[1, self._size:self._size + len(leaves)] = counts
        level = self._size
        while level > 1:
            self._sums[:, level // 2:level] = self._sums[:, level:2 * level].reshape(2, -1, 2).sum(2)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self._sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def _split(self, text: str) -> tuple[list[str], list[int]]:
        ids = self._ids
        leaves: list[str] = []
        counts: list[int] = []
        for pieces, added in self._bpe.split(text):
            leaves += pieces
            counts += [len(ids[p]) >> 2 for p in pieces]
            if added:
                leaves.append(self._bpe.token_bytes[int.from_bytes(added, "little")].decode())
                counts.append(1)
        return leaves, counts

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Number and start of the leaf that holds a character."""
        node, start = 1, 0
        while node < self._size:
            node *= 2
            if position - start >= self._sums[0, node]:
                start += int(self._sums[0, node])
                node += 1
        return node - self._size, start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self._leaves[leaf] = text
        node = leaf + self._size
        change = np.array([len(text), tokens]) - self._sums[:, node]
        while node:
            self._sums[:, node] += change
            node //= 2

    def replace(self, start: int, length: int, new: str) -> None:
        """Put ``new`` in place of ``length`` characters from ``start`` on."""
        total = int(self._sums[0, 1])
        start = min(max(start, 0), total)
        stop = min(start + max(length, 0), total)
        reach = _REACH + self._bpe.longest_added
        first, begin = self._leaf_at(min(max(start - reach, 0), max(total - 1, 0))) if total else (0, 0)
        last, end = first, begin + len(self._leaves[first])
        old = [self._leaves[first]]

        def extend(upto: int) -> None:
            nonlocal last, end
            while end < min(upto, total):
                last += 1
                old.append(self._leaves[last])
                end += len(self._leaves[last])

        extend(stop + 1)
        while True:
            joined = "".join(old)
            region = joined[:start - begin] + new + joined[stop - begin:]
            behind, at = "", last + 1
            while len(behind) < reach and at < len(self._leaves):
                behind += self._leaves[at]
                at += 1
            pieces, counts = self._split(region + behind)
            self.read += len(region) + len(behind)
            # The new cuts meet the old ones if some piece ends where the region does.
            length_so_far, tokens = 0, 0
            for piece, count in zip(pieces, counts, strict=True):
                if length_so_far >= len(region):
                    break
                length_so_far += len(piece)
                tokens += count
            if length_so_far == len(region):
                break
            extend(end + len(joined))
        self._set(first, region, tokens)
        for leaf in range(first + 1, last + 1):
            if self._leaves[leaf]:
                self._set(leaf, "", 0)


def count_tokens_with_edits(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits",
    vocabulary: str | None = None,
) -> DataFrame:
    """Token counts of each text before and after its edits.

    ``edits_col`` is an array of structs (start int, length int, new string) that
    are applied in order: each replaces ``length`` characters from ``start`` on in
    the text that the ones before it left. Places outside the text are moved to its
    nearest end; a null part counts as 0 or empty, and null edits are skipped.

    Returns the id, ``n_tokens``, ``n_tokens_edited``, ``n_edits`` and
    ``n_chars_read``, the characters that edits made it split again. Null texts are
    empty texts and can be edited. Repeated rows and null ids are kept; other
    columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(edits_col).alias("edits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        ids = PieceCache(bpe.merge)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                results = []
                for text, edits in zip(
                        part.column("text").to_pylist(), part.column("edits").to_pylist(), strict=True):
                    tree = PieceTree(text or "", bpe, ids)
                    before, edits = tree.tokens, [e for e in edits or () if e]
                    for edit in edits:
                        tree.replace(edit["start"] or 0, edit["length"] or 0, edit["new"] or "")
                    results.append((before, tree.tokens, len(edits), tree.read))
                columns = [pa.array(c, pa.int64()) for c in zip(*results, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *columns], ["id", "n_tokens", "n_tokens_edited", "n_edits", "n_chars_read"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, n_tokens long, n_tokens_edited long, n_edits long, n_chars_read long",
    ).withColumnRenamed("id", id_col)
