"""Turn texts into fill-in-the-middle examples, and back.

A text is never edited. It is described by pieces, each a span of one of two buffers
that don't change: the text's own bytes and the sentinels. A cut splits a piece in two,
an arrangement permutes the pieces, and its inverse permutation restores the text.
Digests read the spans one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.words import chunks, text_bytes

# Sentinels before the prefix, the middle and the suffix, in this order.
SENTINELS = (b"<P>", b"<M>", b"<S>")
PREFIX, MIDDLE, SUFFIX = range(3)
# Order of the three parts in each form.
ARRANGEMENTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class Shares(NamedTuple):
    """Percentages of texts that are rearranged, and of those in the form ``spm``."""

    rearranged: int = 90
    spm: int = 20


class Piece(NamedTuple):
    """A span of a buffer."""

    buffer: memoryview
    start: int
    end: int

    def cut(self, *places: int) -> list[Piece]:
        """The pieces between the ascending ``places`` of the buffer."""
        edges = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]

    def span(self) -> memoryview:
        return self.buffer[self.start:self.end]


def digest(pieces: Iterable[Piece]) -> str:
    """Hexadecimal SHA-256 of the text that the pieces describe."""
    sha = hashlib.sha256()
    for piece in pieces:
        sha.update(piece.span())
    return sha.hexdigest()


_MARKS = [Piece(memoryview(s), 0, len(s)) for s in SENTINELS]


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """The prefix, middle and suffix in the order of ``form``, each after its sentinel."""
    return [piece for at in ARRANGEMENTS[form] for piece in (_MARKS[at], parts[at])]


def restore_order(output: bytes, form: str) -> list[Piece]:
    """Pieces of ``output`` that spell the text it was made from.

    No part contains a sentinel, and sentinels can't overlap, so each is found where it was put.
    """
    order = ARRANGEMENTS.get(form)
    whole = Piece(memoryview(output), 0, len(output))
    if order is None:
        return [whole]
    starts = [output.index(SENTINELS[at]) for at in order]
    found = [piece._replace(start=piece.start + len(SENTINELS[at]))
             for at, piece in zip(order, whole.cut(*starts)[1:], strict=True)]
    return [found[order.index(part)] for part in (PREFIX, MIDDLE, SUFFIX)]


def _units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and bounds of all texts, where their units start, the bounds of each text's
    units, and how many code points come before each byte."""
    data, bounds = text_bytes(texts)
    begins_point = (data & 0xC0) != 0x80
    letter = _LETTER[data]
    begins_unit = begins_point.copy()
    begins_unit[1:] &= ~(letter[1:] & letter[:-1])
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    begins_unit[filled] = True
    starts = np.flatnonzero(begins_unit)
    return data, bounds, starts, np.searchsorted(starts, bounds), np.append(0, np.cumsum(begins_point))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that follow from the seed and the id alone."""
    key = f"{seed}:{'' if doc_id is None else doc_id}".encode()
    return np.frombuffer(hashlib.sha256(key).digest()[:16], ">u4").tolist()


def _examples(seed: int, shares: Shares):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, bounds, starts, first, points = _units(part.column("text"))
                buffer, rows = memoryview(data.tobytes()), []
                for i, doc_id in enumerate(part.column("id").to_pylist()):
                    begin, end, n = int(bounds[i]), int(bounds[i + 1]), int(first[i + 1] - first[i])
                    whole = Piece(buffer, begin, end)
                    text = bytes(whole.span())
                    one, other, kind, order = _draws(seed, doc_id)
                    if not n or kind % 100 >= shares.rearranged or any(s in text for s in SENTINELS):
                        rows.append((n, "plain", None, None, text, digest([whole])))
                        continue
                    form = "spm" if order % 100 < shares.spm else "psm"
                    a, b = (int(starts[first[i] + k]) if k < n else end for k in sorted((one % (n + 1), other % (n + 1))))
                    pieces = arrange(whole.cut(a, b), form)
                    rows.append((n, form, int(points[a] - points[begin]), int(points[b] - points[a]),
                                 b"".join(p.span() for p in pieces), digest(pieces)))
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                arrays[4] = arrays[4].cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *arrays],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
    return run


def make_examples(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, shares: Shares = Shares(),
) -> DataFrame:
    """Per document its id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars``, ``output`` and its ``output_sha256``.

    A unit is a run of the letters A-Z and a-z or any other code point. Both cuts lie
    between units or at the ends, at places drawn from ``seed`` and the id; another seed
    gives other examples. ``plain`` texts stay as they are: empty ones, those that
    contain a sentinel, and the share that isn't to be rearranged.

    A null text counts as empty. Rows without id share their draws, repeated rows give
    repeated examples, and other columns are left out.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        _examples(seed, shares),
        f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string",
    ).withColumnRenamed("id", id_col)


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "output"):
            outputs = part.column("output").cast(pa.binary()).to_pylist()
            texts = [None if o is None else b"".join(p.span() for p in restore_order(o, form))
                     for o, form in zip(outputs, part.column("form").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.binary()).cast(pa.string())], ["row", "text"])


def restore_texts(examples: DataFrame, into: str = "text", output_col: str = "output", form_col: str = "form") -> DataFrame:
    """``examples`` with the original text in place of the output, from the output and its form alone.

    A null output gives a null text; a column that is already named ``into`` is replaced.
    """
    kept = [c for c in examples.columns if c not in (output_col, into)]
    rows = examples.select(F.struct(*kept).alias("row"), F.col(output_col).alias("output"), F.col(form_col).alias("form"))
    schema = rows.select("row", F.lit(None).cast("string").alias("text")).schema
    return rows.mapInArrow(_restored, schema).select(*[F.col("row")[c].alias(c) for c in kept], F.col("text").alias(into))
