"""Encode texts as byte-level BPE token ids, and decode them.

Most of a corpus consists of few different words. Those are counted over all texts,
encoded once and compiled into a small transducer that every task memory-maps. A
word that it lacks is merged by the vocabulary's rules, so the choice of words
affects speed alone.

Token ids are stored as bytes, four per id, little-endian.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm.byte_bpe import ByteBpe, PieceCache, pieces
from stayframe.llm.lexicon import Lexicon, compile_lexicon

VOCABULARY = "byte_bpe_50k.json"
# Words with at least this share of all words are compiled; so there are at most 1 / FREQUENT.
FREQUENT = 2e-5


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizers JSON file, by default VOCABULARY in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that reach half the share in some batch; a word with the full share in
    the corpus has it in some batch too. The null word counts all words."""
    for batch in batches:
        counts = Counter(chain.from_iterable(pieces(t) for t in batch.column(0).to_pylist() if t))
        total = counts.total()
        often = {w: n for w, n in counts.items() if n >= max(2, FREQUENT / 2 * total)}
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([*often, None], pa.string()), "n": pa.array([*often.values(), total], pa.int64())})


def frequent_words(texts: DataFrame) -> list[str]:
    """Words of the texts' one column that make up a share of FREQUENT or more."""
    counts = texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Each batch reports at most 2 / FREQUENT words and the sums at most 1 / FREQUENT of them.
    rows = counts.orderBy(F.desc("n"), "word").limit(int(1 / FREQUENT) + 1).collect()
    total = next((r.n for r in rows if r.word is None), 0)
    return [r.word for r in rows if r.word is not None and r.n >= FREQUENT * total]


class _Encoder:
    """One per Python process: vocabulary, mapped lexicon and the words met lately."""

    _latest: tuple[int, _Encoder] | None = None

    def __init__(self, definition: str, lexicon: bytes) -> None:
        self._bpe = ByteBpe(definition)
        self._lexicon = Lexicon(lexicon)
        self._ids = PieceCache(lambda piece: self._lexicon.get(piece) or self._bpe.merge(piece))

    @classmethod
    def of(cls, shared: Broadcast) -> _Encoder:
        if cls._latest is None or cls._latest[0] != shared.value["key"]:
            cls._latest = shared.value["key"], cls(shared.value["definition"], shared.value["lexicon"])
        return cls._latest[1]

    def encode(self, text: str) -> bytes:
        ids = self._ids
        return b"".join([b"".join([ids[p] for p in split]) + added for split, added in self._bpe.split(text)])


def encode(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """Per row its id and ``tokens``: the ids of its whole text, as bytes.

    Equals the tokenizers library's encoding without special tokens put around the
    text; an added token that the text itself spells out gets its id. A null or
    empty text has no tokens. Repeated rows and null ids are kept; other columns
    are left out. ``vocabulary`` is the path of a tokenizers JSON file.
    """
    spark: SparkSession = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    definition = read_vocabulary(vocabulary)
    bpe = ByteBpe(definition)
    lexicon = compile_lexicon({w: bpe.merge(w) for w in frequent_words(texts.select("text"))})
    shared = spark.sparkContext.broadcast(
        {"key": hash((definition, lexicon)), "definition": definition, "lexicon": lexicon})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder.of(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                tokens = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(tokens, pa.binary())], ["id", "tokens"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, tokens binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokens_col: str = "tokens", into: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the text of its tokens in column ``into``, added tokens included.

    Bytes that aren't valid UTF-8 become U+FFFD; null tokens give a null text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ByteBpe(read_vocabulary(vocabulary)).token_bytes)
    rows = encoded.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [
                    None if t is None
                    else b"".join([token_bytes[i] for i in memoryview(t).cast("I")]).decode("utf-8", "replace")
                    for t in part.column(tokens_col).to_pylist()]
                yield part.append_column(into, pa.array(texts, pa.string()))

    return rows.mapInArrow(run, rows.withColumn(into, F.lit(None).cast("string")).schema)
