"""Find benchmark passages in documents, as a prefix-filtered containment join.

A document is searched for every window of a benchmark item: ``window`` consecutive
words, or the whole of a shorter item. A window can only occur where all of its
shingles (pairs of neighbouring words) occur, so the rarest one is enough to find
it. The rarest shingles of all windows of an item, a few places in it, are joined
with the documents' words. From such a place the match is extended both ways over
the words that a window could still cover, and counts if it is as long as a window.

The documents are never shuffled: the benchmark's places are broadcast, in blocks of
a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.plans.storage import materialize

WINDOW = 13
# Benchmark rows that are broadcast at once: some tens of MB.
BLOCK_ROWS = 50_000

# Everything in ASCII but digits and lower-case letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and any other characters; null has none."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, _SEPARATORS), ""), F.array().cast("array<string>"))


def _in_blocks(table: DataFrame, join: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Union of ``join(broadcast block)`` over blocks of at most about BLOCK_ROWS rows."""
    blocks = max(1, ceil(table.count() / BLOCK_ROWS))
    if blocks == 1:
        return join(F.broadcast(table))
    block = F.pmod(F.xxhash64(*table.columns), F.lit(blocks))
    return reduce(DataFrame.union, [join(F.broadcast(table.where(block == i))) for i in range(blocks)])


def _places(items: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Places in items that together touch every window, each at a window's rarest shingle.

    Columns: word and next (null in items of one word) name the shingle; before
    (nearest first) and behind are the words around ``word`` that a window with it
    may cover; need is the length of a match.
    """
    shingles = items.select("item", "words", F.posexplode("words").alias("at", "word")).select(
        "item", "words", "at", "word", F.get("words", F.col("at") + 1).alias("next"))
    names = materialize(shingles.where("next is not null").select("word", "next").distinct(), "shingles")
    corpus = texts.select("words", F.posexplode("words").alias("at", "word")).select(
        "word", F.get("words", F.col("at") + 1).alias("next"))
    counts = _in_blocks(names, lambda some: corpus.join(some, ["word", "next"])).groupBy("word", "next").count()
    counted = shingles.join(counts, ["word", "next"], "left").groupBy("item", "words").agg(
        # Shingles that end behind the item's last word can't stand for a window of several words.
        F.array_sort(F.collect_list(F.struct(
            "at", F.when(F.col("next").isNull(), F.lit(2**62)).otherwise(F.coalesce("count", F.lit(0))).alias("count"),
        ))).alias("counts"))
    need = F.least(F.size("words"), F.lit(window))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("need") + 1)).alias("start")
    rarest = F.array_min(F.transform(
        F.slice("counts", F.col("start"), F.greatest(F.col("need") - 1, F.lit(1))), lambda x: F.struct(x["count"], x["at"])))
    at = counted.withColumn("need", need).select("item", "words", "need", "counts", start).select(
        "item", "words", "need", rarest["at"].alias("at")).distinct()
    around = F.lit(window - 1)
    return at.select(
        "item", "need", F.get("words", F.col("at")).alias("word"),
        F.when(F.col("need") > 1, F.get("words", F.col("at") + 1)).alias("next"),
        F.reverse(F.slice("words", F.greatest(F.col("at") - around, F.lit(0)) + 1, F.least("at", around))).alias("before"),
        F.slice("words", F.col("at") + 2, around).alias("behind"))


def _equal_words(expected: Column, found: Column) -> Column:
    """Number of equal words before the first difference."""
    differs = F.array_position(F.zip_with(expected, found, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs == 0, F.size(expected)).otherwise(differs - 1).cast("int")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Per document id its ``n_words``, ``n_hit`` words inside benchmark windows, and ``items``.

    ``items`` lists the ids of the benchmark items with a window in the document, in
    no given order. Null and empty texts have no words, and an item without words is
    never found. Rows without an id are left out; repeated rows give one result, and
    so do repeated items. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")).where("id is not null")
    items = (
        benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("words"))
        .where("item is not null and size(words) > 0").distinct())
    places = materialize(_places(materialize(items, "items"), texts, window), "places")

    # Each text ends with an empty word, which matches the one row without item: so
    # documents without any hit stay, and its position is their number of words.
    end = documents.sparkSession.range(1).select(
        *[F.lit("" if c == "word" else None).cast(places.schema[c].dataType).alias(c) for c in places.columns])
    rows = texts.select("id", "words", F.posexplode(F.array_append("words", "")).alias("at", "word"))
    around = F.lit(window - 1)

    def matches(some: DataFrame) -> DataFrame:
        """Ranges that match as many words as a window has, and the row of each text's end."""
        fits = F.col("next").isNull() | (F.col("next") == F.get("words", F.col("at") + 1))
        near = rows.join(some, "word").where(fits).select(
            "id", "item", "at", "need", "before", "behind",
            F.reverse(F.slice("words", F.greatest(F.col("at") - around, F.lit(0)) + 1, F.least("at", around))).alias("left"),
            F.slice("words", F.col("at") + 2, around).alias("right"))
        first = F.col("at") - _equal_words(F.col("before"), F.col("left"))
        end = F.col("at") + 1 + _equal_words(F.col("behind"), F.col("right"))
        match = F.when(F.col("item").isNull(), F.struct(F.col("at").alias("first"), F.col("at").alias("end"))).otherwise(
            F.struct(first.alias("first"), end.alias("end")))
        # As a condition, the comparison would become part of the join, which then
        # couldn't be compiled and would copy the whole text for every word of it.
        long = F.filter(F.array(match), lambda m: F.col("item").isNull() | (m["end"] - m["first"] >= F.col("need")))
        return near.select("id", "item", F.explode_outer(long).alias("match")).where("match is not null").select(
            "id", "item", "match.first", "match.end")

    found = matches(F.broadcast(end)).union(_in_blocks(places, matches)) if places.count() > BLOCK_ROWS else matches(
        F.broadcast(places.union(end)))
    hits = found.distinct()
    covered = F.max("end").over(
        Window.partitionBy("id").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("first", F.coalesce(covered, F.lit(0))), F.lit(0))
    return hits.withColumn("fresh", fresh).groupBy("id").agg(
        F.max(F.when(F.col("item").isNull(), F.col("end"))).cast("long").alias("n_words"),
        F.sum("fresh").cast("long").alias("n_hit"),
        F.collect_set("item").alias("items")).withColumnRenamed("id", id_col)
