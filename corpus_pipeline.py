"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes what the one before it kept. All but the last return the columns of
documents. Run all of them with ``run(spark, folder)``, where the folder holds the
tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm import bpe
from stayframe.llm.decontamination import find_contamination
from stayframe.llm.line_dedup import drop_boilerplate_lines
from stayframe.llm.members import drop_members
from stayframe.llm.queries import GOOD, contaminated, quality_scores, table
from stayframe.llm.similarity_join import similar_documents
from stayframe.plans.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null, empty and blank texts are rejected, as nothing speaks for them. Rows without an id
    stay, and rows that share an id go together.
    """
    rejected = quality_scores(spark, docs, sf_dir, ["doc_id"]).where(F.col("score") < GOOD)
    return drop_members(docs, materialize(rejected.select("doc_id"), "rejected"), "doc_id")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the boilerplate lines of each source, and count the characters that are left.

    No document goes; null and empty texts stay as they are.
    """
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of similar documents, keep the one with the smallest id.

    Links connect a class, so a document can go that is similar only to others that go.
    Texts without words are similar to none and stay.
    """
    others = materialize(similar_documents(docs).where("doc_id != class_id").select("doc_id"), "similar")
    return drop_members(docs, others, "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that consist of benchmark passages to a notable part. Texts without words stay."""
    found = find_contamination(docs, table(spark, sf_dir, "benchmark")).where(contaminated())
    return drop_members(docs, materialize(found.select("doc_id"), "contaminated"), "doc_id")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text (four bytes each, little-endian), their number, and a digest
    of the text decoded from them, to compare with the original.

    Null and empty texts have no tokens. The tokens are stored first, so that no task
    holds the tables for both ways.
    """
    return bpe.decode(materialize(bpe.encode(docs), "tokens")).select(
        "doc_id", "tokens", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; the result of each but the last is stored before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
