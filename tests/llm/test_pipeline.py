"""The corpus pipeline, stage by stage, on a small corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from stayframe.llm.queries import table
from stayframe.plans.storage import materialize


def test_stages_keep_whole_documents(spark, data_root):
    source = f"{data_root}/sf0.001"
    documents = table(spark, source, "documents")
    # Made up: a copy, texts without words, and a row without an id.
    copy = documents.orderBy(F.desc("n_chars")).limit(1).withColumn("doc_id", F.lit(900_001).cast("long"))
    odd = documents.limit(1).select(
        F.explode(F.array(F.lit(900_002), F.lit(None)).cast("array<long>")).alias("doc_id"),
        F.lit(None).cast("string").alias("text"), "lang", "source", "n_chars")
    docs = materialize(documents.unionByName(copy).unionByName(odd), "documents")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, source), "kept")
        assert kept.columns == documents.columns and ids(kept) <= ids(docs), name
        assert kept.count() > 0.5 * docs.count(), name
        if name == "quality classifier":
            assert 900_002 not in ids(kept) and None in ids(kept)
        if name == "line dedup":
            assert kept.count() == docs.count() and not kept.where("n_chars != length(text)").count()
        if name == "n-gram Jaccard join":
            assert 900_001 not in ids(kept)
        docs = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    expected = docs.select(F.col("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("expected"))
    assert tokens.count() == docs.count()
    assert tokens.join(expected, "doc_id").where("decoded_sha256 != expected").count() == 0
