"""The quality classifier: accuracy on texts it hasn't seen, and odd input."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stayframe.llm.quality import fit, score
from stayframe.llm.queries import quality_classifier


def test_held_out_accuracy(spark, data_root):
    source = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{source}/labels.parquet").where("quality is not null")
    judged = quality_classifier(spark, source)
    assert judged.columns == ["doc_id", "held_out", "score", "predicted"]
    right, n = judged.where("held_out").join(labels, "doc_id").agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right >= 0.95 * n
    assert judged.count() == spark.read.parquet(f"{source}/documents.parquet").count()


def test_odd_texts_and_labels(spark):
    # Made up: good texts speak of the sea, bad ones repeat a word.
    rows = [(i, "the sea was calm and grey" if i % 2 else "buy buy buy buy now") for i in range(60)]
    documents = spark.createDataFrame(rows + [(100, None), (101, ""), (102, " \n"), (None, "calm sea")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, label int")
    weights = fit(labels, documents)
    found = score(documents.withColumn("score", F.lit("x")), weights)
    assert found.columns == ["doc_id", "text", "score"] and found.count() == len(rows) + 4
    by_id = {r.doc_id: r.score for r in found.collect()}
    assert all((by_id[i] > 0.5) == (i % 2 == 1) for i in range(60)) and by_id[None] > 0.5
    assert {by_id[i] for i in (100, 101, 102)} == {0.5}
    assert not np.any(fit(labels.where("label = 1"), documents)) and not np.any(fit(labels.limit(0), documents))
    assert score(documents.limit(0), weights).count() == 0
