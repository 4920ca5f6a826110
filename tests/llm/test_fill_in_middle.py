"""Fill-in-the-middle examples against a version that works on strings, one text at a time."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from stayframe.llm.fill_in_middle import Shares, make_examples, restore_texts

# Made up for the test.
TEXTS = [
    None, "", "a", "one two, three", "naïve café — 東京 x", "has <P> inside", "ends with <", "<M", "\n\n  \t", "word " * 3000,
    "<S", "S>", "tag <b>bold</b> <s> <p>", "a\r\nb", "é\U0001F600z",
]


def by_hand(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    key = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(key[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_restored_texts(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(20 * len(TEXTS))] + [(3, TEXTS[3], "x")]
    examples = make_examples(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    found = restore_texts(examples).orderBy("doc_id").collect()
    output = {r.doc_id: r for r in examples.collect()}
    assert len(found) == len(rows)
    for row in found:
        text = TEXTS[row.doc_id % len(TEXTS)]
        expected = by_hand(row.doc_id, text)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, output[row.doc_id].output) == expected
        assert row.output_sha256 == hashlib.sha256(expected[-1].encode()).hexdigest()
        assert row.text == (text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_shares_seeds_and_odd_rows(spark):
    documents = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words to cut here").alias("text"))
    forms = lambda **options: {r.form for r in make_examples(documents, **options).collect()}
    assert forms(shares=Shares(0, 0)) == {"plain"} and forms(shares=Shares(100, 100)) == {"spm"}
    cuts = lambda seed: [r.prefix_chars for r in make_examples(documents, seed=seed).orderBy("doc_id").collect()]
    assert cuts(1) != cuts(2)
    assert make_examples(documents.limit(0)).count() == 0
    no_id = make_examples(documents.limit(2).withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert [r.doc_id for r in no_id] == [None, None] and no_id[0].output == no_id[1].output
