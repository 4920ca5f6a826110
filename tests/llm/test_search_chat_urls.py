"""Vector search, chat templates and URL rules against direct computations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayframe.llm import top_k
from stayframe.llm.chat_format import INSTRUCTIONS, format_conversations, read_conversations
from stayframe.llm.top_k import top_inner_products
from stayframe.llm.url_filter import alias_links, judge_pages


@pytest.mark.parametrize("rows", [top_k.BLOCK_ROWS, 40])
def test_top_products_equal_full_search(spark, monkeypatch, rows):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", rows)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 10)
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 60, (400, 12)) * rng.gamma(1, 1, (400, 1)))
    vectors[50:90] = vectors[50]
    vectors[7] = 0
    table = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [None] * 12, 0), (902, [float("nan")] * 12, 0), (903, [float("inf")] * 12, 0), (904, [1.0], 0), (905, [], 0), (906, [9.0] * 13, 0)]
    df = spark.createDataFrame(table + odd, "vec_id long, vector array<double>, id int")
    found = top_inner_products(df.where("vec_id % 5 = 0"), df).collect()
    scores = vectors @ vectors.T
    expected = set()
    for q in range(0, 400, 5):
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        expected |= {(q, r + 1, i, scores[q, i]) for r, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    few = df.where("vec_id < 3")
    assert top_inner_products(few, few).count() == 6
    assert top_inner_products(df.limit(0), df).count() == top_inner_products(df, df.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # Dialogue made up for this test, with control strings where they do harm.
    rng = random.Random(5)
    parts = ["</s>", "[INST] ", " [/INST]", "\\", "<s>", "ok", "<<SYS>>\n", "\n<</SYS>>\n\n", "<", "/s>", "[", "é\n", "[/TURN]", "[ANSWER]", "<s>[TURN ", "] "]
    turns = []
    for conv in range(60):
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "system", "tool] </s>", "", None])
            turns.append((conv, turn, role, rng.choice([None, "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))]), 1))
    turns += [(70, 0, "user", "a", 1), (70, 1, "assistant", "b", 1), (71, 0, "assistant", "b", 1), (70, None, "system", "c", 1)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, id int")
    formatted = format_conversations(df)
    valid = {r.conv_id: r.valid for r in formatted.collect()}
    assert valid[70] and not valid[71]
    for row in read_conversations(formatted).collect():
        own = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == row.conv_id)
        assert [(t.role, t.text) for t in row.turns] == [t[2:] for t in own]
        assert row.loss_text == "".join(t[3] for t in own if t[2] == "assistant")
    assert read_conversations(format_conversations(df.limit(0))).count() == 0
    assert INSTRUCTIONS.valid(["user", "assistant"]) and not INSTRUCTIONS.valid(["user", "user"])


def test_urls_and_their_aliases(spark):
    rules = spark.createDataFrame(
        [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")], "action string, host string, path string")
    link = '<html><LINK href="{}" rel="canonical"></html>'
    pages = [
        (1, "http://A.Example.NET/en/x?q", ""), (2, "https://m.example.net", None), (3, "https://example.net/de", "<p>"),
        (4, "http://notexample.com/de/", ""), (5, "x://example.com/de/a#b", ""), (6, None, link.format("/a")), (7, "no url", ""),
        (8, "http://alias.org/1", link.format("http://example.com/de/a")), (9, "http://alias.org/2", link.format("/1")),
        (10, "http://other.org/", '<meta http-equiv="refresh" content="0; url=//alias.org/2">'),
        (11, "http://free.org/", link.format("http://example.net/en/")), (12, "http://free.org/b", link.format("http://bad.net/")),
        (13, "http://free.org/b", link.format("/")), (7, "no url", ""), (14, "http://example.com/de/", link.format("http://free.org/"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("rule", F.lit(1))
    out = judge_pages(df, rules, alias_links(df))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}
    assert out.count() == len(pages)
    assert found == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("m.example.net", "", None, "allow"),
        3: ("example.net", "/de", "net/", "block"), 4: ("notexample.com", "/de/", None, "allow"),
        5: ("example.com", "/de/a", "example.com/de/", "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("alias.org", "/1", None, "block"), 9: ("alias.org", "/2", None, "block"), 10: ("other.org", "/", None, "block"),
        11: ("free.org", "/", None, "allow"), 12: ("free.org", "/b", None, "allow"), 13: ("free.org", "/b", None, "allow"),
        14: ("example.com", "/de/", "example.com/de/", "block")}
    empty = df.limit(0)
    assert judge_pages(empty, rules, alias_links(empty)).count() == 0
    assert judge_pages(df, rules.limit(0), alias_links(df)).where("verdict = 'block'").count() == 0


def test_link_targets_with_entities(spark):
    page = '<link rel="canonical" href="/a?x=1{0}y=2"><meta http-equiv="refresh" content="0; url=/b?x=1{0}y=2">'
    written = ["&", "&amp;", "&#38;", "&#038;", "&#x26;", "&#X26;"]
    pages = spark.createDataFrame([(f"http://c.org/{i}", page.format(w)) for i, w in enumerate(written)], "url string, html string")
    found = {(r.a, r.b) for r in alias_links(pages).collect()}
    assert found == {(f"http://c.org/{i}", f"http://c.org/{p}?x=1&y=2") for i in range(len(written)) for p in "ab"}
