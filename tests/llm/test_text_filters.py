"""Boilerplate lines and benchmark passages against direct computations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from stayframe.llm import decontamination
from stayframe.llm.components import connected_components
from stayframe.llm.decontamination import find_contamination
from stayframe.llm.line_dedup import drop_boilerplate_lines

DOCS = "doc_id long, text string, source string, site string, lines int"


def by_hand(rows, ratio, least):
    """Texts by (id, text, site) after a line-by-line search of each site."""
    strip = lambda line: line.strip(" \t\r\f\v")
    lines_of = lambda text: {strip(x) for x in (text or "").split("\n")} - {""}
    out = []
    for i, text, site, *_ in rows:
        pages = [(j, lines_of(t)) for j, t, s, *_ in rows if s == site and lines_of(t)]
        on = Counter(x for _, lines in pages for x in lines)
        frequent = {x for x, n in on.items() if n >= max(least, ratio * len(pages))}
        chars = lambda lines: sum(map(len, lines))
        own = [lines for _, lines in pages if chars(lines & frequent) <= 0.75 * chars(lines)]
        template = {x for x in frequent if sum(x in lines for lines in own) >= least}
        kept = {x for x in frequent - template if min(j for j, lines in pages if x in lines) == i}
        if site is not None and text is not None:
            cuts = ("\n".join(x for x in text.split("\n") if strip(x) not in gone) for gone in (frequent - kept, template))
            text = next((t for t in cuts if strip(t.replace("\n", ""))), text)
        out.append(text)
    return out


def test_boilerplate_lines_of_each_site(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choice(["menu", " menu ", "", "rare", f"own {i}", f"line {i % 7}", "end\r"]) for _ in range(4)),
             rng.choice(["a", "b"]), "x", 1) for i in range(60)]
    rows += [(100, None, "a", "x", 1), (101, "menu", None, "x", 1), (102, "", "b", "x", 1), (103, "menu\nmenu", "c", "x", 1)]
    rows += [rows[0]]
    expected = Counter((i, t, *rest) for (i, _, *rest), t in zip(rows, by_hand(rows, 0.2, 3), strict=True))
    out = drop_boilerplate_lines(spark.createDataFrame(rows, DOCS), ratio=0.2)
    assert out.columns == ["doc_id", "text", "source", "site", "lines"] and expected != Counter(rows)
    assert Counter(tuple(r) for r in out.collect()) == expected
    assert drop_boilerplate_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_copied_content_survives_once(spark):
    rng = random.Random(3)
    prose = lambda n: [" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(n)]
    copied, edited = prose(20), prose(20)
    bodies = [prose(20) for _ in range(40)] + [copied] * 20
    bodies += [edited[:i] + prose(1) + edited[i + 1:] for i in range(20)]
    rows = [(i, "\n".join(["menu", *body]), "a", "x", 1) for i, body in enumerate(bodies)]
    out = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [out[i] for i in range(60)] == ["\n".join(body) for body in bodies[:60]]
    left = Counter(line for i in range(60, 80) for line in out[i].split("\n"))
    assert left == Counter(line for body in bodies[60:] for line in set(body) - set(edited)) + Counter(edited)


def test_pages_that_are_mostly_menu_lose_it(spark):
    menu = [f"menu entry {i}" for i in range(20)]
    rows = [(i, "\r\n".join([*menu, "", f"own {i}"]), "a", "x", 1) for i in range(60)]
    out = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert out == {0: rows[0][1]} | {i: f"\r\nown {i}" for i in range(1, 60)}


def test_lines_of_a_section_are_boilerplate(spark):
    rows = [(i, f"own {i}" + "\nsection" * (i % 50 == 0), "a", "x", 1) for i in range(300)]
    out = drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.text for r in out} == {i: f"own {i}" for i in range(300)}


def test_small_sites_lose_their_footer(spark):
    rows = [(i, f"own {i}\nfooter", "four" if i < 4 else "two", "x", 1) for i in range(6)]
    out = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert out == {i: f"own {i}" + "\nfooter" * (i >= 4) for i in range(6)}


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def hits(text: str | None, items: list[tuple[int, str | None]], window: int) -> tuple[int, int, set[int]]:
    words, covered, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        need = min(window, len(own))
        windows = {tuple(own[i:i + need]) for i in range(len(own) - need + 1)} if own else set()
        for i in range(len(words) - need + 1):
            if tuple(words[i:i + need]) in windows:
                covered.update(range(i, i + need))
                found.add(item)
    return len(words), len(covered), found


def test_contamination_equals_window_search(spark, monkeypatch):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["a", "b", "The", "É", "é", "K", "x-y", "İ"] + [f"w{i}" for i in range(30)]) for _ in range(n))
    items = [(i, some(rng.choice([3, 5, 6, 9, 20]))) for i in range(20)]
    items += [(50, "solo"), (51, "Two words"), (52, None), (53, "?!"), (None, "w1 w2"), (54, "a a a a a a a"), (1, items[1][1]), (2, "w1 w2 w3 w4 w5")]
    texts = [None, "", "...", "SOLO", "a " * 40, "solo two, WORDS solo"]
    for _ in range(80):
        parts = []
        for _ in range(rng.randint(1, 5)):
            words = (rng.choice(items)[1] or "").split(" ")
            cut = rng.randint(0, len(words))
            parts.append(rng.choice([some(6), " ".join(words), " ".join(words[cut:]), " ".join(words[:cut])]))
        texts.append(rng.choice([" ", "\n", ". "]).join(parts).upper() if rng.random() < 0.2 else " ".join(parts))
    docs = spark.createDataFrame([(i, t, "", "", 1) for i, t in enumerate([*texts])] + [(0, None, "", "", 1)], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: hits(t, [x for x in items if x[0] is not None], 6) for i, t in enumerate(texts)}
    for block_rows in (decontamination.BLOCK_ROWS, 15):
        monkeypatch.setattr(decontamination, "BLOCK_ROWS", block_rows)
        rows = find_contamination(docs, bench, window=6).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in rows} == expected
        assert len(rows) == len(texts)
    assert find_contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert find_contamination(docs.limit(0), bench).count() == 0


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(6)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    edges += [(rng.randint(300, 420), rng.randint(300, 420)) for _ in range(80)] + [(5, None), (7, 7), (900, 900)]
    parent = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}

    def root(n: int) -> int:
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        if a in parent and b in parent:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len(parent) and {r.node: r.component for r in rows} == {n: root(n) for n in parent}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
