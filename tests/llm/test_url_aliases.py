"""Alias links against Python's URL resolution, and verdicts against a search from page to page."""

from __future__ import annotations

import re
from itertools import product
from urllib.parse import urljoin

from stayframe.llm.url_filter import alias_links, judge_pages

PAGES = ["http://free.org", "http://free.org/", "http://H.org/a", "https://h.org/a/b/c?x=1/2#top", "http://h.org/a/b/?q=http://z.org/"]
TARGETS = [
    "b", "../c", "./", "..", "../../../d/./e/..", "/f/../g?h=../i", "?p=2", "#part", "//Other.org/x?y", "https://n.net/a",
    "/login?next=http://x.org/", "/"]


def test_targets_are_resolved_as_browsers_do(spark):
    rows = [(page, f'<link rel="canonical" href="{target}">') for page, target in product(PAGES, TARGETS)]
    links = alias_links(spark.createDataFrame([*rows, ("no url", rows[0][1])], "url string, html string")).collect()
    assert sorted(map(tuple, links)) == sorted((page, urljoin(page, target)) for page, target in product(PAGES, TARGETS))

    # Browsers keep empty steps, and take dots out of targets with a host; urljoin doesn't.
    rows = [("http://h.org/", f'<link rel="canonical" href="{target}">') for target in ("a//../b", "//n.net/x/../y")]
    links = alias_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.b for r in links} == {"http://h.org/a/b", "http://n.net/y"}


def test_verdicts_reach_all_aliases(spark):
    # Made-up pages: each names the next page of its chain, written in another way.
    pages = [
        (1, "http://a.org", "b?x=1"), (2, "http://A.org/b?x=1#top", "c/../d"), (3, "http://a.org/d", "http://bad.net/x"),
        (4, "http://bad.net/x", ""), (5, "http://ok.org/1/2", "../3"), (6, "HTTP://OK.ORG/3", "//sub.good.com/"),
        (7, "http://sub.good.com/", ""), (8, "http://lone.org/", "#here"), (9, "http://a.orgb?x=1", ""), (10, None, "/"),
        (11, "http://both.org/", "http://bad.net/y"), (12, "http://both.org/#2", "http://good.com/z")]
    rules = [("block", "net", "/"), ("allow", "good.com", "/")]
    parts = lambda url: re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url).groups("")
    key = lambda url: re.sub("^.*?://[^/?#]*", lambda m: m[0].lower(), url.split("#")[0])

    def own(url):
        host, path = parts(url)
        fits = [(len(h + p), action) for action, h, p in rules if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        return max(fits)[1] if fits else None

    near = {}
    for _, url, target in pages:
        if url and target:
            a, b = key(url), key(urljoin(url, target))
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)

    def verdict(url):
        reached, new = set(), {key(url)}
        while new:
            reached |= new
            new = {b for a in new for b in near.get(a, ())} - reached
        actions = {own(u) for u in reached}
        return own(url) or ("allow" if "allow" in actions or "block" not in actions else "block")

    df = spark.createDataFrame(
        [(i, url, f'<meta http-equiv="refresh" content="0; url={target}">' if target else None) for i, url, target in pages],
        "page_id long, url string, html string")
    result = judge_pages(df, spark.createDataFrame(rules, "action string, host string, path string"), alias_links(df))
    found = {r.page_id: r.verdict for r in result.collect()}
    assert found == {i: verdict(url) if url else "allow" for i, url, _ in pages}
    assert {i for i, v in found.items() if v == "block"} == {1, 2, 3, 4}
