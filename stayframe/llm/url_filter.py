"""Block or allow pages by URL rules, and pass the decisions on to their aliases.

A rule names a host with all its subdomains and the beginning of a path; the longest
rule that fits a URL decides it. Redirects and canonical links say that two URLs are
the same page. URLs connected by them form a group, in which every URL without a rule
of its own is allowed if a rule allows any of the group, else blocked if a rule blocks
any, else allowed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.llm.components import connected_components
from stayframe.plans.joins import lookup

_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""
_SITE = r"(?s)^.*?://[^/?#]*"
_AMPERSAND = r"&(?:amp|AMP|#0*38|#[xX]0*26);"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _page_key(url: Column) -> Column:
    """One text for all ways to write a page's URL that differ in the case of scheme and host, or in the fragment."""
    site = F.regexp_extract(url, _SITE, 0)
    rest = F.regexp_extract(url, r"(?s)^(?:.*?://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.translate(site, ascii_uppercase, ascii_lowercase), rest)


def _without_dots(url: Column) -> Column:
    """The URL with the steps ``.`` and ``..`` of its path taken."""
    steps = F.split(path(url), "/")
    # The first step is the empty text before the first slash, which no .. removes.
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    end = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*[^?#]*(.*)$", 1)
    whole = F.concat(F.regexp_extract(url, _SITE, 0), F.array_join(taken, "/"), end, rest)
    return F.when(path(url).contains("/."), whole).otherwise(url)


def _resolved(page: Column, target: Column) -> Column:
    """The URL that ``target`` means on a page, as browsers resolve it; null if the page has no host."""
    site = F.regexp_extract(page, _SITE, 0)
    folder = F.regexp_extract(path(page), "(?s)^.*/", 0)
    whole = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(site == "", None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(page, "^[^:]*:", 0), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path(page), target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(page, "(?s)^[^#]*", 0), target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))
    return _without_dots(whole)


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links (a, b) from pages to the URLs that they redirect to or name as canonical.

    Targets may be relative to the page. HTML writes ``&`` as an entity, which is decoded.
    Pages without such a link, URL or HTML give no row, nor do relative links on pages
    whose URL has no ``://``.
    """
    target = F.explode(F.array(
        F.regexp_extract(F.regexp_extract(html_col, _CANONICAL, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract(html_col, _REFRESH, 0), _REFRESH_URL, 1))).alias("to")
    links = pages.select(F.col(url_col).alias("a"), target).where("a is not null and to != ''")
    whole = _resolved(F.col("a"), F.regexp_replace("to", _AMPERSAND, "&"))
    return links.select("a", whole.alias("b")).where("b is not null")


def _decisions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``url``: rows (url, rule, action)."""
    by_host = rules.groupBy(F.col("host").alias("suffix")).agg(
        F.collect_set(F.struct(F.col("path").alias("begin"), "action")).alias("rules"))
    # Every host belongs to its own domain and to all above it: a.b.c, b.c and c.
    labels = F.split(host(F.col("url")), r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["begin"]))
    rows = urls.select("url", path(F.col("url")).alias("path"), F.explode(suffixes).alias("suffix"))
    # Of equally long rules, the one that allows wins.
    ranked = F.transform(fitting, lambda r: F.struct(
        (F.length("suffix") + F.length(r["begin"])).alias("length"), (r["action"] == "allow").alias("allows"),
        F.concat("suffix", r["begin"]).alias("rule"), r["action"].alias("action")))
    best = lookup(rows, by_host, "suffix", ["url"], "inner").select("url", F.array_max(ranked).alias("best"))
    return best.where("best is not null").groupBy("url").agg(F.max("best").alias("best")).select(
        "url", "best.rule", "best.action")


def judge_pages(
    pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """Per page its id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` has columns action (allow or block), host and path; ``links`` has pairs of
    URLs (a, b) that are aliases, also of URLs that no page has. A page's own rule
    comes first; ``rule`` is null where its aliases decide. URLs mean the same page if they
    only differ in the case of scheme and host, or in the fragment. A null URL, or one without ``://``, has an empty host and path; it fits only
    rules with both empty. Repeated rows and null ids are kept, other columns are left
    out.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("written"), _page_key(F.col(url_col)).alias("url"))
    groups = connected_components(links.select(_page_key(F.col("a")).alias("a"), _page_key(F.col("b")).alias("b")))
    urls = rows.select("url").union(groups.select("node")).where("url is not null").distinct()
    decided = _decisions(urls, rules)
    passed_on = (
        groups.join(decided, groups["node"] == decided["url"]).groupBy("component")
        .agg(F.when(F.max(F.col("action") == "allow"), "allow").otherwise("block").alias("group_action")))
    inherited = groups.join(passed_on, "component").select(F.col("node").alias("url"), "group_action")
    return rows.join(decided, "url", "left").join(inherited, "url", "left").select(
        F.col("id").alias(id_col), host(F.col("written")).alias("host"), path(F.col("written")).alias("path"), "rule",
        F.coalesce("action", "group_action", F.lit("allow")).alias("verdict"))
