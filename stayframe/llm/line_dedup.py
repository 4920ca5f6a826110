"""Drop boilerplate lines: those that a large share of a site's pages contains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.plans.joins import lookup
from stayframe.plans.sizing import BROADCAST_MAX_ROWS
from stayframe.plans.storage import materialize

# Nobody writes the same line on one page in a hundred: that is the template of a site or
# of one of its sections, or content that was copied.
RATIO = 0.01
# Two pages may quote each other; a line on three of them is the site's.
MIN_PAGES = 3
# A page with less text of its own than this share is a version of another page.
OWN_SHARE = 0.25


def _stripped(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\v"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_stripped(line))


def _chars(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda total, line: total + line["chars"])


def _by_site(table: DataFrame, sites: DataFrame) -> DataFrame:
    """``table`` with its sites' lists of lines, all of which are broadcast only if they are few."""
    longest = sites.agg(F.max(F.size("lines"))).first()[0] or 1
    return lookup(table, sites, "site", ["id"], broadcast_max_rows=BROADCAST_MAX_ROWS // longest)


def boilerplate_lines(
    documents: DataFrame, site_col: str = "source", text_col: str = "text",
    ratio: float = RATIO, min_pages: int = MIN_PAGES, id_col: str = "doc_id",
) -> DataFrame:
    """Per site its boilerplate lines: rows (site, lines array<long>, first, template array<long>).

    ``lines`` has their hashes and ``first`` the smallest id of a page with each of them.
    ``template`` has those that are on ``min_pages`` pages which differ from each other; the
    rest is only on versions of one page. A line counts once per page, without the
    white space around it. The sum of all lines' shares is the mean number of different
    lines on a page, so a site has at most that number divided by ``ratio`` boilerplate
    lines, however many pages it has.
    """
    filled = F.filter(F.split(text_col, "\n"), lambda x: _stripped(x) != "")
    lines = F.transform(filled, lambda x: F.struct(_line_key(x).alias("key"), F.length(_stripped(x)).alias("chars")))
    pages = materialize(
        documents.where(F.col(site_col).isNotNull()).select(
            F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.array_distinct(lines).alias("found")).where("size(found) > 0"),
        "page-lines")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    frequent = (
        pages.select("site", "id", F.explode("found.key").alias("line"))
        .groupBy("site", "line").agg(F.count("*").alias("n"), F.min("id").alias("first")).where(F.col("n") >= min_pages))
    # The totals have a row for each site, so this join never meets more rows of a
    # site than its frequent lines.
    sites = materialize(
        frequent.join(totals, "site").where(F.col("n") >= ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_list(F.struct("line", "first")).alias("both"))
        .select("site", F.col("both.line").alias("lines"), F.col("both.first").alias("first")), "site-lines")

    shared = F.filter("found", lambda line: F.array_contains("lines", line["key"]))
    template = (
        _by_site(pages, sites).where("lines is not null").select("site", "found", shared.alias("shared"))
        .where(_chars(F.col("shared")) <= (1 - OWN_SHARE) * _chars(F.col("found")))
        .select("site", F.explode("shared.key").alias("line"))
        .groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
        .groupBy("site").agg(F.collect_list("line").alias("template")))
    return sites.join(template, "site", "left").withColumn("template", F.coalesce("template", F.array().cast("array<long>")))


def drop_boilerplate_lines(
    documents: DataFrame, site_col: str = "source", text_col: str = "text",
    ratio: float = RATIO, min_pages: int = MIN_PAGES, id_col: str = "doc_id",
) -> DataFrame:
    """``documents`` without the lines that at least ``ratio`` of their site's pages have.

    Where such a line is only on versions of one page, the page with the smallest id keeps
    it, so no content is lost for having been copied. A text that has no lines but those of
    other versions is a copy and loses only its site's template; dropping it is for document
    dedup. A text that is all template stays whole. ``min_pages`` is the least number of
    pages that a line must be on, so that small sites keep their lines.

    All rows and columns are returned; only ``text_col`` changes. Blank lines stay. Null
    texts and pages without a site stay as they are. Pages without an id count too.
    """
    sites = materialize(boilerplate_lines(documents, site_col, text_col, ratio, min_pages, id_col), "boilerplate")
    # The columns travel as one struct, so their names can't clash with those added.
    rows = documents.select(
        F.struct("*").alias("row"), F.col(site_col).alias("site"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kept_here = F.filter("lines", lambda line, i: F.get("first", i) == F.col("id"))
    cut = F.when(F.array_contains("first", F.col("id")), F.array_union("template", F.array_except("lines", kept_here))).otherwise(F.col("lines"))

    def without(lines: str) -> Column:
        kept = F.filter(F.split("text", "\n"), lambda x: (_stripped(x) == "") | ~F.array_contains(lines, _line_key(x)))
        text = F.array_join(kept, "\n")
        return F.when(_stripped(F.translate(text, "\n", "")) != "", text)

    cleaned = _by_site(rows, sites).withColumn("cut", cut).select("row", F.coalesce(without("cut"), without("template"), "text").alias("text"))
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns])
