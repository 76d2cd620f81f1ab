"""Removes boilerplate lines: lines that stand on a large share of a site's pages.

Pages are grouped by host; a line's ratio is the number of the host's pages
that hold it, divided by all pages of the host. A host has at most (lines per
page) / (ratio) such lines, so its list stays short however large the host is,
and pages meet the list of their host in a join that moves no page text while
the lists are small.

Pages of a host with the same lines count as one page, so copies of an article
don't turn its lines into boilerplate, and a line must stand on three pages.

Lines are compared without edge spaces; empty lines are never boilerplate.
Null texts stay null. Pages without a host are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.stored import stored
from docflow.plans.tables import read_table

RATIO = 0.1
LEAST_PAGES = 3

_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_BLOCK = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|title|head|body|nav|article|section|header|footer|blockquote|pre)\b[^>]*>"


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, host: str, text: str, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """One row per host with boilerplate: ``host`` and ``lines``, the hashes of its lines on over ``ratio`` of its pages.

    A line on fewer than ``least_pages`` different pages is kept, so small sites keep an article that stands there twice.
    """
    filled = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line) != "")
    different = pages.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), F.array_distinct(F.transform(filled, _line_key)).alias("lines")).distinct()
    totals = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counted = different.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_pages)
    return counted.join(totals, "host").where(F.col("n") > ratio * F.col("pages")).groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, host: str, text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` with the same columns, ``text`` without its host's boilerplate lines."""
    found = stored(boilerplate_lines(pages, host, text, ratio, least_pages), "boilerplate").alias("found")
    page, lines = (lambda name: F.col(f"page.`{name}`")), F.col("found.lines")
    kept = F.array_join(F.filter(F.split(page(text), "\n"), lambda line: ~F.array_contains(lines, _line_key(line)) | (F.trim(line) == "")), "\n")
    clean = F.when(lines.isNull(), page(text)).otherwise(kept).alias(text)
    return pages.alias("page").join(found, page(host) == F.col("found.host"), "left").select(*[clean if c == text else page(c) for c in pages.columns])


def page_text(html: Column) -> Column:
    """Readable text of an HTML page: a line for each block element, without scripts, styles, comments and tags."""
    text = F.regexp_replace(html, _HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, _BLOCK, "\n"), "<[^>]*>", "")
    plain = text
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(entity), F.lit(char))
    text = F.when(F.contains(text, F.lit("&")), plain).otherwise(text)
    return F.array_join(F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: line != ""), "\n")


def page_host(url: Column) -> Column:
    """Host of a URL in lower case, without port; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats, and how many lines went."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", page_host(F.col("url")).alias("host"), page_text(F.col("html")).alias("text"))
    pages = stored(pages.withColumn("lines_before", F.size(F.split("text", "\n"))), "page-text")
    clean = drop_boilerplate(pages, "host")
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return clean.select("page_id", "url", "host", "text", (F.col("lines_before") - left).alias("lines_dropped"))


def documents_without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return drop_boilerplate(docs, "source")
