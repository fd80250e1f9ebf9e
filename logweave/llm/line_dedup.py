"""Drop the lines that most pages of a host repeat: menus, notices, footers.

For every host, a line's share is the number of pages that contain it, divided
by the host's pages. Lines above a given share are boilerplate there, while the
same line on another host may be content.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import checkpoint_root, stored

#: Elements that are not text, tags that end a line, and all other tags, with what replaces them.
MARKUP = [
    (r"(?is)<(script|style|template)\b.*?</\1\s*>|<!--.*?-->|<!doctype[^>]*>", "\n"),
    (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main"
     r"|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", "\n"),
    (r"<[a-zA-Z/][^>]*>", ""),
]


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user and port; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def visible_lines(html: Column) -> Column:
    """The text lines of a page, trimmed and without empty ones. Character references stay as written."""
    text = reduce(lambda t, rule: F.regexp_replace(t, rule[0], rule[1]), MARKUP, F.coalesce(html, F.lit("")))
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def drop_site_boilerplate(pages: DataFrame, max_share: float = 0.3, min_pages: int = 2, id_col: str = "page_id",
                          url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of `pages`: its id, host, `text` of the lines that stay, n_lines and n_dropped.

    A line is dropped if more than `max_share` of its host's pages contain it, and at
    least `min_pages` of them: a line on one page only is not repeated. Pages without a
    host keep all lines, and a null page is an empty text. Repeated rows count as pages
    of their own; an empty table gives an empty result; other columns are not read.

    Lines are counted by 64-bit hashes, in each task before the shuffle. A host
    has at most (lines of an average page / max_share) boilerplate lines, so they
    travel as one array. That table is written, so Spark knows its size: it sends a small
    one to the pages, and splits the partition of a host that holds much of the crawl
    where it has to shuffle them.
    """
    checkpoint_root(pages.sparkSession)
    read = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                        visible_lines(F.col(html_col)).alias("lines"))
    hosted = read.filter("host is not null")
    totals = hosted.groupBy("host").agg(F.count("*").alias("pages")).checkpoint()
    counts = (hosted.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
              .groupBy("host", "line").count().filter(F.col("count") >= min_pages))
    common = stored(counts.join(totals, "host").filter(F.col("count") > max_share * F.col("pages"))
                    .groupBy("host").agg(F.collect_list("line").alias("common")), "boilerplate")
    stays = lambda line: ~F.array_contains("common", F.xxhash64(line))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    return (read.join(common, "host", "left").withColumn("kept", kept)
            .select(F.col("id").alias(id_col), "host", F.array_join("kept", "\n").alias("text"),
                    F.size("lines").cast("bigint").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped")))
