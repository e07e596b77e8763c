"""Dropping lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, max_ratio: float, least_pages: int, site_col: str, text_col: str) -> DataFrame:
    """(site, lines): hashes of the lines on more than ``max_ratio`` of a site's pages, and on ``least_pages`` or more.

    A page counts once for a line that it repeats. The lists are short: a site
    has at most 1 / max_ratio such lines for each line of an average page.
    """
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda x: F.trim(x) != "")
    pages = docs.select(F.col(site_col).alias("site"), F.array_distinct(F.transform(lines, _line_key)).alias("lines"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= least_pages)
    frequent = counts.withColumnRenamed("site", "_site").join(totals, F.col("_site").eqNullSafe(F.col("site"))) \
        .where(F.col("n") > max_ratio * F.col("pages"))
    return frequent.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_site_boilerplate(docs: DataFrame, max_ratio: float = 0.01, least_pages: int = 5, site_col: str = "source",
                          text_col: str = "text", dropped_col: str | None = None) -> DataFrame:
    """``docs`` with every line removed that is on more than ``max_ratio`` of its site's pages.

    Lines are compared without surrounding blanks; blank lines always stay.
    ``least_pages`` keeps small sites from losing text that two pages happen to
    share. All rows stay, with their columns: a page of boilerplate alone
    becomes an empty text, a null text stays null, and pages without a site
    count as one site. ``dropped_col`` names a column to add with the number of
    lines removed.

    The lists of lines are stored first, so Spark knows their size when it
    chooses between a broadcast and a shuffled join.
    """
    found = stored(boilerplate_lines(docs, max_ratio, least_pages, site_col, text_col), "boilerplate")
    joined = docs.alias("page").join(found.alias("site"), F.col(f"page.`{site_col}`").eqNullSafe(F.col("site.site")), "left")
    text, listed = F.col(f"page.`{text_col}`").cast("string"), F.col("site.lines")
    kept = F.filter(F.split(text, "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains(listed, _line_key(x)))
    columns = [F.when(listed.isNull(), text).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col
               else F.col(f"page.`{c}`") for c in docs.columns]
    if dropped_col:
        dropped = F.when(listed.isNull() | text.isNull(), 0).otherwise(F.size(F.split(text, "\n")) - F.size(kept))
        columns.append(dropped.cast("long").alias(dropped_col))
    return joined.select(*columns)
