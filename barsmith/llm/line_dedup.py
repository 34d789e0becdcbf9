"""Removal of lines that a site repeats on many of its pages.

For each site, the pages that hold a line are counted and divided by the site's page total. A line
above the boilerplate ratio (menus, notices) is dropped from all pages of that site, and stays wherever
it is rare. The longer a line, the less likely it recurs by chance, so for lines of more than 20
characters (licences, pasted passages) the ratio falls with the square of the length, down to one page
in 1,000: a quotation on a few pages of a large site stays. As near copies of
a text share long lines too, this lower ratio counts only pages that differ in their longest other line.
Copies of a page count as one page, both for its lines and in the site's
total; otherwise a text with many copies would lose all its lines on all of them. Everything runs as
DataFrame functions.

Defined results: lines are compared without blanks at their ends and a page counts once however often
it repeats a line. Blank lines stay. A null text stays null, an empty one empty, and a text of which
every line is dropped becomes empty. Pages without a site form one site of their own. Pages with the
same lines, blank ones aside, are copies. Other columns, whatever their names, pass through unchanged, but for
``n_lines_dropped``, which is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.shared import read, staged

MAX_RATIO = 0.02
MIN_PAGES = 5  # on fewer pages a line is no boilerplate, however small the site
MIN_RATIO = 0.001  # the ratio never falls lower, however long the line
SHORT = 20  # characters of a line up to which the ratio holds in full
MIN_CONTEXTS = 3  # the same for longer lines, in pages with different longest other lines


def _line_key(line: Column) -> Column:
    """A 64-bit hash of the line without blanks around it; null for a blank line."""
    bare = F.trim(line)
    return F.when(bare != "", F.xxhash64(bare))


def site_boilerplate(pages: DataFrame, site: Column, max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """One row for each site that has boilerplate: the site and the keys of those lines.

    Lines are reduced to hashes and counted within each task before they are shuffled.
    """
    measured = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"),
                           lambda x: F.when(F.trim(x) != "", F.struct(F.length(F.trim(x)).alias("size"), _line_key(x).alias("key"))))
    lines = F.sort_array(F.array_distinct(F.array_compact(measured)), asc=False)
    different = pages.select(F.coalesce(site, F.lit("")).alias("site"), lines.alias("lines")).distinct()
    longest, second = (F.coalesce(F.get("lines", F.lit(i))["key"], F.lit(0)) for i in range(2))
    # The null line, once on every page, counts the site's pages.
    rows = (different.select("site", longest.alias("longest"), second.alias("second"),
                             F.explode(F.array_append("lines", F.lit(None))).alias("line"))
            .select("site", "line.size", "line.key", F.when(F.col("line.key") == F.col("longest"), F.col("second"))
                    .otherwise(F.col("longest")).alias("other")))
    counts = (rows.groupBy("site", "key", "size", "other").agg(F.count("*").alias("pages"))
              .groupBy("site", "key", "size").agg(F.sum("pages").alias("pages"), F.count("*").alias("contexts")))
    frequent = staged(counts.filter((F.col("pages") >= min_pages) | (F.col("contexts") >= MIN_CONTEXTS) | F.col("key").isNull()),
                      "site_lines")
    totals = frequent.filter(F.col("key").isNull()).select("site", F.col("pages").alias("total"))
    lower = F.greatest(F.lit(min(MIN_RATIO, max_ratio)), max_ratio * F.pow(SHORT / F.col("size"), F.lit(2)))
    often = (F.col("pages") >= min_pages) & (F.col("pages") > max_ratio * F.col("total"))
    long = (F.col("size") > SHORT) & (F.col("contexts") >= MIN_CONTEXTS) & (F.col("contexts") > lower * F.col("total"))
    return (frequent.filter(F.col("key").isNotNull()).join(totals, "site").filter(often | long)
            .groupBy("site").agg(F.collect_list("key").alias("keys")))


def drop_boilerplate(pages: DataFrame, site_col: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` without their sites' boilerplate lines, and how many lines each page lost.

    The sites' keys are written out first, so Spark knows their size: it broadcasts them while they
    are small, and otherwise joins by site, splitting large sites.
    """
    own = [c for c in pages.columns if c.lower() != "n_lines_dropped"]
    columns = {c: F.col(f"page.`{c}`") for c in own}
    found = staged(site_boilerplate(pages.select("text", site_col), F.col(site_col), max_ratio, min_pages),
                   "site_boilerplate")
    site = F.coalesce(F.col(f"page.`{site_col}`"), F.lit(""))
    lines = F.split("page.text", "\n")
    # Only the few keys that a page shares with its site are searched for each line.
    shared = F.array_compact(F.array_intersect(F.transform(lines, _line_key), "boilerplate.keys"))
    kept = F.transform(F.array(shared), lambda keys: F.filter(
        lines, lambda x: ~F.coalesce(F.array_contains(keys, _line_key(x)), F.lit(False))))[0]
    dropped = F.when(F.col("boilerplate.keys").isNotNull() & F.col("page.text").isNotNull(),
                     F.size(lines) - F.size(kept)).otherwise(0)
    columns["text"] = F.when(F.col("boilerplate.keys").isNull(), F.col("page.text")).otherwise(F.array_join(kept, "\n"))
    return (pages.alias("page").join(found.alias("boilerplate"), site == F.col("boilerplate.site"), "left")
            .select(*[c.alias(name) for name, c in columns.items()], dropped.cast("bigint").alias("n_lines_dropped")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats across its documents."""
    return drop_boilerplate(read(spark, tables_dir, "documents")).select("doc_id", "text", "source", "n_lines_dropped")
