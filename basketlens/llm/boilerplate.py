"""Removing a site's boilerplate lines: those that a large share of its pages repeat. One page keeps each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.runtime import durable, sized


def drop_boilerplate_lines(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = 0.1, least_pages: int = 3,
    id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` without the lines that are boilerplate on their site.

    For each site, the pages that contain a line are divided by the site's
    pages; a line above ``ratio`` goes from the site's pages, if at least
    ``least_pages`` of them have it (on a site of a few pages every line has a
    high ratio, also one that two pages share by chance). The page with the smallest ``id_col`` keeps it: the lines of a
    text with many copies are repeated too, and one copy has to stay. Pages
    without an id come last; rows with equal ids and texts count as one page
    here. Lines are compared without white space at their ends.

    Returns all rows and columns of ``docs``; ``text_col`` has the remaining
    lines in their order, ``n_lines`` counts the lines before and
    ``n_dropped_lines`` those that went. Blank lines are never boilerplate. A
    text of which other pages keep all lines becomes empty, a null text stays null with no
    lines. Pages without a site stay as they are. A column of ``docs`` that is
    named like one of the two counts is replaced.
    """
    lines = F.split(text_col, "\n")
    pages = docs.select(F.col(site_col).alias("site"), F.array_distinct(_keys(lines)).alias("keys")).where("site is not null")
    # A null key in each page counts the page itself.
    counts = (
        pages.select("site", F.explode_outer(F.concat(F.array(F.lit(None).cast("long")), F.coalesce("keys", F.array().cast("array<long>")))).alias("key"))
        .groupBy("site", "key").agg(F.count("*").alias("pages"))
    )
    counts = durable(counts.where(f"key is null or pages >= {int(least_pages)}"))
    total = counts.where("key is null").select("site", F.col("pages").alias("all_pages"))
    # At most (lines of a page / ratio) lines of a site can be above the ratio.
    common = durable(
        counts.where("key is not null").join(total, "site").where(F.col("pages") > F.lit(ratio) * F.col("all_pages"))
        .groupBy("site").agg(F.collect_set("key").alias("common"))
    )
    page = F.xxhash64(id_col, text_col)
    found = (
        docs.select(F.col(site_col).alias("site"), F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), page.alias("page")).alias("at"), _keys(lines).alias("keys"))
        .join(sized(common, 20_000), "site").select("site", "at", F.explode(F.array_intersect("keys", "common")).alias("key"))
    )
    keepers = found.groupBy("site", "key").agg(F.min("at")["page"].alias("page"))
    dropped = durable(
        keepers.groupBy("site").agg(F.collect_list(F.struct("key", "page")).alias("lines"))
        .select(F.col("site").alias("_site"), F.col("lines.key").alias("_boilerplate"), F.col("lines.page").alias("_keepers"))
    )
    # The page's hash is taken below the join, so once for a page and not for each line.
    joined = docs.drop("n_lines", "n_dropped_lines").withColumn("_page", page).join(sized(dropped, 20_000), docs[site_col] == F.col("_site"), "left")
    keeper = lambda x: F.get("_keepers", F.array_position("_boilerplate", F.xxhash64(_trimmed(x))).cast("int") - 1)
    kept = F.filter(lines, lambda x: F.coalesce(keeper(x) == F.col("_page"), F.lit(True)) | (_trimmed(x) == ""))
    text = F.when(F.col("_boilerplate").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    n_kept = F.when(F.col("_boilerplate").isNull() | F.col(text_col).isNull(), n_lines).otherwise(F.size(kept))
    return joined.select(
        *(text.alias(c) if c == text_col else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped_lines")),
        F.when(F.col(text_col).isNull(), 0).otherwise(n_lines).alias("n_lines"),
        F.when(F.col(text_col).isNull(), 0).otherwise(n_lines - n_kept).alias("n_dropped_lines"),
    )


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _keys(lines: Column) -> Column:
    """Hashes of the lines that aren't blank."""
    return F.transform(F.filter(lines, lambda x: _trimmed(x) != ""), lambda x: F.xxhash64(_trimmed(x)))
