"""Dropping the lines that a site repeats on many of its pages.

A line is boilerplate on a site if the share of the site's pages that hold it
is above a limit. Pages with the same main line count as one, so an article
that a site shows at many addresses is not taken for boilerplate. Lines weigh
more the longer they are and the fewer pages hold them; those on more than half of the
pages weigh nothing. Among a page's heavy lines, the main one is that on most
pages, so copies that differ in some lines still share it. Counting needs
only hashes and lengths of lines, summed where they are read. The boilerplate
lines of a site are few however many pages it has: if its pages have L different
lines on average and the limit is r, at most L / r lines can be above it. So they travel to the pages as one small set for each site,
and every page drops its lines in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actimetry.llm.text import carried, stored

#: Repeated lines of all sites, sixteen bytes each, up to which they are broadcast; beyond, Spark picks the join.
MOST_BROADCAST = 1_000_000
#: Elements whose content is never text on the page, and comments.
UNSEEN = r"(?is)<svg\b[^>]*/>|<(script|style|noscript|template|svg|title)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
#: Tags that start a new line.
BLOCKS = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|"
    r"header|hr|html|li|main|nav|ol|p|pre|section|table|tbody|td|th|thead|tr|ul)\b[^>]*>"
)


def tidy(lines: Column) -> Column:
    """``lines`` with white space runs as one space, trimmed, without empty ones."""
    return F.filter(F.transform(lines, lambda x: F.trim(F.regexp_replace(x, r"\s+", " "))), lambda x: x != "")


def html_lines(html: Column) -> Column:
    """The lines of text of a page as a browser would break them. Character references stay as written."""
    seen = F.regexp_replace(html, UNSEEN, "")
    # Line feeds inside a block are white space; only tags break lines.
    return tidy(F.transform(F.split(seen, BLOCKS), lambda x: F.regexp_replace(x, r"<[^>]*(?:>|\z)", "")))


def text_lines(text: Column) -> Column:
    """The lines of a plain text."""
    return tidy(F.split(text, "\n"))


def _by_site(lines: DataFrame, value: Column) -> DataFrame:
    """``value`` of all ``lines`` of a site as the list ``repeated``, and its ``total``, ready to join with pages by ``of``."""
    repeated = stored(lines.groupBy(F.col("site").alias("of")).agg(F.collect_list(value).alias("repeated"), F.max("total").alias("total")))
    count = repeated.agg(F.sum(F.size("repeated"))).first()[0] or 0
    return F.broadcast(repeated) if count <= MOST_BROADCAST else repeated


def _repeated_lines(split: DataFrame, most_share: float, small_share: float, least_pages: int) -> DataFrame:
    """The boilerplate lines of every site, as hashes."""
    line = F.transform("lines", lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size")))
    pages = stored(split.select("site", F.array_distinct(line).alias("held")))
    holding, total = F.col("holding"), F.col("total")
    often = (holding >= 2) & (holding > total * most_share)

    counted = pages.select("site", F.explode("held.line").alias("line")).groupBy("site", "line").agg(F.count("*").alias("holding"))
    totals = pages.groupBy(F.col("site").alias("of")).agg(F.count("*").alias("total"))
    frequent = counted.join(totals, F.col("site").eqNullSafe(F.col("of"))).drop("of").where(often)
    frequent = _by_site(frequent, F.struct("line", (total / holding).alias("rarity")))
    # Sites without frequent lines have no boilerplate.
    sized = pages.join(frequent, F.col("site").eqNullSafe(F.col("of"))).select(
        "site", "held", "total", F.map_from_entries("repeated").alias("rarity")
    )

    def weighed(x: Column) -> Column:
        rarity = F.coalesce(F.try_element_at("rarity", x["line"]), total.cast("double"))
        weight = F.when(rarity >= 2, x["size"] * F.log1p(rarity)).otherwise(0.0)
        return F.struct(weight.alias("weight"), (-rarity).alias("spread"), x["line"].alias("line"))

    sized = sized.withColumn("weighed", F.transform("held", weighed))
    heavy = F.filter("weighed", lambda x: x["weight"] * 3 >= F.array_max("weighed")["weight"])
    main = F.array_max(F.transform(heavy, lambda x: F.struct(x["spread"], x["weight"], x["line"])))["line"]
    known = F.filter("held.line", lambda x: F.map_contains_key("rarity", x))
    # Rows without a line stand for the group of pages itself.
    groups = sized.select("site", main.alias("main"), F.explode(F.concat(known, F.array(F.lit(None).cast("long")))).alias("line")).distinct()
    counted = groups.groupBy("site", "line").agg(F.count("*").alias("holding")).persist()
    totals = counted.where(F.col("line").isNull()).select(F.col("site").alias("of"), F.col("holding").alias("total"))
    repeated = counted.where(F.col("line").isNotNull()).join(totals, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    try:
        return _by_site(repeated.where(often & (holding >= F.least(F.lit(least_pages), total * small_share))), F.col("line"))
    finally:
        counted.unpersist()


def drop_site_lines(
    pages: DataFrame, site: Column, lines: Column, most_share: float = 0.02, small_share: float = 0.75, least_pages: int = 5
) -> DataFrame:
    """Adds ``site``, ``text`` (the lines kept, joined by line feeds), ``n_lines`` and ``n_dropped`` to every page.

    A line is dropped from all pages of a site, its first one included, if more
    than ``most_share`` of the site's pages hold it. The fewer pages a site has,
    the larger the share must be: ``least_pages`` pages, or ``small_share`` of
    them where that is less, and two at least. Pages with the same main line
    count once, repeated rows included. NULL is a site like any other; a page
    without lines gets an empty text. Added columns replace columns of the same
    name.
    """
    added = ("site", "text", "n_lines", "n_dropped")
    split = pages.select(
        carried(pages, *added), site.alias("site"), F.coalesce(lines, F.array().cast("array<string>")).alias("lines")
    )
    repeated = _repeated_lines(split, most_share, small_share, least_pages)
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("repeated", F.xxhash64(line)), F.lit(False)))
    return (
        split.join(repeated, F.col("site").eqNullSafe(F.col("of")), "left")
        .withColumn("kept", kept)
        .select(
            "row.*",
            "site",
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size("kept")).alias("n_dropped"),
        )
    )
