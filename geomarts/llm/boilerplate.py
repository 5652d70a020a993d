"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.text import free_names
from geomarts.session import checkpoint_root

MAX_RATIO = 0.1
# From so many pages on the ratio alone decides.  Fewer could be chance on a large site: they must be most of their site.
LEAST_PAGES = 10
FEW_PAGES = 3
MOST_OF_SITE = 0.5
BROADCAST_BYTES = 64 << 20


def site_boilerplate(docs: DataFrame, max_ratio: float = MAX_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Lines that stand on more than ``max_ratio`` of their site's pages.

    A line on fewer than ``least_pages`` pages counts only if it stands on ``FEW_PAGES`` and on more than
    ``MOST_OF_SITE`` of the site, so that small sites lose their footers too.

    Output: source, line (hash of the trimmed line), pages, ratio.  A site cannot have more such lines
    than its pages' average number of lines divided by ``max_ratio``.
    """
    lines = docs.select("source", F.explode(F.array_distinct(F.expr(f"transform({_LINES}, x -> {_KEY})"))).alias("line"))
    counts = lines.where("line IS NOT NULL").groupBy("source", "line").agg(F.count(F.lit(1)).alias("pages"))
    often = counts.where(F.col("pages") >= min(least_pages, FEW_PAGES))
    totals = docs.groupBy("source").agg(F.count(F.lit(1)).alias("total"))
    ratio = F.col("pages") / F.col("total")
    same_site = often["source"].eqNullSafe(totals["source"])
    enough = F.when(F.col("pages") >= least_pages, max_ratio).otherwise(max(max_ratio, MOST_OF_SITE))
    return often.join(totals, same_site).where(ratio > enough).select(often["source"], "line", "pages", ratio.alias("ratio"))


def without_boilerplate(docs: DataFrame, max_ratio: float = MAX_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The documents without their site's boilerplate lines: columns of ``docs`` with a new text, and the lines removed.

    The site is ``source``; documents without one form a site of their own.
    Lines are compared without blanks at their ends; blank lines never count and stay.
    Adds n_lines_removed (replacing a column of that name).  NULL texts stay NULL, a text of boilerplate alone becomes
    empty, and texts without boilerplate stay as they are, to the byte.

    Pages per line are pre-aggregated hashes, so a site with a third of all pages costs no task more than its share.
    The lines to drop are gathered per site and joined to the documents: by broadcast if their measured size allows it, else by
    a shuffled join whose large sites adaptive execution can split.
    """
    checkpoint_root(docs.sparkSession)
    site, drop, kept = free_names(docs, "_site", "_drop", "_kept")
    found = site_boilerplate(docs, max_ratio, least_pages)
    per_site = found.groupBy(F.col("source").alias(site)).agg(F.collect_set("line").alias(drop)).checkpoint()
    size = per_site.agg(F.sum(F.size(drop) * 8 + 100)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        per_site = F.broadcast(per_site)
    joined = docs.drop("n_lines_removed").join(per_site, docs["source"].eqNullSafe(per_site[site]), "left")
    own = F.expr(f"filter({_LINES}, x -> NOT coalesce(array_contains({drop}, {_KEY}), false))")
    marked = joined.withColumn(kept, F.when(F.col(drop).isNotNull(), own))
    removed = F.coalesce(F.expr(f"size({_LINES}) - size({kept})"), F.lit(0))
    text = F.when(removed > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    return marked.withColumn("n_lines_removed", removed).withColumn("text", text).drop(site, drop, kept)


_LINES = r"split(text, '\n', -1)"
_KEY = "CASE WHEN trim(x) != '' THEN xxhash64(trim(x)) END"
