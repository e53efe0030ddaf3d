"""Removal of boilerplate lines, found by the number of sites that carry them.

A line that stands on many sites (licence lines, headers, syndicated
passages) says nothing about a document. Short lines also meet by chance,
so they need more sites than long ones. HyperLogLog sketches of the
sites per line merge in the aggregation, so a line on a third of all
documents costs one sketch per task; only lines whose estimate lies near
the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapcount.llm.common import small_side, stored

LG_CONFIG = 9
# Relative standard error of an estimate with 2**LG_CONFIG registers.
ERROR = 1.04 / 2 ** (LG_CONFIG / 2)
# A line of more words is no chance repeat: two sites are enough.
LONG_WORDS = 50
LONG_SITES = 2


def line_key(line: Column) -> Column:
    """128 bits that stand for a line without the blanks around it."""
    trimmed = F.trim(line)
    return F.struct(F.xxhash64(trimmed).alias("a"), F.xxhash64(F.lit(1), trimmed).alias("b"))


def is_long(line: Column) -> Column:
    """Whether a line has more than ``LONG_WORDS`` words."""
    # Most lines are too short to hold so many, so their words are not counted.
    return (F.length(line) > 2 * LONG_WORDS) & (F.regexp_count(line, F.lit(r"\S+")) > LONG_WORDS)


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, version, site, place, key, long`` of every line that is not blank.

    ``version`` tells texts of one doc_id apart; ``place`` counts all lines from 0.
    """
    # The text is hashed in a step of its own: beside the explode it would be hashed for each line.
    return (
        docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("source").alias("site"), "text")
        .select("doc_id", "version", "site", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .where(F.trim("line") != "")
        .select("doc_id", "version", "site", "place", line_key(F.col("line")).alias("key"), is_long(F.col("line")).alias("long"))
    )


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on enough distinct sites: ``key, first_doc, n_sites``.

    Long lines need ``LONG_SITES`` of them, others ``min_sites``.
    ``n_sites`` is exact near the threshold and an estimate above it.
    Lines of documents without a site count for no site.
    """
    needed = F.when(F.col("long"), min(LONG_SITES, min_sites)).otherwise(min_sites)
    spread = stored(
        lines.groupBy("key")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_CONFIG))).alias("n_sites"), F.min("doc_id").alias("first_doc"), F.max("long").alias("long"))
        .where(F.col("n_sites") >= needed * (1 - 4 * ERROR) - 0.5),
        "line-spread",
    )
    near = F.col("n_sites") <= needed * (1 + 4 * ERROR) + 0.5
    exact = (
        lines.join(small_side(spread.where(near).select("key")), "key", "left_semi")
        .groupBy("key", "site").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key").agg(F.count("site").alias("n_sites"))
    )
    columns = ["key", "first_doc", "n_sites", "long"]
    checked = spread.where(near).drop("n_sites").join(exact, "key").select(*columns)
    return spread.where(~near).select(*columns).union(checked).where(F.col("n_sites") >= needed).drop("long")


def remove_widespread_lines(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """Drop lines that stand on ``min_sites`` sites, but for one document each.

    Two sites are enough for lines of more than 50 words.
    ``docs`` has ``doc_id, text, source``; all columns are kept and
    ``n_lines_removed`` is added, or replaced. The document with the smallest id keeps
    the line, so nothing vanishes from the corpus. All other lines stay as
    they are, in order. Null text stays null with nothing removed; an empty
    table gives an empty result; rows that repeat a doc_id count as one
    document. A document whose every line goes is left with empty text.
    """
    lines = document_lines(docs)
    common = stored(widespread_lines(lines, min_sites), "widespread-lines")
    hits = stored(
        lines.join(small_side(common.select("key", "first_doc")), "key")
        .where(F.col("doc_id") != F.col("first_doc"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("place").alias("drop")),
        "line-hits",
    )
    # The document stays one column until the end, so its columns' names cannot clash.
    same_text = (F.col("doc.doc_id") == F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("version"))
    found = docs.select(F.struct("*").alias("doc")).join(small_side(hits), same_text, "left")

    def left_over(pieces: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "drop")
        return F.array_join(F.transform(places, lambda place: F.get(pieces, place)), "\n")

    # The lines are bound to a variable, as they would be split again for each place otherwise.
    kept = F.when(F.col("drop").isNotNull(), F.transform(F.array(F.split("doc.text", "\n")), left_over)[0])
    columns = {name: F.col("doc").getField(name) for name in docs.columns}
    columns["text"] = F.coalesce(kept, columns["text"])
    columns["n_lines_removed"] = F.when(F.col("drop").isNotNull(), F.size("drop")).otherwise(0)
    return found.select(*(column.alias(name) for name, column in columns.items()))
