"""Removing boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.tables import written
from batchlens.session import sized_broadcast

SKETCH_BITS = 10  # HyperLogLog with 1,024 registers: a relative standard error of about 3 %
SKETCH_ERROR = 0.032
LONG_LINE_WORDS = 50


def _lines(texts: DataFrame, min_chars: int, min_sites: int, min_sites_long: int) -> DataFrame:
    """Every line of at least ``min_chars`` characters: its row, position, site and hash,
    and ``needed``, the number of sites that make it boilerplate."""
    split = texts.select("row", "site", F.posexplode(F.split("content", "\n")).alias("position", "line"))
    line = F.trim("line")
    is_long = F.regexp_count(line, F.lit(r"\S+")) > LONG_LINE_WORDS
    needed = F.when(is_long, min_sites_long).otherwise(min_sites)
    return split.where(F.length(line) >= min_chars).withColumns({"needed": needed, "line": F.xxhash64(line)})


def spread_lines(lines: DataFrame) -> DataFrame:
    """Hashes of lines found on at least ``needed`` distinct sites, with their first place.

    Each line's sites go into a HyperLogLog sketch; sketches merge as they are aggregated,
    so a line on every page of a hot site costs one small row per task. Lines whose
    estimate lies within three standard errors of the threshold are counted exactly.
    """
    sketched = lines.groupBy("line", "needed").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
        F.min(F.struct("row", "position")).alias("first"),
    )
    needed = F.col("needed")
    margin = F.greatest(F.lit(1.0), 3 * SKETCH_ERROR * needed)
    candidates = written(sketched.where(F.col("sites") >= needed - margin), "line-spread")
    close = candidates.where(F.col("sites") <= needed + margin).select("line")
    counted = (
        lines.join(sized_broadcast(close), "line")
        .groupBy("line", "needed")
        .agg(F.count_distinct("site").alias("exact"))
        .where(F.col("exact") >= needed)
    )
    sure = candidates.where(F.col("sites") > needed + margin)
    return sure.select("line", "first").union(candidates.join(counted, "line", "left_semi").select("line", "first"))


def remove_spread_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    min_sites: int = 10,
    min_chars: int = 12,
    min_sites_long: int = 3,
) -> DataFrame:
    """All rows and columns of ``docs`` with boilerplate lines cut out of the text, and ``n_removed``.

    A line (compared without spaces around it) is boilerplate if it stands on at least
    ``min_sites`` distinct sites. Over 50 words do not recur by chance, so a line that long
    is boilerplate from ``min_sites_long`` sites on. Its first place, by id and position,
    keeps it, so nothing vanishes from the corpus; every other copy goes. Lines under
    ``min_chars`` characters stay, as short ones recur by chance. A NULL text stays NULL, a text may become empty,
    rows without a site share one, and equal rows are edited alike.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    row = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash"))
    slim = docs.select(
        row.alias("row"), F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("site"), text.alias("content")
    )
    lines = _lines(slim, min_chars, min_sites, min_sites_long)
    spread = written(spread_lines(lines), "boilerplate")
    cut = (
        lines.join(sized_broadcast(spread), "line")
        .where(F.struct("row", "position") != F.col("first"))
        .groupBy(F.col("row.id").alias("cut_id"), F.col("row.hash").alias("cut_hash"))
        .agg(F.collect_set("position").alias("cut"))
    )
    others = F.struct(*(F.col(c) for c in docs.columns if c != text_column))
    packed = docs.select(others.alias("doc"), F.col(text_column).alias("content"), row.alias("row"))
    joined = packed.join(
        cut, F.col("row.id").eqNullSafe(F.col("cut_id")) & (F.col("row.hash") == F.col("cut_hash")), "left"
    ).withColumn("lines", F.when(F.col("cut").isNotNull(), F.split("content", "\n")))
    # array_except looks positions up in a hash set, so that long texts take linear time.
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    kept = F.transform(positions, lambda i: F.get(F.col("lines"), i))
    edited = F.when(F.col("cut").isNull(), F.col("content")).otherwise(F.array_join(kept, "\n"))
    columns = [edited.alias(c) if c == text_column else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return joined.select(*columns, F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).alias("n_removed"))
