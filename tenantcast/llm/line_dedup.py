"""Removal of boilerplate lines that spread over many sites.

The spread of a line is the number of distinct sites that show it. HyperLogLog
sketches estimate it and merge while lines are aggregated, so a line on a third
of all pages costs no more than any other. Lines whose estimate lies near the
threshold are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tenantcast.session import new_work_dir

# Tasks that share the rows of one line.
SHARES = 16


def _code(line: Column) -> Column:
    """Sixteen bytes that stand for a line, white space at its ends aside."""
    return F.unhex(F.md5(F.trim(line)))


def spread_lines(df: DataFrame, text: str, site: str, min_sites: int, margin: float = 0.2, lg_k: int = 10) -> DataFrame:
    """Codes of the lines that occur on at least ``min_sites`` distinct sites.

    Estimates within ``margin`` of the threshold are replaced by exact counts.
    The sketch's standard error, about 1 / sqrt(2 ** lg_k), must lie well inside.
    """
    lines = (df.select(F.col(f"`{site}`").cast("string").alias("site"), F.explode(F.split(F.col(f"`{text}`"), "\n")).alias("line"))
             .filter((F.trim("line") != "") & F.col("site").isNotNull())
             .select(_code(F.col("line")).alias("line"), "site"))
    # A line seen fewer times than that can't have as many sites; most end here.
    frequent = lines.groupBy("line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_sites).select("line")
    # Rows of a very common line meet their sketch in SHARES tasks, which merge their sketches afterwards.
    shares = frequent.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))).repartition("line", "share")
    sketched = (lines.withColumn("share", F.spark_partition_id() % SHARES).join(shares, ["line", "share"], "left_semi").groupBy("line")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", lg_k)).alias("sites"))
                .filter(F.col("sites") >= min_sites * (1 - margin)))
    near = sketched.filter(F.col("sites") < min_sites * (1 + margin)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
             .filter(F.col("sites") >= min_sites))
    return sketched.filter(F.col("sites") >= min_sites * (1 + margin)).select("line").unionByName(exact.select("line"))


def remove_spread_lines(df: DataFrame, text: str = "text", site: str = "source", min_sites: int = 10,
                        max_removed: float = 0.5) -> DataFrame:
    """``df`` without the lines that occur on ``min_sites`` or more distinct sites.

    All rows and columns stay; only ``text`` changes. A text that would lose more
    than ``max_removed`` of its characters may be a document copied from site to
    site, with no frame around it. It loses only lines that frame other texts on
    ``min_sites`` sites, and stays whole if it has no others. Null texts stay
    null, rows without a site add no spread, blank lines are never counted, and
    line breaks around removed lines go with them.
    """
    boilerplate = spread_lines(df, text, site, min_sites)
    # What a text loses depends on the text alone, so it is found once for each
    # different text and joined back by the text's hash.
    key = F.struct(F.xxhash64(F.col(f"`{text}`")).alias("a"), F.hash(F.col(f"`{text}`")).alias("b"))
    found = (df.select(key.alias("text_key"), F.length(F.col(f"`{text}`")).alias("size"), F.col(f"`{site}`").cast("string").alias("site"),
                       F.posexplode(F.split(F.col(f"`{text}`"), "\n")).alias("place", "line"))
             .filter(F.trim("line") != "")
             .select("text_key", "size", "site", "place", (F.length("line") + 1).alias("n"), _code(F.col("line")).alias("line"))
             .join(boilerplate, "line", "left_semi"))
    # Few rows are left, and several steps read them.
    work = new_work_dir(df.sparkSession, "boilerplate")
    found.write.parquet(work)
    found = df.sparkSession.read.parquet(work)
    framed = F.greatest(F.col("size") - F.col("lost"), F.lit(0)) >= F.col("size") * (1 - max_removed)
    texts = (found.select("text_key", "size", "place", "n", "line").distinct().groupBy("text_key", "size")
             .agg(F.sum("n").alias("lost"), F.collect_set("line").alias("lost_lines"))
             .select("text_key", framed.alias("framed"), "lost_lines"))
    frames = (found.join(texts.filter("framed"), "text_key", "left_semi").filter(F.col("site").isNotNull())
              .select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites))
    copied = (texts.filter("not framed").select("text_key", "framed", F.explode("lost_lines").alias("line"))
              .join(frames, "line", "left_semi").groupBy("text_key", "framed").agg(F.collect_list("line").alias("lost_lines")))
    lost = texts.filter("framed").unionByName(copied)
    whole = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), key.alias("text_key"))
    joined = whole.join(lost, "text_key", "left")
    before = F.col("row").getField(text)
    after = F.array_join(F.filter(F.split(before, "\n"), lambda x: ~F.array_contains(F.col("lost_lines"), _code(x))), "\n")
    cleaned = joined.select("row", "framed", F.when(F.col("lost_lines").isNotNull(), after).alias("after"))
    enough = F.col("framed") | F.col("after").rlike(r"[^ \n]")
    return cleaned.select(*[F.when(enough, F.col("after")).otherwise(before).alias(c) if c == text
                            else F.col("row").getField(c).alias(c) for c in df.columns])
