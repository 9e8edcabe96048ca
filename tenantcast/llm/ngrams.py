"""Hashed byte n-grams of whole texts, and bounded labelled samples to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

# Letters in lower case; digits, marks and white space all become a space.
# Bytes above 127 belong to letters of other alphabets and stay.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def fold(data: np.ndarray) -> np.ndarray:
    return _FOLD[data]


def buckets(folded: np.ndarray, offsets: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Bucket of the n-gram that begins at each byte; 0 where it would leave its text."""
    out = np.zeros(len(folded), np.uint32)
    size = len(folded) - n + 1
    if size <= 0:
        return out
    code = folded[:size].astype(np.uint32)
    for k in range(1, n):
        code *= np.uint32(0x01000193)
        code += folded[k:size + k]
    code *= np.uint32(0x9E3779B1)
    code >>= np.uint32(32 - bits)
    out[:size] = np.maximum(code, 1)
    for k in range(1, n):
        crossing = offsets[1:] - k
        out[crossing[crossing >= 0]] = 0
    return out


def labelled_sample(df: DataFrame, text: str, label: str, rows: int) -> DataFrame:
    """At most ``rows`` different (text, label) rows, chosen evenly by their hash.

    Rows without text or label are left out. The choice depends on content
    only, so it is the same for any partitioning. The threshold is found from
    hashes alone; texts travel only for the rows chosen.
    """
    hashed = (df.select(F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").alias("label")).dropna()
              .withColumn("hash", F.xxhash64("text", "label")))
    lowest = hashed.select("hash").distinct().orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    return hashed.filter(F.col("hash") <= F.lit(lowest)).dropDuplicates(["hash"]).select("text", "label")


def balanced_sample(df: DataFrame, text: str, label: str, rows: int) -> list[tuple[str, str]]:
    """At most ``rows`` different (text, label) rows, with an equal share for every label.

    What rare labels leave of their share goes to the others. Rows are chosen by
    lowest hash, so the choice is the same for any partitioning. Only if there
    are more labels than ``rows``, the rarest get none.
    """
    hashed = (df.select(F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").cast("string").alias("label")).dropna()
              .withColumn("hash", F.xxhash64("text", "label")))
    sizes = (hashed.select("label", "hash").distinct().groupBy("label").agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "label").limit(rows).collect())
    shares, left = [], rows
    for i, (name, n) in enumerate(reversed(sizes)):
        share = min(n, left // (len(sizes) - i))
        left -= share
        # Hashes are spread evenly, so the lowest ones lie under this bound; few others do.
        part = min((share + 6 * share ** 0.5 + 10) / n, 1)
        shares.append((name, share, min(int(part * 2 ** 64) - 2 ** 63, 2 ** 63 - 1)))
    if not shares:
        return []
    bounds = df.sparkSession.createDataFrame(shares, "label string, share long, highest long")
    near = hashed.join(F.broadcast(bounds), "label").filter(F.col("hash") <= F.col("highest")).dropDuplicates(["label", "hash"])
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    chosen = near.withColumn("place", place).filter(F.col("place") <= F.col("share")).select("text", "label", "hash").collect()
    return [(r["text"], r["label"]) for r in sorted(chosen, key=lambda r: r["hash"])]
