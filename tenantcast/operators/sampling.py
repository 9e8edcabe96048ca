"""Fixed-size uniform sampling per group without collecting any group.

Each row gets a seeded uniform draw; a group's sample is its ``k`` smallest
draws, which makes every subset of size ``min(k, n)`` equally likely. To keep
groups out of a single sort, rows are first thinned to those whose draw is
below a per-group threshold that keeps about ``k`` plus a safety margin, and
only those candidates are ranked. A group that keeps fewer than
``min(k, n)`` candidates (vanishingly rare) takes all its rows instead, so
the result is always exact. The input is scanned twice: once for group sizes
and once for candidates (a third, pruned pass only for short groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def sample_per_group(df: DataFrame, by: Sequence[str], k: int, seed: int,
                     margin: float | None = None, row_id: Sequence[Column] | None = None) -> DataFrame:
    """``min(k, n)`` uniformly chosen rows of each group of ``by``.

    ``margin`` is how many candidates beyond ``k`` a group is expected to
    keep (default ``10 + 4 * sqrt(k)``, about four standard deviations).
    ``row_id`` tells equal rows apart, such as their place in a stored table;
    without it, copies of a row are drawn together or not at all.
    """
    by = list(by)
    # The draw comes from the seed and the row's identity or content, so partitioning doesn't matter.
    content = F.xxhash64(F.lit(seed), *(row_id or [F.col(f"`{c}`") for c in df.columns]))
    scored = df.withColumn("__draw", F.xxhash64(content, F.lit(seed)) / F.lit(2.0 ** 64) + 0.5)
    sizes = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    extra = 10.0 + 4.0 * float(k) ** 0.5 if margin is None else float(margin)
    keep = F.lit(max(float(k) + extra, 1.0))
    threshold = sizes.withColumn("__t", F.least(F.lit(1.0), keep / F.col("__n")))
    candidates = (scored.join(threshold, by).filter(F.col("__draw") < F.col("__t"))
                  .drop("__t").persist())
    short = (threshold.join(candidates.groupBy(*by).agg(F.count(F.lit(1)).alias("__kept")), by, "left")
             .filter(F.coalesce("__kept", F.lit(0)) < F.least(F.lit(k), F.col("__n")))
             .select(*by))
    if not short.isEmpty():
        # Groups that came up short take every row; the others keep their candidates.
        candidates = (candidates.join(short, by, "left_anti")
                      .unionByName(scored.join(short, by, "left_semi")
                                   .join(sizes, by).select(*candidates.columns)))
    ranked = candidates.withColumn(
        "__rank", F.row_number().over(Window.partitionBy(*by).orderBy("__draw")))
    return ranked.filter(F.col("__rank") <= k).drop("__draw", "__n", "__rank")
