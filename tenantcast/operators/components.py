"""Connected components of a large undirected graph with DataFrame operators.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) needs O(log^2 n) rounds however
long the chains are, and each round is a handful of joins and hash
aggregates, so no component is ever gathered in one task or on the driver.
A vertex is labelled with the smallest vertex of its component. Lineage is
cut after every round with a reliable checkpoint in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tenantcast.session import ensure_checkpoint_dir


def _edge(src, dst) -> Column:
    return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))


# Between steps every edge is kept once and leads from its larger to its smaller vertex.

def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every vertex to the smallest vertex around it."""
    both = edges.select(F.inline(F.array(_edge("src", "dst"), _edge("dst", "src"))))
    low = both.groupBy("src").agg(F.min("dst").alias("m"))
    return (both.join(low, "src").filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("m", "src").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of these."""
    low = edges.groupBy("src").agg(F.min("dst").alias("m"))
    return (edges.join(low, "src").select(F.inline(F.array(_edge("src", "m"), _edge("dst", "m"))))
            .filter(F.col("src") != F.col("dst")).distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether every vertex with an edge to a smaller one has just that edge, and
    it ends at a vertex without any. Edges then lead straight to the component's
    smallest vertex."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("v"), F.lit(1).alias("leaves"), F.lit(0).alias("enters")),
        F.struct(F.col("dst").alias("v"), F.lit(0).alias("leaves"), F.lit(1).alias("enters")))))
    return (ends.groupBy("v").agg(F.sum("leaves").alias("leaves"), F.max("enters").alias("enters"))
            .filter((F.col("leaves") > 0) & (F.col("leaves") + F.col("enters") > 1)).isEmpty())


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint reliably, computing ``df`` once (an eager checkpoint of an
    uncached input would compute it twice: to count and to write)."""
    cached = df.persist()
    saved = cached.checkpoint()
    cached.unpersist()
    return saved


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has one column ``v``; ``edges`` has ``src`` and ``dst`` of the
    same type (both directions need not be present). Returns ``(v, component)``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _materialize(edges.filter(F.col("src") != F.col("dst"))
                           .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    while not _settled(current):
        current = _materialize(_small_star(_large_star(current)))
    # After convergence every non-root vertex has one edge to its root.
    labels = current.groupBy("src").agg(F.min("dst").alias("component"))
    return (vertices.select("v").distinct()
            .join(labels.withColumnRenamed("src", "v"), "v", "left")
            .select("v", F.least(F.coalesce("component", "v"), F.col("v")).alias("component")))
