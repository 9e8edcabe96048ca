"""Session settings and shared storage locations.

Jobs receive the caller's SparkSession. They only set runtime SQL options
that their semantics or speed depend on (UTC wall-clock dates, adaptive execution,
the size of generated methods); cluster sizing stays with the caller.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime options the jobs rely on. Dates are UTC calendar dates, and
# adaptive execution turns small runtime-measured join sides into
# broadcasts, coalesces tiny shuffle partitions and splits skewed ones
# (one tenant may hold a large share of every table). HotSpot never compiles
# methods above 8000 bytes, and the wide layouts would give such methods and
# run interpreted, so Spark has to generate smaller ones.
RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs depend on and return the session."""
    for key, value in RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, state tables and staged files.

    Every executor must reach it. It is ``spark.checkpoint.dir`` where the
    session names one, else a folder in the session's warehouse, which the
    cluster shares too.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (value or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tenantcast-work").rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder as the RDD checkpoint folder if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
