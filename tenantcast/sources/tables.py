"""Reading the landed tables.

Each table is stored as Parquet under a root folder given by the caller,
one ``<name>.parquet`` entry per table. Only the columns a job selects are
read, and its filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantcast.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def read_tenants(spark: SparkSession, root: str, name: str, tenants) -> DataFrame:
    """Read only the requested tenants' rows of a landed table.

    When the table is stored partitioned by ``tenant_id`` the predicate
    prunes whole tenant folders; otherwise it is pushed to the Parquet scan.
    """
    ids = sorted({int(t) for t in tenants})
    return read_table(spark, root, name).filter(F.col("tenant_id").isin(ids))


def table_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the landed tables below ``root``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    listed = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in listed]
    return sorted(n.removesuffix(".parquet") for n in names if n.endswith(".parquet"))
