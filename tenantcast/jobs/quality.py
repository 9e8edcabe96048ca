"""Validation jobs that quarantine rows the feeds and reports would mishandle.

Failing rows go to a quarantine table and, for prospects, passing rows to a
clean table, both under a caller-given folder (by default a fresh folder in
the cluster's shared folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantcast.plans import quality, subscriptions
from tenantcast.session import new_work_dir
from tenantcast.sources.tables import read_table


def validate_vendor_prospects(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write failing rows with a list of their failed checks to ``<output_dir>/quarantine`` and
    passing rows, unchanged, to ``<output_dir>/clean``; return a row per failed check."""
    out = output_dir or new_work_dir(spark, "validate_vendor_prospects")
    checked = quality.failed_checks(read_table(spark, source_dir, "prospects"))
    passes = F.size("failed_checks") == 0
    checked.filter(~passes).write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.filter(passes).drop("failed_checks").write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine").select(
        "tenant_id", "prospect_key", "data_load_date", F.explode("failed_checks").alias("check"))


def validate_subscriptions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write subscription check failures to ``<output_dir>/quarantine`` and return them."""
    out = output_dir or new_work_dir(spark, "validate_subscriptions")
    failures = subscriptions.subscription_checks(read_table(spark, source_dir, "subscriptions"),
                                                 read_table(spark, source_dir, "providers"))
    failures.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")
