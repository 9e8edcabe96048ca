"""Jobs over the campaign and mailing-list load feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantcast.jobs import DEFAULT_AS_OF
from tenantcast.plans import campaign, loads
from tenantcast.session import new_work_dir
from tenantcast.sources.keyed_table import KeyedTable
from tenantcast.sources.tables import read_table


def _feeds(spark, source_dir):
    return {"campaign_customers": read_table(spark, source_dir, "campaign_customers"),
            "mailing_list": read_table(spark, source_dir, "mailing_list")}


def latest_load_times(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each tenant's latest campaign and mailing-list load of the run day and its size."""
    return loads.latest_load_times(_feeds(spark, source_dir), as_of)


def tenant_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source, tenant and day: batches, rows, first and last load and the last load's size."""
    return loads.tenant_load_audit(_feeds(spark, source_dir))


def stale_tenants(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenants with no campaign or mailing-list load on the run day, whose daily feed would be empty."""
    return loads.stale_tenants(_feeds(spark, source_dir), as_of)


def mailing_list_changes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """List members added or removed between each tenant's previous load and today's latest load."""
    return loads.mailing_list_changes(read_table(spark, source_dir, "mailing_list"), as_of)


def mailing_list_sizes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct members and published name of each list in the tenant's latest load today."""
    return loads.mailing_list_sizes(read_table(spark, source_dir, "mailing_list"), as_of)


def campaign_flag_changes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Campaign flags that changed for a customer between the previous and today's latest load."""
    return loads.campaign_flag_changes(read_table(spark, source_dir, "campaign_customers"), as_of)


def merge_campaign_history(spark: SparkSession, loads: DataFrame, table_dir: str) -> DataFrame:
    """Merge load rows into the history table at ``table_dir`` and return its versions."""
    table = KeyedTable(spark, table_dir, campaign.HISTORY_SCHEMA, campaign.KEY)
    table.merge(loads, campaign.merge_history)
    return table.read().select(*campaign.HISTORY_COLUMNS)


def campaign_customer_history(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Versioned history of each campaign customer's flags across all loads, merged into a
    table keyed by tenant and customer. Without ``table_dir`` the table is new."""
    return merge_campaign_history(spark, read_table(spark, source_dir, "campaign_customers"),
                                  table_dir or new_work_dir(spark, "campaign_history"))


def current_campaign_customers(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current state of every campaign customer as of its latest load, upserted into a
    table keyed by tenant and customer. Without ``table_dir`` the table is new."""
    table = KeyedTable(spark, table_dir or new_work_dir(spark, "current_campaign_customers"), campaign.CURRENT_SCHEMA, campaign.KEY)
    table.merge(read_table(spark, source_dir, "campaign_customers"), campaign.upsert_current)
    return table.read().select(*campaign.CURRENT_COLUMNS)


def load_release_check(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Judge each campaign and mailing-list load by its usual size.

    All rows of SMALL and LARGE loads go to ``<output_dir>/quarantine/<table>``, those of other
    loads, unchanged, to ``<output_dir>/released/<table>``.
    """
    out, feeds = output_dir or new_work_dir(spark, "load_release"), _feeds(spark, source_dir)
    loads.load_verdicts(feeds).write.mode("overwrite").parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    held = verdicts.filter(F.col("verdict").isin("SMALL", "LARGE"))
    for name, rows in feeds.items():
        of_table = held.filter(F.col("source_table") == name).select("tenant_id", "load_date_time")
        for folder, kind in (("quarantine", "left_semi"), ("released", "left_anti")):
            rows.join(of_table, ["tenant_id", "load_date_time"], kind).select(*rows.columns).write.mode("overwrite").parquet(f"{out}/{folder}/{name}")
    return verdicts
