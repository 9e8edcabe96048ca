"""Jobs for trigger-driven feed runs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.jobs import DEFAULT_AS_OF, DEFAULT_PROVIDER
from tenantcast.plans import loads
from tenantcast.runs.declared import run_declared
from tenantcast.runs.feeds import feed_group
from tenantcast.runs.feeds import feed_row_counts as row_counts
from tenantcast.runs.requests import serve_requests
from tenantcast.runs.routing import route_requests as route
from tenantcast.runs.triggers import decode_triggers as decode
from tenantcast.session import new_work_dir
from tenantcast.sources.tables import read_table


def decode_triggers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trigger events decoded into feed requests (tenant and feed key per record)."""
    return decode(read_table(spark, source_dir, "trigger_events"))


def route_requests(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests expanded through the feed catalog into ordered feeds with destinations."""
    return route(decode_triggers(spark, source_dir), read_table(spark, source_dir, "export_catalog"), as_of)


def feed_outcomes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                    output_root: str | None = None) -> DataFrame:
    """Run every requested feed once for all its tenants, publish the files
    under ``output_root`` and return the outcome of each request and step."""
    root = output_root or new_work_dir(spark, "feeds")
    routed = route(decode_triggers(spark, source_dir).dropDuplicates(["tenant_id", "export_key", "event_id", "record"]),
                   read_table(spark, source_dir, "export_catalog"), as_of)
    routed = routed.withColumn("destination", _rooted(root)).persist()
    outcomes = feed_group(spark, source_dir, routed, as_of, f"{root}/_staging")
    outcomes.write.mode("overwrite").parquet(f"{root}/_outcomes")
    routed.unpersist()
    return spark.read.parquet(f"{root}/_outcomes")


def request_outcomes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, provider: str = DEFAULT_PROVIDER,
                     catalog=None, output_root: str | None = None) -> DataFrame:
    """Run everything that the trigger events request, publish the files and
    return an outcome per request and step, stored in ``<output_root>/_outcomes``."""
    root = output_root or new_work_dir(spark, "requests")
    requests = decode_triggers(spark, source_dir).withColumnRenamed("export_key", "request_key").withColumn(
        "run_at", RunClock.of(as_of).as_of_lit())
    outcomes = serve_requests(spark, source_dir, requests, root, provider, catalog)
    outcomes.drop("run_at").write.mode("overwrite").parquet(f"{root}/_outcomes")
    return spark.read.parquet(f"{root}/_outcomes")


def _rooted(root: str):
    return F.when(F.col("destination").isNotNull(), F.concat(F.lit(root + "/"), F.col("destination")))


def feed_row_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows each tenant-scoped feed in the catalog would publish per tenant."""
    return row_counts(spark, source_dir, read_table(spark, source_dir, "export_catalog"), as_of)


def undelivered_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign and mailing-list loads that no request delivered on their day."""
    feeds = {name: read_table(spark, source_dir, name) for name in ("campaign_customers", "mailing_list")}
    return loads.undelivered_loads(feeds, decode_triggers(spark, source_dir))


# Datasets declared by default; the last one names a table that doesn't exist,
# which shows up as its outcome.
DECLARATIONS = [
    ("welcome_contacts", "SELECT tenant_id, customer_key, email FROM campaign_customers "
                         "WHERE cm_welcome = 1 AND CAST(load_date_time AS DATE) = :date"),
    ("open_signups", "SELECT tenant_id, feature_name, active_start_date FROM feature_signups "
                     "WHERE deleted_date IS NULL AND active_start_date <= :month_end"),
    ("broken", "SELECT tenant_id FROM missing_table"),
]


def declared_sql_datasets(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, declarations=None,
                          output_root: str | None = None) -> DataFrame:
    """Produce and publish datasets from declarations, ``(name, SELECT statement)``, alone."""
    return run_declared(spark, source_dir, DECLARATIONS if declarations is None else declarations, as_of,
                        output_root or new_work_dir(spark, "declared-datasets"))
