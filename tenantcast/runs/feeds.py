"""Producing, publishing and reporting routed feeds.

For every (feed key, step) that has requests, the dataset is computed once
from the rows of all requesting tenants (a filter at the scan), rendered as
delimited lines and published per tenant. Steps run in order; a tenant whose
step fails or is empty skips its later steps, and its earlier files stay. An outcome row records what happened to each request and step.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantcast.operators.relational import checked_broadcast
from tenantcast.plans import feeds as layouts
from tenantcast.plans import subscriptions as reports
from tenantcast.runs.routing import ALL_TENANT_DATASETS
from tenantcast.sources.publish import publish_partitioned
from tenantcast.sources.tables import read_table, read_tenants

OUTCOME_SCHEMA = ("event_id bigint, record int, tenant_id bigint, export_key string, step int, "
                  "export_name string, destination string, status string, error string")
ALL_TENANTS = -1


def dataset_builders(spark: SparkSession, source_dir: str, as_of, provider: str,
                     cached: list | None = None) -> dict[str, Callable]:
    """Dataset name -> function of the vendor label and, for datasets by
    tenant, the tenants to read; without these it covers all tenants.

    The two monthly reports share one grouped computation, persisted on first
    use and appended to ``cached`` so the caller can release it.
    """
    def t(name, tenants=None):
        return read_table(spark, source_dir, name) if tenants is None else read_tenants(spark, source_dir, name, tenants)

    shared: dict[str, DataFrame] = {}

    def groups():
        if "groups" not in shared:
            shared["groups"] = reports.summary_groups(
                t("subscriptions"), t("providers"), t("payments"), as_of).persist()
            if cached is not None:
                cached.append(shared["groups"])
        return shared["groups"]

    return {
        "prospects_layout": lambda v, tenants=None: layouts.prospects_layout(t("prospects", tenants), as_of, v),
        "alt_prospects_layout": lambda v, tenants=None: layouts.alt_prospects_layout(t("prospects_alt", tenants), as_of, v),
        "vendor_customers_layout": lambda v, tenants=None: layouts.vendor_customers_layout(t("vendor_customers", tenants), as_of, v),
        "prospect_customer_crosswalk": lambda v, tenants=None: layouts.prospect_customer_crosswalk(
            t("prospect_customer_map", tenants), as_of, v),
        "campaign_customer_snapshot": lambda v, tenants=None: layouts.campaign_customer_snapshot(
            t("campaign_customers", tenants), as_of, v),
        "mailing_list_snapshot": lambda v, tenants=None: layouts.mailing_list_snapshot(t("mailing_list", tenants), as_of),
        "feature_signups_dump": lambda v: layouts.feature_signups_dump(t("feature_signups")),
        "subscriber_summary": lambda v: reports.subscriber_summary_from_groups(groups(), as_of),
        "referral_fee_summary": lambda v: reports.referral_fee_summary_from_groups(groups(), as_of),
        "subscriber_status": lambda v: reports.subscriber_status(t("subscriptions"), t("providers"), provider,
                                                                 as_of),
    }


def _run_key_steps(spark: SparkSession, steps: list, builders: dict, staging_root: str, index: int) -> list[tuple]:
    """Run one feed key's steps in order; a tenant's failure skips its later steps.

    Each step has its ``files``, ``(tenant_id, destination)``. Returns ``(key, step, tenant, status, error)`` rows.
    """
    outcomes, skip = [], set()
    for n, s in enumerate(steps):
        destinations = {f.tenant_id: f.destination for f in s.files}
        tenants = set(destinations)
        runnable = sorted((t for t in tenants if t not in skip), key=lambda t: (t is None, t or 0))
        statuses: list[tuple] = [(t, "SKIPPED", "an earlier step failed") for t in tenants if t in skip]
        staging = f"{staging_root}/key-{index:03d}-step-{n:03d}"
        try:
            if s.dataset not in builders:
                raise ValueError(f"no dataset is called {s.dataset}")
            if s.dataset in ALL_TENANT_DATASETS:
                data = builders[s.dataset](s.vendor.upper())
                target = next(iter(destinations.values()))
                done = publish_partitioned(spark, data.withColumn("__file", F.lit(ALL_TENANTS)), staging,
                                           lambda _: target, key="__file", columns=data.columns)
                status = "SUCCESS" if done else "EMPTY"
                statuses += [(t, status, None if done else "the tenant has no rows") for t in runnable]
            else:
                data = builders[s.dataset](s.vendor.upper(), runnable)
                done = {p.tenant_id for p in publish_partitioned(spark, data, staging, lambda t: destinations[t])}
                statuses += [(t, "SUCCESS" if t in done else "EMPTY",
                              None if t in done else "the tenant has no rows") for t in runnable]
        except Exception as error:  # the whole step failed for every tenant in it
            statuses += [(t, "ERROR", str(error)) for t in runnable]
        skip |= {t for t, status, _ in statuses if status != "SUCCESS"}
        outcomes += [(s.export_key, s.step, *status) for status in statuses]
    return outcomes


def feed_group(spark: SparkSession, source_dir: str, routed: DataFrame, as_of, staging_root: str,
                 provider: str = "Quarry Data Services", parallel_keys: int = 4) -> DataFrame:
    """Produce and publish every routed feed; return one outcome row per
    request and step: SUCCESS, EMPTY, ERROR, SKIPPED, UNKNOWN_KEY or UNKNOWN_EVENT.

    Different feed keys are independent and run as concurrent Spark jobs
    (``parallel_keys`` at a time); the steps of one key run in order. The
    routed requests are read twice, however many steps there are: for the
    files that are due and for the outcomes. Callers usually persist them.
    """
    cached: list[DataFrame] = []
    builders = dataset_builders(spark, source_dir, as_of, provider, cached)
    columns = ["event_id", "record", "tenant_id", "export_key", "step", "export_name", "destination"]
    unrouted = routed.filter(F.col("route_status").isNotNull()).select(
        *columns,
        F.when((F.col("route_status") == "ERROR") & (F.col("step") > 1), F.lit("SKIPPED"))
         .otherwise(F.col("route_status")).alias("status"),
        F.when(F.col("route_status") == "UNKNOWN_KEY",
               F.concat(F.lit("the catalog has no key "), F.coalesce("export_key", F.lit("null"))))
         .when(F.col("route_status") == "ERROR", F.lit("no tenant in request"))
         .cast("string").alias("error"))
    todo = routed.filter(F.col("route_status").isNull())
    # The files that are due: one row per catalog entry in use and tenant.
    entry = ["export_key", "step", "export_name", "vendor", "dataset"]
    due = (todo.groupBy(*entry, "tenant_id").agg(F.first("destination").alias("destination"))
           .groupBy(*entry).agg(F.collect_list(F.struct("tenant_id", "destination")).alias("files")).collect())
    by_key: dict[str, list] = {}
    for s in sorted(due, key=lambda s: (s.export_key, s.step)):
        by_key.setdefault(s.export_key, []).append(s)
    with ThreadPoolExecutor(max_workers=max(1, parallel_keys)) as pool:
        futures = [pool.submit(_run_key_steps, spark, key_steps, builders, staging_root, i)
                   for i, key_steps in enumerate(by_key.values())]
        outcomes = [outcome for future in futures for outcome in future.result()]
    for frame in cached:
        frame.unpersist()
    found = checked_broadcast(spark.createDataFrame(
        outcomes, "of_key string, of_step int, of_tenant bigint, status string, error string"))
    run = todo.join(found, (F.col("export_key") == F.col("of_key")) & (F.col("step") == F.col("of_step"))
                    & F.col("tenant_id").eqNullSafe(F.col("of_tenant")))
    return unrouted.unionByName(run.select(*columns, "status", "error"))


def feed_row_counts(spark: SparkSession, source_dir: str, catalog: DataFrame, as_of,
                      provider: str = "Quarry Data Services") -> DataFrame:
    """Rows each tenant-scoped feed would publish per tenant for the run:
    ``(export_key, step, export_name, dataset, tenant_id, rows)``.

    A pre-publish manifest: tenants absent here would get an empty feed.
    Each dataset is counted with a map-side combined aggregate per tenant.
    """
    builders = dataset_builders(spark, source_dir, as_of, provider)
    entries = (catalog.dropDuplicates(["export_key", "step"])
               .filter(~F.col("dataset").isin(*sorted(ALL_TENANT_DATASETS)))
               .select("export_key", "step", "export_name", "vendor", "dataset")
               .orderBy("export_key", "step").collect())
    unknown = sorted({e.dataset for e in entries if e.dataset not in builders})
    if unknown:
        raise ValueError(f"the catalog names unknown datasets: {', '.join(unknown)}")
    parts = [builders[e.dataset](e.vendor.upper()).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(e.export_key).alias("export_key"), F.lit(e.step).alias("step"),
                     F.lit(e.export_name).alias("export_name"), F.lit(e.dataset).alias("dataset"),
                     "tenant_id", "rows")
             for e in entries]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
