"""Campaign customers over time: the versioned flag history and the current state.

Both are defined load by load but computed in bulk: rows are first reduced
to one state per (tenant, customer, load), so per-customer windows only ever
see one row per load the customer appears in. Both can also be kept as tables that
take in loads as they come, in any order and more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from tenantcast.schemas import ADDRESS, CAMPAIGN_FLAGS, NAME

TS = "load_date_time"
KEY = ["tenant_id", "customer_key"]
HISTORY_COLUMNS = KEY + ["valid_from", "valid_to", "is_current"] + CAMPAIGN_FLAGS
CURRENT_ATTRIBUTES = (["master_person_id"] + NAME + ADDRESS + ["email", "phone_number"]
                      + CAMPAIGN_FLAGS + ["vendor_person_id"])


def load_states(campaign: DataFrame) -> DataFrame:
    """One row per (tenant, customer, load) with each flag's largest non-null value.

    Taking a maximum is idempotent, so merging the same rows again, or rows
    of a load that arrive late, yields the same state.
    """
    return (campaign.groupBy(*KEY, TS)
            .agg(*[F.max(f).alias(f) for f in CAMPAIGN_FLAGS]))


def versions_from_states(states: DataFrame) -> DataFrame:
    """Turn per-load states into versions: a version starts at a customer's first
    load and wherever its state differs from its previous load (null equals null).
    ``load_times`` has all loads of a version, so that the states can be had again."""
    by_customer = Window.partitionBy(*KEY).orderBy(TS)
    same = reduce(lambda a, b: a & b,
                  [F.col(f).eqNullSafe(F.lag(f).over(by_customer)) for f in CAMPAIGN_FLAGS])
    first = F.lag(TS).over(by_customer).isNull()
    start = F.last(F.when(first | ~same, F.col(TS)), ignorenulls=True).over(by_customer)
    versions = (states.withColumn("valid_from", start).groupBy(*KEY, "valid_from", *CAMPAIGN_FLAGS)
                .agg(F.sort_array(F.collect_list(TS)).alias("load_times")))
    next_start = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from"))
    return versions.select(*KEY, "valid_from", next_start.alias("valid_to"), next_start.isNull().alias("is_current"),
                           *CAMPAIGN_FLAGS, "load_times")


def campaign_customer_history(campaign: DataFrame) -> DataFrame:
    """Versioned history of each campaign customer's flags across all loads."""
    return versions_from_states(load_states(campaign)).select(*HISTORY_COLUMNS)


HISTORY_SCHEMA = ("tenant_id bigint, customer_key string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
                  + ", ".join(f"{f} int" for f in CAMPAIGN_FLAGS) + ", load_times array<timestamp_ntz>")


def merge_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge load rows into stored versions.

    The versions are taken apart into the state at each load, so a late load
    falls into its time order and merging the same rows twice changes nothing.
    """
    known = history.select(*KEY, F.explode("load_times").alias(TS), *CAMPAIGN_FLAGS)
    return versions_from_states(load_states(known.unionByName(rows.select(*KEY, TS, *CAMPAIGN_FLAGS))))


CURRENT_COLUMNS = (["customer_key", "tenant_id"] + CURRENT_ATTRIBUTES
                   + ["last_load_date_time", "loads"])


def current_campaign_customers(campaign: DataFrame) -> DataFrame:
    """Current state of every campaign customer: the attributes of one of its rows
    at its latest load, that load time and the number of loads it appears in."""
    per_load = (campaign.groupBy(*KEY, TS)
                .agg(F.first(F.struct(*CURRENT_ATTRIBUTES)).alias("row")))
    latest = (per_load.groupBy(*KEY)
              .agg(F.max_by("row", TS).alias("row"), F.max(TS).alias("last_load_date_time"),
                   F.count(F.lit(1)).alias("loads")))
    return latest.select("customer_key", "tenant_id", "row.*", "last_load_date_time", "loads")


def upsert_current(current: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Upsert load rows into a current-state table that carries ``load_times``.

    The newest load wins whatever the arrival order, and applying the same
    load twice changes nothing because load times are kept as a set.
    """
    incoming = (load_rows.groupBy(*KEY, TS)
                .agg(F.first(F.struct(*CURRENT_ATTRIBUTES)).alias("row"))
                .groupBy(*KEY)
                .agg(F.max_by("row", TS).alias("row"), F.max(TS).alias("last_load_date_time"),
                     F.collect_set(TS).alias("load_times")))
    stored = current.select(*KEY, F.struct(*CURRENT_ATTRIBUTES).alias("row"),
                            "last_load_date_time", "load_times")
    merged = (stored.unionByName(incoming).groupBy(*KEY)
              .agg(F.max_by("row", "last_load_date_time").alias("row"),
                   F.max("last_load_date_time").alias("last_load_date_time"),
                   F.array_distinct(F.flatten(F.collect_list("load_times"))).alias("load_times")))
    return merged.select("customer_key", "tenant_id", "row.*", "last_load_date_time",
                         F.size("load_times").cast("bigint").alias("loads"), "load_times")


CURRENT_SCHEMA = (", ".join(f"{c} {'bigint' if c == 'tenant_id' else 'int' if c in CAMPAIGN_FLAGS else 'string'}" for c in CURRENT_COLUMNS[:-2])
                  + f", last_{TS} timestamp_ntz, loads bigint, load_times array<timestamp_ntz>")
