"""Cross-table checks and summaries over the vendor prospect and customer feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.functions.expressions import year_month


def prospects_not_customers(prospects: DataFrame, mapping: DataFrame) -> DataFrame:
    """Prospects (per tenant and key) with no crosswalk row, with their row count
    and latest load."""
    return (prospects.join(mapping.select("tenant_id", "prospect_key"), ["tenant_id", "prospect_key"],
                           "left_anti")
            .groupBy("tenant_id", "prospect_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("data_load_date").alias("last_data_load_date")))


def crosswalk_integrity(mapping: DataFrame, prospects: DataFrame, customers: DataFrame) -> DataFrame:
    """Crosswalk rows whose prospect or customer the tenant's vendor tables lack."""
    counted = (mapping.groupBy("tenant_id", "prospect_key", "customer_key")
               .agg(F.count(F.lit(1)).alias("rows")))
    # Only keys the crosswalk mentions are de-duplicated, not whole vendor tables.
    wanted_p = mapping.select("tenant_id", "prospect_key")
    wanted_c = mapping.select("tenant_id", "customer_key")
    known_p = (prospects.select("tenant_id", "prospect_key").join(wanted_p, ["tenant_id", "prospect_key"], "left_semi")
               .distinct().withColumn("__p", F.lit(True)))
    known_c = (customers.select("tenant_id", "customer_key").join(wanted_c, ["tenant_id", "customer_key"], "left_semi")
               .distinct().withColumn("__c", F.lit(True)))
    joined = (counted.join(known_p, ["tenant_id", "prospect_key"], "left")
              .join(known_c, ["tenant_id", "customer_key"], "left"))
    return (joined.select("tenant_id", "prospect_key", "customer_key",
                          F.col("__p").isNull().alias("missing_prospect"),
                          F.col("__c").isNull().alias("missing_customer"), "rows")
            .filter(F.col("missing_prospect") | F.col("missing_customer")))


def cross_vendor_prospect_overlap(prospects: DataFrame, alt: DataFrame, customers: DataFrame) -> DataFrame:
    """People offered by both prospect vendors to a tenant, by stored master person id."""
    key = ["tenant_id", "master_person_id"]
    primary = (prospects.filter(F.col("master_person_id").isNotNull()).groupBy(*key)
               .agg(F.countDistinct("prospect_key").alias("primary_keys")))
    second = (alt.filter(F.col("master_person_id").isNotNull()).groupBy(*key)
              .agg(F.countDistinct("prospect_key").alias("alt_keys")))
    cust = (customers.filter(F.col("master_person_id").isNotNull()).select(*key).distinct()
            .withColumn("is_customer", F.lit(True)))
    return (primary.join(second, key).join(cust, key, "left")
            .select(*key, "primary_keys", "alt_keys",
                    F.coalesce("is_customer", F.lit(False)).alias("is_customer")))


def person_id_conflicts(prospects: DataFrame, customers: DataFrame) -> DataFrame:
    """Master person ids linked to more than one vendor person id within a tenant."""
    cols = ["tenant_id", "master_person_id", "vendor_person_id"]
    rows = (prospects.select(*cols).unionByName(customers.select(*cols))
            .filter(F.col("master_person_id").isNotNull() & F.col("vendor_person_id").isNotNull()))
    per_id = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy("tenant_id", "master_person_id")
            .agg(F.count(F.lit(1)).alias("vendor_ids"),
                 F.min("vendor_person_id").alias("min_vendor_person_id"),
                 F.max("vendor_person_id").alias("max_vendor_person_id"),
                 F.sum("n").cast("bigint").alias("rows"))
            .filter(F.col("vendor_ids") > 1))


def prospect_move_summary(prospects: DataFrame) -> DataFrame:
    """Prospects per tenant by move month as the feed renders it."""
    return (prospects.groupBy("tenant_id", year_month("move_date").alias("move_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("move_flag") == F.lit("Y"), F.lit(1))).alias("movers")))


def normalised_street(c) -> "F.Column":
    """Upper-case, trimmed street line with inner runs of spaces made single."""
    return F.regexp_replace(F.trim(F.upper(F.col(c) if isinstance(c, str) else c)), " +", " ")


def address_households(customers: DataFrame) -> DataFrame:
    """Mailing addresses shared by at least two distinct customers of a tenant."""
    return (customers.filter(F.col("address_1").isNotNull() & F.col("zipcode").isNotNull())
            .select("tenant_id", normalised_street("address_1").alias("address_norm"), "zipcode",
                    "customer_key")
            .groupBy("tenant_id", "address_norm", "zipcode")
            .agg(F.countDistinct("customer_key").alias("customers"))
            .filter(F.col("customers") >= 2))


def branch_prospect_summary(prospects: DataFrame) -> DataFrame:
    """Prospect counts, mean distance and mean score per tenant and branch.

    Exact duplicate rows count once.
    """
    distinct = prospects.distinct()
    return (distinct.groupBy("tenant_id", "branch_id")
            .agg(F.countDistinct("prospect_key").alias("prospects"),
                 F.avg(F.col("distance_to_branch").cast("double")).alias("avg_distance"),
                 F.avg(F.col("score").cast("double")).alias("avg_score")))


def tenant_activity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per tenant with its row count in each named table (0 when absent)."""
    parts = [df.filter(F.col("tenant_id").isNotNull())
             .select("tenant_id", F.lit(name).alias("__table")) for name, df in tables.items()]
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    names = list(tables)
    counts = rows.groupBy("tenant_id").agg(
        *[F.count(F.when(F.col("__table") == F.lit(n), F.lit(1))).alias(n) for n in names])
    return counts


def active_feature_signups(signups: DataFrame, as_of) -> DataFrame:
    """Features each tenant has active on the run day, soft-deleted signups ignored."""
    clock = RunClock.of(as_of)
    today = clock.today_lit()
    active = (F.col("deleted_date").isNull() & F.col("active_start_date").isNotNull()
              & (F.col("active_start_date") <= today)
              & (F.col("active_end_date").isNull() | (F.col("active_end_date") >= today)))
    return (signups.filter(active)
            .groupBy("tenant_id", F.lower(F.trim("feature_name")).alias("feature"))
            .agg(F.count(F.lit(1)).alias("signups"), F.min("active_start_date").alias("since")))


def customer_journey(mapping: DataFrame, prospects: DataFrame, mailing: DataFrame, campaign: DataFrame) -> DataFrame:
    """For each converted customer: first seen as a prospect, converted, first mailed and first welcomed.

    Mailings and welcome flags count from the conversion on; times that never came are null.
    """
    key = ["tenant_id", "customer_key"]
    pairs = mapping.filter(F.col("customer_key").isNotNull()).groupBy(*key, "prospect_key").agg(F.min("data_load_date").alias("converted_at"))
    first_seen = prospects.groupBy("tenant_id", "prospect_key").agg(F.min("data_load_date").alias("prospect_since"))
    customers = (pairs.join(first_seen, ["tenant_id", "prospect_key"], "left").groupBy(*key)
                 .agg(F.min("prospect_since").alias("prospect_since"), F.min("converted_at").alias("converted_at")))

    def since_conversion(rows: DataFrame) -> DataFrame:
        return rows.join(customers.select(*key, "converted_at"), key).filter(F.col("load_date_time") >= F.col("converted_at")).groupBy(*key)

    mailed = since_conversion(mailing.select(*key, "load_date_time", "list_id")).agg(
        F.min("load_date_time").alias("first_mailed_at"), F.count_distinct("list_id").alias("lists"))
    welcomed = since_conversion(campaign.filter("cm_welcome = 1").select(*key, "load_date_time")).agg(
        F.min("load_date_time").alias("first_welcome_at"))
    return customers.join(mailed, key, "left").join(welcomed, key, "left").select(
        *key, "prospect_since", "converted_at", "first_mailed_at", F.coalesce("lists", F.lit(0)).alias("lists"), "first_welcome_at")
