"""Jobs over the vendor prospect and customer feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantcast.jobs import DEFAULT_AS_OF
from tenantcast.plans import approx, payments, quality, vendor
from tenantcast.sources.tables import read_table, read_tables


def prospects_not_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prospects with no crosswalk row, for the next campaign."""
    return vendor.prospects_not_customers(read_table(spark, source_dir, "prospects"),
                                          read_table(spark, source_dir, "prospect_customer_map"))


def crosswalk_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk rows pointing at prospects or customers the tenant's vendor tables lack."""
    return vendor.crosswalk_integrity(read_table(spark, source_dir, "prospect_customer_map"),
                                      read_table(spark, source_dir, "prospects"),
                                      read_table(spark, source_dir, "vendor_customers"))


def cross_vendor_prospect_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """People offered as prospects by both vendors to a tenant, by stored master person id."""
    return vendor.cross_vendor_prospect_overlap(read_table(spark, source_dir, "prospects"),
                                                read_table(spark, source_dir, "prospects_alt"),
                                                read_table(spark, source_dir, "vendor_customers"))


def person_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master person ids linked to more than one vendor person id within a tenant."""
    return vendor.person_id_conflicts(read_table(spark, source_dir, "prospects"),
                                      read_table(spark, source_dir, "vendor_customers"))


def prospect_move_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prospects per tenant by change-of-address month as the feed renders it."""
    return vendor.prospect_move_summary(read_table(spark, source_dir, "prospects"))


def address_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mailing addresses shared by at least two customers of a tenant."""
    return vendor.address_households(read_table(spark, source_dir, "vendor_customers"))


def branch_prospect_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prospect counts, mean distance and mean score per tenant and branch."""
    return vendor.branch_prospect_summary(read_table(spark, source_dir, "prospects"))


def tenant_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per tenant with its row count in every vendor, campaign and subscription table."""
    names = {"prospects": "prospects", "alt_prospects": "prospects_alt",
             "vendor_customers": "vendor_customers", "campaign_rows": "campaign_customers",
             "mailing_rows": "mailing_list", "subscriptions": "subscriptions"}
    return vendor.tenant_activity_summary(
        {out: read_table(spark, source_dir, table) for out, table in names.items()})


def active_feature_signups(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Features each tenant has active on the run day."""
    return vendor.active_feature_signups(read_table(spark, source_dir, "feature_signups"), as_of)


def monthly_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments per tenant and month, exact double postings counted once."""
    return payments.monthly_payment_totals(read_table(spark, source_dir, "payments"),
                                           read_table(spark, source_dir, "subscriptions"))


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct payment rows that reference no subscription, with their copy count."""
    return payments.orphan_payments(read_table(spark, source_dir, "payments"),
                                    read_table(spark, source_dir, "subscriptions"))


def duplicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment ids recorded in more than one row."""
    return payments.duplicate_payments(read_table(spark, source_dir, "payments"))


def referral_fee_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statements of the referral fees that providers owe each tenant, late postings included."""
    return payments.referral_fee_statements(read_table(spark, source_dir, "payments"),
                                            read_table(spark, source_dir, "subscriptions"),
                                            read_table(spark, source_dir, "providers"))


def approx_distinct_persons_per_tenant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct people per tenant across vendor and campaign tables."""
    return approx.approx_distinct_persons_per_tenant(
        [read_table(spark, source_dir, t)
         for t in ("prospects", "prospects_alt", "vendor_customers", "campaign_customers")])


def approx_distance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of prospect distance to branch per tenant."""
    return approx.approx_distance_quantiles(read_table(spark, source_dir, "prospects"))


def approx_top_list_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent published mailing-list names with their row counts."""
    return approx.approx_top_list_names(read_table(spark, source_dir, "mailing_list"))


def approx_distinct_subscribers_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct subscribers per provider id."""
    return approx.approx_distinct_subscribers_by_provider(read_table(spark, source_dir, "subscriptions"))


def prospect_check_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prospect rows failing a check, one row per row and check."""
    return quality.prospect_checks(read_table(spark, source_dir, "prospects"))


def customer_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted prospects from first vendor load through conversion to first mailing and welcome campaign."""
    return vendor.customer_journey(*read_tables(spark, source_dir, "prospect_customer_map", "prospects", "mailing_list", "campaign_customers"))
