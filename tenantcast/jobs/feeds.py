"""Jobs for the feed datasets (layouts and daily snapshots)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantcast.jobs import DEFAULT_AS_OF
from tenantcast.plans import feeds as plans
from tenantcast.sources.tables import read_table


def prospects_layout(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     vendor_label: str = plans.PRIMARY_VENDOR_LABEL) -> DataFrame:
    """The primary vendor's prospects of all tenants in the 46-column prospect layout."""
    return plans.prospects_layout(read_table(spark, source_dir, "prospects"), as_of, vendor_label)


def alt_prospects_layout(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         vendor_label: str = plans.ALT_VENDOR_LABEL) -> DataFrame:
    """The second vendor's prospects in the same 46 positions, with missing keys and person ids derived."""
    return plans.alt_prospects_layout(read_table(spark, source_dir, "prospects_alt"), as_of, vendor_label)


def vendor_customers_layout(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            vendor_label: str = plans.PRIMARY_VENDOR_LABEL) -> DataFrame:
    """Vendor-enriched customers of all tenants in the 26-column customer layout."""
    return plans.vendor_customers_layout(read_table(spark, source_dir, "vendor_customers"), as_of,
                                         vendor_label)


def prospect_customer_crosswalk(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                vendor_label: str = plans.PRIMARY_VENDOR_LABEL) -> DataFrame:
    """The stored prospect-to-customer crosswalk in its six-column layout."""
    return plans.prospect_customer_crosswalk(read_table(spark, source_dir, "prospect_customer_map"),
                                             as_of, vendor_label)


def campaign_customer_snapshot(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                               vendor_label: str = plans.CAMPAIGN_VENDOR_LABEL,
                               tenant=None) -> DataFrame:
    """Each tenant's latest campaign-customer load of the run day, 32 columns."""
    return plans.campaign_customer_snapshot(read_table(spark, source_dir, "campaign_customers"),
                                            as_of, vendor_label, tenant)


def mailing_list_snapshot(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          tenant=None) -> DataFrame:
    """Each tenant's latest mailing-list load of the run day, entity tag stripped from list names."""
    return plans.mailing_list_snapshot(read_table(spark, source_dir, "mailing_list"), as_of, tenant)


def feature_signups_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tenant's feature signups, soft-deleted rows included."""
    return plans.feature_signups_dump(read_table(spark, source_dir, "feature_signups"))
